"""Count the tokens of each document in flat token files that carry no index.

A token file is a bare array of fixed-width ids in which an end-of-document id
follows every document.  Tasks read byte ranges of the files and search them
for the separator with one vectorised comparison.  A document may span many
ranges: a running total over the ranges of a file (how many separators came
before, and where the last one was) stitches the pieces together.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.storage import open_filesystem, shared_folder, written

BLOCK_TOKENS = 8 << 20


def write_token_files(encoded: DataFrame, separator: int, dtype: str = "uint16") -> DataFrame:
    """Write ``token_ids`` as flat token files, one per task, under the shared checkpoint root.

    Returns ``doc_id``, ``path`` and ``ordinal`` (the document's place in its
    file).  A repeated attempt of a task writes a file of its own, and the
    returned table names only files of finished attempts.
    """
    folder = shared_folder(encoded.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = open_filesystem(folder)
        filesystem.create_dir(inner, recursive=True)
        name, n = f"{uuid.uuid4().hex}.bin", 0
        with filesystem.open_output_stream(f"{inner}/{name}") as out:
            for batch in batches:
                for ids in batch.column("token_ids"):
                    values = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                    out.write(np.append(values, separator).astype(dtype).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([f"{folder}/{name}"] * batch.num_rows, pa.string()),
                     pa.array(np.arange(n, n + batch.num_rows), pa.int64())], ["doc_id", "path", "ordinal"])
                n += batch.num_rows

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return written(encoded.select("doc_id", "token_ids")
                   .mapInArrow(write, f"doc_id {kind}, path string, ordinal long"), "token-file-places")


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        for path in batch.column("path").to_pylist():
            filesystem, inner = open_filesystem(path)
            sizes.append(filesystem.get_file_info(inner).size)
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], ["path", "n_bytes"])


def count_document_tokens(files: DataFrame, separator: int, dtype: str = "uint16",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the files: ``path``, ``ordinal``, ``start``, ``n_tokens``, ``terminated``.

    ``files`` needs ``path``; repeated and null paths count once and never.
    ``start`` is the position of the document's first token and ``n_tokens``
    leaves out the separator.  Tokens behind a file's last separator form one
    more document with ``terminated`` false; an empty file has no document.
    """
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                filesystem, inner = open_filesystem(path)
                with filesystem.open_input_file(inner) as source:
                    block = np.frombuffer(source.read_at(block_tokens * width, first * width), dtype)
                found.append(np.flatnonzero(block == separator) + first)
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("first"),
                                              pa.array(found, pa.list_(pa.int64()))], ["path", "first", "ends"])

    spark = files.sparkSession
    paths = files.select("path").filter("path is not null").distinct()
    sizes = written(paths.mapInArrow(_sized, "path string, n_bytes long"), "token-file-sizes")
    blocks = sizes.filter(F.col("n_bytes") >= width).select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor(F.col("n_bytes") / width) - 1, F.lit(block_tokens).cast("long"))).alias("first"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = written(blocks.repartition(tasks, "path", "first")
                   .mapInArrow(scan, "path string, first long, ends array<long>"), "separator-places")
    # The prefix scan works on one small row per block.
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("seen"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    closed = ends.join(carried, ["path", "first"]).select(
        "path", "seen", "previous", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path", (F.col("seen") + F.col("i")).alias("ordinal"),
        (F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1).alias("start"), "end",
        F.lit(True).alias("terminated"))
    tails = (ends.groupBy("path").agg(F.sum(F.size("ends")).alias("ordinal"),
                                      (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
             .join(sizes, "path").select("path", "ordinal", "start", F.floor(F.col("n_bytes") / width).alias("end"),
                                         F.lit(False).alias("terminated")).filter("end > start"))
    return closed.union(tails).select("path", "ordinal", "start", (F.col("end") - F.col("start")).alias("n_tokens"),
                                      "terminated")
