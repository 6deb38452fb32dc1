"""Find texts that are equal but for white space, with an extendible-hash index.

Each text is reduced (ASCII white space deleted) and gets a 64-bit key.  The
index of keys lies in shared files.  A directory maps key prefixes to buckets:
while a bucket is overfull its prefix grows by one bit, so the directory
doubles only where it must.  Copies of one key cannot be told apart by more
bits; a key whose copies outgrow a bucket gets a chain of overflow pages, each
handled by its own task.  Owner tasks walk their key range in order and compare
the bytes of every text with the chain of different texts under its key.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import SPACES
from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

BUCKET_BYTES = 64 << 20


def _reduced(text: str | None) -> bytes:
    return (text or "").encode().translate(None, SPACES)


def _key(reduced: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(reduced, digest_size=8).digest(), "big", signed=True)


def _index_rows(batches):
    for batch in batches:
        texts = [_reduced(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_key(t) for t in texts], pa.int64()), pa.array([len(t) for t in texts], pa.int64())],
            ["key", "n_bytes"])


def build_directory(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[list[int], dict[int, int]]:
    """Bucket starts in key order, and the number of pages of keys that need more than one.

    ``keys`` has one row per key: ``key``, ``n_bytes`` (one copy) and ``all_bytes``.
    Both results are bounded by the total size over ``bucket_bytes``, not by
    the number of texts.
    """
    total = keys.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(1, int(total // bucket_bytes).bit_length())
    starts, pending = [], keys
    while pending is not None:
        prefix = F.shiftright("key", 64 - depth)
        found = pending.groupBy(prefix.alias("p")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")).collect()
        over = [r.p for r in found if r.b > bucket_bytes and r.n > 1 and depth < 64]
        starts += [r.p << (64 - depth) for r in found if r.p not in set(over)]
        pending = pending.filter(prefix.isin(over)) if over else None
        depth += 1
    chained = keys.filter(F.col("all_bytes") > bucket_bytes).select(
        "key", F.ceil(F.col("all_bytes") / bucket_bytes).alias("pages")).collect()
    return sorted(starts), {r.key: r.pages for r in chained}


def _placed(starts: list[int], pages: dict[int, int]):
    """Attach the bucket and overflow page to every text."""
    edges = np.array(starts, np.int64)

    def place(batches):
        seen = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t.as_py() for t in part.column("text")]
                reduced = [_reduced(t) for t in texts]
                keys = [_key(t) for t in reduced]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(np.searchsorted(edges, np.array(keys, np.int64), "right"), pa.int64()),
                    pa.array([(seen + at + i) % pages.get(k, 1) for i, k in enumerate(keys)], pa.int64()),
                    pa.array(keys, pa.int64()), pa.array([len(t or "") for t in texts], pa.int64()),
                    pa.array(reduced, pa.binary())],
                    ["doc_id", "bucket", "page", "key", "n_points", "reduced"])
            seen += batch.num_rows
    return place


def _owners(batches):
    """Walk rows in key order; the texts of a key form a chain compared byte by byte."""
    key, chain = None, {}
    for batch in batches:
        digests = []
        for k, text in zip(batch.column("key").to_pylist(), batch.column("reduced").to_pylist()):
            if k != key:
                key, chain = k, {}
            if text not in chain:
                chain[text] = hashlib.sha256(text).hexdigest()
            digests.append(chain[text])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_points"), pa.array(digests, pa.string())],
            ["doc_id", "n_points", "text_sha256"])


def equal_text_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after deleting ASCII white space; null
    counts as empty, and empty texts equal each other.  Of equal texts the one
    with the most characters in its original form stays, then the smallest
    ``doc_id`` (nulls last); of fully repeated rows exactly one stays.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    keys = written(docs.select("text").mapInArrow(_index_rows, "key long, n_bytes long").groupBy("key")
                   .agg(F.max("n_bytes").alias("n_bytes"), F.sum("n_bytes").alias("all_bytes")), "hash-index")
    starts, pages = build_directory(keys, bucket_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = docs.mapInArrow(_placed(starts, pages), f"doc_id {kind}, bucket long, page long, key long, "
                                                     "n_points long, reduced binary")
    owned = (placed.repartition("bucket", "page").sortWithinPartitions("key").select("doc_id", "n_points", "key", "reduced")
             .mapInArrow(_owners, f"doc_id {kind}, n_points long, text_sha256 string"))
    rows = written(owned.withColumn("row", F.monotonically_increasing_id()), "text-classes")
    best = F.min(F.struct((-F.col("n_points")).alias("p"), F.col("doc_id").isNull().alias("n"), "doc_id", "row"))
    groups = written(rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best.alias("best")),
                     "text-groups")
    return rows.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256")


def documents_by_equal_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for all texts equal to its own."""
    return equal_text_groups(read_table(spark, tables_dir, "documents"))
