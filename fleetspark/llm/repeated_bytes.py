"""Remove every byte covered by a 400-byte string that also starts elsewhere in the corpus.

1. The smallest hash among the 100-byte grams of a 400-byte window is its anchor.
   Equal windows have equal anchors, so only windows whose anchor occurs again
   can repeat.  Neighbouring windows with one anchor travel as one passage, and
   equal passages as one.
2. The passages of a bucket of anchors are cut into shards.  Each shard is
   suffix-sorted into its Burrows-Wheeler transform.  The transforms are merged by
   refining their interleaving: every round orders all suffixes by one more symbol,
   using the last order and the transforms alone, and tells which neighbours
   still agree.  Suffixes of different shards are never sorted together.  A symbol
   is a string of 40 bytes and each passage is read at all 40 alignments, so the
   suffixes that agree after ten rounds start a repeated string of 400 bytes.
3. An anchor with more passages than one task should merge is settled by counting
   the hashes of its windows instead, which spreads over any number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import mix
from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

LENGTH = 400
GRAM = 100
SYMBOL = 40
SHARD_SYMBOLS = 1 << 17
#: Anchors with more different passages than this are settled by window hashes.
MERGED_PASSAGES = 500
BUCKET_PASSAGES = 1000

_BASE = 0x9E3779B97F4A7C15


class GramHashes:
    """64-bit hashes of all byte strings of one length in a text, from running sums."""

    def __init__(self):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        if len(data) < length:
            return np.zeros(0, np.uint64)
        if len(self.up) < len(data):
            n = 2 * len(data)
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64)
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * self.down[:len(data) - length + 1])


def anchored_passages(data: np.ndarray, grams: GramHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor, first window, number of windows, and whether it recurs in the text."""
    hashes, width = grams(data, GRAM), LENGTH - GRAM + 1
    n = len(hashes) - width + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    blocks = np.full(-(-len(hashes) // width) * width, np.uint64((1 << 64) - 1))
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    change = np.concatenate([[True], lowest[1:] != lowest[:-1]])
    since = np.arange(n) - np.maximum.accumulate(np.where(change, np.arange(n), 0))
    first = np.flatnonzero(since % LENGTH == 0)
    size = np.diff(np.append(first, n))
    anchor = lowest[first]
    small = np.sort(hashes[hashes <= anchor.max()])
    many = small[1:][small[1:] == small[:-1]]
    return anchor, first, size, np.isin(anchor, many)


def _bytes(value) -> np.ndarray:
    text = value.as_py()
    return np.frombuffer((text or "").encode(), np.uint8)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = GramHashes()
    for batch in batches:
        found = []
        for text in batch.column("text"):
            anchor, _, _, again = anchored_passages(_bytes(text), grams)
            found.append(np.concatenate([anchor, anchor[again]]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("key"), pa.array(found, pa.list_(pa.int64()))],
                                         ["doc", "key", "anchors"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages under anchors that occur again, with their bytes."""
    grams = GramHashes()
    kinds = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("size", pa.int32()),
                       ("anchor", pa.int64()), ("passage", pa.binary()), ("digest", pa.binary())])
    for batch in batches:
        rows, held = [], 0
        for doc, key, text, again in zip(batch.column("doc").to_pylist(), batch.column("key").to_pylist(),
                                         batch.column("text"), batch.column("again")):
            data = _bytes(text)
            anchor, first, size, _ = anchored_passages(data, grams)
            for i in np.flatnonzero(np.isin(anchor.view(np.int64), again.values.to_numpy())):
                passage = data[first[i]:first[i] + size[i] + LENGTH - 1].tobytes()
                rows.append((doc, key, int(first[i]), int(size[i]), int(anchor[i].view(np.int64)), passage,
                             hashlib.blake2b(passage, digest_size=16).digest()))
                held += len(passage)
            if held > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of a collection of strings, each closed by a zero, in the order of their rotations."""
    starts = np.concatenate([[0], ends[:-1] + 1])
    size, start = ends - starts + 1, np.repeat(starts, ends - starts + 1)
    within, size = np.arange(len(text)) - start, np.repeat(size, size)
    rank, step, most = text.astype(np.int64), 1, max(len(text), int(text.max())) + 1
    while True:
        pair = rank * most + rank[start + (within + step) % size]
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(pair[order][1:] != pair[order][:-1])])
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1 or step > size.max():
            return order
        step *= 2


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave Burrows-Wheeler transforms: the source of each merged suffix, and its group.

    Suffixes of one group agree in their first ``rounds`` symbols.
    """
    source = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    symbols, group = np.concatenate(transforms), np.zeros(len(source), np.int32)
    before = np.empty_like(symbols)
    for _ in range(rounds):
        before[np.argsort(source, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        source, letter, old = source[order], before[order], group[order]
        group = np.zeros(len(source), np.int32)
        np.cumsum((letter[1:] != letter[:-1]) | (old[1:] != old[:-1]), out=group[1:])
    return source, group


def _alignments(n: int) -> np.ndarray:
    """Positions 0 to n - 1 as one string for each alignment, every SYMBOL-th position in turn, each closed by -1."""
    rows = np.arange(SYMBOL * (-(-n // SYMBOL) + 1)).reshape(-1, SYMBOL).T
    return np.where(rows < n, rows, -1)[rows < n + SYMBOL]


def repeated_windows(passages: list[bytes]) -> list[np.ndarray]:
    """For each passage, which of its 400-byte windows also start elsewhere in the passages."""
    grams = GramHashes()
    hashes = [grams(np.frombuffer(p, np.uint8), SYMBOL) for p in passages]
    starts = np.cumsum([0, *map(len, hashes)])
    symbols = np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1
    symbols = np.append(symbols, 0).astype(np.uint16 if symbols.max() < 1 << 16 else np.int32)
    shards, held = [[]], 0
    for i, h in enumerate(hashes):
        if held > SHARD_SYMBOLS:
            shards.append([])
            held = 0
        at = _alignments(len(h))
        shards[-1].append(np.where(at < 0, -1, at + starts[i]))
        held += len(at)
    transforms, places = [], []
    for shard in shards:
        place = np.concatenate(shard)
        text, ends = symbols[place], np.flatnonzero(place < 0)
        order = suffix_order(text, ends)
        previous = np.arange(len(text)) - 1
        previous[np.concatenate([[0], ends[:-1] + 1])] = ends
        transforms.append(text[previous[order]])
        places.append(place[order])
    source, group = merge_transforms(transforms, LENGTH // SYMBOL)
    place = np.empty(len(source), np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate(places)
    window = np.zeros(starts[-1] + 1, bool)
    for s, p in zip(starts, passages):
        window[s:s + len(p) - LENGTH + 1] = True
    keep = window[place]
    place, group = place[keep], group[keep]
    repeated = np.zeros(starts[-1], bool)
    repeated[place] = np.bincount(group)[group] > 1
    return [repeated[s:s + len(p) - LENGTH + 1] for s, p in zip(starts, passages)]


def _runs(mask: np.ndarray) -> list[dict]:
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return [{"from": int(a), "to": int(b)} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


_RUNS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _merged(table: pa.Table) -> pa.Table:
    found = repeated_windows(table["passage"].to_pylist())
    return pa.table({"digest": table["digest"], "windows": pa.array([_runs(m) for m in found], _RUNS)})


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = GramHashes()
    for batch in batches:
        for digest, passage in zip(batch.column("digest").to_pylist(), batch.column("passage").to_pylist()):
            hashes = grams(np.frombuffer(passage, np.uint8), LENGTH)
            yield pa.RecordBatch.from_arrays([pa.array([digest] * len(hashes), pa.binary()), pa.array(hashes.view(np.int64)),
                                              pa.array(np.arange(len(hashes)))], ["digest", "hash", "at"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte runs to remove, per text: ``doc``, ``key`` (hash of id and text), ``spans`` (sorted, may overlap)."""
    texts = docs.select("doc_id", "text").select(F.xxhash64("doc_id").alias("doc"), F.xxhash64("text", "doc_id").alias("key"),
                                                 "text").filter(F.octet_length("text") >= LENGTH)
    anchors = written(texts.mapInArrow(_anchors, "doc long, key long, anchors array<long>"), "anchors")
    each = anchors.select("doc", "key", F.explode("anchors").alias("anchor"))
    again = written(each.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "repeated-anchors")
    suspects = written(each.join(again, "anchor").groupBy("doc", "key").agg(F.collect_set("anchor").alias("again")), "suspects")
    found = written(texts.join(suspects, ["doc", "key"]).select("doc", "key", "text", "again").mapInArrow(
        _passages, "doc long, key long, start long, size int, anchor long, passage binary, digest binary"), "passages")
    counted = written(found.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.max("size").alias("size")),
                      "passage-counts")
    kinds = written(counted.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("copies").alias("most")),
                    "anchor-kinds")
    copied = counted.filter("copies > 1").select("digest", F.array(F.struct(
        F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to"))).alias("windows"))
    different = found.dropDuplicates(["anchor", "digest"]).select("anchor", "digest", "passage", "size").join(kinds, "anchor")
    # The only passage of an anchor is settled if it has copies; else it can still repeat within itself.
    different = written(different.filter("kinds > 1 or most = 1"), "different-passages")
    buckets = max(1, different.count() // BUCKET_PASSAGES)
    merged = (different.filter(F.col("kinds") <= MERGED_PASSAGES)
              .select("digest", "passage", F.pmod("anchor", F.lit(buckets)).alias("bucket"))
              .groupBy("bucket").applyInArrow(lambda t: _merged(t), "digest binary, windows array<struct<from:long,to:long>>"))
    windows = written(different.filter(F.col("kinds") > MERGED_PASSAGES).select("digest", "passage")
                      .mapInArrow(_window_hashes, "digest binary, hash long, at long"), "window-hashes")
    common = written(windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"), "repeated-windows")
    hashed = windows.join(common, "hash").groupBy("digest").agg(F.collect_list(F.struct(
        F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("windows"))
    covered = written(merged.union(hashed).union(copied).filter(F.size("windows") > 0), "repeated-strings")
    return written(found.select("doc", "key", "start", "digest").join(covered, "digest").select(
        "doc", "key", F.transform("windows", lambda w: F.struct(
            (F.col("start") + w["from"]).alias("from"), (F.col("start") + w["to"] + LENGTH - 1).alias("to"))).alias("s"))
        .groupBy("doc", "key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("s")))).alias("spans")), "repeated-spans")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, runs, sizes = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = _bytes(text)
            edge = np.zeros(len(data) + 1, np.int32)
            for s in spans or ():
                edge[s["from"]] += 1
                edge[s["to"]] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept.append(data[~gone].tobytes())
            runs.append(_runs(gone))
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, _RUNS),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (maximal byte runs) and ``kept`` (binary).

    Texts are UTF-8 bytes, null is empty, and strings never cross documents.
    Every occurrence goes, the first included, and overlaps count.  Removal can
    split a character, so ``kept`` is binary.  Repeated rows are occurrences of
    their own.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spans = repeated_spans(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text", "doc_id").alias("key")).join(
        spans, ["doc", "key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, f"doc_id {kind}, n_bytes long, removed array<struct<from:long,to:long>>, kept binary")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, removed bytes and runs, and the digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["to"] - r["from"])
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
