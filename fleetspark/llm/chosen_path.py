"""Near-duplicate documents by a similarity join over chosen paths of minwise tokens.

1. Every text becomes a set of three-word shingles, and its set a row of minwise
   tokens: two sets agree in each with a chance equal to their similarity.
2. Independent trees branch the documents.  A node picks one or two of the
   tokens, chosen by the node alone, and its documents part by their value of
   each.  Similar ones keep meeting, others soon don't.
3. The documents of a small node are all compared: first roughly, on a few bits
   of their tokens, then those with a partner on their full sets.  A large
   node is first compared in blocks that share a few documents, which ties dense
   groups together.  If few documents are left outside its largest group, they
   are compared with all others; else the node branches on.  Nodes whose
   documents are already connected end.

A link at the threshold is missed by one tree with a chance of about one in eight
where its first node is small, and survives deeper ones with even odds, so the
trees together find practically all.  Links are only ever made on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import Words, flat_bytes, mix, ragged_take, slices
from fleetspark.llm.graph import connected_components
from fleetspark.llm.joins import join_facts
from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

SHINGLE_WORDS = 3
#: Two sets link when PARTS * overlap >= LEAST * union.
LEAST, PARTS = 85, 100
#: Minwise tokens of a set, and how many independent trees choose among them.
TOKENS = 128
TREES = 10
#: The trees searched first; what they connect is left out of the others.
FIRST_TREES = 2
#: A node with more documents, or more shingles in all, branches on.
NODE_DOCUMENTS, NODE_SHINGLES = 500, 500_000
#: About this many documents of a large node are compared with all of it.
SHARED_DOCUMENTS = 8
#: The most levels a large node goes down at once.
STEPS = 8

#: Bytes of the rough comparison, and how many must agree; about one link in ten thousand at the threshold falls short.
ROUGH_TOKENS, ROUGHLY_NEAR = 64, 42

#: Full sets are compared on the upper 40 bits of their hashes.
_WIDTH = 5
_TOKENS = "row long, doc_id long, n_shingles int, same binary, kind long, tokens binary, rough binary, nodes array<long>"
_MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of several texts, in order of text and hash, and the first position of each text.

    A text of one or two words has its whole word sequence as its only shingle.
    """
    words = Words(*flat_bytes(column))
    counts = np.diff(words.bounds)
    starts = ragged_take(words.bounds[:-1], np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1)))
    owner = words.owners()[starts]
    following = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = starts + k < words.bounds[owner + 1]
        hashes = mix(hashes * np.uint64(31) + np.where(inside, following[starts + k], np.uint64(0)) + np.uint64(k))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def minwise_tokens(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each non-empty set, beginning at ``starts``, its smallest value under each of the hash functions."""
    spread, tokens = mix(hashes + np.uint64(1)), np.empty((len(starts), TOKENS), np.uint32)
    for k, multiplier in enumerate(_MULTIPLIERS):
        tokens[:, k] = np.minimum.reduceat((spread * multiplier >> np.uint64(32)).astype(np.uint32), starts)
    return tokens


def branch(nodes: np.ndarray, tokens: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes ``steps`` levels below ``nodes`` for each document, and the document of each.

    A node takes one token, or two in a share of nodes that makes up on average
    for the tokens in which documents at the threshold differ.
    """
    at, level = np.arange(len(nodes)), 0
    done_nodes, done_at = [], []
    while len(nodes):
        ends = steps[at] <= level
        done_nodes.append(nodes[ends])
        done_at.append(at[ends])
        nodes, at = nodes[~ends], at[~ends]
        draw = mix(nodes + np.uint64(level + 1))
        first = (draw % np.uint64(TOKENS)).astype(np.int64)
        second = (first + 1 + ((draw >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
        twice = (draw >> np.uint64(32)) % np.uint64(LEAST) < np.uint64(PARTS - LEAST)
        nodes, at = np.concatenate([nodes, nodes[twice]]), np.concatenate([at, at[twice]])
        chosen = np.concatenate([first, second[twice]])
        nodes = mix(mix(nodes + chosen.astype(np.uint64)) ^ tokens[at, chosen].astype(np.uint64))
        level += 1
    return np.concatenate(done_nodes or [nodes]), np.concatenate(done_at or [at])


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and members of every set, once in a slice of texts."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            kept = (hashes >> np.uint64(64 - 8 * _WIDTH)).view(np.uint8).reshape(-1, 8)[:, :_WIDTH]
            found = {same: i for i, same in enumerate(_digests(hashes, bounds))}
            yield pa.RecordBatch.from_arrays([
                pa.array(found, pa.binary()), pa.array([kept[bounds[i]:bounds[i + 1]].tobytes() for i in found.values()], pa.binary())],
                ["same", "shingles"])


def _roughly_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of roughly similar members of each node, in a partition sorted by node and row."""
    node, rows, rough = None, [], []

    def near():
        tokens, group = np.frombuffer(b"".join(rough), np.uint8).reshape(-1, ROUGH_TOKENS), np.arange(len(rows))
        for i in range(len(rows) - 1):
            if (group == group[0]).all():
                break
            alike = np.flatnonzero((tokens[i:] == tokens[i]).sum(1) >= ROUGHLY_NEAR) + i
            if len(alike) > 1:
                joined = np.unique(group[alike])
                group[np.isin(group, joined)] = joined[0]
        together = [[rows[i] for i in np.flatnonzero(group == g)] for g in np.flatnonzero(np.bincount(group) > 1)]
        return pa.RecordBatch.from_arrays([pa.array([node] * len(together), pa.int64()), pa.array(together, pa.list_(pa.int64()))],
                                          ["node", "rows"])

    for batch in batches:
        for key, row, own in zip(*(batch.column(c).to_pylist() for c in ("node", "row", "rough"))):
            if key != node:
                if rows:
                    yield near()
                node, rows, rough = key, [], []
            rows.append(row)
            rough.append(own)
    if rows:
        yield near()


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets, tokens and the first node in every tree of each document."""
    from pyspark import TaskContext

    row, roots = TaskContext.get().partitionId() << 36, mix(np.arange(TREES, dtype=np.uint64))
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            filled = np.flatnonzero(sizes)
            tokens = np.zeros((part.num_rows, TOKENS), np.uint32)
            tokens[filled] = minwise_tokens(hashes, bounds[filled])
            nodes, at = branch(np.tile(roots, len(filled)), np.repeat(tokens[filled], TREES, axis=0), np.ones(TREES * len(filled)))
            # The tree stays readable in the lowest digit of a node.
            nodes = (nodes >> np.uint64(8) << np.uint64(4)) + (at % TREES).astype(np.uint64)
            owner = filled[at // TREES]
            order = np.argsort(owner, kind="stable")
            same = _digests(hashes, bounds)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(part.num_rows)), part.column("doc_id"), pa.array(sizes.astype(np.int32)),
                pa.array(same, pa.binary()), pa.array(np.frombuffer(b"".join(same), np.int64)[::2]),
                pa.array([t.tobytes() for t in tokens], pa.binary()),
                pa.array([t.tobytes() for t in tokens[:, :ROUGH_TOKENS].astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(part.num_rows + 1)).astype(np.int32)),
                                         pa.array(nodes[order].astype(np.int64)))],
                ["row", "doc_id", "n_shingles", "same", "kind", "tokens", "rough", "nodes"])
            row += part.num_rows


def links_within(sets: list[np.ndarray], component: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every two sets whose similarity reaches the threshold.

    Sets of the same ``component`` are connected already; the sets of the
    largest one had better come last.
    """
    sizes, component, links = np.array([len(s) for s in sets]), component.copy(), []
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    mine, bounds = np.zeros(len(values), bool), np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets) - 1):
        if (component[i:] == component[i]).all():
            break
        own = ids[bounds[i]:bounds[i + 1]]
        mine[own] = True
        overlap = np.bincount(owner[bounds[i + 1]:][mine[ids[bounds[i + 1]:]]], minlength=len(sets))
        mine[own] = False
        near = (PARTS + LEAST) * overlap >= LEAST * (sizes + sizes[i])
        for j in np.flatnonzero(near & (component != component[i])):
            if component[j] != component[i]:
                links.append((i, int(j)))
                component[component == component[j]] = component[i]
    return links


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of a partition that is sorted by group; one group is held at a time."""
    group, rows, parts, sets = None, [], [], []

    def links():
        found = links_within(sets, np.array(parts)) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([rows[link[k]] for link in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        keys, members = batch.column("group").to_pylist(), batch.column("member").to_pylist()
        for key, member, shingles in zip(keys, members, batch.column("shingles")):
            if key != group:
                yield links()
                group, rows, parts, sets = key, [], [], []
            wide = np.zeros((len(shingles.as_buffer()) // _WIDTH, 8), np.uint8)
            wide[:, :_WIDTH] = np.frombuffer(shingles.as_buffer(), np.uint8).reshape(-1, _WIDTH)
            rows.append(member["row"])
            parts.append(member["part"])
            sets.append(wide.view(np.uint64).ravel())
    yield links()


def _branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = flat_bytes(batch.column("tokens"))[0].view(np.uint32).reshape(-1, TOKENS)
        nodes, at = branch(batch.column("node").to_numpy().astype(np.uint64), tokens, batch.column("steps").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(nodes.astype(np.int64)), batch.column("row").take(pa.array(at))], ["node", "row"])


def _unconnected(members: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of all nodes that hold more than one component: ``node``, ``member``, ``blocks``, ``n`` and ``few``.

    ``member`` says first whether the row belongs to the node's largest component;
    ``few`` whether half a block can hold all that don't.
    """
    rows = written(members.join(sets.select("row", "n_shingles"), "row").join(parts, "row", "left").select(
        "node", "row", "n_shingles", F.coalesce("part", "row").alias("part")), "node-members")
    shares = rows.groupBy("node", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    load = lambda n, size: F.greatest(n / NODE_DOCUMENTS, size / NODE_SHINGLES)
    n, size, largest = F.sum("n"), F.sum("size"), F.max(F.struct("n", "size", "part"))
    nodes = shares.groupBy("node").agg(
        F.count("*").alias("components"), n.alias("n"), F.ceil(load(n, size)).alias("blocks"), largest["part"].alias("main"),
        (load(n - largest["n"], size - largest["size"]) <= 0.5).alias("few")).filter("components > 1").drop("components")
    member = F.struct((F.col("part") == F.col("main")).alias("main"), "row", "part").alias("member")
    return written(join_facts(rows, nodes.withColumn("uses", F.col("n")), "node").select("node", member, "blocks", "n", "few"), "open-nodes")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the full sets of each small node, and of each block of a large one."""
    small = members.filter("blocks = 1").select(
        F.struct("node", F.lit(0).cast("long").alias("block")).alias("group"), "member")
    # The outsiders of a node meet all its documents; without a largest group, some documents do.
    everywhere = F.when(F.col("few"), ~F.col("member.main")).otherwise(F.pmod(F.xxhash64("node", "member.row"), F.col("n")) < SHARED_DOCUMENTS)
    blocks = F.when(F.col("few"), 2 * F.col("blocks")).otherwise(F.col("blocks"))
    block = F.when(everywhere, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("member.row"), blocks)))
    large = members.filter("blocks > 1").select("node", "member", F.explode(block).alias("block")).select(
        F.struct("node", "block").alias("group"), "member")
    groups = written(small.unionByName(large).withColumn("row", F.col("member.row")), "compared-groups")
    tasks = max(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups.count() // (4 * NODE_DOCUMENTS))
    return groups.join(sets.select("row", "shingles"), "row").repartition(tasks, "group").sortWithinPartitions(
        "group", "member").mapInArrow(_compared, "a long, b long")


def _connected(members: DataFrame, sets: DataFrame, parts: DataFrame, tied: bool = False) -> DataFrame:
    """``row`` and ``part`` of all rows with a link, after a search of all nodes of ``members`` and those below them.

    Where earlier trees have ``tied`` the dense groups, large first nodes branch on at once.
    """
    while True:
        open_nodes = _unconnected(members, parts, sets)
        if open_nodes.isEmpty():
            return parts
        links = _links(open_nodes.filter("blocks = 1 or few") if tied else open_nodes, sets)
        tied = False
        parts = connected_components(links.union(parts.filter("row <> part"))).toDF("row", "part")
        large = open_nodes.filter("blocks > 1 and not few").select("node", F.col("member.row").alias("row"))
        if large.isEmpty():
            return parts
        still = _unconnected(large, parts, sets)
        steps = F.least(F.lit(STEPS), F.ceil(F.log("blocks") / -np.log(LEAST / PARTS))).cast("int")
        lower = still.filter("not few").select("node", F.col("member.row").alias("row"), steps.alias("steps")).join(
            sets.select("row", "tokens"), "row").mapInArrow(_branched, "node long, row long")
        members = written(lower.unionByName(still.filter("few").select("node", "member.row")), "next-nodes")


def _shared_nodes(sets: DataFrame) -> DataFrame:
    """``tree``, ``node`` and ``row`` of the different sets that have a roughly similar one in a first node, or are in a large one."""
    first = sets.select("row", "kind", F.explode("nodes").alias("node"))
    shared = first.groupBy("node").agg(F.min("kind").alias("low"), F.max("kind").alias("high"), F.count("*").alias("uses"))
    # Equal sets share all their nodes, so the first row of each stands for them everywhere.
    members = written(join_facts(first, shared.filter("low <> high").select("node", "uses"), "node")
                      .groupBy("node", "kind").agg(F.min("row").alias("row")).select("node", "row"), "shared-nodes")
    sizes = members.groupBy("node").agg(F.count("*").alias("uses"), (F.count("*") > NODE_DOCUMENTS).alias("large"))
    sized = written(join_facts(members, sizes, "node"), "sized-nodes")
    near = sized.filter("not large").join(sets.select("row", "rough"), "row").repartition("node").sortWithinPartitions(
        "node", "row").mapInArrow(_roughly_near, "node long, rows array<long>")
    # Trees often bring the same sets together; the first of them compares those.
    groups = near.groupBy("rows").agg(F.min(F.struct(_tree(), F.xxhash64("node", F.get("rows", F.lit(0))).alias("node"))).alias("at"))
    large = sized.filter("large").select(_tree(), "node", "row")
    return written(groups.select("at.tree", "at.node", F.explode("rows").alias("row")).unionByName(large), "near-nodes")


def _tree() -> Column:
    return F.pmod("node", F.lit(16)).alias("tree")


def similar_document_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included, and ``kept`` marks the document of that id.  Null,
    empty and blank texts have no shingles and no links.  A row without
    ``doc_id`` takes part in its component and is kept only if no row of it has
    an id.  Columns other than ``doc_id`` (an integer) and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(texts.mapInArrow(_prepared, _TOKENS), "minwise-tokens")
    filled = sets.filter("n_shingles > 0")
    members = _shared_nodes(filled)
    wanted = sets.select("row", "n_shingles", "tokens", "same").join(members.select("row").distinct(), "row")
    full = texts.select("text").mapInArrow(_full_sets, "same binary, shingles binary").dropDuplicates(["same"])
    able = written(full.join(wanted, "same").drop("same"), "candidate-sets")
    parts = docs.sparkSession.createDataFrame([], "row long, part long")
    parts = _connected(members.filter(F.col("tree") < FIRST_TREES).drop("tree"), able, parts)
    parts = _connected(members.filter(F.col("tree") >= FIRST_TREES).drop("tree"), able, parts, tied=True)

    kinds = filled.groupBy("same").agg(F.min("row").alias("row"), F.min("doc_id").alias("lowest"), F.count("*").alias("uses"))
    kinds = written(kinds.join(parts, "row", "left").withColumn("part", F.coalesce("part", "row")), "distinct-sets")
    lowest = kinds.groupBy("part").agg(F.min("lowest").alias("component_id"))
    named = written(kinds.join(lowest, "part").select("same", "component_id", "uses"), "set-components")
    placed = join_facts(filled.select("doc_id", "n_shingles", "same"), named, "same").select("doc_id", "n_shingles", "component_id")
    empty = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionByName(empty).select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id",
                                            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_by_similar_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document of its group of similar ones, and whether it is that one."""
    return similar_document_groups(read_table(spark, tables_dir, "documents"))
