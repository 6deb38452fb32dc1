"""The prefix trie of conversations that were rebuilt from the head of one and the rest of another.

A sequence of turns has a fingerprint that composes: with two sequences'
lengths and fingerprints, that of one after the other is known.  So stored
conversations are read once, for the fingerprints of all their prefixes, and
every prefix of a rebuilt conversation follows by arithmetic from a head and a
stretch of stored turns; its texts are never put together.

1. Turns are sorted by range, so a conversation may lie in several tasks.  Each
   task numbers and sums up its own turns; one value per task is then carried on
   to the next.
2. Prefixes with equal fingerprints are one node of the trie.  Each also refers
   to its last stored turn; all members must agree on it and on their parent,
   which makes them equal turn by turn.
3. Sums over subtrees double their reach in every round, so a trie of depth d
   takes log2(d) rounds.  Only nodes with several members take part: below the
   others there is a single leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import flat_bytes
from fleetspark.llm.joins import join_facts
from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

#: A fingerprint sums up turn values times powers of a base, in two lanes of 64 bits.
BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], np.uint64)
EMPTY = bytes(16)

_SCANNED = "part int, conv_id long, at long, mark binary, turn binary, n_chars long"
_REBUILT = "conv_id long, depth long, node binary, parent binary, turn binary, n_chars long, ends boolean"


def _lanes(column: pa.Array) -> np.ndarray:
    """The two lanes of each 16-byte fingerprint, or of the first half of each 32-byte digest."""
    data, _ = flat_bytes(column)
    return data.view(np.uint64).reshape(len(column), -1)[:, :2]


def _binary(lanes: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((np.arange(len(lanes) + 1, dtype=np.int32) * 16).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(lanes), [None, offsets, pa.py_buffer(np.ascontiguousarray(lanes).tobytes())])


def _powers(bases: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    return np.power(bases, exponents.astype(np.uint64)[:, None])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation within a sorted partition and sum up their fingerprints."""
    from pyspark import TaskContext

    part, last, count, total = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(conv))))
        at = np.arange(len(conv)) - starts[run]
        goes_on = conv[0] == last
        if goes_on:
            at[run == 0] += count
        sums = np.cumsum(_lanes(batch.column("turn")) * _powers(BASES, at), axis=0, dtype=np.uint64)
        before = np.concatenate([np.zeros((1, 2), np.uint64), sums])[starts]
        if goes_on:
            before[0] -= total
        marks = sums - before[run]
        last, count, total = conv[-1], at[-1] + 1, marks[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(conv), part, np.int32)), batch.column("conv_id"), pa.array(at), _binary(marks),
             batch.column("turn"), batch.column("n_chars")], ["part", "conv_id", "at", "mark", "turn", "n_chars"])


def _carried(scanned: DataFrame) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each partition that begins inside a conversation: its id, and the turns before and their fingerprint."""
    parts = scanned.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
        F.max_by(F.struct("at", "mark"), F.struct("conv_id", "at")).alias("end")).orderBy("part").collect()
    carried, conv, count, total = {}, None, 0, np.zeros(2, np.uint64)
    for row in parts:
        n, mark = row.end.at + 1, np.frombuffer(row.end.mark, np.uint64)
        if row.first == conv:
            carried[row.part] = (conv, count, total)
            if row.last == conv:
                n, mark = count + n, total + mark * _powers(BASES, np.array([count]))[0]
        conv, count, total = row.last, n, mark
    return carried


def stored_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 0), ``mark`` (fingerprint up to and with the turn), ``turn`` (digest) and ``n_chars``.

    Turns are ordered by ``turn`` (null first), then role and text.  Null roles
    and texts are empty; rows without ``conv_id`` belong to no conversation.
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("order"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = ["conv_id", "order", "role", F.left("text", F.lit(40))]
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256))
    ordered = rows.repartitionByRange(*place).sortWithinPartitions(*place, "text").select(
        "conv_id", digest.alias("turn"), F.length("text").cast("long").alias("n_chars"))
    scanned = written(ordered.mapInArrow(_scan, _SCANNED), "scanned-turns")
    carried = _carried(scanned)

    def place_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conv, at = (batch.column(i).to_numpy() for i in range(3))
            at, marks = at.copy(), _lanes(batch.column("mark")).copy()
            for p in np.unique(part):
                if int(p) in carried:
                    first, count, total = carried[int(p)]
                    mine = (part == p) & (conv == first)
                    marks[mine] = total + marks[mine] * _powers(BASES, np.array([count]))
                    at[mine] += count
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(at), _binary(marks), batch.column("turn"),
                                              batch.column("n_chars")], ["conv_id", "at", "mark", "turn", "n_chars"])

    return scanned.mapInArrow(place_turns, _SCANNED.split(", ", 1)[1])


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of prefixes that end in an own turn: the head, then the own turns from ``skipped`` on."""
    for batch in batches:
        column = {name: batch.column(name) for name in batch.schema.names}
        at, skipped, length, total = (column[c].to_numpy() for c in ("at", "skipped", "head_turns", "total"))
        after = _lanes(column["mark"])
        before = after - _lanes(column["turn"]) * _powers(BASES, at)
        shift = _powers(BASES, length) * _powers(INVERSES, skipped)
        node, parent = (_lanes(column["head"]) + shift * (x - _lanes(column["start"])) for x in (after, before))
        depth = length + at - skipped + 1
        yield pa.RecordBatch.from_arrays(
            [column["conv_id"], pa.array(depth), _binary(node), _binary(parent), column["turn"], column["n_chars"],
             pa.array(depth == total)], ["conv_id", "depth", "node", "parent", "turn", "n_chars", "ends"])


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the one without turns included.

    ``base`` and ``head`` are expressions over ``conv_id``: a conversation is
    rebuilt from the first ``head`` turns (at most ``longest_head``) of the
    conversation ``base``, then its own turns after its first ``head``.
    """
    stored = stored_turns(turns)
    opening = F.when(F.col("at") < longest_head, F.struct("at", "mark", "turn", "n_chars"))
    convs = written(stored.groupBy("conv_id").agg((F.max("at") + 1).alias("uses"), F.array_sort(F.collect_list(opening)).alias("marks")),
                    "conversation-openings")
    empty = F.lit(bytearray(EMPTY))
    mark = lambda marks, n: F.coalesce(F.get(marks, n.cast("int") - 1)["mark"], empty)
    plan = convs.withColumn("base", base).withColumn("skipped", head.cast("long")).join(
        convs.select(F.col("conv_id").alias("base"), F.col("marks").alias("lent")), "base", "left")
    plan = plan.withColumn("lent", F.slice(F.coalesce("lent", F.array().cast(convs.schema["marks"].dataType)), F.lit(1), F.col("skipped").cast("int")))
    plan = plan.withColumn("head_turns", F.size("lent").cast("long"))
    plan = written(plan.select(
        "conv_id", "uses", "skipped", "head_turns", "lent", mark(F.col("lent"), F.col("head_turns")).alias("head"),
        mark(F.col("marks"), F.col("skipped")).alias("start"),
        (F.col("head_turns") + F.greatest(F.col("uses") - F.col("skipped"), F.lit(0))).alias("total")), "rebuilt-conversations")
    none = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), empty.alias("node"), F.lit(None).cast("binary").alias("parent"),
                       F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("n_chars"), (F.col("total") == 0).alias("ends"))
    heads = plan.select("conv_id", "total", "lent", F.explode("lent").alias("t")).select(
        "conv_id", (F.col("t.at") + 1).alias("depth"), F.col("t.mark").alias("node"), mark(F.col("lent"), F.col("t.at")).alias("parent"),
        "t.turn", "t.n_chars", (F.col("t.at") + 1 == F.col("total")).alias("ends"))
    own = join_facts(stored, plan.drop("lent"), "conv_id").filter("at >= skipped").mapInArrow(_composed, _REBUILT)
    return none.unionByName(heads).unionByName(own)


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each node in a batch, as comma-joined text."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[i] for i in cuts], pa.binary()), pa.array([ids[i] for i in cuts], pa.int64()),
             pa.array([",".join(map(str, ids[i:j])) for i, j in zip(cuts, [*cuts[1:], len(ids)])], pa.string())],
            ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the joined lists of each node, which follow one another in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` for the nodes where conversations end; large nodes are joined piece by piece."""
    ends = prefixes.filter("ends").select("node", "conv_id")
    lists = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _id_lists, "node binary, first long, ids string")
    return lists.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved`` over the subtrees of ``nodes``, which hold their own values and ``parent``."""
    reach = nodes.select("node", F.col("parent").alias("above"), "n_leaves", "saved")
    while not reach.filter("above is not null").isEmpty():
        sums = reach.filter("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("n_leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"), F.count("*").alias("uses"))
        added = written(reach.join(sums, "node", "left").select(
            "node", "above", (F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved"), "uses"), "subtree-sums")
        further = added.filter("uses is not null").select(F.col("node").alias("above"), F.col("above").alias("next"), "uses")
        moved = join_facts(added.filter("above is not null").drop("uses"), further, "above").select(
            "node", F.col("next").alias("above"), "n_leaves", "saved")
        reach = written(moved.unionByName(added.filter("above is null").drop("uses")), "subtree-reach")
    return reach.drop("above")


def conversation_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct sequence of opening turns (role and text) among the rebuilt conversations.

    ``conv_id`` is the smallest member and ``depth`` the number of turns;
    ``parent_conv_id`` that of the node one turn shorter (null for the root);
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the childless nodes of the subtree; ``saved_tokens`` sums over
    the subtree the characters of each last text times the members beyond the
    first; ``ends_sha256`` digests the ids of the members that end here.
    See ``rebuilt_prefixes`` for the other arguments and ``stored_turns`` for
    order and nulls.  Without conversations there are no nodes.
    """
    prefixes = written(rebuilt_prefixes(turns, base, head, longest_head), "rebuilt-prefixes")
    told = F.struct("depth", "parent", "turn", "n_chars")
    found = prefixes.groupBy("node").agg(F.min(told).alias("least"), F.max(told).alias("most"),
                                         F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    agreed = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(
        F.raise_error(F.lit("different turns share a fingerprint")))
    nodes = written(found.select("node", "conv_id", "n_convs", agreed.alias("t")).select(
        "node", "conv_id", "n_convs", "t.depth", "t.parent", "t.n_chars"), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    linked = written(nodes.join(children, "node", "left").fillna(0, ["n_children", "n_single"]), "trie-links")
    shared = linked.filter("n_convs > 1").select(
        "node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    parents = linked.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                     F.col("n_children").alias("uses"))
    placed = join_facts(linked.filter("parent is not null"), parents, "parent").unionByName(
        linked.filter("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.join(_subtree_sums(shared), "node", "left").join(_end_digests(prefixes), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def rebuilt_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each opened by up to five turns of the first conversation of its hundred."""
    conv = F.col("conv_id")
    return conversation_trie(read_table(spark, tables_dir, "conversations"), conv - F.pmod(conv, F.lit(100)),
                             F.crc32(conv.cast("string")) % 6, longest_head=5)
