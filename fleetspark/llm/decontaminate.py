"""Find benchmark items that leaked into a corpus, tolerating substituted words.

A spaced seed is a fixed mask over consecutive tokens: the hash covers the
positions the mask selects and ignores the others, so a substituted token in an
ignored position does not hide a match.  Seeds of documents and items are
joined on their hashes, and each hit is verified token by token: along its
alignment, some stretch of ``STRETCH`` tokens must agree in all but ``CHANGES``
of them.  The default mask hits every such stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

MASKS = ("11001011",)
STRETCH = 13
CHANGES = 2
#: Seed tables up to this many rows (about 100 MB) are copied to every executor.
BROADCAST_SEEDS = 2_000_000


def _tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def _seeds(df: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per token position and mask: ``key``, ``pos`` and the hash of the selected tokens."""
    span = max(map(len, masks))
    used = [k for k in range(span) if any(m[k:k + 1] == "1" for m in masks)]
    hashed = df.select(key, F.transform("tokens", lambda x: F.xxhash64(x)).alias("h"))
    shifted = [F.slice("h", k + 1, F.greatest(F.size("h") - (span - 1), F.lit(0))).alias(f"t{k}") for k in used]
    rows = hashed.filter(F.size("h") >= span).select(key, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "w"))
    seeds = [F.xxhash64(F.lit(i), *[F.col(f"w.t{k}") for k in used if m[k:k + 1] == "1"])
             for i, m in enumerate(masks)]
    if len(seeds) == 1:
        return rows.select(key, "pos", seeds[0].alias("seed"))
    return rows.select(key, "pos", F.explode(F.array(*seeds)).alias("seed"))


def find_leaks(docs: DataFrame, items: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``doc_start``, ``n_matching``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  ``doc_start`` is the document token
    at which the best alignment lays the item's first token (negative when the
    item's head is missing) and ``n_matching`` the number of equal tokens along
    it; ties go to the smallest start.  Null texts and texts shorter than the
    stretch match nothing.  Repeated rows give one result.
    """
    wanted = items.select("item_id", _tokens(F.col("text")).alias("tokens")).filter(F.size("tokens") >= STRETCH)
    wanted = written(wanted, "benchmark-tokens")
    item_seeds = written(_seeds(wanted, "item_id", masks).distinct(), "benchmark-seeds")
    side = item_seeds.select("seed", "item_id", F.col("pos").alias("item_pos"))
    if item_seeds.count() <= BROADCAST_SEEDS:
        side = F.broadcast(side)
    texts = docs.select("doc_id", "text").filter(F.length("text") >= STRETCH)
    tokens = texts.select("doc_id", _tokens(F.col("text")).alias("tokens"))
    hits = written(_seeds(tokens, "doc_id", masks).join(side, "seed")
                   .select("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("doc_start")).distinct(),
                   "seed-hits")
    # Documents without a hit are dropped before their texts are cut into tokens again.
    suspects = hits.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "doc_start")).alias("hits"))
    aligned = (texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id)).select(
        texts.doc_id, _tokens(F.col("text")).alias("d"), "hits")
        .select("doc_id", "d", F.explode("hits").alias("hit"))
        .select("doc_id", "d", "hit.item_id", "hit.doc_start")
        .join(wanted.withColumnRenamed("tokens", "i"), "item_id"))
    start = F.greatest(F.col("doc_start"), F.lit(0))
    skipped = start - F.col("doc_start")
    same = F.zip_with(F.slice("d", start + 1, F.size("i") - skipped), F.slice("i", skipped + 1, F.size("i")),
                      lambda a, b: F.coalesce(a == b, F.lit(False)))
    checked = aligned.select("doc_id", "item_id", "doc_start", same.alias("same"))
    equal = lambda a: F.size(F.filter(a, lambda x: x))
    close = F.exists(F.sequence(F.lit(1), F.greatest(F.size("same") - (STRETCH - 1), F.lit(1))),
                     lambda k: equal(F.slice("same", k, STRETCH)) >= STRETCH - CHANGES)
    best = F.min(F.struct((-equal(F.col("same"))).alias("n"), "doc_start"))
    return (checked.filter(close).groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", F.col("b.doc_start").alias("doc_start"), (-F.col("b.n")).alias("n_matching")))


def remove_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    leaking = find_leaks(docs, items).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs.doc_id.eqNullSafe(F.col("_leaking")), "left_anti")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus, one row per document and item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
