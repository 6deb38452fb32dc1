"""Remove repeated passages of whole lines across a corpus.

Every three consecutive lines form a window; a text of fewer lines is one window
as a whole, equal only to texts of the same lines.  A window that occurs more than
once anywhere keeps its first occurrence (smallest ``doc_id``, then position);
the lines covered by any later occurrence are removed.  Only DataFrame
functions are used: lines are hashed inside the scan, windows are aggregated on
their hashes, and covered positions are merged into runs per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

WINDOW = 3


def _line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of three lines: document, 0-based position and two hashes of the lines.

    Lines are compared without surrounding blanks; windows of blank lines only are left out.
    The missing lines of a text shorter than a window are null.
    """
    hashed = docs.select(
        F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"),
        F.transform(F.split("text", "\n", -1), lambda x: F.xxhash64(F.trim(x, F.lit(" \t\r")))).alias("_h"))
    n = F.greatest(F.size("_h") - (WINDOW - 1), F.lit(1))
    columns = [F.slice("_h", k + 1, n).alias(f"l{k}") for k in range(WINDOW)]
    rows = hashed.filter("_h is not null").select(
        "_doc", "_text", F.posexplode(F.arrays_zip(*columns)).alias("_pos", "_w"))
    lines = [F.col(f"_w.l{k}") for k in range(WINDOW)]
    blank = F.xxhash64(F.lit(""))
    any_text = lines[0] != blank
    for line in lines[1:]:
        any_text = any_text | (line != blank)
    return rows.filter(any_text).select("_doc", "_text", "_pos", F.xxhash64(*lines).alias("_h1"),
                                        F.xxhash64(*reversed(lines)).alias("_h2"))


def repeated_line_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines to remove, per document: ``_doc``, ``_text``, ``runs`` (array of from/to, to exclusive).

    ``_text`` is a hash of the text, so rows that share a ``doc_id`` but not
    their text stay apart; identical rows are one document.  The run of a text
    shorter than a window ends behind the text.
    """
    windows = _line_windows(docs)
    place = F.struct("_doc", "_text", "_pos")
    repeated = written(windows.groupBy("_h1", "_h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                       .filter("first <> last").select("_h1", "_h2", "first"), "repeated-windows")
    later = windows.join(repeated, ["_h1", "_h2"]).filter(place != F.col("first"))
    starts = later.groupBy("_doc", "_text").agg(F.array_sort(F.collect_set("_pos")).alias("s"))
    # A run begins where the previous window ends before this one and ends where the next begins after it.
    begins = F.filter("s", lambda x, i: (i == 0) | (F.get("s", i - 1) + WINDOW < x))
    ends = F.filter("s", lambda x, i: (i == F.size("s") - 1) | (F.get("s", i + 1) > x + WINDOW))
    return starts.select("_doc", "_text", F.zip_with(
        begins, ends, lambda a, b: F.struct(a.alias("from"), (b + WINDOW).alias("to"))).alias("runs"))


def _kept_text(lines: Column, runs: Column) -> Column:
    """The lines outside the runs, joined again; linear in the number of lines."""
    def gap(k):
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(runs, k - 1)["to"])
        end = F.when(k == F.size(runs), F.size(lines)).otherwise(F.get(runs, k)["from"])
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap)), "\n")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed, plus ``n_lines``, ``n_removed`` and ``runs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through unless
    they carry one of the three added names, which are replaced.  Null texts
    stay null with 0 lines; texts of fewer than three lines go or stay as a whole;
    a text whose lines all go becomes empty.  Identical rows get equal results.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed", "runs")]
    runs = repeated_line_runs(docs)
    d = docs.select(*columns, F.xxhash64("text").alias("_key")).alias("d")
    joined = d.join(runs.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r._doc"))
                    & (F.col("d._key") == F.col("r._text")), "left")
    parts = joined.select(*[F.col(f"d.{c}") for c in columns], F.split("d.text", "\n", -1).alias("_lines"),
                          F.col("r.runs").alias("_runs"))
    inside = F.transform("_runs", lambda r: F.struct(r["from"].alias("from"), F.least(r["to"], F.size("_lines")).alias("to")))
    parts = parts.withColumn("runs", inside)
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["to"] - r["from"])
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(_kept_text(F.col("_lines"), F.col("runs")))
    return parts.select(*[text.alias("text") if c == "text" else F.col(c) for c in columns],
                        F.coalesce(F.size("_lines"), F.lit(0)).alias("n_lines"),
                        F.coalesce(removed, F.lit(0)).alias("n_removed"), "runs")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the later occurrences of repeated three-line passages removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
