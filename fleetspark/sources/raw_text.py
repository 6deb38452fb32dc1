"""Parsing uploaded whitespace-separated text files into typed tables.

Uploads arrive as one row per line (``file_name``, ``line_no``, ``line``).
Reading files are 26 whitespace-separated fields per line: unit number,
cycle, 3 settings and 21 sensors.  Truth files hold one remaining-life number
per non-blank line, the k-th belonging to unit k of the test file of the same
batch.  Lines that cannot be read are set aside with a reason, never dropped
silently.  All parsing is native string and regex functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec

READING_FIELDS = ("unit_no", spec.CYCLE) + spec.MEASUREMENTS

# A decimal number, optionally in exponent form.
NUMBER_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings that mean a missing value (compared lower-cased).
NULL_TOKENS = ("nan", "n/a")
# Names of uploaded remaining-life files.
TRUTH_FILE_RE = r"^rul_B[0-9]+\.txt$"
# Consecutive line numbers ranked together when numbering the lines of a file.
LINE_BLOCK = 1 << 16


def is_whole(t: Column) -> Column:
    """A number token whose value is a whole number (``12``, ``12.0``, ``1.2e1``)."""
    v = t.try_cast("double")
    return F.coalesce(t.rlike(NUMBER_RE) & (v == F.floor(v)), F.lit(False))


def strip_ws(c: Column) -> Column:
    """Trim any Unicode white space (spaces, tabs, carriage returns, ...) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _tokens(line: Column) -> Column:
    return F.split(strip_ws(line), r"(?U)\s+")


def parse_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split reading lines into good readings, quarantined lines and per-file counts.

    Returns ``(readings, bad, counts)``: one row per distinct (file, unit,
    cycle); bad lines with file, line number and reason; and per file the
    numbers of good, skipped (blank or ``#``) and bad lines.
    """
    src = lines.filter(F.col("file_name").startswith("train_") | F.col("file_name").startswith("test_"))
    src = src.dropDuplicates(["file_name", "line_no"])
    text = strip_ws(F.col("line"))
    toks = _tokens(F.col("line"))
    skipped = (text == "") | text.startswith("#")
    n = F.size(toks)
    lowered = F.transform(toks, lambda t: F.lower(t))
    tok_ok = F.forall(lowered, lambda t: t.rlike(NUMBER_RE) | t.isin(*NULL_TOKENS))
    keys_ok = is_whole(F.get(toks, 0)) & is_whole(F.get(toks, 1))
    reason = (F.when(n != len(READING_FIELDS), F.format_string("expected %d fields, found %d",
                                                               F.lit(len(READING_FIELDS)), n))
              .when(~tok_ok, F.lit("field is not a number"))
              .when(~keys_ok, F.lit("unit or cycle is not a whole number")))
    staged = src.select("file_name", "line_no", F.col("line"), skipped.alias("_skip"), reason.alias("reason"),
                        lowered.alias("_t"))
    staged = staged.withColumn("status", F.when(F.col("_skip"), "skipped")
                               .when(F.col("reason").isNotNull(), "bad").otherwise("good"))

    def field(i: int) -> Column:
        t = F.get(F.col("_t"), i)
        return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("double")).otherwise(t.try_cast("double"))

    good = staged.filter(F.col("status") == "good").select(
        "file_name", "line_no",
        F.when(F.col("file_name").startswith("train_"), "train").otherwise("test").alias("dataset"),
        F.get(F.col("_t"), 0).try_cast("double").cast("long").alias("unit_no"),
        F.get(F.col("_t"), 1).try_cast("double").cast("long").alias(spec.CYCLE),
        *[field(i + 2).alias(c) for i, c in enumerate(spec.MEASUREMENTS)],
    )
    # A line written twice gives one reading: keep the first line of each key.
    first = Window.partitionBy("file_name", "unit_no", spec.CYCLE).orderBy("line_no")
    readings = (good.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") == 1)
                .drop("_k", "line_no"))
    bad = staged.filter(F.col("status") == "bad").select("file_name", "line_no", "reason",
                                                         F.col("line"))
    counts = staged.groupBy("file_name").agg(
        F.count_if(F.col("status") == "good").cast("long").alias("good_lines"),
        F.count_if(F.col("status") == "skipped").cast("long").alias("skipped_lines"),
        F.count_if(F.col("status") == "bad").cast("long").alias("bad_lines"))
    return readings, bad, counts


def number_lines(lines: DataFrame, block_lines: int = LINE_BLOCK) -> DataFrame:
    """Adds ``unit_no``: the 1-based rank of each line by ``line_no`` within its file.

    Lines are grouped into blocks of ``block_lines`` consecutive line numbers.
    A small table of per-block counts gives every block its first rank with a
    window over the file's blocks; a line's rank is that offset plus its rank
    inside the block.  No task sorts more than one block, so a very large file
    is spread over many tasks instead of landing in one.
    """
    staged = lines.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines)).cast("long"))
    counts = staged.groupBy("file_name", "_blk").agg(F.count("*").alias("_c"))
    before = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_blk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy("file_name", "_blk").orderBy("line_no"))
    return (staged.join(offsets, ["file_name", "_blk"], "inner")
            .withColumn("unit_no", (F.col("_off") + rank).cast("long")).drop("_blk", "_off"))


def parse_truth(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remaining-life labels by line position, and the quarantined non-numeric lines.

    The k-th non-blank line of ``rul_Bnnnnn.txt`` (in line order) labels unit k
    of ``test_Bnnnnn.txt``; a bad line is set aside but keeps its position.
    """
    src = lines.filter(F.col("file_name").rlike(TRUTH_FILE_RE)).dropDuplicates(["file_name", "line_no"])
    text = strip_ws(F.col("line"))
    nonblank = src.select("file_name", "line_no", text.alias("text")).filter(F.col("text") != "")
    numbered = number_lines(nonblank).withColumn("test_file", F.regexp_replace("file_name", r"^rul_", "test_"))
    ok = is_whole(F.col("text"))
    labels = numbered.filter(ok).select("test_file", "unit_no",
                                        F.col("text").try_cast("double").cast("long").alias("rul"))
    bad = numbered.filter(~ok).select("file_name", "line_no", "unit_no",
                                      F.lit("not a whole number").alias("reason"),
                                      F.col("text").alias("line"))
    return labels.filter(F.col("rul").isNotNull()), bad


def truth_counts(lines: DataFrame) -> DataFrame:
    """Per truth file, the numbers of good (whole number), skipped (blank) and bad lines."""
    src = lines.filter(F.col("file_name").rlike(TRUTH_FILE_RE)).dropDuplicates(["file_name", "line_no"])
    text = strip_ws(F.col("line"))
    return src.groupBy("file_name").agg(
        F.count_if((text != "") & is_whole(text)).cast("long").alias("good_lines"),
        F.count_if(text == "").cast("long").alias("skipped_lines"),
        F.count_if((text != "") & ~is_whole(text)).cast("long").alias("bad_lines"))
