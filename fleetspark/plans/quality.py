"""Validation of the history tables before any job trusts them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators.common import attach_stats
from fleetspark.sources.tables import read_table

log = logging.getLogger(__name__)

HISTORY_TABLES = ("train_cycles", "test_cycles")


class TableValidationError(ValueError):
    """A history table is empty or lacks required columns."""


def quality_row(df: DataFrame, name: str, required=spec.REQUIRED_COLUMNS) -> DataFrame:
    """One report row: size, units, missing and infinite cells, repeated keys and a pass flag.

    Nulls, infinities and repeats only warn; an empty table or a missing
    required column fails.  One aggregate pass plus a distinct-key count.
    """
    present = [c for c in required if c in df.columns]
    missing = [c for c in required if c not in df.columns]
    numeric_meas = [c for c in present if c not in spec.KEYS]

    def is_missing(c):
        col = F.col(c)
        return (col.isNull() | F.isnan(col)) if c not in spec.KEYS else col.isNull()

    def is_inf(c):
        return F.coalesce(F.abs(F.col(c)) == F.lit(float("inf")), F.lit(False))

    null_cells = sum((is_missing(c).cast("long") for c in present), F.lit(0).cast("long"))
    inf_cells = sum((is_inf(c).cast("long") for c in numeric_meas), F.lit(0).cast("long"))
    has_keys = all(k in df.columns for k in spec.KEYS)
    aggs = [F.count("*").cast("long").alias("row_count"),
            (F.countDistinct(spec.UNIT) if spec.UNIT in df.columns else F.lit(0)).cast("long").alias("unit_count"),
            F.coalesce(F.sum(null_cells), F.lit(0)).cast("long").alias("null_cells"),
            F.coalesce(F.sum(inf_cells), F.lit(0)).cast("long").alias("infinite_cells")]
    base = df.agg(*aggs)
    if has_keys:
        keys = df.select(*spec.KEYS).distinct().agg(F.count("*").cast("long").alias("_keys"))
        base = attach_stats(base, keys)
    else:
        base = base.withColumn("_keys", F.col("row_count"))
    return base.select(
        F.lit(name).alias("table_name"), "row_count", "unit_count", "null_cells", "infinite_cells",
        (F.col("row_count") - F.col("_keys")).cast("long").alias("duplicate_keys"),
        ((F.col("row_count") > 0) & F.lit(not missing)).alias("passed"),
    )


def table_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One validation row per history table, written before the run is allowed to fail on it."""
    from fleetspark.session import scratch_path
    from fleetspark.sources.sinks import write_table

    rows = [quality_row(read_table(spark, tables_dir, t), t) for t in HISTORY_TABLES]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    path = write_table(out, f"{out_dir or scratch_path(spark, 'quality')}/report")
    report = spark.read.parquet(path)
    enforce(report)
    return report


def enforce(report: DataFrame) -> None:
    """Warn on nulls, infinities and repeats; raise when any table failed."""
    rows = report.collect()
    for r in rows:
        if r["null_cells"] or r["infinite_cells"] or r["duplicate_keys"]:
            log.warning("%s: %d null, %d infinite cells, %d repeated keys", r["table_name"], r["null_cells"],
                        r["infinite_cells"], r["duplicate_keys"])
    failed = [r["table_name"] for r in rows if not r["passed"]]
    if failed:
        raise TableValidationError(f"tables failed validation: {failed}")
