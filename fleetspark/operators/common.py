"""Small shared steps: attaching fitted statistics to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import scratch_path


def fitted_row(stats: DataFrame) -> dict:
    """Collect a global (ungrouped) aggregate: one row of a fixed, small width.

    Fitted statistics are the only values that reach the driver; they come back
    as literals, so the apply step stays a narrow projection with no join.
    """
    rows = stats.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected a one-row statistics table, got {len(rows)} rows")
    return rows[0].asDict()


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a one-row statistics table to every row of ``df``, as typed literals."""
    values = fitted_row(stats)
    types = {f.name: f.dataType for f in stats.schema.fields}
    return df.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


def with_position(df: DataFrame, order: list, name: str = "position", start: int = 1,
                  dtype: str = "long") -> DataFrame:
    """Number rows 1..n in a total order without moving them into one task.

    Rows are written in sorted ranges; each range numbers its own rows and adds
    the count of all ranges before it.  Only one count per range meets in a task.
    """
    path = scratch_path(df.sparkSession, "ranges")
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    rows = df.sparkSession.read.schema(ranged.schema).parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before") + F.lit(start - 1)
    return rows.join(offsets, "_range").withColumn(name, place.cast(dtype)).drop("_range", "_before")
