"""Scalers fitted on training readings and applied unchanged to later data.

Fitted parameters are small tables (one row per sensor, or per regime and
sensor) that can be saved as Parquet and reloaded, so the same scaling is
reused by batch scoring, streaming and models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators.common import fitted_row


class MinMaxRanges:
    """Per-column minimum and maximum of finite training values.

    ``(x - lo)/(hi - lo)`` without clipping; a constant column divides by 1.
    Unlike MLlib's MinMaxScaler, a constant column maps to 0, not 0.5.
    """

    def __init__(self, ranges: dict[str, tuple[float | None, float | None]]):
        self.ranges = dict(ranges)

    @property
    def columns(self) -> list[str]:
        return list(self.ranges)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS) -> "MinMaxRanges":
        row = fitted_row(df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns],
                                *[F.max(c).alias(f"{c}__hi") for c in columns]))
        return cls({c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in columns})

    def column(self, c: str):
        lo, hi = self.ranges[c]
        if lo is None:
            return F.lit(None).cast("double")
        div = (hi - lo) if hi != lo else 1.0
        return (F.col(c) - F.lit(float(lo))) / F.lit(float(div))

    def transform(self, df: DataFrame, fill: float | None = None) -> DataFrame:
        """Scale the fitted columns in place; ``fill`` replaces nulls after scaling."""
        cols = {}
        for c in self.columns:
            v = self.column(c)
            cols[c] = F.coalesce(v, F.lit(float(fill))) if fill is not None else v
        return df.withColumns(cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, lo, hi) for c, (lo, hi) in self.ranges.items()]
        return spark.createDataFrame(rows, "column_name string, lo double, hi double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "MinMaxRanges":
        rows = df.orderBy("column_name").collect()
        return cls({r["column_name"]: (r["lo"], r["hi"]) for r in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        # Keep the fitted column order explicit.
        self.to_frame(spark).withColumn("position", F.monotonically_increasing_id()).coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxRanges":
        rows = spark.read.parquet(path).orderBy("position").collect()
        return cls({r["column_name"]: (r["lo"], r["hi"]) for r in rows})
