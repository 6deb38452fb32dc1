"""Anomaly scores to unit health, and the life-position degradation index.

Inputs are reading-level DataFrames keyed by (engine_id, cycle).  Everything
is a partial-plus-final aggregate by unit or a single window over the unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions import rules
from fleetspark.functions.numeric import round_half_even
from fleetspark.operators import segments as sg
from fleetspark.operators.common import attach_stats


def normalize_scores(df: DataFrame, raw_col: str = "anomaly_score_raw",
                     out_col: str = "anomaly_score_norm") -> DataFrame:
    """``(max - raw)/(max - min)`` over the whole batch, so 1 is most anomalous.

    All 0 when the batch range is 0; null raw stays null.  The batch range is
    one two-value aggregate, attached as literals.
    """
    rng = df.agg(F.max(raw_col).alias("_hi"), F.min(raw_col).alias("_lo"))
    joined = attach_stats(df, rng)
    span = F.col("_hi") - F.col("_lo")
    norm = (F.when(F.col(raw_col).isNull(), F.lit(None).cast("double"))
            .when(span == 0, F.lit(0.0))
            .otherwise((F.col("_hi") - F.col(raw_col)) / span))
    return joined.withColumn(out_col, norm).drop("_hi", "_lo")


def with_severity(df: DataFrame, score_col: str = "anomaly_score_norm",
                  warning: float = spec.WARNING_THRESHOLD,
                  critical: float = spec.CRITICAL_THRESHOLD) -> DataFrame:
    return df.withColumn("severity", rules.severity(F.col(score_col), warning, critical))


def unit_health(scored: DataFrame, score_col: str = "anomaly_score_norm",
                count_threshold: float = spec.WARNING_THRESHOLD) -> DataFrame:
    """Per unit: mean, max and sample std of its scores, high-score count, health and status.

    Worst units first; a unit without any score has null statistics, count 0,
    null health and status Critical.
    """
    s = F.col(score_col)
    # The mean is summed exactly in decimals so that health, rounded from it,
    # does not depend on the order in which partitions are added.
    agg = scored.groupBy(spec.UNIT).agg(
        F.avg(s.cast("decimal(38,18)")).cast("double").alias("mean_anomaly_score"),
        F.max(s).alias("max_anomaly_score"),
        F.stddev_samp(s).alias("std_anomaly_score"),
        F.count_if(s >= F.lit(float(count_threshold))).cast("long").alias("anomaly_count"),
    )
    h = rules.health_score(F.col("mean_anomaly_score"))
    out = agg.withColumn("health_score", h).withColumn("health_status", rules.health_status(F.col("health_score")))
    return out.select(
        spec.UNIT, "mean_anomaly_score", "max_anomaly_score", "std_anomaly_score",
        "anomaly_count", "health_score", "health_status",
    ).orderBy(F.col("health_score").asc_nulls_last(), F.col(spec.UNIT))


def health_index(readings: DataFrame) -> DataFrame:
    """Per reading: position in the unit's observed life, its step and the late-life flag.

    ``health_index = (cycle - lo)/max(hi - lo, 1)``; ``degradation_rate`` is its
    first difference in cycle order (0 on the first row).  Both use the unit's
    last cycle, so they look ahead.  The previous reading comes from a
    one-row halo per segment, so long units are split over tasks.
    """
    framed = sg.segmented(sg.positions(readings.select(*sg.with_block(readings, spec.UNIT, spec.CYCLE))), 1)
    lo, hi = F.col("_lo"), F.col("_hi")
    span = F.greatest(hi - lo, F.lit(1)).cast("double")
    prev = F.lag(spec.CYCLE, 1).over(sg.seg_window())
    hi_idx = (F.col(spec.CYCLE) - lo).cast("double") / span
    rate = F.when(prev.isNull(), F.lit(0.0)).otherwise((F.col(spec.CYCLE) - prev).cast("double") / span)
    late = F.when(F.col(spec.CYCLE).cast("double") >= F.lit(0.7) * hi.cast("double"), 1).otherwise(0)
    out = framed.select(spec.UNIT, spec.CYCLE, "_halo", hi_idx.alias("health_index"), rate.alias("degradation_rate"),
                        late.cast("int").alias("late_life_flag"))
    return out.filter(~F.col("_halo")).drop("_halo")


def degradation_summary(readings: DataFrame, places: int = 12) -> DataFrame:
    """Per unit: mean, largest and latest step of the health index, rounded to ``places``."""
    steps = health_index(readings)
    agg = steps.groupBy(spec.UNIT).agg(
        F.avg("degradation_rate").alias("degradation_rate"),
        F.max("degradation_rate").alias("max_degradation_rate"),
        F.max_by("degradation_rate", spec.CYCLE).alias("latest_degradation_rate"),
    )
    return agg.select(
        spec.UNIT,
        *[round_half_even(F.col(c), places).alias(c)
          for c in ("degradation_rate", "max_degradation_rate", "latest_degradation_rate")],
    )


def latest_severity_counts(scored: DataFrame) -> DataFrame:
    """Units counted by the severity of the reading at their highest cycle."""
    last = scored.groupBy(spec.UNIT).agg(F.max_by("severity", spec.CYCLE).alias("severity"))
    return last.groupBy("severity").agg(F.count("*").cast("long").alias("units"))


def flagged_readings(scored: DataFrame, score_col: str = "anomaly_score_norm") -> DataFrame:
    """Readings of Warning or Critical severity, for anomaly timelines."""
    return (scored.filter(F.col("severity").isin("Warning", "Critical") & F.col(score_col).isNotNull())
            .select(spec.UNIT, spec.CYCLE, F.col(score_col).alias("anomaly_score_norm"), "severity"))


def anomaly_summary(scored: DataFrame, health: DataFrame, score_col: str = "anomaly_score_norm",
                    anomaly_threshold: float = spec.WARNING_THRESHOLD) -> DataFrame:
    """One row: readings, counts per severity, anomaly count and rate, mean score and health, worst unit."""
    s = F.col(score_col)
    batch = scored.agg(
        F.count("*").cast("long").alias("readings"),
        F.count_if(F.col("severity") == "Normal").cast("long").alias("normal"),
        F.count_if(F.col("severity") == "Warning").cast("long").alias("warning"),
        F.count_if(F.col("severity") == "Critical").cast("long").alias("critical"),
        F.count_if(s >= F.lit(float(anomaly_threshold))).cast("long").alias("anomalies"),
        F.avg(s).alias("mean_score"),
    )
    worst = health.agg(
        F.avg("health_score").alias("mean_health"),
        F.min_by(spec.UNIT, F.when(F.col("health_score").isNotNull(),
                                    F.struct(F.col("health_score"), F.col(spec.UNIT)))).alias("worst_unit"),
        F.min("health_score").alias("worst_health"),
    )
    return attach_stats(batch, worst).select(
        "readings", "normal", "warning", "critical", "anomalies",
        F.try_divide(F.col("anomalies").cast("double"), F.col("readings").cast("double")).alias("anomaly_rate"),
        "mean_score", "mean_health", "worst_unit", "worst_health",
    )


def worst_health_units(scored: DataFrame, n: int = 3, score_col: str = "anomaly_score_norm",
                       extra_cols: tuple[str, ...] = ("sensor_4",)) -> DataFrame:
    """Every scored reading of the n units with the lowest health, for drill-down.

    The n worst units are a global top-k (at most n rows), so the join back
    to the readings broadcasts a table of known, tiny size.
    """
    health = unit_health(scored, score_col=score_col).filter(F.col("health_score").isNotNull())
    order = [F.col("health_score").asc(), F.col(spec.UNIT).asc()]
    worst = (health.orderBy(*order).limit(n)
             .withColumn("health_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
             .select(spec.UNIT, "health_rank", "health_score"))
    rows = scored.join(F.broadcast(worst), spec.UNIT, "inner")
    return rows.select(spec.UNIT, "health_rank", "health_score", spec.CYCLE,
                       F.col(score_col).alias("anomaly_score_norm"), *extra_cols)
