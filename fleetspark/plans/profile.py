"""Profiling jobs over the run-to-failure and cut histories.

Each job takes the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions.numeric import clip, finite
from fleetspark.operators import flags, stats
from fleetspark.operators import windows as win
from fleetspark.operators.scaling import MinMaxRanges
from fleetspark.session import scratch_path
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import read_csv_table, read_table, readings, truth

SPLITS = (("train", "train_cycles"), ("test", "test_cycles"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, units, columns, missing cells and unit lengths per split."""
    parts = []
    for split, table in SPLITS:
        df = readings(spark, tables_dir, table, clean=False)
        missing = sum((F.col(c).isNull() | F.isnan(c)).cast("long") for c in spec.MEASUREMENTS)
        per_unit = df.groupBy(spec.UNIT).agg(F.count("*").alias("n"), F.sum(missing).alias("miss"))
        parts.append(per_unit.agg(
            F.lit(split).alias("split"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count("*").cast("long").alias("units"),
            F.lit(len(spec.REQUIRED_COLUMNS)).cast("long").alias("columns"),
            F.coalesce(F.sum("miss"), F.lit(0)).cast("long").alias("missing_cells"),
            F.min("n").cast("long").alias("min_cycles"),
            F.max("n").cast("long").alias("max_cycles"),
            F.avg("n").alias("mean_cycles"),
        ))
    return parts[0].unionByName(parts[1])


def sensor_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe(readings(spark, tables_dir, "train_cycles"))


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    return stats.approx_quantiles(readings(spark, tables_dir, "train_cycles"), accuracy=accuracy)


def low_variance_columns(spark: SparkSession, tables_dir: str, threshold: float = 1e-4) -> DataFrame:
    return stats.low_variance(readings(spark, tables_dir, "train_cycles"), threshold=threshold)


def sensor_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation_matrix(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def target_correlation(spark: SparkSession, tables_dir: str, cap: int = spec.MAX_RUL) -> DataFrame:
    df = win.with_rul(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS), cap)
    return stats.target_correlation(df, "rul")


def unit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.unit_summary(readings(spark, tables_dir, "train_cycles", columns=[]))


def lifespan_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    raw = read_table(spark, tables_dir, "train_cycles").select(spec.UNIT, spec.CYCLE)
    life = raw.groupBy(spec.UNIT).agg(F.max(spec.CYCLE).alias("lifespan"))
    return stats.histogram(life, "lifespan", bins)


def cycle_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cycle_bands(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def health_state_counts(spark: SparkSession, tables_dir: str, cap: int = spec.MAX_RUL) -> DataFrame:
    return stats.health_state_counts(win.with_rul(readings(spark, tables_dir, "train_cycles", columns=[]), cap))


def sensor_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_stats(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def _test_unit_life(spark: SparkSession, tables_dir: str, cap: int) -> DataFrame:
    """Per test unit with truth: distinct readings and lowest capped remaining life.

    The lowest per-reading life ``min(truth + last - cycle, cap)`` is reached
    at the unit's last cycle, so one aggregate by unit gives it.
    """
    per_unit = readings(spark, tables_dir, "test_cycles", columns=[]).groupBy(spec.UNIT).agg(
        F.count("*").alias("n"), F.max(spec.CYCLE).alias("last"))
    joined = per_unit.join(truth(spark, tables_dir), spec.UNIT, "inner")
    return joined.withColumn("min_rul", F.least(F.col("rul") + F.col("last") - F.col("last"), F.lit(cap)))


def fleet_overview(spark: SparkSession, tables_dir: str, cap: int = spec.MAX_RUL,
                   near_failure: int = 30) -> DataFrame:
    u = _test_unit_life(spark, tables_dir, cap)
    return u.agg(F.count("*").cast("long").alias("units"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("readings"),
                 F.avg(F.col("min_rul").cast("double")).alias("mean_min_rul"),
                 F.count_if(F.col("min_rul") < near_failure).cast("long").alias("units_below_30"))


FINAL_BANDS = ("Critical", "Warning", "Fair", "Healthy")


def final_rul_status(spark: SparkSession, tables_dir: str, cap: int = spec.MAX_RUL) -> DataFrame:
    u = _test_unit_life(spark, tables_dir, cap)
    pct = clip(F.col("min_rul").cast("double") / F.lit(float(cap)) * F.lit(100.0), 0, 100)
    band = (F.when((pct >= 0) & (pct <= 20), "Critical").when((pct > 20) & (pct <= 50), "Warning")
            .when((pct > 50) & (pct <= 80), "Fair").when((pct > 80) & (pct <= 100), "Healthy"))
    counts = u.groupBy(band.alias("band")).agg(F.count("*").cast("long").alias("units"))
    frame = stats.states_frame(spark, FINAL_BANDS, "band")
    return (frame.join(counts, "band", "left")
            .select("band", F.coalesce("units", F.lit(0)).cast("long").alias("units"), "_order")
            .orderBy("_order").drop("_order"))


def zscore_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.zscore_flags(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def iqr_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flags.iqr_flags(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def approx_iqr_flags(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    return flags.iqr_flags(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS),
                           approx_accuracy=accuracy)


def attach_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test unit with readings, its last cycle and true remaining life (null without truth)."""
    units = read_table(spark, tables_dir, "test_cycles").groupBy(spec.UNIT).agg(
        F.max(spec.CYCLE).cast("long").alias("last_cycle"))
    return units.join(truth(spark, tables_dir).select(spec.UNIT, F.col("rul").cast("long").alias("actual_rul")),
                      spec.UNIT, "left")


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unit with the latest finite value of every column."""
    df = read_table(spark, tables_dir, "train_cycles")
    cols = [F.max_by(finite(c), F.when(finite(c).isNotNull(), F.col(spec.CYCLE))).alias(c)
            for c in spec.MEASUREMENTS]
    return df.groupBy(spec.UNIT).agg(F.max(spec.CYCLE).cast("long").alias(spec.CYCLE), *cols)


def clean_non_finite_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting and sensor made finite: null, NaN and infinities become 0.0; rows kept as they are."""
    df = read_table(spark, tables_dir, "train_cycles")
    return df.select(spec.UNIT, spec.CYCLE,
                     *[F.coalesce(finite(c), F.lit(0.0)).alias(c) for c in spec.MEASUREMENTS])


def unit_timeline(spark: SparkSession, tables_dir: str, units=None, lo: int = 1, hi: int = 250,
                  sensors=("sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_11")) -> DataFrame:
    """Chosen sensors of chosen units over a cycle range, in cycle order.

    Default units: 1000000 and the smallest other engine_id in the table.  The
    unit and cycle filters sit below the de-duplication, so Parquet statistics
    prune the scan.
    """
    raw = read_table(spark, tables_dir, "train_cycles")
    if units is None:
        first = 1000000
        other = raw.filter(F.col(spec.UNIT) != first).agg(F.min(spec.UNIT).alias("u")).first()["u"]
        units = [first] + ([other] if other is not None else [])
    sel = raw.filter(F.col(spec.UNIT).isin(list(units)) & F.col(spec.CYCLE).between(lo, hi))
    sel = sel.select(spec.UNIT, spec.CYCLE, *sensors).dropDuplicates([spec.UNIT, spec.CYCLE])
    return sel.select(spec.UNIT, spec.CYCLE, *[finite(c).alias(c) for c in sensors]).orderBy(spec.UNIT, spec.CYCLE)


def minmax_scale_sensors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signal sensors of test readings scaled to the training range (fitted once on train, kept for reuse)."""
    from fleetspark.session import scratch_path

    ranges = MinMaxRanges.fit(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))
    ranges.save(spark, f"{out_dir or scratch_path(spark, 'ranges')}/ranges")
    test = readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS)
    return ranges.transform(test).select(spec.UNIT, spec.CYCLE, *spec.SIGNAL_SENSORS)


def csv_table_exchange(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the training histories as CSV with a header, and read keys, settings and signal sensors back."""
    path = write_table(read_table(spark, tables_dir, "train_cycles"), path or scratch_path(spark, "train-csv"), "csv")
    return read_csv_table(spark, path, {**dict.fromkeys(spec.KEYS, "long"),
                                        **dict.fromkeys(spec.SETTINGS + spec.SIGNAL_SENSORS, "double")})
