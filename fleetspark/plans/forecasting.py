"""Remaining-life jobs: reading-level regressors, the window forecaster and its reports."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators import maintenance as mnt
from fleetspark.operators import metrics
from fleetspark.operators import models as mdl
from fleetspark.operators import sequences
from fleetspark.operators.boosting import fit_boosted_trees_with_history
from fleetspark.operators.common import with_position
from fleetspark.operators.models import ModelSettings
from fleetspark.operators.scaling import MinMaxRanges
from fleetspark.operators.windows import with_rul
from fleetspark.session import scratch_path
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import readings, truth

log = logging.getLogger(__name__)

#: Sensors shown beside the forecasts of a trend table.
TREND_SENSORS = ("sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8")


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.training_rows(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def _test_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.last_readings(readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS))


def _save_pipeline(spark: SparkSession, model, name: str, out_dir: str | None) -> str:
    """Save a fitted pipeline with its ordered feature list and label cap."""
    path = out_dir or scratch_path(spark, name)
    model.write().overwrite().save(f"{path}/pipeline")
    ModelSettings(list(spec.SIGNAL_SENSORS)).save(spark, f"{path}/settings")
    return path


def rul_random_forest(spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 15,
                      out_dir: str | None = None) -> DataFrame:
    """Forest of 100 depth-15 trees on every training reading; forecast at each test unit's last reading."""
    model = mdl.fit_random_forest(_train(spark, tables_dir), num_trees=num_trees, max_depth=max_depth)
    _save_pipeline(spark, model, "rul-forest", out_dir)
    return mdl.predict_clipped(model, _test_last(spark, tables_dir))


def rul_gradient_boosting(spark: SparkSession, tables_dir: str, max_iter: int = 200,
                          out_dir: str | None = None) -> DataFrame:
    """200 boosted depth-5 trees (rate 0.1) on every training reading."""
    model = mdl.fit_boosted_trees(_train(spark, tables_dir), max_iter=max_iter)
    _save_pipeline(spark, model, "rul-boosting", out_dir)
    return mdl.predict_clipped(model, _test_last(spark, tables_dir))


def rul_kernel_regression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gaussian-kernel regression through random Fourier features on every training reading.

    Ranges come from finite values and missing cells become 0 after scaling: a
    raw 0 would squeeze all real readings into a sliver of the range.
    """
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    model = mdl.FourierKernelRegression().fit(with_rul(train, name="label"))
    model.save(spark, out_dir or scratch_path(spark, "rul-kernel"))
    last = readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS).groupBy(spec.UNIT).agg(
        F.max_by(F.struct(*spec.SIGNAL_SENSORS), spec.CYCLE).alias("last"))
    return model.predict(last.select(spec.UNIT, "last.*"))


def sensor_importance(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The sensors with the highest impurity importance in a 100-tree, depth-10 forest."""
    model = mdl.fit_random_forest(_train(spark, tables_dir), num_trees=100, max_depth=10)
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(((spec.SIGNAL_SENSORS[i], float(v)) for i, v in enumerate(imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, s, v) for i, (s, v) in enumerate(rows[:top])],
                                 "rank int, sensor string, importance double")


def model_save_and_reload(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit the forest, save it with its settings, reload both in a new session and compare forecasts."""
    path = path or scratch_path(spark, "rul-forest")
    model = mdl.fit_random_forest(_train(spark, tables_dir))
    model.write().overwrite().save(f"{path}/pipeline")
    ModelSettings(list(spec.SIGNAL_SENSORS)).save(spark, f"{path}/settings")
    from pyspark.ml import PipelineModel

    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(f"{path}/pipeline")
    settings = ModelSettings.load(fresh, f"{path}/settings")
    last = _test_last(spark, tables_dir)
    before = mdl.predict_clipped(model, last).withColumnRenamed("predicted_rul", "predicted_before")
    after = mdl.predict_clipped(loaded, last).withColumnRenamed("predicted_rul", "predicted_after")
    return before.join(after, spec.UNIT).select(
        spec.UNIT, "predicted_before", "predicted_after",
        F.lit(len(settings.features)).cast("int").alias("feature_count"),
        F.lit(settings.label_cap).cast("int").alias("label_cap"))


# ---- unit split and windows --------------------------------------------------------------

def holdout_split(units: DataFrame, seed: int = spec.SEED, share: float = 0.2) -> DataFrame:
    """Seeded split of whole units: exactly ceil(share * n) go to 'validation'.

    Units are ordered by a seeded hash of their id, so membership depends only
    on the seed and the set of units, not on partitioning or row order.
    """
    distinct = units.select(spec.UNIT).distinct()
    n = distinct.count()
    if n < 2:
        raise ValueError(f"a unit split needs at least 2 units, got {n}")
    held = math.ceil(share * n)
    order = [F.xxhash64(F.lit(seed), F.col(spec.UNIT)), F.col(spec.UNIT)]
    ranked = with_position(distinct, order, "_pos")
    return ranked.select(spec.UNIT, F.when(F.col("_pos") <= held, "validation").otherwise("train").alias("split"))


def smallest_share(rows: DataFrame, keys: list[str], share: float, seed: int = spec.SEED) -> Column:
    """True for exactly ceil(share * n) of the n ``rows``, drawn by a seeded hash of their ``keys``, which must be distinct.

    Rows are counted per range of hashes; only the range that holds the limit is
    ordered.  The draw depends on the seed and the keys alone.
    """
    h = F.xxhash64(F.lit(seed), *keys)
    span, place = F.shiftright(h, 48), F.struct(h.alias("h"), *keys)
    counts = sorted(map(tuple, rows.groupBy(span.alias("span")).count().collect()))
    left = math.ceil(round(share * sum(n for _, n in counts), 6))
    if not left:
        return F.lit(False)
    for at, n in counts:
        if left <= n:
            break
        left -= n
    limit = rows.filter(span == at).select(place.alias("p")).orderBy("p").offset(left - 1).first().p
    types = {f.name: f.dataType for f in rows.select(*keys).schema}
    return place <= F.struct(F.lit(limit.h).alias("h"), *[F.lit(limit[k]).cast(types[k]).alias(k) for k in keys])


def split_leakage_check(spark: SparkSession, tables_dir: str, seed: int = spec.SEED, rounds: int = 15) -> DataFrame:
    """Held-out accuracy of one forecaster under two splits: random windows, and whole units.

    Overlapping windows of one unit are almost alike, so held-out windows drawn
    at random look easier than units never seen.  Units without a full window
    are left out.  Neither model stops by its held-out windows.
    """
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    long_units = train.groupBy(spec.UNIT).count().filter(F.col("count") >= spec.SEQUENCE_LENGTH)
    split = holdout_split(long_units, seed)
    learned = train.join(split.filter("split = 'train'"), spec.UNIT, "left_semi")
    fc = mdl.WindowForecaster(MinMaxRanges.fit(learned, spec.SIGNAL_SENSORS), None, ModelSettings(list(spec.SIGNAL_SENSORS)))
    label = F.least(F.col("_last") - F.col(spec.CYCLE), F.lit(spec.MAX_RUL)).cast("double")
    windows = fc.sample_windows(train, pad_short=False).join(split, spec.UNIT).select(
        *spec.KEYS, "features", label.alias("label"), (F.col("split") == "validation").alias("unit"))
    out_dir = scratch_path(spark, "split-leakage")
    windows = spark.read.parquet(write_table(windows, f"{out_dir}/windows"))
    held = {"window": smallest_share(windows, list(spec.KEYS), 0.2, seed), "unit": F.col("unit")}
    found = []
    for name, out in held.items():
        fc.model, _ = fit_boosted_trees_with_history(windows.filter(~out).withColumn("is_validation", F.lit(False)), list(spec.KEYS),
                                                     max_rounds=rounds, patience=rounds, seed=seed)
        found.append(fc.predict(windows.filter(out)).select(F.lit(name).alias("split"), "label", "predicted_rul"))
    scores = metrics.regression_metrics(found[0].union(found[1]), "label", "predicted_rul", "split")
    return scores.select("split", F.lit(windows.count()).cast("long").alias("windows"), "samples", "mae", "rmse", "r2")


def unit_holdout_split(spark: SparkSession, tables_dir: str, seed: int = spec.SEED) -> DataFrame:
    return holdout_split(readings(spark, tables_dir, "train_cycles", columns=[], clean=False), seed)


def sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping 30-reading windows of every training unit, labelled by capped remaining life."""
    return sequences.sequence_windows(readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS))


def last_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final 30-reading window of every test unit."""
    return sequences.last_windows(readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS))


# ---- window forecaster -------------------------------------------------------------------

def train_window_forecaster(spark: SparkSession, tables_dir: str, seed: int = spec.SEED):
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    split = holdout_split(train, seed)
    return mdl.fit_window_forecaster(train, split, seed=seed) + (split,)


def fit_rul_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of the window forecaster on whole validation units.

    The model, its settings, the loss per boosting round on both sides and the
    held-out unit list are written under ``out_dir``.
    """
    paths = run_rul_training(spark, tables_dir, out_dir)
    return spark.read.parquet(paths["metrics"])


def run_rul_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Fit the forecaster, save it, and write held-out metrics, the loss per iteration and the held-out units."""
    out_dir = out_dir or scratch_path(spark, "rul-training")
    fc, scored, data, split = train_window_forecaster(spark, tables_dir)
    fc.save(spark, f"{out_dir}/model")
    m = metrics.regression_metrics(scored.withColumn("model", F.lit("validation")), "label", "predicted_rul", "model")
    history = spark.createDataFrame(fc.history, "iteration int, loss double, mae double, val_loss double, val_mae double")
    paths = {"model": f"{out_dir}/model", "metrics": write_table(m, f"{out_dir}/metrics"),
             "history": write_table(history, f"{out_dir}/history"),
             "held_out_units": write_table(split.filter(F.col("split") == "validation"), f"{out_dir}/held_out_units")}
    data.unpersist()
    return paths


def training_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Squared and absolute error of the window forecaster after every training round, on learned and held-out windows.

    Shows where learning stops to pay off; rounds after the best one are there
    too, though the saved model leaves their trees out.
    """
    return spark.read.parquet(run_rul_training(spark, tables_dir, out_dir)["history"])


def forecast_rul_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every test unit from its last 30 readings; attach truth, confidence, risk, urgency and errors.

    The forecaster is trained and saved, then loaded to forecast; forecasts
    are validated and written with their metrics and the per-cycle trajectory.
    """
    out_dir = out_dir or scratch_path(spark, "rul-batch")
    trained = run_rul_training(spark, tables_dir, f"{out_dir}/training")
    paths = run_forecast(spark, tables_dir, trained["model"], f"{out_dir}/forecast", trajectory=True)
    return spark.read.parquet(paths["forecasts"]).select(
        spec.UNIT, "dataset", "actual_rul", "predicted_rul", "confidence", "risk_category", "maintenance_urgency",
        "error", "abs_error")


def validate_predictions(forecasts: DataFrame, col: str = "predicted_rul", lo: float = 0.0, hi: float = 200.0) -> dict:
    """Fail when there are no forecasts or any is NaN/null; warn on values outside [lo, hi]."""
    row = forecasts.agg(F.count("*").alias("n"),
                        F.count_if(F.col(col).isNull() | F.isnan(col)).alias("bad"),
                        F.count_if((F.col(col) < lo) | (F.col(col) > hi)).alias("out")).first()
    if row["n"] == 0 or row["bad"] > 0:
        raise ValueError(f"invalid forecasts: {row['n']} rows, {row['bad']} missing")
    if row["out"]:
        log.warning("%d forecasts outside [%s, %s]", row["out"], lo, hi)
    return row.asDict()


def rul_trajectory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A forecast at every full 30-reading window of each test unit with truth, beside the actual life.

    The trajectory table is written under ``out_dir`` and read back.
    """
    out_dir = out_dir or scratch_path(spark, "rul-trajectory")
    fc, _, data, _ = train_window_forecaster(spark, tables_dir)
    t = truth(spark, tables_dir)
    test = readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS).join(t.select(spec.UNIT),
                                                                                       spec.UNIT, "left_semi")
    pred = fc.predict(fc.sample_windows(test, pad_short=False))
    out = pred.join(t, spec.UNIT)
    actual = (F.col("rul") + F.col("_last") - F.col(spec.CYCLE)).cast("double")
    traj = out.select(spec.UNIT, spec.CYCLE, "predicted_rul", actual.alias("actual_rul"),
                      (F.col("predicted_rul") - actual).alias("error"))
    write_table(traj, f"{out_dir}/trajectory")
    data.unpersist()
    return spark.read.parquet(f"{out_dir}/trajectory")


def training_rul_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A forecast at every window of every training unit, with risk columns and the reading behind it.

    Settings stay as they are, five sensors are scaled to their range in the
    training histories, and missing cells are 0.  The table and the trend
    statistics per unit are written under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "rul-trends")
    fc, _, data, _ = train_window_forecaster(spark, tables_dir)
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SETTINGS + spec.SIGNAL_SENSORS)
    ranges = MinMaxRanges.fit(train, TREND_SENSORS)
    shown = train.withColumns({f"_shown_{c}": F.coalesce(ranges.column(c), F.lit(0.0)) for c in TREND_SENSORS}
                              | {f"_shown_{c}": F.coalesce(c, F.lit(0.0)) for c in spec.SETTINGS})
    values = [f"_shown_{c}" for c in spec.SETTINGS + TREND_SENSORS]
    pred = fc.predict(fc.sample_windows(shown, carry=values)).withColumn(
        "actual_rul", F.least(F.col("_last") - F.col(spec.CYCLE), F.lit(spec.MAX_RUL)).cast("double"))
    trends = mnt.forecast_columns(pred).select(
        *spec.KEYS, "predicted_rul", "actual_rul", "confidence", "risk_category", "maintenance_urgency", "error",
        "abs_error", *[F.col(v).alias(v.removeprefix("_shown_")) for v in values])
    trends = spark.read.parquet(write_table(trends, f"{out_dir}/trends"))
    write_table(metrics.rul_trend_stats(trends), f"{out_dir}/unit_trends")
    data.unpersist()
    return trends


def run_forecast(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str | None = None,
                 trajectory: bool = True) -> dict[str, str]:
    """Load a saved forecaster, write forecasts, their metrics and optionally the per-cycle trajectory."""
    out_dir = out_dir or scratch_path(spark, "rul-forecast")
    fc = mdl.WindowForecaster.load(spark, model_path)
    test = readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS)
    pred = fc.predict(fc.last_window_rows(test)).select(spec.UNIT, "predicted_rul")
    actual = truth(spark, tables_dir).select(spec.UNIT, F.col("rul").cast("double").alias("actual_rul"))
    fcols = mnt.forecast_columns(pred.join(actual, spec.UNIT, "left")).withColumn("dataset", F.lit("test")).select(
        spec.UNIT, "dataset", "actual_rul", "predicted_rul", "confidence", "risk_category", "maintenance_urgency",
        "error", "abs_error")
    write_table(fcols, f"{out_dir}/forecasts")
    fcols = spark.read.parquet(f"{out_dir}/forecasts")
    validate_predictions(fcols)
    paths = {"forecasts": f"{out_dir}/forecasts",
             "metrics": write_table(metrics.regression_metrics(
                 fcols.filter(F.col("actual_rul").isNotNull()).withColumn("model", F.lit("test")),
                 "actual_rul", "predicted_rul", "model"), f"{out_dir}/metrics")}
    if trajectory:
        known = test.join(actual.select(spec.UNIT), spec.UNIT, "left_semi")
        traj = fc.predict(fc.sample_windows(known, pad_short=False)).select(spec.UNIT, spec.CYCLE, "predicted_rul")
        paths["trajectory"] = write_table(traj, f"{out_dir}/trajectory")
    return paths
