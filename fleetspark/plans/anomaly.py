"""Anomaly jobs: fit the isolation forest on training readings, score batches, compare detectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions import rules
from fleetspark.operators import health as health_ops
from fleetspark.operators.isolation_forest import IsolationForest, IsolationForestModel
from fleetspark.operators.stats import HEALTH_STATES, health_state, states_frame
from fleetspark.operators.windows import with_rul
from fleetspark.session import scratch_path
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import readings

log = logging.getLogger(__name__)

SCORED_COLUMNS = (spec.UNIT, spec.CYCLE, "anomaly_score_raw", "anomaly_pred", "anomaly_score_norm",
                  "is_anomaly", "severity")


def fit_detector(spark: SparkSession, tables_dir: str, n_trees: int = 200, seed: int = spec.SEED) -> IsolationForestModel:
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    return IsolationForest(spec.SIGNAL_SENSORS, n_trees=n_trees, seed=seed).fit(train)


def scored_readings(model: IsolationForestModel, df: DataFrame) -> DataFrame:
    """Raw score, prediction, batch-normalised score, flag and severity for every reading."""
    # Scores are kept (keys and two doubles per reading) so the batch range and
    # the output read them once instead of re-running the forest.
    raw = model.score(df).select(spec.UNIT, spec.CYCLE, "anomaly_score_raw").persist()
    out = raw.select(spec.UNIT, spec.CYCLE, "anomaly_score_raw",
                     F.when(F.col("anomaly_score_raw") < 0, -1).otherwise(1).cast("int").alias("anomaly_pred"))
    out = health_ops.normalize_scores(out)
    out = out.withColumn("is_anomaly", F.when(F.col("anomaly_pred") == -1, 1).otherwise(0).cast("int"))
    return health_ops.with_severity(out).select(*SCORED_COLUMNS)


def fit_anomaly_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on training readings, save the model, and write and return the scored training readings.

    The unit health table is written beside them.
    """
    paths = run_anomaly_training(spark, tables_dir, out_dir)
    return spark.read.parquet(paths["scored"])


def score_anomalies_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test histories with the detector fitted once on training readings.

    The detector is fitted and saved once, then loaded for scoring; scored
    readings, unit health and a run summary are written.
    """
    out_dir = out_dir or scratch_path(spark, "anomaly-batch")
    model = fit_detector(spark, tables_dir)
    model.save(spark, f"{out_dir}/model")
    paths = run_anomaly_scoring(spark, tables_dir, f"{out_dir}/model", f"{out_dir}/scoring")
    return spark.read.parquet(paths["scored"])


def run_anomaly_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Fit, save the model, write scored training readings and unit health."""
    out_dir = out_dir or scratch_path(spark, "anomaly-training")
    model = fit_detector(spark, tables_dir)
    model.save(spark, f"{out_dir}/model")
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    scored = scored_readings(model, train).persist()
    paths = {"model": f"{out_dir}/model",
             "scored": write_table(scored, f"{out_dir}/scored_readings"),
             "health": write_table(health_ops.unit_health(scored), f"{out_dir}/unit_health")}
    scored.unpersist()
    return paths


def run_anomaly_scoring(spark: SparkSession, tables_dir: str, model_path: str,
                        out_dir: str | None = None) -> dict[str, object]:
    """Load a saved detector, score the test histories, write scores, health and a run summary."""
    out_dir = out_dir or scratch_path(spark, "anomaly-scoring")
    model = IsolationForestModel.load(spark, model_path)
    test = readings(spark, tables_dir, "test_cycles", columns=spec.SIGNAL_SENSORS)
    scored = scored_readings(model, test)
    write_table(scored, f"{out_dir}/scored_readings")
    scored = spark.read.parquet(f"{out_dir}/scored_readings")
    health = health_ops.unit_health(scored)
    write_table(health, f"{out_dir}/unit_health")
    summary = health_ops.anomaly_summary(scored, spark.read.parquet(f"{out_dir}/unit_health"))
    write_table(summary, f"{out_dir}/summary")
    log.info("anomaly scoring summary: %s", summary.first())
    return {"scored": f"{out_dir}/scored_readings", "health": f"{out_dir}/unit_health", "summary": f"{out_dir}/summary"}


def live_scores(model: IsolationForestModel, df: DataFrame, key_cols=spec.KEYS) -> DataFrame:
    """Per-reading score against the training score range: independent of the rest of the batch."""
    raw = model.score(df, key_cols)
    lo, hi = model.train_raw_min, model.train_raw_max
    span = (hi - lo) if hi != lo else None
    norm = (F.lit(0.0) if span is None else (F.lit(hi) - F.col("anomaly_score_raw")) / F.lit(span))
    score = F.least(F.greatest(norm, F.lit(0.0)), F.lit(1.0))
    from fleetspark.functions.numeric import round_half_even
    score = round_half_even(score, 4)
    return raw.select(*key_cols, score.alias("anomaly_score"), (F.col("anomaly_score_raw") < 0).alias("is_anomaly"),
                      rules.severity(score).alias("severity"),
                      round_half_even(F.lit(100.0) * (F.lit(1.0) - score), 1).alias("health_estimate"))


def one_class_boundary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kernel one-class boundary around the training readings; every reading labelled inside or outside.

    The model (features, scaling and random features) is saved under ``out_dir``.
    """
    from fleetspark.operators.one_class import OneClassBoundary

    out_dir = out_dir or scratch_path(spark, "one-class")
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS)
    model = OneClassBoundary().fit(train)
    model.save(spark, f"{out_dir}/model")
    return model.score(train)


def detector_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score, IQR, isolation-forest and one-class detectors on the same training readings.

    The statistical detectors flag cells (one flag per sensor), the model
    detectors flag readings; each row reports both counts where they apply.
    """
    from fleetspark.operators import flags
    from fleetspark.operators.one_class import OneClassBoundary

    train = readings(spark, tables_dir, "train_cycles", columns=spec.SIGNAL_SENSORS).persist()
    n = train.count()
    rows = []
    for name, flagged in (("zscore", flags.zscore_flags(train)), ("iqr", flags.iqr_flags(train))):
        cols = [c for c in flagged.columns if c.endswith("_anomaly")]
        any_flag = F.greatest(*[F.col(c).cast("int") for c in cols])
        cells = sum(F.col(c).cast("long") for c in cols)
        rows.append(flagged.agg(F.lit(name).alias("detector"), F.sum(cells).cast("long").alias("flagged_cells"),
                                F.sum(any_flag).cast("long").alias("flagged_rows")))
    forest = fit_detector(spark, tables_dir).score(train)
    rows.append(forest.agg(F.lit("isolation_forest").alias("detector"), F.lit(None).cast("long").alias("flagged_cells"),
                           F.count_if(F.col("anomaly_score_raw") < 0).cast("long").alias("flagged_rows")))
    boundary = OneClassBoundary().fit(train).score(train)
    rows.append(boundary.agg(F.lit("one_class").alias("detector"), F.lit(None).cast("long").alias("flagged_cells"),
                             F.count_if(F.col("boundary_label") == -1).cast("long").alias("flagged_rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("flagged_share", F.col("flagged_rows") / F.lit(float(max(n, 1))))


def anomalies_before_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the detector flags training readings in each health state: does it warn of failure?"""
    labelled = with_rul(readings(spark, tables_dir, "train_cycles", columns=[]))
    return anomalies_by_state(fit_anomaly_detector(spark, tables_dir), labelled)


def anomalies_by_state(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Readings, units, flags and mean score per health state; states without readings have a row too."""
    state = labelled.select(*spec.KEYS, health_state(F.col("rul")).alias("state"))
    per_unit = scored.join(state, list(spec.KEYS)).groupBy("state", spec.UNIT).agg(
        F.count("*").alias("n"), F.sum("is_anomaly").alias("flags"), F.sum("anomaly_score_norm").alias("score"))
    found = per_unit.groupBy("state").agg(
        F.sum("n").alias("readings"), F.count("*").alias("units"), F.sum("flags").alias("anomaly_count"),
        F.count_if(F.col("flags") > 0).alias("flagged_units"), F.sum("score").alias("score"))
    counts = ["readings", "units", "anomaly_count", "flagged_units"]
    return states_frame(scored.sparkSession, [s[0] for s in HEALTH_STATES], "state").join(found, "state", "left").select(
        "state", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        (F.col("anomaly_count") / F.col("readings")).alias("anomaly_rate"),
        (F.col("score") / F.col("readings")).alias("mean_score"))
