"""Live-feed jobs: run the monitoring stream over the feed and read its outputs.

Each job runs the stream over everything available (``availableNow``) into a
fresh output folder with its own checkpoint, then reads the tables the stream
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.session import scratch_path
from fleetspark.streaming import live, rollup

KEYS = (spec.UNIT, "run_id", spec.CYCLE)
#: A feed that has piled up is taken in by batches of this many files.
FILES_PER_BATCH = 1000


def _run(spark: SparkSession, tables_dir: str, detector=None, forecaster=None) -> live.LiveOutputs:
    return live.run_live_monitor(spark, tables_dir, scratch_path(spark, "live"), detector=detector,
                                 forecaster=forecaster, max_files_per_trigger=FILES_PER_BATCH, file_glob="live_readings.parquet")


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir)
    return live.read_all(spark, out, "readings").select(
        "message_id", *KEYS, "event_time", "rul", *spec.SETTINGS, *spec.SIGNAL_SENSORS)


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the feed, how many messages were accepted, dropped as repeats and dropped as late."""
    return live.ingest_counts(spark, _run(spark, tables_dir))


def stream_anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.read_all(spark, _run(spark, tables_dir), "scored").select(*KEYS, "anomaly_score")


def stream_health_and_degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.read_all(spark, _run(spark, tables_dir), "scored").select(*KEYS, "health_score", "degradation_rate")


def stream_status_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.read_all(spark, _run(spark, tables_dir), "scored").select(
        *KEYS, "failure_risk", "priority", "recommended_action", "urgency", "is_anomaly", "status")


def stream_unit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.unit_history(spark, _run(spark, tables_dir))


def latest_unit_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.latest_state(spark, _run(spark, tables_dir)).select(
        spec.UNIT, "run_id", spec.CYCLE, "event_time", "rul", "anomaly_score", "health_score", "degradation_rate",
        "failure_risk", "priority", "urgency", "is_anomaly", "status", "anomaly_events")


def stream_fleet_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.last_snapshot(spark, _run(spark, tables_dir))


def stream_event_log(spark: SparkSession, tables_dir: str, n: int = 20, engine_id: int | None = None) -> DataFrame:
    return live.event_log(spark, _run(spark, tables_dir), n, engine_id)


def stream_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetspark.plans.anomaly import fit_detector

    out = _run(spark, tables_dir, detector=fit_detector(spark, tables_dir))
    return live.read_all(spark, out, "model_scores").select(*KEYS, "anomaly_score", "is_anomaly", "severity",
                                                            "health_estimate")


def stream_rul_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetspark.plans.forecasting import train_window_forecaster

    fc, _, _, _ = train_window_forecaster(spark, tables_dir)
    out = _run(spark, tables_dir, forecaster=fc)
    return live.read_all(spark, out, "forecasts")


def live_monitoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monitor: per-unit state with the fleet snapshot's figures beside each unit."""
    out = _run(spark, tables_dir)
    state = live.latest_state(spark, out)
    snap = live.last_snapshot(spark, out).first()
    return state.withColumns({"fleet_health": F.lit(snap["fleet_health"]), "fleet_risk": F.lit(snap["fleet_risk"]),
                              "fleet_events": F.lit(snap["total_events"])})


def live_hourly_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed condensed to one row per unit, run and hour, for long-term storage and charts."""
    return rollup.run_hourly_rollup(spark, tables_dir, out_dir or scratch_path(spark, "live-hours"), FILES_PER_BATCH,
                                    "live_readings.parquet")
