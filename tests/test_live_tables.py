"""The live jobs take in a feed that is one file, and one that is a folder of files."""

import datetime as dt
import math

import pytest

from fleetspark.plans import live as jobs
from fleetspark.streaming import live


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Folders of tables: made-up training readings and a made-up feed of two units, stored in both ways."""
    root, start = tmp_path_factory.mktemp("feeds"), dt.datetime(2026, 3, 1)
    values = lambda unit, cycle: [500.0 + k + math.sin(cycle * (k + 1) + unit) + cycle / 10 for k in range(14)]
    feed = [(100 * unit + cycle, unit, 1, cycle, start + dt.timedelta(hours=cycle), start + dt.timedelta(hours=cycle, seconds=unit),
             float(125 - 3 * cycle), 0.0, 0.0, 100.0, *values(unit, cycle)) for unit in (1, 2) for cycle in range(1, 41)]
    messages = spark.createDataFrame(feed, live.LIVE_SCHEMA)
    messages.repartition(2).write.parquet(f"{root}/folder/live_readings.parquet")
    messages.toPandas().to_parquet(f"{root}/one-live.parquet", coerce_timestamps="us")
    (root / "file").mkdir()
    (root / "one-live.parquet").rename(root / "file" / "live_readings.parquet")
    train = spark.createDataFrame([(unit, cycle, 0.0, 0.0, 100.0, *values(unit, cycle)) for unit in range(1, 7) for cycle in range(1, 61)],
                                  ["engine_id", "cycle", *live.MEASURES])
    for kind in ("folder", "file"):
        train.write.parquet(f"{root}/{kind}/train_cycles.parquet")
    return root


@pytest.mark.parametrize("name, rows", [
    ("live_hourly_rollup", 80),
    ("latest_unit_state", 2),
    ("live_monitoring_stream", 2),
    ("stream_anomaly_score", 80),
    ("stream_event_log", 20),
    ("stream_health_and_degradation", 80),
    ("stream_fleet_snapshot", 1),
    ("stream_ingest_readings", 80),
    ("stream_ingest_counts", 1),
    ("stream_status_rules", 80),
    ("stream_unit_history", 80),
    ("stream_model_score", 80),
    ("stream_rul_forecast", 22),
])
def test_folder_of_files_is_found(spark, feeds, name, rows):
    assert getattr(jobs, name)(spark, f"{feeds}/folder").count() == rows


def test_single_file_is_found(spark, feeds):
    assert jobs.live_hourly_rollup(spark, f"{feeds}/file").count() == 80
