"""Jobs over whole histories, on small tables with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.plans import anomaly, forecasting, profile
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import read_csv_table, read_table


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    """Six units of 20 to 70 readings whose sensors drift towards failure; unit 2 is shorter than a window."""
    folder = str(tmp_path_factory.mktemp("histories"))
    lives = {1: 70, 2: 20, 3: 60, 4: 50, 5: 45, 6: 65}
    rows = [(u, c, 0.1 * u, None if c == 5 else 0.5, 100.0, *[float(k + (c / n) * 10 + math.sin(c * k)) for k in range(1, 22)])
            for u, n in lives.items() for c in range(1, n + 1)]
    df = spark.createDataFrame(rows, "engine_id long, cycle long, " + ", ".join(f"{c} double" for c in spec.MEASUREMENTS))
    df.union(df.filter("cycle = 3")).write.parquet(f"{folder}/train_cycles.parquet")
    return folder, lives


def test_csv_exchange_keeps_rows_and_numbers(spark, odd_dir):
    got = profile.csv_table_exchange(spark, odd_dir)
    doubles = [c for c in got.columns if c not in spec.KEYS]
    want = read_table(spark, odd_dir, "train_cycles").select(
        *[F.col(c).cast("long") for c in spec.KEYS], *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in doubles])
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_csv_reading_strict_and_lenient(spark, tmp_path):
    path = write_table(spark.createDataFrame([(1, "x", float("inf"))], "a long, b string, c double"), f"{tmp_path}/t", "csv")
    assert read_csv_table(spark, path, {"c": "double", "a": "long"}).collect() == [(float("inf"), 1)]
    assert read_csv_table(spark, path, {"z": "long", "a": "long"}, strict=False).collect() == [(1,)]
    with pytest.raises(ValueError):
        read_csv_table(spark, path, {"z": "long"})
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_table(spark, f"{tmp_path}/none", {"a": "long"})
    assert read_csv_table(spark, f"{tmp_path}/none", {"a": "long"}, strict=False).collect() == []
    empty = write_table(spark.createDataFrame([], "a long, b string"), f"{tmp_path}/empty", "csv")
    with pytest.raises(ValueError):
        read_csv_table(spark, empty, {"a": "long"})
    assert read_csv_table(spark, empty, {"a": "long"}, strict=False).collect() == []


def test_anomalies_by_health_state(spark):
    labelled = spark.createDataFrame([(1, 1, 40), (1, 2, 30), (1, 3, 0), (2, 1, 10)], "engine_id long, cycle long, rul long")
    scored = spark.createDataFrame([(1, 1, 0, 0.2), (1, 2, 1, 0.6), (1, 3, 1, 0.9), (2, 1, 0, 0.3)],
                                   "engine_id long, cycle long, is_anomaly int, anomaly_score_norm double")
    got = {r.state: tuple(r)[1:] for r in anomaly.anomalies_by_state(scored, labelled).collect()}
    assert got["Critical"] == (3, 2, 2, 1, pytest.approx(2 / 3), pytest.approx(0.6))
    assert got["Warning"] == (1, 1, 0, 0, 0.0, pytest.approx(0.2))
    assert got["Fair"] == got["Healthy"] == (0, 0, 0, 0, None, None)


def test_trends_cover_every_window_of_every_unit(spark, histories):
    folder, lives = histories
    rows = forecasting.training_rul_trends(spark, folder).collect()
    counts = {u: sum(r.engine_id == u for r in rows) for u in lives}
    assert counts == {u: max(n - 29, 1) for u, n in lives.items()}
    for r in rows:
        assert r.actual_rul == min(lives[r.engine_id] - r.cycle, 125)
        assert 0 <= r.predicted_rul <= 125 and r.error == pytest.approx(r.predicted_rul - r.actual_rul)
        assert r.op_setting_1 == pytest.approx(0.1 * r.engine_id) and r.op_setting_3 == 100.0
        assert 0 <= r.sensor_2 <= 1 and 0 <= r.sensor_8 <= 1
