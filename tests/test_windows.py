"""Small known cases of the per-unit window features, and their invariants."""

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import health as health_ops
from fleetspark.operators import windows as win
from fleetspark.sources.tables import distinct_readings


@pytest.fixture(scope="module")
def one_unit(spark):
    return spark.createDataFrame([(1, 1, 1.0), (1, 2, 3.0), (1, 3, 3.0), (1, 4, 7.0)],
                                 "engine_id long, cycle long, x double")


def _col(df, name):
    return [r[name] for r in df.orderBy("engine_id", "cycle").collect()]


def approx(values, places=4):
    return [None if v is None else round(v, places) for v in values]


def test_rul_cap(spark, one_unit):
    assert _col(win.rul_labels(one_unit, cap=2), "rul") == [2, 2, 1, 0]


def test_rolling(spark, one_unit):
    out = win.rolling_stats(one_unit, ["x"], 3)
    assert approx(_col(out, "x_roll_mean_3")) == [1, 2, 2.3333, 4.3333]
    assert approx(_col(out, "x_roll_std_3")) == [0, 1.4142, 1.1547, 2.3094]


def test_lags(spark, one_unit):
    assert _col(win.lag_features(one_unit, ["x"], [2]), "x_lag_2") == [1, 1, 1, 3]
    assert _col(win.lag_features(one_unit, ["x"], [4]), "x_lag_4") == [None] * 4


def _shuffles_by_segment(df):
    """How often the plan that ran sent rows to the segments of their unit."""
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    return sum("REPARTITION_BY_NUM" in node and "ReusedExchange" not in node for node in ran.splitlines())


def test_lags_of_short_units_need_no_further_shuffle(spark, one_unit):
    assert _shuffles_by_segment(win.lag_features(distinct_readings(one_unit), ["x"])) == 0
    long_unit = spark.createDataFrame([(1, 1, 1.0), (1, 70000, 3.0), (2, 1, 5.0), (2, 2, 6.0)], one_unit.schema)
    lags = win.lag_features(distinct_readings(long_unit), ["x"], [1])
    assert _shuffles_by_segment(lags) == 1
    assert _col(lags, "x_lag_1") == [1, 1, 5, 5]


def test_lags_of_repeated_and_unplaced_readings(spark, one_unit):
    # Made up for the test: readings without a unit or cycle are left out, copies count once.
    rows = [(1, 1, None), (1, 2, 3.0), (1, 2, 3.0), (1, 3, 4.0), (None, 1, 8.0), (2, None, 9.0), (3, 1, 7.0)]
    found = win.lag_features(distinct_readings(spark.createDataFrame(rows, one_unit.schema)), ["x"], [1])
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3.0), (1, 2, 3.0), (1, 3, 3.0), (3, 1, None)]


def test_baseline_slope_ema_rank_bins(spark, one_unit):
    assert _col(win.baseline_deviation(one_unit, ["x"]), "x_dev_from_init") == [2.5, 0.5, 0.5, 3.5]
    assert approx(_col(win.trend_slopes(one_unit, ["x"], 3), "x_trend_slope_3")) == [0, 2, 1, 2]
    assert approx(_col(win.exponential_moving_averages(one_unit, ["x"], [3]), "x_ema_3")) == [1, 2.3333, 2.7143, 5]
    assert approx(_col(win.unit_percentile_rank(one_unit, ["x"]), "x_engine_rank")) == [0.25, 0.625, 0.625, 1]
    assert _col(win.cycle_features(one_unit), "cycle_bin_encoded") == [0, 1, 2, 3]


def test_ema_long_unit_matches_direct_sum(spark):
    # Longer than one block of the native computation, with nulls that still age older values.
    n = 1300
    rows = [(7, i + 1, None if i % 97 == 5 else float((i * 37) % 101)) for i in range(n)]
    df = spark.createDataFrame(rows, "engine_id long, cycle long, x double")
    got = _col(win.exponential_moving_averages(df, ["x"], [5, 20]), "x_ema_20")
    b = 1 - 2 / 21
    num = den = 0.0
    want = []
    for _, _, x in rows:
        num, den = num * b, den * b
        if x is not None:
            num, den = num + x, den + 1.0
        want.append(num / den if den > 0 else None)
    assert all(abs(g - w) < 1e-9 * max(1, abs(w)) for g, w in zip(got, want))


def test_ema_sends_readings_to_their_blocks_once(spark, one_unit):
    plan = win.exponential_moving_averages(one_unit, ["x"], [3])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_ema_carries_over_a_long_run_of_nulls(spark):
    rows = [(7, i + 1, {0: 4.0, 1: 6.0, 1700: 9.0}.get(i)) for i in range(1702)]
    df = spark.createDataFrame(rows, "engine_id long, cycle long, x double")
    got = _col(win.exponential_moving_averages(df, ["x"], [5]), "x_ema_5")
    assert got[0] == 4.0
    assert approx(got[1:1700], 9) == [5.2] * 1699
    assert approx(got[1700:], 9) == [9.0, 9.0]


def test_gaps_and_nulls(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None), (1, 7, 5.0), (1, 9, float("nan"))],
                               "engine_id long, cycle long, x double")
    from fleetspark.sources.tables import finite_columns
    df = finite_columns(df, ["x"])
    # The baseline covers cycles 1..5, so only the first reading.
    assert _col(win.baseline_deviation(df, ["x"]), "x_dev_from_init") == [0.0, None, 4.0, None]
    # Slopes go by row position, not by cycle value.
    assert approx(_col(win.trend_slopes(df, ["x"], 10), "x_trend_slope_10")) == [0, 0, 2, 2]
    assert _col(win.expanding_stats(df, ["x"]), "x_engine_cumean") == [1.0, 1.0, 3.0, 3.0]
    hi = health_ops.health_index(df)
    assert approx(_col(hi, "degradation_rate")) == [0, 0.125, 0.625, 0.25]


def test_one_row_unit_and_units_independent(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (2, 1, 1.0), (2, 2, 3.0)], "engine_id long, cycle long, x double")
    r = win.rolling_stats(df, ["x"], 5).orderBy("engine_id", "cycle").collect()
    assert (r[0]["x_roll_mean_5"], r[0]["x_roll_std_5"]) == (2.0, 0.0)
    assert r[1]["x_roll_mean_5"] == 1.0
    assert health_ops.health_index(df).filter("engine_id = 1").first()["health_index"] == 0.0


def test_results_do_not_depend_on_partitioning(spark, one_unit):
    a = win.rolling_stats(one_unit, ["x"], 3).orderBy("cycle").collect()
    b = win.rolling_stats(one_unit.repartition(7).orderBy(F.rand(3)), ["x"], 3).orderBy("cycle").collect()
    assert a == b


@pytest.fixture()
def tiny_segments(monkeypatch):
    """Cut units into very small blocks and segments so every multi-segment path runs."""
    from fleetspark.operators import segments

    monkeypatch.setattr(segments, "BLOCK_CYCLES", 7)
    monkeypatch.setattr(segments, "SEGMENT_ROWS", 11)


def test_long_unit_is_spread_over_tasks(spark):
    rows = [(1, block * 65536 + k, float(block + k)) for block in range(16) for k in range(1, 8)]
    df = spark.createDataFrame(rows, "engine_id long, cycle long, sensor_2 double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = win.baseline_deviation(df, ["sensor_2"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.cycle, r.sensor_2_dev_from_init) for r in found} == {(cycle, abs(x - 3.0)) for _, cycle, x in rows}
    assert len({r.task for r in found}) > 1
