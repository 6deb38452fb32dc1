"""Known answers of the forecast and maintenance rules, both sides of thresholds."""

import pytest
from pyspark.sql import functions as F

from fleetspark.functions import rules
from fleetspark.operators import maintenance as mnt


def _profile(spark, rows):
    return spark.createDataFrame(
        rows, "engine_id long, predicted_rul double, mean_anomaly_score double, health_score double, "
              "degradation_rate double")


def test_three_reference_units(spark):
    prof = _profile(spark, [
        (1, 121.601, 0.2806405360740255, 71.9, 1 / 31),
        (2, 116.025, 0.2073543752267219, 79.3, 1 / 49),
        (3, 15.74, 0.196541140943042, 80.3, 1 / 126),
    ])
    out = {r["engine_id"]: r for r in mnt.recommendations(prof).collect()}
    assert [out[i]["confidence"] for i in (1, 2, 3)] == [0.95, 0.95, 0.5599]
    assert [out[i]["risk_category"] for i in (1, 2, 3)] == ["Low Risk", "Low Risk", "Medium Risk"]
    assert [out[i]["maintenance_urgency"] for i in (1, 2, 3)] == ["Routine", "Routine", "Priority"]
    assert [out[i]["maintenance_priority"] for i in (1, 2, 3)] == ["Low"] * 3
    assert [out[i]["recommended_action"] for i in (1, 2, 3)] == ["Continue Monitoring"] * 3
    assert [out[i]["failure_risk_pct"] for i in (1, 2, 3)] == [24.67, 18.99, 42.81]
    assert [out[i]["urgency_score"] for i in (1, 2, 3)] == [2.47, 1.9, 4.28]
    assert [out[i]["equipment_reliability"] for i in (1, 2, 3)] == [74.06, 80.33, 60.57]


def test_health_score_and_status(spark):
    df = spark.createDataFrame([(0.2806405360740255,), (0.2073543752267219,), (0.196541140943042,)], "m double")
    got = [(r[0], r[1]) for r in df.select(rules.health_score(F.col("m")).alias("h")).select(
        "h", rules.health_status(F.col("h"))).collect()]
    assert got == [(71.9, "Warning"), (79.3, "Warning"), (80.3, "Normal")]


def test_double_arithmetic_keeps_medium(spark):
    # Levels (3, 3, 0, 0) sum to 1.7999999999999998 in doubles, just below High.
    prof = _profile(spark, [(1, 10.0, 0.9, 90.0, 0.0)])
    row = mnt.priority_rules(prof).first()
    assert row["maintenance_priority"] == "Medium"
    assert row["recommended_action"] == "Schedule Maintenance"


@pytest.mark.parametrize("r,expected", [(10.0, "Immediate"), (10.5, "Priority"), (30.0, "Priority"),
                                        (30.01, "Scheduled"), (80.0, "Scheduled"), (80.5, "Routine")])
def test_urgency_thresholds(spark, r, expected):
    df = spark.createDataFrame([(r,)], "r double")
    assert df.select(rules.maintenance_urgency(F.col("r"))).first()[0] == expected


def test_low_confidence_lifts_urgency(spark):
    df = spark.createDataFrame([(100.0, 0.4), (50.0, 0.4), (100.0, 0.5)], "r double, c double")
    got = [r[0] for r in df.select(rules.maintenance_urgency(F.col("r"), F.col("c"))).collect()]
    assert got == ["Priority", "Priority", "Routine"]


def test_null_forecast_stays_null(spark):
    df = spark.createDataFrame([(None,)], "r double")
    row = df.select(rules.forecast_confidence(F.col("r")), rules.risk_category(F.col("r"))).first()
    assert row[0] is None and row[1] is None


def test_risk_is_zero_for_a_perfect_unit(spark):
    row = mnt.risk_scores(_profile(spark, [(1, 125.0, 0.0, 100.0, 0.0)])).first()
    assert (row["failure_risk_pct"], row["urgency_score"], row["equipment_reliability"]) == (0.0, 0.0, 100.0)


def test_business_impact_fixture(spark):
    rows = [(i, "Medium" if i < 16 else "Low", "Schedule Maintenance" if i < 16 else "Continue Monitoring", 60.0)
            for i in range(100)]
    recs = spark.createDataFrame(rows, "engine_id long, maintenance_priority string, recommended_action string, "
                                       "equipment_reliability double")
    row = mnt.business_impact(recs).first()
    assert row["reactive_cost_usd"] == 3000000.0 and row["predictive_cost_usd"] == 1310000.0
    assert row["savings_usd"] == 1690000.0 and row["savings_pct"] == 56.33
    assert row["downtime_reduction_pct"] == 60.19 and row["prevention_rate"] == 75.0


def test_business_impact_empty(spark):
    recs = spark.createDataFrame([], "engine_id long, maintenance_priority string, recommended_action string, "
                                     "equipment_reliability double")
    row = mnt.business_impact(recs).first()
    assert row["fleet_size"] == 0 and row["savings_usd"] == 0.0 and row["reliability"] == 0.0
