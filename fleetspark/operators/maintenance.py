"""From per-unit forecasts, health and degradation to maintenance decisions and reports.

The unit table (one row per forecast unit) is small relative to the readings,
but it still grows with the fleet, so every report here is a projection,
filter, aggregate or top-k over it; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions import rules
from fleetspark.functions.numeric import clip, round_half_even
from fleetspark.operators import health as health_ops
from fleetspark.operators.common import with_position

# Values a unit gets when it has no readings to score.
DEFAULT_HEALTH = 75.0
DEFAULT_MEAN_ANOMALY = 0.0
DEFAULT_DEGRADATION = 0.01


def forecast_columns(forecasts: DataFrame, pred_col: str = "predicted_rul",
                     actual_col: str | None = "actual_rul", max_rul: float = spec.MAX_RUL) -> DataFrame:
    """Clip forecasts to [0, max_rul] and add confidence, risk category, urgency and errors."""
    r = clip(F.col(pred_col).cast("double"), 0, max_rul)
    out = forecasts.withColumn(pred_col, r)
    out = out.withColumn("confidence", rules.forecast_confidence(F.col(pred_col), max_rul))
    out = out.withColumn("risk_category", rules.risk_category(F.col(pred_col)))
    out = out.withColumn("maintenance_urgency", rules.maintenance_urgency(F.col(pred_col), F.col("confidence")))
    if actual_col is not None:
        err = F.col(pred_col) - F.col(actual_col).cast("double")
        out = out.withColumn("error", err).withColumn("abs_error", F.abs(err))
    return out


def equipment_profile(forecasts: DataFrame, scored: DataFrame, readings: DataFrame,
                      score_col: str = "anomaly_score_norm") -> DataFrame:
    """One row per forecast unit: forecast, unit health and degradation, with defaults.

    ``forecasts`` holds (engine_id, predicted_rul); ``scored`` the reading-level
    scores; ``readings`` the distinct readings for the degradation index.  Both
    unit tables are aggregates by engine_id, so the two left joins run on
    inputs already clustered by unit.
    """
    health = health_ops.unit_health(scored, score_col=score_col).drop("std_anomaly_score")
    degradation = health_ops.degradation_summary(readings)
    prof = (forecasts.select(spec.UNIT, F.col("predicted_rul").cast("double").alias("predicted_rul"))
            .join(health, spec.UNIT, "left")
            .join(degradation, spec.UNIT, "left"))
    return prof.select(
        spec.UNIT, "predicted_rul",
        F.coalesce(F.col("health_score"), F.lit(DEFAULT_HEALTH)).alias("health_score"),
        "health_status",
        F.coalesce(F.col("mean_anomaly_score"), F.lit(DEFAULT_MEAN_ANOMALY)).alias("mean_anomaly_score"),
        "max_anomaly_score", "anomaly_count",
        F.coalesce(F.col("degradation_rate"), F.lit(DEFAULT_DEGRADATION)).alias("degradation_rate"),
        "max_degradation_rate", "latest_degradation_rate",
    )


def _signals():
    return F.col("predicted_rul"), F.col("mean_anomaly_score"), F.col("health_score"), F.col("degradation_rate")


def priority_rules(profile: DataFrame, max_rul: float = spec.MAX_RUL) -> DataFrame:
    """Adds confidence, maintenance_priority and recommended_action to profile rows."""
    r, a, h, g = _signals()
    out = profile.withColumn("confidence", rules.forecast_confidence(r, max_rul))
    out = out.withColumn("maintenance_priority", rules.maintenance_priority(r, a, h, g, F.col("confidence")))
    return out.withColumn("recommended_action",
                          rules.recommended_action(F.col("maintenance_priority"), r, a))


def risk_scores(profile: DataFrame, max_rul: float = spec.MAX_RUL) -> DataFrame:
    """Adds failure_risk_pct (0-100), urgency_score (0-10) and equipment_reliability (0-100)."""
    r, a, h, g = _signals()
    return profile.withColumns({
        "failure_risk_pct": rules.failure_risk_pct(r, a, h, g, max_rul),
        "urgency_score": rules.urgency_score(r, a, h, g, max_rul),
        "equipment_reliability": rules.equipment_reliability(r, a, h, g, max_rul),
    })


def recommendations(profile: DataFrame, actual: DataFrame | None = None,
                    max_rul: float = spec.MAX_RUL, as_of=None) -> DataFrame:
    """The full recommendation row per unit: forecast columns, priority, action and scores.

    ``actual`` optionally holds (engine_id, actual_rul) for the error columns.
    ``as_of`` stamps the rows; the current time when not given.
    """
    base = profile
    if actual is not None:
        base = base.join(actual.select(spec.UNIT, F.col("actual_rul").cast("double")), spec.UNIT, "left")
    else:
        base = base.withColumn("actual_rul", F.lit(None).cast("double"))
    base = forecast_columns(base, actual_col="actual_rul", max_rul=max_rul)
    r, a, h, g = _signals()
    out = base.withColumn("maintenance_priority", rules.maintenance_priority(r, a, h, g, F.col("confidence")))
    out = out.withColumn("recommended_action", rules.recommended_action(F.col("maintenance_priority"), r, a))
    out = risk_scores(out, max_rul)
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return out.withColumn("recommendation_timestamp", stamp)


def top_by_risk(recs: DataFrame, n: int = 10) -> DataFrame:
    """The n units of highest failure risk, ties to the lower engine_id, ranked 1..n.

    A global top-k: Spark keeps n rows per partition and merges them
    (TakeOrderedAndProject), so no full sort of the fleet is needed.
    """
    order = [F.col("failure_risk_pct").desc_nulls_last(), F.col(spec.UNIT).asc()]
    top = recs.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def alert_queue(recs: DataFrame, priorities: Sequence[str] = ("Critical", "High", "Medium"),
                n: int | None = 20) -> DataFrame:
    """Units of the chosen priorities by urgency, as a numbered work queue (first n, or all)."""
    order = [F.col("urgency_score").desc_nulls_last(), F.col(spec.UNIT).asc()]
    chosen = recs.filter(F.col("maintenance_priority").isin(list(priorities))).select(
        spec.UNIT, "maintenance_priority", "recommended_action", "urgency_score",
        "failure_risk_pct", "predicted_rul")
    if n is not None:
        top = chosen.orderBy(*order).limit(n)
        numbered = top.withColumn("queue_pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        numbered = with_position(chosen, order, "queue_pos", dtype="int")
    return numbered.select("queue_pos", spec.UNIT, "maintenance_priority", "recommended_action",
                           "urgency_score", "failure_risk_pct", "predicted_rul")


def alert_messages(recs: DataFrame, priorities: Sequence[str] = ("High", "Critical")) -> DataFrame:
    """One alert line per unit of the chosen priorities, most urgent first."""
    chosen = recs.filter(F.col("maintenance_priority").isin(list(priorities)))
    risk = F.format_string("%.1f", round_half_even(F.col("failure_risk_pct"), 1))
    rul = F.format_string("%.0f", round_half_even(F.col("predicted_rul"), 0))
    msg = F.concat(
        F.lit("["), F.upper(F.col("maintenance_priority")), F.lit("] Engine "), F.col(spec.UNIT).cast("string"),
        F.lit(" | Action: "), F.col("recommended_action"),
        F.lit(" | Risk: "), risk, F.lit("% | RUL: "), rul, F.lit(" cycles"),
    )
    return (chosen.select(spec.UNIT, "maintenance_priority", "urgency_score", msg.alias("message"))
            .orderBy(F.col("urgency_score").desc_nulls_last(), F.col(spec.UNIT)))


def risk_summary(recs: DataFrame) -> DataFrame:
    """Compact per-unit risk table with a risk tier, most urgent first."""
    return recs.select(
        spec.UNIT, "predicted_rul", "health_score", "failure_risk_pct", "urgency_score",
        "maintenance_priority", "recommended_action", "equipment_reliability",
        rules.risk_tier(F.col("failure_risk_pct")).alias("risk_tier"),
    ).orderBy(F.col("urgency_score").desc_nulls_last(), F.col(spec.UNIT))


def category_distribution(recs: DataFrame) -> DataFrame:
    """Count and share of units per priority, action, risk category and urgency.

    One aggregate over an unpivoted view: each unit contributes four
    (dimension, category) rows, counted with a partial aggregate.
    """
    dims = [("priority", "maintenance_priority"), ("action", "recommended_action"),
            ("risk", "risk_category"), ("urgency", "maintenance_urgency")]
    stacked = recs.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("category")) for d, c in dims
    ])).alias("d")).select("d.dimension", "d.category")
    counts = stacked.filter(F.col("category").isNotNull()).groupBy("dimension", "category").agg(
        F.count("*").cast("long").alias("units"))
    total = Window.partitionBy("dimension")
    return counts.withColumn("share", F.col("units") / F.sum("units").over(total))


def fleet_kpis(recs: DataFrame) -> DataFrame:
    return recs.agg(
        F.count("*").cast("long").alias("fleet_size"),
        F.avg("health_score").alias("mean_health"),
        F.avg("failure_risk_pct").alias("mean_risk"),
        F.avg("equipment_reliability").alias("mean_reliability"),
        F.avg("predicted_rul").alias("mean_rul"),
        F.count_if(F.col("maintenance_priority").isin("High", "Critical")).cast("long").alias("high_or_critical"),
    )


def urgency_by_priority(recs: DataFrame) -> DataFrame:
    """Exactly four rows, one per priority, with unit count and mean urgency (0 when empty)."""
    stats = recs.agg(*[
        F.struct(
            F.count_if(F.col("maintenance_priority") == p).cast("long").alias("units"),
            F.coalesce(F.avg(F.when(F.col("maintenance_priority") == p, F.col("urgency_score"))),
                       F.lit(0.0)).alias("mean_urgency"),
        ).alias(p) for p in spec.PRIORITIES
    ])
    stacked = stats.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("priority"), F.col(f"`{p}`.units").alias("units"),
                 F.col(f"`{p}`.mean_urgency").alias("mean_urgency")) for p in spec.PRIORITIES
    ])).alias("s"))
    return stacked.select("s.priority", "s.units", "s.mean_urgency")


# Assumed yearly economics of one unit: failure rates without and with
# predictive maintenance, cost of a failure, downtime of a failure (hours),
# and the cost and hours of each planned action.
REACTIVE_FAILURE_RATE = 0.12
PREDICTIVE_FAILURE_RATE = 0.03
FAILURE_COST = 250000.0
FAILURE_DOWNTIME_HOURS = 72.0
ACTION_COST = {spec.ACTION_REPLACE: 75000.0, spec.ACTION_INSPECT: 5000.0, spec.ACTION_SCHEDULE: 35000.0}
ACTION_HOURS = {spec.ACTION_REPLACE: 8.0, spec.ACTION_INSPECT: 2.0, spec.ACTION_SCHEDULE: 8.0}


def business_impact(recs: DataFrame) -> DataFrame:
    """Yearly cost and downtime of predictive against reactive maintenance, one row.

    Every field is rounded half to even to 2 places, and all are 0 for an empty fleet.
    """
    act = F.col("recommended_action")
    counts = recs.agg(
        F.count("*").cast("long").alias("fleet_size"),
        F.count_if(F.col("maintenance_priority") == "Critical").cast("long").alias("critical_count"),
        F.count_if(F.col("maintenance_priority") == "High").cast("long").alias("high_count"),
        F.count_if(F.col("maintenance_priority") == "Medium").cast("long").alias("medium_count"),
        F.count_if(act == spec.ACTION_REPLACE).alias("_r"),
        F.count_if(act == spec.ACTION_INSPECT).alias("_i"),
        F.count_if(act == spec.ACTION_SCHEDULE).alias("_s"),
        F.avg("equipment_reliability").alias("_rel"),
    )
    n = F.col("fleet_size").cast("double")
    r, i, s = (F.col(c).cast("double") for c in ("_r", "_i", "_s"))
    reactive = F.lit(REACTIVE_FAILURE_RATE) * n * F.lit(FAILURE_COST)
    predictive = (F.lit(PREDICTIVE_FAILURE_RATE) * n * F.lit(FAILURE_COST)
                  + F.lit(ACTION_COST[spec.ACTION_REPLACE]) * r + F.lit(ACTION_COST[spec.ACTION_INSPECT]) * i
                  + F.lit(ACTION_COST[spec.ACTION_SCHEDULE]) * s)
    down_re = F.lit(REACTIVE_FAILURE_RATE) * n * F.lit(FAILURE_DOWNTIME_HOURS)
    down_pr = (F.lit(PREDICTIVE_FAILURE_RATE) * n * F.lit(FAILURE_DOWNTIME_HOURS)
               + F.lit(ACTION_HOURS[spec.ACTION_REPLACE]) * r + F.lit(ACTION_HOURS[spec.ACTION_INSPECT]) * i
               + F.lit(ACTION_HOURS[spec.ACTION_SCHEDULE]) * s)
    savings = F.greatest(reactive - predictive, F.lit(0.0))
    down_saved = F.greatest(down_re - down_pr, F.lit(0.0))
    empty = F.col("fleet_size") == 0

    def r2(c):
        return F.when(empty, F.lit(0.0)).otherwise(round_half_even(F.coalesce(c, F.lit(0.0)), 2))

    prevention = (F.lit(1.0) - F.lit(PREDICTIVE_FAILURE_RATE) / F.lit(REACTIVE_FAILURE_RATE)) * F.lit(100.0)
    return counts.select(
        "fleet_size", "critical_count", "high_count", "medium_count",
        r2(savings).alias("savings_usd"),
        r2(F.try_divide(savings, reactive) * F.lit(100.0)).alias("savings_pct"),
        r2(down_saved).alias("downtime_reduction_hours"),
        r2(F.try_divide(down_saved, down_re) * F.lit(100.0)).alias("downtime_reduction_pct"),
        r2(reactive).alias("reactive_cost_usd"),
        r2(predictive).alias("predictive_cost_usd"),
        r2(F.col("_rel")).alias("reliability"),
        r2(prevention).alias("prevention_rate"),
    )


def work_orders(recs: DataFrame) -> DataFrame:
    """One work-order card per unit: rounded metrics, time window, deadline and description."""
    r = F.col("predicted_rul")
    pri = F.col("maintenance_priority")
    deadline = F.when(pri == "High", F.greatest(F.lit(1), F.floor(F.lit(0.3) * r).cast("int")))
    desc = (F.when(pri == "High", F.format_string(
                "Engine %d: %s within %d cycles.", F.col(spec.UNIT), F.col("recommended_action"), deadline))
            .otherwise(F.format_string("Engine %d: %s (%s priority).", F.col(spec.UNIT),
                                       F.col("recommended_action"), pri)))
    return recs.select(
        spec.UNIT, pri.alias("priority"), "recommended_action",
        *[round_half_even(F.col(c), 1).alias(c) for c in
          ("failure_risk_pct", "urgency_score", "predicted_rul", "health_score", "equipment_reliability")],
        rules.time_window(r).alias("time_window"),
        deadline.cast("int").alias("deadline_cycles"),
        desc.alias("description"),
    )


def rul_ranking(forecasts: DataFrame) -> DataFrame:
    """All units by forecast remaining life, shortest first, with risk, confidence and urgency."""
    order = [F.col("predicted_rul").asc_nulls_last(), F.col(spec.UNIT).asc()]
    cols = forecasts.select(spec.UNIT, "predicted_rul", "risk_category", "confidence", "maintenance_urgency")
    return with_position(cols, order, "position").select(
        "position", spec.UNIT, "predicted_rul", "risk_category", "confidence", "maintenance_urgency")


def write_alert_report(recs: DataFrame, path: str, priorities: Sequence[str] = ("High", "Critical")) -> DataFrame:
    """Write the alert lines (most urgent first) and a one-row status that says so when there are none."""
    from fleetspark.sources.sinks import write_table

    write_table(alert_messages(recs, priorities), f"{path}/alerts")  # sorted ranges, one file each
    written = recs.sparkSession.read.parquet(f"{path}/alerts")
    status = written.agg(F.count("*").cast("long").alias("alerts")).withColumn(
        "status", F.when(F.col("alerts") == 0, F.lit("no unit needs an alert")).otherwise(F.lit("alerts raised")))
    write_table(status, f"{path}/status")
    return written.orderBy(F.col("urgency_score").desc_nulls_last(), F.col(spec.UNIT))
