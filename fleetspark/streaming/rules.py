"""Live monitoring rules: the per-reading anomaly score, running health and
degradation, and the status rules, in both forms the library needs.

* ``reading_scores``, ``running_health`` and ``running_degradation`` run inside
  the stream's per-key state step, on all new readings of a run at once.
* ``score_twin`` computes exactly the same values over a whole table with
  window functions, as the batch counterpart and test reference.

Both sum scores as integers (score x 10,000) so ties never depend on the
order of summation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions.numeric import clip, round_half_even

SENSORS = spec.SIGNAL_SENSORS
HISTORY = 30             # earlier readings a score compares against
MIN_HISTORY = 5          # below this many, the score is the baseline
BASELINE_SCORE = 0.05
Z_SCALE = 4.0            # |z| of 4 or more counts as a full deviation
SCORE_PERCENTILE = 0.8   # across sensors
RUL_WEIGHT = 0.15        # weight of the remaining-life term
MIN_STD = 1e-10
HEALTH_WINDOW = 20
TREND_WINDOW = 10
MAX_DEGRADATION = 0.1
SCALE = 10000            # scores are kept as integers of 1/10,000


def reading_scores(history: np.ndarray, readings: np.ndarray, rul: np.ndarray, max_rul: float = spec.MAX_RUL) -> np.ndarray:
    """Score of each of a run's next ``readings`` against the up to HISTORY readings before it.

    Both tables have a row per reading and a column per sensor, NaN for missing;
    ``history`` holds what came before the first of ``readings``.  Every sum runs
    from the oldest value to the newest, so a score does not depend on which
    readings are handed over together.
    """
    n, known = len(readings), len(history)
    rows = np.concatenate([np.full((max(HISTORY - known, 0), readings.shape[1]), np.nan), history[-HISTORY:], readings])
    there = ~np.isnan(rows)
    values = np.where(there, rows, 0.0)
    count, total, squares = (np.zeros(readings.shape) for _ in range(3))
    for k in range(HISTORY):
        count += there[k:k + n]
        total += values[k:k + n]
    mean = total / np.maximum(count, 1)
    for k in range(HISTORY):
        squares += np.where(there[k:k + n], values[k:k + n] - mean, 0.0) ** 2
    sd = np.sqrt(squares / np.maximum(count - 1, 1))
    usable = there[HISTORY:] & (count >= 2) & (sd >= MIN_STD)
    far = np.abs(values[HISTORY:] - mean) / np.where(usable, sd, 1.0) / Z_SCALE
    far = np.sort(np.where(usable, np.minimum(far, 1.0), np.inf), axis=1)
    sensors = usable.sum(axis=1)
    place = SCORE_PERCENTILE * np.maximum(sensors - 1, 0)
    low = np.floor(place).astype(int)
    scored = (sensors > 0) & (known + np.arange(n) >= MIN_HISTORY)
    at = np.arange(n)[scored]
    first = far[at, low[scored]]
    above = far[at, np.minimum(low + 1, sensors - 1)[scored]]
    percentile = first + (place - low)[scored] * (above - first)
    term = np.maximum(0.0, (1.0 - rul[scored] / max_rul) * RUL_WEIGHT)
    found = np.full(n, BASELINE_SCORE)
    found[scored] = np.rint(np.minimum(percentile + term, 1.0) * SCALE) / SCALE
    return found


def running_health(earlier: list[int], scores: np.ndarray) -> np.ndarray:
    """Health after each of ``scores``; ``earlier`` holds the run's scores before them, the last HEALTH_WINDOW at least."""
    sums = np.concatenate([[0], np.cumsum(np.concatenate([earlier, scores]).astype("int64"))])
    end = len(earlier) + 1 + np.arange(len(scores))
    n = np.minimum(end, HEALTH_WINDOW)
    tenths = (n * SCALE - (sums[end] - sums[end - n])) / (n * 10.0)
    return np.clip(np.rint(tenths) / 10.0, 0.0, 100.0)


def running_degradation(earlier: list[int], scores: np.ndarray, first: int, count: int) -> np.ndarray:
    """Mean step of the latest scores after each of ``scores``, which follow the run's first ``count`` ones."""
    known = np.concatenate([earlier, scores]).astype("int64")
    so_far = count + 1 + np.arange(len(scores))
    back = len(earlier) + np.arange(len(scores)) - (TREND_WINDOW - 1)
    before = np.where(so_far >= TREND_WINDOW, known[np.maximum(back, 0)], first)
    steps = np.maximum(np.minimum(so_far, TREND_WINDOW) - 1, 1)
    return np.where(so_far < 3, 0.0, np.clip((scores - before) / (SCALE * steps.astype(float)), 0.0, MAX_DEGRADATION))


def failure_risk(rul: Column, score: Column, health: Column, degradation: Column,
                 max_rul: float = spec.MAX_RUL) -> Column:
    """Weighted risk 0-100 of a live reading, 1 place."""
    r = (F.lit(0.35) * F.greatest(F.lit(0.0), F.lit(1.0) - rul / F.lit(float(max_rul))) * F.lit(100.0)
         + F.lit(0.25) * F.least(score, F.lit(1.0)) * F.lit(100.0)
         + F.lit(0.25) * F.greatest(F.lit(0.0), F.lit(100.0) - health)
         + F.lit(0.15) * F.least(degradation / F.lit(0.05), F.lit(1.0)) * F.lit(100.0))
    return round_half_even(clip(r, 0, 100), 1)


def with_status(df: DataFrame) -> DataFrame:
    """Adds failure_risk, priority, recommended_action, urgency, is_anomaly and status."""
    risk = failure_risk(F.col("rul"), F.col("anomaly_score"), F.col("health_score"), F.col("degradation_rate"))
    out = df.withColumn("failure_risk", risk)
    r = F.col("failure_risk")
    pri = F.when(r >= 70, "Critical").when(r >= 50, "High").when(r >= 30, "Medium").otherwise("Low")
    out = out.withColumn("priority", pri)
    act = (F.when(F.col("priority") == "Critical", spec.ACTION_INSPECT)
           .when(F.col("priority") == "High", spec.ACTION_REPLACE)
           .when(F.col("priority") == "Medium", spec.ACTION_SCHEDULE).otherwise(spec.ACTION_MONITOR))
    out = out.withColumn("recommended_action", act)
    out = out.withColumn("urgency", round_half_even(r / F.lit(10.0), 2))
    out = out.withColumn("is_anomaly", F.col("anomaly_score") > F.lit(0.5))
    status = (F.when(F.col("priority") == "Critical", "Critical").when(F.col("is_anomaly"), "Anomaly")
              .when(F.col("priority").isin("High", "Medium"), "Warning").otherwise("Normal"))
    return out.withColumn("status", status)


# ---- batch twin -----------------------------------------------------------------

RUN_KEYS = (spec.UNIT, "run_id")


def score_twin(accepted: DataFrame, max_rul: float = spec.MAX_RUL) -> DataFrame:
    """Anomaly score, health and degradation of every accepted reading, with window functions."""
    run = Window.partitionBy(*RUN_KEYS).orderBy(spec.CYCLE)
    hist = run.rowsBetween(-HISTORY, -1)
    n_hist = F.count(F.lit(1)).over(hist)
    ds = []
    for c in SENSORS:
        m, sd = F.avg(c).over(hist), F.stddev_samp(c).over(hist)
        ds.append(F.when(F.col(c).isNotNull() & (sd >= F.lit(MIN_STD)),
                         F.least(F.abs(F.col(c) - m) / sd / F.lit(Z_SCALE), F.lit(1.0))))
    staged = accepted.withColumn("_n_hist", n_hist).withColumn("_ds", F.array_sort(F.array_compact(F.array(*ds))))
    k = F.size("_ds")
    pos = F.lit(SCORE_PERCENTILE) * (k - 1).cast("double")
    lo = F.floor(pos).cast("int")
    v_lo = F.element_at("_ds", lo + 1)
    v_hi = F.element_at("_ds", F.least(lo + 2, k))
    p80 = v_lo + (pos - lo.cast("double")) * (v_hi - v_lo)
    term = F.greatest(F.lit(0.0), (F.lit(1.0) - F.col("rul") / F.lit(float(max_rul))) * F.lit(RUL_WEIGHT))
    score = (F.when(F.col("_n_hist") < MIN_HISTORY, F.lit(BASELINE_SCORE)).when(k == 0, F.lit(BASELINE_SCORE))
             .otherwise(round_half_even(F.least(p80 + term, F.lit(1.0)), 4)))
    scored = staged.withColumn("anomaly_score", score).drop("_n_hist", "_ds")
    si = F.rint(F.col("anomaly_score") * F.lit(float(SCALE))).cast("long")
    scored = scored.withColumn("_si", si)
    last20 = run.rowsBetween(-(HEALTH_WINDOW - 1), 0)
    n20 = F.count(F.lit(1)).over(last20)
    tenths = (n20 * F.lit(SCALE) - F.sum("_si").over(last20)).cast("double") / (n20.cast("double") * F.lit(10.0))
    health = F.least(F.greatest(F.rint(tenths) / F.lit(10.0), F.lit(0.0)), F.lit(100.0))
    rn = F.row_number().over(run)
    first = F.first("_si").over(run.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.when(rn >= TREND_WINDOW, F.lag("_si", TREND_WINDOW - 1).over(run)).otherwise(first)
    kk = (F.least(rn, F.lit(TREND_WINDOW)) - 1).cast("double")
    rate = F.when(rn < 3, F.lit(0.0)).otherwise(
        F.least(F.greatest((F.col("_si") - prev).cast("double") / (F.lit(float(SCALE)) * kk), F.lit(0.0)),
                F.lit(MAX_DEGRADATION)))
    return scored.withColumn("health_score", health).withColumn("degradation_rate", rate).drop("_si")


def accepted_twin(feed: DataFrame) -> DataFrame:
    """Batch form of the stream's acceptance rule over a whole (cleaned) feed.

    A message is accepted when its cycle exceeds every cycle that arrived
    before it (by received_at, then message_id) for the same engine and run.
    """
    arrival = Window.partitionBy(*RUN_KEYS).orderBy("received_at", "message_id").rowsBetween(
        Window.unboundedPreceding, -1)
    prev = F.max(spec.CYCLE).over(arrival)
    return feed.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col(spec.CYCLE) > F.col("_prev"))) \
        .drop("_prev")
