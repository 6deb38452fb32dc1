"""Forecast and maintenance decision rules as native Column expressions.

Every rule works in batch and in streaming and stays inside whole-stage code
generation.  Inputs: ``r`` forecast remaining life (cycles), ``a`` anomaly
score in [0, 1], ``h`` health 0-100, ``g`` degradation rate per cycle and
``c`` forecast confidence.  A null input gives a null output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions.numeric import clip, round_half_even

# Remaining-life values where the forecaster is least sure: confidence is
# lowest near these points.
CONFIDENCE_ANCHORS = (10.0, 15.0, 30.0, 60.0, 80.0)

# Weights of the four signals (remaining life, anomaly, health, degradation)
# in the priority score, the failure risk and the urgency score.
SIGNAL_WEIGHTS = (0.35, 0.25, 0.25, 0.15)

# Degradation rate treated as full wear in risk and reliability terms.
DEGRADATION_SCALE = 0.05


def _lit(x: float) -> Column:
    return F.lit(float(x))


def forecast_confidence(r: Column, max_rul: float = spec.MAX_RUL) -> Column:
    """Heuristic confidence of a remaining-life forecast, in [0.35, 0.95], 4 places."""
    d = F.least(*[F.abs(r - _lit(t)) for t in CONFIDENCE_ANCHORS])
    conf = _lit(0.55) + _lit(0.40) * F.least(d / _lit(30.0), _lit(1.0))
    conf = F.when(r >= _lit(max_rul - 1), F.least(conf, _lit(0.70))).otherwise(conf)
    conf = F.least(F.greatest(conf, _lit(0.35)), _lit(0.95))
    return F.when(r.isNull(), F.lit(None).cast("double")).otherwise(round_half_even(conf, 4))


def risk_category(r: Column, high: float = 15, medium: float = 60) -> Column:
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r <= _lit(high), "High Risk")
            .when(r <= _lit(medium), "Medium Risk")
            .otherwise("Low Risk"))


def maintenance_urgency(r: Column, confidence: Column | None = None) -> Column:
    """Immediate / Priority / Scheduled / Routine; low confidence lifts the last two."""
    base = (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r <= _lit(10), "Immediate")
            .when(r <= _lit(30), "Priority")
            .when(r <= _lit(80), "Scheduled")
            .otherwise("Routine"))
    if confidence is None:
        return base
    low = confidence < _lit(0.45)
    return F.when(low & base.isin("Routine", "Scheduled"), F.lit("Priority")).otherwise(base)


def rul_level(r: Column) -> Column:
    return F.when(r <= _lit(15), 3).when(r <= _lit(30), 2).when(r <= _lit(60), 1).otherwise(0)


def anomaly_level(a: Column) -> Column:
    return F.when(a >= _lit(0.80), 3).when(a >= _lit(0.55), 2).when(a >= _lit(0.35), 1).otherwise(0)


def health_level(h: Column) -> Column:
    return F.when(h <= _lit(40), 3).when(h <= _lit(60), 2).when(h <= _lit(80), 1).otherwise(0)


def degradation_level(g: Column) -> Column:
    return F.when(g >= _lit(0.025), 3).when(g >= _lit(0.015), 2).when(g >= _lit(0.008), 1).otherwise(0)


def priority_score(r: Column, a: Column, h: Column, g: Column, c: Column | None = None) -> Column:
    """Weighted sum of the four levels in double arithmetic, left to right."""
    wr, wa, wh, wg = SIGNAL_WEIGHTS
    s = (rul_level(r).cast("double") * _lit(wr)
         + anomaly_level(a).cast("double") * _lit(wa)
         + health_level(h).cast("double") * _lit(wh)
         + degradation_level(g).cast("double") * _lit(wg))
    if c is not None:
        s = s + F.when(c < _lit(0.5), _lit(0.5)).otherwise(_lit(0.0))
    return s


def maintenance_priority(r: Column, a: Column, h: Column, g: Column, c: Column | None = None) -> Column:
    s = priority_score(r, a, h, g, c)
    return (F.when(s >= _lit(2.5), "Critical")
            .when(s >= _lit(1.8), "High")
            .when(s >= _lit(1.0), "Medium")
            .otherwise("Low"))


def recommended_action(priority: Column, r: Column, a: Column) -> Column:
    replace = ((priority == "Critical") & (r <= _lit(15)) & (a >= _lit(0.55))) | (
        (priority == "High") & (r <= _lit(30)))
    return (F.when(replace, spec.ACTION_REPLACE)
            .when(priority.isin("Critical", "High"), spec.ACTION_INSPECT)
            .when(priority == "Medium", spec.ACTION_SCHEDULE)
            .otherwise(spec.ACTION_MONITOR))


def _risk_terms(r: Column, a: Column, h: Column, g: Column, max_rul: float) -> Column:
    """Weighted sum of the four risk terms, each in [0, 1]."""
    wr, wa, wh, wg = SIGNAL_WEIGHTS
    rt = F.greatest(_lit(0.0), _lit(1.0) - r / _lit(max_rul))
    at = F.least(a, _lit(1.0))
    ht = F.greatest(_lit(0.0), _lit(100.0) - h) / _lit(100.0)
    gt = F.least(g / _lit(DEGRADATION_SCALE), _lit(1.0))
    return _lit(wr) * rt + _lit(wa) * at + _lit(wh) * ht + _lit(wg) * gt


def failure_risk_pct(r: Column, a: Column, h: Column, g: Column, max_rul: float = spec.MAX_RUL) -> Column:
    return round_half_even(clip(_lit(100.0) * _risk_terms(r, a, h, g, max_rul), 0, 100), 2)


def urgency_score(r: Column, a: Column, h: Column, g: Column, max_rul: float = spec.MAX_RUL) -> Column:
    return round_half_even(clip(_risk_terms(r, a, h, g, max_rul) * _lit(10.0), 0, 10), 2)


def equipment_reliability(r: Column, a: Column, h: Column, g: Column, max_rul: float = spec.MAX_RUL) -> Column:
    rel = (_lit(0.30) * h / _lit(100.0)
           + _lit(0.25) * (_lit(1.0) - F.least(a, _lit(1.0)))
           + _lit(0.30) * F.least(r / _lit(max_rul), _lit(1.0))
           + _lit(0.15) * (_lit(1.0) - F.least(g / _lit(DEGRADATION_SCALE), _lit(1.0))))
    return round_half_even(clip(rel * _lit(100.0), 0, 100), 2)


def severity(score: Column, warning: float = spec.WARNING_THRESHOLD,
             critical: float = spec.CRITICAL_THRESHOLD) -> Column:
    """Critical / Warning / Normal of a normalised anomaly score; null is Normal."""
    return (F.when(score >= _lit(critical), "Critical")
            .when(score >= _lit(warning), "Warning")
            .otherwise("Normal"))


def health_score(mean_score: Column) -> Column:
    return clip(round_half_even(_lit(100.0) * (_lit(1.0) - mean_score), 1), 0, 100)


def health_status(h: Column) -> Column:
    return F.when(h >= _lit(80), "Normal").when(h >= _lit(50), "Warning").otherwise("Critical")


def time_window(r: Column) -> Column:
    return (F.when(r <= _lit(15), "Immediate (0-2 days)")
            .when(r <= _lit(30), "Urgent (3-7 days)")
            .when(r <= _lit(60), "Short-term (1-3 weeks)")
            .when(r <= _lit(100), "Medium-term (1-2 months)")
            .otherwise("Long-term (3+ months)"))


def risk_tier(risk: Column) -> Column:
    return (F.when((risk > _lit(-1)) & (risk <= _lit(25)), "Low")
            .when((risk > _lit(25)) & (risk <= _lit(50)), "Moderate")
            .when((risk > _lit(50)) & (risk <= _lit(75)), "Elevated")
            .when((risk > _lit(75)) & (risk <= _lit(101)), "Critical"))
