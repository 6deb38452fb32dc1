"""Reference SQL (DuckDB dialect) for the per-reading feature jobs.

Each constant states what its job returns, over views named after the tables;
the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from fleetspark import spec

SENSORS = spec.SIGNAL_SENSORS


def clean_readings_sql(table: str = "train_cycles", columns=SENSORS) -> str:
    """Distinct readings with NaN and infinities as null."""
    cols = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in columns)
    sep = ", " if cols else ""
    return f"SELECT DISTINCT ON (engine_id, cycle) engine_id, cycle{sep}{cols} FROM {table}"


def _with_pos(columns=SENSORS) -> str:
    return (f"WITH r AS ({clean_readings_sql('train_cycles', columns)}), "
            "p AS (SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY cycle) AS pos FROM r) ")


RUL_LABELS_SQL = f"""
WITH r AS ({clean_readings_sql('train_cycles', ())})
SELECT engine_id, cycle,
       least(max(cycle) OVER (PARTITION BY engine_id) - cycle, 125)::BIGINT AS rul,
       (max(cycle) OVER (PARTITION BY engine_id) - cycle)::BIGINT AS rul_uncapped
FROM r
"""

ROLLING_SENSOR_STATS_SQL = _with_pos() + "SELECT engine_id, cycle, " + ", ".join(
    f"avg({c}) OVER w AS {c}_roll_mean_5, coalesce(stddev_samp({c}) OVER w, 0) AS {c}_roll_std_5"
    for c in SENSORS) + " FROM p WINDOW w AS (PARTITION BY engine_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"

LAG_SENSOR_FEATURES_SQL = _with_pos() + ", l AS (SELECT engine_id, cycle, pos, " + ", ".join(
    f"lag({c}, {k}) OVER (PARTITION BY engine_id ORDER BY pos) AS {c}_lag_{k}" for c in SENSORS for k in (1, 2, 3)
) + " FROM p) SELECT engine_id, cycle, " + ", ".join(
    f"first({c}_lag_{k} IGNORE NULLS) OVER (PARTITION BY engine_id ORDER BY pos "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS {c}_lag_{k}" for c in SENSORS for k in (1, 2, 3)
) + " FROM l"

HEALTH_INDEX_AND_RATE_SQL = f"""
WITH r AS ({clean_readings_sql('train_cycles', ())}),
h AS (SELECT engine_id, cycle,
        (cycle - min(cycle) OVER u)::DOUBLE / greatest(max(cycle) OVER u - min(cycle) OVER u, 1) AS health_index,
        max(cycle) OVER u AS hi
      FROM r WINDOW u AS (PARTITION BY engine_id))
SELECT engine_id, cycle, health_index,
       coalesce(health_index - lag(health_index) OVER (PARTITION BY engine_id ORDER BY cycle), 0.0) AS degradation_rate,
       CASE WHEN cycle::DOUBLE >= 0.7 * hi THEN 1 ELSE 0 END::INTEGER AS late_life_flag
FROM h
"""

BASELINE_DEVIATION_SQL = (
    f"WITH r AS ({clean_readings_sql()}), m AS (SELECT *, min(cycle) OVER (PARTITION BY engine_id) AS lo FROM r), "
    "b AS (SELECT engine_id, " + ", ".join(f"avg({c}) FILTER (WHERE cycle <= lo + 4) AS {c}_b" for c in SENSORS)
    + " FROM m GROUP BY engine_id) SELECT m.engine_id, m.cycle, " + ", ".join(
        f"abs(m.{c} - b.{c}_b) AS {c}_dev_from_init" for c in SENSORS)
    + " FROM m JOIN b USING (engine_id)")

TREND_SLOPES_SQL = _with_pos() + "SELECT engine_id, cycle, " + ", ".join(
    f"CASE WHEN regr_count({c}, pos::DOUBLE) OVER w >= 2 THEN regr_slope({c}, pos::DOUBLE) OVER w ELSE 0 END"
    f" AS {c}_trend_slope_10" for c in SENSORS
) + " FROM p WINDOW w AS (PARTITION BY engine_id ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"

EXPANDING_SENSOR_STATS_SQL = _with_pos() + "SELECT engine_id, cycle, " + ", ".join(
    f"avg({c}) OVER w AS {c}_engine_cumean, coalesce(stddev_samp({c}) OVER w, 0) AS {c}_engine_custd"
    for c in SENSORS) + " FROM p WINDOW w AS (PARTITION BY engine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

UNIT_PERCENTILE_RANK_SQL = (
    f"WITH r AS ({clean_readings_sql()}) SELECT engine_id, cycle, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE "
        f"(rank() OVER (PARTITION BY engine_id ORDER BY {c} NULLS LAST) "
        f"+ count({c}) OVER (PARTITION BY engine_id ORDER BY {c} NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
        f"::DOUBLE / 2 / count({c}) OVER (PARTITION BY engine_id) END AS {c}_engine_rank" for c in SENSORS)
    + " FROM r")

CYCLE_LIFECYCLE_FEATURES_SQL = f"""
WITH r AS ({clean_readings_sql('train_cycles', ())}),
h AS (SELECT engine_id, cycle, CASE WHEN max(cycle) OVER (PARTITION BY engine_id) = 0 THEN 1
        ELSE max(cycle) OVER (PARTITION BY engine_id) END::DOUBLE AS hi FROM r)
SELECT engine_id, cycle, cycle / hi AS cycle_norm, 1 - cycle / hi AS remaining_life_frac,
       (cycle * cycle)::BIGINT AS cycle_squared, ln(1 + cycle) AS cycle_log,
       (CASE WHEN cycle / hi <= 0.25 THEN 0 WHEN cycle / hi <= 0.5 THEN 1 WHEN cycle / hi <= 0.75 THEN 2 ELSE 3 END)::INTEGER
         AS cycle_bin_encoded,
       (CASE WHEN cycle >= 0.7 * hi THEN 1 ELSE 0 END)::INTEGER AS late_life_flag
FROM h
"""

LIFE_PERCENT_CURVES_SQL = (
    f"WITH r AS ({clean_readings_sql()}) SELECT engine_id, cycle, "
    "cycle::DOUBLE / max(cycle) OVER (PARTITION BY engine_id) * 100 AS life_pct, "
    + ", ".join(SENSORS) + " FROM r")

DEGRADATION_SUMMARY_SQL = f"""
WITH r AS ({clean_readings_sql('test_cycles', ())}),
h AS (SELECT engine_id, cycle,
        (cycle - min(cycle) OVER u)::DOUBLE / greatest(max(cycle) OVER u - min(cycle) OVER u, 1) AS hx
      FROM r WINDOW u AS (PARTITION BY engine_id)),
s AS (SELECT engine_id, cycle, coalesce(hx - lag(hx) OVER (PARTITION BY engine_id ORDER BY cycle), 0.0) AS rate FROM h)
SELECT engine_id,
       round_even(avg(rate) * 1e12, 0) / 1e12 AS degradation_rate,
       round_even(max(rate) * 1e12, 0) / 1e12 AS max_degradation_rate,
       round_even(arg_max(rate, cycle) * 1e12, 0) / 1e12 AS latest_degradation_rate
FROM s GROUP BY engine_id
"""


def _ema_sql() -> str:
    """Direct weight-normalised sums over every earlier position (quadratic; for small tables)."""
    parts = []
    for c in SENSORS:
        for s in (5, 10, 20):
            b = 1.0 - 2.0 / (s + 1.0)
            parts.append(
                f"sum(CASE WHEN q.{c} IS NOT NULL THEN pow({b!r}, p.pos - q.pos) * q.{c} END) / "
                f"nullif(sum(CASE WHEN q.{c} IS NOT NULL THEN pow({b!r}, p.pos - q.pos) END), 0) AS {c}_ema_{s}")
    return (_with_pos() + "SELECT p.engine_id, p.cycle, " + ", ".join(parts)
            + " FROM p JOIN p AS q ON q.engine_id = p.engine_id AND q.pos <= p.pos AND p.pos - q.pos < 600"
            " GROUP BY p.engine_id, p.cycle")


EXPONENTIAL_MOVING_AVERAGES_SQL = _ema_sql()
