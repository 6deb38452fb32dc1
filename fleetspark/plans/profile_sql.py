"""Reference SQL (DuckDB dialect) for the profiling jobs, over views named after the tables."""

from __future__ import annotations

from fleetspark import spec
from fleetspark.plans.features_sql import clean_readings_sql

SENSORS = spec.SIGNAL_SENSORS
MEAS = spec.MEASUREMENTS


def _per_column(select_one: str, columns=MEAS) -> str:
    """UNION ALL of one row per column; ``select_one`` is formatted with {c}."""
    return " UNION ALL ".join(select_one.format(c=c) for c in columns)


DATASET_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{split}' AS split, sum(n)::BIGINT AS rows, count(*)::BIGINT AS units, 26::BIGINT AS columns,
       sum(miss)::BIGINT AS missing_cells, min(n)::BIGINT AS min_cycles, max(n)::BIGINT AS max_cycles,
       avg(n) AS mean_cycles
    FROM (SELECT engine_id, count(*) AS n, sum({' + '.join(f'(({c} IS NULL) OR isnan({c}))::INT' for c in MEAS)}) AS miss
          FROM (SELECT DISTINCT ON (engine_id, cycle) * FROM {table}) GROUP BY engine_id)"""
    for split, table in (("train", "train_cycles"), ("test", "test_cycles")))

SENSOR_DESCRIBE_SQL = f"WITH r AS ({clean_readings_sql('train_cycles', MEAS)}) " + _per_column(
    "SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    "min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    "quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM r")

LOW_VARIANCE_COLUMNS_SQL = f"WITH r AS ({clean_readings_sql('train_cycles', MEAS)}), s AS (" + _per_column(
    "SELECT '{c}' AS column_name, stddev_samp({c}) AS std FROM r") + ") SELECT * FROM s WHERE std IS NULL OR std < 0.0001"

UNIT_SUMMARY_SQL = f"""
WITH r AS ({clean_readings_sql('train_cycles', ())}),
u AS (SELECT engine_id, max(cycle)::BIGINT AS total_cycles, count(*)::BIGINT AS n_records FROM r GROUP BY engine_id)
SELECT *, avg(total_cycles) OVER () AS avg_cycle FROM u
"""

LIFESPAN_HISTOGRAM_SQL = """
WITH l AS (SELECT engine_id, max(cycle)::DOUBLE AS life FROM train_cycles GROUP BY engine_id),
e AS (SELECT min(life) AS lo, max(life) AS hi, CASE WHEN max(life) = min(life) THEN 1.0
        ELSE (max(life) - min(life)) / 30 END AS w FROM l),
b AS (SELECT range::INTEGER AS bin, lo + range * w AS bin_lo, lo + (range + 1) * w AS bin_hi
      FROM e, range(30))
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM l WHERE (life >= bin_lo AND life < bin_hi) OR (bin = 29 AND life >= bin_lo))::BIGINT AS units
FROM b ORDER BY bin
"""

CYCLE_BANDS_SQL = f"WITH r AS ({clean_readings_sql()}), s AS (" + " UNION ALL ".join(
    f"SELECT cycle, '{c}' AS sensor, count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS std "
    f"FROM r GROUP BY cycle HAVING count({c}) > 0" for c in SENSORS) + """)
SELECT cycle, sensor, n, mean, std, mean - std AS lo1, mean + std AS hi1, mean - 2 * std AS lo2, mean + 2 * std AS hi2
FROM s"""

HEALTH_STATE_COUNTS_SQL = f"""
WITH r AS ({clean_readings_sql('train_cycles', ())}),
l AS (SELECT engine_id, cycle, least(max(cycle) OVER (PARTITION BY engine_id) - cycle, 125) AS rul FROM r),
s AS (SELECT *, CASE WHEN rul BETWEEN 0 AND 30 THEN 'Critical' WHEN rul > 30 AND rul <= 60 THEN 'Warning'
        WHEN rul > 60 AND rul <= 90 THEN 'Fair' WHEN rul > 90 AND rul <= 125 THEN 'Healthy' END AS state FROM l),
st(state) AS (VALUES ('Critical'), ('Warning'), ('Fair'), ('Healthy'))
SELECT st.state,
  (SELECT count(*) FROM s WHERE s.state = st.state)::BIGINT AS readings,
  (SELECT count(*) FROM (SELECT engine_id, arg_max(state, cycle) AS state FROM s GROUP BY engine_id) u
     WHERE u.state = st.state)::BIGINT AS units
FROM st
"""


def _box_sql() -> str:
    parts = []
    for c in SENSORS:
        parts.append(f"""
SELECT '{c}' AS sensor, q1, median, q3, q3 - q1 AS iqr,
  (SELECT min(v) FROM sc_{c} WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  (SELECT max(v) FROM sc_{c} WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  (SELECT count(*) FROM sc_{c} WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM sc_{c})""")
    ctes = ", ".join(
        f"sc_{c} AS (SELECT ({c} - min({c}) OVER ()) / CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 1 "
        f"ELSE max({c}) OVER () - min({c}) OVER () END AS v FROM r WHERE {c} IS NOT NULL)" for c in SENSORS)
    return f"WITH r AS ({clean_readings_sql()}), {ctes} " + " UNION ALL ".join(parts)


SENSOR_BOX_STATS_SQL = _box_sql()

_TEST_LIFE = f"""
WITH r AS ({clean_readings_sql('test_cycles', ())}),
u AS (SELECT engine_id, count(*) AS n, max(cycle) AS last FROM r GROUP BY engine_id),
l AS (SELECT u.*, least(t.rul, 125) AS min_rul FROM u JOIN test_truth t USING (engine_id))
"""

FLEET_OVERVIEW_SQL = _TEST_LIFE + """
SELECT count(*)::BIGINT AS units, coalesce(sum(n), 0)::BIGINT AS readings, avg(min_rul::DOUBLE) AS mean_min_rul,
       count(*) FILTER (WHERE min_rul < 30)::BIGINT AS units_below_30 FROM l
"""

FINAL_RUL_STATUS_SQL = _TEST_LIFE + """,
p AS (SELECT least(greatest(min_rul::DOUBLE / 125 * 100, 0), 100) AS pct FROM l),
b AS (SELECT CASE WHEN pct BETWEEN 0 AND 20 THEN 'Critical' WHEN pct > 20 AND pct <= 50 THEN 'Warning'
        WHEN pct > 50 AND pct <= 80 THEN 'Fair' WHEN pct > 80 AND pct <= 100 THEN 'Healthy' END AS band FROM p),
st(band) AS (VALUES ('Critical'), ('Warning'), ('Fair'), ('Healthy'))
SELECT st.band, (SELECT count(*) FROM b WHERE b.band = st.band)::BIGINT AS units FROM st
"""

ZSCORE_FLAGS_SQL = f"WITH r AS ({clean_readings_sql()}), s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SENSORS) + " FROM r) SELECT engine_id, cycle, " + ", ".join(
    f"coalesce(CASE WHEN s_{c} > 0 THEN abs({c} - m_{c}) / s_{c} > 3 END, false) AS {c}_anomaly" for c in SENSORS
) + " FROM r, s"

IQR_FLAGS_SQL = f"WITH r AS ({clean_readings_sql()}), q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.75) AS b_{c}" for c in SENSORS
) + " FROM r) SELECT engine_id, cycle, " + ", ".join(
    f"coalesce({c} < a_{c} - 1.5 * (b_{c} - a_{c}) OR {c} > b_{c} + 1.5 * (b_{c} - a_{c}), false) AS {c}_anomaly"
    for c in SENSORS) + " FROM r, q"

ATTACH_TRUTH_SQL = """
SELECT u.engine_id, u.last_cycle, t.rul::BIGINT AS actual_rul
FROM (SELECT engine_id, max(cycle)::BIGINT AS last_cycle FROM test_cycles GROUP BY engine_id) u
LEFT JOIN test_truth t USING (engine_id)
"""

LATEST_READINGS_SQL = "SELECT engine_id, max(cycle)::BIGINT AS cycle, " + ", ".join(
    f"arg_max({c}, cycle) FILTER (WHERE isfinite({c})) AS {c}" for c in MEAS) + " FROM train_cycles GROUP BY engine_id"

CLEAN_NON_FINITE_VALUES_SQL = "SELECT engine_id, cycle, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} ELSE 0.0 END AS {c}" for c in MEAS) + " FROM train_cycles"

MINMAX_SCALE_SENSORS_SQL = (
    f"WITH tr AS ({clean_readings_sql()}), te AS ({clean_readings_sql('test_cycles')}), "
    "g AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SENSORS) + " FROM tr) "
    "SELECT engine_id, cycle, " + ", ".join(
        f"({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}" for c in SENSORS)
    + " FROM te, g")

UNIT_TIMELINE_SQL = """
WITH u AS (SELECT 1000000 AS engine_id UNION ALL SELECT min(engine_id) FROM train_cycles WHERE engine_id <> 1000000)
SELECT DISTINCT ON (engine_id, cycle) engine_id, cycle,
  CASE WHEN isfinite(sensor_2) THEN sensor_2 END AS sensor_2, CASE WHEN isfinite(sensor_3) THEN sensor_3 END AS sensor_3,
  CASE WHEN isfinite(sensor_4) THEN sensor_4 END AS sensor_4, CASE WHEN isfinite(sensor_7) THEN sensor_7 END AS sensor_7,
  CASE WHEN isfinite(sensor_11) THEN sensor_11 END AS sensor_11
FROM train_cycles WHERE engine_id IN (SELECT engine_id FROM u) AND cycle BETWEEN 1 AND 250
ORDER BY engine_id, cycle
"""

TABLE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT engine_id)::BIGINT AS unit_count,
       sum({' + '.join(f'(({c} IS NULL) OR isnan({c}::DOUBLE))::INT' for c in spec.REQUIRED_COLUMNS)})::BIGINT AS null_cells,
       sum({' + '.join(f'coalesce(isinf({c}), false)::INT' for c in spec.MEASUREMENTS)})::BIGINT AS infinite_cells,
       (count(*) - count(DISTINCT (engine_id, cycle)))::BIGINT AS duplicate_keys, count(*) > 0 AS passed
    FROM {t}""" for t in ("train_cycles", "test_cycles"))
