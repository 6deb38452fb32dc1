"""Every job with a reference SQL statement matches DuckDB over the same tables."""

import os

import pytest

from fleetspark.plans import profile, profile_sql
from tests.compare import assert_matches, duck

UNIT = ["engine_id"]
READING = ["engine_id", "cycle"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ordered_outputs(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(tables)
    timeline = profile.unit_timeline(spark, tables)
    assert_matches(timeline, con, profile_sql.UNIT_TIMELINE_SQL, READING, ordered=True)
    clean = profile.clean_non_finite_values(spark, tables)
    cols = clean.columns
    order = ", ".join(cols)
    assert_matches(clean.orderBy(*cols), con, f"SELECT * FROM ({profile_sql.CLEAN_NON_FINITE_VALUES_SQL}) ORDER BY {order}",
                   READING, ordered=True)


def test_approximate_quartiles_within_rank_error(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r["column_name"]: r for r in profile.approx_sensor_quantiles(spark, tables).collect()}
    con = duck(tables)
    for name, row in approx.items():
        if row["count"] == 0:
            assert row["p25"] is None
            continue
        vals = sorted(v[0] for v in con.execute(
            f"SELECT {name} FROM (SELECT DISTINCT ON (engine_id, cycle) * FROM train_cycles) "
            f"WHERE isfinite({name})").fetchall())
        n = len(vals)
        assert n == row["count"]
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[key]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
