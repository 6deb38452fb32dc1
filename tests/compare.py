"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("train_cycles", "test_cycles", "test_truth", "live_readings", "raw_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs(a.replace(tzinfo=None).timestamp() - b.replace(tzinfo=None).timestamp()) < 1e-6
    return a == b


def assert_matches(spark_df, con, sql: str, keys, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Rows must agree column by column; rows are matched on ``keys`` unless ``ordered``."""
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    if not ordered:
        def key(r):
            return tuple(str(_norm(r[k])) for k in keys)
        want_by = {key(r): r for r in want}
        assert len(want_by) == len(want), "reference keys are not unique"
        pairs = []
        for r in got:
            k = key(r)
            assert k in want_by, f"unexpected key {k}"
            pairs.append((r, want_by[k]))
    else:
        pairs = list(zip(got, want))
    bad = []
    for g, w in pairs:
        for c in cols:
            if not same_value(g[c], w[c], rel, abs_tol):
                bad.append((tuple(g[k] for k in keys), c, g[c], w[c]))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
