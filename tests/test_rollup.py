"""The hourly rollup equals a plain count, however the feed is cut, and goes on after a stop."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from fleetspark import spec
from fleetspark.plans import live as jobs
from fleetspark.streaming import live, rollup

NAMES = [f.name for f in live.LIVE_SCHEMA]


def plain(rows):
    """The same table from a loop over rows as dicts."""
    first = {}
    for r in rows:
        seen = first.get(r["message_id"])
        if seen is None or r["received_at"] < seen["received_at"]:
            first[r["message_id"]] = r
    hours = defaultdict(list)
    for r in first.values():
        hours[r["engine_id"], r["run_id"], r["event_time"].replace(minute=0, second=0, microsecond=0)].append(r)
    out = {}
    for key, rs in hours.items():
        means = []
        for c in spec.SIGNAL_SENSORS:
            known = [r[c] for r in rs if r[c] is not None and math.isfinite(r[c])]
            means.append(sum(known) / len(known) if known else None)
        out[key] = (len(rs), min(r["cycle"] for r in rs), max(r["cycle"] for r in rs), *means)
    return out


def assert_same(df, want):
    got = {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[key], row)), (key, got[key], row)


@pytest.fixture
def made_up():
    """Made-up messages: one on the full hour, one days late, a repeat received earlier with other values, missing cells."""
    def row(i, unit, cycle, hour, minute, received, value):
        start = dt.datetime(2026, 3, 1)
        at = start + dt.timedelta(hours=hour, minutes=minute)
        return dict(zip(NAMES, (i, unit, 1, cycle, at, start + dt.timedelta(hours=received), None, 0.0, 0.0, 0.0, *[value] * 14)))
    return [row(1, 1, 1, 9, 59, 10, 1.0), row(2, 1, 2, 10, 0, 10, 2.0), row(3, 1, 3, 10, 59, 11, float("nan")),
            row(4, 2, 1, 10, 5, 11, None), row(2, 1, 2, 10, 0, 9, 6.0), row(5, 1, 4, 10, 30, 90, 4.0), row(1, 1, 1, 9, 59, 95, 7.0)]


def test_any_cut_gives_the_same_hours(spark, made_up, tmp_path):
    want = plain(made_up)
    for name, cuts in (("whole", [made_up]), ("pieces", [made_up[:3], made_up[3:5], made_up[5:]])):
        source = str(tmp_path / name)
        for piece in cuts:  # every call after the first one is a restart
            tuples = [tuple(r[c] for c in NAMES) for r in piece]
            spark.createDataFrame(tuples, live.LIVE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            hours = rollup.run_hourly_rollup(spark, source, str(tmp_path / f"{name}-out"))
        assert_same(hours, want)
        # A replayed batch changes nothing.
        last = len(cuts) - 1
        again = rollup.with_hour(spark.createDataFrame([tuple(r[c] for c in NAMES) for r in cuts[-1]], live.LIVE_SCHEMA))
        rollup.update_hours(spark, str(tmp_path / f"{name}-out"), again, last)
        assert_same(rollup.hourly_table(spark, str(tmp_path / f"{name}-out")), want)


def test_rollup_job(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "live_readings.parquet"))
    assert_same(jobs.live_hourly_rollup(spark, sf001), plain([r.asDict() for r in feed.collect()]))
