"""The live monitor equals its batch twin, across micro-batches and a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.plans import live as jobs
from fleetspark.streaming import live, rules

KEYS = ["engine_id", "run_id", "cycle"]


def made_up_feed():
    """A small made-up feed: two units, an overhaul, repeats, late and out-of-order messages, gaps in values."""
    rows = []
    mid = 0
    start = dt.datetime(2026, 3, 1)
    for unit, runs in ((1, ((1, 45), (2, 12))), (2, ((1, 60),))):
        t = start
        for run, n in runs:
            for cyc in range(1, n + 1):
                t += dt.timedelta(minutes=30)
                mid += 1
                vals = [None if (cyc * unit) % 17 == 3 and j == 2 else 500.0 + j + ((cyc * (j + 3) * unit) % 11) * 0.7
                        + (cyc * 0.2 if j % 3 == 0 else 0.0) for j in range(14)]
                if cyc == 20:
                    vals[4] = float("nan")
                rul = None if cyc % 13 == 0 else float(200 - cyc)
                rec = (mid, unit, run, cyc, t, t + dt.timedelta(seconds=5), rul, 0.1, 0.2, 100.0, *vals)
                rows.append(rec)
                if cyc % 9 == 0:   # exact repeat
                    rows.append(rec)
                if cyc % 11 == 0:  # repeat delivered later
                    rows.append(rec[:5] + (rec[5] + dt.timedelta(minutes=3),) + rec[6:])
    # Late arrival: unit 2 cycle 30 arrives after cycle 33 and must be dropped.
    late = [r for r in rows if r[1] == 2 and r[3] == 30][0]
    rows = [r for r in rows if not (r[1] == 2 and r[3] == 30)]
    c33 = [r for r in rows if r[1] == 2 and r[3] == 33][0]
    for minutes in (1, 70):  # delivered twice, the second time after newer cycles
        rows.append(late[:5] + (c33[5] + dt.timedelta(minutes=minutes),) + late[6:])
    return rows


@pytest.fixture(scope="module")
def feed_dir(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    df = spark.createDataFrame(made_up_feed(), live.LIVE_SCHEMA)
    cut = df.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    return root, df, cut


def twin(df):
    return rules.with_status(rules.score_twin(rules.accepted_twin(live.clean_feed(df))))


def compare(got, want):
    cols = ["anomaly_score", "health_score", "degradation_rate", "failure_risk", "priority", "urgency", "status"]
    g = {tuple(r[k] for k in KEYS): r for r in got.collect()}
    w = {tuple(r[k] for k in KEYS): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        for c in cols:
            a, b = g[k][c], w[k][c]
            assert a == b or (isinstance(a, float) and abs(a - b) < 1e-12), (k, c, a, b)


def test_stream_equals_twin_after_restart(spark, feed_dir):
    root, df, cut = feed_dir
    src = os.path.join(root, "src")
    out = os.path.join(root, "out")
    df.filter(F.col("received_at") <= cut).coalesce(1).write.parquet(os.path.join(src, "part1"))
    live.run_live_monitor(spark, os.path.join(src, "part1"), out)
    first = live.read_all(spark, live.LiveOutputs(out), "scored").count()
    # New data arrives in the same folder: the restarted query resumes from its checkpoint.
    df.filter(F.col("received_at") > cut).coalesce(1).write.mode("append").parquet(os.path.join(src, "part1"))
    outputs = live.run_live_monitor(spark, os.path.join(src, "part1"), out)
    scored = live.read_all(spark, outputs, "scored")
    assert scored.count() > first
    assert scored.groupBy(*KEYS).count().filter("count > 1").count() == 0
    compare(scored, twin(df))
    # Replaying the whole stream (a fresh checkpoint, smaller batches) changes nothing.
    again = live.run_live_monitor(spark, os.path.join(src, "part1"), os.path.join(root, "out2"),
                                  max_files_per_trigger=1)
    compare(live.read_all(spark, again, "scored"), scored)
    state = live.latest_state(spark, outputs)
    assert state.count() == 2
    assert state.filter("engine_id = 1").first()["run_id"] == 2
    counts = {r["status_in"]: r["messages"] for r in
              live.read_all(spark, outputs, "ingest_counts").groupBy("status_in").agg(F.sum("messages").alias("messages"))
              .collect()}
    assert counts["late"] >= 1 and counts["repeat"] >= 1
    snap = live.last_snapshot(spark, outputs).first()
    assert snap["active_units"] == 2
    # A message delivered again is a repeat, whatever arrived in between.
    per_batch = live.ingest_counts(spark, outputs).collect()
    assert len(per_batch) >= 2
    fates = {}
    last, seen = {}, set()
    for r in sorted(made_up_feed(), key=lambda r: (r[5], r[0])):
        key, cyc = (r[1], r[2]), r[3]
        fate = "repeat" if r[0] in seen else "accepted" if key not in last or cyc > last[key] else "late"
        seen.add(r[0])
        last[key] = max(cyc, last.get(key, cyc))
        fates[fate] = fates.get(fate, 0) + 1
    assert {f: sum(r[f"{f}_messages"] for r in per_batch) for f in ("accepted", "repeat", "late")} == {
        f: fates.get(f, 0) for f in ("accepted", "repeat", "late")}


def test_first_scores_are_baseline(spark, feed_dir):
    _, df, _ = feed_dir
    first = twin(df).filter("cycle <= 5").select("anomaly_score").distinct().collect()
    assert [r[0] for r in first] == [rules.BASELINE_SCORE]


def test_history_is_bounded(spark, feed_dir):
    root, df, _ = feed_dir
    src = os.path.join(root, "hist_src")
    df.coalesce(1).write.parquet(src)
    outputs = live.run_live_monitor(spark, src, os.path.join(root, "hist_out"))
    hist = live.unit_history(spark, outputs, keep=10)
    per_unit = {r[0]: r[1] for r in hist.groupBy(spec.UNIT).count().collect()}
    assert per_unit == {1: 10, 2: 10}
    assert hist.filter("engine_id = 1").select("run_id").distinct().first()[0] == 2


class _State:
    """Just enough of a group state to drive the keyed step directly."""

    def __init__(self, timed_out=False):
        self.hasTimedOut = timed_out
        self.exists = False
        self.removed = False
        self.saved = None
        self.duration = None

    def remove(self):
        self.removed = True

    def update(self, value):
        self.saved = value

    def setTimeoutTimestamp(self, ms):
        self.duration = ms

    def getCurrentWatermarkMs(self):
        return 0


def test_idle_run_loses_its_state():
    state = _State(timed_out=True)
    assert list(live.monitor_key((1, 1), iter([]), state, idle_timeout_ms=live.IDLE_TIMEOUT_MS)) == []
    assert state.removed and state.saved is None


def test_active_run_expires_after_its_last_reading(spark):
    pdf = live.clean_feed(spark.createDataFrame(made_up_feed(), live.LIVE_SCHEMA)).filter(
        "engine_id = 2").toPandas()
    state = _State()
    out = list(live.monitor_key((2, 1), iter([pdf]), state, idle_timeout_ms=live.IDLE_TIMEOUT_MS))
    accepted = [f for f in out if len(f)]
    last = max(int(f.loc[f.status_in == "accepted", "event_time"].max().value // 1_000_000) for f in accepted)
    assert state.duration == last and state.saved is not None
    assert sum(len(f) for f in out) == len(pdf)


def test_repeats_alone_do_not_shorten_a_runs_life(spark):
    pdf = live.clean_feed(spark.createDataFrame(made_up_feed(), live.LIVE_SCHEMA)).filter("engine_id = 2").toPandas()
    state = _State()
    list(live.monitor_key((2, 1), iter([pdf]), state, idle_timeout_ms=live.IDLE_TIMEOUT_MS))
    last, state.get, state.exists = state.duration, state.saved, True
    repeat = pdf[pdf.cycle == pdf.cycle.max()]
    out = list(live.monitor_key((2, 1), iter([repeat]), state, idle_timeout_ms=live.IDLE_TIMEOUT_MS))
    assert set(out[0].status_in) == {"repeat"} and state.duration == last


def test_cycles_seen_are_kept_as_ranges():
    seen, cycles = [], [5, 1, 3, 2, 9, 2, 4, 5, 8, 1]
    assert [live.first_sight(seen, c) for c in cycles] == [c not in cycles[:i] for i, c in enumerate(cycles)]
    assert seen == [[1, 5], [8, 9]]


def test_every_repeated_delivery_counts(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "live_readings.parquet"))
    counts = jobs.stream_ingest_counts(spark, sf001).agg(F.sum("repeat_messages")).first()[0]
    assert counts == feed.count() - feed.select("message_id").distinct().count()


def test_readings_scored_together_score_as_one_by_one():
    rng = np.random.default_rng(5)
    readings, rul = rng.normal(500, 3, (70, 14)), rng.uniform(0, 150, 70)
    readings[rng.random(readings.shape) < 0.1] = np.nan
    readings[:, 3] = 7.0  # a sensor that never varies doesn't count
    none = readings[:0]
    together = rules.reading_scores(none, readings, rul)
    alone = [rules.reading_scores(readings[max(i - 30, 0):i], readings[i:i + 1], rul[i:i + 1])[0] for i in range(70)]
    assert together.tolist() == alone and set(together[:5]) == {rules.BASELINE_SCORE}
    past, now = readings[20:50], readings[50]
    far = [min(abs(now[j] - np.nanmean(past[:, j])) / np.nanstd(past[:, j], ddof=1) / 4, 1) for j in range(14)
           if j != 3 and not np.isnan(now[j])]
    assert together[50] == pytest.approx(min(np.percentile(far, 80) + max(0, (1 - rul[50] / 125) * 0.15), 1), abs=6e-5)
