"""Live monitoring of the telemetry feed with Structured Streaming.

The feed is read as a stream with a fixed schema.  One keyed stateful step
(``applyInPandasWithState`` by engine and run) accepts a reading only when its
cycle exceeds every earlier-arrived cycle of its run (dropping repeats and
late, out-of-order rows), scores it against the run's previous readings and
tracks health and degradation.  State per key is small: the last 30
readings, the last 20 scores, a few counters and the ranges of cycles seen.  Status rules are stateless
column expressions after that step.

Each micro-batch is written by ``foreachBatch`` into folders keyed by the
batch id, overwritten on replay, so a restart from the checkpoint never
writes a row twice.  The per-unit state table is a new version per batch,
merged from the previous version, so replaying a batch leaves it unchanged.
"""

from __future__ import annotations

import bisect
import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from fleetspark import spec
from fleetspark.functions.numeric import finite
from fleetspark.streaming import rules

log = logging.getLogger(__name__)

SENSORS = spec.SIGNAL_SENSORS
MEASURES = spec.SETTINGS + SENSORS
HISTORY_KEEP = rules.HISTORY  # readings kept per key: enough for scores and forecast windows
# An idle period for feeds that need one; far beyond the hours a message can arrive late.
IDLE_TIMEOUT_MS = 7 * 24 * 3600 * 1000

LIVE_SCHEMA = StructType(
    [StructField("message_id", LongType()), StructField(spec.UNIT, LongType()), StructField("run_id", LongType()),
     StructField(spec.CYCLE, LongType()), StructField("event_time", TimestampType()),
     StructField("received_at", TimestampType()), StructField("rul", DoubleType())]
    + [StructField(c, DoubleType()) for c in MEASURES])

STATE_SCHEMA = StructType([
    StructField("last_cycle", LongType()),
    StructField("history", ArrayType(ArrayType(DoubleType()))),
    StructField("scores", ArrayType(LongType())),
    StructField("first_score", LongType()),
    StructField("count", LongType()),
    StructField("last_event", LongType()),
    StructField("seen", ArrayType(ArrayType(LongType()))),
])

OUT_FIELDS = ([StructField("status_in", StringType()), StructField("message_id", LongType()),
               StructField(spec.UNIT, LongType()), StructField("run_id", LongType()),
               StructField(spec.CYCLE, LongType()), StructField("event_time", TimestampType()),
               StructField("received_at", TimestampType()), StructField("rul", DoubleType())]
              + [StructField(c, DoubleType()) for c in MEASURES]
              + [StructField("anomaly_score", DoubleType()), StructField("health_score", DoubleType()),
                 StructField("degradation_rate", DoubleType()),
                 StructField("window", ArrayType(ArrayType(DoubleType())))])
OUT_SCHEMA = StructType(OUT_FIELDS)


def clean_feed(feed: DataFrame, max_rul: float = spec.MAX_RUL) -> DataFrame:
    """NaN and infinities as null, a missing remaining life as ``max_rul``."""
    return feed.select(
        "message_id", spec.UNIT, "run_id", spec.CYCLE, "event_time", "received_at",
        F.coalesce(finite("rul"), F.lit(float(max_rul))).alias("rul"), *[finite(c).alias(c) for c in MEASURES])


def first_sight(seen: list[list[int]], cycle: int) -> bool:
    """Whether ``cycle`` is new to ``seen``, sorted [first, last] ranges of cycles, to which it is added."""
    i = bisect.bisect_right(seen, cycle, key=lambda r: r[0])
    if i and cycle <= seen[i - 1][1]:
        return False
    joins_left, joins_right = i > 0 and seen[i - 1][1] == cycle - 1, i < len(seen) and seen[i][0] == cycle + 1
    start = seen[i - 1][0] if joins_left else cycle
    end = seen[i][1] if joins_right else cycle
    seen[i - joins_left:i + joins_right] = [[start, end]]
    return True


def monitor_key(key, batches, state, with_windows=False, idle_timeout_ms=None):
    """Stateful step for one (engine_id, run_id): accept, score and track health, in arrival order.

    State holds the last 30 accepted sensor rows, the last 20 scores (as
    integers), the first score, the count of accepted readings and the ranges of
    cycles seen, by which a repeat of a late or older message is still known as one.  With
    ``with_windows`` each reading with 30 accepted readings so far also
    carries that window (oldest first) for forecasting.  With
    ``idle_timeout_ms`` the state of a run expires once the feed's watermark
    passes the event time of its last accepted reading, so retired runs and
    overhauled units do not keep state forever.
    """
    if state.hasTimedOut:
        state.remove()
        return
    if state.exists:
        last_cycle, history, scores, first_score, count, last_event, seen = state.get
        history = [list(r) for r in (history or [])]
        scores = list(scores or [])
        seen = [list(r) for r in seen]
    else:
        last_cycle, history, scores, first_score, count, last_event, seen = None, [], [], None, 0, 0, []
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["received_at", "message_id"], kind="mergesort", ignore_index=True)
    cycles = pdf[spec.CYCLE].astype("int64").to_numpy()
    new = np.array([first_sight(seen, c) for c in cycles.tolist()])
    highest = np.maximum.accumulate(cycles if last_cycle is None else np.maximum(cycles, last_cycle))
    accepted = cycles > np.append(cycles[0] - 1 if last_cycle is None else last_cycle, highest[:-1])
    taken = pdf[accepted]
    values = taken[list(SENSORS)].to_numpy(dtype="float64", na_value=np.nan)
    found = rules.reading_scores(np.array(history, dtype="float64").reshape(-1, len(SENSORS)), values,
                                 taken["rul"].to_numpy(dtype="float64"))
    steps = np.rint(found * rules.SCALE).astype("int64")
    if first_score is None and len(steps):
        first_score = int(steps[0])
    measured = np.full((3, len(pdf)), np.nan)
    measured[:, accepted] = (found, rules.running_health(scores, steps),
                             rules.running_degradation(scores, steps, first_score, count))
    windows = np.full(len(pdf), None)
    if with_windows:
        rows = [[None if v is None or np.isnan(v) else v for v in r] for r in history + values.tolist()]
        for i, end in zip(np.flatnonzero(accepted), range(len(history) + 1, len(rows) + 1)):
            if end >= HISTORY_KEEP:
                windows[i] = rows[end - HISTORY_KEEP:end]
    latest = taken["event_time"].max()
    if pd.notna(latest):
        last_event = max(last_event, pd.Timestamp(latest).value // 1_000_000)
    state.update((int(highest[-1]), (history + values[-HISTORY_KEEP:].tolist())[-HISTORY_KEEP:],
                  (scores + steps.tolist())[-rules.HEALTH_WINDOW:], first_score, count + len(steps), int(last_event), seen))
    if idle_timeout_ms:
        # Expire when the watermark (latest event time less the idle period) passes this run's last reading.
        state.setTimeoutTimestamp(max(int(last_event), int(state.getCurrentWatermarkMs()), 1))
    columns = dict(pdf.items()) | dict(zip(("anomaly_score", "health_score", "degradation_rate"), measured)) | {
        "status_in": np.where(accepted, "accepted", np.where(new, "late", "repeat")), "window": windows}
    keys = ("message_id", spec.UNIT, "run_id", spec.CYCLE)
    yield pd.DataFrame({f.name: columns[f.name].astype("int64") if f.name in keys else columns[f.name] for f in OUT_FIELDS})


def monitored(stream: DataFrame, with_windows: bool = False, idle_timeout_ms: int | None = None) -> DataFrame:
    """The keyed stateful step over a (streaming or static) feed: every message with its fate and scores.

    ``idle_timeout_ms`` applies to streams only.  It becomes the watermark
    delay on ``event_time``: a run whose last reading lies that far behind the
    feed's latest event time loses its state, and a message arriving more than
    that late is dropped by the watermark.  It should be far longer than the
    latest a message can arrive.
    """
    idle = idle_timeout_ms if stream.isStreaming else None
    feed = clean_feed(stream)
    if idle:
        feed = feed.withWatermark("event_time", f"{int(idle)} milliseconds")

    def step(key, batches, state):
        return monitor_key(key, batches, state, with_windows, idle)

    timeout = GroupStateTimeout.EventTimeTimeout if idle else GroupStateTimeout.NoTimeout
    return feed.groupBy(spec.UNIT, "run_id").applyInPandasWithState(
        step, OUT_SCHEMA, STATE_SCHEMA, "append", timeout)


# ---- sinks ----------------------------------------------------------------------

@dataclass
class LiveOutputs:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def merge_unit_state(spark: SparkSession, out: LiveOutputs, batch: DataFrame, batch_id: int) -> DataFrame:
    """New version of the per-unit state: previous version merged with this batch, by engine_id."""
    cols = ["run_id", spec.CYCLE, "event_time", "rul", "anomaly_score", "health_score", "degradation_rate",
            "failure_risk", "priority", "urgency", "is_anomaly", "status"]
    fresh = batch.groupBy(spec.UNIT, "run_id").agg(
        F.max_by(F.struct(*cols), spec.CYCLE).alias("_row"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomaly_events"))
    prev_path = out.path(f"unit_state/v={batch_id - 1}")
    parts = [fresh]
    if batch_id > 0 and _exists(spark, prev_path):
        prev = spark.read.parquet(prev_path)
        parts.append(prev.select(spec.UNIT, "run_id", F.struct(*cols).alias("_row"), "anomaly_events"))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    per_run = merged.groupBy(spec.UNIT, "run_id").agg(
        F.max_by("_row", F.col("_row.cycle")).alias("_row"), F.sum("anomaly_events").cast("long").alias("anomaly_events"))
    current = per_run.groupBy(spec.UNIT).agg(F.max_by(F.struct("_row", "anomaly_events"), "run_id").alias("_s"))
    state = current.select(spec.UNIT, *[F.col(f"_s._row.{c}").alias(c) for c in cols], F.col("_s.anomaly_events"))
    path = out.path(f"unit_state/v={batch_id}")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists in the file system that Spark itself would use for it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def fleet_snapshot(state: DataFrame) -> DataFrame:
    return state.agg(
        F.count("*").cast("long").alias("active_units"),
        F.coalesce(F.avg("health_score"), F.lit(100.0)).alias("fleet_health"),
        F.coalesce(F.avg("failure_risk"), F.lit(0.0)).alias("fleet_risk"),
        F.coalesce(F.sum("anomaly_events"), F.lit(0)).cast("long").alias("total_events"),
        F.count_if(F.col("status") == "Critical").cast("long").alias("critical_units"))


def process_batch(spark: SparkSession, out: LiveOutputs, batch: DataFrame, batch_id: int,
                  detector=None, forecaster=None) -> None:
    """Write one micro-batch: clean readings, counts, scored readings, events, unit state and snapshot."""
    batch = batch.persist()
    accepted = batch.filter(F.col("status_in") == "accepted").drop("status_in")
    _write_batch(accepted.drop("anomaly_score", "health_score", "degradation_rate", "window"),
                 out.path("readings"), batch_id)
    counts = batch.groupBy("status_in").agg(F.count("*").cast("long").alias("messages"))
    _write_batch(counts, out.path("ingest_counts"), batch_id)
    scored = rules.with_status(accepted.drop("window"))
    _write_batch(scored, out.path("scored"), batch_id)
    _write_batch(scored.filter(F.col("is_anomaly")), out.path("events"), batch_id)
    state = merge_unit_state(spark, out, spark.read.parquet(out.path(f"scored/batch_id={batch_id}")), batch_id)
    _write_batch(fleet_snapshot(state).withColumn("batch_id_value", F.lit(batch_id)), out.path("snapshots"), batch_id)
    if detector is not None:
        from fleetspark.plans.anomaly import live_scores

        keys = (spec.UNIT, "run_id", spec.CYCLE)
        _write_batch(live_scores(detector, accepted.select(*keys, *SENSORS), keys), out.path("model_scores"),
                     batch_id)
    if forecaster is not None:
        _write_batch(forecast_windows(forecaster, accepted), out.path("forecasts"), batch_id)
    batch.unpersist()


def forecast_windows(forecaster, accepted: DataFrame) -> DataFrame:
    """Scores the last-30-readings window carried by every reading that has one."""
    from fleetspark.operators.maintenance import forecast_columns

    feats = forecaster.settings.features
    idx = [SENSORS.index(c) for c in feats]
    lo = [forecaster.ranges.ranges[c][0] for c in feats]
    span = [(forecaster.ranges.ranges[c][1] - forecaster.ranges.ranges[c][0]) or 1.0 for c in feats]
    scaled = F.transform(F.col("window"), lambda r: F.array(*[
        F.coalesce(((F.get(r, i) - F.lit(lo[j])) / F.lit(span[j])), F.lit(0.0))
        for j, i in enumerate(idx)]))
    wins = accepted.filter(F.col("window").isNotNull()).select(spec.UNIT, "run_id", spec.CYCLE,
                                                               scaled.alias("window"))
    pred = forecaster.predict_windows(wins).drop("window")
    return forecast_columns(pred, actual_col=None).select(spec.UNIT, "run_id", spec.CYCLE, "predicted_rul",
                                                         "confidence", "risk_category", "maintenance_urgency")


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """The feed's Parquet files in ``source_dir`` as a stream.

    ``file_glob`` limits them to the matching entries of the folder, each of
    which may be one file or a folder of files.
    """
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces even a plain name is a pattern; a plain path would have to be a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}" if file_glob else source_dir)


def run_live_monitor(spark: SparkSession, source_dir: str, out_root: str, detector=None, forecaster=None,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None,
                     idle_timeout_ms: int | None = None) -> LiveOutputs:
    """Process everything available in ``source_dir`` (Parquet files of the feed) and stop.

    ``file_glob`` limits the stream to matching files and subfolders of the folder.
    By default every run keeps its state; ``idle_timeout_ms`` drops that of runs silent that long.

    Restartable: the checkpoint under ``out_root`` records progress and state,
    and a later call picks up only new files.
    """
    out = LiveOutputs(out_root)
    stream = feed_stream(spark, source_dir, max_files_per_trigger, file_glob)
    query = (monitored(stream, with_windows=forecaster is not None, idle_timeout_ms=idle_timeout_ms).writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, out, df, bid, detector, forecaster))
             .option("checkpointLocation", out.path("checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return out


# ---- reading the outputs ------------------------------------------------------------

def read_all(spark: SparkSession, out: LiveOutputs, name: str) -> DataFrame:
    return spark.read.parquet(out.path(name)).drop("batch_id")


def ingest_counts(spark: SparkSession, out: LiveOutputs) -> DataFrame:
    """Per micro-batch: messages accepted, dropped as repeats and dropped as late or out of order."""
    fates = ("accepted", "repeat", "late")
    per_batch = (spark.read.parquet(out.path("ingest_counts")).groupBy("batch_id").pivot("status_in", list(fates))
                 .agg(F.sum("messages")))
    return per_batch.select(F.col("batch_id").cast("long").alias("batch_id"),
                            *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f"{f}_messages") for f in fates])


def latest_state(spark: SparkSession, out: LiveOutputs) -> DataFrame:
    versions = spark.read.parquet(out.path("unit_state"))
    last = versions.agg(F.max("v")).first()[0]
    return spark.read.parquet(out.path(f"unit_state/v={last}"))


def last_snapshot(spark: SparkSession, out: LiveOutputs) -> DataFrame:
    snaps = spark.read.parquet(out.path("snapshots"))
    top = snaps.orderBy(F.col("batch_id").desc()).limit(1)
    return top.select("active_units", "fleet_health", "fleet_risk", "total_events", "critical_units")


def unit_history(spark: SparkSession, out: LiveOutputs, keep: int = 80) -> DataFrame:
    """The last ``keep`` accepted readings of each unit's current run, by cycle."""
    scored = read_all(spark, out, "scored")
    current = latest_state(spark, out).select(spec.UNIT, F.col("run_id").alias("_run"))
    cur = scored.join(current, spec.UNIT).filter(F.col("run_id") == F.col("_run"))
    w = Window.partitionBy(spec.UNIT).orderBy(F.col(spec.CYCLE).desc())
    top = cur.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= keep)
    return top.select(spec.UNIT, "run_id", spec.CYCLE, "rul", "anomaly_score", "health_score", "failure_risk",
                      *SENSORS)


def event_log(spark: SparkSession, out: LiveOutputs, n: int = 20, engine_id: int | None = None) -> DataFrame:
    events = read_all(spark, out, "events")
    if engine_id is not None:
        events = events.filter(F.col(spec.UNIT) == engine_id)
    order = [F.col("event_time").desc(), F.col(spec.UNIT), F.col("run_id"), F.col(spec.CYCLE)]
    return events.orderBy(*order).limit(n).select(spec.UNIT, "run_id", spec.CYCLE, "event_time", "anomaly_score",
                                                  "failure_risk", "status")
