"""One row per unit, run and hour of the live feed, corrected as late messages arrive.

Every micro-batch adds its messages to a store kept by day, then works out
anew the hours they belong to from all deliveries so far.  These rows are
written under the batch's number; the newest version of an hour is the valid
one.  A replayed batch overwrites its own folders, so a restart neither loses
nor repeats a message, and no message is too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions.numeric import finite
from fleetspark.streaming.live import feed_stream

SENSORS = spec.SIGNAL_SENSORS
HOUR = (spec.UNIT, "run_id", "hour_start")


def hourly_rows(deliveries: DataFrame) -> DataFrame:
    """Count, cycle range and mean finite sensor values per unit, run and full UTC hour of the event time.

    Deliveries with the same ``message_id`` are one message, and the one
    received first counts.  Should two of them differ though received at the
    same time, the smaller row in column order counts, nulls first.
    """
    values = F.struct("received_at", *HOUR, spec.CYCLE, *SENSORS)
    messages = deliveries.groupBy("message_id").agg(F.min(values).alias("m")).select("m.*")
    return messages.groupBy(*HOUR).agg(
        F.count("*").alias("readings"), F.min(spec.CYCLE).alias("first_cycle"), F.max(spec.CYCLE).alias("last_cycle"),
        *[F.avg(c).alias(f"{c}_mean") for c in SENSORS])


def with_hour(feed: DataFrame) -> DataFrame:
    """The columns the rollup needs, with NaN and infinities as null.  Hours are cut from epoch seconds, in any time zone."""
    seconds = F.unix_seconds("event_time")
    return feed.select("message_id", "received_at", spec.UNIT, "run_id", spec.CYCLE,
                       F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start"),
                       F.floor(seconds / 86400).cast("int").alias("day"), *[finite(c).alias(c) for c in SENSORS])


def update_hours(spark: SparkSession, out_root: str, batch: DataFrame, batch_id: int) -> None:
    """Store the batch's messages and write the hours they touch."""
    store = f"{out_root}/messages"
    batch.write.mode("overwrite").partitionBy("day").parquet(f"{store}/batch_id={batch_id}")
    added = spark.read.schema(batch.schema).parquet(f"{store}/batch_id={batch_id}")
    days = [r.day for r in added.select("day").distinct().collect()]
    # Deliveries of a message agree in unit, run and event time, so those of a touched hour lie in its day.
    known = spark.read.schema(batch.schema).parquet(store).filter(F.col("day").isin(days))
    touched = known.join(added.select(*HOUR).distinct(), list(HOUR), "left_semi")
    hourly_rows(touched).write.mode("overwrite").parquet(f"{out_root}/hours/batch_id={batch_id}")


def run_hourly_rollup(spark: SparkSession, source_dir: str, out_root: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Take in everything new in ``source_dir``, then return the hourly table; a later call goes on from there."""
    stream = with_hour(feed_stream(spark, source_dir, max_files_per_trigger, file_glob))
    query = (stream.writeStream.foreachBatch(lambda batch, i: update_hours(spark, out_root, batch, i))
             .option("checkpointLocation", f"{out_root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return hourly_table(spark, out_root)


def hourly_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest version of every hour."""
    versions = spark.read.parquet(f"{out_root}/hours")
    columns = [c for c in versions.columns if c not in (*HOUR, "batch_id")]
    newest = versions.groupBy(*HOUR).agg(F.max_by(F.struct(*columns), "batch_id").alias("newest"))
    return newest.select(*HOUR, "newest.*")
