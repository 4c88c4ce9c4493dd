"""Throttling alerts over sliding one-hour windows of the API log, as a stream.

Windows are one hour long and start every fifteen minutes (UTC); a window
is emitted once, when the watermark (newest event time minus the allowed
lateness) has passed its end, if the account was throttled at least three
times in it. Counts are partial aggregates in the state store, so the
stream never holds raw calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercatus.streaming.common import state_folder, stream_table

ALERT_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("throttles", T.LongType())])
MIN_THROTTLES = 3


def window_counts(calls: DataFrame, lateness: str | None = None) -> DataFrame:
    """Throttled calls per account and sliding window (batch or streaming input)."""
    thr = calls.where(F.col("status") == 429)
    if lateness:
        thr = thr.withWatermark("called_at", lateness)
    return (thr.groupBy("instance_id", F.window("called_at", "1 hour", "15 minutes"))
            .agg(F.count(F.lit(1)).alias("throttles")))


def alerts(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("throttles") >= MIN_THROTTLES).select(
        "instance_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.col("throttles").cast("bigint").alias("throttles"))


def start(calls: DataFrame, folder: str, lateness: str = "2 hours", available_now: bool = True):
    writer = (alerts(window_counts(calls, lateness)).writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/alerts").option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows still held in the state store (not yet final) that already qualify.

    Read with the state data source, so a caught-up run can report the
    windows the watermark has not closed yet.
    """
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    counts = state.select(F.col("key.instance_id").alias("instance_id"), F.col("key.window").alias("window"),
                          F.col("value.count").alias("throttles"))
    return alerts(counts)


def throttle_alert_stream(spark: SparkSession, base: str, lateness: str = "2 hours") -> DataFrame:
    """Run the alert stream over the landed API log until caught up.

    Returns the windows emitted as final plus those still open at the end of
    the input, which is what the stream emits once later calls arrive.
    """
    folder = state_folder(spark, "throttle_alert_stream", base)
    start(stream_table(spark, base, "api_calls"), folder, lateness).awaitTermination()
    emitted = spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts")
    return emitted.unionByName(open_windows(spark, folder)).dropDuplicates(["instance_id", "window_start"])
