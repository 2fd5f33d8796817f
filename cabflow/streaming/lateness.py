"""Lateness of messages against their partition's stream time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.sequences import DEFAULT_SEGMENT, prefix_max_before, seconds_between
from cabflow.sources.tables import read_table
from cabflow.streaming.rides import counted_rides


def mark_late(messages: DataFrame, grace_seconds: float = 5.0,
              segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """stream_time of a message is the largest record time among earlier
    offsets of its partition; it is late when it trails that by more than the
    grace period."""
    timed = prefix_max_before(messages.select("msg_offset", "msg_partition", "record_time"),
                              "msg_partition", "msg_offset", "record_time", "stream_time", segment)
    lag = seconds_between(F.col("stream_time"), F.col("record_time"))
    return timed.select("msg_offset", "msg_partition", "record_time", lag.alias("lag_seconds"),
                        F.coalesce(lag > grace_seconds, F.lit(False)).alias("is_late"))


def late_message_filter(spark: SparkSession, base_dir: str, grace_seconds: float = 5.0) -> DataFrame:
    return mark_late(read_table(spark, base_dir, "ride_messages"), grace_seconds)


def window_counts_by_partition_time(messages: DataFrame, size_seconds: int = 10,
                                    grace_seconds: int = 5, segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """Tumbling-window counts per key under a per-partition grace rule: a
    message is dropped once its partition's stream time (the largest record
    time up to and including it, in offset order) has reached its window's
    end plus the grace period.  This is the rule of a stream processor that
    tracks time per input partition; Spark's own watermark is global.

    Counted messages have a key and a value that is a complete JSON object;
    stream time advances with every message of the partition.
    """
    timed = prefix_max_before(messages, "msg_partition", "msg_offset", "record_time", "_before", segment)
    size = size_seconds * 1_000_000
    start_us = F.floor(F.unix_micros("record_time") / F.lit(size)) * F.lit(size)
    rows = counted_rides(timed).select(
        "key", F.timestamp_micros(start_us.cast("bigint")).alias("window_start"),
        F.greatest("_before", "record_time").alias("stream_time"))
    rows = rows.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds)))
    kept = rows.filter(F.col("window_end") + F.make_dt_interval(secs=F.lit(grace_seconds)) > F.col("stream_time"))
    return kept.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("count"))


def ride_window_count_by_partition_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_counts_by_partition_time(read_table(spark, base_dir, "ride_messages"))


LATE_MESSAGE_FILTER_SQL = """
WITH t AS (
  SELECT msg_offset, msg_partition, record_time,
         max(record_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM ride_messages)
SELECT msg_offset, msg_partition, record_time,
       (epoch_us(stream_time) - epoch_us(record_time)) / 1000000.0 AS lag_seconds,
       coalesce((epoch_us(stream_time) - epoch_us(record_time)) / 1000000.0 > 5, false) AS is_late
FROM t
"""

RIDE_WINDOW_COUNT_BY_PARTITION_TIME_SQL = """
WITH t AS (
  SELECT *, greatest(record_time, max(record_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stream_time,
         to_timestamp(floor(epoch_us(record_time) / 10000000) * 10) AS ws
  FROM ride_messages),
c AS (
  SELECT key, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 10 SECOND) AS window_end
  FROM t
  WHERE key IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
    AND ws + INTERVAL 15 SECOND > stream_time)
SELECT key, window_start, window_end, count(*)::BIGINT AS count FROM c GROUP BY 1, 2, 3
"""
