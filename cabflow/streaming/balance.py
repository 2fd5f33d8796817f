"""Where cabs become free and where they are wanted: rides ended and pickups
begun per zone and hour, published while both topics are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import hour_start
from cabflow.session import fresh_path
from cabflow.sources.topics import TopicLocation, read_messages
from cabflow.streaming.decode import decode_json, encode_json, is_object, parsed, typed_field
from cabflow.streaming.rides import pickup_topic, ride_topic, with_payload
from cabflow.streaming.runner import published_messages, run_batches

BALANCE_DDL = "zone BIGINT, hour TIMESTAMP, arrivals BIGINT, departures BIGINT, surplus BIGINT"


def zone_events(messages: DataFrame, zone: str, time: str, arrivals: int) -> DataFrame:
    """One row per message with a zone and a time, counting as an arrival or a departure."""
    value = with_payload(messages).filter(is_object(F.col("payload")))
    return value.select(typed_field(F.col("payload"), zone, "bigint").alias("zone"),
                        hour_start(typed_field(F.col("payload"), time, "timestamp")).alias("hour"),
                        F.lit(arrivals).alias("arrivals"), F.lit(1 - arrivals).alias("departures")).dropna()


def zone_balances(rides: DataFrame, pickups: DataFrame) -> DataFrame:
    """Rides ended, pickups begun and their difference per zone and hour.

    Both topics feed one aggregate, by the times in their values.  It has no
    watermark, so no message comes too late; its state is a row per zone and
    hour.
    """
    events = (zone_events(rides, "DOLocationID", "tpep_dropoff_datetime", 1)
              .unionByName(zone_events(pickups, "PULocationID", "tpep_pickup_datetime", 0)))
    return (events.groupBy("zone", "hour").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
            .withColumn("surplus", F.col("arrivals") - F.col("departures")))


def publish_balances(spark: SparkSession, rides: TopicLocation, pickups: TopicLocation, root: str,
                     to: TopicLocation | None = None, max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """Publish each changed balance as JSON, keyed by zone, to the topic
    ``to`` (``<root>/balances`` by default); return the last one published for
    every zone and hour.

    With ``trigger={"processingTime": "1 minute"}`` the job runs until it is
    stopped; a restart with the same root goes on where it stopped.
    """
    to = to or TopicLocation(path=f"{root}/balances")
    balances = zone_balances(*(read_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
                               for topic in (rides, pickups)))
    run_batches(balances, root, f"{root}/checkpoint", {}, "update", [(to, lambda b: b.select(
        F.col("zone").cast("string").alias("key"), encode_json(*b.columns).alias("value")))], trigger)
    messages = published_messages(spark, to).withColumn("payload", parsed("value"))
    changes = decode_json(messages, "value", "payload", BALANCE_DDL, ["msg_offset"])
    # Messages of one key keep their order, so the largest offset is the last.
    return (changes.groupBy("zone", "hour")
            .agg(F.max_by(F.struct("arrivals", "departures", "surplus"), "msg_offset").alias("last"))
            .select("zone", "hour", "last.*"))


def zone_balance_to_topic(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return publish_balances(spark, ride_topic(base_dir), pickup_topic(base_dir), root or fresh_path(spark, "zone-balance"))


_TIME = r"'^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$'"


def _events_sql(topic: str, zone: str, time: str, arrivals: int) -> str:
    return f"""
  SELECT TRY_CAST(value ->> '$.{zone}' AS BIGINT) AS zone, {arrivals} AS arrival,
         CASE WHEN regexp_matches(value ->> '$.{time}', {_TIME}) THEN date_trunc('hour', TRY_CAST(value ->> '$.{time}' AS TIMESTAMP)) END AS hour
  FROM (SELECT CASE WHEN json_valid(value) THEN value END AS value FROM {topic}) WHERE json_type(value) = 'OBJECT'"""


ZONE_BALANCE_TO_TOPIC_SQL = f"""
WITH events AS ({_events_sql("ride_messages", "DOLocationID", "tpep_dropoff_datetime", 1)}
  UNION ALL {_events_sql("pickup_messages", "PULocationID", "tpep_pickup_datetime", 0)})
SELECT zone, hour, sum(arrival)::BIGINT AS arrivals, sum(1 - arrival)::BIGINT AS departures, sum(2 * arrival - 1)::BIGINT AS surplus
FROM events WHERE zone IS NOT NULL AND hour IS NOT NULL GROUP BY zone, hour
"""
