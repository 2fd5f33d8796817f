"""Publishing trips to message topics and reading them back.

Rides go to the rides topic keyed by drop-off zone, with the vendor and
payment type as text and the rate code and zone ids as 64-bit numbers;
pickups go to the pickup topic keyed by pickup zone.  Values are JSON with
nulls written as JSON null and times as ISO-8601 local time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro

from cabflow.operators.partitions import spread_over_cores
from cabflow.plans.ingest import data_lines, first_file
from cabflow.schemas import PICKUP_MESSAGE_DDL, RIDE_MESSAGE_DDL, YELLOW_DDL, struct_of
from cabflow.session import fresh_path
from cabflow.sources.csv_lines import cell_at, strict_reason, typed_by_position
from cabflow.sources.tables import read_table
from cabflow.sources.topics import (TopicLocation, envelope, publish, publish_bytes, read_bytes,
                                    read_messages)
from cabflow.streaming.decode import decode_json, encode_json, parsed

def ride_value(trips: DataFrame) -> Column:
    """The JSON ride value of a yellow trip row."""
    return encode_json(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in struct_of(RIDE_MESSAGE_DDL).fields])


def decoded(messages: DataFrame, ddl: str, *extra: str) -> DataFrame:
    """Messages read back from a topic with their JSON value decoded."""
    return decode_json(messages.withColumn("payload", parsed("value")), "value", "payload", ddl, list(extra))


def publish_rides(yellow: DataFrame, where: TopicLocation) -> None:
    """One message per trip with a drop-off zone, keyed by it; the record time
    is the trip's drop-off."""
    rides = spread_over_cores(yellow).filter(F.col("DOLocationID").isNotNull())
    publish(rides.select(*envelope(F.col("DOLocationID").cast("string"), ride_value(rides),
                                   F.col("tpep_dropoff_datetime"))), where)


def rides_to_topic(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    where = TopicLocation(path=topic or fresh_path(spark, "rides-topic"))
    publish_rides(read_table(spark, base_dir, "yellow_trips"), where)
    return decoded(read_messages(spark, where, streaming=False), RIDE_MESSAGE_DDL, "key")


def publish_pickups(yellow: DataFrame, where: TopicLocation) -> None:
    """One message per trip keyed by pickup zone; the record time is the
    pickup."""
    value = encode_json(F.col("PULocationID").cast("bigint").alias("PULocationID"),
                        "tpep_pickup_datetime")
    publish(spread_over_cores(yellow).select(*envelope(F.col("PULocationID").cast("string"), value,
                                    F.col("tpep_pickup_datetime"))), where)


def pickups_to_topic(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    where = TopicLocation(path=topic or fresh_path(spark, "pickups-topic"))
    publish_pickups(read_table(spark, base_dir, "yellow_trips"), where)
    return decoded(read_messages(spark, where, streaming=False), PICKUP_MESSAGE_DDL, "key")


def json_round_trip(yellow: DataFrame) -> DataFrame:
    """Each row encoded as a JSON object and decoded back with the yellow
    layout."""
    text = spread_over_cores(yellow).select(encode_json(*yellow.columns).alias("value"))
    return decode_json(text.withColumn("payload", parsed("value")), "value", "payload", YELLOW_DDL, [])


def json_ride_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_round_trip(read_table(spark, base_dir, "yellow_trips"))


def raw_round_trip(messages: DataFrame, where: TopicLocation) -> DataFrame:
    """Publish key and value as UTF-8 bytes, read the topic from the
    earliest position and decode."""
    publish_bytes(messages.select(
        F.lit(0).alias("msg_partition"), F.col("record_time"),
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")), where)
    back = read_bytes(messages.sparkSession, where)
    return back.select(F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"))


def raw_message_roundtrip(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    where = TopicLocation(path=topic or fresh_path(spark, "raw-topic"))
    return raw_round_trip(read_table(spark, base_dir, "pickup_messages"), where)


# ------------------------------------------------------------ CSV replay

class BadLinesError(ValueError):
    """A strict CSV read met lines it rejects."""


def strict_ride_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a rejection reason: field count, empty cell, bad
    number or bad time (null when the line is good)."""
    data = data_lines(lines)
    empty = F.exists(F.col("fields"), lambda x: x == "")
    reason = (F.when(F.size("fields") != 18, F.lit("field_count"))
              .when(empty, F.lit("empty_cell"))
              .otherwise(strict_reason(YELLOW_DDL)))
    return data.withColumn("reason", reason)


def replay_csv(lines: DataFrame, where: TopicLocation, now: dt.datetime, on_error: str = "fail",
               quarantine: str | None = None) -> None:
    """Parse ride lines strictly, restamp each ride to ``now`` (drop-off now,
    pickup 20 minutes earlier, record time now) and publish it keyed by
    drop-off zone.  With 'fail' a bad line fails the job before anything is
    published; with 'quarantine' bad lines are kept with file and line."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"unknown on_error {on_error!r}")
    checked = strict_ride_lines(lines)
    bad = checked.filter(F.col("reason").isNotNull())
    if on_error == "fail":
        first = bad.select("file_name", "line_no", "reason").orderBy("file_name", "line_no").first()
        if first is not None:
            raise BadLinesError(f"rejected line {first['file_name']}:{first['line_no']} ({first['reason']})")
    elif quarantine:
        bad.select("file_name", "line_no", "line", "reason").write.mode("append").parquet(quarantine)
    good = checked.filter(F.col("reason").isNull())
    typed = good.select(*typed_by_position(YELLOW_DDL), cell_at(0).alias("_vendor"),
                        cell_at(9).alias("_payment"))
    clock = F.lit(now)
    restamped = typed.withColumns({
        "VendorID": F.col("_vendor"), "payment_type": F.col("_payment"),
        "tpep_dropoff_datetime": clock,
        "tpep_pickup_datetime": clock - F.expr("INTERVAL 20 MINUTES")})
    publish(restamped.select(*envelope(F.col("DOLocationID").cast("string"),
                                       ride_value(restamped), clock)), where)


REPLAY_COLUMNS = ["key", "record_time", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  "passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
                  "total_amount"]


def rides_csv_to_topic(spark: SparkSession, base_dir: str, file_name: str | None = None,
                       now: str = "2022-03-01 00:00:00", on_error: str = "fail",
                       topic: str | None = None) -> DataFrame:
    lines = read_table(spark, base_dir, "monthly_csv_lines")
    name = file_name or first_file(lines, "yellow")
    root = topic or fresh_path(spark, "replay")
    where = TopicLocation(path=f"{root}/rides")
    replay_csv(lines.filter(F.col("file_name") == name), where,
               dt.datetime.strptime(now, "%Y-%m-%d %H:%M:%S"), on_error, f"{root}/quarantine")
    back = read_messages(spark, where, streaming=False)
    return decoded(back, RIDE_MESSAGE_DDL, "key", "record_time").select(*REPLAY_COLUMNS)


def rides_csv_to_topic_quarantined(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replay of the first yellow file with bad lines quarantined."""
    return rides_csv_to_topic(spark, base_dir, on_error="quarantine")


# ------------------------------------------------------------ vendor records

VENDOR_RECORD = json.dumps({"type": "record", "name": "VendorRide", "fields": [
    {"name": "vendor_id", "type": "string"}, {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"}]})


def vendor_records(yellow: DataFrame, where: TopicLocation, quarantine: str | None = None) -> DataFrame:
    """Project rides to (vendor, passengers, distance) keyed by vendor, encode
    them under the original record schema and publish; rows missing a
    required field are quarantined.  Returns the records decoded back.  Needs
    Spark's Avro module on the cluster."""
    spark = yellow.sparkSession
    required = F.col("VendorID").isNotNull() & F.col("passenger_count").isNotNull() \
        & F.col("trip_distance").isNotNull()
    if quarantine:
        yellow.filter(~required).write.mode("append").parquet(quarantine)
    records = yellow.filter(required).select(
        F.col("VendorID").cast("string").alias("vendor_id"), "passenger_count", "trip_distance")
    value = to_avro(F.struct("vendor_id", "passenger_count", "trip_distance"), VENDOR_RECORD)
    publish_bytes(records.select(F.lit(0).alias("msg_partition"), F.current_timestamp().alias("record_time"),
                                 F.encode("vendor_id", "UTF-8").alias("key"), value.alias("value")), where)
    back = read_bytes(spark, where)
    rec = from_avro(F.col("value"), VENDOR_RECORD)
    return back.select(F.decode("key", "UTF-8").alias("key"), rec.alias("r")).select(
        "key", "r.vendor_id", F.col("r.passenger_count").cast("int").alias("passenger_count"),
        "r.trip_distance")


def vendor_ride_records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    root = topic or fresh_path(spark, "vendor-records")
    return vendor_records(read_table(spark, base_dir, "yellow_trips"),
                          TopicLocation(path=f"{root}/topic"), f"{root}/quarantine")


JSON_RIDE_ROUNDTRIP_SQL = "SELECT * FROM yellow_trips"

PICKUPS_TO_TOPIC_SQL = """
SELECT CAST(PULocationID AS VARCHAR) AS key, CAST(PULocationID AS BIGINT) AS PULocationID,
       tpep_pickup_datetime FROM yellow_trips
"""

RIDES_TO_TOPIC_SQL = """
SELECT CAST(DOLocationID AS VARCHAR) AS key, CAST(VendorID AS VARCHAR) AS VendorID,
       tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips WHERE DOLocationID IS NOT NULL
"""

RAW_MESSAGE_ROUNDTRIP_SQL = "SELECT key, value FROM pickup_messages"

VENDOR_RIDE_RECORDS_SQL = """
SELECT CAST(VendorID AS VARCHAR) AS key, CAST(VendorID AS VARCHAR) AS vendor_id, passenger_count,
       trip_distance
FROM yellow_trips
WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
"""
