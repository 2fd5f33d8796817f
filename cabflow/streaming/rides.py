"""Stream jobs over the rides and pickups topics.

Message keys are zone ids as text.  Counted rides have a key and a value that
is a complete JSON object.  All jobs read a topic through
``sources.topics.read_messages`` and checkpoint under the job's folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import whole_minutes_between
from cabflow.operators.sequences import DEFAULT_SEGMENT, running_count
from cabflow.operators.zones import small_side
from cabflow.schemas import RIDE_MESSAGE_DDL
from cabflow.session import fresh_path
from cabflow.sources.lake import read_if_present
from cabflow.sources.tables import table_path
from cabflow.sources.topics import TopicLocation, read_messages
from cabflow.streaming.decode import decode_json, encode_json, is_object, parsed, typed_field
from cabflow.streaming.runner import published_messages, read_output, run_batches, run_each, run_to_files


def ride_topic(base_dir: str) -> TopicLocation:
    return TopicLocation(path=table_path(base_dir, "ride_messages"))


def pickup_topic(base_dir: str) -> TopicLocation:
    return TopicLocation(path=table_path(base_dir, "pickup_messages"))


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages with their value parsed once into a ``payload`` variant."""
    return messages.withColumn("payload", parsed("value"))


def counted_rides(messages: DataFrame) -> DataFrame:
    """Ride messages that count: a key and a complete JSON object value."""
    return with_payload(messages).filter(F.col("key").isNotNull() & is_object(F.col("payload")))


# ------------------------------------------------------------- re-keying

def rekey_by_pickup_zone(messages: DataFrame) -> DataFrame:
    """Key each ride by the pickup zone of its payload (null if absent)."""
    rides = with_payload(messages).filter(is_object(F.col("payload")))
    return rides.select("msg_offset",
                        typed_field(F.col("payload"), "PULocationID", "bigint").cast("string").alias("key"),
                        "record_time", "value")


def rides_keyed_by_pickup_zone(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_path(spark, "rekeyed")
    stream = rekey_by_pickup_zone(read_messages(spark, ride_topic(base_dir)))
    run_to_files(stream, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


# ------------------------------------------------------------- decoding

RIDE_DECODED_COLUMNS = ["msg_offset", "key", "record_time"]


def decode_rides(messages: DataFrame) -> DataFrame:
    """Typed ride fields for messages whose value is a JSON object, plus
    ``decodable`` and a quarantine ``reason`` for the others."""
    rides = with_payload(messages)
    ok = is_object(F.col("payload"))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(~ok, F.lit("not a complete JSON object")))
    flagged = rides.withColumns({"decodable": ok, "reason": reason})
    return decode_json(flagged, "value", "payload", RIDE_MESSAGE_DDL,
                       [*RIDE_DECODED_COLUMNS, "value", "decodable", "reason"])


def decode_ride_topic(spark: SparkSession, where: TopicLocation, root: str,
                      start: str = "earliest") -> DataFrame:
    """Decode the topic as a stream; undecodable messages go to
    ``<root>/quarantine`` with offset and reason.  Rerunning with the same
    root resumes after the last committed position."""
    decoded = decode_rides(read_messages(spark, where, starting=start, start_kept_at=f"{root}/start"))
    fields = [f.name for f in decoded.schema.fields
              if f.name not in ("value", "decodable", "reason")]
    run_batches(decoded, root, f"{root}/checkpoint", {
        "decoded": lambda b: b.filter("decodable").select(*fields),
        "quarantine": lambda b: b.filter(~F.col("decodable")).select("msg_offset", "key", "value", "reason"),
    })
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in decoded.select(*fields).schema.fields)
    return read_output(spark, f"{root}/decoded", ddl)


def ride_topic_decode(spark: SparkSession, base_dir: str, start: str = "earliest",
                      root: str | None = None) -> DataFrame:
    return decode_ride_topic(spark, ride_topic(base_dir), root or fresh_path(spark, "ride-decode"), start)


# ------------------------------------------------------------- counts

def running_counts(spark: SparkSession, where: TopicLocation, root: str, to: TopicLocation | None = None,
                   max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-key running count in update mode; every micro-batch publishes its
    changed counts as text to the topic ``to`` (``<root>/counts`` by default).
    The final state is the largest count published per key.  State holds one
    row per key."""
    to = to or TopicLocation(path=f"{root}/counts")
    counts = counted_rides(read_messages(spark, where, max_files_per_trigger=max_files_per_trigger)).groupBy("key").count()
    run_batches(counts, root, f"{root}/checkpoint", {}, "update",
                [(to, lambda b: b.select("key", F.col("count").cast("string").alias("value")))], trigger)
    return published_messages(spark, to).groupBy("key").agg(F.max(F.col("value").cast("long")).alias("count"))


def ride_running_count(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return running_counts(spark, ride_topic(base_dir), root or fresh_path(spark, "ride-counts"))


def tables_before(batch_id: int) -> list[int]:
    """The micro-batches whose stored sums add up to everything before ``batch_id``, latest first.

    The sums of micro-batch n - 1 cover the last ``n & -n`` micro-batches up to it, so that they are
    few: one for each 1 in the binary form of ``batch_id``.
    """
    found = []
    while batch_id:
        found.append(batch_id - 1)
        batch_id -= batch_id & -batch_id
    return found


def _count_updates_batch(root: str, segment: int):
    """foreachBatch step of the per-message running count.

    Within the micro-batch each message gets its rank among its key's
    messages (segmented by offset, so a hot key is spread over many tasks);
    the key's total before the batch is the sum over a few tables of earlier
    batches.  The batch then writes its updates and its own such table, most
    often of its own keys only, under its batch id: a replayed batch reads the
    same tables and rewrites the same output.
    """
    def sums(spark: SparkSession, batch_id: int) -> DataFrame:
        found = read_if_present(spark, f"{root}/sums/batch_id={batch_id}")
        if found is None:
            raise RuntimeError(f"the sums of micro-batch {batch_id} are gone from {root}/sums")
        return found

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = {i: sums(spark, i) for i in tables_before(batch_id)}
        total = F.sum("rides").alias("rides")
        none = spark.createDataFrame([], "key string, rides long")
        before = reduce(DataFrame.unionByName, tables.values(), none).groupBy("key").agg(total)
        ranked = running_count(batch, "key", "msg_offset", "_rank", segment)
        updates = ranked.join(small_side(before.withColumnRenamed("rides", "_carry")), "key", "left").select(
            "msg_offset", "key", (F.col("_rank") + F.coalesce("_carry", F.lit(0))).alias("running_count"))
        updates.write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
        first = batch_id + 1 - (batch_id + 1 & -(batch_id + 1))
        own = batch.select("key", F.lit(1).cast("long").alias("rides"))
        reduce(DataFrame.unionByName, [x for i, x in tables.items() if i >= first], own).groupBy("key").agg(total) \
            .write.mode("overwrite").parquet(f"{root}/sums/batch_id={batch_id}")
    return each


def running_count_updates(spark: SparkSession, where: TopicLocation, root: str,
                          segment: int = DEFAULT_SEGMENT, max_files_per_trigger: int | None = None,
                          max_offsets_per_trigger: int | None = None) -> DataFrame:
    """One emitted count per counted message: the number of counted messages
    with its key up to and including it.  Sums per key are kept as a table per
    micro-batch next to the stream's checkpoint."""
    rides = counted_rides(read_messages(spark, where, max_files_per_trigger=max_files_per_trigger,
                                        max_offsets_per_trigger=max_offsets_per_trigger)
                          ).select("msg_offset", "key")
    run_each(rides, _count_updates_batch(root, segment), f"{root}/checkpoint")
    return read_output(spark, f"{root}/updates", "msg_offset long, key string, running_count long")


def ride_running_count_updates(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return running_count_updates(spark, ride_topic(base_dir), root or fresh_path(spark, "ride-updates"))


def window_counts(spark: SparkSession, where: TopicLocation, root: str, size: str = "10 seconds",
                  grace: str = "5 seconds", max_files_per_trigger: int | None = None,
                  to: TopicLocation | None = None, trigger: dict | None = None) -> DataFrame:
    """Counted rides per key in tumbling windows of record time.  Records up
    to ``grace`` behind the watermark are still counted; every micro-batch
    publishes the windows it changed to the topic ``to`` (``<root>/window_topic``
    by default), keyed like the rides with a JSON value, and the final count of a window is the
    last (largest) one published."""
    rides = counted_rides(read_messages(spark, where, max_files_per_trigger=max_files_per_trigger))
    counts = (rides.withWatermark("record_time", grace)
              .groupBy("key", F.window("record_time", size)).count()
              .select("key", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "count"))
    run_batches(counts, root, f"{root}/checkpoint", {"windows": lambda b: b}, "update",
                [(to or TopicLocation(path=f"{root}/window_topic"),
                  lambda b: b.select("key", encode_json("window_start", "window_end", "count").alias("value")))], trigger)
    published = read_output(spark, f"{root}/windows",
                            "key string, window_start timestamp, window_end timestamp, count bigint")
    return published.groupBy("key", "window_start", "window_end").agg(F.max("count").alias("count"))


def ride_window_count(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return window_counts(spark, ride_topic(base_dir), root or fresh_path(spark, "ride-windows"))


# ------------------------------------------------------------- joins

# Width of the time buckets that split each key's messages for the join.
PAIR_WINDOW_SECONDS = 1200


def _bucket(ts: str) -> "F.Column":
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(PAIR_WINDOW_SECONDS * 1_000_000)).cast("bigint")


def ride_side(messages: DataFrame) -> DataFrame:
    rides = counted_rides(messages)
    return rides.select(
        F.col("msg_offset").alias("ride_offset"), F.col("key").alias("ride_key"),
        F.col("record_time").alias("ride_record_time"),
        typed_field(F.col("payload"), "VendorID", "string").alias("VendorID"),
        typed_field(F.col("payload"), "tpep_dropoff_datetime", "timestamp").alias("lastDropoffTime"),
    ).withColumn("ride_bucket", _bucket("ride_record_time"))


def pickup_side(messages: DataFrame) -> DataFrame:
    """Pickups re-keyed by the pickup zone of their payload; each is offered
    to its own and both neighbouring time buckets."""
    pickups = with_payload(messages).filter(is_object(F.col("payload")))
    zone = typed_field(F.col("payload"), "PULocationID", "bigint")
    pickups = pickups.select(
        F.col("msg_offset").alias("pickup_offset"), zone.alias("PULocationID"),
        zone.cast("string").alias("pickup_key"), F.col("record_time").alias("pickup_record_time"),
        typed_field(F.col("payload"), "tpep_pickup_datetime", "timestamp").alias("pickupTime"),
    ).filter(F.col("PULocationID").isNotNull())
    b = _bucket("pickup_record_time")
    return pickups.withColumn("pickup_bucket", F.explode(F.array(b - 1, b, b + 1)))


def interval_pairs(rides: DataFrame, pickups: DataFrame, grace: str = "5 minutes") -> DataFrame:
    """Ride and pickup pairs with equal keys whose record times are at most
    20 minutes apart.  Joining on (key, time bucket) keeps a hot key's
    messages spread over many buckets; the exact bound is a range filter."""
    r = ride_side(rides).withWatermark("ride_record_time", grace)
    p = pickup_side(pickups).withWatermark("pickup_record_time", grace)
    cond = ((F.col("ride_key") == F.col("pickup_key"))
            & (F.col("ride_bucket") == F.col("pickup_bucket"))
            & (F.col("ride_record_time") >= F.col("pickup_record_time") - F.expr("INTERVAL 1200 SECONDS"))
            & (F.col("ride_record_time") <= F.col("pickup_record_time") + F.expr("INTERVAL 1200 SECONDS")))
    return r.join(p, cond, "inner")


PAIR_COLUMNS = ["ride_offset", "pickup_offset", "ride_key AS key",
                "ride_record_time", "pickup_record_time"]


def pair_rides_and_pickups(spark: SparkSession, rides: TopicLocation, pickups: TopicLocation,
                           root: str, max_files_per_trigger: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Write the pairs of both topics to ``<root>/pairs``; a restart with the
    same root also finds pairs with messages that an earlier run read."""
    pairs = interval_pairs(*(read_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
                             for topic in (rides, pickups)))
    run_to_files(pairs.selectExpr(*PAIR_COLUMNS), f"{root}/pairs", f"{root}/checkpoint", trigger)
    return read_output(spark, f"{root}/pairs", "ride_offset long, pickup_offset long, key string, "
                       "ride_record_time timestamp, pickup_record_time timestamp")


def ride_pickup_pairs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return pair_rides_and_pickups(spark, ride_topic(base_dir), pickup_topic(base_dir),
                                  root or fresh_path(spark, "ride-pairs"))


HANDOFF_COLUMNS = ["ride_offset", "pickup_offset", "ride_key AS key", "VendorID",
                   "PULocationID", "pickupTime", "lastDropoffTime"]


def handoffs(pairs: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Pairs whose payload times are at most ``max_gap_minutes`` whole
    minutes apart (truncated, either order)."""
    gap = F.abs(whole_minutes_between("lastDropoffTime", "pickupTime"))
    return pairs.filter(gap <= max_gap_minutes).selectExpr(*HANDOFF_COLUMNS)


def vendor_handoffs(spark: SparkSession, rides: TopicLocation, pickups: TopicLocation,
                    root: str, to: TopicLocation | None = None, max_files_per_trigger: int | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """Match drop-offs to nearby pickups in the same zone; each micro-batch
    writes the matches and publishes them as JSON vendor-info messages to the
    topic ``to`` (``<root>/vendor_info`` by default)."""
    matches = handoffs(interval_pairs(*(read_messages(spark, topic, max_files_per_trigger=max_files_per_trigger)
                                        for topic in (rides, pickups))))
    run_batches(matches, root, f"{root}/checkpoint", {
        "matches": lambda b: b}, topics=[(to or TopicLocation(path=f"{root}/vendor_info"), lambda b: b.select(
            "key", encode_json("VendorID", "PULocationID", "pickupTime", "lastDropoffTime").alias("value")))], trigger=trigger)
    return read_output(spark, f"{root}/matches",
                       "ride_offset long, pickup_offset long, key string, VendorID string, "
                       "PULocationID long, pickupTime timestamp, lastDropoffTime timestamp")


def vendor_handoff(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return vendor_handoffs(spark, ride_topic(base_dir), pickup_topic(base_dir),
                           root or fresh_path(spark, "handoff"))


# Reference statements in DuckDB's dialect over the captured topics.

def _duck_field(name: str, data_type: str) -> str:
    kind = f"(CASE WHEN json_valid(value) THEN json_type(value, '$.{name}') END)"
    text = f"(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.{name}') END)"
    if data_type == "string":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END AS {name}"
    if data_type in ("int", "bigint"):
        sql_type = "INTEGER" if data_type == "int" else "BIGINT"
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {sql_type}) END AS {name}"
    if data_type == "double":
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) END AS {name}"
    return (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END AS {name}")


_RIDE_FIELDS = [("VendorID", "string"), ("tpep_pickup_datetime", "timestamp"),
                ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "int"),
                ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
                ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "string"),
                ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
                ("tip_amount", "double"), ("tolls_amount", "double"),
                ("improvement_surcharge", "double"), ("total_amount", "double"),
                ("congestion_surcharge", "double")]

_IS_OBJECT = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"

RIDE_TOPIC_DECODE_SQL = (
    "SELECT msg_offset, key, timezone('UTC', record_time) AS record_time, "
    + ", ".join(_duck_field(n, t) for n, t in _RIDE_FIELDS)
    + f" FROM ride_messages WHERE {_IS_OBJECT}")

RIDES_KEYED_BY_PICKUP_ZONE_SQL = (
    "SELECT msg_offset, CAST(" + _duck_field("PULocationID", "bigint").rsplit(" AS ", 1)[0]
    + " AS VARCHAR) AS key, record_time, value FROM ride_messages WHERE " + _IS_OBJECT)

RIDE_RUNNING_COUNT_SQL = (
    "SELECT key, count(*)::BIGINT AS count FROM ride_messages "
    f"WHERE key IS NOT NULL AND {_IS_OBJECT} GROUP BY key")

RIDE_RUNNING_COUNT_UPDATES_SQL = (
    "SELECT msg_offset, key, row_number() OVER (PARTITION BY key ORDER BY msg_offset)::BIGINT "
    f"AS running_count FROM ride_messages WHERE key IS NOT NULL AND {_IS_OBJECT}")
