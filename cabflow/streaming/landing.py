"""Landing the rides topic in the trip lake, each ride once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.cells import parse_int
from cabflow.schemas import YELLOW_DDL, struct_of
from cabflow.session import fresh_path
from cabflow.sources.lake import overwrite_partitions, read_if_present
from cabflow.sources.topics import TopicLocation, read_messages
from cabflow.streaming.rides import decode_rides, ride_topic
from cabflow.streaming.runner import read_output, run_each

LANDED_DDL = f"record_time TIMESTAMP, {YELLOW_DDL}"


def ride_rows(messages: DataFrame) -> DataFrame:
    """Decoded ride messages under the names and types of the monthly files.

    ``delivery`` is a digest of key and value: messages that agree in it and
    in record time are deliveries of one ride.
    """
    fields = []
    for field in struct_of(YELLOW_DDL).fields:
        value = F.col(field.name)
        if field.name in ("VendorID", "payment_type"):  # text in messages
            value = parse_int(value)
        fields.append(value.try_cast(field.dataType).alias(field.name))
    text = F.to_json(F.struct("key", "value"), {"ignoreNullFields": "false"})
    return messages.select("record_time", *fields, F.sha2(text, 256).alias("delivery"),
                           F.to_date("record_time").alias("record_date"))


def _seen_before(spark: SparkSession, table: str, rides: DataFrame, batch_id: int) -> DataFrame | None:
    """Deliveries landed by earlier micro-batches that this one may repeat.

    Repeated deliveries share their record time, so only the batch's own dates
    are listed, and only the range of its record times is read.
    """
    dates = [str(r[0]) for r in rides.select("record_date").distinct().collect()]
    if not dates:
        return None
    landed = read_if_present(spark, f"{table}/record_date={{{','.join(dates)}}}", basePath=table)
    if landed is None:
        return None
    first, last = rides.agg(F.min("record_time"), F.max("record_time")).first()
    return landed.filter((F.col("batch_id") < batch_id) & F.col("record_time").between(first, last)).select("record_time", "delivery")


def _land_batch(root: str):
    """foreachBatch step: write the micro-batch's new rides to
    ``<root>/rides`` and its undecodable messages to ``<root>/quarantine``.

    Both are written under the batch's id and replaced if it is replayed.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, f"{root}/rides"
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rides = ride_rows(batch.filter("decodable"))
            new = rides.dropDuplicates(["record_time", "delivery"])
            seen = _seen_before(spark, table, rides, batch_id)
            if seen is not None:
                new = new.join(seen, ["record_time", "delivery"], "left_anti")
            overwrite_partitions(new.withColumn("batch_id", F.lit(batch_id)).repartition("record_date"),
                                 table, ("record_date", "batch_id"))
            (batch.filter(~F.col("decodable")).select("msg_offset", "key", "value", "reason")
             .write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return each


def land_rides(spark: SparkSession, where: TopicLocation, root: str, max_files_per_trigger: int | None = None,
               trigger: dict | None = None) -> DataFrame:
    """Land the topic's rides in the table ``<root>/rides``, partitioned by
    record date, and return the table.

    Messages that agree in key, value and record time land once, however far
    apart they arrive.  A restart with the same root goes on where the last
    run stopped.  With ``trigger={"processingTime": "1 minute"}`` the job runs
    until it is stopped.
    """
    messages = read_messages(spark, where, max_files_per_trigger=max_files_per_trigger)
    run_each(decode_rides(messages), _land_batch(root), f"{root}/checkpoint", trigger=trigger)
    return read_output(spark, f"{root}/rides", LANDED_DDL)


def ride_topic_to_lake(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return land_rides(spark, ride_topic(base_dir), root or fresh_path(spark, "ride-lake"))
