"""Message topics: keyed, timestamped messages in partitions.

A topic is read and written through Spark's Kafka connector when it is on the
classpath (``TopicLocation(fmt="kafka", ...)``), or kept as a folder of
Parquet files holding the same envelope (``TopicLocation(path=...)``): key and
value text, record time, partition and offset.  Stream jobs take a topic
location and never depend on which one it is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import MESSAGE_DDL, struct_of
from cabflow.sources.lake import read_if_present

MESSAGE_SCHEMA = struct_of(MESSAGE_DDL)


@dataclass
class TopicLocation:
    """Where a topic lives: a Parquet folder (or one Parquet file), or a Kafka
    topic with its connection options."""
    path: str | None = None
    fmt: str = "parquet"
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _stream_glob(path: str) -> str:
    """The path as a glob of itself, by which the file stream source takes a
    single file as well as a folder."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def _first_end(spark: SparkSession, where: TopicLocation, kept_at: str) -> int:
    """The topic's last offset when a job first started, kept at ``kept_at``
    for its later starts (-1 if the topic was empty)."""
    kept = read_if_present(spark, kept_at)
    if kept is None:
        messages = read_if_present(spark, where.path)
        end = None if messages is None else messages.agg(F.max("msg_offset")).first()[0]
        spark.createDataFrame([(-1 if end is None else end,)], "last_offset long").coalesce(1).write.parquet(kept_at)
        kept = spark.read.parquet(kept_at)
    return kept.first()[0]


def read_messages(spark: SparkSession, where: TopicLocation, streaming: bool = True,
                  starting: str = "earliest", max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None, start_kept_at: str | None = None) -> DataFrame:
    """The topic's messages with the envelope columns
    (msg_offset, msg_partition, record_time, key, value).  The trigger limits
    bound how much one micro-batch reads (and so how many messages of a hot
    key one task sees at once).

    With ``starting="latest"`` only messages that arrive after a job's first
    start are read.  A file topic keeps that position at ``start_kept_at``,
    beside the job's checkpoint, so that a restart misses none."""
    if where.fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka").option("subscribe", where.topic)
                  .option("startingOffsets", starting))
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        raw = reader.options(**where.options).load()
        return raw.select(F.col("offset").alias("msg_offset"),
                          F.col("partition").alias("msg_partition"),
                          F.col("timestamp").alias("record_time"),
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
    if not streaming:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(where.path).select(*MESSAGE_SCHEMA.names)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(_stream_glob(where.path)).select(*MESSAGE_SCHEMA.names)
    if starting == "latest":
        if start_kept_at is None:
            raise ValueError("a latest start of a file topic needs start_kept_at")
        stream = stream.filter(F.col("msg_offset") > _first_end(spark, where, start_kept_at))
    return stream


def envelope(key: Column, value: Column, record_time: Column,
             partitions: int = 6) -> list[Column]:
    """Envelope columns for publishing: the partition follows the key, as a
    broker would place it; a null key goes to partition 0."""
    part = F.coalesce(F.pmod(F.hash(key), F.lit(partitions)), F.lit(0)).cast("int")
    return [part.alias("msg_partition"), record_time.alias("record_time"),
            key.alias("key"), value.alias("value")]


def _numbered(messages: DataFrame, where: TopicLocation) -> DataFrame:
    """Messages with offsets that go on from those already in the file topic."""
    existing = read_if_present(messages.sparkSession, where.path)
    last = None if existing is None else existing.agg(F.max("msg_offset")).first()[0]
    return messages.withColumn("msg_offset", F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1))


def publish(messages: DataFrame, where: TopicLocation) -> None:
    """Append messages (columns key, value, record_time, msg_partition) to a
    topic.  File topics number messages by their position in this publish,
    after the offsets already present."""
    if where.fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").option("topic", where.topic)
         .options(**where.options).save())
        return
    numbered = _numbered(messages, where)
    numbered.select(*[f.name for f in MESSAGE_SCHEMA.fields]).write.mode("append").parquet(where.path)


def publish_batch(messages: DataFrame, where: TopicLocation, batch_id: int) -> None:
    """Publish a micro-batch's key and value, stamped with the current time.

    In a file topic a replayed micro-batch replaces its own messages; offsets
    go on from the earlier micro-batches.  Each one leaves the last offset in a
    row beside the messages, so the next needn't read them.
    """
    if where.fmt == "kafka":
        publish(messages, where)
        return
    spark, ends = messages.sparkSession, f"{where.path}/_last_offsets"
    before = spark.read.parquet(f"{ends}/batch_id={batch_id - 1}").first()[0] if batch_id else -1
    written = Observation()
    numbered = messages.select((F.monotonically_increasing_id() + before + 1).alias("msg_offset"),
                               *envelope(F.col("key"), F.col("value"), F.current_timestamp()))
    (numbered.observe(written, F.max("msg_offset").alias("last"))
     .write.mode("overwrite").parquet(f"{where.path}/batch_id={batch_id}"))
    last = written.get["last"]
    spark.range(1).select(F.lit(before if last is None else last)).write.mode("overwrite").parquet(f"{ends}/batch_id={batch_id}")


RAW_DDL = "msg_offset BIGINT, msg_partition INT, record_time TIMESTAMP, key BINARY, value BINARY"


def publish_bytes(messages: DataFrame, where: TopicLocation) -> None:
    """Append messages whose key and value are bytes (BINARY columns)."""
    if where.fmt == "kafka":
        (messages.select("key", "value").write.format("kafka").option("topic", where.topic)
         .options(**where.options).save())
        return
    numbered = _numbered(messages, where)
    cols = [f.name for f in struct_of(RAW_DDL).fields]
    numbered.select(*cols).write.mode("append").parquet(where.path)


def read_bytes(spark: SparkSession, where: TopicLocation) -> DataFrame:
    """All messages of a byte topic from the earliest position."""
    if where.fmt == "kafka":
        return (spark.read.format("kafka").option("subscribe", where.topic)
                .option("startingOffsets", "earliest").options(**where.options).load()
                .select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                        F.col("timestamp").alias("record_time"), "key", "value"))
    return spark.read.schema(struct_of(RAW_DDL)).parquet(where.path)
