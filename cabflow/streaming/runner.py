"""Running stream jobs over everything available, with checkpoints.

Each job processes what its sources hold now and stops (``availableNow``);
run again with the same checkpoint it resumes after the last committed
micro-batch.  Batch outputs are written under ``batch_id=<n>`` with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cabflow.schemas import MESSAGE_DDL, struct_of
from cabflow.sources.lake import read_or_empty
from cabflow.sources.topics import TopicLocation, publish_batch, read_messages

# Jobs stop once the available data is processed.  A trailing micro-batch
# without data would only advance the watermark and evict state, which the
# next run does anyway, so it is skipped.
QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@contextmanager
def query_settings(spark, settings: dict[str, str] = QUERY_SETTINGS):
    """Session settings for queries started inside the block (a streaming
    query copies the session's settings when it starts)."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_to_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append-mode stream into a Parquet folder (exactly-once file sink)."""
    with query_settings(stream.sparkSession):
        query = (stream.writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", checkpoint).outputMode("append")
                 .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 topics: list[tuple[TopicLocation, Callable[[DataFrame], DataFrame]]] = ()) -> Callable:
    """foreachBatch function writing each named projection of a micro-batch
    to ``<root>/<name>/batch_id=<n>`` (overwrite: replays are idempotent), and
    publishing the key and value that others give to their topics."""
    def write(root: str):
        def each(batch: DataFrame, batch_id: int) -> None:
            # Several outputs read the micro-batch once: it is kept (memory,
            # spilling to disk) while they are written, not recomputed per output.
            keep = len(outputs) + len(topics) > 1
            if keep:
                batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for name, project in outputs.items():
                    (project(batch).write.mode("overwrite")
                     .parquet(f"{root}/{name}/batch_id={batch_id}"))
                for where, project in topics:
                    publish_batch(project(batch), where, batch_id)
            finally:
                if keep:
                    batch.unpersist()
        return each
    return write


def run_batches(stream: DataFrame, root: str, checkpoint: str,
                outputs: dict[str, Callable[[DataFrame], DataFrame]],
                mode: str = "append", topics: list[tuple[TopicLocation, Callable[[DataFrame], DataFrame]]] = (),
                trigger: dict | None = None) -> None:
    """Run the stream, writing every micro-batch through ``outputs`` and ``topics``.

    ``trigger`` is what ``DataStreamWriter.trigger`` takes; with
    ``{"processingTime": "10 seconds"}`` the job runs until it is stopped.
    """
    run_each(stream, batch_writer(outputs, topics)(root), checkpoint, mode, trigger)


def run_each(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
             mode: str = "append", trigger: dict | None = None) -> None:
    """Call ``each`` with every micro-batch and its number, which a replay repeats."""
    with query_settings(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(each)
                 .option("checkpointLocation", checkpoint).outputMode(mode)
                 .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()


def published_messages(spark, topic: TopicLocation) -> DataFrame:
    """All messages of a topic that a job publishes to; none if it has published nothing yet."""
    return read_messages(spark, topic, streaming=False) if topic.fmt == "kafka" else read_output(spark, topic.path, MESSAGE_DDL)


def read_output(spark, path: str, schema: str, columns: list[str] | None = None) -> DataFrame:
    """Rows written under ``path`` (empty with the schema when nothing was
    written yet), restricted to ``columns``."""
    df = read_or_empty(spark, path, schema)
    return df.select(*(columns or [f.name for f in struct_of(schema).fields]))
