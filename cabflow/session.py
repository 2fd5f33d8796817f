"""Session settings and shared storage locations.

Trip timestamps are zone-less local times, so every job runs with a UTC
session clock.  Jobs that write intermediate or output data put it under the
shared folder named by ``spark.checkpoint.dir`` (a path every executor can
reach); they never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a UTC clock for zone-less times, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splits).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Starting points for a large cluster reading tens of terabytes: read splits
# of 256 MiB, many initial shuffle partitions that adaptive execution then
# coalesces toward 256 MiB each, and skewed join partitions split when they
# exceed five times the median.  Stateful streams fix their partition count
# at first start, so it is set explicitly.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "cabflow", master: str | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package;
    ``cluster`` adds the large-cluster settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**JOB_SETTINGS, **(CLUSTER_SETTINGS if cluster else {}), **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job data, taken from the session's checkpoint dir."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write data")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one job run."""
    return f"{shared_root(spark)}/cabflow/{label}-{uuid.uuid4().hex[:12]}"
