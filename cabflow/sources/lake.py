"""The trip lake: typed Parquet partitioned by service, year and month of the
source file.

Each service has its own layout, so each lives under ``<lake>/service=<s>``
partitioned by ``year`` and ``month``.  Writes overwrite only the partitions
they carry (dynamic partition overwrite), so reloading a month is idempotent
and never touches other months.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import struct_of


def service_path(lake: str, service: str) -> str:
    return f"{lake.rstrip('/')}/service={service}"


def rejected_path(lake: str) -> str:
    """Rejected lines of every service, partitioned by service, year, month."""
    return f"{lake.rstrip('/')}/_rejected"


def overwrite_partitions(df: DataFrame, path: str, partition_cols=("year", "month"),
                         fmt: str = "parquet", **options) -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(*partition_cols).format(fmt).save(path))


def empty_partitions(df: DataFrame, path: str, partitions: list[dict], fmt: str = "parquet", **options) -> None:
    """Overwrite the stored ones of ``partitions`` with no rows, for a reload in which ``df`` has none for them.

    A dynamic overwrite leaves such partitions as they were.
    """
    spark = df.sparkSession
    stored = read_if_present(spark, path, fmt) if partitions else None
    if stored is None:
        return
    names = list(partitions[0])
    chosen = spark.createDataFrame([tuple(p.values()) for p in partitions], df.select(*names).schema)
    empty = spark.createDataFrame([], df.drop(*names).schema)
    for row in stored.select(*names).distinct().join(F.broadcast(chosen), names).collect():
        place = "/".join(f"{n}={row[n]}" for n in names)
        empty.write.mode("overwrite").format(fmt).options(**options).save(f"{path}/{place}")


def read_months(spark: SparkSession, lake: str, service: str, years=None, months=None) -> DataFrame:
    """Rows of the chosen partitions; the filters prune partitions, so other
    months are never listed or read."""
    df = spark.read.parquet(service_path(lake, service))
    if years is not None:
        df = df.filter(F.col("year").isin([int(y) for y in years]))
    if months is not None:
        df = df.filter(F.col("month").isin([int(m) for m in months]))
    return df


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing was written there."""
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as failure:
        if "PATH_NOT_FOUND" in str(failure) or "UNABLE_TO_INFER_SCHEMA" in str(failure):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Parquet rows under ``path`` read with a known schema; empty (with that
    schema) when nothing was written there."""
    struct = struct_of(ddl)
    if read_if_present(spark, path) is None:
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).parquet(path)


def with_retries(action, attempts: int = 3, wait_seconds: float = 1.0):
    """Run ``action`` up to ``attempts`` times; re-raise the last failure."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_seconds * attempt)
