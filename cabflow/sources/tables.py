"""Named trip tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones",
               "monthly_csv_lines", "ride_messages", "pickup_messages",
               "vendor_records", "people")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str,
                   names: tuple[str, ...] = ("yellow_trips", "green_trips",
                                             "fhv_trips", "taxi_zones")) -> None:
    """Register tables as temporary views under their own names."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
