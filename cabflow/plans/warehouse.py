"""Keeping warehouse tables up to date with the lake, month by month."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_start
from cabflow.functions.money import exact_sum
from cabflow.operators.trips import drop_null_passengers
from cabflow.schemas import TIME_COLUMNS
from cabflow.session import shared_root
from cabflow.sources.lake import overwrite_partitions, read_if_present
from cabflow.sources.tables import read_table

MONTH = "lake_month"  # the folder that a trip's month has in the warehouse


class WarehouseTable:
    """One service's trips in the warehouse: ``<root>/<service>/trips``, a
    folder per lake month.

    Spark writes a load beside the table and then moves each month into it as
    a whole, so a month that a stopped run left behind is either complete or
    absent, and the folders tell which months are loaded.
    """

    def __init__(self, spark: SparkSession, root: str, service: str):
        self.spark, self.service = spark, service
        self.path, self.loads = f"{root}/{service}/trips", f"{root}/{service}/loads"

    def trips(self) -> DataFrame | None:
        """The trips with the lake's columns; None before the first load."""
        stored = read_if_present(self.spark, self.path)
        return None if stored is None else stored.drop(MONTH)

    def months(self, path: str) -> DataFrame:
        stored = read_if_present(self.spark, path)
        return self.spark.createDataFrame([], f"{MONTH} date") if stored is None else stored.select(MONTH).distinct()

    def catch_up(self, lake: DataFrame) -> DataFrame:
        """Append the lake's months that the table lacks and report the rows
        appended per month.

        Trips need a known passenger count and a pickup time.  The report
        covers all months that no earlier run has reported, so one stopped
        between loading and reporting is made up for by the next.
        """
        month = F.to_date(month_start(TIME_COLUMNS[self.service][0]))
        trips = drop_null_passengers(lake).withColumn(MONTH, month).filter(F.col(MONTH).isNotNull())
        # A month is a row in these lists, so they stay small however many trips there are.
        new = trips.join(F.broadcast(self.months(self.path)), MONTH, "left_anti")
        overwrite_partitions(new.repartition(MONTH, F.floor(F.rand(7) * 8)), self.path, (MONTH,))
        stored = read_if_present(self.spark, self.path)
        if stored is None:
            return self.spark.createDataFrame([], "service string, month timestamp, rows_appended bigint")
        unreported = stored.join(F.broadcast(self.months(self.loads)), MONTH, "left_anti")
        report = unreported.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_appended")).collect()  # a row per month
        rows = self.spark.createDataFrame(report, f"{MONTH} date, rows_appended bigint")
        if report:
            rows.coalesce(1).write.mode("append").parquet(self.loads)
        return rows.select(F.lit(self.service).alias("service"), F.col(MONTH).cast("timestamp").alias("month"), "rows_appended")


def catch_up(lake: dict[str, DataFrame], root: str) -> tuple[DataFrame, DataFrame]:
    """Bring each service's table below ``root`` up to date.

    Returns what the tables hold per service and month, and the rows that this
    run appended.
    """
    held, appended = [], []
    for service, trips in lake.items():
        table = WarehouseTable(trips.sparkSession, root, service)
        appended.append(table.catch_up(trips))
        stored = table.trips()
        stored = trips.limit(0) if stored is None else stored
        held.append(stored.groupBy(month_start(TIME_COLUMNS[service][0]).alias("month"))
                    .agg(F.count(F.lit(1)).alias("num_trips"), exact_sum("total_amount").alias("total_amount"))
                    .select(F.lit(service).alias("service"), "month", "num_trips", "total_amount"))
    for parts in (held, appended):
        while len(parts) > 1:
            parts.append(parts.pop().unionByName(parts.pop()))
    return held[0], appended[0]


def warehouse_catch_up(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Trips and revenue per month in both cab services' warehouse tables,
    after every lake month that they lacked has been appended.

    By default each lake has lasting tables of its own below the shared folder.
    """
    lake = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    trips = {service: read_table(spark, base_dir, f"{service}_trips") for service in ("green", "yellow")}
    return catch_up(trips, root or f"{shared_root(spark)}/cabflow/warehouse/lake-{lake}")[0]


WAREHOUSE_CATCH_UP_SQL = """
SELECT 'green' AS service, date_trunc('month', timezone('UTC', lpep_pickup_datetime)) AS month, count(*)::BIGINT AS num_trips,
       sum(total_amount::DECIMAL(18,2))::DOUBLE AS total_amount
FROM green_trips WHERE passenger_count IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'yellow', date_trunc('month', timezone('UTC', tpep_pickup_datetime)), count(*)::BIGINT, sum(total_amount::DECIMAL(18,2))::DOUBLE
FROM yellow_trips WHERE passenger_count IS NOT NULL GROUP BY ALL
"""
