"""Removing trips that repeated loads stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cabflow.functions import month_start
from cabflow.functions.money import as_cents, from_cents
from cabflow.schemas import TIME_COLUMNS
from cabflow.session import fresh_path
from cabflow.sources.lake import service_path
from cabflow.sources.tables import read_table


def without_copies(rows: DataFrame) -> DataFrame:
    """One row of each set of rows that agree in every column, unchanged.

    Null equals null, numbers compare by value, text exactly.  Rows are
    grouped by all their columns, so each task drops the copies it holds
    before anything is shuffled.  Grouping turns -0.0 into 0.0, so fractional
    columns come from the first row of the set instead.
    """
    fractional = [f.name for f in rows.schema if isinstance(f.dataType, (DoubleType, FloatType))]
    kept = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)), *[F.first(c).alias(f"_first_{c}") for c in fractional])
    return kept.select(*[F.col(f"_first_{c}").alias(c) if c in fractional else c for c in rows.columns])


def removal_report(read: dict[str, DataFrame], kept: dict[str, DataFrame]) -> DataFrame:
    """Per service and pickup month, the rows before and after a cleaning and
    what the removed ones add up to (null without known amounts)."""
    parts = []
    for service in read:
        for trips, stayed in ((read[service], False), (kept[service], True)):
            cents = as_cents("total_amount") if "total_amount" in trips.columns else F.lit(None).cast("bigint")
            parts.append(trips.select(F.lit(service).alias("service"), month_start(TIME_COLUMNS[service][0]).alias("month"),
                                      F.lit(stayed).alias("stayed"), cents.alias("cents")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    def difference(total, column):
        return (F.coalesce(total(F.when(~F.col("stayed"), column)), F.lit(0))
                - F.coalesce(total(F.when(F.col("stayed"), column)), F.lit(0)))

    return (rows.groupBy("service", "month")
            .agg(F.count_if(~F.col("stayed")).alias("rows_read"), F.count_if("stayed").alias("rows_kept"),
                 difference(F.sum, F.col("cents")).alias("removed"), difference(F.count, F.col("cents")).alias("amounts"))
            .select("service", "month", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("copies_removed"),
                    F.when(F.col("amounts") > 0, from_cents(F.col("removed"))).alias("amount_removed")))


def remove_copies(trips: dict[str, DataFrame], lake: str) -> DataFrame:
    """Write each service's trips without copies to its folder of ``lake`` and
    report, from what was written, how many copies went and what they were worth."""
    written = {}
    for service, rows in trips.items():
        path = service_path(lake, service)
        without_copies(rows).write.parquet(path)
        written[service] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return removal_report(trips, written)


def repeated_trip_removal(spark: SparkSession, base_dir: str, lake: str | None = None) -> DataFrame:
    trips = {service: read_table(spark, base_dir, f"{service}_trips") for service in ("green", "yellow", "fhv")}
    return remove_copies(trips, lake or fresh_path(spark, "clean-lake"))


def _clean_sql(service: str, pickup: str, cents: str) -> str:
    return f"""
SELECT '{service}' AS service, date_trunc('month', timezone('UTC', {pickup})) AS month, sum(n)::BIGINT AS rows_read,
       count(*)::BIGINT AS rows_kept, sum(n - 1)::BIGINT AS copies_removed, (sum((n - 1) * {cents}) FILTER (WHERE n > 1))::DOUBLE AS amount_removed
FROM (SELECT *, count(*) AS n FROM {service}_trips GROUP BY ALL) GROUP BY ALL"""


REPEATED_TRIP_REMOVAL_SQL = "\nUNION ALL\n".join((
    _clean_sql("green", "lpep_pickup_datetime", "total_amount::DECIMAL(18,2)"),
    _clean_sql("yellow", "tpep_pickup_datetime", "total_amount::DECIMAL(18,2)"),
    _clean_sql("fhv", "pickup_datetime", "NULL::DECIMAL(18,2)")))
