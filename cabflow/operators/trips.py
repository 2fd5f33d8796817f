"""Cleaning and unifying trip tables of the different services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import TIME_COLUMNS


def with_common_time_names(trips: DataFrame, service: str) -> DataFrame:
    """Rename the service's pickup/drop-off columns to pickup_datetime and
    dropoff_datetime."""
    pickup, dropoff = TIME_COLUMNS[service]
    return trips.withColumnsRenamed({pickup: "pickup_datetime",
                                     dropoff: "dropoff_datetime"})


def all_services(green: DataFrame, yellow: DataFrame, fhv: DataFrame, *columns: str) -> DataFrame:
    """Bag union of the three services' trips: service, pickup_datetime,
    dropoff_datetime and the named columns, which every service has."""
    parts = [with_common_time_names(trips, service).select(
        F.lit(service).alias("service"), "pickup_datetime", "dropoff_datetime", *columns)
        for service, trips in (("green", green), ("yellow", yellow), ("fhv", fhv))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shared_columns(first: DataFrame, second: DataFrame) -> list[str]:
    """Column names present in both frames (exact match), in the first's order."""
    other = set(second.columns)
    return [c for c in first.columns if c in other]


def unify_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Bag union of green and yellow trips in their shared layout, in green's
    column order, tagged with service_type.  Repeated rows stay."""
    g = with_common_time_names(green, "green")
    y = with_common_time_names(yellow, "yellow")
    cols = shared_columns(g, y)
    return (g.select(*cols, F.lit("green").alias("service_type"))
            .unionByName(y.select(*cols, F.lit("yellow").alias("service_type"))))


def drop_zero_passengers(trips: DataFrame) -> DataFrame:
    """Remove trips reporting 0 passengers; unknown (null) counts stay."""
    return trips.filter(~F.col("passenger_count").eqNullSafe(0))


def drop_null_passengers(trips: DataFrame) -> DataFrame:
    """Remove trips with unknown passenger count; zero counts stay."""
    return trips.filter(F.col("passenger_count").isNotNull())


def passenger_counts(trips: DataFrame) -> list:
    """Aggregate expressions: rows, rows with null and with zero passengers."""
    pc = F.col("passenger_count")
    return [F.count(F.lit(1)).alias("rows"),
            F.count_if(pc.isNull()).alias("null_count"),
            F.count_if(pc == 0).alias("zero_count")]
