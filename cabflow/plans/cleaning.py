"""Cleaning rules, audits and unified layouts of the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.trips import (drop_null_passengers as _drop_null,
                                     drop_zero_passengers as _drop_zero,
                                     passenger_counts, shared_columns,
                                     unify_services, with_common_time_names)
from cabflow.operators.zones import join_zone
from cabflow.sources.tables import read_table


def drop_zero_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Green trips without those reporting 0 passengers (unknown counts stay)."""
    return _drop_zero(read_table(spark, base_dir, "green_trips"))


def drop_null_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yellow trips with a known passenger count (zero counts stay)."""
    return _drop_null(read_table(spark, base_dir, "yellow_trips"))


def passenger_audit(trips: DataFrame, service: str) -> DataFrame:
    """Rows, null and zero passenger counts before cleaning and after each
    cleaning rule, from a single pass over the table."""
    pc = F.col("passenger_count")
    totals = trips.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(pc.isNull()).alias("nulls"),
                       F.count_if(pc == 0).alias("zeros"))
    stages = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("rows").alias("rows"),
                 F.col("nulls").alias("null_count"), F.col("zeros").alias("zero_count")),
        F.struct(F.lit("drop_null").alias("stage"), (F.col("rows") - F.col("nulls")).alias("rows"),
                 F.lit(0).cast("bigint").alias("null_count"), F.col("zeros").alias("zero_count")),
        F.struct(F.lit("drop_zero").alias("stage"), (F.col("rows") - F.col("zeros")).alias("rows"),
                 F.col("nulls").alias("null_count"), F.lit(0).cast("bigint").alias("zero_count")))
    return (totals.select(F.lit(service).alias("service"), F.inline(stages)))


def staged_audit(trips: DataFrame, service: str) -> DataFrame:
    """The same audit computed by applying each rule and counting again; used
    to check the single-pass form."""
    parts = [trips.agg(*passenger_counts(trips)).withColumn("stage", F.lit("before")),
             _drop_null(trips).agg(*passenger_counts(trips)).withColumn("stage", F.lit("drop_null")),
             _drop_zero(trips).agg(*passenger_counts(trips)).withColumn("stage", F.lit("drop_zero"))]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.lit(service).alias("service"), "stage", "rows", "null_count", "zero_count")


def trip_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return (passenger_audit(read_table(spark, base_dir, "yellow_trips"), "yellow")
            .unionByName(passenger_audit(read_table(spark, base_dir, "green_trips"), "green")))


def first_trips(yellow: DataFrame, n: int = 20) -> DataFrame:
    """First n trips in pickup time order, the other columns breaking ties."""
    order = ["tpep_pickup_datetime"] + [c for c in yellow.columns if c != "tpep_pickup_datetime"]
    return yellow.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def trip_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    return first_trips(read_table(spark, base_dir, "yellow_trips"), n)


def unified_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Green and yellow trips in one common layout, tagged with the service."""
    return unify_services(read_table(spark, base_dir, "green_trips"),
                          read_table(spark, base_dir, "yellow_trips"))


def common_column_table(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Names shared by both layouts after renaming the time columns, with
    their 1-based position in green's order."""
    names = shared_columns(with_common_time_names(green, "green"),
                           with_common_time_names(yellow, "yellow"))
    spark = green.sparkSession
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)],
                                 "column_name string, position int")


def common_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return common_column_table(read_table(spark, base_dir, "green_trips"),
                               read_table(spark, base_dir, "yellow_trips"))


def choose_reward(people: DataFrame) -> DataFrame:
    """Favourite food for the very old (> 90) or good sleepers (more than 5 h
    in bed, more than half of it asleep), else the hated food.  A comparison
    with a missing value counts as false."""
    old = F.coalesce(F.col("age") > 90, F.lit(False))
    sleeper = (F.coalesce(F.col("time_in_bed") > 5, F.lit(False))
               & F.coalesce(F.col("pct_sleeping") > 0.5, F.lit(False)))
    return people.select("person_id", F.when(old | sleeper, F.col("favourite_food"))
                         .otherwise(F.col("hated_food")).alias("reward"))


def people_reward(spark: SparkSession, base_dir: str) -> DataFrame:
    return choose_reward(read_table(spark, base_dir, "people"))


def with_pickup_zone(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of known pickup zones with the zone's borough and name."""
    joined = join_zone(yellow, zones, "PULocationID", prefix="z_", columns=("Borough", "Zone"))
    return joined.select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                         "DOLocationID", "passenger_count", "trip_distance", "total_amount",
                         F.col("z_Borough").alias("Borough"), F.col("z_Zone").alias("Zone"))


def trips_with_pickup_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_pickup_zone(read_table(spark, base_dir, "yellow_trips"),
                            read_table(spark, base_dir, "taxi_zones"))


DROP_ZERO_PASSENGERS_SQL = """
SELECT * FROM green_trips WHERE passenger_count IS DISTINCT FROM 0
"""

DROP_NULL_PASSENGERS_SQL = """
SELECT * FROM yellow_trips WHERE passenger_count IS NOT NULL
"""

TRIP_QUALITY_AUDIT_SQL = """
WITH t AS (
  SELECT 'yellow' AS service, passenger_count FROM yellow_trips
  UNION ALL SELECT 'green', passenger_count FROM green_trips)
SELECT service, 'before' AS stage, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE passenger_count IS NULL))::BIGINT AS null_count,
       (count(*) FILTER (WHERE passenger_count = 0))::BIGINT AS zero_count FROM t GROUP BY service
UNION ALL
SELECT service, 'drop_null', count(*)::BIGINT, 0::BIGINT, (count(*) FILTER (WHERE passenger_count = 0))::BIGINT
FROM t WHERE passenger_count IS NOT NULL GROUP BY service
UNION ALL
SELECT service, 'drop_zero', count(*)::BIGINT, (count(*) FILTER (WHERE passenger_count IS NULL))::BIGINT, 0::BIGINT
FROM t WHERE passenger_count IS DISTINCT FROM 0 GROUP BY service
"""

TRIP_PREVIEW_SQL = """
SELECT * FROM yellow_trips
ORDER BY tpep_pickup_datetime NULLS FIRST, VendorID NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
  passenger_count NULLS FIRST, trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
  store_and_fwd_flag NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
  payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
  tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
  total_amount NULLS FIRST, congestion_surcharge NULLS FIRST
LIMIT 20
"""

UNIFIED_TRIPS_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
       PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, 'yellow'
FROM yellow_trips
"""

PEOPLE_REWARD_SQL = """
SELECT person_id,
       CASE WHEN coalesce(age > 90, false)
                 OR (coalesce(time_in_bed > 5, false) AND coalesce(pct_sleeping > 0.5, false))
            THEN favourite_food ELSE hated_food END AS reward
FROM people
"""

TRIPS_WITH_PICKUP_ZONE_SQL = """
SELECT y.tpep_pickup_datetime, y.tpep_dropoff_datetime, y.PULocationID, y.DOLocationID,
       y.passenger_count, y.trip_distance, y.total_amount, z.Borough, z.Zone
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
"""
