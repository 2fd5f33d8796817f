"""Trip plausibility audits: meter faults that show up as impossible times,
distances or speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_start
from cabflow.operators.trips import unify_services
from cabflow.sources.tables import read_table

# Highest believable average speed of a city cab trip, in miles per hour.
MAX_MPH = 100.0


def speed_outliers(green: DataFrame, yellow: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Per service and pickup month: trips, trips whose drop-off is not after
    the pickup, trips with zero distance, and trips whose average speed
    exceeds ``max_mph`` (positive duration; distance known)."""
    trips = unify_services(green, yellow)
    seconds = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    positive = seconds > 0
    speed = F.try_divide(F.col("trip_distance") * F.lit(3_600_000_000.0), seconds)
    return (trips.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(~positive).alias("non_positive_duration"),
                 F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
                 F.count_if(positive & (speed > max_mph)).alias("implausible_speed")))


def trip_speed_outliers(spark: SparkSession, base_dir: str, max_mph: float = MAX_MPH) -> DataFrame:
    return speed_outliers(read_table(spark, base_dir, "green_trips"),
                          read_table(spark, base_dir, "yellow_trips"), max_mph)


def pair_speeds(green: DataFrame, yellow: DataFrame, max_mph: float = MAX_MPH) -> DataFrame:
    """Average speed between each pickup and drop-off zone per hour of day:
    total distance over total hours of the trips that pass the plausibility
    rules (positive duration, known distance, at most ``max_mph``).  Used for
    travel-time estimates; one shuffle, no per-pair lists."""
    trips = unify_services(green, yellow)
    seconds = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / F.lit(1_000_000.0)
    hours = seconds / F.lit(3600.0)
    plausible = (seconds > 0) & F.col("trip_distance").isNotNull() & \
        (F.try_divide(F.col("trip_distance"), hours) <= max_mph)
    return (trips.filter(plausible)
            .groupBy(F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"),
                     F.hour("pickup_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"),
                 F.sum(hours).alias("hours"))
            .withColumn("avg_mph", F.col("miles") / F.col("hours"))
            .select("pickup_zone", "dropoff_zone", "hour_of_day", "trips", "avg_mph"))


def zone_pair_speeds(spark: SparkSession, base_dir: str, max_mph: float = MAX_MPH) -> DataFrame:
    return pair_speeds(read_table(spark, base_dir, "green_trips"),
                       read_table(spark, base_dir, "yellow_trips"), max_mph)


def base_activity(fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base (upper case, trimmed; a missing
    base is its own group) and pickup month, with shared-ride trips and their
    share."""
    base = F.upper(F.trim("dispatching_base_num"))
    shared = F.count_if(F.col("SR_Flag") == "Y")
    return (fhv.groupBy(base.alias("base"), month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), shared.alias("shared_trips"))
            .withColumn("shared_share", (F.col("shared_trips") / F.col("trips")).cast("double")))


def fhv_base_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_activity(read_table(spark, base_dir, "fhv_trips"))


TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (
  SELECT 'green' AS service_type, timezone('UTC', lpep_pickup_datetime) AS p,
         epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS us, trip_distance
  FROM green_trips
  UNION ALL
  SELECT 'yellow', timezone('UTC', tpep_pickup_datetime),
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime), trip_distance
  FROM yellow_trips)
SELECT service_type, date_trunc('month', p) AS pickup_month, count(*)::BIGINT AS trips,
       (count(*) FILTER (WHERE NOT us > 0))::BIGINT AS non_positive_duration,
       (count(*) FILTER (WHERE trip_distance = 0))::BIGINT AS zero_distance,
       (count(*) FILTER (WHERE us > 0 AND trip_distance * 3600000000.0 / us > 100.0))::BIGINT
           AS implausible_speed
FROM t GROUP BY 1, 2
"""

FHV_BASE_ACTIVITY_SQL = """
SELECT upper(trim(dispatching_base_num, ' ')) AS base,
       date_trunc('month', timezone('UTC', pickup_datetime)) AS pickup_month,
       count(*)::BIGINT AS trips, (count(*) FILTER (WHERE SR_Flag = 'Y'))::BIGINT AS shared_trips,
       (count(*) FILTER (WHERE SR_Flag = 'Y')) / count(*) AS shared_share
FROM fhv_trips GROUP BY 1, 2
"""

ZONE_PAIR_SPEEDS_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID, hour(timezone('UTC', lpep_pickup_datetime)) AS h, trip_distance,
         (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1000000.0 AS s
  FROM green_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, hour(timezone('UTC', tpep_pickup_datetime)), trip_distance,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0
  FROM yellow_trips)
SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, h AS hour_of_day, count(*)::BIGINT AS trips,
       sum(trip_distance) / sum(s / 3600.0) AS avg_mph
FROM t WHERE s > 0 AND trip_distance IS NOT NULL AND trip_distance / (s / 3600.0) <= 100.0
GROUP BY 1, 2, 3
"""
