"""Questions about single trips: same-day trips, longest trips, largest tips,
pickups per zone.

Filters on pickup days are half-open time ranges, so they reach the Parquet
scan.  Top-1 answers use a total order (measure, then keys) and ``limit``,
which Spark runs as a per-partition top-k followed by a single merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import base_code, on_day, whole_minutes_between
from cabflow.functions.timeparts import as_date
from cabflow.operators.zones import join_zone
from cabflow.sources.tables import read_table


def count_same_day(green: DataFrame, day: str | dt.date = "2019-01-15") -> DataFrame:
    """Trips that start and end on ``day``; no row when there are none."""
    d = as_date(day)
    trips = green.filter(on_day("lpep_pickup_datetime", d) & on_day("lpep_dropoff_datetime", d))
    return (trips.groupBy(F.to_date("lpep_pickup_datetime").alias("date_pickup"),
                          F.to_date("lpep_dropoff_datetime").alias("date_dropoff"))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def same_day_trips(spark: SparkSession, base_dir: str, day: str = "2019-01-15") -> DataFrame:
    return count_same_day(read_table(spark, base_dir, "green_trips"), day)


def day_of_longest_trip(green: DataFrame) -> DataFrame:
    """The pickup date of the longest trip by distance; ties go to the earliest
    date and dates whose trips all lack a distance rank last."""
    per_day = (green.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date"))
               .agg(F.max("trip_distance").alias("trip_distance")))
    return per_day.orderBy(F.col("trip_distance").desc_nulls_last(),
                           F.col("pickup_date").asc()).limit(1)


def longest_trip_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_of_longest_trip(read_table(spark, base_dir, "green_trips"))


def count_by_party_size(green: DataFrame, day: str | dt.date = "2019-01-01",
                        lo: int = 2, hi: int = 3) -> DataFrame:
    """Trips picked up on ``day`` per passenger count in [lo, hi]."""
    d = as_date(day)
    trips = green.filter(on_day("lpep_pickup_datetime", d)
                         & F.col("passenger_count").between(lo, hi))
    return (trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.lit(d).alias("date"), "passenger_count", "num_trips"))


def trips_by_party_size(spark: SparkSession, base_dir: str, day: str = "2019-01-01",
                        lo: int = 2, hi: int = 3) -> DataFrame:
    return count_by_party_size(read_table(spark, base_dir, "green_trips"), day, lo, hi)


def zone_name_of(zones: DataFrame, location_id: str) -> str | None:
    row = zones.filter(F.col("LocationID") == location_id).select("Zone").first()
    return None if row is None else row["Zone"]


def largest_tip(green: DataFrame, zones: DataFrame, zone_name: str | None) -> DataFrame:
    """Drop-off zone and day of the largest tip on trips from the named zone.

    Only the zones of that name are joined to the pickups; the groups (which
    merge zones sharing a name) are formed in one shuffle.
    """
    trips = join_zone(green, zones.filter(F.col("Zone") == F.lit(zone_name)), "PULocationID", prefix="pu_", columns=("Zone",))
    trips = join_zone(trips, zones, "DOLocationID", prefix="do_", columns=("Zone",))
    groups = (trips.groupBy(F.col("pu_Zone").alias("pickup_zone"), F.col("do_Zone").alias("dropoff_zone"),
                            F.to_date("lpep_pickup_datetime").alias("date_pickup"))
              .agg(F.max("tip_amount").alias("tip")))
    return (groups.orderBy(F.col("tip").desc_nulls_last(), F.col("date_pickup").asc(),
                           F.col("dropoff_zone").asc_nulls_last())
            .limit(1).select("tip", "pickup_zone", "dropoff_zone", "date_pickup"))


def largest_tip_from_zone(spark: SparkSession, base_dir: str,
                          zone_name: str | None = None) -> DataFrame:
    zones = read_table(spark, base_dir, "taxi_zones")
    if zone_name is None:
        zone_name = zone_name_of(zones, "74")
    return largest_tip(read_table(spark, base_dir, "green_trips"), zones, zone_name)


def count_started_on(fhv: DataFrame, day: str | dt.date = "2021-06-15") -> DataFrame:
    """One row: trips whose pickup falls on ``day`` (0 when none)."""
    return (fhv.filter(on_day("pickup_datetime", day))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def trips_started_on(spark: SparkSession, base_dir: str, day: str = "2021-06-15") -> DataFrame:
    return count_started_on(read_table(spark, base_dir, "fhv_trips"), day)


def max_duration_minutes(fhv: DataFrame) -> DataFrame:
    """Longest trip in whole minutes (truncated toward zero)."""
    return fhv.agg(F.max(whole_minutes_between("pickup_datetime", "dropoff_datetime"))
                   .alias("timeDiffMinutes"))


def longest_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_duration_minutes(read_table(spark, base_dir, "fhv_trips"))


def pickups_per_zone(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup count of every known zone with pickups.  Counting happens before
    the join, so a hot zone is combined map-side and the join sees one row per
    zone."""
    counts = (fhv.filter(F.col("PULocationID").isNotNull())
              .groupBy("PULocationID").agg(F.count(F.lit(1)).alias("max_zone")))
    joined = join_zone(counts, zones, "PULocationID", prefix="z_", columns=("Borough", "Zone"))
    return joined.select(F.col("PULocationID").alias("LocationID"),
                         F.col("z_Borough").alias("Borough"), F.col("z_Zone").alias("Zone"),
                         "max_zone")


def pickup_zone_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return pickups_per_zone(read_table(spark, base_dir, "fhv_trips"),
                            read_table(spark, base_dir, "taxi_zones"))


def busiest_zones(frequency: DataFrame, k: int = 1) -> DataFrame:
    """The k zones with the most pickups; ties go to the smaller LocationID."""
    top = frequency.orderBy(F.col("max_zone").desc(), F.col("LocationID").asc()).limit(k)
    # At most k rows reach the window, so a single ordered partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("max_zone").desc(), F.col("LocationID").asc())))
    return ranked.select("rank", "LocationID", "Borough", "Zone", "max_zone")


def busiest_pickup_zone(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    return busiest_zones(pickup_zone_frequency(spark, base_dir), k)


def license_trips(fhv: DataFrame, license_num: str = "HV0013") -> DataFrame:
    """Trips of one licence with pickup and drop-off dates and the base code."""
    return (fhv.filter(F.col("hvfhs_license_num") == license_num)
            .select("dispatching_base_num",
                    F.to_date("pickup_datetime").alias("pickup_date"),
                    F.to_date("dropoff_datetime").alias("dropoff_date"),
                    "PULocationID", "DOLocationID",
                    base_code("dispatching_base_num").alias("base_id")))


def fhv_license_trips(spark: SparkSession, base_dir: str, license_num: str = "HV0013") -> DataFrame:
    return license_trips(read_table(spark, base_dir, "fhv_trips"), license_num)


def distinct_base_codes(fhv: DataFrame) -> DataFrame:
    """Base code of each distinct dispatching base number."""
    bases = (fhv.select("dispatching_base_num")
             .filter(F.col("dispatching_base_num").isNotNull()).distinct())
    return bases.select("dispatching_base_num",
                        base_code("dispatching_base_num").alias("base_id"))


def base_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_base_codes(read_table(spark, base_dir, "fhv_trips"))


SAME_DAY_TRIPS_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime)::DATE AS date_pickup,
       timezone('UTC', lpep_dropoff_datetime)::DATE AS date_dropoff, count(*)::BIGINT AS num_trips
FROM green_trips
WHERE timezone('UTC', lpep_pickup_datetime)::DATE = DATE '2019-01-15'
  AND timezone('UTC', lpep_dropoff_datetime)::DATE = DATE '2019-01-15'
GROUP BY 1, 2
"""

LONGEST_TRIP_DAY_SQL = """
SELECT timezone('UTC', lpep_pickup_datetime)::DATE AS pickup_date, max(trip_distance) AS trip_distance
FROM green_trips GROUP BY 1
ORDER BY trip_distance DESC NULLS LAST, pickup_date ASC LIMIT 1
"""

TRIPS_BY_PARTY_SIZE_SQL = """
SELECT DATE '2019-01-01' AS date, passenger_count, count(*)::BIGINT AS num_trips
FROM green_trips
WHERE timezone('UTC', lpep_pickup_datetime)::DATE = DATE '2019-01-01' AND passenger_count BETWEEN 2 AND 3
GROUP BY passenger_count
"""

LARGEST_TIP_FROM_ZONE_SQL = """
SELECT max(g.tip_amount) AS tip, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone,
       timezone('UTC', g.lpep_pickup_datetime)::DATE AS date_pickup
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = TRY_CAST(pz.LocationID AS INTEGER)
JOIN taxi_zones dz ON g.DOLocationID = TRY_CAST(dz.LocationID AS INTEGER)
WHERE pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = '74')
GROUP BY 2, 3, 4
ORDER BY tip DESC NULLS LAST, date_pickup ASC, dropoff_zone ASC NULLS LAST LIMIT 1
"""

TRIPS_STARTED_ON_SQL = """
SELECT count(*)::BIGINT AS num_trips FROM fhv_trips
WHERE timezone('UTC', pickup_datetime)::DATE = DATE '2021-06-15'
"""

LONGEST_DURATION_SQL = """
SELECT max(CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS BIGINT))
       AS timeDiffMinutes
FROM fhv_trips
"""

PICKUP_ZONE_FREQUENCY_SQL = """
SELECT TRY_CAST(z.LocationID AS INTEGER) AS LocationID, z.Borough, z.Zone, count(*)::BIGINT AS max_zone
FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
GROUP BY 1, 2, 3
"""

BUSIEST_PICKUP_ZONE_SQL = """
SELECT row_number() OVER (ORDER BY max_zone DESC, LocationID ASC)::INTEGER AS rank, *
FROM (SELECT TRY_CAST(z.LocationID AS INTEGER) AS LocationID, z.Borough, z.Zone,
             count(*)::BIGINT AS max_zone
      FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
      GROUP BY 1, 2, 3)
ORDER BY max_zone DESC, LocationID ASC LIMIT 1
"""

BASE_CODE_SQL = """
WITH b AS (
  SELECT DISTINCT dispatching_base_num FROM fhv_trips WHERE dispatching_base_num IS NOT NULL),
n AS (
  SELECT dispatching_base_num,
         regexp_replace(substr(dispatching_base_num, 2), '^\\s+|\\s+$', '', 'g') AS rest
  FROM b),
v AS (
  SELECT dispatching_base_num,
         CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS n
  FROM n)
SELECT dispatching_base_num,
       CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || printf('%03x', n)
       END AS base_id
FROM v
"""

FHV_LICENSE_TRIPS_SQL = """
WITH n AS (
  SELECT *, regexp_replace(substr(dispatching_base_num, 2), '^\\s+|\\s+$', '', 'g') AS rest
  FROM fhv_trips WHERE hvfhs_license_num = 'HV0013'),
v AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS BIGINT) END AS n FROM n)
SELECT dispatching_base_num, timezone('UTC', pickup_datetime)::DATE AS pickup_date,
       timezone('UTC', dropoff_datetime)::DATE AS dropoff_date, PULocationID, DOLocationID,
       CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || printf('%03x', n)
       END AS base_id
FROM v
"""
