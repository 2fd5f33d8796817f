"""Demand and tipping patterns across the services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import month_start
from cabflow.functions.money import as_cents, from_cents
from cabflow.operators.trips import unify_services
from cabflow.operators.zones import small_side, zone_dimension
from cabflow.schemas import TIME_COLUMNS
from cabflow.sources.tables import read_table


def demand_by_hour(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per service, pickup zone (null zone kept) and hour of day (0-23),
    for staffing and pricing by time of day."""
    def part(df: DataFrame, service: str) -> DataFrame:
        pickup = TIME_COLUMNS[service][0]
        return df.select(F.lit(service).alias("service_type"), F.col("PULocationID").alias("zone"),
                         F.hour(pickup).alias("hour_of_day"))
    trips = part(green, "green").unionByName(part(yellow, "yellow")).unionByName(part(fhv, "fhv"))
    return trips.groupBy("service_type", "zone", "hour_of_day").agg(F.count(F.lit(1)).alias("num_trips"))


def zone_hour_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_by_hour(read_table(spark, base_dir, "green_trips"),
                          read_table(spark, base_dir, "yellow_trips"),
                          read_table(spark, base_dir, "fhv_trips"))


def tip_rates(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Tips as a share of fares per service, payment type and pickup month:
    exact fare and tip totals, and their ratio (null when fares total 0 or
    are missing)."""
    trips = unify_services(green, yellow)
    sums = (trips.groupBy("service_type", "payment_type",
                          month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(as_cents("fare_amount")).alias("fare_cents"),
                 F.sum(as_cents("tip_amount")).alias("tip_cents")))
    rate = F.when(F.col("fare_cents") != 0, F.col("tip_cents") / F.col("fare_cents"))
    return sums.select("service_type", "payment_type", "revenue_month", "trips",
                       from_cents(F.col("fare_cents")).alias("fare_total"),
                       from_cents(F.col("tip_cents")).alias("tip_total"),
                       rate.cast("double").alias("tip_rate"))


def tip_rate_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return tip_rates(read_table(spark, base_dir, "green_trips"),
                     read_table(spark, base_dir, "yellow_trips"))


AIRPORT_SERVICE_ZONE = "Airports"


def airport_flows(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Cab trips to, from and between airport zones per service and pickup
    month, with exact fare and toll totals and the mean distance.  A zone is
    an airport when its service zone is 'Airports'; trips touching no airport
    zone are left out.  Both lookups are broadcast probes."""
    airports = (zone_dimension(zones).filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
                .select("zone_key"))
    pu = small_side(airports.select(F.col("zone_key").alias("pu_airport")))
    do = small_side(airports.select(F.col("zone_key").alias("do_airport")))
    trips = unify_services(green, yellow)
    trips = (trips.join(pu, trips["PULocationID"] == pu["pu_airport"], "left")
             .join(do, trips["DOLocationID"] == do["do_airport"], "left"))
    from_airport, to_airport = F.col("pu_airport").isNotNull(), F.col("do_airport").isNotNull()
    direction = (F.when(from_airport & to_airport, F.lit("between"))
                 .when(from_airport, F.lit("from")).when(to_airport, F.lit("to")))
    return (trips.withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"), "direction")
            .agg(F.count(F.lit(1)).alias("trips"),
                 from_cents(F.sum(as_cents("fare_amount"))).alias("fare_total"),
                 from_cents(F.sum(as_cents("tolls_amount"))).alias("tolls_total"),
                 F.avg("trip_distance").alias("avg_distance")))


def airport_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_flows(read_table(spark, base_dir, "green_trips"),
                         read_table(spark, base_dir, "yellow_trips"),
                         read_table(spark, base_dir, "taxi_zones"))


AIRPORT_TRIPS_SQL = """
WITH a AS (SELECT DISTINCT TRY_CAST(LocationID AS INTEGER) AS id FROM taxi_zones
           WHERE service_zone = 'Airports' AND TRY_CAST(LocationID AS INTEGER) IS NOT NULL),
t AS (
  SELECT 'green' AS service_type, timezone('UTC', lpep_pickup_datetime) AS p, PULocationID, DOLocationID,
         fare_amount, tolls_amount, trip_distance FROM green_trips
  UNION ALL
  SELECT 'yellow', timezone('UTC', tpep_pickup_datetime), PULocationID, DOLocationID,
         fare_amount, tolls_amount, trip_distance FROM yellow_trips),
d AS (
  SELECT *, CASE WHEN PULocationID IN (SELECT id FROM a) AND DOLocationID IN (SELECT id FROM a) THEN 'between'
                 WHEN PULocationID IN (SELECT id FROM a) THEN 'from'
                 WHEN DOLocationID IN (SELECT id FROM a) THEN 'to' END AS direction
  FROM t)
SELECT service_type, date_trunc('month', p) AS revenue_month, direction, count(*)::BIGINT AS trips,
       sum(fare_amount::DECIMAL(20,2))::DOUBLE AS fare_total,
       sum(tolls_amount::DECIMAL(20,2))::DOUBLE AS tolls_total, avg(trip_distance) AS avg_distance
FROM d WHERE direction IS NOT NULL GROUP BY 1, 2, 3
"""


ZONE_HOUR_DEMAND_SQL = """
WITH t AS (
  SELECT 'green' AS service_type, PULocationID AS zone, hour(timezone('UTC', lpep_pickup_datetime)) AS h
  FROM green_trips
  UNION ALL SELECT 'yellow', PULocationID, hour(timezone('UTC', tpep_pickup_datetime)) FROM yellow_trips
  UNION ALL SELECT 'fhv', PULocationID, hour(timezone('UTC', pickup_datetime)) FROM fhv_trips)
SELECT service_type, zone, h AS hour_of_day, count(*)::BIGINT AS num_trips FROM t GROUP BY 1, 2, 3
"""

TIP_RATE_BY_PAYMENT_SQL = """
WITH t AS (
  SELECT 'green' AS service_type, payment_type, timezone('UTC', lpep_pickup_datetime) AS p,
         fare_amount, tip_amount FROM green_trips
  UNION ALL
  SELECT 'yellow', payment_type, timezone('UTC', tpep_pickup_datetime), fare_amount, tip_amount
  FROM yellow_trips),
s AS (
  SELECT service_type, payment_type, date_trunc('month', p) AS revenue_month, count(*)::BIGINT AS trips,
         sum(fare_amount::DECIMAL(20,2)) AS fare, sum(tip_amount::DECIMAL(20,2)) AS tip
  FROM t GROUP BY 1, 2, 3)
SELECT service_type, payment_type, revenue_month, trips, fare::DOUBLE AS fare_total, tip::DOUBLE AS tip_total,
       CASE WHEN fare <> 0 THEN tip::DOUBLE / fare::DOUBLE END AS tip_rate
FROM s
"""
