"""Revenue reports of the cab services by zone and time.

All reports aggregate with partial (map-side) aggregation, so the shuffle
carries one row per group and task, not per trip; a hot pickup zone costs no
more than any other.  Money is summed exactly as decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import exact_sum, hour_start, month_start
from cabflow.functions.money import as_cents, from_cents
from cabflow.functions.timeparts import as_timestamp
from cabflow.operators.trips import unify_services
from cabflow.operators.zones import join_zone
from cabflow.schemas import TIME_COLUMNS
from cabflow.session import fresh_path
from cabflow.sources.tables import read_table

DEFAULT_SINCE = "2020-01-01 00:00:00"

# Money columns summed by the monthly report, with their output names.
MONTHLY_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


def monthly_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Eight money sums and two means per pickup zone, pickup month and service.

    No filter: refunds, odd dates and unknown zones all count.
    """
    trips = unify_services(green, yellow)
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          month_start("pickup_datetime").alias("revenue_month"),
                          "service_type")
            .agg(*[exact_sum(src).alias(out) for src, out in MONTHLY_SUMS],
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def monthly_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue(read_table(spark, base_dir, "green_trips"),
                           read_table(spark, base_dir, "yellow_trips"))


def service_trip_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trips per service in the combined green and yellow trips."""
    return (unify_services(green, yellow).groupBy("service_type")
            .agg(F.count(F.lit(1)).alias("num_trips")))


def trips_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_trip_counts(read_table(spark, base_dir, "green_trips"),
                               read_table(spark, base_dir, "yellow_trips"))


def write_monthly_revenue(spark: SparkSession, green_path: str, yellow_path: str,
                          output: str | None = None, warehouse_table: str | None = None,
                          warehouse_location: str | None = None) -> dict:
    """Job entry point: report the trips of each service, then write the report
    as one Parquet file (overwriting) or append it to a warehouse table."""
    if (output is None) == (warehouse_table is None):
        raise ValueError("give exactly one of an output location or a warehouse table")
    green = spark.read.parquet(green_path)
    yellow = spark.read.parquet(yellow_path)
    counts = {r["service_type"]: r["num_trips"]
              for r in service_trip_counts(green, yellow).collect()}
    report = monthly_revenue(green, yellow)
    if warehouse_table:
        writer = report.write.mode("append")
        if warehouse_location:
            writer = writer.option("path", warehouse_location)
        writer.saveAsTable(warehouse_table)
    else:
        # The report is small (zones x months x services): one file is cheap,
        # and the aggregation before it still runs in parallel.
        report.repartition(1).write.mode("overwrite").parquet(output)
    return counts


def main(argv: list[str] | None = None) -> None:
    """python -m cabflow.plans.revenue GREEN YELLOW (--output PATH | --table NAME)"""
    import argparse

    from cabflow.session import build_session
    parser = argparse.ArgumentParser(description="Monthly revenue report of green and yellow cabs")
    parser.add_argument("green", help="green trips (Parquet)")
    parser.add_argument("yellow", help="yellow trips (Parquet)")
    parser.add_argument("--output", help="write the report here as one Parquet file")
    parser.add_argument("--table", help="or append it to this warehouse table")
    parser.add_argument("--location", help="warehouse table location")
    args = parser.parse_args(argv)
    spark = build_session(app_name="monthly revenue")
    counts = write_monthly_revenue(spark, args.green, args.yellow, args.output, args.table, args.location)
    for service, trips in sorted(counts.items()):
        print(f"{service}: {trips} trips")


def hourly_revenue(trips: DataFrame, pickup_col: str,
                   since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Revenue and trip count by pickup hour and zone, pickups at or after since."""
    return (trips.filter(F.col(pickup_col) >= F.lit(as_timestamp(since)))
            .groupBy(hour_start(pickup_col).alias("hour"),
                     F.col("PULocationID").alias("zone"))
            .agg(exact_sum("total_amount").alias("amount"),
                 F.count(F.lit(1)).alias("number_records")))


def stored_report(report: DataFrame, path: str) -> DataFrame:
    """The report written to a new Parquet folder and read back from it."""
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)


def hourly_zone_revenue(spark: SparkSession, base_dir: str, service: str = "green",
                        since: str = DEFAULT_SINCE, path: str | None = None) -> DataFrame:
    """Write one service's hourly revenue report as Parquet and return it."""
    if service not in ("green", "yellow"):
        raise ValueError(f"unknown cab service {service!r}")
    trips = read_table(spark, base_dir, f"{service}_trips")
    return stored_report(hourly_revenue(trips, TIME_COLUMNS[service][0], since),
                         path or fresh_path(spark, f"{service}-revenue"))


def keyed_reduce(trips: DataFrame, pickup_col: str,
                 since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Hourly zone revenue as a keyed reduction of (revenue, count) pairs.

    Each trip becomes a pair keyed by (hour, zone): its amount in whole cents
    (null amounts add nothing and never fail) and a count of one.  Pairs are
    merged by summing both parts, first inside each task (partial sums, so a
    hot key sends one pair per task), then across tasks after a single
    shuffle on the key.  The count is 64-bit.
    """
    pairs = (trips.filter(F.col(pickup_col) >= F.lit(as_timestamp(since)))
             .select(hour_start(pickup_col).alias("hour"), F.col("PULocationID").alias("zone"),
                     as_cents("total_amount").alias("cents"), F.lit(1).cast("bigint").alias("one")))
    return pairs.groupBy("hour", "zone").agg(
        from_cents(F.sum("cents")).alias("revenue"), F.sum("one").alias("count"))


def keyed_revenue_reduce(spark: SparkSession, base_dir: str,
                         since: str = DEFAULT_SINCE) -> DataFrame:
    return keyed_reduce(read_table(spark, base_dir, "green_trips"),
                        "lpep_pickup_datetime", since)


def side_by_side(green: DataFrame, yellow: DataFrame,
                 since: str | dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Green and yellow hourly revenue per (hour, zone) present in either;
    a missing side gives nulls.  Both sides are aggregated before the join,
    so the join shuffles one row per hour and zone."""
    g = hourly_revenue(green, "lpep_pickup_datetime", since).withColumnsRenamed(
        {"amount": "green_amount", "number_records": "green_number_records"})
    y = hourly_revenue(yellow, "tpep_pickup_datetime", since).withColumnsRenamed(
        {"amount": "yellow_amount", "number_records": "yellow_number_records"})
    return g.join(y, ["hour", "zone"], "full_outer").select(
        "hour", "zone", "green_amount", "green_number_records",
        "yellow_amount", "yellow_number_records")


def revenue_side_by_side(spark: SparkSession, base_dir: str,
                         since: str = DEFAULT_SINCE, path: str | None = None) -> DataFrame:
    """Write both services' hourly revenue as one Parquet report and return it."""
    return stored_report(side_by_side(read_table(spark, base_dir, "green_trips"),
                                      read_table(spark, base_dir, "yellow_trips"), since),
                         path or fresh_path(spark, "revenue-side-by-side"))


def with_zone_names(report: DataFrame, zones: DataFrame) -> DataFrame:
    """Side-by-side report of known zones with their name, borough and
    service zone."""
    joined = join_zone(report, zones, "zone", prefix="z_")
    return joined.select(
        "hour", F.col("zone").alias("zone_id"), F.col("z_Zone").alias("zone_name"),
        F.col("z_Borough").alias("borough"), F.col("z_service_zone").alias("service_zone"),
        "green_amount",
        "green_number_records", "yellow_amount", "yellow_number_records")


def revenue_with_zones(spark: SparkSession, base_dir: str,
                       since: str = DEFAULT_SINCE, path: str | None = None) -> DataFrame:
    """Write the report with zone names as Parquet and return it."""
    report = side_by_side(read_table(spark, base_dir, "green_trips"),
                          read_table(spark, base_dir, "yellow_trips"), since)
    return stored_report(with_zone_names(report, read_table(spark, base_dir, "taxi_zones")),
                         path or fresh_path(spark, "revenue-with-zones"))


def borough_revenue(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips and revenue per service and pickup borough.  The lookup
    is broadcast, so attaching the borough is a map-side probe and the
    aggregation shuffles once."""
    trips = join_zone(unify_services(green, yellow), zones, "PULocationID", columns=("Borough",))
    return (trips.groupBy("service_type",
                          month_start("pickup_datetime").alias("revenue_month"),
                          F.col("Borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_sum("total_amount").alias("total_amount")))


def borough_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return borough_revenue(read_table(spark, base_dir, "green_trips"),
                           read_table(spark, base_dir, "yellow_trips"),
                           read_table(spark, base_dir, "taxi_zones"))


def zone_flows(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between each named pickup and drop-off zone.  Trips
    are reduced to one row per zone pair before meeting the lookup."""
    pairs = (yellow.groupBy(F.col("PULocationID").alias("pickup_zone_id"),
                            F.col("DOLocationID").alias("dropoff_zone_id"))
             .agg(F.count(F.lit(1)).alias("num_trips"),
                  exact_sum("total_amount").alias("total_amount")))
    named = join_zone(pairs, zones, "pickup_zone_id", prefix="pu_", columns=("Zone",))
    named = join_zone(named, zones, "dropoff_zone_id", prefix="do_", columns=("Zone",))
    return named.select("pickup_zone_id", F.col("pu_Zone").alias("pickup_zone"), "dropoff_zone_id",
                        F.col("do_Zone").alias("dropoff_zone"), "num_trips", "total_amount")


def zone_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return zone_flows(read_table(spark, base_dir, "yellow_trips"),
                      read_table(spark, base_dir, "taxi_zones"))


def monthly_trips(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips per service, pickup month and pickup zone (null zone included)."""
    def part(df: DataFrame, service: str) -> DataFrame:
        return df.select(F.lit(service).alias("service_type"),
                         month_start(TIME_COLUMNS[service][0]).alias("pickup_month"),
                         F.col("PULocationID").alias("zone"))
    trips = part(green, "green").unionByName(part(yellow, "yellow")).unionByName(part(fhv, "fhv"))
    return trips.groupBy("service_type", "pickup_month", "zone").agg(
        F.count(F.lit(1)).alias("num_trips"))


def monthly_trips_all_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_trips(read_table(spark, base_dir, "green_trips"),
                         read_table(spark, base_dir, "yellow_trips"),
                         read_table(spark, base_dir, "fhv_trips"))


# Reference statements of the reports above, in DuckDB's dialect, over views
# named after the tables.  Tests compare each report with its statement.

MONTHLY_REVENUE_SQL = """
WITH trips AS (
  SELECT PULocationID, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime, 'green' AS service_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM green_trips
  UNION ALL
  SELECT PULocationID, timezone('UTC', tpep_pickup_datetime), 'yellow',
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM yellow_trips)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       sum(fare_amount::DECIMAL(20,2))::DOUBLE AS revenue_monthly_fare,
       sum(extra::DECIMAL(20,2))::DOUBLE AS revenue_monthly_extra,
       sum(mta_tax::DECIMAL(20,2))::DOUBLE AS revenue_monthly_mta_tax,
       sum(tip_amount::DECIMAL(20,2))::DOUBLE AS revenue_monthly_tip_amount,
       sum(tolls_amount::DECIMAL(20,2))::DOUBLE AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge::DECIMAL(20,2))::DOUBLE AS revenue_monthly_improvement_surcharge,
       sum(total_amount::DECIMAL(20,2))::DOUBLE AS revenue_monthly_total_amount,
       sum(congestion_surcharge::DECIMAL(20,2))::DOUBLE AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM trips GROUP BY 1, 2, 3
"""

TRIPS_BY_SERVICE_SQL = """
SELECT service_type, count(*)::BIGINT AS num_trips FROM (
  SELECT 'green' AS service_type FROM green_trips
  UNION ALL SELECT 'yellow' FROM yellow_trips) t
GROUP BY 1
"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount::DECIMAL(20,2))::DOUBLE AS amount, count(*)::BIGINT AS number_records
FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

KEYED_REVENUE_REDUCE_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount::DECIMAL(20,2))::DOUBLE AS revenue, count(*)::BIGINT AS count
FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

REVENUE_SIDE_BY_SIDE_SQL = """
WITH g AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount::DECIMAL(20,2))::DOUBLE AS amount, count(*)::BIGINT AS n
  FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount::DECIMAL(20,2))::DOUBLE AS amount, count(*)::BIGINT AS n
  FROM yellow_trips WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2020-01-01'
  GROUP BY 1, 2)
SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
       g.amount AS green_amount, g.n AS green_number_records,
       y.amount AS yellow_amount, y.n AS yellow_number_records
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
"""

REVENUE_WITH_ZONES_SQL = """
WITH g AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount::DECIMAL(20,2))::DOUBLE AS amount, count(*)::BIGINT AS n
  FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount::DECIMAL(20,2))::DOUBLE AS amount, count(*)::BIGINT AS n
  FROM yellow_trips WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2020-01-01'
  GROUP BY 1, 2),
s AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.n AS green_number_records,
         y.amount AS yellow_amount, y.n AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT s.hour, s.zone AS zone_id, z.Zone AS zone_name, z.Borough AS borough, z.service_zone,
       green_amount, green_number_records, yellow_amount, yellow_number_records
FROM s JOIN taxi_zones z ON s.zone = TRY_CAST(z.LocationID AS INTEGER)
"""

BOROUGH_MONTHLY_REVENUE_SQL = """
WITH trips AS (
  SELECT 'green' AS service_type, timezone('UTC', lpep_pickup_datetime) AS t, PULocationID, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', timezone('UTC', tpep_pickup_datetime), PULocationID, total_amount FROM yellow_trips)
SELECT service_type, date_trunc('month', t) AS revenue_month, z.Borough AS borough,
       count(*)::BIGINT AS trips, sum(total_amount::DECIMAL(20,2))::DOUBLE AS total_amount
FROM trips JOIN taxi_zones z ON trips.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
GROUP BY 1, 2, 3
"""

ZONE_PAIR_FLOWS_SQL = """
SELECT y.PULocationID AS pickup_zone_id, any_value(pz.Zone) AS pickup_zone,
       y.DOLocationID AS dropoff_zone_id, any_value(dz.Zone) AS dropoff_zone,
       count(*)::BIGINT AS num_trips, sum(total_amount::DECIMAL(20,2))::DOUBLE AS total_amount
FROM yellow_trips y
JOIN taxi_zones pz ON y.PULocationID = TRY_CAST(pz.LocationID AS INTEGER)
JOIN taxi_zones dz ON y.DOLocationID = TRY_CAST(dz.LocationID AS INTEGER)
GROUP BY y.PULocationID, y.DOLocationID
"""

MONTHLY_TRIPS_ALL_SERVICES_SQL = """
WITH trips AS (
  SELECT 'green' AS service_type, timezone('UTC', lpep_pickup_datetime) AS t, PULocationID FROM green_trips
  UNION ALL SELECT 'yellow', timezone('UTC', tpep_pickup_datetime), PULocationID FROM yellow_trips
  UNION ALL SELECT 'fhv', timezone('UTC', pickup_datetime), PULocationID FROM fhv_trips)
SELECT service_type, date_trunc('month', t) AS pickup_month, PULocationID AS zone,
       count(*)::BIGINT AS num_trips
FROM trips GROUP BY 1, 2, 3
"""


if __name__ == "__main__":
    main()
