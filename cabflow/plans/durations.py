"""Travel times between zones: exact percentiles of trip durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions import month_start
from cabflow.operators.trips import all_services
from cabflow.sources.tables import read_table

MINUTE = 60_000_000  # microseconds


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int],
                      cell: int) -> DataFrame:
    """Per group of ``keys`` the number of rows and the percentiles of a
    whole-number column, as doubles interpolated between neighbours.

    ``percents`` maps names of result columns to percentages.  Keys and values
    are not null.  Equal values are counted first, and the counts summed up by
    cells of ``cell`` units.  Running sums over a group's cells tell which few
    hold the wanted places, and only their values are put in order.  So
    neither the rows nor the values of a large group meet in one task.
    """
    counts = (rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("cell", F.floor(F.col(value) / cell)))
    group = Window.partitionBy(*keys)
    cells = (counts.groupBy(*keys, "cell").agg(F.sum("n").alias("held"))
             .withColumns({"total": F.sum("held").over(group),
                           "upto": F.sum("held").over(group.orderBy("cell"))}))

    # Places count from 0; the one wanted lies between ``low`` and ``low`` + 1.
    def low(percent: int) -> Column:
        return F.floor((F.col("total") - 1) * percent / 100)

    def covers(place: Column, held: str) -> Column:
        return (place < F.col("upto")) & (place >= F.col("upto") - F.col(held))

    wanted = F.lit(False)
    for percent in percents.values():
        wanted = wanted | covers(low(percent), "held") | covers(low(percent) + 1, "held")
    chosen = cells.filter(wanted).select(*keys, "cell", "total", (F.col("upto") - F.col("held")).alias("before"))
    values = (counts.join(chosen, [*keys, "cell"])
              .withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "cell").orderBy(value))))
    ends = []
    for name, percent in percents.items():
        ends += [F.max(F.when(covers(low(percent) + step, "n"), F.col(value))).alias(f"{name}_{step}") for step in (0, 1)]
    found = values.groupBy(*keys, "total").agg(*ends)

    def between(name: str, percent: int) -> Column:
        below = F.col(f"{name}_0")
        part = (F.col("total") - 1) * percent % 100 / 100
        return (below + part * (F.coalesce(f"{name}_1", below) - below)).alias(name)

    return found.select(*keys, F.col("total").alias("num_rows"), *[between(*x) for x in percents.items()])


def pair_durations(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile duration in minutes per pickup zone,
    drop-off zone and pickup month.

    Left out are trips whose drop-off is not after the pickup, and those with
    an unknown zone id.
    """
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    timed = trips.select(F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id"),
                         month_start("pickup_datetime").alias("pickup_month"), micros.alias("micros"))
    timed = timed.filter("micros > 0 and pickup_zone_id is not null and dropoff_zone_id is not null")
    keys = ["pickup_zone_id", "dropoff_zone_id", "pickup_month"]
    found = exact_percentiles(timed, keys, "micros", {"median": 50, "p90": 90}, cell=MINUTE)
    return found.select(*keys, F.col("num_rows").alias("num_trips"), (F.col("median") / MINUTE).alias("median_minutes"),
                        (F.col("p90") / MINUTE).alias("p90_minutes"))


def zone_pair_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel times between each pair of zones per month, over the trips of all three services."""
    trips = [read_table(spark, base_dir, f"{service}_trips") for service in ("green", "yellow", "fhv")]
    return pair_durations(all_services(*trips, "PULocationID", "DOLocationID"))


ZONE_PAIR_DURATIONS_SQL = """
WITH trips AS (
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d FROM green_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL
  SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime FROM fhv_trips),
timed AS (
  SELECT PULocationID, DOLocationID, date_trunc('month', timezone('UTC', p)) AS pickup_month,
         (epoch_us(d) - epoch_us(p)) / 60000000 AS minutes
  FROM trips WHERE d > p AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id, pickup_month, count(*)::BIGINT AS num_trips,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM timed GROUP BY ALL
"""
