"""How many trips are on the road at once, to size fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.trips import all_services
from cabflow.sources.tables import read_table


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Per service and calendar day, the most trips on the road at one moment
    and the day's first such moment.

    ``trips`` has service, pickup_datetime and dropoff_datetime.  A trip is on
    the road from its pickup up to, but not including, its drop-off; one whose
    drop-off is not after the pickup never is.  Days without a trip on the
    road have no row.

    Every trip adds one at its pickup and takes one off at its drop-off.  These
    changes are first counted per minute, which tells how many trips are on the
    road as each minute begins and at most how many there can be within it.
    Only minutes that may hold the day's peak are then followed moment by
    moment.  A trip over many days costs no more than a short one.
    """
    driven = trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    changes = driven.select("service", F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))))

    # The earliest of equally high moments has the largest ``sooner``.
    within = Window.partitionBy("service", "hour").orderBy("moment")
    days = (_near_peaks(changes)
            .groupBy("service", "day", "total", "hour", "before", "moment").agg(F.sum("change").alias("change"))
            .withColumn("level", F.col("before") + F.sum("change").over(within))
            .groupBy("service", "day")
            .agg(F.max("total").alias("change"), F.min("moment").alias("first"),
                 F.max(F.struct("level", (-F.unix_micros("moment")).alias("sooner"))).alias("top")))

    by_day = Window.partitionBy("service").orderBy("day")  # one row per day
    midnight = F.col("day").cast("timestamp")
    left_over = (F.col("first") > midnight) & (F.col("top.level") <= 0)
    carried = days.withColumns({
        "carried": _sum_before("change", by_day),
        "next_day": F.coalesce(F.lead("day").over(by_day), F.date_add("day", 1)),
        "rise": F.when(left_over, 0).otherwise(F.col("top.level")),
        "at": F.when(left_over, midnight).otherwise(F.timestamp_micros(-F.col("top.sooner")))})

    # Days up to the next one with changes keep what is left from midnight on.
    quiet = F.col("place") > 0
    return (carried.select("*", F.posexplode(F.sequence("day", F.date_sub("next_day", 1))).alias("place", "on"))
            .select("service", F.col("on").alias("day"),
                    (F.col("carried") + F.when(quiet, F.col("change")).otherwise(F.col("rise"))).alias("peak_trips"),
                    F.when(quiet, F.col("on").cast("timestamp")).otherwise(F.col("at")).alias("peak_time"))
            .filter(F.col("peak_trips") > 0))


def _near_peaks(changes: DataFrame) -> DataFrame:
    """The changes of each service around the minutes that may hold a day's peak.

    ``total`` is the sum of the whole day's changes and ``before`` that of the
    day's changes before the first one returned for the ``hour``.  If no moment
    of a day exceeds its midnight, the day's first change is returned too.
    """
    day = Window.partitionBy("service", "day")
    minutes = (changes.groupBy("service", F.date_trunc("minute", "moment").alias("minute"))
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("pickups"))
               .withColumn("day", F.to_date("minute"))
               .withColumn("before", _sum_before("change", day.orderBy("minute")))
               .withColumns({"total": F.sum("change").over(day),
                             "reached": F.max(F.col("before") + F.col("change")).over(day)}))
    # One row per hour at most, so their number depends on the days, not on the trips.
    spans = (minutes.filter(F.col("before") + F.col("pickups") >= F.col("reached"))
             .groupBy(F.col("service").alias("of"), "day", "total", F.date_trunc("hour", "minute").alias("hour"))
             .agg(F.min("minute").alias("begin"), F.max("minute").alias("last"), F.min_by("before", "minute").alias("before")))
    return changes.join(F.broadcast(spans), (
        F.col("service").eqNullSafe(F.col("of")) & (F.date_trunc("hour", "moment") == F.col("hour"))
        & F.date_trunc("minute", "moment").between(F.col("begin"), F.col("last")))).drop("of")


def _sum_before(column: str, window) -> "F.Column":
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def fleet_peak_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most trips of each service on the road at the same moment, per day."""
    return daily_peaks(all_services(*(read_table(spark, base_dir, f"{service}_trips")
                                      for service in ("green", "yellow", "fhv"))))


FLEET_PEAK_PER_DAY_SQL = """
WITH trips AS (
  SELECT 'green' AS service, timezone('UTC', lpep_pickup_datetime) AS p, timezone('UTC', lpep_dropoff_datetime) AS d FROM green_trips
  UNION ALL
  SELECT 'yellow', timezone('UTC', tpep_pickup_datetime), timezone('UTC', tpep_dropoff_datetime) FROM yellow_trips
  UNION ALL
  SELECT 'fhv', timezone('UTC', pickup_datetime), timezone('UTC', dropoff_datetime) FROM fhv_trips),
driven AS (SELECT * FROM trips WHERE d > p),
changes AS (
  SELECT service, p AS moment, 1 AS change FROM driven
  UNION ALL
  SELECT service, d, -1 FROM driven
  UNION ALL  -- every midnight that a trip is on the road
  SELECT DISTINCT service, unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d, INTERVAL 1 DAY)), 0 FROM driven),
levels AS (
  SELECT service, moment, sum(sum(change)) OVER (PARTITION BY service ORDER BY moment) AS level
  FROM changes GROUP BY service, moment)
SELECT service, moment::DATE AS day, max(level)::BIGINT AS peak_trips, arg_max(moment, (level, -epoch_us(moment))) AS peak_time
FROM levels GROUP BY service, day HAVING max(level) > 0
"""
