"""Daily peaks of trips on the road."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabflow.plans import fleet
from tests.rows import assert_same_rows, duckdb_rows, spark_rows

DAY = dt.datetime(2021, 5, 1)


def trips(spark, rows):
    return spark.createDataFrame([("green", a, b) for a, b in rows],
                                 "service string, pickup_datetime timestamp, dropoff_datetime timestamp")


def minutes(*pairs):
    return [(DAY + dt.timedelta(minutes=a), DAY + dt.timedelta(minutes=b)) for a, b in pairs]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fleet.fleet_peak_per_day(spark, base)), duckdb_rows(fleet.FLEET_PEAK_PER_DAY_SQL, base))


def test_ends_and_midnights(spark):
    # One trip ends as the next begins; the third ends exactly at midnight; the last takes four days.
    found = fleet.daily_peaks(trips(spark, minutes((10, 20), (20, 30), (1400, 1440), (2900, 2900 + 3 * 1440), (5, 5), (9, 3))))
    assert {(r["day"].day, r["peak_trips"], r["peak_time"]) for r in found.collect()} == {
        (1, 1, DAY + dt.timedelta(minutes=10)), (3, 1, DAY + dt.timedelta(minutes=2900)), (4, 1, DAY + dt.timedelta(days=3)),
        (5, 1, DAY + dt.timedelta(days=4)), (6, 1, DAY + dt.timedelta(days=5))}


def test_no_trips(spark):
    assert fleet.daily_peaks(trips(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_matches_counting_at_every_moment(spark, seed):
    draw = random.Random(seed)
    pairs = [(a, a + draw.choice((-5, 0, 3, 60, 1440, 4000))) for a in (draw.randrange(0, 6000, 5) for _ in range(150))]
    expected = {}
    for day in range(8):
        # The number only rises at a pickup, so midnight and the pickups decide.
        moments = sorted({day * 1440} | {a for a, b in pairs if a // 1440 == day})
        level = {m: sum(a <= m < b for a, b in pairs) for m in moments}
        most = max(level.values())
        if most:
            expected[(DAY + dt.timedelta(days=day)).date()] = (most, DAY + dt.timedelta(minutes=min(m for m in moments if level[m] == most)))
    found = fleet.daily_peaks(trips(spark, minutes(*pairs)))
    assert {r["day"]: (r["peak_trips"], r["peak_time"]) for r in found.collect()} == expected


def test_only_minutes_near_a_peak_are_followed(spark):
    # Every ten minutes a trip of five; two more trips overlap at noon.
    rows = trips(spark, minutes(*((a, a + 5) for a in range(0, 1440, 10)), (721, 724), (722, 723)))
    changes = rows.select("service", F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))).alias("x")).select("service", "x.*")
    near = {r["moment"] for r in fleet._near_peaks(changes).collect()}
    assert near == {DAY + dt.timedelta(minutes=m) for m in (722, 723)}
    assert [(r["peak_trips"], r["peak_time"]) for r in fleet.daily_peaks(rows).collect()] == [(3, DAY + dt.timedelta(minutes=722))]


def test_trips_of_unknown_service_and_time(spark):
    at, end = minutes((10, 20))[0]
    rows = [(None, at, end), (None, at, end), ("fhv", at, end), ("fhv", None, end), ("fhv", at, None)]
    found = fleet.daily_peaks(spark.createDataFrame(rows, "service string, pickup_datetime timestamp, dropoff_datetime timestamp"))
    assert {(r["service"], r["peak_trips"], r["peak_time"]) for r in found.collect()} == {(None, 2, at), ("fhv", 1, at)}
