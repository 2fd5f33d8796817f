"""Trip questions, cleaning rules and audits agree with their reference
statements; edge cases of the rules chosen for nulls and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.functions import whole_minutes_between
from cabflow.operators.trips import drop_null_passengers, drop_zero_passengers
from cabflow.plans import cleaning, questions
from tests.rows import  spark_rows


def test_passenger_rules_keep_the_right_rows(spark):
    # Made-up passenger counts: zero, unknown and one.
    df = spark.createDataFrame([(0,), (None,), (1,)], "passenger_count int")
    assert sorted(r[0] is None and -1 or r[0] for r in drop_zero_passengers(df).collect()) == [-1, 1]
    assert sorted(r[0] for r in drop_null_passengers(df).collect()) == [0, 1]


def test_audit_single_pass_equals_staged(spark, odd_dir):
    yellow = spark.read.parquet(f"{odd_dir}/yellow_trips.parquet")
    a = cleaning.passenger_audit(yellow, "yellow")
    b = cleaning.staged_audit(yellow, "yellow")
    assert spark_rows(a) == spark_rows(b)


def test_reward_examples(spark):
    # Made-up people covering each side of every comparison, and missing values.
    people = spark.createDataFrame(
        [(1, 91, 1, 0.1), (2, 90, 6, 0.5), (3, 20, 6, 0.51), (4, 20, 5, 0.9), (5, None, 6, 0.9),
         (6, None, None, None)],
        "person_id bigint, age int, time_in_bed int, pct_sleeping double"
    ).withColumns({"favourite_food": F.lit("fav"), "hated_food": F.lit("hated")})
    got = {r[0]: r[1] for r in cleaning.choose_reward(people).collect()}
    assert got == {1: "fav", 2: "hated", 3: "fav", 4: "hated", 5: "fav", 6: "hated"}


# Made-up base numbers: well-formed ones, letters, lower case with a space, too short.
BASES = [("B02884", "s/b44"), ("B02682", "a/a7a"), ("B02510", "e/9ce"), ("B00021", "s/015"),
         ("B04097", "e/1001"), ("Bxyz", None), (None, None), ("b02884 ", "s/b44"), ("B", None)]


def test_minutes_truncate_toward_zero(spark):
    # Made-up times: 20 s across a minute boundary, and a negative span.
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 0, 0, 50), dt.datetime(2020, 1, 1, 0, 1, 10)),
         (dt.datetime(2020, 1, 1, 0, 10, 59), dt.datetime(2020, 1, 1, 0, 0, 0))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(whole_minutes_between("a", "b")).collect()] == [0, -10]


def test_longest_trip_day_breaks_ties_by_date(spark):
    # Made-up trips: two days share the largest distance.
    green = spark.createDataFrame(
        [(dt.datetime(2020, 1, 3, 5), 9.0), (dt.datetime(2020, 1, 2, 5), 9.0),
         (dt.datetime(2020, 1, 1, 5), None)], "lpep_pickup_datetime timestamp, trip_distance double")
    row = questions.day_of_longest_trip(green).first()
    assert row["pickup_date"] == dt.date(2020, 1, 2)


def test_same_day_returns_no_row_when_none(spark, medium_dir):
    assert questions.same_day_trips(spark, medium_dir, "1990-01-01").count() == 0
    assert questions.trips_started_on(spark, medium_dir, "1990-01-01").first()[0] == 0


def test_busiest_k(spark, medium_dir):
    freq = questions.pickup_zone_frequency(spark, medium_dir)
    top = questions.busiest_zones(freq, 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    counts = [r["max_zone"] for r in top]
    assert counts == sorted(counts, reverse=True)
