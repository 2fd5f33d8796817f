"""Plausibility audits agree with their reference statements."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.plans import quality
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (quality.trip_speed_outliers, quality.TRIP_SPEED_OUTLIERS_SQL),
    (quality.fhv_base_activity, quality.FHV_BASE_ACTIVITY_SQL),
    (quality.zone_pair_speeds, quality.ZONE_PAIR_SPEEDS_SQL),
], ids=["speed", "bases", "pair_speeds"])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))


def test_speed_rules(spark):
    # Made-up trips: normal, zero duration, negative duration, too fast, zero distance.
    t = dt.datetime(2021, 5, 1, 12, 0, 0)
    rows = [(t, t + dt.timedelta(minutes=30), 5.0), (t, t, 1.0), (t, t - dt.timedelta(minutes=1), 1.0),
            (t, t + dt.timedelta(minutes=6), 11.0), (t, t + dt.timedelta(minutes=6), 0.0)]
    yellow = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
                                         "trip_distance double")
    green = spark.createDataFrame([], "lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
                                      "trip_distance double")
    row = quality.speed_outliers(green, yellow).first()
    assert (row["trips"], row["non_positive_duration"], row["zero_distance"], row["implausible_speed"]) == (5, 2, 1, 1)
