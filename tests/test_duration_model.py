"""The fitted duration model."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from cabflow.plans import duration_model
from cabflow.sources.tables import read_table


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_errors_are_a_fifth_below_the_median(spark, request, which):
    base = request.getfixturevalue(which)
    found = duration_model.duration_model_fit(spark, base).collect()
    trips = duration_model.timed_trips(read_table(spark, base, "green_trips"))
    usual = statistics.median(r[0] for r in trips.where("lpep_pickup_datetime >= '2019-01-01' and lpep_pickup_datetime < '2021-07-01'")
                              .select("duration_minutes").collect())
    assert len(found) == trips.where("lpep_pickup_datetime >= '2021-07-01' and lpep_pickup_datetime < '2022-01-01'").count()
    assert all(r["predicted_duration"] > 0 for r in found)
    error = statistics.median(abs(r["predicted_duration"] - r["duration_minutes"]) for r in found)
    assert error <= 0.8 * statistics.median(abs(usual - r["duration_minutes"]) for r in found)


def test_hours_zones_and_unseen_values(spark, scratch):
    # Made-up trips: twice as slow from 16 to 18 o'clock, and three times as slow from zone 1 to zone 2.
    hour, pair = F.col("id") % 24, F.floor(F.col("id") / 24) % 4
    start = F.timestamp_seconds(F.lit(1609459200) + F.col("id") * 3600)
    minutes = 10 * F.when(hour.between(16, 18), 2).otherwise(1) * F.when(pair == 1, 3).otherwise(1)
    trips = spark.range(4800).select(F.lit(1).alias("VendorID"), start.alias("lpep_pickup_datetime"), F.timestamp_seconds(
        F.unix_seconds(start) + minutes * 60).alias("lpep_dropoff_datetime"), pair.cast("int").alias("PULocationID"),
        F.lit(2).alias("DOLocationID"), F.lit(2.0).alias("trip_distance"))
    model = duration_model.fit(duration_model.timed_trips(trips))
    model.save(scratch + "/model")
    again = duration_model.DurationModel.load(spark, scratch + "/model")
    asked = spark.sql("""SELECT v AS VendorID, make_timestamp(2021, 3, 1, h, 0, 0) AS lpep_pickup_datetime, p AS PULocationID, d AS DOLocationID, x AS trip_distance
                         FROM VALUES (1, 4, 1, 2, 2D), (1, 17, 1, 2, 2D), (1, 4, 3, 2, 2D),
                         (9, 4, 77, 2, 2D), (NULL, 17, NULL, NULL, double('NaN')) AS t (v, h, p, d, x)""")
    found = [r["predicted_duration"] for r in model.predict(asked).orderBy("VendorID", "PULocationID", "lpep_pickup_datetime").collect()]
    assert found == [r["predicted_duration"] for r in again.predict(asked).orderBy("VendorID", "PULocationID", "lpep_pickup_datetime").collect()]
    odd, slow, slower, plain, unseen = found
    assert 22 < slow < 32 and 44 < slower < 64 and 8 < plain < 12 and plain < unseen < slow and odd > 0
