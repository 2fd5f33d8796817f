"""Edge vectors of the windowed count, the interval join and the hand-off
filter, plus plan checks: broadcast lookups and no Python in native jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cabflow.plans import questions, revenue
from cabflow.sources.topics import TopicLocation
from cabflow.streaming import rides

SCHEMA = "msg_offset long, msg_partition int, record_time timestamp, key string, value string"
T0 = dt.datetime(2022, 1, 1, 12, 0, 0)


def topic(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(path)
    return TopicLocation(path=path)


def test_tumbling_window_edges(spark, scratch):
    # Made-up rides at 0 s, 9.999 s and 10 s past a window boundary.
    start = dt.datetime(2022, 1, 1, 0, 0, 0)
    times = [start, start + dt.timedelta(seconds=9.999), start + dt.timedelta(seconds=10)]
    where = topic(spark, os.path.join(scratch, "t"), [(i, 0, t, "75", "{}") for i, t in enumerate(times)])
    got = {r["window_start"]: r["count"] for r in rides.window_counts(spark, where, os.path.join(scratch, "j")).collect()}
    assert got == {start: 2, start + dt.timedelta(seconds=10): 1}


def pickup(offset, record_time, pickup_time, zone=75):
    value = f'{{"PULocationID":{zone},"tpep_pickup_datetime":"{pickup_time:%Y-%m-%dT%H:%M:%S}"}}'
    return (offset, 0, record_time, str(zone), value)


def ride(offset, record_time, dropoff_time, key="75"):
    value = ('{"VendorID":"1","tpep_pickup_datetime":"2022-01-01T11:30:00",'
             f'"tpep_dropoff_datetime":"{dropoff_time:%Y-%m-%dT%H:%M:%S}","PULocationID":238,"DOLocationID":75}}')
    return (offset, 0, record_time, key, value)


def test_interval_join_edges(spark, scratch):
    # Made-up messages: one ride; pickups recorded 1,200 s before, 1,200 s after
    # and 1,201 s after it.
    rides_at = topic(spark, os.path.join(scratch, "r"), [ride(0, T0, T0)])
    gaps = [-1200, 1200, 1201]
    pickups_at = topic(spark, os.path.join(scratch, "p"),
                       [pickup(i, T0 + dt.timedelta(seconds=g), T0) for i, g in enumerate(gaps)])
    got = rides.pair_rides_and_pickups(spark, rides_at, pickups_at, os.path.join(scratch, "j")).collect()
    assert sorted(r["pickup_offset"] for r in got) == [0, 1]


def test_handoff_payload_gap_edges(spark, scratch):
    # Made-up messages: pickups whose payload time is 600, 659, -659 and 660 s
    # from the ride's drop-off, all recorded at the same time as the ride.
    rides_at = topic(spark, os.path.join(scratch, "r"), [ride(0, T0, T0)])
    gaps = [600, 659, -659, 660]
    pickups_at = topic(spark, os.path.join(scratch, "p"),
                       [pickup(i, T0, T0 + dt.timedelta(seconds=g)) for i, g in enumerate(gaps)])
    got = rides.vendor_handoffs(spark, rides_at, pickups_at, os.path.join(scratch, "j")).collect()
    assert sorted(r["pickup_offset"] for r in got) == [0, 1, 2]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_lookups_are_broadcast(spark, small_dir):
    def hourly(spark, base):
        green, yellow, zones = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("green_trips", "yellow_trips", "taxi_zones"))
        return revenue.with_zone_names(revenue.side_by_side(green, yellow), zones)

    for job in (hourly, revenue.zone_pair_flows, questions.pickup_zone_frequency):
        plan = plan_of(job(spark, small_dir))
        assert "BroadcastHashJoin" in plan, job.__name__
        # The only shuffled join is the full outer join of the two services.
        shuffled = [line for line in plan.splitlines() if "SortMergeJoin" in line]
        assert all("FullOuter" in line for line in shuffled), job.__name__


@pytest.mark.parametrize("job", [revenue.monthly_revenue_report, questions.base_codes,
                                 questions.fhv_license_trips
                                 ])
def test_native_jobs_run_no_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("seconds,first_window", [([1, 14, 14, 2], 2), ([1, 16, 17, 2], 1)])
def test_partition_time_grace(spark, seconds, first_window):
    from cabflow.streaming import lateness
    # Made-up rides of one key in one partition, in this arrival order.
    start = dt.datetime(2022, 1, 1, 0, 0, 0)
    rows = [(i, 0, start + dt.timedelta(seconds=s), "75", "{}") for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["window_start"]: r["count"] for r in lateness.window_counts_by_partition_time(df).collect()}
    assert got[start] == first_window


def test_partition_time_counts(spark, medium_dir, odd_dir):
    from cabflow.streaming import lateness
    from tests.rows import assert_same_rows, duckdb_rows, spark_rows
    for base in (medium_dir, odd_dir):
        assert_same_rows(spark_rows(lateness.ride_window_count_by_partition_time(spark, base)),
                         duckdb_rows(lateness.RIDE_WINDOW_COUNT_BY_PARTITION_TIME_SQL, base))
