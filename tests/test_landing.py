"""Rides landed in the lake and balances published from two topics, over restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cabflow.schemas import MESSAGE_DDL
from cabflow.sources.topics import TopicLocation
from cabflow.streaming import balance, landing
from tests.rows import assert_same_rows, duckdb_rows, spark_rows

NOON = dt.datetime(2022, 1, 5, 12)


def deliver(spark, topic, rows):
    """Append made-up messages (record time in minutes, key, value) as one file."""
    before = deliver.offset
    deliver.offset += len(rows)
    rows = [(before + i, 0, NOON + dt.timedelta(minutes=m), key, value) for i, (m, key, value) in enumerate(rows)]
    spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(topic)


deliver.offset = 0


def ride(**fields):
    return json.dumps({"VendorID": "2", "passenger_count": 1, "DOLocationID": 7, "tpep_dropoff_datetime": "2022-01-05T12:30:00"} | fields)


def test_each_ride_lands_once_over_restarts(spark, scratch):
    topic, root = f"{scratch}/topic", f"{scratch}/lake"
    first = [(0, "7", ride()), (0, "7", ride()), (1, "7", ride()), (0, "8", ride()), (0, None, ride()), (0, "null", ride()),
             (5, "7", ride(VendorID="x", payment_type="1", RatecodeID=1 << 40, passenger_count="2")), (0, "7", '{"cut'), (0, "7", None)]
    deliver(spark, topic, first)
    where = TopicLocation(path=topic)
    found = landing.land_rides(spark, where, root)
    assert found.count() == 6 and spark.read.parquet(f"{root}/quarantine").count() == 2
    odd = found.where("payment_type = 1").first()
    assert (odd["VendorID"], odd["RatecodeID"], odd["passenger_count"], odd["DOLocationID"]) == (None, None, None, 7)

    # The same deliveries again, one of them days later by arrival, and two new rides on other days.
    for rows in ([first[0], first[4], (2000, "7", ride())], [first[2], (2000, "7", ride()), (-9000, "7", ride())]):
        deliver(spark, topic, rows)
    found = landing.land_rides(spark, where, root, max_files_per_trigger=1)
    assert found.count() == 8 and found.select("record_time").distinct().count() == 5
    assert sorted(map(str, landing.land_rides(spark, where, root).collect())) == sorted(map(str, found.collect()))


def test_replayed_batch_replaces_its_rides(spark, scratch):
    deliver(spark, f"{scratch}/topic", [(0, "7", ride()), (1, "7", ride()), (1, "7", ride())])
    batch = landing.decode_rides(spark.read.parquet(f"{scratch}/topic"))
    each = landing._land_batch(scratch)
    for batch_id in (0, 0, 1, 1):
        each(batch, batch_id)
    assert spark.read.parquet(f"{scratch}/rides").count() == 2


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_landed_rides_are_the_different_messages(spark, request, which):
    base = request.getfixturevalue(which)
    different = duckdb_rows("SELECT DISTINCT record_time, key, value FROM ride_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'", base)
    found = landing.ride_topic_to_lake(spark, base)
    fares = [json.loads(value).get("fare_amount") for _, _, value in different]
    assert found.count() == len(different)
    assert sorted(r[0] for r in found.select("fare_amount").dropna().collect()) == sorted(x for x in fares if x is not None)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_balances_match_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(balance.zone_balance_to_topic(spark, base)), duckdb_rows(balance.ZONE_BALANCE_TO_TOPIC_SQL, base))


def test_late_messages_change_balances_after_a_restart(spark, scratch):
    def pickup(time):
        return json.dumps({"PULocationID": 7, "tpep_pickup_datetime": time})

    rides, pickups = f"{scratch}/rides", f"{scratch}/pickups"
    deliver(spark, rides, [(0, "7", ride()), (0, "7", ride()), (0, "7", ride(DOLocationID=None)), (0, "7", None)])
    deliver(spark, pickups, [(0, "7", pickup("2022-01-05T12:59:59")), (0, "7", pickup("2022-01-05T13:00:00")), (0, "7", pickup("noon"))])

    def run():
        found = balance.publish_balances(spark, TopicLocation(path=rides), TopicLocation(path=pickups), f"{scratch}/out", max_files_per_trigger=1)
        return {r["hour"].hour: tuple(r)[2:] for r in found.collect()}

    assert run() == {12: (2, 1, 1), 13: (0, 1, -1)}
    published = spark.read.parquet(f"{scratch}/out/balances")
    once = published.count()
    # Months later by record time, a message for the first hour arrives.
    deliver(spark, rides, [(100_000, "7", ride())])
    deliver(spark, pickups, [(-100_000, None, pickup("2022-01-05T13:20:00"))])
    assert run() == {12: (3, 1, 2), 13: (0, 2, -2)} and run() == {12: (3, 1, 2), 13: (0, 2, -2)}
    published = spark.read.parquet(f"{scratch}/out/balances")
    assert published.count() == once + 2 and published.select("msg_offset").distinct().count() == once + 2
