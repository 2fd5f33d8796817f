"""Publishing to topics and reading back; vendor records and schema
versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import views
from cabflow.sources.tables import read_table
from cabflow.sources.topics import TopicLocation
from cabflow.streaming import publish, records
from tests.rows import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (publish.rides_to_topic, publish.RIDES_TO_TOPIC_SQL),
    (publish.pickups_to_topic, publish.PICKUPS_TO_TOPIC_SQL),
    (publish.json_ride_roundtrip, publish.JSON_RIDE_ROUNDTRIP_SQL),
    (publish.raw_message_roundtrip, publish.RAW_MESSAGE_ROUNDTRIP_SQL),
    (records.vendor_schema_evolution, records.VENDOR_SCHEMA_EVOLUTION_SQL),
    (views.sql_over_views, views.SQL_OVER_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))


def test_schema_evolution_needs_alias(spark, odd_dir):
    recs = read_table(spark, odd_dir, "vendor_records")
    with pytest.raises(records.SchemaResolutionError):
        records.evolve_vendor_records(recs, aliases={})


def test_version_three_is_rejected_with_reason(spark, odd_dir, scratch):
    recs = read_table(spark, odd_dir, "vendor_records")
    out = records.evolve_vendor_records(recs, os.path.join(scratch, "q"))
    assert out.filter(F.col("schema_version") == 3).count() == 0
    rejected = spark.read.parquet(os.path.join(scratch, "q"))
    reasons = {r["reason"] for r in rejected.filter("schema_version = 3").collect()}
    assert reasons == {"incompatible version 3: vendorId is int and cannot become string"}
    assert out.count() + rejected.count() == recs.count()


def test_replay_fails_fast_and_quarantines(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "monthly_csv_lines").filter(F.col("file_name").startswith("yellow_"))
    where = TopicLocation(path=os.path.join(scratch, "rides"))
    now = dt.datetime(2022, 3, 1)
    with pytest.raises(publish.BadLinesError):
        publish.replay_csv(lines, where, now, "fail")
    assert not os.path.exists(where.path)
    publish.replay_csv(lines, where, now, "quarantine", os.path.join(scratch, "q"))
    back = publish.decoded(spark.read.parquet(where.path), publish.RIDE_MESSAGE_DDL, "key", "record_time")
    good = publish.strict_ride_lines(lines).filter("reason is null").count()
    bad = spark.read.parquet(os.path.join(scratch, "q")).count()
    assert back.count() == good and good + bad == lines.filter("line_no > 1").count()
    row = back.first()
    assert row["tpep_dropoff_datetime"] == now and row["record_time"] == now
    assert row["tpep_pickup_datetime"] == now - dt.timedelta(minutes=20)
    assert row["key"] == str(row["DOLocationID"])


def test_replay_of_a_clean_file(spark, scratch):
    # Made-up ride lines: a header and two clean rows.
    header = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
              "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
              "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
    rows = ["1,2020-01-01 00:00:00,2020-01-01 00:10:00,1,1.5,1,N,238,75,1,8,.5,.5,1,0,.3,9.3,2.5",
            "2,2020-01-01 00:00:00,2020-01-01 00:10:00,2,3.0,1,Y,10,20,2,8,.5,.5,1,0,.3,10.3,0\r"]
    lines = spark.createDataFrame([("yellow_tripdata_2020-01_00000.csv", i + 1, t)
                                   for i, t in enumerate([header] + rows)],
                                  "file_name string, line_no long, line string")
    where = TopicLocation(path=os.path.join(scratch, "rides"))
    publish.replay_csv(lines, where, dt.datetime(2022, 3, 1), "fail")
    back = publish.decoded(spark.read.parquet(where.path), publish.RIDE_MESSAGE_DDL, "key")
    got = sorted((r["key"], r["VendorID"], r["payment_type"], r["total_amount"]) for r in back.collect())
    assert got == [("20", "2", "2", 10.3), ("75", "1", "1", 9.3)]


def test_schema_evolution_rules(spark):
    # Made-up vendor records, one per rule.
    rows = [
        (0, 1, '{"vendor_id":"1","passenger_count":2,"trip_distance":1.5}'),          # alias
        (1, 2, '{"vendorId":"2","passenger_count":1,"trip_distance":3}'),             # optional absent
        (2, 2, '{"vendorId":"2","passenger_count":1,"trip_distance":3,"pu_location_id":null}'),
        (3, 2, '{"vendorId":"2","passenger_count":1,"trip_distance":3,"pu_location_id":95}'),
        (4, 2, '{"vendorId":"2","passenger_count":1,"trip_distance":3,"pu_location_id":"95"}'),
        (5, 1, '{"vendor_id":"1","trip_distance":1.5}'),                              # missing required
        (6, 1, '{"vendor_id":null,"passenger_count":2,"trip_distance":1.5}'),         # null required
        (7, 1, '{"vendor_id":"1","passenger_count":2.5,"trip_distance":1.5}'),        # not an int
        (8, 2, '{"vendorId":"2","passenger_count":1,'),                               # cut off
        (9, 3, '{"vendorId":2,"passenger_count":1,"trip_distance":3}'),               # incompatible
    ]
    df = spark.createDataFrame([(o, 0, dt.datetime(2022, 1, 1), "1", v, val) for o, v, val in rows],
                               "msg_offset long, msg_partition int, record_time timestamp, key string, "
                               "schema_version int, value string")
    accepted, rejected = records.evolve(df, records.VENDOR_VERSIONS, records.VENDOR_TARGET,
                                        records.VENDOR_ALIASES)
    got = {r["msg_offset"]: (r["vendorId"], r["passenger_count"], r["trip_distance"], r["pu_location_id"])
           for r in accepted.collect()}
    assert got == {0: ("1", 2, 1.5, None), 1: ("2", 1, 3.0, None), 2: ("2", 1, 3.0, None),
                   3: ("2", 1, 3.0, 95)}
    reasons = {r["msg_offset"]: r["reason"] for r in rejected.collect()}
    assert reasons == {4: "bad type for pu_location_id", 5: "missing passenger_count",
                       6: "missing vendor_id", 7: "bad type for passenger_count",
                       8: "not a complete JSON object",
                       9: "incompatible version 3: vendorId is int and cannot become string"}
