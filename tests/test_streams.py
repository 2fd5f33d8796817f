"""Stream jobs over the captured topics: exact results where the result is
fixed, bounds where late data may or may not be counted."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from cabflow.sources.tables import read_table
from cabflow.streaming import lateness, rides
from cabflow.sources.topics import TopicLocation
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (rides.rides_keyed_by_pickup_zone, rides.RIDES_KEYED_BY_PICKUP_ZONE_SQL),
    (rides.ride_topic_decode, rides.RIDE_TOPIC_DECODE_SQL),
    (rides.ride_running_count, rides.RIDE_RUNNING_COUNT_SQL),
    (rides.ride_running_count_updates, rides.RIDE_RUNNING_COUNT_UPDATES_SQL),
    (lateness.late_message_filter, lateness.LATE_MESSAGE_FILTER_SQL),
], ids=["rekey", "decode", "count", "updates", "late"])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_stream_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))


def test_late_filter_small_segments(spark, odd_dir):
    messages = read_table(spark, odd_dir, "ride_messages")
    a = spark_rows(lateness.mark_late(messages, 5.0, segment=7))
    assert_same_rows(a, duckdb_rows(lateness.LATE_MESSAGE_FILTER_SQL, odd_dir))


def test_decode_latest_sees_nothing_existing(spark, medium_dir, scratch):
    assert rides.ride_topic_decode(spark, medium_dir, start="latest", root=scratch).count() == 0


def test_decode_quarantines_and_resumes(spark, scratch):
    topic = os.path.join(scratch, "topic")
    root = os.path.join(scratch, "job")
    # Made-up messages: one good ride, one cut off, one with a null value.
    first = spark.createDataFrame(
        [(0, 0, dt.datetime(2022, 1, 1), "75", '{"VendorID":"1","passenger_count":1}'),
         (1, 0, dt.datetime(2022, 1, 1), "75", '{"VendorID":"1","passe'),
         (2, 0, dt.datetime(2022, 1, 1), "75", None)],
        "msg_offset long, msg_partition int, record_time timestamp, key string, value string")
    first.write.mode("append").parquet(topic)
    where = TopicLocation(path=topic)
    out = rides.decode_ride_topic(spark, where, root)
    assert [r["msg_offset"] for r in out.collect()] == [0]
    quarantined = spark.read.parquet(root + "/quarantine").collect()
    assert sorted(r["msg_offset"] for r in quarantined) == [1, 2]
    second = spark.createDataFrame(
        [(3, 0, dt.datetime(2022, 1, 1), "75", '{"VendorID":2,"passenger_count":"x"}')], first.schema)
    second.write.mode("append").parquet(topic)
    out = rides.decode_ride_topic(spark, where, root)
    got = {r["msg_offset"]: r for r in out.collect()}
    assert sorted(got) == [0, 3]
    assert got[3]["VendorID"] is None and got[3]["passenger_count"] is None


def test_running_count_reference_cases(spark, scratch):
    def run(keys, name):
        # Made-up ride messages with the given keys, one second apart.
        topic = os.path.join(scratch, name)
        spark.createDataFrame(
            [(i, 0, dt.datetime(2022, 1, 1, 0, 0, i), k, '{"VendorID":"1"}') for i, k in enumerate(keys)],
            "msg_offset long, msg_partition int, record_time timestamp, key string, value string"
        ).write.parquet(topic)
        updates = rides.running_count_updates(spark, TopicLocation(path=topic), topic + "-job")
        return sorted((r["key"], r["running_count"]) for r in updates.collect())
    assert run(["75"], "one") == [("75", 1)]
    assert run(["100", "200"], "two") == [("100", 1), ("200", 1)]
    assert run(["100", "100"], "same") == [("100", 1), ("100", 2)]


def test_running_count_restart_gives_same_final_counts(spark, scratch):
    topic = os.path.join(scratch, "topic")
    schema = "msg_offset long, msg_partition int, record_time timestamp, key string, value string"
    # Made-up messages: nine rides over three keys, published in two parts.
    rows = [(i, 0, dt.datetime(2022, 1, 1, 0, 0, i), str(i % 3), "{}") for i in range(9)]
    spark.createDataFrame(rows[:5], schema).write.mode("append").parquet(topic)
    where = TopicLocation(path=topic)
    rides.running_counts(spark, where, scratch + "/job")
    spark.createDataFrame(rows[5:], schema).write.mode("append").parquet(topic)
    final = {r["key"]: r["count"] for r in rides.running_counts(spark, where, scratch + "/job").collect()}
    assert final == {"0": 3, "1": 3, "2": 3}
    updates = rides.running_count_updates(spark, where, scratch + "/upd")
    assert sorted(r["running_count"] for r in updates.collect() if r["key"] == "0") == [1, 2, 3]


def on_time_sql(table: str, grace: str) -> str:
    return f"""
    SELECT *, coalesce(record_time >= max(record_time) OVER (ORDER BY msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {grace}, true) AS on_time
    FROM read_parquet('{{base}}/{table}.parquet')"""


def test_window_count_bounds(spark, medium_dir):
    got = {(r["key"], r["window_start"]): r["count"] for r in rides.ride_window_count(spark, medium_dir).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      WITH m AS ({on_time_sql('ride_messages', "5 SECOND").format(base=medium_dir)})
      SELECT key, to_timestamp(floor(epoch(record_time) / 10) * 10)::TIMESTAMP AS ws,
             count(*) AS n_all, count_if(on_time) AS n_on_time
      FROM m WHERE key IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
      GROUP BY 1, 2""").fetchall()
    bounds = {(k, ws): (lo, hi) for k, ws, hi, lo in rows}
    for (k, ws), (lo, hi) in bounds.items():
        if lo > 0:
            assert (k, ws) in got
        if (k, ws) in got:
            assert lo <= got[(k, ws)] <= hi
    assert set(got) <= set(bounds)


def pair_bounds(base: str, with_payload_gap: bool):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    gap = ("AND abs(trunc((epoch_us(p.pt) - epoch_us(r.dt)) / 60000000.0)) <= 10"
           if with_payload_gap else "")
    return {(a, b): ok for a, b, ok in con.execute(f"""
      WITH r0 AS (SELECT * FROM ({on_time_sql('ride_messages', "5 MINUTE").format(base=base)})
                  WHERE key IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)),
           r AS (SELECT *, CASE WHEN json_valid(value) THEN try_strptime(json_extract_string(value, '$.tpep_dropoff_datetime'), '%Y-%m-%dT%H:%M:%S') END AS dt FROM r0),
           p0 AS (SELECT * FROM ({on_time_sql('pickup_messages', "5 MINUTE").format(base=base)})
                  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)),
           p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value, '$.PULocationID') IN ('BIGINT', 'UBIGINT')
                                THEN json_extract_string(value, '$.PULocationID') END AS zone,
                       CASE WHEN json_valid(value) THEN try_strptime(json_extract_string(value, '$.tpep_pickup_datetime'), '%Y-%m-%dT%H:%M:%S') END AS pt
                 FROM p0)
      SELECT r.msg_offset, p.msg_offset, r.on_time AND p.on_time
      FROM r JOIN p ON r.key = p.zone
       AND abs(epoch_us(r.record_time) - epoch_us(p.record_time)) <= 1200000000 {gap}""").fetchall()}


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_pairs_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    got = [(r["ride_offset"], r["pickup_offset"]) for r in rides.ride_pickup_pairs(spark, base).collect()]
    assert len(got) == len(set(got))
    bounds = pair_bounds(base, False)
    assert set(got) <= set(bounds)
    assert {k for k, ok in bounds.items() if ok} <= set(got)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_handoffs_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    out = rides.vendor_handoff(spark, base).collect()
    got = [(r["ride_offset"], r["pickup_offset"]) for r in out]
    assert len(got) == len(set(got))
    bounds = pair_bounds(base, True)
    assert set(got) <= set(bounds)
    assert {k for k, ok in bounds.items() if ok} <= set(got)


def test_handoff_reference_case(spark, scratch):
    # Made-up ride ending in zone 75 now, and a pickup there at the same time.
    now = dt.datetime(2024, 5, 1, 12, 0, 0)
    schema = "msg_offset long, msg_partition int, record_time timestamp, key string, value string"
    ride = ('{"VendorID":"1","tpep_pickup_datetime":"2024-05-01T11:30:00",'
            '"tpep_dropoff_datetime":"2024-05-01T12:00:00","PULocationID":238,"DOLocationID":75}')
    spark.createDataFrame([(0, 0, now, "75", ride)], schema).write.parquet(scratch + "/rides")
    spark.createDataFrame([(0, 0, now, "75", '{"PULocationID":75,"tpep_pickup_datetime":"2024-05-01T12:00:00"}')],
                          schema).write.parquet(scratch + "/pickups")
    out = rides.vendor_handoffs(spark, TopicLocation(path=scratch + "/rides"),
                                TopicLocation(path=scratch + "/pickups"), scratch + "/job").collect()
    assert len(out) == 1 and out[0]["key"] == "75" and out[0]["VendorID"] == "1"
    assert out[0]["pickupTime"] == now


def test_segmented_running_count_equals_stream_updates(spark, odd_dir):
    from cabflow.operators.sequences import running_count
    messages = read_table(spark, odd_dir, "ride_messages")
    counted = rides.counted_rides(messages).select("msg_offset", "key")
    batch = running_count(counted, "key", "msg_offset", "running_count", segment=50)
    assert_same_rows(spark_rows(batch.select("msg_offset", "key", "running_count")),
                     duckdb_rows(rides.RIDE_RUNNING_COUNT_UPDATES_SQL, odd_dir))


def test_handoff_restart_neither_loses_nor_repeats(spark, medium_dir, scratch):
    ride_path, pickup_path = os.path.join(scratch, "rides"), os.path.join(scratch, "pickups")
    all_rides = read_table(spark, medium_dir, "ride_messages")
    all_pickups = read_table(spark, medium_dir, "pickup_messages")
    r_mid = all_rides.agg({"msg_offset": "max"}).first()[0] // 2
    p_mid = all_pickups.agg({"msg_offset": "max"}).first()[0] // 2
    all_rides.filter(f"msg_offset <= {r_mid}").write.mode("append").parquet(ride_path)
    all_pickups.filter(f"msg_offset <= {p_mid}").write.mode("append").parquet(pickup_path)
    rides_at, pickups_at = TopicLocation(path=ride_path), TopicLocation(path=pickup_path)
    root = os.path.join(scratch, "job")
    first = {(r["ride_offset"], r["pickup_offset"]) for r in
             rides.vendor_handoffs(spark, rides_at, pickups_at, root).collect()}
    all_rides.filter(f"msg_offset > {r_mid}").write.mode("append").parquet(ride_path)
    all_pickups.filter(f"msg_offset > {p_mid}").write.mode("append").parquet(pickup_path)
    out = rides.vendor_handoffs(spark, rides_at, pickups_at, root).collect()
    got = [(r["ride_offset"], r["pickup_offset"]) for r in out]
    assert len(got) == len(set(got)) and first <= set(got)
    bounds = pair_bounds(medium_dir, True)
    assert set(got) <= set(bounds)
    # Pairs within the first half, both on time, were all found by the first run.
    early = {k for k, ok in bounds.items() if ok and k[0] <= r_mid and k[1] <= p_mid}
    assert early <= first


@pytest.mark.parametrize("which", ["odd_dir"])
def test_window_count_bounds_odd(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r["key"], r["window_start"]): r["count"] for r in rides.ride_window_count(spark, base).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      WITH m AS ({on_time_sql('ride_messages', "5 SECOND").format(base=base)})
      SELECT key, to_timestamp(floor(epoch(record_time) / 10) * 10)::TIMESTAMP AS ws,
             count(*) AS n_all, count_if(on_time) AS n_on_time
      FROM m WHERE key IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
      GROUP BY 1, 2""").fetchall()
    bounds = {(k, ws): (lo, hi) for k, ws, hi, lo in rows}
    assert set(got) <= set(bounds)
    for key, (lo, hi) in bounds.items():
        assert (key in got) or lo == 0
        if key in got:
            assert lo <= got[key] <= hi


def test_window_count_restart_stays_within_bounds(spark, medium_dir, scratch):
    topic = os.path.join(scratch, "rides")
    messages = read_table(spark, medium_dir, "ride_messages")
    mid = messages.agg({"msg_offset": "max"}).first()[0] // 2
    messages.filter(f"msg_offset <= {mid}").write.mode("append").parquet(topic)
    where, root = TopicLocation(path=topic), os.path.join(scratch, "job")
    rides.window_counts(spark, where, root)
    messages.filter(f"msg_offset > {mid}").write.mode("append").parquet(topic)
    got = {(r["key"], r["window_start"]): r["count"] for r in rides.window_counts(spark, where, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
      WITH m AS ({on_time_sql('ride_messages', "5 SECOND").format(base=medium_dir)})
      SELECT key, to_timestamp(floor(epoch(record_time) / 10) * 10)::TIMESTAMP AS ws,
             count(*) AS n_all, count_if(on_time) AS n_on_time
      FROM m WHERE key IS NOT NULL AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
      GROUP BY 1, 2""").fetchall()
    bounds = {(k, ws): (lo, hi) for k, ws, hi, lo in rows}
    assert set(got) <= set(bounds)
    for key, (lo, hi) in bounds.items():
        assert (key in got) or lo == 0
        if key in got:
            assert lo <= got[key] <= hi


def test_running_count_updates_across_many_batches(spark, odd_dir, scratch):
    topic = os.path.join(scratch, "topic")
    messages = read_table(spark, odd_dir, "ride_messages")
    top = messages.agg({"msg_offset": "max"}).first()[0]
    for lo in range(0, top + 1, 700):
        messages.filter(f"msg_offset >= {lo} AND msg_offset < {lo + 700}").coalesce(1) \
            .write.mode("append").parquet(topic)
    out = rides.running_count_updates(spark, TopicLocation(path=topic), os.path.join(scratch, "job"),
                                      segment=97, max_files_per_trigger=1)
    batches = spark.read.parquet(os.path.join(scratch, "job", "updates")).select("batch_id").distinct().count()
    assert batches > 1
    assert_same_rows(spark_rows(out), duckdb_rows(rides.RIDE_RUNNING_COUNT_UPDATES_SQL, odd_dir))


def test_latest_start_gets_later_messages_also_after_a_restart(spark, scratch):
    # Made-up ride messages.
    import datetime

    from cabflow.sources.topics import TopicLocation, publish
    where = TopicLocation(path=f"{scratch}/topic")

    def send(n):
        publish(spark.createDataFrame([(0, datetime.datetime(2022, 1, 1), "1", '{"VendorID": "%d"}' % n)],
                                      "msg_partition int, record_time timestamp, key string, value string"), where)

    found = []
    for n in range(3):
        send(n)
        found.append(rides.decode_ride_topic(spark, where, f"{scratch}/job", "latest").count())
    assert found == [0, 1, 2]


def test_results_reach_a_topic(spark, small_dir, scratch):
    from cabflow.sources.topics import TopicLocation, read_messages
    to = TopicLocation(path=f"{scratch}/info")
    matches = rides.vendor_handoffs(spark, rides.ride_topic(small_dir), rides.pickup_topic(small_dir), f"{scratch}/job", to)
    sent = read_messages(spark, to, streaming=False)
    assert sent.count() == matches.count() and sent.select("msg_offset").distinct().count() == sent.count()
    counts = rides.window_counts(spark, rides.ride_topic(small_dir), f"{scratch}/windows", to=TopicLocation(path=f"{scratch}/counts"))
    assert read_messages(spark, TopicLocation(path=f"{scratch}/counts"), streaming=False).count() == counts.count()


def test_byte_topic_offsets_go_on(spark, scratch):
    from cabflow.sources.topics import TopicLocation, publish_bytes, read_bytes
    where = TopicLocation(path=f"{scratch}/bytes")
    message = spark.sql("SELECT 0 AS msg_partition, current_timestamp() AS record_time, X'01' AS key, X'02' AS value")
    for _ in range(2):
        publish_bytes(message, where)
    assert sorted(r["msg_offset"] for r in read_bytes(spark, where).collect()) == [0, 1]


def test_pairs_across_micro_batches_and_a_restart(spark, scratch):
    # Made-up messages in time order: a ride every 4 and a pickup every 7 minutes, in two zones.
    import datetime

    from cabflow.schemas import MESSAGE_DDL
    start, topics = datetime.datetime(2022, 1, 1), {"rides": (4, '{"VendorID": "1"}'), "pickups": (7, '{"PULocationID": %d}')}
    sent = {name: [(i * step, i % 2) for i in range(240 // step)] for name, (step, _) in topics.items()}

    def send(first, last):
        """Append the messages of these minutes to both topics, an hour per file."""
        for hour in range(first, last):
            for name, (_, value) in topics.items():
                rows = [(i, 0, start + datetime.timedelta(minutes=m), str(zone), value % zone if "%" in value else value)
                        for i, (m, zone) in enumerate(sent[name]) if m // 60 == hour]
                spark.createDataFrame(rows, MESSAGE_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    for hours in ((0, 2), (2, 4)):
        send(*hours)
        found = rides.pair_rides_and_pickups(spark, TopicLocation(path=f"{scratch}/rides"), TopicLocation(path=f"{scratch}/pickups"),
                                             f"{scratch}/job", max_files_per_trigger=1)
    assert sorted((r["ride_offset"], r["pickup_offset"]) for r in found.collect()) == [
        (i, j) for i, (a, x) in enumerate(sent["rides"]) for j, (b, y) in enumerate(sent["pickups"]) if x == y and abs(a - b) <= 20]


def test_stored_sums_cover_every_earlier_batch_once():
    for batch in range(200):
        covered = [i for n in (x + 1 for x in rides.tables_before(batch)) for i in range(n - (n & -n), n)]
        assert sorted(covered) == list(range(batch))
