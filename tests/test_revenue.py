"""Revenue reports agree with their reference statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.plans import revenue
from tests.rows import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (revenue.monthly_revenue_report, revenue.MONTHLY_REVENUE_SQL),
    (revenue.trips_by_service, revenue.TRIPS_BY_SERVICE_SQL),
    (revenue.hourly_zone_revenue, revenue.HOURLY_ZONE_REVENUE_SQL),
    (revenue.keyed_revenue_reduce, revenue.KEYED_REVENUE_REDUCE_SQL),
    (revenue.revenue_side_by_side, revenue.REVENUE_SIDE_BY_SIDE_SQL),
    (revenue.revenue_with_zones, revenue.REVENUE_WITH_ZONES_SQL),
    (revenue.borough_monthly_revenue, revenue.BOROUGH_MONTHLY_REVENUE_SQL),
    (revenue.zone_pair_flows, revenue.ZONE_PAIR_FLOWS_SQL),
    (revenue.monthly_trips_all_services, revenue.MONTHLY_TRIPS_ALL_SERVICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_report_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))


def test_monthly_revenue_columns(spark, small_dir):
    df = revenue.monthly_revenue_report(spark, small_dir)
    assert df.columns[:3] == ["revenue_zone", "revenue_month", "service_type"]
    assert dict(df.dtypes)["revenue_month"] == "timestamp"
    assert len(df.columns) == 13


def test_keyed_reduce_equals_hourly_revenue(spark, medium_dir):
    a = revenue.keyed_revenue_reduce(spark, medium_dir)
    b = revenue.hourly_zone_revenue(spark, medium_dir, "green").withColumnsRenamed(
        {"amount": "revenue", "number_records": "count"})
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_side_by_side_keeps_missing_side_null(spark):
    # Made-up trips: one hour and zone with green trips only.
    green = spark.createDataFrame(
        [("2021-01-01 10:05:00", 7, 12.5)],
        "lpep_pickup_datetime string, PULocationID int, total_amount double"
    ).withColumn("lpep_pickup_datetime", F.to_timestamp("lpep_pickup_datetime"))
    yellow = spark.createDataFrame(
        [("2021-01-01 11:05:00", 8, 3.0)],
        "tpep_pickup_datetime string, PULocationID int, total_amount double"
    ).withColumn("tpep_pickup_datetime", F.to_timestamp("tpep_pickup_datetime"))
    rows = {r["zone"]: r for r in revenue.side_by_side(green, yellow).collect()}
    assert rows[7]["yellow_amount"] is None and rows[7]["yellow_number_records"] is None
    assert rows[8]["green_amount"] is None and rows[7]["green_number_records"] == 1


def test_revenue_scan_prunes_columns_and_pushes_filter(spark, small_dir):
    green = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    plan = revenue.hourly_revenue(green, "lpep_pickup_datetime")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp,PULocationID:int,total_amount:double>" in plan


def test_revenue_job_writes_one_file_and_counts(spark, odd_dir, scratch):
    import os
    green, yellow = f"{odd_dir}/green_trips.parquet", f"{odd_dir}/yellow_trips.parquet"
    out = os.path.join(scratch, "report")
    counts = revenue.write_monthly_revenue(spark, green, yellow, out)
    assert counts == {"green": spark.read.parquet(green).count(), "yellow": spark.read.parquet(yellow).count()}
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    expected = revenue.monthly_revenue_report(spark, odd_dir)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)
    loc = os.path.join(scratch, "warehouse")
    revenue.write_monthly_revenue(spark, green, yellow, warehouse_table="revenue_test", warehouse_location=loc)
    revenue.write_monthly_revenue(spark, green, yellow, warehouse_table="revenue_test", warehouse_location=loc)
    assert spark.table("revenue_test").count() == 2 * expected.count()


@pytest.mark.parametrize("job", [revenue.hourly_zone_revenue, revenue.revenue_side_by_side, revenue.revenue_with_zones])
def test_hourly_reports_are_written_as_parquet(spark, odd_dir, scratch, job):
    report = job(spark, odd_dir, path=f"{scratch}/report")
    stored = spark.read.parquet(f"{scratch}/report")
    assert stored.schema == report.schema and spark_rows(stored) == spark_rows(report) and stored.count() > 0
