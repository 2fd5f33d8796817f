"""Lake backfill: loaded rows equal a plain-Python load; reruns are
idempotent; month scans read only their partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import lake
from cabflow.sources.lake import read_months, service_path
from cabflow.sources.tables import read_table
from tests import brute
from tests.rows import spark_rows


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    base = f"{data_root}/odd"
    root = os.path.join(__import__("tempfile").mkdtemp(prefix="run-", dir="/tmp"), "lake")
    lines = read_table(spark, base, "monthly_csv_lines")
    result = lake.backfill(lines, root)
    return base, root, result, brute.read_lines(base)


def test_rerun_changes_nothing(spark, loaded):
    base, root, _, _ = loaded
    before = spark_rows(spark.read.parquet(service_path(root, "fhv")))
    lake.backfill(read_table(spark, base, "monthly_csv_lines"), root, ["fhv"])
    assert spark_rows(spark.read.parquet(service_path(root, "fhv"))) == before


def test_missing_months_reported(spark, loaded):
    base, root, _, _ = loaded
    lines = read_table(spark, base, "monthly_csv_lines")
    result = lake.backfill(lines, root, ["fhv"], [2019], [1, 2])
    assert ("fhv", 2019, 2) in result.missing and ("fhv", 2019, 1) not in result.missing


def test_land_months(spark, loaded, scratch):
    base, _, _, files = loaded
    lines = read_table(spark, base, "monthly_csv_lines")
    with pytest.raises(ValueError):
        lake.land_months(lines, scratch, services=["yellow", "taxi"])
    assert not os.listdir(scratch)
    report = {r["dataset"]: r for r in lake.land_months(
        lines, scratch, services=["yellow", "fhv"], years=[2019], months=[7, 8]).collect()}
    assert report["yellow_tripdata_2019-08"]["status"] == "missing"
    assert report["yellow_tripdata_2019-08"]["rows_landed"] == 0
    header_len = {n: len(brute.header_of(l)) for n, l in files.items()}
    want = sum(1 for n, l in files.items() if n.startswith("yellow_tripdata_2019-07")
               for k, line in l if k > 1 and len(brute.fields(line)) == header_len[n])
    assert report["yellow_tripdata_2019-07"]["status"] == "loaded"
    assert report["yellow_tripdata_2019-07"]["rows_landed"] == want
    landed = spark.read.parquet(os.path.join(scratch, "yellow"))
    assert dict(landed.dtypes)["tpep_pickup_datetime"] == "timestamp"
    assert dict(landed.dtypes)["passenger_count"] == "string"


def _lines(spark, rows):
    # Made-up monthly files: green 2020-01 and for-hire 2019-03.
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


GREEN, FHV = "green_tripdata_2020-01_00001.csv", "fhv_tripdata_2019-03_00001.csv"


def test_reload_replaces_rows_and_counts(spark, scratch):
    header = [(GREEN, 1, "VendorID,PULocationID,trip_distance")]
    root = os.path.join(scratch, "lake")

    def load(*lines):
        rows = header + [(GREEN, i + 2, x) for i, x in enumerate(lines)]
        result = lake.backfill(_lines(spark, rows), root, ["green"], [2020], [1, 2])
        assert result.missing == [("green", 2020, 2)]
        assert [tuple(r) for r in spark.read.parquet(f"{root}/_missing").collect()] == result.missing
        stored = (read_months(spark, root, "green").count(), spark.read.parquet(f"{root}/_rejected/service=green").count())
        assert [tuple(r) for r in result.report.collect()] == [("green", 2020, 1, *stored)]
        return stored

    assert load("1,74,2.5", "2,75,.5", "cut") == (2, 1)
    assert load("1,74,2.5", "2,75,.5", "1,1,1") == (3, 0)
    assert load("cut", "") == (0, 2)


def test_reloads_of_emptied_months(spark, scratch):
    header = (FHV, 1, "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number")
    good, cut = (FHV, 2, "B00001,2019-03-01 00:00:00,2019-03-01 00:10:00,150.0,,,B00001"), (FHV, 2, "cut")
    for line, rows in ((good, 1), (cut, 0)):
        result = lake.backfill_fhv_year(_lines(spark, [header, line]), f"{scratch}/year", 2019, [3, 4])
        assert result.report.count() == rows and result.missing == [("fhv", 2019, 4)]
        assert spark.read.parquet(f"{scratch}/year/rows_per_month").where("month is null").first()["rows"] == rows
        landed = lake.land_months(_lines(spark, [header, line]), f"{scratch}/bucket", ["fhv"], [2019], [3]).collect()
        assert [(r["status"], r["rows_landed"]) for r in landed] == [("loaded", rows)]
