"""Sinks keep rows unchanged; database loads and in-database counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow.plans import sinks
from cabflow.sources.tables import read_table
from tests.rows import duckdb_rows, spark_rows


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_save_modes_double_rows(spark, odd_dir, scratch):
    fhv = read_table(spark, odd_dir, "fhv_trips")
    back = sinks.write_with_modes(fhv, os.path.join(scratch, "modes"))
    assert same_multiset(back, fhv.unionAll(fhv))


def test_repartitioned_files_and_row_counts(spark, odd_dir, scratch):
    green = read_table(spark, odd_dir, "green_trips")
    path = os.path.join(scratch, "green")
    back = sinks.write_files(green, path, 24)
    assert same_multiset(back, green)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) == 24
    counts = sinks.file_row_counts(spark, path).collect()
    assert len(counts) == 24 and sum(r["rows"] for r in counts) == green.count()
    assert all(r["rows"] > 0 for r in counts)


def test_row_counts_include_empty_files(spark, scratch):
    path = os.path.join(scratch, "tiny")
    # Two rows over four files: two files are written empty on purpose.
    spark.range(2).repartition(2).write.parquet(path)
    spark.range(0).write.mode("append").parquet(path)
    counts = sinks.file_row_counts(spark, path).collect()
    assert sum(r["rows"] for r in counts) == 2
    assert len(counts) == len([f for f in os.listdir(path) if f.endswith(".parquet")])


def test_csv_round_trip(spark, odd_dir, scratch):
    green = read_table(spark, odd_dir, "green_trips")
    path = os.path.join(scratch, "csv")
    back = sinks.write_csv(green, path)
    assert same_multiset(back, green)
    assert all(f.endswith(".csv.gz") for f in os.listdir(path) if f.startswith("part-"))


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv", "orc"])
def test_copy_is_unchanged(spark, odd_dir, scratch, fmt):
    yellow = read_table(spark, odd_dir, "yellow_trips")
    back = sinks.copy_dataset(yellow, "file://" + os.path.join(scratch, fmt), fmt)
    assert same_multiset(back, yellow)


def test_warehouse_audit(spark, medium_dir):
    got = spark_rows(sinks.etl_lake_to_warehouse(spark, medium_dir))
    assert got == duckdb_rows(sinks.ETL_LAKE_TO_WAREHOUSE_SQL, medium_dir)


def test_warehouse_appends(spark, odd_dir, scratch):
    yellow = read_table(spark, odd_dir, "yellow_trips")
    loc = os.path.join(scratch, "wh")
    a = sinks.months_to_warehouse(yellow, "yellow", 2021, [6, 7], "yellow_append_test", loc)
    written = sum(r["rows_written"] for r in a.collect())
    assert spark.table("yellow_append_test").count() == written
    sinks.months_to_warehouse(yellow, "yellow", 2021, [6, 7], "yellow_append_test", loc)
    assert spark.table("yellow_append_test").count() == 2 * written
    assert "index" not in spark.table("yellow_append_test").columns


def test_overwrite_after_modes_restores_rows(spark, odd_dir, scratch):
    fhv = read_table(spark, odd_dir, "fhv_trips")
    path = os.path.join(scratch, "modes")
    sinks.write_with_modes(fhv, path)
    fhv.write.mode("overwrite").parquet(path)
    assert same_multiset(spark.read.parquet(path), fhv)
