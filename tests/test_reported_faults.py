"""Quoted lines, absent files, exact file counts and repeated loads."""

from __future__ import annotations

import urllib.error

from pyspark.sql import functions as F

from cabflow.functions.cells import split_fields
from cabflow.plans import sinks
from cabflow.sources.remote_files import _is_missing


def test_many_quoted_fields(spark):
    line = ",".join(['"1,5"'] * 100_000)
    found = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("f")).select(F.size("f"), F.col("f")[7]).first()
    assert tuple(found) == (100_000, "1,5")


def test_only_absent_files_are_missing():
    gone = urllib.error.HTTPError("http://x", 404, "", None, None)
    assert _is_missing(gone) and _is_missing(urllib.error.URLError(FileNotFoundError()))
    assert not _is_missing(urllib.error.HTTPError("http://x", 500, "", None, None)) and not _is_missing(TimeoutError())


def test_exact_files_and_row_counts_below_a_path_with_a_space(spark, scratch):
    path = f"{scratch}/my files"
    sinks.write_files(spark.range(60).repartition(24), path, 24)
    rows = sinks.file_row_counts(spark, path).collect()
    assert len(rows) == 24 and sum(r["rows"] for r in rows) == 60 and all("/" not in r["file"] for r in rows)


def test_copies_keep_white_space(spark, scratch):
    rows = spark.createDataFrame([("b02884 ",)], "base string")
    assert sinks.copy_dataset(rows, f"{scratch}/copy", "csv").first()[0] == "b02884 "


def test_second_load_appends_to_the_same_table(spark, small_dir):
    table = "warehouse_yellow_trips"
    sinks.etl_lake_to_warehouse(spark, small_dir).collect()
    once = spark.table(table).count()
    report = sinks.etl_lake_to_warehouse(spark, small_dir)
    assert spark.table(table).count() - once == sum(r["rows_written"] for r in report.collect())
