"""Removing rows that were loaded more than once."""

from __future__ import annotations

import math

import pytest

from cabflow.plans import copies
from cabflow.sources.tables import read_table
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(copies.repeated_trip_removal(spark, base)),
                     duckdb_rows(copies.REPEATED_TRIP_REMOVAL_SQL, base))


def test_second_cleaning_removes_nothing(spark, odd_dir, scratch):
    trips = {s: read_table(spark, odd_dir, f"{s}_trips") for s in ("green", "fhv")}
    first = copies.remove_copies(trips, f"{scratch}/once").groupBy().sum("rows_kept", "copies_removed").first()
    cleaned = {s: spark.read.parquet(f"{scratch}/once/service={s}") for s in trips}
    assert all(cleaned[s].schema == trips[s].schema for s in trips)
    again = copies.remove_copies(cleaned, f"{scratch}/twice").groupBy().sum("rows_kept", "copies_removed").first()
    assert first[1] > 0 and tuple(again) == (first[0], 0)
    for s in trips:
        assert {tuple(r) for r in cleaned[s].collect()} == {tuple(r) for r in trips[s].collect()}


def test_what_counts_as_a_copy(spark):
    rows = [(1, "a", 0.5), (1, "a", 0.5), (1, "a ", 0.5), (1, "A", 0.5), (None, None, None), (None, None, None),
            (2, "x", -0.0), (3, "nan", math.nan), (3, "nan", math.nan)]
    kept = copies.without_copies(spark.createDataFrame(rows, "n int, t string, d double")).collect()
    assert len(kept) == 6
    assert [math.copysign(1, r["d"]) for r in kept if r["n"] == 2] == [-1.0]
