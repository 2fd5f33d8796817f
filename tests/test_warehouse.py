"""Warehouse tables that are brought up to date month by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.operators.trips import drop_null_passengers
from cabflow.plans import warehouse
from cabflow.schemas import TIME_COLUMNS
from cabflow.sources.tables import read_table
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_on_every_run(spark, request, which):
    base = request.getfixturevalue(which)
    expected = duckdb_rows(warehouse.WAREHOUSE_CATCH_UP_SQL, base)
    for _ in range(2):
        assert_same_rows(spark_rows(warehouse.warehouse_catch_up(spark, base)), expected)


def lake(spark, base, until=None):
    trips = {s: read_table(spark, base, f"{s}_trips") for s in ("green", "yellow")}
    return trips if until is None else {s: t.where(F.col(TIME_COLUMNS[s][0]) < until) for s, t in trips.items()}


def appended(report):
    return report.agg(F.sum("rows_appended")).first()[0] or 0


def test_several_runs_load_what_one_does(spark, odd_dir, scratch):
    once, whole = warehouse.catch_up(lake(spark, odd_dir), f"{scratch}/once")
    parts = [warehouse.catch_up(lake(spark, odd_dir, until), f"{scratch}/parts") for until in ("2020-03-01", "2021-01-01", None, None)]
    assert spark_rows(parts[-1][0]) == spark_rows(once)
    counts = [appended(report) for _, report in parts]
    assert min(counts[:3]) > 0 and counts[3] == 0 and sum(counts) == appended(whole)
    for service, trips in lake(spark, odd_dir).items():
        stored = warehouse.WarehouseTable(spark, f"{scratch}/parts", service).trips()
        assert stored.columns == trips.columns
        assert spark_rows(stored) == spark_rows(drop_null_passengers(trips))


def test_run_stopped_before_its_report_is_made_up_for(spark, small_dir, scratch, monkeypatch):
    trips = lake(spark, small_dir)["green"]
    table = warehouse.WarehouseTable(spark, scratch, "green")

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(warehouse.F, "count", stop)
    with pytest.raises(Stopped):
        table.catch_up(trips)
    monkeypatch.undo()
    loaded = table.trips().count()
    assert loaded == drop_null_passengers(trips).count()
    assert appended(table.catch_up(trips)) == loaded and table.trips().count() == loaded
    assert appended(table.catch_up(trips)) == 0
