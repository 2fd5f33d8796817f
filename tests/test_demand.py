"""Demand and tip-rate reports agree with their reference statements."""

from __future__ import annotations

import pytest

from cabflow.plans import demand
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (demand.zone_hour_demand, demand.ZONE_HOUR_DEMAND_SQL),
    (demand.tip_rate_by_payment, demand.TIP_RATE_BY_PAYMENT_SQL),
    (demand.airport_trips, demand.AIRPORT_TRIPS_SQL),
], ids=["demand", "tips", "airports"])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(sql, base))


def test_demand_covers_every_trip(spark, medium_dir):
    total = demand.zone_hour_demand(spark, medium_dir).groupBy().sum("num_trips").first()[0]
    tables = ["green_trips", "yellow_trips", "fhv_trips"]
    assert total == sum(spark.read.parquet(f"{medium_dir}/{t}.parquet").count() for t in tables)
