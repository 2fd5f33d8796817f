"""Exact percentiles of trip durations."""

from __future__ import annotations

import math
import random

import pytest

from cabflow.plans import durations
from tests.rows import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(durations.zone_pair_durations(spark, base)),
                     duckdb_rows(durations.ZONE_PAIR_DURATIONS_SQL, base))


def percentile(values, percent):
    values, place = sorted(values), (len(values) - 1) * percent / 100
    low = math.floor(place)
    return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])


@pytest.mark.parametrize("cell", [1, 10, 1000])
def test_percentiles_match_sorting(spark, cell):
    draw = random.Random(cell)
    # Group 0 holds most rows, many of them equal; the other groups hold one to nine.
    rows = [(0, draw.choice((7, draw.randrange(-50, 5000)))) for _ in range(2000)]
    rows += [(g, draw.randrange(100)) for g in range(1, 10) for _ in range(g)]
    wanted = {"least": 0, "median": 50, "p90": 90, "p99": 99, "most": 100}
    found = durations.exact_percentiles(spark.createDataFrame(rows, "g int, v long"), ["g"], "v", wanted, cell)
    found = {r["g"]: r.asDict() for r in found.collect()}
    for g in range(10):
        values = [v for k, v in rows if k == g]
        assert found[g]["num_rows"] == len(values)
        for name, percent in wanted.items():
            assert math.isclose(found[g][name], percentile(values, percent), abs_tol=1e-9)
