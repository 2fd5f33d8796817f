"""CSV line scans agree with plain-Python readers of the same lines."""

from __future__ import annotations

import pytest
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def files(lines_dir):
    return brute.read_lines(lines_dir)


def yellow_files(files):
    return sorted(f for f in files if f.startswith("yellow_"))


def test_common_columns(spark, medium_dir):
    from cabflow.plans import cleaning
    rows = cleaning.common_columns(spark, medium_dir).orderBy("position").collect()
    assert [r["column_name"] for r in rows] == [
        "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID",
        "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra",
        "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "payment_type", "congestion_surcharge"]
    assert [r["position"] for r in rows] == list(range(1, 19))
