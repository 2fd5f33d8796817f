"""The command-line job runner."""

from __future__ import annotations

import os

import pytest

from cabflow.__main__ import find_job, main, parse_params
from cabflow.plans import questions


def test_find_and_params():
    assert find_job("questions.busiest_pickup_zone") is questions.busiest_pickup_zone
    assert parse_params(["k=3", "day=2019-01-15", "months=[6, 7]"]) == {
        "k": 3, "day": "2019-01-15", "months": [6, 7]}
    with pytest.raises(SystemExit):
        find_job("questions.no_such_job")


def test_runs_a_job(spark, medium_dir, scratch):
    out = os.path.join(scratch, "top")
    main(["questions.busiest_pickup_zone", "--base-dir", medium_dir, "--output", out,
          "--param", "k=2", "--single-file"])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2]
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
