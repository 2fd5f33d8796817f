"""Fetching monthly files by URL gives the same line table as the source."""

from __future__ import annotations

import gzip
import io
import os

from cabflow.plans import lake
from cabflow.sources import remote_files
from cabflow.sources.remote_files import monthly_urls, read_remote_lines
from cabflow.sources.tables import read_table
from tests.rows import spark_rows


def test_fetched_lines_equal_the_files(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "monthly_csv_lines")
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    # Write each file gzip-compressed under a monthly name, as published.
    for name in names:
        rows = lines.filter(lines.file_name == name).orderBy("line_no").collect()
        service, rest = name.split("_tripdata_")
        target = os.path.join(scratch, f"{service}_tripdata_{rest[:7]}.csv.gz")
        with gzip.open(target, "wt", encoding="utf-8", newline="") as out:
            out.write("\n".join(r["line"] for r in rows) + "\n")
    urls = monthly_urls("file://" + scratch, ["yellow", "fhv"], [2019, 2021], [1, 7, 12])
    fetched = read_remote_lines(spark, urls)
    expected = lines.selectExpr("regexp_replace(file_name, '_[0-9]+\\\\.csv$', '.csv') AS file_name",
                                "line_no", "line")
    assert spark_rows(fetched) == spark_rows(expected)
    report = {r["dataset"]: r["status"] for r in lake.land_months(
        fetched, os.path.join(scratch, "bucket"), ["yellow"], [2019], [7, 8]).collect()}
    assert report == {"yellow_tripdata_2019-07": "loaded", "yellow_tripdata_2019-08": "missing"}


def test_a_broken_read_goes_on_behind_the_last_line(monkeypatch):
    # Made up: a compressed file whose first transfer breaks off half-way.
    lines = [f"{i},{i * 7919 % 10007}" for i in range(50_000)]
    data = gzip.compress("\n".join(lines).encode())
    transfers = [data[:len(data) // 2], data]
    monkeypatch.setattr(remote_files.urllib.request, "urlopen", lambda url, timeout: io.BytesIO(transfers.pop(0)))
    monkeypatch.setattr(remote_files.time, "sleep", lambda seconds: None)
    reader = remote_files._LineReader(["http://a.example/x.csv.gz"], skip_missing=True)
    found = list(reader.read(reader.partitions()[0]))
    assert found == [("x.csv", i, line) for i, line in enumerate(lines, start=1)] and not transfers
