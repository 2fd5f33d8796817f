"""Fetching monthly trip files by URL into the table of text lines.

A Spark Python data source with one partition per file: each task opens its
URL (``file://``, ``http://``, ``https://``), decompresses ``.gz`` files and
yields ``(file_name, line_no, line)`` rows while the file arrives, so a task
holds little of it.  A failed read is tried up to three times and goes on
behind the last line given.  The files are fetched by the executors in parallel; nothing
passes through the driver.  The output feeds every job that reads
``monthly_csv_lines``.
"""

from __future__ import annotations

import gzip
import io
import itertools
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

ATTEMPTS = 3
LINES_DDL = "file_name STRING, line_no BIGINT, line STRING"

# Monthly file names: service, year and two-digit month.
NAME_TEMPLATE = "{service}_tripdata_{year:d}-{month:02d}.csv.gz"


def monthly_urls(base_url: str, services, years, months, template: str = NAME_TEMPLATE) -> list[str]:
    """The URL of every requested monthly file (full cross product)."""
    return [f"{base_url.rstrip('/')}/{template.format(service=s, year=int(y), month=int(m))}"
            for s, y, m in itertools.product(services, years, months)]


class _FilePartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


def _lines(url: str) -> Iterator[str]:
    """The lines of a file, unpacked while they arrive."""
    with urllib.request.urlopen(url, timeout=60) as response:
        data = gzip.GzipFile(fileobj=response) if url.endswith(".gz") else response
        for line in io.TextIOWrapper(io.BufferedReader(data, 1 << 20), encoding="utf-8", newline="\n"):
            yield line.removesuffix("\n")
        if getattr(response, "length", None):  # bytes that were announced but never came
            raise ConnectionError(f"{url} ended {response.length} bytes early")


def _is_missing(failure: Exception) -> bool:
    """The server or file system says that there is no such file."""
    if isinstance(failure, urllib.error.HTTPError):
        return failure.code in (404, 410)
    return isinstance(getattr(failure, "reason", failure), FileNotFoundError)


class _LineReader(DataSourceReader):
    def __init__(self, urls: list[str], skip_missing: bool):
        self.urls = urls
        self.skip_missing = skip_missing

    def partitions(self):
        return [_FilePartition(u) for u in self.urls]

    def read(self, partition):
        url, done = partition.url, 0
        name = url.rsplit("/", 1)[-1].removesuffix(".gz")
        for attempt in range(1, ATTEMPTS + 1):
            try:
                # After a failure the file is read again, without the lines that were already given.
                for number, line in itertools.islice(enumerate(_lines(url), start=1), done, None):
                    yield name, number, line
                    done = number
                return
            except Exception as failure:
                if _is_missing(failure) and self.skip_missing and not done:
                    return
                if attempt == ATTEMPTS or _is_missing(failure):
                    raise
                time.sleep(attempt)


class MonthlyFilesSource(DataSource):
    """``spark.read.format("monthly_files").option("urls", "u1,u2")``."""

    @classmethod
    def name(cls) -> str:
        return "monthly_files"

    def schema(self) -> str:
        return LINES_DDL

    def reader(self, schema):
        urls = [u for u in self.options.get("urls", "").split(",") if u]
        skip = self.options.get("skipMissing", "true").lower() == "true"
        return _LineReader(urls, skip)


def read_remote_lines(spark: SparkSession, urls: list[str], skip_missing: bool = True) -> DataFrame:
    """Lines of the files at ``urls``; missing files give no rows when
    ``skip_missing`` (the landing report then marks the month missing)."""
    spark.dataSource.register(MonthlyFilesSource)
    return (spark.read.format("monthly_files").option("urls", ",".join(urls))
            .option("skipMissing", str(skip_missing).lower()).load())
