"""Backfilling monthly files into the trip lake and landing monthly datasets.

One job handles every requested month at once: the lines are parsed in a
single distributed pass per service and written with dynamic partition
overwrite, so a rerun replaces the same partitions with the same rows.
"""

from __future__ import annotations

import itertools
from functools import partial
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.codes import dataset_name
from cabflow.functions.cells import parse_time
from cabflow.schemas import FILE_DDL, FHV_FILE_DDL, SERVICES, TIME_COLUMNS
from cabflow.session import fresh_path
from cabflow.sources.csv_lines import (bind_by_name, header_table, layout, legacy_renames,
                                       select_files, split_lines)
from cabflow.sources.lake import (empty_partitions, overwrite_partitions, read_if_present, read_months, read_or_empty,
                                  rejected_path, service_path, with_retries)
from cabflow.sources.tables import read_table


# Keep text cells exactly as written: no trimming, and an empty string stays
# distinguishable from a missing value.
CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass
class LoadResult:
    """Output of a load: the main frame, requested months without a file and,
    where the job reports them, row totals per month (month null = all)."""
    report: DataFrame
    missing: list[tuple] = field(default_factory=list)
    totals: DataFrame | None = None


def check_services(services) -> list[str]:
    services = list(services)
    unknown = [s for s in services if s not in SERVICES]
    if unknown:
        raise ValueError(f"unknown services {unknown}; expected some of {list(SERVICES)}")
    return services


def file_months(lines: DataFrame, services=None, years=None, months=None) -> DataFrame:
    """(service, year, month) of every file present; one row per month."""
    headers = lines.filter(F.col("line_no") == 1)
    return select_files(headers, services, years, months).select("service", "year", "month").distinct()


def missing_months(lines: DataFrame, services, years, months) -> list[tuple]:
    present = {tuple(r) for r in file_months(lines).collect()}
    return [k for k in itertools.product(services, [int(y) for y in years], [int(m) for m in months])
            if k not in present]


def parse_service(lines: DataFrame, service: str, years=None, months=None) -> DataFrame:
    chosen = select_files(lines, [service], years, months)
    return split_lines(chosen, renames=legacy_renames(service),
                       headers=header_table(chosen, legacy_renames(service)))


def month_counts(split: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Well-formed and other data lines of each (year, month)."""
    rows = split.groupBy("year", "month").agg(F.count_if("well_formed"), F.count_if(~F.col("well_formed")))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.collect()}


def store_missing(spark: SparkSession, missing: list[tuple], path: str) -> None:
    """Keep the requested months without a file as a table of service, year and month."""
    spark.createDataFrame(missing, "service string, year int, month int").write.mode("overwrite").parquet(path)


def backfill(lines: DataFrame, lake: str, services=None, years=None, months=None) -> LoadResult:
    """Load monthly files into the lake, partitioned by the file's period.

    Rows whose pickup lies outside the file's month stay in the file's
    partition.  Rejected lines (wrong field count, empty lines) are kept with
    file name and line number under ``_rejected``, requested months without a
    file under ``_missing``.  Every line is split once per load; a month that
    is loaded again is replaced even if its files have no such lines any more.
    """
    services = check_services(services if services is not None else SERVICES)
    spark = lines.sparkSession
    present = {tuple(r) for r in file_months(lines, services, years, months).collect()}
    missing = ([k for k in itertools.product(services, map(int, years), map(int, months)) if k not in present]
               if years is not None and months is not None else [])
    store_missing(spark, missing, f"{lake.rstrip('/')}/_missing")
    report = []
    for service in services:
        loading = sorted((y, m) for s, y, m in present if s == service)
        if not loading:
            continue
        split = parse_service(lines, service, years, months).persist(StorageLevel.DISK_ONLY)
        counts = month_counts(split)
        loaded = bind_by_name(split.filter("well_formed"), FILE_DDL[service], keep=("year", "month"))
        rejected = split.filter(~F.col("well_formed")).select("file_name", "line_no", "line", "year", "month")
        for kind, (rows, path) in enumerate([(loaded, service_path(lake, service)),
                                             (rejected, service_path(rejected_path(lake), service))]):
            overwrite_partitions(rows, path)
            empty_partitions(rows, path, [{"year": y, "month": m} for y, m in loading
                                          if not counts.get((y, m), (0, 0))[kind]])
        split.unpersist()
        report += [(service, y, m, *counts.get((y, m), (0, 0))) for y, m in loading]
    return LoadResult(spark.createDataFrame(report, "service string, year int, month int, "
                                            "rows_loaded bigint, lines_rejected bigint"), missing)


def etl_csv_to_lake(spark: SparkSession, base_dir: str, lake: str | None = None,
                    services=None, years=None, months=None) -> DataFrame:
    lines = read_table(spark, base_dir, "monthly_csv_lines")
    return backfill(lines, lake or fresh_path(spark, "lake"), services, years, months).report


def lake_months_scan(spark: SparkSession, base_dir: str, years=None, months=None,
                     lake: str | None = None) -> DataFrame:
    """For-hire rows of the chosen lake months (the lake is first loaded from
    the monthly files when no lake is given)."""
    if lake is None:
        lake = fresh_path(spark, "lake")
        backfill(read_table(spark, base_dir, "monthly_csv_lines"), lake, ["fhv"])
    cols = [n for n, _ in layout(FHV_FILE_DDL)]
    return read_months(spark, lake, "fhv", years, months).select(*cols, "year", "month")


def backfill_fhv_year(lines: DataFrame, root: str, year: int = 2019,
                      months=range(1, 13)) -> LoadResult:
    """Normalise a year of for-hire files, land each month as gzip CSV with a
    header, convert the landed months to Parquet and report rows per month.

    The report is also stored under ``rows_per_month`` (month null: all), and
    months without a file under ``missing``."""
    months = [int(m) for m in months]
    missing = missing_months(lines, ["fhv"], [year], months)
    split = parse_service(lines, "fhv", [year], months).persist(StorageLevel.DISK_ONLY)
    counts = month_counts(split)
    emptied = [{"year": year, "month": m} for m in months if ("fhv", year, m) not in missing
               and not counts.get((year, m), (0, 0))[0]]
    rows = bind_by_name(split.filter("well_formed"), FHV_FILE_DDL, keep=("year", "month"))
    csv_root, parquet_root = f"{root}/csv", f"{root}/parquet"
    written = {"header": "true", "compression": "gzip", "timestampFormat": "yyyy-MM-dd HH:mm:ss", **CSV_TEXT_OPTIONS}
    overwrite_partitions(rows, csv_root, fmt="csv", **written)
    empty_partitions(rows, csv_root, emptied, "csv", **written)
    split.unpersist()
    spark = lines.sparkSession
    landed = (spark.read.schema(FHV_FILE_DDL + ", year INT, month INT")
              .option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
              .option("enforceSchema", "false").options(**CSV_TEXT_OPTIONS).csv(csv_root)
              .filter(F.col("year") == year).filter(F.col("month").isin(months)))
    overwrite_partitions(landed, parquet_root)
    empty_partitions(landed, parquet_root, emptied)
    out = (read_or_empty(spark, parquet_root, FHV_FILE_DDL + ", year INT, month INT")
           .filter(F.col("year") == year).filter(F.col("month").isin(months)))
    rows = F.count(F.lit(1)).alias("rows")
    totals = out.groupBy("month").agg(rows).unionByName(out.agg(rows).withColumn("month", F.lit(None).cast("int")))
    totals.write.mode("overwrite").parquet(f"{root}/rows_per_month")
    store_missing(spark, missing, f"{root}/missing")
    rows_out = out.select(*[n for n, _ in layout(FHV_FILE_DDL)], "year", "month")
    return LoadResult(rows_out, missing, totals)


def fhv_monthly_backfill(spark: SparkSession, base_dir: str, year: int = 2019,
                         months=range(1, 13), root: str | None = None) -> DataFrame:
    lines = read_table(spark, base_dir, "monthly_csv_lines")
    return backfill_fhv_year(lines, root or fresh_path(spark, "fhv-backfill"), year, months).report


def land_months(lines: DataFrame, bucket: str, services=("yellow",), years=(2021,),
                months=(6, 7)) -> DataFrame:
    """Land every requested monthly dataset in the bucket as Parquet, under
    the dataset's name; times become timestamps, other columns stay text.

    Unknown services fail the job before anything is written.  The source read
    is retried up to 3 times.  Requested months without a file are reported
    as 'missing' instead of failing.
    """
    services = check_services(services)
    requested = [(s, int(y), int(m)) for s, y, m in itertools.product(services, years, months)]
    spark = lines.sparkSession
    wanted = spark.createDataFrame(requested, "service string, year int, month int")
    present = {tuple(r) for r in with_retries(lambda: file_months(lines, services, years, months).collect())}

    def land(service: str) -> None:
        split = parse_service(lines, service, years, months).filter("well_formed")
        texts = bind_by_name(split, FILE_DDL[service], typed=False, keep=("year", "month"))
        frame = texts.select(
            dataset_name(F.lit(service), F.col("year"), F.col("month")).alias("dataset"),
            *[(parse_time(F.col(n)) if n in TIME_COLUMNS[service] else F.col(n)).alias(n)
              for n, _ in layout(FILE_DDL[service])])
        path = f"{bucket.rstrip('/')}/{service}"
        overwrite_partitions(frame, path, partition_cols=("dataset",))
        filled = {(r[0], r[1]) for r in split.select("year", "month").distinct().collect()}
        empty_partitions(frame, path, [{"dataset": f"{service}_tripdata_{y}-{m:02d}"} for s, y, m in sorted(present)
                                       if s == service and (y, m) not in filled])

    for service in services:
        with_retries(partial(land, service))
    named = wanted.withColumn("dataset", dataset_name(F.col("service"), F.col("year"), F.col("month")))
    names = [r["dataset"] for r in named.select("dataset").collect()]
    counts = []
    for service in services:
        landed = read_if_present(spark, f"{bucket.rstrip('/')}/{service}")
        if landed is not None:
            # Only the requested datasets' partitions are listed and counted.
            counts.append(landed.filter(F.col("dataset").isin(names))
                          .groupBy("dataset").agg(F.count(F.lit(1)).alias("rows_landed")))
    found = spark.createDataFrame(sorted(present), "service string, year int, month int").withColumn("status", F.lit("loaded"))
    report = named.join(found, ["service", "year", "month"], "left")
    if counts:
        landed_counts = counts[0]
        for c in counts[1:]:
            landed_counts = landed_counts.unionByName(c)
        report = report.join(landed_counts, "dataset", "left")
    else:
        report = report.withColumn("rows_landed", F.lit(None).cast("bigint"))
    return report.select(
        "dataset", "service", "year", "month",
        F.coalesce("status", F.lit("missing")).alias("status"),
        F.when(F.col("status").isNull(), F.lit(0)).otherwise(
            F.coalesce("rows_landed", F.lit(0))).cast("bigint").alias("rows_landed"))


def remote_months_to_lake(spark: SparkSession, base_dir: str, services=("yellow",),
                          years=(2021,), months=(6, 7), bucket: str | None = None) -> DataFrame:
    lines = read_table(spark, base_dir, "monthly_csv_lines")
    return land_months(lines, bucket or fresh_path(spark, "bucket"), services, years, months)
