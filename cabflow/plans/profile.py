"""Profiles of raw monthly files whose layouts differ by service and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans.ingest import header_names
from cabflow.sources.csv_lines import header_table, split_lines
from cabflow.sources.tables import read_table


def file_rows(lines: DataFrame, file_name: str) -> DataFrame:
    """The data lines of one file of any service, as text under the file's own
    header names.

    Values stay as written.  Fields that a short line lacks are empty, and
    fields beyond the header are ignored, as are empty lines.
    """
    names = header_names(lines, file_name)
    split = split_lines(lines.filter(F.col("file_name") == file_name)).filter(F.col("text") != "")
    return split.select(*[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)])


def column_profile(lines: DataFrame) -> DataFrame:
    """Per service and header name, compared exactly: the files with that
    column, its filled and empty values, how many different ones there are
    and the longest one's length.

    Every line becomes one (column, value) row per header name; equal values
    are counted within each task first, so a value that fills a column is
    shuffled once per task.
    """
    service = F.substring_index("file_name", "_", 1).alias("service")
    headers = header_table(lines)
    columns = (headers.select(service, "file_name", F.explode("header").alias("column_name"))
               .groupBy("service", "column_name").agg(F.count_distinct("file_name").alias("files")))
    values = (split_lines(lines, headers=headers).filter(F.col("text") != "")
              .select(service, "fields", F.posexplode("header").alias("place", "column_name"))
              .select("service", "column_name", F.coalesce(F.get("fields", "place"), F.lit("")).alias("value"))
              .groupBy("service", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    filled = F.col("value") != ""
    counted = values.groupBy("service", "column_name").agg(
        F.sum(F.when(filled, F.col("n"))).alias("filled"), F.sum(F.when(~filled, F.col("n"))).alias("empty"),
        F.count_if(filled).alias("distinct_values"), F.max(F.when(filled, F.length("value"))).alias("max_length"))
    return columns.join(counted, ["service", "column_name"], "left").select(
        "service", "column_name", "files",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filled", "empty", "distinct_values")], "max_length")


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of all services' monthly files, to find renamed, empty or
    malformed ones before they are typed."""
    return column_profile(read_table(spark, base_dir, "monthly_csv_lines"))
