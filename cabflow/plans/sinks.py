"""Writing trip tables to storage: save modes, file counts, CSV, copies,
per-file row counts and warehouse loads."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.trips import drop_null_passengers
from cabflow.schemas import TIME_COLUMNS
from cabflow.session import fresh_path, shared_root
from cabflow.sources.tables import read_table

# Timestamps in text files: seconds, then the microseconds.  Trip times carry
# microseconds, which a seconds-only format would drop.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TEXT_TIME_PARSE = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_with_modes(df: DataFrame, path: str) -> DataFrame:
    """Write under 'error' (new path), then 'append', then 'error' again,
    which must fail and change nothing; return the path read back."""
    df.write.mode("error").parquet(path)
    df.write.mode("append").parquet(path)
    try:
        df.write.mode("error").parquet(path)
    except Exception as failure:
        if "already exists" not in str(failure).lower() and "PATH_ALREADY_EXISTS" not in str(failure):
            raise
    else:
        raise RuntimeError(f"writing to existing path {path} in 'error' mode did not fail")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_sink_modes(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return write_with_modes(read_table(spark, base_dir, "fhv_trips"),
                            path or fresh_path(spark, "fhv-modes"))


def write_files(df: DataFrame, path: str, n: int = 24) -> DataFrame:
    """Spread the rows evenly over exactly n Parquet files (fewer only if there are fewer rows).

    Rows are numbered through, split by split, and placed by their number modulo n.
    """
    at = F.monotonically_increasing_id()  # the split in the upper bits, the row's place in it below
    numbered = df.withColumn("_at", at).withColumn("_split", F.shiftright("_at", 33))
    sizes = numbered.groupBy("_split").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_split", before.alias("_start"))
    number = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.join(F.broadcast(starts), "_split").withColumn("_file", (number % n).cast("int"))
    placed.repartitionById(n, "_file").select(*df.columns).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_sink_repartitioned(spark: SparkSession, base_dir: str, n: int = 24,
                               path: str | None = None) -> DataFrame:
    return write_files(read_table(spark, base_dir, "green_trips"),
                       path or fresh_path(spark, "green-files"), n)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count of every Parquet data file of a folder, from file metadata
    (no column data is read); files without rows give 0.

    Counts come from the Parquet reader's per-file metadata column; the file
    list comes from the binary-file source selecting only paths (file
    contents are not read), so neither passes through the driver.
    """
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", path).rstrip("/") + "/"

    def relative(file: "F.Column") -> "F.Column":
        return F.substring(file, F.instr(file, root) + len(root), F.length(file))

    # The metadata column holds the path as a URI, the file list as text.
    decoded = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    counted = (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"))
               .groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
               .select(relative(decoded).alias("name"), "rows"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path)
             .select(relative(F.col("path")).alias("name")))
    return files.join(counted, "name", "left").select(
        F.col("name").alias("file"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def parquet_row_counts(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    if path is None:
        path = fresh_path(spark, "green-files")
        write_files(read_table(spark, base_dir, "green_trips"), path)
    return file_row_counts(spark, path)


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Compressed CSV with a header; nulls as empty fields, text quoted when
    needed, doubles in round-trip form.  Returns the files read back by
    header name with the table's types."""
    (df.write.mode("overwrite").option("header", "true").option("compression", compression)
     .option("timestampFormat", TEXT_TIME_FORMAT)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return (df.sparkSession.read.schema(df.schema).option("header", "true")
            .option("enforceSchema", "false").option("timestampFormat", TEXT_TIME_PARSE)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def csv_sink(spark: SparkSession, base_dir: str, compression: str = "gzip",
             path: str | None = None) -> DataFrame:
    return write_csv(read_table(spark, base_dir, "green_trips"),
                     path or fresh_path(spark, "green-csv"), compression)


def copy_dataset(df: DataFrame, destination: str, fmt: str = "parquet") -> DataFrame:
    """Copy rows unchanged to any storage URI Spark can write; read back with
    the source schema.  The source is only read."""
    writer = df.write.mode("error").format(fmt)
    reader = df.sparkSession.read.schema(df.schema).format(fmt)
    if fmt == "csv":
        kept = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        writer = writer.options(**kept).option("timestampFormat", TEXT_TIME_FORMAT)
        reader = reader.options(**kept).option("timestampFormat", TEXT_TIME_PARSE)
    if fmt == "json":
        writer = writer.option("timestampFormat", TEXT_TIME_FORMAT)
        reader = reader.option("timestampFormat", TEXT_TIME_PARSE)
    writer.save(destination)
    return reader.load(destination)


def object_store_copy(spark: SparkSession, base_dir: str, destination: str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    return copy_dataset(read_table(spark, base_dir, "yellow_trips"),
                        destination or fresh_path(spark, "copy"), fmt)


def in_months(col: str, year: int, months) -> "F.Column":
    """The time falls in one of the months: OR of half-open ranges, so the
    predicate reaches the Parquet scan."""
    cond = F.lit(False)
    for m in months:
        start = dt.datetime(year, m, 1)
        end = dt.datetime(year + (m == 12), m % 12 + 1, 1)
        cond = cond | ((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))
    return cond


def months_to_warehouse(trips: DataFrame, service: str, year: int, months, table: str,
                        location: str) -> DataFrame:
    """Append the requested months' trips with a known passenger count to the
    service's warehouse table and return the audit per month: rows read, null
    and zero passenger counts before cleaning, rows written."""
    spark = trips.sparkSession
    pickup = TIME_COLUMNS[service][0]
    months = [int(m) for m in months]
    chosen = trips.filter(in_months(pickup, year, months))
    # Count the appended rows while they are written (no extra pass).
    written = Observation("warehouse_append")
    kept = drop_null_passengers(chosen).observe(written, F.count(F.lit(1)).alias("rows"))
    writer = kept.write.mode("append")
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    pc = F.col("passenger_count")
    audit = (chosen.groupBy(F.month(pickup).alias("month"))
             .agg(F.count(F.lit(1)).alias("rows_read"),
                  F.count_if(pc.isNull()).alias("null_passengers"),
                  F.count_if(pc == 0).alias("zero_passengers")))
    wanted = spark.createDataFrame([(m,) for m in months], "month int")
    report = (wanted.join(audit, "month", "left").select(
        F.lit(service).alias("service"), F.lit(year).alias("year"), "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_read", "null_passengers", "zero_passengers")],
        (F.coalesce("rows_read", F.lit(0)) - F.coalesce("null_passengers", F.lit(0)))
        .cast("bigint").alias("rows_written")))
    audited = report.agg(F.sum("rows_written")).first()[0] or 0
    if audited != written.get["rows"]:
        raise RuntimeError(f"audit counts {audited} rows to write but {written.get['rows']} were appended")
    return report


def etl_lake_to_warehouse(spark: SparkSession, base_dir: str, service: str = "yellow",
                          year: int = 2021, months=(6, 7), table: str | None = None) -> DataFrame:
    if service not in ("yellow", "green"):
        raise ValueError(f"unknown cab service {service!r}")
    name = table or f"warehouse_{service}_trips"
    location = f"{shared_root(spark)}/cabflow/warehouse/{name}"
    return months_to_warehouse(read_table(spark, base_dir, f"{service}_trips"), service, year,
                               months, name, location)


ETL_LAKE_TO_WAREHOUSE_SQL = """
WITH m AS (SELECT unnest([6, 7]) AS month),
t AS (
  SELECT month(timezone('UTC', tpep_pickup_datetime)) AS month, passenger_count FROM yellow_trips
  WHERE year(timezone('UTC', tpep_pickup_datetime)) = 2021 AND month(timezone('UTC', tpep_pickup_datetime)) IN (6, 7))
SELECT 'yellow' AS service, 2021 AS year, m.month,
       count(t.month)::BIGINT AS rows_read,
       (count(*) FILTER (WHERE t.month IS NOT NULL AND t.passenger_count IS NULL))::BIGINT AS null_passengers,
       (count(*) FILTER (WHERE t.passenger_count = 0))::BIGINT AS zero_passengers,
       count(t.passenger_count)::BIGINT AS rows_written
FROM m LEFT JOIN t ON m.month = t.month GROUP BY m.month
"""

# Reference statements: what each sink reads back, given its input tables.
PARQUET_SINK_MODES_SQL = "SELECT * FROM fhv_trips UNION ALL SELECT * FROM fhv_trips"
PARQUET_SINK_REPARTITIONED_SQL = "SELECT * FROM green_trips"
CSV_SINK_SQL = "SELECT * FROM green_trips"
OBJECT_STORE_COPY_SQL = "SELECT * FROM yellow_trips"
