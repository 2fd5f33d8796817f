"""Running a user's SQL over the trip tables registered as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.sources.tables import register_views

VIEW_NAMES = ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones")

# Default statement: trips of every service per pickup borough.
TRIPS_PER_BOROUGH = """
SELECT t.service_type, z.Borough AS borough, count(*) AS trips
FROM (SELECT 'yellow' AS service_type, PULocationID FROM yellow_trips
      UNION ALL SELECT 'green', PULocationID FROM green_trips
      UNION ALL SELECT 'fhv', PULocationID FROM fhv_trips) t
JOIN taxi_zones z ON t.PULocationID = TRY_CAST(z.LocationID AS INT)
GROUP BY t.service_type, z.Borough
"""


def sql_over_views(spark: SparkSession, base_dir: str, statement: str = TRIPS_PER_BOROUGH) -> DataFrame:
    """Register the trip tables under their names and run the statement;
    Catalyst plans it like any DataFrame query (pruning, pushdown, joins)."""
    register_views(spark, base_dir, VIEW_NAMES)
    return spark.sql(statement)


SQL_OVER_VIEWS_SQL = """
SELECT t.service_type, z.Borough AS borough, count(*)::BIGINT AS trips
FROM (SELECT 'yellow' AS service_type, PULocationID FROM yellow_trips
      UNION ALL SELECT 'green', PULocationID FROM green_trips
      UNION ALL SELECT 'fhv', PULocationID FROM fhv_trips) t
JOIN taxi_zones z ON t.PULocationID = TRY_CAST(z.LocationID AS INTEGER)
GROUP BY t.service_type, z.Borough
"""
