"""The zone lookup dimension and joins of trips to it.

The lookup is a dimension of a few hundred rows.  Joins broadcast it, but only
after checking its size, so a mis-pointed lookup cannot blow up every
executor; above the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def at_most(df: DataFrame, rows: int) -> bool:
    """True if the frame has at most ``rows`` rows (reads at most rows+1)."""
    return df.limit(rows + 1).count() <= rows


def small_side(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark the frame for broadcast if it is proven small, else leave it."""
    return F.broadcast(df) if at_most(df, rows) else df


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Lookup keyed by the integer value of LocationID; ids that are not
    integers cannot match a trip and are dropped."""
    return (zones.select(F.col("LocationID").try_cast("int").alias("zone_key"),
                         "Borough", "Zone", "service_zone")
            .filter(F.col("zone_key").isNotNull()))


def join_zone(facts: DataFrame, zones: DataFrame, key: str, prefix: str = "",
              columns: tuple[str, ...] = ("Borough", "Zone", "service_zone"),
              keep_key: bool = False) -> DataFrame:
    """Inner join of an integer zone column to the lookup; trips whose id has
    no lookup row are dropped.  Lookup columns get ``prefix``."""
    dim = zone_dimension(zones).select(
        F.col("zone_key").alias(f"{prefix}zone_key"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    joined = facts.join(small_side(dim), facts[key] == dim[f"{prefix}zone_key"], "inner")
    return joined if keep_key else joined.drop(f"{prefix}zone_key")
