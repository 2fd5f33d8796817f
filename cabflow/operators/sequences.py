"""Running aggregates along an ordered sequence, split into segments.

A plain window over a whole sequence (one topic partition, one key) puts all
of it into one task.  Here the order column is cut into fixed-size segments:
each segment is aggregated on its own, a small per-segment table carries the
running value across segments, and each segment then finishes with a window
of bounded size.  Work spreads over many tasks however long the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.zones import small_side

DEFAULT_SEGMENT = 1_000_000


def prefix_max_before(df: DataFrame, group: str, order: str, value: str, out: str,
                      segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``group``
    with a smaller ``order`` (null for the first row of a group)."""
    seg = F.floor(F.col(order) / F.lit(segment)).cast("bigint")
    rows = df.withColumn("_seg", seg)
    per_seg = rows.groupBy(group, "_seg").agg(F.max(value).alias("_seg_max"))
    earlier = Window.partitionBy(group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select(group, "_seg", F.max("_seg_max").over(earlier).alias("_carry"))
    within = Window.partitionBy(group, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.max(value).over(within))
    joined = local.join(small_side(carry), [group, "_seg"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_seg", "_local", "_carry")


def running_count(df: DataFrame, group: str, order: str, out: str,
                  segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """Add ``out``: the number of rows of the same ``group`` with an
    ``order`` up to and including this row's (order values unique)."""
    seg = F.floor(F.col(order) / F.lit(segment)).cast("bigint")
    rows = df.withColumn("_seg", seg)
    per_seg = rows.groupBy(group, "_seg").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select(group, "_seg", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(group, "_seg").orderBy(order)
    local = rows.withColumn("_local", F.row_number().over(within))
    joined = local.join(small_side(carry), [group, "_seg"], "left")
    return joined.withColumn(out, (F.col("_local") + F.col("_carry")).cast("bigint")).drop(
        "_seg", "_local", "_carry")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
