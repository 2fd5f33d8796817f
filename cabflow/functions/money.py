"""Money arithmetic.

Amounts are stored as doubles holding cent values.  Summing doubles depends on
the order of addition, so a report would change with the partitioning.  Sums
are taken over whole cents as 64-bit integers (exact and order-free, and far
cheaper than decimal arithmetic), then divided by 100.  Dividing the exact
integer sum by 100 rounds to the same double as converting the exact decimal
sum would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_cents(col: str | Column) -> Column:
    """The amount in whole cents (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100).try_cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents / F.lit(100)).cast("double")


def exact_sum(col: str | Column) -> Column:
    """Sum of cent values, skipping nulls; null when every value is null."""
    return from_cents(F.sum(as_cents(col)))
