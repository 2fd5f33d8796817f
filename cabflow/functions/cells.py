"""Parsing raw CSV text: splitting lines into fields and typing cells.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# While a line is split, a private-use character followed by 1 stands for a
# comma inside quotes, and followed by 0 for itself.
_MARK = "\uf8ff"

INT_TEXT = r"^[+-]?[0-9]+$"
# Integer ids written with a zero fraction, such as '150.0'.
INT_WITH_ZERO_FRACTION = r"^[+-]?[0-9]+(\.0+)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: str | Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r$", "")


def split_fields(line: str | Column) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, enclosing
    quotes removed and doubled quotes undone.  An empty line has one empty
    field.  Lines without quotes take the plain split."""
    c = _col(line)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.substring(x, 2, F.length(x) - 2)
        plain = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)
        return F.replace(F.replace(plain, F.lit(_MARK + "1"), F.lit(",")), F.lit(_MARK + "0"), F.lit(_MARK))

    # Between quotes lies every second part, counted from the end of the line.
    marked = F.replace(c, F.lit(_MARK), F.lit(_MARK + "0"))
    parts = F.transform(F.reverse(F.split(marked, '"', -1)),
                        lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit(","), F.lit(_MARK + "1"))).otherwise(x))
    held = F.array_join(F.reverse(parts), '"')

    # The quote-aware split (and its per-field lambda, which runs without
    # generated code) is only paid by lines that contain a quote.
    return F.when(c.contains('"'), F.transform(F.split(held, ",", -1), unquote)) \
        .otherwise(F.split(c, ",", -1))


def empty_as_null(cell: Column) -> Column:
    return F.when(cell != "", cell)


def parse_int(cell: Column, allow_zero_fraction: bool = False, bits: int = 32) -> Column:
    """Optional sign and digits within the width; optionally with a zero
    fraction ('150.0').  Anything else is null."""
    pattern = INT_WITH_ZERO_FRACTION if allow_zero_fraction else INT_TEXT
    digits = F.regexp_replace(cell, r"\.0+$", "") if allow_zero_fraction else cell
    target = "int" if bits == 32 else "bigint"
    return F.when(cell.rlike(pattern), digits.try_cast(target))


def parse_double(cell: Column) -> Column:
    """A plain decimal ('.5', '8', '-0.50'); NaN, N/A and exponents are null."""
    return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))


def parse_time(cell: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a timestamp; anything else is null."""
    return F.when(cell.rlike(TIME_TEXT), F.try_to_timestamp(cell, F.lit(TIME_FORMAT)))


def parse_cell(cell: Column, data_type: str, allow_zero_fraction: bool = False) -> Column:
    """Type one text cell; empty or unparsable gives null."""
    if data_type == "int":
        return parse_int(cell, allow_zero_fraction)
    if data_type == "bigint":
        return parse_int(cell, allow_zero_fraction, bits=64)
    if data_type == "double":
        return parse_double(cell)
    if data_type == "timestamp":
        return parse_time(cell)
    return empty_as_null(cell)


def accepts(cell: Column, data_type: str) -> Column:
    """True when the non-empty cell parses as the type (used for inference)."""
    if data_type == "string":
        return F.lit(True)
    return parse_cell(cell, data_type).isNotNull()
