"""Strict JSON decoding of message values.

Values are parsed once into a VARIANT.  A value counts as a message only if
it is a complete JSON object; each field is then read with a check of its
JSON type, so a field that is absent, null or of the wrong type gives null
without spoiling the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import struct_of

ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
ISO_TIME_PARSE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
ISO_TIME_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parsed(value: str | Column) -> Column:
    """The value as a VARIANT; null for null or malformed (cut-off) JSON."""
    return F.try_parse_json(F.col(value) if isinstance(value, str) else value)


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def json_kind(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def typed_field(variant: Column, name: str, data_type: str) -> Column:
    """Field ``name`` as ``data_type`` if its JSON type fits, else null."""
    kind = json_kind(variant, name)
    integral = kind.isin(*_INTEGRAL) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    numeric = integral | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")

    def get(t: str) -> Column:
        return F.try_variant_get(variant, f"$.{name}", t)

    if data_type == "string":
        return F.when(kind == "STRING", get("string"))
    if data_type in ("int", "bigint"):
        return F.when(integral, get(data_type))
    if data_type == "double":
        return F.when(numeric, get("double"))
    if data_type == "timestamp":
        text = get("string")
        return F.when((kind == "STRING") & text.rlike(ISO_TIME_TEXT),
                      F.try_to_timestamp(text, F.lit(ISO_TIME_PARSE)))
    raise ValueError(f"unsupported field type {data_type}")


_NAMES = {"StringType": "string", "IntegerType": "int", "LongType": "bigint",
          "DoubleType": "double", "TimestampType": "timestamp"}


JSON_READ_OPTIONS = {"timestampFormat": ISO_TIME_PARSE, "allowNonNumericNumbers": "false"}


def decode_json(df: DataFrame, value: str, payload: str, ddl: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns plus every field of the layout, strictly typed.

    ``from_json`` reads all fields in one pass (numbers of the wrong kind
    already come out null); it would however turn a number into text for a
    text field and read a number as epoch seconds for a time, so those fields
    are kept only when the JSON value (in the ``payload`` variant) is text.
    """
    fields = struct_of(ddl).fields
    parsed_struct = F.from_json(F.col(value), struct_of(ddl), JSON_READ_OPTIONS)
    staged = df.select(*keep, F.col(payload).alias("_payload"), parsed_struct.alias("_fields"))
    out = []
    for f in fields:
        kind = _NAMES[type(f.dataType).__name__]
        got = F.col(f"_fields.{f.name}")
        if kind in ("string", "timestamp"):
            got = F.when(json_kind(F.col("_payload"), f.name) == "STRING", got)
        out.append(got.alias(f.name))
    return staged.select(*keep, *out)


def encode_json(*cols: Column | str) -> Column:
    """JSON object of the columns; nulls written as JSON null, times as
    ISO-8601 local time with microseconds."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                       "timestampFormat": ISO_TIME_WRITE})
