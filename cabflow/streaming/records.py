"""Vendor ride records written under several schema versions, brought to one
target schema.

Schema resolution follows Avro's rules and happens once per version, on the
driver: a target field reads the writer field of the same name, or the one an
explicit alias names; an optional target field without a writer field takes
its default; a writer type must promote to the target type (int -> long ->
double, string stays string).  A required target field that no writer field
and no alias supplies is a reader error and fails the job.  A writer type
that cannot promote makes all records of that version incompatible: they are
rejected with the reason.  Each record is then checked against its writer
schema (complete JSON object, required fields present and non-null, values of
the writer's types).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import fresh_path
from cabflow.sources.tables import read_table
from cabflow.streaming.decode import is_object, json_kind, parsed, typed_field


@dataclass(frozen=True)
class Field:
    name: str
    type: str           # 'string', 'int', 'bigint' or 'double'
    required: bool = True


# Writer schemas of the vendor record, by version.
VENDOR_VERSIONS = {
    1: [Field("vendor_id", "string"), Field("passenger_count", "int"), Field("trip_distance", "double")],
    2: [Field("vendorId", "string"), Field("passenger_count", "int"), Field("trip_distance", "double"),
        Field("pu_location_id", "bigint", required=False)],
    3: [Field("vendorId", "int"), Field("passenger_count", "int"), Field("trip_distance", "double")],
}

VENDOR_TARGET = [Field("vendorId", "string"), Field("passenger_count", "int"),
                 Field("trip_distance", "double"), Field("pu_location_id", "bigint", required=False)]

# The alias that lets the target read version 1's vendor field.
VENDOR_ALIASES = {"vendorId": ["vendor_id"]}

_PROMOTIONS = {"int": {"int", "bigint", "double"}, "bigint": {"bigint", "double"},
               "double": {"double"}, "string": {"string"}}


class SchemaResolutionError(ValueError):
    """The target schema cannot read a writer schema at all."""


def resolve(writer: list[Field], target: list[Field], aliases: dict[str, list[str]]):
    """Map each target field to a writer field (or None for its default).
    Returns (mapping, None) or (None, reason) when a type cannot promote."""
    by_name = {f.name: f for f in writer}
    mapping = {}
    for t in target:
        source = by_name.get(t.name) or next(
            (by_name[a] for a in aliases.get(t.name, []) if a in by_name), None)
        if source is None:
            if t.required:
                raise SchemaResolutionError(
                    f"target field {t.name!r} has no writer field, alias or default")
            mapping[t.name] = None
            continue
        if t.type not in _PROMOTIONS[source.type]:
            return None, f"{source.name} is {source.type} and cannot become {t.type}"
        mapping[t.name] = source
    return mapping, None


def _fits(variant: Column, field: Field) -> Column:
    """The writer field holds a value of its type."""
    return typed_field(variant, field.name, field.type).isNotNull()


def record_problem(variant: Column, writer: list[Field]) -> Column:
    """Why a record is invalid under its writer schema, or null."""
    problem = F.when(~is_object(variant), F.lit("not a complete JSON object"))
    for f in writer:
        kind = json_kind(variant, f.name)
        absent = kind.isNull() | (kind == "VOID")
        if f.required:
            problem = problem.when(absent, F.lit(f"missing {f.name}"))
            problem = problem.when(~_fits(variant, f), F.lit(f"bad type for {f.name}"))
        else:
            problem = problem.when(~absent & ~_fits(variant, f), F.lit(f"bad type for {f.name}"))
    return problem


def evolve(records: DataFrame, versions: dict[int, list[Field]], target: list[Field],
           aliases: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the target schema, rejected rows with reason)."""
    v = parsed("value")
    reason = F.lit("unknown schema version")
    outputs = {t.name: F.lit(None).cast(t.type) for t in target}
    for version, writer in versions.items():
        mapping, incompatible = resolve(writer, target, aliases)
        this = F.col("schema_version") == version
        if incompatible:
            reason = F.when(this, F.lit(f"incompatible version {version}: {incompatible}")).otherwise(reason)
            continue
        reason = F.when(this, record_problem(v, writer)).otherwise(reason)
        for t in target:
            source = mapping[t.name]
            if source is not None:
                value = typed_field(v, source.name, source.type).cast(t.type)
                outputs[t.name] = F.when(this, value).otherwise(outputs[t.name])
    checked = records.select("msg_offset", "schema_version", "value", reason.alias("reason"),
                             *[c.alias(n) for n, c in outputs.items()])
    accepted = checked.filter(F.col("reason").isNull()).select(
        "msg_offset", "schema_version", *[t.name for t in target])
    rejected = checked.filter(F.col("reason").isNotNull()).select("msg_offset", "schema_version", "reason")
    return accepted, rejected


def evolve_vendor_records(records: DataFrame, quarantine: str | None = None,
                          aliases: dict[str, list[str]] | None = None) -> DataFrame:
    accepted, rejected = evolve(records, VENDOR_VERSIONS, VENDOR_TARGET,
                                VENDOR_ALIASES if aliases is None else aliases)
    if quarantine:
        rejected.write.mode("append").parquet(quarantine)
    return accepted


def vendor_schema_evolution(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    return evolve_vendor_records(read_table(spark, base_dir, "vendor_records"),
                                 quarantine or fresh_path(spark, "vendor-quarantine"))


_OBJ = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"


def _kind(name: str) -> str:
    return f"(CASE WHEN json_valid(value) THEN json_type(value, '$.{name}') END)"


def _text(name: str) -> str:
    return f"(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.{name}') END)"


VENDOR_SCHEMA_EVOLUTION_SQL = f"""
SELECT msg_offset, schema_version,
       CASE schema_version WHEN 1 THEN {_text('vendor_id')} ELSE {_text('vendorId')} END AS vendorId,
       TRY_CAST({_text('passenger_count')} AS INTEGER) AS passenger_count,
       TRY_CAST({_text('trip_distance')} AS DOUBLE) AS trip_distance,
       CASE WHEN schema_version = 2 AND {_kind('pu_location_id')} IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST({_text('pu_location_id')} AS BIGINT) END AS pu_location_id
FROM vendor_records
WHERE {_OBJ}
  AND {_kind('passenger_count')} IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST({_text('passenger_count')} AS INTEGER) IS NOT NULL
  AND {_kind('trip_distance')} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND ((schema_version = 1 AND {_kind('vendor_id')} = 'VARCHAR')
       OR (schema_version = 2 AND {_kind('vendorId')} = 'VARCHAR'
           AND ({_kind('pu_location_id')} IS NULL OR {_kind('pu_location_id')} IN ('NULL', 'BIGINT', 'UBIGINT'))))
"""
