"""What the stores of reports hold: one merged history, and the feed's members against the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetpulse.schema import ATTRIBUTE_FIELDS, ATTRIBUTES_SCHEMA, GEOMETRY_SCHEMA
from fleetpulse.sources.decode import usable_reports
from fleetpulse.sources.jsontext import parse_any_object


def merged_report_history(archive: DataFrame, feed: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per distinct report of three stores, with ``in_archive``, ``in_feed`` and ``in_captures``.

    Each input has the flat attribute fields.  Rows without an id or a report time are no reports.
    """
    stores = {"in_archive": archive, "in_feed": feed, "in_captures": captures}
    parts = [usable_reports(rows.select(*ATTRIBUTE_FIELDS)).select("*", *[F.lit(name == own).alias(name) for name in stores])
             for own, rows in stores.items()]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2])
            .groupBy(*ATTRIBUTE_FIELDS).agg(*[F.bool_or(name).alias(name) for name in stores]))


# All members of a document, level by level.  Objects can't be nested deeper than the text has opening braces.
_MEMBERS = """
aggregate(
  sequence(0, length(value) - length(replace(value, '{'))),
  named_struct('level', array(named_struct('path', cast(NULL AS string), 'v', _doc)),
               'found', cast(array() AS array<struct<path: string, type: string>>)),
  (s, i) -> CASE WHEN size(s.level) = 0 THEN s ELSE named_struct(
    'level', flatten(transform(
      filter(s.level, m -> startswith(schema_of_variant(m.v), 'OBJECT')),
      m -> transform(map_entries(cast(m.v AS map<string, variant>)),
                     e -> named_struct('path', concat_ws('.', m.path, e.key), 'v', e.value)))),
    'found', concat(s.found, transform(
      s.level, m -> named_struct('path', m.path, 'type', regexp_extract(schema_of_variant(m.v), '^[A-Z]+', 0))))) END,
  s -> array_distinct(s.found))
"""

_JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _declared(schema: StructType, top: str) -> dict[str, set[str]]:
    """JSON types that a report may have at each path under ``top``."""
    found = {top: {"object"}}
    for field in schema.fields:
        path = f"{top}.{field.name}"
        if isinstance(field.dataType, StructType):
            found |= _declared(field.dataType, path)
        else:
            found[path] = {"string" if isinstance(field.dataType, StringType) else "number"}
    return found


def _is_declared(path: Column, json_type: Column) -> Column:
    declared = _declared(GEOMETRY_SCHEMA, "geometry") | _declared(ATTRIBUTES_SCHEMA, "attributes")
    declared["attributes.lastupdate"] = {"number", "string"}
    fits = path.isin(*declared) & (json_type == "null")
    for kind in ("object", "number", "string"):
        fits = fits | (json_type == kind) & path.isin(*[p for p, kinds in declared.items() if kind in kinds])
    return fits


def feed_schema_drift(messages: DataFrame) -> DataFrame:
    """Every member that the feed's JSON objects have, by path and JSON type, and whether a report declares it.

    Paths join the names of nested objects by a dot; arrays are not entered.  Columns: path, json_type,
    expected, messages, and first_at and last_at, when such messages came.
    """
    docs = parse_any_object(messages.select("received_at", "value"), "value", "_doc").where(F.col("_doc").isNotNull())
    members = docs.select("received_at", F.explode(F.expr(_MEMBERS)).alias("_m")).where(F.col("_m.path").isNotNull())
    kind = F.lit("number")
    for name, json_type in _JSON_TYPES.items():
        kind = F.when(F.col("_m.type") == name, json_type).otherwise(kind)
    return (members.groupBy(F.col("_m.path").alias("path"), kind.alias("json_type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
            .select("path", "json_type", _is_declared(F.col("path"), F.col("json_type")).alias("expected"), "messages", "first_at", "last_at"))
