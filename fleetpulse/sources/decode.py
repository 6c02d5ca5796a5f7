"""Decoding report documents with the declared schema.

A report document is ``{"geometry": {...}, "attributes": {...}}``.  It is parsed
against a fixed schema, never an inferred one; text that is not one complete JSON
object yields null fields instead of an error.  ``lastupdate`` is accepted as a whole
JSON number or as a quoted string of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import is_active
from fleetpulse.functions.timecols import variant_epoch_ms
from fleetpulse.schema import ATTRIBUTE_FIELDS, DOUBLE_FIELDS, VARIANT_FIELDS, WIRE_PAYLOAD_SCHEMA
from fleetpulse.sources.jsontext import parse_objects

_PAYLOAD = "_payload"

# Reasons a message yields no usable report, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_NO_ATTRIBUTES = "no_attributes"
REASON_NO_ID = "no_id"
REASON_NO_TIME = "no_time"


def with_payload(messages: DataFrame, value: str = "value", out: str = _PAYLOAD) -> DataFrame:
    """Add the parsed payload struct (``geometry``, ``attributes``) of the report document in ``value``;
    null where the text is not one complete JSON object."""
    return parse_objects(messages, value, WIRE_PAYLOAD_SCHEMA, out)


def json_string(v: Column) -> Column:
    """The text of a parsed JSON value when it is a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def attribute(attrs: Column, name: str) -> Column:
    """One typed attribute field of a parsed ``attributes`` struct."""
    c = attrs.getField(name)
    if name == "lastupdate":
        return variant_epoch_ms(c)
    if name in DOUBLE_FIELDS:
        # The parser reads the strings "NaN" and "Infinity" as numbers; JSON has no such numbers.
        return F.when(F.abs(c) < F.lit(float("inf")), c)
    return json_string(c) if name in VARIANT_FIELDS else c


def report_columns(payload: str = _PAYLOAD, fields: list[str] | None = None) -> list[Column]:
    """Flat, typed attribute columns of a parsed payload struct column."""
    fields = ATTRIBUTE_FIELDS if fields is None else fields
    attrs = F.col(f"{payload}.attributes")
    return [attribute(attrs, f).alias(f) for f in fields]


def decode_messages(messages: DataFrame, value: str = "value", keep: list[str] | None = None,
                    fields: list[str] | None = None) -> DataFrame:
    """One row per message: the ``keep`` columns and the decoded attribute fields.

    Fields are null when the message does not decode (empty, not JSON, cut off or
    without an ``attributes`` object).  Unknown fields are ignored.
    """
    keep = [] if keep is None else keep
    parsed = with_payload(messages, value)
    return parsed.select(*keep, *report_columns(_PAYLOAD, fields))


def message_problem(value: Column | str, payload: Column) -> Column:
    """First reason a message yields no usable report, or null when it is usable.

    ``payload`` is the parsed struct of ``value``, as ``with_payload`` adds it.
    """
    v = F.col(value) if isinstance(value, str) else value
    attrs = payload.getField("attributes")
    return (
        F.when(v.isNull() | v.rlike(r"^\s*$"), F.lit(REASON_EMPTY))
        .when(payload.isNull(), F.lit(REASON_NOT_JSON))
        .when(attrs.isNull(), F.lit(REASON_NO_ATTRIBUTES))
        .when(attribute(attrs, "id").isNull(), F.lit(REASON_NO_ID))
        .when(attribute(attrs, "lastupdate").isNull(), F.lit(REASON_NO_TIME))
    )


def usable_reports(decoded: DataFrame) -> DataFrame:
    """Decoded rows that are reports: a vehicle id and a report time are present."""
    return decoded.where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull())


def active_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded rows that are active reports (flag exactly "false", id and time present)."""
    return decoded.where(is_active())
