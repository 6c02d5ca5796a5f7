"""Declared schemas of a vehicle report and of the containers it travels in."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Attribute fields of a report in their declared order, with their types.
# lastupdate is epoch milliseconds; it arrives as a JSON number or a digit string.
ATTRIBUTE_TYPES: list[tuple[str, object]] = [
    ("id", StringType()),
    ("vtype", IntegerType()),
    ("ltype", IntegerType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("bearing", DoubleType()),
    ("lineid", IntegerType()),
    ("linename", StringType()),
    ("routeid", IntegerType()),
    ("course", StringType()),
    ("lf", StringType()),
    ("delay", DoubleType()),
    ("laststopid", IntegerType()),
    ("finalstopid", IntegerType()),
    ("isinactive", StringType()),
    ("lastupdate", LongType()),
    ("globalid", StringType()),
]

ATTRIBUTE_FIELDS: list[str] = [name for name, _ in ATTRIBUTE_TYPES]

# Attribute fields without the activity flag, as the active-report views return them.
STATE_FIELDS: list[str] = [f for f in ATTRIBUTE_FIELDS if f != "isinactive"]

GEOMETRY_SCHEMA = StructType(
    [
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("spatialReference", StructType([StructField("wkid", IntegerType())])),
    ]
)

ATTRIBUTES_SCHEMA = StructType([StructField(n, t) for n, t in ATTRIBUTE_TYPES])

# Fields parsed as VARIANT, which keeps the JSON type of the value: text fields must
# be JSON strings, and lastupdate may be a JSON integer or a quoted digit string.
VARIANT_FIELDS = frozenset(n for n, t in ATTRIBUTE_TYPES if isinstance(t, StringType)) | {"lastupdate"}

DOUBLE_FIELDS = frozenset(n for n, t in ATTRIBUTE_TYPES if isinstance(t, DoubleType))

# The payload as it is parsed from JSON text.
WIRE_ATTRIBUTES_SCHEMA = StructType(
    [StructField(n, VariantType() if n in VARIANT_FIELDS else t) for n, t in ATTRIBUTE_TYPES]
)

WIRE_PAYLOAD_SCHEMA = StructType(
    [
        StructField("geometry", GEOMETRY_SCHEMA),
        StructField("attributes", WIRE_ATTRIBUTES_SCHEMA),
    ]
)

# Decoded archive: one row per ingested report.
ARCHIVE_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("geometry", GEOMETRY_SCHEMA),
        StructField("attributes", ATTRIBUTES_SCHEMA),
    ]
)

# Landed reports: the attribute fields, partitioned by the UTC date of the report time.
REPORT_TABLE_SCHEMA = StructType([*ATTRIBUTES_SCHEMA.fields, StructField("report_date", DateType())])

# Live feed messages: one JSON document per message.
FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# Capture envelope: each line of a capture file is {"value": "<escaped report>"}.
# The member is parsed as VARIANT so that only a JSON string counts.
CAPTURE_ENVELOPE_SCHEMA = StructType([StructField("value", VariantType())])
