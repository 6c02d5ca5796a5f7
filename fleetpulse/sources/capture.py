"""Stored capture files.

A capture file holds one line per received message, in the envelope
``{"value": "<report document as an escaped JSON string>"}``, so the report is
encoded twice.  Blank lines (from empty messages) are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schema import CAPTURE_ENVELOPE_SCHEMA
from fleetpulse.sources.jsontext import parse_objects
from fleetpulse.sources.tables import table_path


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every capture file under ``path``: ``capture_file``, ``line``.

    Files are read as text with the fixed one-column schema; the file path comes
    from the file-source metadata column.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("capture_file"), F.col("value").alias("line")
    )


def read_capture_lines(spark: SparkSession, root: str, name: str = "capture_lines") -> DataFrame:
    """Capture lines already stored as a table (``capture_file``, ``line``) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def is_blank(line: Column | str) -> Column:
    """Empty or white-space-only text (null counts as blank)."""
    c = F.col(line) if isinstance(line, str) else line
    return c.isNull() | c.rlike(r"^\s*$")


def with_value(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``value``: the inner message text of a capture line, with JSON escapes resolved.

    Null when the line is not one complete JSON object, has no ``value`` member, or
    that member is not a JSON string.
    """
    v = F.col("_envelope.value")
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return parse_objects(lines, line, CAPTURE_ENVELOPE_SCHEMA, "_envelope").withColumn("value", text).drop("_envelope")


def capture_scan(lines: DataFrame, line: str = "line", file_col: str = "capture_file") -> DataFrame:
    """Raw messages of capture lines: one row per non-blank line (``capture_file``, ``value``).

    Repeated lines give repeated rows; nothing is deduplicated.
    """
    return with_value(lines.where(~is_blank(line)), line).select(F.col(file_col).alias("capture_file"), "value")


def capture_line(value: Column | str) -> Column:
    """The capture-format line for a raw message text (the inverse of ``with_value``)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.to_json(F.struct(c.alias("value")))
