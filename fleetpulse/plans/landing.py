"""Landing stored captures into a columnar report table, once.

Capture lines are decoded with the declared schema; every distinct report
(equal in every attribute field) lands once in a Parquet table partitioned by
the UTC date of its report time.  Lines that are not blank but yield no report
go to a quarantine table with their file name and the reason.  Landing is
incremental and idempotent: reports already in the table are not written again,
so a rerun over the same files leaves the table unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import storage
from fleetpulse.functions.timecols import ms_to_date
from fleetpulse.schema import ATTRIBUTE_FIELDS, REPORT_TABLE_SCHEMA
from fleetpulse.sources.capture import is_blank, with_value
from fleetpulse.sources.decode import message_problem, report_columns, with_payload

_P = "_payload"


def decoded_capture(lines: DataFrame) -> DataFrame:
    """Non-blank capture lines with their inner text and parsed payload."""
    return with_payload(with_value(lines.where(~is_blank("line")).select("capture_file", "line")), out=_P)


def capture_reports(lines: DataFrame) -> DataFrame:
    """Distinct reports carried by capture lines, with ``report_date``; active or not."""
    reports = (decoded_capture(lines).select(*report_columns(_P))
               .where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull()).distinct())
    return reports.withColumn("report_date", ms_to_date("lastupdate"))


def capture_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank capture lines that yield no report: capture_file, line, reason."""
    d = decoded_capture(lines)
    reason = F.when(F.col("value").isNull(), F.lit("bad_envelope")).otherwise(message_problem(F.col("value"), F.col(_P)))
    return d.select("capture_file", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def _same_row(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in cols])


def append_new(new: DataFrame, path: str, key_cols: list[str], partition_by: str | None = None,
               prune_on: str | None = None) -> None:
    """Append the rows of ``new`` that are not yet in the Parquet table at ``path``.

    Rows are compared on ``key_cols`` with null equal to null.  ``prune_on`` names a
    partition column: only the existing partitions that the new rows touch are read.
    """
    spark = new.sparkSession
    cached = None
    if storage.has_files(spark, path):
        # A table without rows has no file to take a schema from.
        old = spark.read.schema(new.schema).parquet(path)
        if prune_on is not None:
            # The new rows are read twice (touched partitions, then the anti-join); keep them.
            new = cached = new.persist()
            old = old.join(cached.select(prune_on).distinct(), prune_on, "left_semi")
        new = new.alias("n").join(old.alias("o"), _same_row(key_cols), "left_anti")
    writer = new.write.mode("append")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    try:
        writer.parquet(path)
    finally:
        if cached is not None:
            cached.unpersist()


def read_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed reports; a table that holds none yet has no rows."""
    return spark.read.schema(REPORT_TABLE_SCHEMA).parquet(table_path)


def land_capture(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Land the reports of ``lines`` into ``table_path``; quarantine the rest."""
    append_new(capture_reports(lines), table_path, ATTRIBUTE_FIELDS, partition_by="report_date",
               prune_on="report_date")
    append_new(capture_rejects(lines).distinct(), quarantine_path, ["capture_file", "line", "reason"])
