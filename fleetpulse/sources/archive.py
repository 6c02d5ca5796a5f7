"""The decoded report archive: one row per ingested report.

Columns: ``report_id`` (ascending in arrival order), ``received_at``, ``geometry``
and the typed ``attributes`` struct.  Queries read only ``attributes`` fields, so
the flattening below lets Parquet prune the nested columns that are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import is_active
from fleetpulse.schema import ATTRIBUTE_FIELDS, STATE_FIELDS
from fleetpulse.sources.tables import table_path


def read_archive(spark: SparkSession, root: str, name: str = "vehicle_reports") -> DataFrame:
    """The report archive stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def flatten_archive(archive: DataFrame, fields: list[str] | None = None,
                    keep: tuple[str, ...] = ("report_id", "received_at")) -> DataFrame:
    """Archive rows with the chosen attribute fields as top-level columns; geometry is dropped."""
    fields = ATTRIBUTE_FIELDS if fields is None else fields
    return archive.select(*[F.col(k) for k in keep], *[F.col(f"attributes.{f}").alias(f) for f in fields])


def active_reports(archive: DataFrame, fields: list[str] | None = None,
                   keep: tuple[str, ...] = ("report_id", "received_at")) -> DataFrame:
    """Active archive rows (flag exactly "false", id and time present), flattened.

    The activity flag itself is not returned.  Repeated ingests stay, each with its
    own ``report_id``.
    """
    fields = STATE_FIELDS if fields is None else [f for f in fields if f != "isinactive"]
    flat = flatten_archive(archive, list(dict.fromkeys(fields + ["isinactive", "id", "lastupdate"])), keep)
    return flat.where(is_active()).select(*keep, *fields)
