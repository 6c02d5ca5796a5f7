"""Live feed messages: ``msg_id``, ``received_at`` and the raw text ``value``.

The live source is any Structured Streaming source that yields a text column
(a landing folder of files, a message bus, a socket).  The stored feed table has
the same columns and can be replayed as a stream to rebuild state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import storage
from fleetpulse.schema import FEED_SCHEMA
from fleetpulse.sources.tables import table_path


def read_feed(spark: SparkSession, root: str, name: str = "feed_messages") -> DataFrame:
    """The stored feed table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed_stream(spark: SparkSession, root: str, name: str = "feed_messages",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored feed Parquet files as a stream, oldest file first.

    ``root`` may hold the table as the single file ``<name>.parquet``, as a folder
    ``<name>.parquet/``, or be itself a landing folder of Parquet files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = table_path(root, name)
    if _is_file(spark, single):
        return reader.option("pathGlobFilter", posixpath.basename(single)).parquet(root)
    if storage.exists(spark, single):
        return reader.parquet(single)
    return reader.parquet(root)


def read_raw_stream(spark: SparkSession, fmt: str = "text", path: str | None = None,
                    **options: str) -> DataFrame:
    """Unbounded stream of raw messages from any source that yields a ``value`` column.

    ``fmt="text"`` over a landing folder is the default; ``"kafka"`` or ``"socket"``
    take their usual options.  Only ``value`` is required downstream.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
