"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import storage

SNAPSHOT_PREFIX = "batch="
CHANGELOG_PREFIX = "batch_id="


class SnapshotWriter:
    """``foreachBatch`` callback that stores each micro-batch's whole result.

    The result of batch N is written to ``<path>/batch=N`` (overwritten if the batch
    is retried, so a retry changes nothing).  Older snapshots written by this writer
    are removed, keeping the newest ``keep``.  ``transform`` turns the batch
    DataFrame (for example a keyed state in complete mode) into the result; the
    batch DataFrame is persisted while it runs, since a transform may read it twice.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None, keep: int = 2):
        self.path = path.rstrip("/")
        self.transform = transform
        self.keep = keep
        self._written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.transform is None:
            batch.write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOT_PREFIX}{batch_id}")
        else:
            batch.persist()
            try:
                self.transform(batch).write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOT_PREFIX}{batch_id}")
            finally:
                batch.unpersist()
        if batch_id not in self._written:
            self._written.append(batch_id)
        spark = batch.sparkSession
        while len(self._written) > self.keep:
            storage.delete(spark, f"{self.path}/{SNAPSHOT_PREFIX}{self._written.pop(0)}")


def latest_snapshot_id(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Newest committed snapshot id under ``path`` (optionally below ``below``)."""
    ids = [i for i in storage.numbered_dirs(spark, path.rstrip("/"), SNAPSHOT_PREFIX)
           if below is None or i < below]
    return ids[-1] if ids else None


def read_latest_snapshot(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The newest committed snapshot under ``path``, or ``empty`` when there is none."""
    i = latest_snapshot_id(spark, path)
    if i is None:
        return empty
    return spark.read.parquet(f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{i}")


BASE_DIR = "_base"
BASE_PREFIX = "base="


class ChangelogWriter:
    """``foreachBatch`` callback that appends a micro-batch's changed rows as ``batch_id=N``.

    Writing batch N overwrites only its own folder, so a retried batch leaves the
    log unchanged.  Readers fold the log into the current table.  With ``fold``, every
    ``compact_every`` batches the current table is also written as ``_base/base=N``
    (rows keep their ``batch_id``), so readers only read the newest base and the
    batches after it; a retried batch rewrites the same base.
    """

    def __init__(self, path: str, fold: Callable[[DataFrame], DataFrame] | None = None,
                 compact_every: int = 100):
        self.path = path.rstrip("/")
        self.fold = fold
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{CHANGELOG_PREFIX}{batch_id}")
        if self.fold is not None and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            current = read_changelog(spark, self.path, batch.limit(0), upto=batch_id)
            self.fold(current).write.mode("overwrite").parquet(f"{self.path}/{BASE_DIR}/{BASE_PREFIX}{batch_id}")


def read_changelog(spark: SparkSession, path: str, empty: DataFrame, upto: int | None = None) -> DataFrame:
    """Committed changelog rows with their ``batch_id``: the newest base and the batches after it.

    ``empty`` gives the row schema when nothing is committed yet; ``upto`` ignores
    batches after it.
    """
    root = path.rstrip("/")
    bases = [b for b in storage.numbered_dirs(spark, f"{root}/{BASE_DIR}", BASE_PREFIX) if upto is None or b <= upto]
    base = bases[-1] if bases else None
    ids = [i for i in storage.numbered_dirs(spark, root, CHANGELOG_PREFIX)
           if (base is None or i > base) and (upto is None or i <= upto)]
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(f"{root}/{BASE_DIR}/{BASE_PREFIX}{base}"))
    if ids:
        parts.append(spark.read.option("basePath", root).parquet(
            *[f"{root}/{CHANGELOG_PREFIX}{i}" for i in ids]).withColumn("batch_id", F.col("batch_id").cast("int")))
    if not parts:
        return empty.withColumn("batch_id", F.lit(None).cast("int"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HOUR_MS = 3_600_000


class HourlyWriter:
    """``foreachBatch`` callback that keeps, per vehicle and hour of report time, a summary of its reports.

    A batch appends its distinct rows (``id``, ``lastupdate``, ...) to the rows of their hours and
    summarises again each vehicle's hours that it touched, with all rows they have by now.  A late report
    thus costs its own hour, and one busy id is spread over its hours.  ``summarise`` takes rows with
    ``id`` and ``hour`` and keeps both columns; it must return at least one row for each pair.

    A retried batch writes the same folders again.  Readers join the hours.
    """

    def __init__(self, path: str, summarise: Callable[[DataFrame], DataFrame], compact_every: int = 100):
        self.rows = f"{path.rstrip('/')}/rows"
        self.summarise = summarise
        self.log = ChangelogWriter(f"{path.rstrip('/')}/hours", newest_hours, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.distinct().withColumn("hour", F.floor(F.col("lastupdate") / F.lit(HOUR_MS)).cast("long"))
               .withColumn("batch_id", F.lit(batch_id)))
        (new.write.partitionBy("hour", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.rows))
        stored = spark.read.schema(new.schema).parquet(self.rows).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("id", "hour").distinct()
        # Only the folders of the touched hours are listed and read; there are no more of them than hours.
        hours = [r["hour"] for r in touched.select("hour").distinct().collect()]
        again = stored.where(F.col("hour").isin(hours)).join(touched, ["id", "hour"], "left_semi").drop("batch_id").distinct()
        self.log(self.summarise(again), batch_id)


def newest_hours(log: DataFrame) -> DataFrame:
    """Of each vehicle's hour, the rows of the batch that summarised it last."""
    last = log.groupBy("id", "hour").agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, ["id", "hour", "batch_id"], "left_semi")


def read_hours(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The current summaries that an ``HourlyWriter`` keeps under ``path``."""
    return newest_hours(read_changelog(spark, f"{path.rstrip('/')}/hours", empty)).drop("batch_id")
