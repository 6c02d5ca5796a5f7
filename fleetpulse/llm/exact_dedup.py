"""Exact deduplication of texts.

Texts are grouped by a 128-bit hash of their normalised content together with the
content itself, so Spark compares the bytes of texts that share a hash and a
collision can't merge two different texts.  Partial aggregation removes copies
before the shuffle: a text repeated in a third of all rows leaves each task once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACE


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _hashed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    norm = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("norm"))
    return norm.select("doc_id", "norm", F.unhex(F.md5("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the smallest id of the rows with an equal text.  Of rows that also
    repeat that id one is kept.  Rows without an id are kept only where no row of
    their text has one; ``keep_id`` is then null.
    """
    rows = _hashed(docs, id_col, text_col)
    groups = (rows.groupBy("hash", "text_sha256", "norm")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .drop("norm"))
    repeat = Window.partitionBy("doc_id", "hash").orderBy("text_sha256")
    members = rows.drop("norm").withColumn("nth", F.row_number().over(repeat))
    return (members.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
                    "text_sha256"))


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, whole and with the columns of ``docs``: of equal texts the one
    with the smallest id; a row without an id stays only where no row of its text has one."""
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col(text_col)).alias("norm"),
                       F.struct(F.col(id_col).isNull(), F.col(id_col)).alias("rank"))
    return (rows.groupBy(F.unhex(F.md5("norm")).alias("hash"), "norm")
            .agg(F.min_by("row", "rank").alias("row"))
            .select("row.*"))
