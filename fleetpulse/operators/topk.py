"""Deterministic top-k.

A global top-k plans as ``TakeOrderedAndProject`` (each task keeps k rows, the
driver merges k x tasks rows).  A per-group top-k uses ``row_number() <= k``,
which Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so a hot
group sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; the order must include a unique tie-breaker."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, with their rank in column ``rank``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
