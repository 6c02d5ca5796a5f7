"""Newest state per key.

``latest_by`` takes, per key, the row that is largest in the order
``(order..., values...)``: later fields settle ties, and null counts as the
smallest value.  It is one ``max(struct(...))`` aggregate, so Spark combines
partial results map-side and a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LATEST = "_latest"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str] = ()) -> DataFrame:
    """One row per key: ``keys``, then ``order`` and ``values`` of its largest row."""
    fields = list(dict.fromkeys([*order, *values]))
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    return (df.groupBy(*keys).agg(F.max(packed).alias(_LATEST))
              .select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in fields]))


def last_seen(df: DataFrame, key: str = "id", time: str = "lastupdate",
              name: str = "lastupdate") -> DataFrame:
    """Newest time per key."""
    return df.groupBy(key).agg(F.max(time).alias(name))


def newest_time(df: DataFrame, time: str = "lastupdate", name: str = "newest_time") -> DataFrame:
    """One row: the newest time overall (null for no rows)."""
    return df.agg(F.max(time).alias(name))
