"""Operators over each key's rows in time order, balanced under key skew.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task.  One
key can hold a large share of all rows (trackers that share a placeholder id),
so these operators partition by ``(key, time bucket)`` instead.  Each bucket is
ordered locally; what crosses a bucket edge is read from a small table with one
row per ``(key, bucket)``.  ``split_hot_keys`` cuts crowded buckets into narrower
ones, so a bucket's rows don't grow with the data; the operators then use its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split one key's rows, in the time column's unit.
DEFAULT_BUCKET_MS = 600_000

# Rows above which a bucket is cut, and how many of the largest buckets may be.
CROWDED_ROWS = 200
MOST_CROWDED = 10_000

BUCKET = "_seq_bucket"
_B = BUCKET
_RN = "_seq_rn"
_LAST = "_seq_last"
_PREV = "_seq_prev"
_MARK = "_seq_mark"


def _bucket(time: str, bucket_ms: int) -> Column:
    return F.floor(F.col(time) / F.lit(bucket_ms)).cast("bigint")


def _with_bucket(df: DataFrame, time: str, bucket_ms: int) -> DataFrame:
    """``df`` with its bucket; one that ``split_hot_keys`` gave it stays."""
    return df if _B in df.columns else df.withColumn(_B, _bucket(time, bucket_ms))


def _ordering(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _key_aliases(keys: Sequence[str]) -> list[str]:
    return [f"_seq_k{i}" for i in range(len(keys))]


def _bucket_on(keys: Sequence[str], aliases: Sequence[str], null_safe: bool) -> Column:
    """Join condition between rows and a per-bucket table whose keys were renamed.

    With plain equality the rows' existing (key, bucket) partitioning satisfies the
    join, so only the small per-bucket table moves; ``null_safe`` also matches null
    keys, at the price of a shuffle of the rows.
    """
    cond = F.col(_B) == F.col("_seq_rb")
    for k, a in zip(keys, aliases):
        cond = cond & (F.col(k).eqNullSafe(F.col(a)) if null_safe else F.col(k) == F.col(a))
    return cond


def split_hot_keys(df: DataFrame, keys: Sequence[str], time: str, bucket_ms: int = DEFAULT_BUCKET_MS,
                   most_rows: int = CROWDED_ROWS, null_keys: bool = False) -> DataFrame:
    """Add the column ``BUCKET``: time buckets that are narrower where a key has many rows.

    A bucket of ``bucket_ms`` with more than ``most_rows`` rows is cut into as many equal
    parts of time as it takes, down to one time unit.  Only the ``MOST_CROWDED`` largest
    buckets are cut, which bounds the table that every task receives; any other then has
    less than one in ``MOST_CROWDED`` of all rows.  The column stays through the operators
    of this module and serves any of them that has the same keys and the same time.
    """
    aliases = _key_aliases(keys)
    crowded = (df.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], _bucket(time, bucket_ms).alias("_seq_rb"))
               .agg(F.count(F.lit(1)).alias("_seq_n")).where(F.col("_seq_n") > most_rows)
               .orderBy(F.col("_seq_n").desc(), *aliases, "_seq_rb").limit(MOST_CROWDED))
    parts = F.least(F.ceil(F.coalesce("_seq_n", F.lit(1)) / F.lit(most_rows)), F.lit(bucket_ms))
    part = F.floor(F.pmod(F.col(time), F.lit(bucket_ms)) * parts / F.lit(bucket_ms))
    rows = df.withColumn(_B, _bucket(time, bucket_ms))
    return (rows.join(F.broadcast(crowded), _bucket_on(keys, aliases, null_keys), "left")
            .select(*df.columns, (F.col(_B) * F.lit(bucket_ms) + part).cast("bigint").alias(_B)))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  time: str, bucket_ms: int = DEFAULT_BUCKET_MS, prefix: str = "prev_",
                  null_keys: bool = False, distinct: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the preceding row.

    Rows of each key are ordered by ``order`` (ascending, nulls first), whose first
    column must be ``time`` (non-null, numeric).  The first row of a key gets nulls.
    Set ``null_keys`` when a key column can be null (null keys then group together).
    With ``distinct``, repeated rows are removed first, inside the same (key, bucket)
    partitioning, which saves a separate shuffle for the deduplication.
    """
    order = list(order)
    carry = list(carry)
    prev_cols = [prefix + c for c in carry]
    columns, df = df.columns, _with_bucket(df, time, bucket_ms)
    x = df
    if distinct:
        x = x.repartition(*keys, _B).distinct()
    w = Window.partitionBy(*keys, _B).orderBy(*_ordering(order))
    x = x.withColumn(_RN, F.row_number().over(w))
    for i, c in enumerate(carry):
        x = x.withColumn(f"_seq_lag{i}", F.lag(c).over(w))

    # Last row of every (key, bucket); it precedes the first row of the key's next bucket.
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    ends = df.groupBy(*keys, _B).agg(F.max(packed).alias(_LAST))
    aliases = _key_aliases(keys)
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry_in = (ends.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)],
                            F.lead(_B).over(wb).alias("_seq_rb"), F.col(_LAST).alias(_PREV))
                .where(F.col("_seq_rb").isNotNull()))
    joined = x.join(carry_in, _bucket_on(keys, aliases, null_keys), "left")
    return joined.select(*columns, *[
        F.when(F.col(_RN) == 1, F.col(f"{_PREV}.c{i}")).otherwise(F.col(f"_seq_lag{i}")).alias(p)
        for i, p in enumerate(prev_cols)])


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], time: str,
                 marker: str, out: str, bucket_ms: int = DEFAULT_BUCKET_MS,
                 null_keys: bool = False) -> DataFrame:
    """Add ``out``: the value of ``marker`` on the latest row at or before this one
    (in ``order`` within the key) where ``marker`` is not null.

    Used to label runs: mark the first row of each run, then fill the mark forward.
    """
    order = list(order)
    columns, df = df.columns, _with_bucket(df, time, bucket_ms)
    x = df
    w = (Window.partitionBy(*keys, _B).orderBy(*_ordering(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_seq_in", F.last(marker, ignorenulls=True).over(w))

    # Per (key, bucket): its last mark, if any; then per bucket the last mark of all earlier buckets.
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(marker).alias("m"))
    aliases = _key_aliases(keys)
    per_bucket = (df.groupBy(*keys, _B)
                  .agg(F.max(F.when(F.col(marker).isNotNull(), packed)).getField("m").alias(_MARK)))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_bucket.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)],
                                 F.col(_B).alias("_seq_rb"),
                                 F.last(_MARK, ignorenulls=True).over(wb).alias(_PREV))
    joined = x.join(carry_in, _bucket_on(keys, aliases, null_keys), "left")
    return joined.select(*columns, F.coalesce(F.col("_seq_in"), F.col(_PREV)).alias(out))


def newest_two(df: DataFrame, key: str, time: str, newest: str = "newest",
               previous: str = "previous") -> DataFrame:
    """Per key, the largest and second-largest distinct values of ``time``.

    ``previous`` is null when the key has a single distinct value.  ``dense_rank() <= 2``
    is limited per map task before the shuffle, so a hot key moves only a few rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    top = df.select(key, time).withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= 2)
    agg = top.groupBy(key).agg(F.max(time).alias(newest), F.min(time).alias("_lo"))
    return agg.select(key, newest,
                      F.when(F.col("_lo") < F.col(newest), F.col("_lo")).alias(previous))


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                       bucket_size: int, null_keys: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` on rows of the same key strictly before this row in ``order``.

    ``order`` is a unique, numeric sequence (such as an arrival number); rows are
    bucketed by ``order // bucket_size`` so a hot key spreads over many tasks, and the
    maximum of all earlier buckets of the key comes from a per-bucket table.
    """
    x = df.withColumn(_B, _bucket(order, bucket_size))
    w = (Window.partitionBy(*keys, _B).orderBy(F.col(order).asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("_seq_in", F.max(value).over(w))
    aliases = _key_aliases(keys)
    wb = Window.partitionBy(*aliases).orderBy("_seq_rb").rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.withColumn(_B, _bucket(order, bucket_size)).groupBy(*keys, _B).agg(F.max(value).alias("_seq_bm"))
             .select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)], F.col(_B).alias("_seq_rb"), "_seq_bm")
             .withColumn("_seq_carry", F.max("_seq_bm").over(wb)).drop("_seq_bm"))
    return (x.join(carry, _bucket_on(keys, aliases, null_keys), "left")
            .select(*df.columns, F.greatest("_seq_in", "_seq_carry").alias(out)))
