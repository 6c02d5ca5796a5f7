"""For every row, the nearest row of another owner at the same place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.sequence import BUCKET, fill_forward, with_previous

_B = "_near_bucket"


def with_nearest_other(df: DataFrame, place: Sequence[str], owner: str, time: str, within: int,
                       out: str = "nearest", out_gap: str = "gap") -> DataFrame:
    """Add ``out`` and ``out_gap``: of the rows of other owners at the same ``place``, the owner of the latest
    one strictly earlier, at most ``within`` before, and how long before; nulls if there is none.

    Ties go to the smallest owner.  ``place``, ``owner`` and ``time`` must not be null.  Rows are never
    paired with each other.  Every time at a place keeps its two smallest owners, one of which is another
    one, and where an owner stands alone at several times in a row, the time before them.  Times are cut
    into buckets of ``within``, so a busy place spreads over many tasks; each row is history in its own
    bucket and the next.
    """
    place = list(place)
    bucket = F.floor(F.col(time) / F.lit(within))
    seen = df.select(*place, owner, time).distinct().withColumn(_B, F.explode(F.array(bucket, bucket + 1)))
    rank = F.row_number().over(Window.partitionBy(*place, _B, time).orderBy(owner))
    times = (seen.withColumn("_rank", rank).where(F.col("_rank") <= 2).groupBy(*place, _B, time)
             .agg(F.min(owner).alias("_one"), F.max(F.when(F.col("_rank") == 2, F.col(owner))).alias("_two")))
    order = Window.partitionBy(*place, _B).orderBy(time)
    last = F.lag(F.struct(F.col(time).alias("time"), "_one", "_two")).over(order)
    alone_again = F.col("_two").isNull() & F.col("_last._two").isNull() & (F.col("_one") == F.col("_last._one"))
    # The wrapper tells "nothing before" from "not the first of its kind".
    times = (times.withColumn("_last", last)
             .withColumn("_before", F.last(F.when(~F.coalesce(alone_again, F.lit(False)), F.struct(F.col("_last").alias("at"))),
                                           ignorenulls=True).over(order))
             .select(*place, _B, time, "_last", F.lag("_before").over(order).getField("at").alias("_before")))
    only_self = F.col("_last._two").isNull() & (F.col("_last._one") == F.col(owner))
    found = (df.withColumn(_B, bucket).join(times, [*place, _B, time], "left")
             .withColumn("_found", F.when(only_self, F.col("_before")).otherwise(F.col("_last"))))
    near = F.col(time) - F.col("_found.time") <= F.lit(within)
    other = F.when(F.col("_found._one") == F.col(owner), F.col("_found._two")).otherwise(F.col("_found._one"))
    return found.select(*df.columns, F.when(near, other).alias(out), F.when(near, F.col(time) - F.col("_found.time")).alias(out_gap))


def with_time_of_other(df: DataFrame, events: DataFrame, place: Sequence[str], owner: str, time: str, out: str,
                       later: bool) -> DataFrame:
    """Add ``out``: the time of the nearest row of ``events`` at the same ``place`` that has another owner.

    With ``later``, the earliest one at the row's time or after it, else the latest one strictly before;
    null if there is none, however far away.  ``place``, ``owner`` and ``time`` must not be null.  Rows are
    never paired: each time keeps its smallest and largest owner and, for an owner that stands alone at
    several times in a row, the time before them, and rows take over the last time in order.
    """
    place, sign = list(place), F.lit(-1 if later else 1)
    at = "_other_at"
    times = events.groupBy(*place, (F.col(time) * sign).alias(at)).agg(F.min(owner).alias("_one"), F.max(owner).alias("_two"))
    times = with_previous(times, place, [at], [at, "_one", "_two"], at)
    alone_again = (F.col("_one") == F.col("_two")) & (F.col("_one") == F.col("prev__one")) & (F.col("_one") == F.col("prev__two"))
    # The wrapper tells "nothing before" from "not the first of its kind".
    times = times.withColumn("_first", F.when(~F.coalesce(alone_again, F.lit(False)), F.struct(F.col(f"prev_{at}").alias("at"))))
    times = fill_forward(times, place, [at], at, "_first", "_before")
    marks = times.select(*place, at, F.lit(0 if later else 1).alias("_turn"),
                         F.struct(F.col(at).alias("at"), "_one", "_two", F.col("_before.at").alias("before")).alias("_mark"))
    asked = df.drop(BUCKET).withColumns({at: F.col(time) * sign, "_turn": F.lit(1 if later else 0)})
    rows = fill_forward(asked.unionByName(marks, allowMissingColumns=True), place, [at, "_turn"], at, "_mark", "_found")
    only_self = (F.col("_found._one") == F.col(owner)) & (F.col("_found._two") == F.col(owner))
    found = F.when(only_self, F.col("_found.before")).otherwise(F.col("_found.at"))
    return rows.where(F.col("_mark").isNull()).select(*[c for c in df.columns if c != BUCKET], (found * sign).alias(out))
