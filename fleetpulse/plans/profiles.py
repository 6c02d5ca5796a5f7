"""Delay and fleet-size profiles over time and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import HOUR_MS, floor_ms, ms_to_timestamp
from fleetpulse.schema import ATTRIBUTE_FIELDS

# Width of the fleet-size windows, in milliseconds (five minutes).
FLEET_WINDOW_MS = 300_000
# Percentiles reported per line.
PERCENTILES = (50, 90, 99)


def distinct_reports(active: DataFrame) -> DataFrame:
    """Active reports with repeated copies removed (equal in every attribute field)."""
    return active.select(*ATTRIBUTE_FIELDS).distinct()


def line_delay_hourly(reports: DataFrame) -> DataFrame:
    """Per (line, UTC hour of report time): reports, vehicles, mean and max delay, delayed share."""
    d = F.col("delay")
    hourly = reports.withColumn("hour", ms_to_timestamp(floor_ms("lastupdate", HOUR_MS)))
    return hourly.groupBy("lineid", "hour").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles"),
        F.avg(d).alias("avg_delay"), F.max(d).alias("max_delay"),
        F.try_divide(F.count(F.when(d > 0, 1)).cast("double"), F.count(d).cast("double")).alias("delayed_share"))


def delay_percentiles_by_line(values: DataFrame, percentiles: tuple[int, ...] = PERCENTILES) -> DataFrame:
    """Exact nearest-rank delay percentiles per line.

    The p-th percentile is the smallest delay d with at least p% of values <= d.
    Values are first counted per (line, delay); cumulative counts then run over one
    row per distinct delay of a line, so a busy line never gathers its reports in
    one task.
    """
    hist = values.where(F.col("delay").isNotNull()).groupBy("lineid", "delay").agg(F.count(F.lit(1)).alias("c"))
    by_line = Window.partitionBy("lineid")
    running = by_line.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(running)).withColumn("n", F.sum("c").over(by_line))
    return hist.groupBy("lineid").agg(
        F.max("n").cast("bigint").alias("reports"),
        *[F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("delay"))).alias(f"p{p}") for p in percentiles])


def approx_delay_percentiles_by_line(values: DataFrame, percentiles: tuple[int, ...] = PERCENTILES,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles per line from a mergeable quantile sketch.

    Rank error is at most n / ``accuracy``; each group's sketch has bounded size.
    """
    d = values.where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [p / 100.0 for p in percentiles], accuracy)
    agg = d.groupBy("lineid").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
    return agg.select("lineid", "reports", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percentiles)])


def distinct_vehicles_per_window(active: DataFrame, width_ms: int = FLEET_WINDOW_MS) -> DataFrame:
    """Per window of report time: distinct vehicles and active rows."""
    ws = floor_ms("lastupdate", width_ms).alias("_ws")
    return active.select(ws, "id").groupBy("_ws").agg(
        F.count_distinct("id").alias("vehicles"), F.count(F.lit(1)).alias("reports")).select(
        ms_to_timestamp("_ws").alias("window_start"), "vehicles", "reports")


def approx_distinct_vehicles_per_window(active: DataFrame, width_ms: int = FLEET_WINDOW_MS,
                                        rsd: float = 0.01) -> DataFrame:
    """Per window of report time: HyperLogLog++ estimate of distinct vehicles."""
    ws = floor_ms("lastupdate", width_ms).alias("_ws")
    return active.select(ws, "id").groupBy("_ws").agg(F.approx_count_distinct("id", rsd).alias("approx_vehicles")).select(
        ms_to_timestamp("_ws").alias("window_start"), "approx_vehicles")
