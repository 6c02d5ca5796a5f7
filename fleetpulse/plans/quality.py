"""Health of the inputs: repeated ingests, undecodable messages, lateness and skew.

Two reports are the same report when every attribute field is equal, null equal
to null (``groupBy`` semantics).  Arrival order is ``msg_id`` for feed messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import ACTIVE_FLAG
from fleetpulse.functions.timecols import epoch_ms, utc_hour
from fleetpulse.operators.sequence import running_max_before
from fleetpulse.operators.topk import top_k
from fleetpulse.schema import ATTRIBUTE_FIELDS
from fleetpulse.sources.capture import is_blank
from fleetpulse.sources.decode import attribute, decode_messages, message_problem, with_payload

# Arrival-number range that forms one bucket when ordering a vehicle's messages.
MSG_BUCKET = 100_000
# Arrival lag above which a report counts as late, in milliseconds.
LATE_MS = 60_000


def deduplicated_reports(flat: DataFrame) -> DataFrame:
    """One row per distinct report (all attribute fields), from its first ingest (smallest report_id)."""
    first = F.min(F.struct("report_id", "received_at")).alias("_first")
    return flat.groupBy(*ATTRIBUTE_FIELDS).agg(first).select(
        F.col("_first.report_id").alias("report_id"), F.col("_first.received_at").alias("received_at"),
        *ATTRIBUTE_FIELDS)


def duplicate_report_counts(flat: DataFrame) -> DataFrame:
    """Per vehicle: archive rows, distinct reports, repeated ingests and times with conflicting content."""
    per_report = flat.where(F.col("id").isNotNull()).groupBy(*ATTRIBUTE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    per_time = per_report.groupBy("id", "lastupdate").agg(F.count(F.lit(1)).alias("reports"),
                                                         F.sum("copies").alias("rows"))
    per_id = per_time.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.sum("reports").alias("reports"),
        F.count(F.when(F.col("lastupdate").isNotNull() & (F.col("reports") >= 2), 1)).alias("conflicting_times"))
    return per_id.select("id", F.col("rows").cast("bigint").alias("rows"),
                         F.col("reports").cast("bigint").alias("reports"),
                         (F.col("rows") - F.col("reports")).cast("bigint").alias("repeated"), "conflicting_times")


def decode_reports(feed: DataFrame) -> DataFrame:
    """One row per feed message: msg_id, received_at and the decoded attribute fields."""
    return decode_messages(feed, keep=["msg_id", "received_at"])


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Feed messages that yield no usable report, each with the first reason that applies."""
    parsed = with_payload(feed, out="_payload")
    reason = message_problem(F.col("value"), F.col("_payload"))
    return (parsed.select("msg_id", "received_at", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def feed_quality_hourly(feed: DataFrame) -> DataFrame:
    """Per arrival hour: messages, empty, not JSON, usable, active and repeated messages.

    A message is repeated when an earlier message (smaller msg_id) has the same text.
    First occurrences are found per (text, hour) and then per text over at most one
    row per hour, so a very common text (empty, keepalive) never gathers in one task.
    Texts are compared by their SHA-256 digest, so the texts themselves are not shuffled.
    """
    hour = utc_hour("received_at").alias("hour")
    parsed = with_payload(feed, out="_p").select(hour, "value", "_p")
    reason = message_problem(F.col("value"), F.col("_p"))
    attrs = F.col("_p.attributes")
    usable = reason.isNull()
    counts = parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_blank("value"), 1)).alias("empty"),
        F.count(F.when(reason == "not_json", 1)).alias("not_json"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(usable & (attribute(attrs, "isinactive") == ACTIVE_FLAG), 1)).alias("active"))
    per_text_hour = feed.groupBy(F.unhex(F.sha2("value", 256)).alias("digest"), hour).agg(F.count(F.lit(1)).alias("n"), F.min("msg_id").alias("first"))
    first_ever = F.min("first").over(Window.partitionBy("digest"))
    repeats = (per_text_hour.withColumn("_r", F.col("n") - F.when(F.col("first") == first_ever, 1).otherwise(0))
               .groupBy("hour").agg(F.sum("_r").cast("bigint").alias("repeated")))
    return counts.join(repeats, "hour", "left").select(
        "hour", "messages", "empty", "not_json", "usable", "active",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"))


def late_arrival_stats(flat: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Per arrival hour: rows, late rows, rows ahead of their arrival, max and mean lag (ms)."""
    lag = (epoch_ms("received_at") - F.col("lastupdate")).alias("lag")
    rows = flat.where(F.col("lastupdate").isNotNull()).select(utc_hour("received_at").alias("hour"), lag)
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(F.col("lag") > late_ms, 1)).alias("late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"), F.max("lag").alias("max_lag_ms"),
        F.avg(F.col("lag").cast("double")).alias("avg_lag_ms"))


def out_of_order_reports(decoded: DataFrame, bucket: int = MSG_BUCKET) -> DataFrame:
    """Reports that arrived after a newer report of the same vehicle, with how far behind they are."""
    reports = decoded.where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull()).select(
        "msg_id", "id", "lastupdate")
    seq = running_max_before(reports, ["id"], "msg_id", "lastupdate", "newest_before", bucket)
    return (seq.where(F.col("lastupdate") < F.col("newest_before"))
            .select("msg_id", "id", "lastupdate", "newest_before",
                    (F.col("newest_before") - F.col("lastupdate")).alias("behind_ms")))


def report_counts(flat: DataFrame) -> DataFrame:
    """Archive rows per vehicle id (rows without an id are left out)."""
    return flat.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("reports"))


def top_reporting_vehicles(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most archive rows and their share of all rows with an id."""
    counts = report_counts(flat)
    total = counts.agg(F.sum("reports")).scalar()
    return top_k(counts.select("id", "reports", (F.col("reports") / total).alias("share")), k,
                 [F.col("reports").desc(), F.col("id").asc()])


def heavy_reporting_vehicles(flat: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids holding at least ``min_share`` of all rows with an id, with their row counts.

    Counts are exact: a hash aggregate with map-side combining already reads the
    archive once and shuffles one partial count per id and task, which is as cheap
    as a sketch and has no error.
    """
    counts = report_counts(flat)
    total = counts.agg(F.sum("reports")).scalar()
    return counts.where(F.col("reports") >= total * F.lit(min_share)).select(
        "id", F.col("reports").alias("approx_reports"))
