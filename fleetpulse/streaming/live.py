"""The live jobs.

Every ``*_stream`` function takes a streaming DataFrame of raw feed messages
(``msg_id``, ``received_at``, ``value``), an output folder and a checkpoint
folder on shared storage, and starts a ``StreamingQuery``.  ``trigger`` defaults
to a micro-batch every ten seconds; pass ``REPLAY`` to process what is available
and stop.  Readers named ``read_*`` turn a job's output folder into its result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.predicates import heads_north, is_active, is_delayed
from fleetpulse.functions.timecols import floor_ms, ms_to_date, ms_to_timestamp
from fleetpulse.operators.latest import latest_by
from fleetpulse.operators.sequence import newest_two, with_previous
from fleetpulse.plans import fleet, history, stops
from fleetpulse.plans.history import TRIP_BREAK_MS
from fleetpulse.plans.quality import invalid_messages
from fleetpulse.schema import ATTRIBUTE_FIELDS
from fleetpulse.sources.capture import capture_line
from fleetpulse.sources.decode import decode_messages
from fleetpulse.streaming.sinks import (
    ChangelogWriter,
    HourlyWriter,
    SnapshotWriter,
    latest_snapshot_id,
    read_changelog,
    read_hours,
    read_latest_snapshot,
)

LIVE = {"processingTime": "10 seconds"}
REPLAY = {"availableNow": True}
# Width of the line-delay windows, in milliseconds (ten minutes).
LINE_WINDOW_MS = 600_000


def decoded_stream(feed: DataFrame, fields: list[str] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed messages decoded into flat report columns (undecodable ones give nulls)."""
    return decode_messages(feed, keep=list(keep), fields=fields)


def active_stream(feed: DataFrame, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Active reports of the feed with the chosen fields."""
    need = list(dict.fromkeys([*fields, "id", "lastupdate", "isinactive"]))
    return decoded_stream(feed, need, keep).where(is_active()).select(*keep, *fields)


def console_sink(result: DataFrame, output_mode: str, checkpoint: str, trigger: dict = LIVE,
                 rows: int = 1000, name: str | None = None) -> StreamingQuery:
    """Print a result stream on every trigger: untruncated, up to ``rows`` rows per batch.

    For watching a job by eye; durable results go through the file, snapshot and
    changelog sinks.
    """
    writer = (result.writeStream.format("console").outputMode(output_mode)
              .option("truncate", False).option("numRows", rows))
    return _start(writer, checkpoint, trigger, name)


def _start(writer, checkpoint: str, trigger: dict, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------- append-only results

def northbound_stream(feed: DataFrame, out: str, checkpoint: str, lateness_ms: int = fleet.HORIZON_MS,
                      trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """Emit each distinct active northbound (id, bearing, lastupdate) once, as it arrives.

    Deduplication state is kept until the watermark (newest report time seen minus
    the lateness allowance) passes a report's time; reports later than that may be
    dropped.  Spark treats an event time equal to the watermark as late, so the delay
    is one millisecond longer than the allowance to keep a report exactly at it.
    """
    rows = (active_stream(feed, ["id", "bearing", "lastupdate"]).where(heads_north("bearing"))
            .withColumn("event_time", ms_to_timestamp("lastupdate"))
            .withWatermark("event_time", f"{lateness_ms + 1} milliseconds")
            .dropDuplicates(["id", "bearing", "lastupdate", "event_time"])
            .drop("event_time"))
    writer = rows.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, trigger, name)


def capture_archive_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE,
                           name: str | None = None) -> StreamingQuery:
    """Archive every raw message, unchanged, as capture-format JSON lines under ``out``."""
    lines = feed.select(capture_line("value").alias("value"))
    writer = lines.writeStream.format("text").option("path", out).outputMode("append")
    return _start(writer, checkpoint, trigger, name)


def report_landing_stream(feed: DataFrame, table: str, quarantine: str, checkpoint: str,
                          trigger: dict = LIVE) -> list[StreamingQuery]:
    """Land each distinct report once into ``table`` (partitioned by report date); quarantine the rest.

    Distinct reports are tracked in the state store, keyed by every attribute field,
    so a report repeated in any later micro-batch, or after a restart, lands once.
    """
    reports = (decoded_stream(feed).where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull())
               .dropDuplicates(ATTRIBUTE_FIELDS).withColumn("report_date", ms_to_date("lastupdate")))
    land = (reports.writeStream.format("parquet").option("path", table).partitionBy("report_date")
            .outputMode("append"))
    rejects = invalid_messages(feed).writeStream.format("parquet").option("path", quarantine).outputMode("append")
    return [_start(land, f"{checkpoint}/landing", trigger, None),
            _start(rejects, f"{checkpoint}/quarantine", trigger, None)]


# ---------------------------------------------------------------- whole-result snapshots

def _snapshot_stream(state: DataFrame, out: str, checkpoint: str, trigger: dict, name: str | None,
                     transform=None) -> StreamingQuery:
    writer = state.writeStream.outputMode("complete").foreachBatch(SnapshotWriter(out, transform))
    return _start(writer, checkpoint, trigger, name)


def train_last_stop_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE,
                           name: str | None = None) -> StreamingQuery:
    """Each train's newest report time and stop since start; the whole table every trigger."""
    state = fleet.train_last_stop(active_stream(feed, ["id", "vtype", "laststopid", "lastupdate"]))
    return _snapshot_stream(state, out, checkpoint, trigger, name)


def most_delayed_stream(feed: DataFrame, out: str, checkpoint: str, k: int = 5, trigger: dict = LIVE,
                        name: str | None = None) -> StreamingQuery:
    """Ranking of the ``k`` vehicles with the largest positive newest delay, revised every trigger."""
    state = fleet.most_delayed(active_stream(feed, ["id", "delay", "lastupdate"]), k)
    return _snapshot_stream(state, out, checkpoint, trigger, name)


def recently_delayed_stream(feed: DataFrame, out: str, checkpoint: str, horizon_ms: int = fleet.HORIZON_MS,
                            k: int = 5, trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """Top ``k`` recently delayed vehicles, with the horizon re-anchored on every micro-batch."""
    state = fleet.delay_recency(active_stream(feed, ["id", "delay", "lastupdate"]))

    def step(snapshot: DataFrame) -> DataFrame:
        return fleet.recently_delayed_of(snapshot, fleet.data_now(snapshot, "last_seen"), horizon_ms, k)

    return _snapshot_stream(state, out, checkpoint, trigger, name, step)


def recently_delayed_clock_stream(feed: DataFrame, out: str, checkpoint: str,
                                  horizon_ms: int = fleet.HORIZON_MS, k: int = 5, start_ms: int | None = None,
                                  trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """Recently delayed vehicles with a cutoff fixed by the wall clock when the job starts.

    Reports at or before ``start_ms - horizon_ms`` never count, however new the feed
    becomes; this is the behaviour of a cutoff computed once at plan time.
    """
    cutoff = (int(time.time() * 1000) if start_ms is None else start_ms) - horizon_ms
    rows = active_stream(feed, ["id", "delay", "lastupdate"])
    kept = rows.where((F.col("lastupdate") > F.lit(cutoff)) & is_delayed("delay"))
    state = kept.groupBy("id").agg(F.max("lastupdate").alias("lastupdate"))
    ranking = state.orderBy(F.col("lastupdate").desc(), F.col("id").asc()).limit(k)
    return _snapshot_stream(ranking, out, checkpoint, trigger, name)


def avg_current_delay_stream(feed: DataFrame, out: str, checkpoint: str, horizon_ms: int = fleet.HORIZON_MS,
                             trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """The fleet's mean current delay over the horizon, recomputed from the state every trigger."""
    state = fleet.current_delay(active_stream(feed, ["id", "delay", "lastupdate"]))

    def step(snapshot: DataFrame) -> DataFrame:
        return fleet.avg_current_delay_of(snapshot, fleet.data_now(snapshot), horizon_ms)

    return _snapshot_stream(state, out, checkpoint, trigger, name, step)


class _NewestTwoMerge:
    """Keeps the two newest distinct report times per vehicle in per-batch snapshot files.

    Batch N reads the newest committed state below N, merges the batch's times,
    writes ``state/batch=N`` and the fleet result ``result/batch=N``.  Reading only
    committed snapshots below N makes a retried batch produce the same files.
    """

    def __init__(self, out: str, k: int):
        self.state = SnapshotWriter(f"{out}/state")
        self.result = SnapshotWriter(f"{out}/result")
        self.state_path = f"{out}/state"
        self.k = k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        times = batch.select("id", "lastupdate")
        prev = latest_snapshot_id(spark, self.state_path, below=batch_id)
        if prev is not None:
            old = spark.read.parquet(f"{self.state_path}/batch={prev}")
            times = times.unionByName(old.select("id", F.explode(F.array_compact(
                F.array("newest", "previous"))).alias("lastupdate")))
        two = newest_two(times, "id", "lastupdate")
        self.state(two, batch_id)
        merged = spark.read.parquet(f"{self.state_path}/batch={batch_id}")
        self.result(fleet.avg_report_interval_of(merged, self.k), batch_id)


def avg_report_interval_stream(feed: DataFrame, out: str, checkpoint: str, k: int = 10,
                               trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """Mean gap between the last two distinct report times of the ``k`` most recent vehicles."""
    rows = active_stream(feed, ["id", "lastupdate"])
    writer = rows.writeStream.outputMode("append").foreachBatch(_NewestTwoMerge(out, k))
    return _start(writer, checkpoint, trigger, name)


def read_snapshot(spark: SparkSession, out: str, empty: DataFrame) -> DataFrame:
    """The newest whole result written by a snapshot job."""
    return read_latest_snapshot(spark, out, empty)


# ---------------------------------------------------------------- keyed tables (changelogs)

STATE_FIELDS = ["delay", "laststopid", "lineid", "bearing", "lat", "lng"]


def _fold_vehicle_state(log: DataFrame) -> DataFrame:
    return latest_by(log, ["id"], ["lastupdate", "msg_id"], [*STATE_FIELDS, "batch_id"]).select(*log.columns)


def vehicle_state_upsert_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE,
                                name: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Keep each vehicle's newest active report (ties: largest msg_id); changed vehicles per batch."""
    rows = active_stream(feed, ["id", "lastupdate", *STATE_FIELDS], keep=("msg_id",))
    state = latest_by(rows, ["id"], ["lastupdate", "msg_id"], STATE_FIELDS)
    sink = ChangelogWriter(out, _fold_vehicle_state, compact_every)
    writer = state.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger, name)


def read_vehicle_state(spark: SparkSession, out: str) -> DataFrame:
    """The current vehicle-state table: newest row per vehicle over the changelog."""
    empty = spark.createDataFrame([], "id string, lastupdate bigint, msg_id bigint, delay double, "
                                      "laststopid int, lineid int, bearing double, lat double, lng double")
    log = read_changelog(spark, out, empty)
    return latest_by(log, ["id"], ["lastupdate", "msg_id"], STATE_FIELDS).select(
        "id", "msg_id", "lastupdate", *STATE_FIELDS)


_WINDOW_VALUES = ["reports", "vehicles", "delay_sum", "delay_n"]


def _fold_line_windows(log: DataFrame) -> DataFrame:
    return latest_by(log, ["_ws", "lineid"], ["batch_id"], _WINDOW_VALUES).select(*log.columns)


def line_delay_windows_stream(feed: DataFrame, out: str, checkpoint: str, width_ms: int = LINE_WINDOW_MS,
                              trigger: dict = LIVE, name: str | None = None,
                              compact_every: int = 100) -> StreamingQuery:
    """Per (report-time window, line): distinct reports, distinct vehicles and delay sums.

    Two deduplications feed one aggregate: distinct reports count as reports and
    carry their delay; the first report of a vehicle in a (window, line) counts it
    once.  No report is dropped for lateness, so windows stay open.
    """
    reports = active_stream(feed, ATTRIBUTE_FIELDS).withColumn("_ws", floor_ms("lastupdate", width_ms))
    counted = reports.dropDuplicates(ATTRIBUTE_FIELDS).select(
        "_ws", "lineid", F.lit(1).alias("_r"), F.lit(0).alias("_v"), "delay")
    vehicles = reports.select("_ws", "lineid", "id").dropDuplicates(["_ws", "lineid", "id"]).select(
        "_ws", "lineid", F.lit(0).alias("_r"), F.lit(1).alias("_v"), F.lit(None).cast("double").alias("delay"))
    state = counted.unionByName(vehicles).groupBy("_ws", "lineid").agg(
        F.sum("_r").alias("reports"), F.sum("_v").alias("vehicles"),
        F.sum("delay").alias("delay_sum"), F.count("delay").alias("delay_n"))
    sink = ChangelogWriter(out, _fold_line_windows, compact_every)
    writer = state.writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger, name)


def read_line_delay_windows(spark: SparkSession, out: str) -> DataFrame:
    """Current per (window, line) table: newest changelog row per key."""
    empty = spark.createDataFrame([], "_ws bigint, lineid int, reports bigint, vehicles bigint, "
                                      "delay_sum double, delay_n bigint")
    log = read_changelog(spark, out, empty)
    cur = latest_by(log, ["_ws", "lineid"], ["batch_id"], _WINDOW_VALUES)
    return cur.select(ms_to_timestamp("_ws").alias("window_start"), "lineid",
                      F.col("reports").cast("bigint").alias("reports"),
                      F.col("vehicles").cast("bigint").alias("vehicles"),
                      F.when(F.col("delay_n") > 0, F.col("delay_sum") / F.col("delay_n")).alias("avg_delay"))


def vehicle_trips_stream(feed: DataFrame, out: str, checkpoint: str, break_ms: int = TRIP_BREAK_MS,
                         trigger: dict = LIVE, name: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Split each vehicle's distinct active report times into trips at silences above ``break_ms``.

    Every batch brings the trips inside the hours that it touches up to date; reading joins trips that
    go on from one hour to the next, so a late time that bridges two trips merges them.
    """
    def trips(times: DataFrame) -> DataFrame:
        return history.hourly_trips(times, break_ms)

    writer = active_stream(feed, ["id", "lastupdate"]).writeStream.foreachBatch(HourlyWriter(out, trips, compact_every))
    return _start(writer, checkpoint, trigger, name)


def read_vehicle_trips(spark: SparkSession, out: str, break_ms: int = TRIP_BREAK_MS) -> DataFrame:
    """Current trips: id, trip_start, trip_end, reports."""
    empty = spark.createDataFrame([], "id string, hour long, trip_start long, trip_end long, reports long")
    return history.join_trips(read_hours(spark, out, empty), break_ms)


def stop_arrivals_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict = LIVE,
                         name: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Keep the arrivals of all vehicles at stops up to date, for headways and each vehicle's last stop.

    Every batch finds the stop changes inside the hours that it touches anew, so a late report corrects
    its vehicle's arrivals; reading orders them by vehicle and by stop, which corrects headways too.
    """
    rows = active_stream(feed, ["id", "lastupdate", "laststopid", "lineid"]).where(F.col("laststopid").isNotNull())
    writer = rows.writeStream.foreachBatch(HourlyWriter(out, stops.hourly_stop_changes, compact_every))
    return _start(writer, checkpoint, trigger, name)


def _stop_changes(spark: SparkSession, out: str) -> DataFrame:
    return read_hours(spark, out, spark.createDataFrame([], "id string, hour long, lastupdate long, laststopid int, lineid int"))


def read_stop_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Current arrivals: id, arrived_at, laststopid, lineid, headway_ms."""
    return stops.arrivals_with_headways(_stop_changes(spark, out))


def read_last_stops(spark: SparkSession, out: str) -> DataFrame:
    """Each vehicle's last stop and when it arrived there: id, laststopid, lineid, arrived_at."""
    arrivals = stops.stop_arrivals(_stop_changes(spark, out))
    return latest_by(arrivals, ["id"], ["arrived_at", "laststopid", "lineid"], []).select("id", "laststopid", "lineid", "arrived_at")


# ---------------------------------------------------------------- alerts

def clock_ticks(spark: SparkSession) -> DataFrame:
    """A feed without messages that tells the time every second."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.select(F.lit(None).cast("long").alias("msg_id"), F.col("timestamp").alias("received_at"),
                        F.lit(None).cast("string").alias("value"))


class _SilenceWatch:
    """Finds vehicles that stopped reporting, by a clock that every message moves on.

    Batch N reads the newest committed state below N: the clock, and each vehicle's last arrival with
    whether its silence was alerted.  It writes ``alerts/batch_id=N`` and ``state/batch=N``, so a retried
    batch writes the same files and no alert is raised twice.
    """

    def __init__(self, out: str, threshold_ms: int):
        self.state_path = f"{out}/state"
        self.state = SnapshotWriter(self.state_path)
        self.alerts = ChangelogWriter(f"{out}/alerts")
        self.threshold = threshold_ms * 1000

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows without a vehicle only move the clock on.
        known = batch.select("id", "at", F.lit(False).alias("alerted"))
        before = latest_snapshot_id(spark, self.state_path, below=batch_id)
        if before is not None:
            known = known.union(spark.read.parquet(f"{self.state_path}/batch={before}"))
        known = known.groupBy("id", "at").agg(F.max("alerted").alias("alerted")).persist()
        try:
            now = known.agg(F.max("at")).first()[0]
            seen = known.where(F.col("id").isNotNull())
            last = seen.groupBy("id").agg(F.max(F.struct("at", "alerted")).alias("last")).select("id", "last.*")
            overdue = F.lit(now) - F.col("at") > self.threshold
            gaps = with_previous(seen, ["id"], ["at"], ["at", "alerted"], "at", self.threshold)
            ended = gaps.where((F.col("at") - F.col("prev_at") > self.threshold) & ~F.col("prev_alerted")).select("id", F.col("prev_at").alias("at"))
            due = ended.union(last.where(overdue & ~F.col("alerted")).select("id", "at"))
            self.alerts(due.select("id", F.timestamp_micros("at").alias("silent_since")), batch_id)
            clock = spark.range(1).select(F.lit(None).cast("string").alias("id"), F.lit(now).alias("at"), F.lit(False).alias("alerted"))
            self.state(last.select("id", "at", (F.col("alerted") | overdue).alias("alerted")).union(clock), batch_id)
        finally:
            known.unpersist()


def stale_vehicle_alerts_stream(feed: DataFrame, out: str, checkpoint: str, threshold_ms: int = 600_000,
                                trigger: dict = LIVE, name: str | None = None) -> StreamingQuery:
    """Alert once when an active vehicle has sent nothing for more than ``threshold_ms``.

    The clock is the newest ``received_at`` of any message, usable or not, so a stored feed raises the
    alerts that were due while it was recorded, however it is cut into batches.  For a live feed, pass
    ``feed.union(clock_ticks(spark))``: the clock then moves on when no message arrives.
    """
    rows = decoded_stream(feed, ["id", "lastupdate", "isinactive"], keep=("received_at",))
    watched = rows.select(F.when(is_active(), F.col("id")).alias("id"), F.unix_micros("received_at").alias("at")).where(F.col("at").isNotNull())
    writer = watched.writeStream.outputMode("append").foreachBatch(_SilenceWatch(out, threshold_ms))
    return _start(writer, checkpoint, trigger, name)


def read_stale_vehicle_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far: the vehicle and the arrival of its last report before the silence."""
    empty = spark.createDataFrame([], "id string, silent_since timestamp")
    return read_changelog(spark, f"{out}/alerts", empty).drop("batch_id")
