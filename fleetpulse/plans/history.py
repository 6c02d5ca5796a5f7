"""Each vehicle's reports as a time sequence: gaps, trips, runs and distances.

Everything here orders one vehicle's reports in time.  The ordering work goes
through ``fleetpulse.operators.sequence``, which partitions by vehicle *and*
time bucket, so a tracker id shared by many devices does not end up in one task.
Repeated copies of a report are removed first (distinct tuples), which also
makes every gap strictly positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.geo import haversine_km
from fleetpulse.functions.predicates import ACTIVE_FLAG, INACTIVE_FLAG
from fleetpulse.functions.timecols import MINUTE_MS, floor_ms, ms_to_timestamp
from fleetpulse.operators.latest import latest_by
from fleetpulse.operators.sequence import BUCKET, fill_forward, newest_two, split_hot_keys, with_previous
from fleetpulse.plans.fleet import HORIZON_MS

# Silence that ends a trip, in milliseconds (ten minutes).
TRIP_BREAK_MS = 600_000
# Gap above which a report gap counts as long, in milliseconds.
LONG_GAP_MS = 60_000
# Lower bounds of the report-gap histogram buckets, in milliseconds.
GAP_BUCKETS_MS = (0, 5_000, 15_000, 30_000, 60_000, 300_000, 3_600_000)


def distinct_times(active: DataFrame) -> DataFrame:
    """Distinct (id, lastupdate) pairs."""
    return active.select("id", "lastupdate").distinct()


def report_gaps(active: DataFrame) -> DataFrame:
    """Every gap between consecutive distinct report times of a vehicle: id, lastupdate, gap_ms."""
    seq = with_previous(split_hot_keys(active.select("id", "lastupdate"), ["id"], "lastupdate"),
                        ["id"], ["lastupdate"], ["lastupdate"], "lastupdate",
                        distinct=True)
    return seq.where(F.col("prev_lastupdate").isNotNull()).select(
        "id", "lastupdate", (F.col("lastupdate") - F.col("prev_lastupdate")).alias("gap_ms"))


def report_history(active: DataFrame) -> DataFrame:
    """Per vehicle, its distinct report times as one ascending array.

    The answer is one row per vehicle, so a vehicle's whole history meets in one
    row by definition; duplicates are removed before the rows are gathered.
    """
    return distinct_times(active).groupBy("id").agg(F.sort_array(F.collect_list("lastupdate")).alias("times"))


def last_report_gap(active: DataFrame) -> DataFrame:
    """Per vehicle: newest and second-newest distinct times and their difference."""
    two = newest_two(active, "id", "lastupdate")
    return two.select("id", "newest", "previous", (F.col("newest") - F.col("previous")).alias("gap_ms"))


def avg_report_interval_all(active: DataFrame) -> DataFrame:
    """One row: vehicles, vehicles with a gap, and the mean last gap over all of them."""
    two = newest_two(active, "id", "lastupdate")
    gap = F.col("newest") - F.col("previous")
    return two.agg(F.count(F.lit(1)).alias("vehicles"), F.count(gap).alias("vehicles_with_gap"),
                   F.avg(gap.cast("double")).alias("average_time_between_reports"))


def report_gap_stats(active: DataFrame, long_gap_ms: int = LONG_GAP_MS) -> DataFrame:
    """Per vehicle with at least one gap: count, mean, min, max and long gaps."""
    g = F.col("gap_ms")
    return report_gaps(active).groupBy("id").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg(g.cast("double")).alias("avg_gap_ms"),
        F.min(g).alias("min_gap_ms"), F.max(g).alias("max_gap_ms"),
        F.count(F.when(g > long_gap_ms, 1)).alias("long_gaps"))


def report_gap_histogram(active: DataFrame, bounds: tuple[int, ...] = GAP_BUCKETS_MS) -> DataFrame:
    """Fleet-wide count of gaps per bucket; every bucket is present, empty ones with 0."""
    g = F.col("gap_ms")
    bucket = F.lit(bounds[0]).cast("bigint")
    for b in bounds[1:]:
        bucket = F.when(g >= b, F.lit(b).cast("bigint")).otherwise(bucket)
    counts = report_gaps(active).groupBy(bucket.alias("bucket_start_ms")).agg(F.count(F.lit(1)).alias("gaps"))
    spark = active.sparkSession
    all_buckets = spark.createDataFrame([(b,) for b in bounds], "bucket_start_ms bigint")
    return (all_buckets.join(F.broadcast(counts), "bucket_start_ms", "left")
            .select("bucket_start_ms", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps")))


def vehicle_trips(active: DataFrame, break_ms: int = TRIP_BREAK_MS) -> DataFrame:
    """Trips: runs of a vehicle's distinct report times without a silence above ``break_ms``.

    One row per trip with its first and last time, the number of distinct times and
    the stop reported at each end (ties at one time: largest stop).
    """
    reports = split_hot_keys(active.select("id", "lastupdate", "laststopid"), ["id"], "lastupdate")
    times = latest_by(reports, ["id", "lastupdate", BUCKET], [], ["laststopid"])
    seq = with_previous(times, ["id"], ["lastupdate"], ["lastupdate"], "lastupdate")
    starts = seq.withColumn("_start", F.when(
        F.col("prev_lastupdate").isNull() | (F.col("lastupdate") - F.col("prev_lastupdate") > break_ms),
        F.col("lastupdate")))
    labelled = fill_forward(starts, ["id"], ["lastupdate"], "lastupdate", "_start", "trip_start")
    return labelled.groupBy("id", "trip_start").agg(
        F.max("lastupdate").alias("trip_end"), F.count(F.lit(1)).alias("reports"),
        F.min(F.struct("lastupdate", "laststopid")).getField("laststopid").alias("first_stop"),
        F.max(F.struct("lastupdate", "laststopid")).getField("laststopid").alias("last_stop"))


def hourly_trips(times: DataFrame, break_ms: int = TRIP_BREAK_MS) -> DataFrame:
    """Trips inside each (id, hour) of distinct report times: id, hour, trip_start, trip_end, reports."""
    pieces = times.select("id", "hour", F.col("lastupdate").alias("trip_start"), F.col("lastupdate").alias("trip_end"),
                          F.lit(1).cast("long").alias("reports"))
    return _joined_trips(pieces, ["id", "hour"], break_ms)


def join_trips(pieces: DataFrame, break_ms: int = TRIP_BREAK_MS) -> DataFrame:
    """Whole trips from each vehicle's pieces, which don't overlap: id, trip_start, trip_end, reports."""
    return _joined_trips(pieces, ["id"], break_ms)


def _joined_trips(pieces: DataFrame, keys: list[str], break_ms: int) -> DataFrame:
    seq = with_previous(split_hot_keys(pieces, keys, "trip_start"), keys, ["trip_start"], ["trip_end"], "trip_start")
    goes_on = F.col("trip_start") - F.col("prev_trip_end") <= break_ms
    marked = seq.withColumn("_start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("trip_start")))
    return (fill_forward(marked, keys, ["trip_start"], "trip_start", "_start", "_first").groupBy(*keys, "_first")
            .agg(F.max("trip_end").alias("trip_end"), F.sum("reports").alias("reports"))
            .select(*keys, F.col("_first").alias("trip_start"), "trip_end", "reports"))


def inactive_transitions(reports: DataFrame) -> DataFrame:
    """Each change from active to inactive: last active time and first inactive time.

    ``reports`` holds id, lastupdate and the raw ``isinactive`` flag; only the exact
    spellings "false" and "true" count.
    """
    states = (reports.where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
                            & F.col("isinactive").isin(ACTIVE_FLAG, INACTIVE_FLAG))
              .select("id", "lastupdate", (F.col("isinactive") == INACTIVE_FLAG).cast("int").alias("state")))
    seq = with_previous(split_hot_keys(states, ["id"], "lastupdate"), ["id"], ["lastupdate", "state"], ["lastupdate", "state"], "lastupdate", distinct=True)
    return seq.where((F.col("state") == 1) & (F.col("prev_state") == 0)).select(
        "id", F.col("prev_lastupdate").alias("last_active"), F.col("lastupdate").alias("first_inactive"))


def course_assignments(active: DataFrame) -> DataFrame:
    """Periods in which a vehicle served one (line, course): maximal runs of equal pairs."""
    order = ["lastupdate", "lineid", "course"]
    triples = split_hot_keys(active.select(*order, "id"), ["id"], "lastupdate")
    seq = with_previous(triples, ["id"], order, ["lastupdate", "lineid", "course"], "lastupdate", distinct=True)
    changed = (F.col("prev_lastupdate").isNull() | ~F.col("lineid").eqNullSafe(F.col("prev_lineid"))
               | ~F.col("course").eqNullSafe(F.col("prev_course")))
    marked = seq.withColumn("_start", F.when(changed, F.struct(*[F.col(c).alias(c) for c in order])))
    labelled = fill_forward(marked, ["id"], order, "lastupdate", "_start", "_run")
    return labelled.groupBy("id", "_run").agg(
        F.max("lastupdate").alias("valid_to"), F.count(F.lit(1)).alias("reports")).select(
        "id", F.col("_run.lastupdate").alias("valid_from"), F.col("_run.lineid").alias("lineid"),
        F.col("_run.course").alias("course"), "valid_to", "reports")


def runs_cut_short(active: DataFrame, break_ms: int = TRIP_BREAK_MS) -> DataFrame:
    """Runs that ended before their terminus: id, started_at, lineid, course, finalstopid, ended_at, ended_stop.

    A run is a maximal sequence of a vehicle's reports with one line, course and terminus
    and no silence above ``break_ms``.  It is cut short when it passed at least two stops
    and never the terminus.  Runs whose last report is at most ``break_ms`` older than the
    newest report of all may still go on and are left out.
    """
    service = ["lineid", "course", "finalstopid"]
    order = ["lastupdate", *service, "laststopid"]
    entries = active.select("id", *order).dropna()
    seq = with_previous(split_hot_keys(entries, ["id"], "lastupdate"), ["id"], order, ["lastupdate", *service], "lastupdate", distinct=True)
    starts = F.col("prev_lastupdate").isNull() | (F.col("lastupdate") - F.col("prev_lastupdate") > break_ms)
    for c in service:
        starts = starts | (F.col(c) != F.col(f"prev_{c}"))
    marked = seq.withColumn("_start", F.when(starts, F.struct(*order)))
    runs = fill_forward(marked, ["id"], order, "lastupdate", "_start", "_run").groupBy("id", "_run").agg(
        F.max(F.struct("lastupdate", "laststopid")).alias("_end"), F.min("laststopid").alias("_low"),
        F.max("laststopid").alias("_high"), F.max(F.col("laststopid") == F.col("finalstopid")).alias("_arrived"))
    newest = entries.agg(F.max("lastupdate")).scalar()
    return (runs.where(~F.col("_arrived") & (F.col("_low") < F.col("_high"))
                       & (F.col("_end.lastupdate") < newest - F.lit(break_ms)))
            .select("id", F.col("_run.lastupdate").alias("started_at"), *[F.col(f"_run.{c}").alias(c) for c in service],
                    F.col("_end.lastupdate").alias("ended_at"), F.col("_end.laststopid").alias("ended_stop")))


def vehicle_distance_travelled(active: DataFrame) -> DataFrame:
    """Per vehicle: number of distinct positions and great-circle distance along them (km)."""
    order = ["lastupdate", "lat", "lng"]
    points = active.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("id", *order)
    seq = with_previous(split_hot_keys(points, ["id"], "lastupdate"), ["id"], order, ["lat", "lng"], "lastupdate", distinct=True)
    step = haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng"))
    return seq.groupBy("id").agg(F.count(F.lit(1)).alias("points"),
                                 F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"))


def avg_current_delay_series(active: DataFrame, horizon_ms: int = HORIZON_MS,
                             step_ms: int = MINUTE_MS) -> DataFrame:
    """The fleet's mean current delay evaluated at every minute boundary.

    A report at time t is inside the horizon of boundary m when m - horizon < t <= m,
    so it belongs to exactly horizon / step boundaries; each report is copied to
    those (a fixed, small fan-out) and the newest report per (boundary, vehicle)
    gives the vehicle's current delay there.
    """
    if horizon_ms % step_ms:
        raise ValueError("horizon_ms must be a multiple of step_ms")
    copies = horizon_ms // step_ms
    first = (F.ceil(F.col("lastupdate") / F.lit(step_ms)) * F.lit(step_ms)).cast("bigint")
    spread = active.select("id", "lastupdate", "delay", F.explode(
        F.sequence(first, first + F.lit((copies - 1) * step_ms), F.lit(step_ms).cast("bigint"))).alias("m"))
    state = latest_by(spread, ["m", "id"], ["lastupdate"], ["delay"])
    return state.groupBy("m").agg(F.count(F.lit(1)).alias("vehicles"),
                                  F.avg("delay").alias("average_delay")).select(
        ms_to_timestamp("m").alias("minute"), "vehicles", "average_delay")


def live_delay_backtest(messages: DataFrame, reports: DataFrame, horizon_ms: int = HORIZON_MS,
                        step_ms: int = MINUTE_MS) -> DataFrame:
    """The mean delay a live display showed at every minute, beside its value once late reports are in.

    The clock runs over ``received_at`` of all ``messages``.  At minute m the live view has
    the active ``reports`` received by then and newer than m - ``horizon_ms``; the settled
    view has those of the horizon up to m, whenever received.  In each view a vehicle counts
    with its newest report.  Minutes without vehicles have counts of 0 and null delays.
    """
    step = F.lit(step_ms).cast("bigint")
    received = F.ceil(F.unix_micros("received_at") / F.lit(1000 * step_ms)) * step
    first = messages.agg(F.min(received)).scalar()
    last = messages.agg(floor_ms(F.max(F.unix_millis("received_at")), step_ms)).scalar()
    minutes = messages.sparkSession.range(1).select(first.alias("low"), last.alias("high")).where("low <= high").select(
        F.explode(F.sequence("low", "high", step)).alias("m"))

    # A time past the clock's end counts as the minute after it, which keeps every span inside the clock.
    bounded = reports.select("id", "lastupdate", "delay", received.alias("_received"), first.alias("_first"), last.alias("_last")).withColumn(
        "_t", F.least(F.greatest("lastupdate", F.col("_first") - F.lit(horizon_ms)), F.col("_last") + step))
    spans = bounded.select(
        "id", "lastupdate", "delay", F.least(floor_ms(F.col("_t") + F.lit(horizon_ms - 1), step_ms), "_last").alias("_high"),
        F.explode(F.array(F.struct(F.lit(False).alias("settled"), F.col("_received").alias("low")),
                          F.struct(F.lit(True).alias("settled"), F.greatest("_first", floor_ms(F.col("_t") + F.lit(step_ms - 1), step_ms)).alias("low")))).alias("_view"))
    views = spans.select("id", "lastupdate", "delay", "_view.settled", F.explode(
        F.when(F.col("_view.low") <= F.col("_high"), F.sequence("_view.low", "_high", step))).alias("m"))
    state, settled = latest_by(views, ["m", "settled", "id"], ["lastupdate"], ["delay"]), F.col("settled")
    found = state.groupBy("m").agg(
        F.count(F.when(~settled, 1)).alias("live"), F.avg(F.when(~settled, F.col("delay"))).alias("live_average_delay"),
        F.count(F.when(settled, 1)).alias("later"), F.avg(F.when(settled, F.col("delay"))).alias("settled_average_delay"))
    return minutes.join(found, "m", "left").select(
        ms_to_timestamp("m").alias("minute"), F.coalesce("live", F.lit(0)).alias("live_vehicles"), "live_average_delay",
        F.coalesce("later", F.lit(0)).alias("settled_vehicles"), "settled_average_delay")
