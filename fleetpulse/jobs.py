"""One function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables as ``<name>.parquet``: ``vehicle_reports``
(the decoded archive), ``past_reports`` (the thinned archive of earlier mornings), ``feed_messages`` (the live feed) and ``capture_lines``
(stored capture files, one row per line).  Each function reads what it needs
and returns a lazy DataFrame; jobs that write tables take their output folder
from ``fleetpulse.session.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import is_active
from fleetpulse.functions.timecols import utc_hour_of_day
from fleetpulse.plans import fleet, history, journeys, landing, models, profiles, quality, stops, stores
from fleetpulse.schema import STATE_FIELDS
from fleetpulse.sources.archive import active_reports, flatten_archive, read_archive
from fleetpulse.session import work_dir
from fleetpulse.sources.capture import capture_scan, read_capture_files, read_capture_lines
from fleetpulse.sources.decode import decode_messages
from fleetpulse.sources.feed import read_feed, read_feed_stream
from fleetpulse.streaming import live

# Fixed anchor used by the point-in-time examples: 2026-05-04 08:00 UTC in epoch ms.
EXAMPLE_AS_OF_MS = 1_777_881_600_000
# Start of the latest day in the archive of past mornings: 2026-05-01 00:00 UTC in epoch ms.
LATEST_MORNING_MS = 1_777_593_600_000
# When the passenger of the reachability example sets out: 2026-05-04 07:00 UTC in epoch ms.
SET_OUT_MS = 1_777_878_000_000


def _active(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    return active_reports(read_archive(spark, tables_dir), fields, keep=())


# ------------------------------------------------------------ the six questions

def northbound_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, bearing, time) of active reports heading 315-360 or 0-45 degrees."""
    return fleet.northbound_vehicles(_active(spark, tables_dir, ["id", "bearing", "lastupdate"]))


def train_last_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per train, its newest report time and the stop of that report."""
    return fleet.train_last_stop(_active(spark, tables_dir, ["id", "vtype", "laststopid", "lastupdate"]))


def most_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vehicles whose newest delay is largest and positive."""
    return fleet.most_delayed(_active(spark, tables_dir, ["id", "delay", "lastupdate"]))


def recently_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vehicles most recently delayed within 3 minutes of the newest report."""
    return fleet.recently_delayed(_active(spark, tables_dir, ["id", "delay", "lastupdate"]))


def avg_current_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current delay of vehicles seen in the last 3 minutes."""
    return fleet.avg_current_delay(_active(spark, tables_dir, ["id", "delay", "lastupdate"]))


def avg_report_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap between the last two report times of the 10 newest vehicles."""
    return fleet.avg_report_interval(_active(spark, tables_dir, ["id", "lastupdate"]))


def avg_report_interval_oldest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gap between the last two report times of the 10 stalest vehicles."""
    return fleet.avg_report_interval(_active(spark, tables_dir, ["id", "lastupdate"]), order="oldest")


def recently_delayed_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recently delayed vehicles with the horizon anchored at a fixed time."""
    return fleet.recently_delayed(_active(spark, tables_dir, ["id", "delay", "lastupdate"]),
                                  as_of=EXAMPLE_AS_OF_MS)


def avg_current_delay_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current delay with the horizon anchored at a fixed time."""
    return fleet.avg_current_delay(_active(spark, tables_dir, ["id", "delay", "lastupdate"]),
                                   as_of=EXAMPLE_AS_OF_MS)


# ------------------------------------------------------------ fleet state

def latest_vehicle_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's newest active report with all its fields."""
    active = active_reports(read_archive(spark, tables_dir), STATE_FIELDS, keep=("report_id",))
    return fleet.latest_vehicle_state(active, STATE_FIELDS)


def vehicle_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's newest active report at or before a fixed time."""
    fields = ["id", "lastupdate", "lineid", "laststopid", "delay", "bearing", "lat", "lng"]
    active = active_reports(read_archive(spark, tables_dir), fields, keep=("report_id",))
    return fleet.vehicle_state_as_of(active, EXAMPLE_AS_OF_MS, fields)


def vehicle_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest active report time per vehicle."""
    return fleet.vehicle_last_seen(_active(spark, tables_dir, ["id", "lastupdate"]))


def newest_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest active report time overall."""
    return fleet.newest_report_time(_active(spark, tables_dir, ["id", "lastupdate"]))


def avg_current_delay_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current delay per line."""
    return fleet.avg_current_delay_by_line(_active(spark, tables_dir, ["id", "lastupdate", "delay", "lineid"]))


def active_fleet_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles in service per type."""
    return fleet.active_fleet_by_type(_active(spark, tables_dir, ["id", "lastupdate", "vtype"]))


def most_delayed_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 delayed per line."""
    return fleet.most_delayed_per_line(_active(spark, tables_dir, ["id", "lastupdate", "delay", "lineid"]))


def stale_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles silent for 10-60 minutes."""
    return fleet.stale_vehicles(_active(spark, tables_dir, ["id", "lastupdate", "lineid"]))


# ------------------------------------------------------------ report sequences

def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report times per vehicle."""
    return history.report_history(_active(spark, tables_dir, ["id", "lastupdate"]))


def last_report_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last gap."""
    return history.last_report_gap(_active(spark, tables_dir, ["id", "lastupdate"]))


def avg_report_interval_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean last gap over all vehicles."""
    return history.avg_report_interval_all(_active(spark, tables_dir, ["id", "lastupdate"]))


def report_gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap statistics per vehicle."""
    return history.report_gap_stats(_active(spark, tables_dir, ["id", "lastupdate"]))


def report_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide gap histogram."""
    return history.report_gap_histogram(_active(spark, tables_dir, ["id", "lastupdate"]))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips split at 10-minute silences."""
    return history.vehicle_trips(_active(spark, tables_dir, ["id", "lastupdate", "laststopid"]))


def inactive_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active-to-inactive changes."""
    reports = flatten_archive(read_archive(spark, tables_dir), ["id", "lastupdate", "isinactive"], keep=())
    return history.inactive_transitions(reports)


def course_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and course periods."""
    return history.course_assignments(_active(spark, tables_dir, ["id", "lastupdate", "lineid", "course"]))


def vehicle_distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Haversine distance per vehicle."""
    return history.vehicle_distance_travelled(_active(spark, tables_dir, ["id", "lastupdate", "lat", "lng"]))


def avg_current_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current mean delay at every minute."""
    return history.avg_current_delay_series(_active(spark, tables_dir, ["id", "lastupdate", "delay"]))


# ------------------------------------------------------------ stops

def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stops.bucketed_arrivals(_active(spark, tables_dir, ["id", "lastupdate", "laststopid", "lineid"]))


def stop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals at stops."""
    return stops.stop_arrivals(_active(spark, tables_dir, ["id", "lastupdate", "laststopid", "lineid"]))


def line_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headways per line and stop."""
    return stops.line_headways(_arrivals(spark, tables_dir))


def vehicle_bunching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that followed another of their route closely over several stops."""
    return stops.vehicle_bunching(_active(spark, tables_dir, ["id", "lastupdate", "laststopid", "routeid"]))


def stop_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel time between consecutive stops."""
    return stops.stop_travel_times(_arrivals(spark, tables_dir))


def stop_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of stops."""
    return stops.stop_network_components(_arrivals(spark, tables_dir))


def stop_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest hops from the busiest stop."""
    return stops.stop_hop_distances(_arrivals(spark, tables_dir))


# ------------------------------------------------------------ journeys

def connection_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait when they change lines, per stop and pair of lines."""
    return journeys.connection_waits(_arrivals(spark, tables_dir))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early a passenger from the busiest stop can reach each other stop."""
    return journeys.earliest_arrivals(_arrivals(spark, tables_dir), SET_OUT_MS)


def arrival_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle in service will reach the stops ahead of it, judging by the past mornings."""
    fields = ["id", "lastupdate", "routeid", "finalstopid", "laststopid"]
    past = active_reports(read_archive(spark, tables_dir, "past_reports"), fields, keep=())
    return journeys.arrival_board(_active(spark, tables_dir, fields), past)


# ------------------------------------------------------------ input health

def active_reports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened active rows."""
    return active_reports(read_archive(spark, tables_dir))


def deduplicated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct report."""
    return quality.deduplicated_reports(flatten_archive(read_archive(spark, tables_dir)))


def duplicate_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats and conflicts per vehicle."""
    return quality.duplicate_report_counts(flatten_archive(read_archive(spark, tables_dir), keep=()))


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feed messages."""
    return quality.decode_reports(read_feed(spark, tables_dir))


def invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the undecodable messages, each with a reason, to a table of their own and read it back."""
    found = quality.invalid_messages(read_feed(spark, tables_dir))
    table = work_dir(spark, "invalid_messages", fresh=True)
    found.write.parquet(table)
    return spark.read.schema(found.schema).parquet(table)


def feed_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per hour."""
    return quality.feed_quality_hourly(read_feed(spark, tables_dir))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feed sends, and whether the declared schema expects it."""
    return stores.feed_schema_drift(read_feed(spark, tables_dir))


def merged_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the reports of the archive, the feed and the captures into one table, and read it back."""
    captured = decode_messages(capture_scan(read_capture_lines(spark, tables_dir)))
    merged = stores.merged_report_history(flatten_archive(read_archive(spark, tables_dir), keep=()),
                                          decode_messages(read_feed(spark, tables_dir)), captured)
    return _write_result(spark, "merged_report_history", merged)


def late_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag per hour."""
    return quality.late_arrival_stats(
        flatten_archive(read_archive(spark, tables_dir), ["lastupdate"], keep=("received_at",)))


def out_of_order_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that arrived after a newer one."""
    return quality.out_of_order_reports(quality.decode_reports(read_feed(spark, tables_dir)))


def live_delay_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average delay shown live at every minute, beside its value once late reports are in."""
    feed = read_feed(spark, tables_dir)
    reports = decode_messages(feed, fields=["id", "lastupdate", "delay", "isinactive"], keep=["received_at"]).where(is_active())
    return history.live_delay_backtest(feed, reports)


def top_reporting_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 ids with the most archive rows and their share."""
    return quality.top_reporting_vehicles(flatten_archive(read_archive(spark, tables_dir), ["id"], keep=()))


def approx_top_reporting_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids holding at least 1% of archive rows, with their counts."""
    return quality.heavy_reporting_vehicles(flatten_archive(read_archive(spark, tables_dir), ["id"], keep=()))


# ------------------------------------------------------------ profiles

def line_delay_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly delay per line; exact and sketched percentiles."""
    return profiles.line_delay_hourly(profiles.distinct_reports(_active_all(spark, tables_dir)))


def delay_percentiles_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank delay percentiles per line."""
    return profiles.delay_percentiles_by_line(profiles.distinct_reports(_active_all(spark, tables_dir)))


def approx_delay_percentiles_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched delay percentiles per line."""
    return profiles.approx_delay_percentiles_by_line(_active(spark, tables_dir, ["id", "lastupdate", "lineid", "delay"]))


def distinct_vehicles_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and rows per 5-minute window of report time."""
    return profiles.distinct_vehicles_per_window(_active(spark, tables_dir, ["id", "lastupdate"]))


def approx_distinct_vehicles_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per 5-minute window."""
    return profiles.approx_distinct_vehicles_per_window(_active(spark, tables_dir, ["id", "lastupdate"]))


def _active_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active archive rows with every attribute field, the flag included."""
    flat = flatten_archive(read_archive(spark, tables_dir), keep=())
    return flat.where(is_active())


# ------------------------------------------------------------ capture files

def _capture_active(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    messages = capture_scan(read_capture_lines(spark, tables_dir))
    fields = list(dict.fromkeys([*fields, "isinactive", "id", "lastupdate"]))
    return decode_messages(messages, fields=fields).where(is_active())


def _write_result(spark: SparkSession, name: str, result: DataFrame, order: list | None = None) -> DataFrame:
    """Write a job's result rows to a fresh folder of the shared work area and read them back."""
    out = work_dir(spark, "results", name, fresh=True)
    result.write.mode("errorifexists").parquet(out)
    back = spark.read.parquet(out)
    return back.orderBy(*order) if order else back


def capture_scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages of the stored capture lines, one per non-blank line."""
    return capture_scan(read_capture_lines(spark, tables_dir))


def capture_northbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: distinct active northbound reports, written and read back."""
    result = fleet.northbound_vehicles(_capture_active(spark, tables_dir, ["bearing"]))
    return _write_result(spark, "capture_northbound", result)


def capture_train_last_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: each train's newest report time and stop, written and read back."""
    result = fleet.train_last_stop(_capture_active(spark, tables_dir, ["vtype", "laststopid"]))
    return _write_result(spark, "capture_train_last_stop", result)


def capture_most_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: the 5 vehicles with the largest positive newest delay."""
    result = fleet.most_delayed(_capture_active(spark, tables_dir, ["delay"]))
    return _write_result(spark, "capture_most_delayed", result, [F.col("delay").desc(), F.col("id").asc()])


def capture_recently_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: the 5 vehicles most recently delayed within 3 minutes of the newest report."""
    result = fleet.recently_delayed(_capture_active(spark, tables_dir, ["delay"]))
    return _write_result(spark, "capture_recently_delayed", result, [F.col("lastupdate").desc(), F.col("id").asc()])


def capture_avg_current_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: mean current delay of vehicles seen in the last 3 minutes."""
    result = fleet.avg_current_delay(_capture_active(spark, tables_dir, ["delay"]))
    return _write_result(spark, "capture_avg_current_delay", result)


def capture_avg_report_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From capture files: mean last gap of the 10 most recent vehicles."""
    result = fleet.avg_report_interval(_capture_active(spark, tables_dir, []))
    return _write_result(spark, "capture_avg_report_interval", result)


def report_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stored capture lines into a fresh report table and read the table back."""
    root = work_dir(spark, "report_landing", fresh=True)
    table, quarantine = f"{root}/reports", f"{root}/quarantine"
    landing.land_capture(read_capture_lines(spark, tables_dir), table, quarantine)
    return landing.read_reports(spark, table)


# ------------------------------------------------------------ live jobs, replayed over the stored feed
#
# Each function replays the stored feed as a stream until it is exhausted, in a
# fresh folder of the shared work area, and returns the job's final result.

def _replay(spark: SparkSession, tables_dir: str, name: str, start) -> tuple[str, list]:
    root = work_dir(spark, name, fresh=True)
    queries = start(read_feed_stream(spark, tables_dir), root)
    queries = queries if isinstance(queries, list) else [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"{name} failed: {q.exception()}")
    return root, queries


def stream_northbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: each active northbound report emitted once, with a 3-minute lateness allowance."""
    root, _ = _replay(spark, tables_dir, "stream_northbound",
                      lambda feed, r: live.northbound_stream(feed, f"{r}/out", f"{r}/checkpoint", trigger=live.REPLAY))
    return spark.read.schema("id string, bearing double, lastupdate bigint").parquet(f"{root}/out")


def stream_train_last_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: each train's newest report time and stop, re-emitted whole on every trigger."""
    root, _ = _replay(spark, tables_dir, "stream_train_last_stop",
                      lambda feed, r: live.train_last_stop_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                  trigger=live.REPLAY))
    empty = spark.createDataFrame([], "id string, lastupdate bigint, laststopid int")
    return live.read_snapshot(spark, f"{root}/out", empty)


def stream_most_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: ranking of the 5 vehicles with the largest positive newest delay."""
    root, _ = _replay(spark, tables_dir, "stream_most_delayed",
                      lambda feed, r: live.most_delayed_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                               trigger=live.REPLAY))
    empty = spark.createDataFrame([], "id string, lastupdate bigint, delay double")
    return live.read_snapshot(spark, f"{root}/out", empty).orderBy(F.col("delay").desc(), F.col("id").asc())


def stream_recently_delayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: the 5 most recently delayed vehicles, re-anchored on every batch."""
    root, _ = _replay(spark, tables_dir, "stream_recently_delayed",
                      lambda feed, r: live.recently_delayed_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                   trigger=live.REPLAY))
    empty = spark.createDataFrame([], "id string, lastupdate bigint")
    return live.read_snapshot(spark, f"{root}/out", empty).orderBy(F.col("lastupdate").desc(), F.col("id").asc())


def stream_recently_delayed_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: recently delayed vehicles with a cutoff fixed by the wall clock at start."""
    root, _ = _replay(spark, tables_dir, "stream_recently_delayed_clock",
                      lambda feed, r: live.recently_delayed_clock_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                         trigger=live.REPLAY))
    empty = spark.createDataFrame([], "id string, lastupdate bigint")
    return live.read_snapshot(spark, f"{root}/out", empty).orderBy(F.col("lastupdate").desc(), F.col("id").asc())


def stream_avg_current_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: the fleet's mean current delay over the last 3 minutes, after every batch."""
    root, _ = _replay(spark, tables_dir, "stream_avg_current_delay",
                      lambda feed, r: live.avg_current_delay_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                    trigger=live.REPLAY))
    empty = fleet.avg_current_delay(spark.createDataFrame([], "id string, lastupdate bigint, delay double"))
    return live.read_snapshot(spark, f"{root}/out", empty)


def stream_avg_report_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: mean last gap over the 10 most recent vehicles, after every batch."""
    root, _ = _replay(spark, tables_dir, "stream_avg_report_interval",
                      lambda feed, r: live.avg_report_interval_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                      trigger=live.REPLAY))
    empty = fleet.avg_report_interval(spark.createDataFrame([], "id string, lastupdate bigint"))
    return live.read_snapshot(spark, f"{root}/out/result", empty)


def vehicle_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: table of each vehicle's newest active report, merged per batch."""
    root, _ = _replay(spark, tables_dir, "vehicle_state_upsert",
                      lambda feed, r: live.vehicle_state_upsert_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                       trigger=live.REPLAY))
    return live.read_vehicle_state(spark, f"{root}/out")


def stream_line_delay_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: per line and 10-minute window, reports, vehicles and mean delay."""
    root, _ = _replay(spark, tables_dir, "stream_line_delay_windows",
                      lambda feed, r: live.line_delay_windows_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                     trigger=live.REPLAY))
    return live.read_line_delay_windows(spark, f"{root}/out")


def stream_vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: trips split at 10-minute silences, merged when a late report bridges two."""
    root, _ = _replay(spark, tables_dir, "stream_vehicle_trips",
                      lambda feed, r: live.vehicle_trips_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                trigger=live.REPLAY))
    return live.read_vehicle_trips(spark, f"{root}/out")


def stream_stop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: arrivals at stops, each with the headway to the vehicle before it."""
    root, _ = _replay(spark, tables_dir, "stream_stop_arrivals",
                      lambda feed, r: live.stop_arrivals_stream(feed, f"{r}/out", f"{r}/checkpoint", trigger=live.REPLAY))
    return live.read_stop_arrivals(spark, f"{root}/out")


def stream_stale_vehicle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: vehicles that sent nothing for over ten minutes, by the feed's own clock."""
    root, _ = _replay(spark, tables_dir, "stream_stale_vehicle_alerts",
                      lambda feed, r: live.stale_vehicle_alerts_stream(feed, f"{r}/out", f"{r}/checkpoint",
                                                                       trigger=live.REPLAY))
    return live.read_stale_vehicle_alerts(spark, f"{root}/out")


def stream_report_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: each distinct report landed once into the report table."""
    root, _ = _replay(spark, tables_dir, "stream_report_landing",
                      lambda feed, r: live.report_landing_stream(feed, f"{r}/reports", f"{r}/quarantine",
                                                                 f"{r}/checkpoint", trigger=live.REPLAY))
    return landing.read_reports(spark, f"{root}/reports")


def stream_capture_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live: every raw message archived in capture format, read back."""
    root, _ = _replay(spark, tables_dir, "stream_capture_archive",
                      lambda feed, r: live.capture_archive_stream(feed, f"{r}/archive", f"{r}/checkpoint",
                                                                  trigger=live.REPLAY))
    return capture_scan(read_capture_files(spark, f"{root}/archive")).select("value")


# ------------------------------------------------------------ learned estimates

def delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out forecasts of each vehicle's delay 5 minutes ahead."""
    return models.delay_forecast(_active(spark, tables_dir, ["id", "lastupdate", "delay", "lineid", "vtype"]))


def _past_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops between stops on the stored past mornings."""
    reports = active_reports(read_archive(spark, tables_dir, "past_reports"),
                             ["id", "lastupdate", "laststopid", "lineid"], keep=())
    return stops.stop_hops(stops.bucketed_arrivals(reports)).where(F.col("travel_ms") <= stops.MAX_HOP_MS)


def travel_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times between stops on the latest past morning, predicted from the mornings before.

    The learned table is saved under the work folder, where later jobs can read it for
    ``models.predict_travel_times``.
    """
    root = work_dir(spark, "travel_time_model", fresh=True)
    hops = _past_hops(spark, tables_dir).withColumn("hour", utc_hour_of_day("departed_at"))
    hops.write.parquet(f"{root}/hops")
    hops = spark.read.schema(hops.schema).parquet(f"{root}/hops")
    learned = models.learn_travel_times(hops.where(F.col("departed_at") < LATEST_MORNING_MS))
    learned.write.parquet(f"{root}/model")
    model = spark.read.schema(learned.schema).parquet(f"{root}/model")
    return models.predict_travel_times(model, hops.where(F.col("departed_at") >= LATEST_MORNING_MS)).select(
        "id", "departed_at", "from_stop", "to_stop", "lineid", "travel_ms", "predicted_ms")


def segment_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vehicles were slower on the latest past morning than on the mornings before."""
    return stops.segment_slowdowns(_past_hops(spark, tables_dir), LATEST_MORNING_MS)


def runs_cut_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the past mornings that ended before their terminus, and where."""
    fields = ["id", "lastupdate", "lineid", "course", "finalstopid", "laststopid"]
    return history.runs_cut_short(active_reports(read_archive(spark, tables_dir, "past_reports"), fields, keep=()))


def delay_growth_by_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay change between consecutive stops per line."""
    return stops.delay_growth_by_stop(_active(spark, tables_dir, ["id", "lastupdate", "laststopid", "lineid", "delay"]))
