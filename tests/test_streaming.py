"""Live jobs: after every micro-batch and across restarts they equal the batch answer so far.

The stored feed is split by msg_id into four files.  Each step adds one file and
restarts the job from its checkpoint (one micro-batch per step), then compares
the job's output with the batch query over all messages added so far.
"""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import fleet, history, quality
from fleetpulse.operators.latest import latest_by
from fleetpulse.plans.landing import capture_reports
from fleetpulse.schema import ATTRIBUTE_FIELDS
from fleetpulse.sources.feed import read_feed_stream
from fleetpulse.sources.capture import capture_scan, read_capture_files
from fleetpulse.functions.predicates import is_active
from fleetpulse.functions.timecols import ms_to_date
from fleetpulse.streaming import live
from fleetpulse.plans.sqltext import expected_sql
from oracle import assert_same, duck, rows

PARTS = 4


def _split_feed(src, dst, order):
    table = pq.read_table(src).sort_by(order)
    step = -(-table.num_rows // PARTS)
    dst.mkdir()
    return [(table.slice(i * step, step), dst / f"part-{i:03d}.parquet") for i in range(PARTS)]


def _steps(spark, data_root, scratch, start, order="msg_id"):
    """Yield (messages so far, output folder) after each added file and restarted run."""
    chunks = _split_feed(data_root / "odd" / "feed_messages.parquet", scratch / "feed", order)
    out, ckpt = str(scratch / "out"), str(scratch / "checkpoint")
    for i, (table, path) in enumerate(chunks):
        pq.write_table(table, path)
        q = start(read_feed_stream(spark, str(scratch / "feed"), max_files_per_trigger=1), out, ckpt)
        q = q if isinstance(q, list) else [q]
        for one in q:
            one.awaitTermination()
            assert one.exception() is None
        yield spark.read.parquet(*[str(p) for _, p in chunks[: i + 1]]), out


def _active(feed, fields):
    decoded = quality.decode_reports(feed)
    return decoded.where(is_active()).select(*fields)


@pytest.mark.parametrize("job,batch,empty,ordered", [
    (live.most_delayed_stream, lambda f: fleet.most_delayed(_active(f, ["id", "delay", "lastupdate"])),
     "id string, lastupdate bigint, delay double", True),
    (live.recently_delayed_stream, lambda f: fleet.recently_delayed(_active(f, ["id", "delay", "lastupdate"])),
     "id string, lastupdate bigint", True),
    (live.avg_current_delay_stream, lambda f: fleet.avg_current_delay(_active(f, ["id", "delay", "lastupdate"])),
     "average_delay double", False),
    (live.train_last_stop_stream,
     lambda f: fleet.train_last_stop(_active(f, ["id", "vtype", "laststopid", "lastupdate"])),
     "id string, lastupdate bigint, laststopid int", False),
])
def test_snapshot_jobs_follow_every_batch(spark, data_root, scratch, job, batch, empty, ordered):
    for feed, out in _steps(spark, data_root, scratch, lambda s, o, c: job(s, o, c, trigger=live.REPLAY)):
        got = live.read_snapshot(spark, out, spark.createDataFrame([], empty))
        assert_same(rows(got), rows(batch(feed)), ordered=ordered)


def test_report_interval_follows_every_batch(spark, data_root, scratch):
    start = lambda s, o, c: live.avg_report_interval_stream(s, o, c, trigger=live.REPLAY)
    for feed, out in _steps(spark, data_root, scratch, start):
        got = live.read_snapshot(spark, f"{out}/result", spark.createDataFrame([], "a double"))
        want = fleet.avg_report_interval(_active(feed, ["id", "lastupdate"]))
        assert_same(rows(got), rows(want))


def test_vehicle_state_upsert_follows_every_batch(spark, data_root, scratch):
    start = lambda s, o, c: live.vehicle_state_upsert_stream(s, o, c, trigger=live.REPLAY, compact_every=2)
    fields = ["delay", "laststopid", "lineid", "bearing", "lat", "lng"]
    for feed, out in _steps(spark, data_root, scratch, start):
        decoded = quality.decode_reports(feed).where(is_active())
        want = latest_by(decoded, ["id"], ["lastupdate", "msg_id"], fields).select("id", "msg_id", "lastupdate", *fields)
        assert_same(rows(live.read_vehicle_state(spark, out)), rows(want))


def test_vehicle_trips_follow_every_batch(spark, data_root, scratch):
    start = lambda s, o, c: live.vehicle_trips_stream(s, o, c, trigger=live.REPLAY, compact_every=2)
    for feed, out in _steps(spark, data_root, scratch, start):
        want = history.vehicle_trips(_active(feed, ["id", "lastupdate", "laststopid"])).select(
            "id", "trip_start", "trip_end", "reports")
        assert_same(rows(live.read_vehicle_trips(spark, out)), rows(want))


def test_stop_arrivals_follow_every_batch(spark, data_root, scratch):
    start = lambda s, o, c: live.stop_arrivals_stream(s, o, c, trigger=live.REPLAY, compact_every=2)
    for feed, out in _steps(spark, data_root, scratch, start):
        got = rows(live.read_stop_arrivals(spark, out))
        feed.toPandas().to_parquet(scratch / "feed_messages.parquet")
        assert_same(got, duck(scratch, expected_sql("stream_stop_arrivals")))
        last = {}
        for vehicle, at, stop, *_ in got:
            last[vehicle] = max(last.get(vehicle, (at, stop)), (at, stop))
        assert {r["id"]: (r["arrived_at"], r["laststopid"]) for r in live.read_last_stops(spark, out).collect()} == last


def test_silence_is_alerted_once_however_the_feed_is_cut(spark, data_root, scratch):
    start = lambda s, o, c: live.stale_vehicle_alerts_stream(s, o, c, trigger=live.REPLAY)
    for feed, out in _steps(spark, data_root, scratch, start, order="received_at"):
        feed.toPandas().to_parquet(scratch / "feed_messages.parquet")
        want = duck(scratch, expected_sql("stream_stale_vehicle_alerts"))
        assert want
        assert_same(rows(live.read_stale_vehicle_alerts(spark, out)), want)


def test_silence_is_alerted_without_further_messages(spark, scratch):
    # A made-up report that arrives now and is the last one.
    value = '{"attributes": {"id": "7", "isinactive": "false", "lastupdate": 1}}'
    (scratch / "feed").mkdir()
    now = dt.datetime.now(dt.timezone.utc)
    pq.write_table(pa.table({"msg_id": [1], "received_at": pa.array([now], pa.timestamp("us", "UTC")), "value": [value]}), scratch / "feed" / "a.parquet")
    feed = read_feed_stream(spark, str(scratch / "feed")).union(live.clock_ticks(spark))
    out = str(scratch / "out")
    query = live.stale_vehicle_alerts_stream(feed, out, str(scratch / "checkpoint"), threshold_ms=3000, trigger={"processingTime": "1 second"})
    try:
        for _ in range(60):
            time.sleep(1)
            if found := rows(live.read_stale_vehicle_alerts(spark, out)):
                break
        time.sleep(4)
    finally:
        query.stop()
    assert found == rows(live.read_stale_vehicle_alerts(spark, out)) == [("7", now.replace(tzinfo=None))]


CONSOLE_JOB = """
import sys
from pyspark.sql import SparkSession
from fleetpulse.plans import fleet
from fleetpulse.sources.feed import read_feed_stream
from fleetpulse.streaming import live
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
ranking = fleet.most_delayed(live.active_stream(read_feed_stream(spark, sys.argv[1]), ["id", "delay", "lastupdate"]))
live.console_sink(ranking, "complete", sys.argv[2], live.REPLAY).awaitTermination()
"""


def test_console_prints_the_result(spark, data_root, scratch):
    # Spark prints from its own process, so the job gets one whose output can be read.
    job = subprocess.run([sys.executable, "-c", CONSOLE_JOB, str(data_root / "odd"), str(scratch / "checkpoint")],
                         capture_output=True, text=True, timeout=180, env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    stored = spark.read.parquet(str(data_root / "odd" / "feed_messages.parquet"))
    want = rows(fleet.most_delayed(_active(stored, ["id", "delay", "lastupdate"])))
    cells = [tuple(c.strip() for c in line.strip("|").split("|")) for line in job.stdout.splitlines() if line.startswith("|")]
    assert cells == [("id", "lastupdate", "delay"), *(tuple(map(str, r)) for r in want)], job.stderr


def test_line_delay_windows_follow_every_batch(spark, data_root, scratch):
    start = lambda s, o, c: live.line_delay_windows_stream(s, o, c, trigger=live.REPLAY, compact_every=3)
    for feed, out in _steps(spark, data_root, scratch, start):
        reports = _active(feed, ATTRIBUTE_FIELDS).distinct()
        want = (reports.withColumn("window_start", F.timestamp_millis(F.col("lastupdate") - F.pmod("lastupdate", F.lit(600000))))
                .groupBy("window_start", "lineid").agg(F.count(F.lit(1)).alias("reports"),
                                                       F.count_distinct("id").alias("vehicles"),
                                                       F.avg("delay").alias("avg_delay")))
        assert_same(rows(live.read_line_delay_windows(spark, out)), rows(want))


def test_northbound_emits_each_report_once_unless_it_is_late(spark, data_root, scratch):
    start = lambda s, o, c: live.northbound_stream(s, o, c, trigger=live.REPLAY)
    want, newest, seen = set(), None, -1
    for feed, out in _steps(spark, data_root, scratch, start):
        batch = set(rows(fleet.northbound_vehicles(_active(feed.where(F.col("msg_id") > seen), ["id", "bearing", "lastupdate"]))))
        # Only what is over three minutes older than the newest report of earlier batches is left out.
        want |= {r for r in batch if newest is None or r[2] >= newest - fleet.HORIZON_MS}
        newest, seen = max([newest or 0, *(r[2] for r in batch)]), feed.agg(F.max("msg_id")).first()[0]
        assert_same(rows(spark.read.schema("id string, bearing double, lastupdate bigint").parquet(out)), list(want))
    assert len(want) > 10


def test_report_landing_lands_each_report_once(spark, data_root, scratch):
    def start(s, o, c):
        return live.report_landing_stream(s, f"{o}/reports", f"{o}/quarantine", c, trigger=live.REPLAY)
    for feed, out in _steps(spark, data_root, scratch, start):
        decoded = quality.decode_reports(feed).where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull())
        want = decoded.select(*ATTRIBUTE_FIELDS).distinct().withColumn("report_date", ms_to_date("lastupdate"))
        assert_same(rows(spark.read.parquet(f"{out}/reports")), rows(want))
        bad = quality.invalid_messages(feed)
        assert_same(rows(spark.read.parquet(f"{out}/quarantine").select("msg_id", "reason")),
                    rows(bad.select("msg_id", "reason")))


def test_capture_archive_round_trip(spark, data_root, scratch):
    start = lambda s, o, c: live.capture_archive_stream(s, o, c, trigger=live.REPLAY)
    for feed, out in _steps(spark, data_root, scratch, start):
        back = capture_scan(read_capture_files(spark, out)).select("value")
        assert_same(rows(back), rows(feed.select("value")))
        # Landing the archive gives the same distinct reports as decoding the feed directly.
        decoded = quality.decode_reports(feed).where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull())
        want = decoded.select(*ATTRIBUTE_FIELDS).distinct().withColumn("report_date", ms_to_date("lastupdate"))
        assert_same(rows(capture_reports(read_capture_files(spark, out))), rows(want))


def test_fixed_cutoff_job_equals_batch_as_of(spark, data_root, scratch):
    start_ms = 1_777_881_600_000

    def start(s, o, c):
        return live.recently_delayed_clock_stream(s, o, c, start_ms=start_ms, trigger=live.REPLAY)

    for feed, out in _steps(spark, data_root, scratch, start):
        got = live.read_snapshot(spark, out, spark.createDataFrame([], "id string, lastupdate bigint"))
        want = fleet.recently_delayed(_active(feed, ["id", "delay", "lastupdate"]), as_of=start_ms)
        assert_same(rows(got), rows(want), ordered=True)
