"""Landing capture files: every distinct report once, reruns change nothing, rejects quarantined."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.plans.landing import capture_reports, land_capture, read_reports
from fleetpulse.sources.capture import read_capture_lines
from oracle import assert_same, rows


def test_rerun_leaves_table_unchanged(spark, data_root, scratch):
    lines = read_capture_lines(spark, str(data_root / "odd"))
    table, quarantine = str(scratch / "reports"), str(scratch / "quarantine")
    land_capture(lines, table, quarantine)
    first = rows(spark.read.parquet(table))
    first_q = rows(spark.read.parquet(quarantine))
    land_capture(lines, table, quarantine)
    assert_same(rows(spark.read.parquet(table)), first)
    assert_same(rows(spark.read.parquet(quarantine)), first_q)
    assert len(first) == len(set(first))
    assert_same(first, rows(capture_reports(lines)))


def test_incremental_landing_adds_only_new_reports(spark, data_root, scratch):
    lines = read_capture_lines(spark, str(data_root / "odd"))
    files = sorted(r[0] for r in lines.select("capture_file").distinct().collect())
    half = files[: len(files) // 2]
    table, quarantine = str(scratch / "reports"), str(scratch / "quarantine")
    land_capture(lines.where(F.col("capture_file").isin(half)), table, quarantine)
    land_capture(lines, table, quarantine)
    assert_same(rows(spark.read.parquet(table)), rows(capture_reports(lines)))
    reasons = {r[0] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()}
    assert reasons <= {"bad_envelope", "not_json", "no_attributes", "no_id", "no_time", "empty"}


def test_input_without_reports_lands_an_empty_table(spark, scratch):
    lines = spark.createDataFrame([("f", '{"value": "keepalive"}')], "capture_file string, line string")
    report = spark.createDataFrame([("f", '{"value": "{\\"attributes\\":{\\"id\\":\\"7\\",\\"lastupdate\\":5}}"}')],
                                   "capture_file string, line string")
    table, quarantine = str(scratch / "reports"), str(scratch / "quarantine")
    for _ in range(2):
        land_capture(lines, table, quarantine)
        assert read_reports(spark, table).count() == 0
    land_capture(report, table, quarantine)
    assert [r["id"] for r in read_reports(spark, table).collect()] == ["7"]
    assert spark.read.parquet(quarantine).count() == 1
