"""Decoding keeps declared JSON types: a value of another JSON type is null.

The messages below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.functions.timecols import ms_to_date, utc_hour
from fleetpulse.plans import quality
from fleetpulse.sources.capture import capture_scan

MESSAGES = [
    (1, '{"attributes":{"id":12,"lastupdate":1777870800366,"isinactive":"false"}}'),
    (2, '{"attributes":{"id":"7","lastupdate":"1777870800366","lf":true,"isinactive":"false"}}'),
    (3, '{"attributes":{"id":"7","lastupdate":1.5}}'),
    (4, '{"attributes":{"id":"7","lastupdate":"-5"}}'),
    (5, '{"attributes":{"id":"7","lastupdate":null,"course":"00701"}}'),
    (6, '{"attributes":"none"}'),
    (7, '{"attributes":{"id":"7","lastupdate":17778708'),
    (8, "keepalive"),
    (9, " \t"),
    (10, '{"geometry":{},"attributes":{"id":"8","lastupdate":5,"linename":"l\\u017e ","extra":{"x":[1,2]}}}'),
]


def _feed(spark):
    return spark.createDataFrame([(i, None, v) for i, v in MESSAGES],
                                 "msg_id bigint, received_at timestamp, value string")


def test_fields_of_another_json_type_are_null(spark):
    got = {r["msg_id"]: r for r in quality.decode_reports(_feed(spark)).collect()}
    assert got[1]["id"] is None and got[1]["lastupdate"] == 1777870800366
    assert got[2]["id"] == "7" and got[2]["lastupdate"] == 1777870800366 and got[2]["lf"] is None
    assert got[3]["lastupdate"] is None and got[4]["lastupdate"] is None
    assert got[5]["course"] == "00701"
    assert all(got[i]["id"] is None for i in (6, 7, 8, 9))
    assert got[10]["linename"] == "lž " and got[10]["lastupdate"] == 5


def test_invalid_message_reasons(spark):
    got = {r["msg_id"]: r["reason"] for r in quality.invalid_messages(_feed(spark)).collect()}
    assert got == {1: "no_id", 3: "no_time", 4: "no_time", 5: "no_time", 6: "no_attributes",
                   7: "not_json", 8: "not_json", 9: "empty"}


def test_capture_value_must_be_a_json_string(spark):
    lines = spark.createDataFrame([("f", '{"value": "x"}'), ("f", '{"value": {"a": 1}}'), ("f", '{"value": 5}'),
                                   ("f", '{"value": "a\\"b\\\\n"}'), ("f", "  "), ("f", '{"value": "cut')],
                                  "capture_file string, line string")
    assert [r["value"] for r in capture_scan(lines).collect()] == ["x", None, None, 'a"b\\n', None]


def test_only_one_complete_json_object_is_a_report(spark):
    report = '{"attributes":{"id":"7","lastupdate":5}}'
    texts = [report + " \n", report + " trailing", report + report, f"{report},{report}", f"[{report}]",
             report.replace('"', "'"), '{"attributes":{"id":"7","lastupdate":5,"delay":NaN}}', "5", "null"]
    feed = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)],
                                 "msg_id bigint, received_at timestamp, value string")
    assert [r["msg_id"] for r in quality.decode_reports(feed).where("id IS NOT NULL").collect()] == [0]
    assert {(r["msg_id"], r["reason"]) for r in quality.invalid_messages(feed).collect()} == {
        (i, "not_json") for i in range(1, len(texts))}
    lines = spark.createDataFrame([("f", '{"value":"x"}'), ("f", '{"value":"x"} y'), ("f", "{'value':'x'}")],
                                  "capture_file string, line string")
    assert [r["value"] for r in capture_scan(lines).collect()] == ["x", None, None]


def test_numbers_follow_json(spark):
    feed = spark.createDataFrame(
        [(1, None, '{"attributes":{"id":"7","lastupdate":1777870800366.0,"delay":"NaN","lat":"Infinity","lng":2.5}}'),
         (2, None, '{"attributes":{"id":"7","lastupdate":1.5e3,"delay":-3}}'),
         (3, None, '{"attributes":{"id":"7","lastupdate":1e300}}')],
        "msg_id bigint, received_at timestamp, value string")
    got = {r["msg_id"]: r for r in quality.decode_reports(feed).collect()}
    assert got[1]["lastupdate"] == 1777870800366
    assert (got[1]["delay"], got[1]["lat"], got[1]["lng"]) == (None, None, 2.5)
    assert got[2]["lastupdate"] == 1500 and got[2]["delay"] == -3
    assert got[3]["lastupdate"] is None


def test_each_message_is_parsed_once(spark):
    reports = quality.decode_reports(_feed(spark)).where("id IS NOT NULL AND lastupdate > 3 AND isinactive = 'false'")
    assert reports._jdf.queryExecution().executedPlan().toString().count("from_json(") == 1


def test_hours_and_dates_are_utc_in_any_session(spark):
    def seen():
        feed = spark.sql("SELECT 1L AS msg_id, timestamp_millis(1777870800366) AS received_at, '' AS value")
        row = feed.select(utc_hour("received_at").cast("double").alias("h"),
                          ms_to_date(F.lit(1777870800366)).cast("string").alias("d")).first()
        hour = quality.feed_quality_hourly(feed).select(F.col("hour").cast("double")).first()[0]
        return row["h"], row["d"], hour

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "Pacific/Honolulu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert seen() == (1777870800.0, "2026-05-04", 1777870800.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
