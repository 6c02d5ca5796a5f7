"""A live job runs over a landing folder of raw text messages (one document per line)."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.functions.predicates import is_active
from fleetpulse.plans import fleet, quality
from fleetpulse.sources.feed import read_feed, read_raw_stream
from fleetpulse.streaming import live
from oracle import assert_same, rows


def test_text_landing_folder(spark, data_root, scratch):
    feed = read_feed(spark, str(data_root / "odd"))
    landing = scratch / "landing"
    # One text file of raw messages; empty and cut-off messages travel as they are.
    feed.where(~F.col("value").contains("\n")).select("value").coalesce(1).write.text(str(landing))
    stream = read_raw_stream(spark, "text", str(landing))
    q = live.most_delayed_stream(stream, str(scratch / "out"), str(scratch / "ckpt"), trigger=live.REPLAY)
    q.awaitTermination()
    got = live.read_snapshot(spark, str(scratch / "out"), spark.createDataFrame([], "id string, lastupdate bigint, delay double"))
    active = quality.decode_reports(feed.where(~F.col("value").contains("\n"))).where(is_active())
    assert_same(rows(got), rows(fleet.most_delayed(active.select("id", "delay", "lastupdate"))), ordered=True)
