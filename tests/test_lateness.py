"""The northbound live job keeps a report exactly at the lateness allowance.

Messages are made up for the test: two micro-batches, the second holding reports
exactly at, and just past, three minutes below the newest report of the first.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq

from fleetpulse.sources.feed import read_feed_stream
from fleetpulse.streaming import live

NEWEST = 1_777_881_600_000


def _msg(msg_id: int, vid: str, t: int) -> dict:
    doc = {"attributes": {"id": vid, "bearing": 0.0, "isinactive": "false", "lastupdate": t}}
    return {"msg_id": msg_id, "received_at": None, "value": json.dumps(doc)}


def _write(path, rows):
    table = pa.Table.from_pylist(rows, schema=pa.schema([("msg_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                                                         ("value", pa.string())]))
    pq.write_table(table, path)


def test_report_at_the_allowance_is_kept(spark, scratch):
    feed = scratch / "feed"
    feed.mkdir()
    out, ckpt = str(scratch / "out"), str(scratch / "ckpt")
    _write(feed / "part-000.parquet", [_msg(1, "a", NEWEST)])
    q = live.northbound_stream(read_feed_stream(spark, str(feed)), out, ckpt, trigger=live.REPLAY)
    q.awaitTermination()
    _write(feed / "part-001.parquet", [_msg(2, "b", NEWEST - 180_000), _msg(3, "c", NEWEST - 180_001),
                                       _msg(4, "a", NEWEST)])
    q = live.northbound_stream(read_feed_stream(spark, str(feed)), out, ckpt, trigger=live.REPLAY)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.schema("id string, bearing double, lastupdate bigint").parquet(out).collect())
    assert ("a", 0.0, NEWEST) in got and ("b", 0.0, NEWEST - 180_000) in got
    assert len(got) == len(set(got))
    assert all(r[0] != "c" or r[2] == NEWEST - 180_001 for r in got)
