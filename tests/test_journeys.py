"""Waits, reach and schema drift on small inputs against plain Python."""

from __future__ import annotations

import random

import pytest

from fleetpulse.operators.nearest import with_time_of_other
from fleetpulse.plans.journeys import arrival_board, earliest_arrivals
from fleetpulse.plans.stores import feed_schema_drift

MINUTE = 60_000


@pytest.mark.parametrize("later", [True, False])
def test_time_of_other_matches_brute_force(spark, later):
    rng = random.Random(7)
    # Few owners, ties and long silences, so that one owner often stands alone for a while.
    events = [(rng.choice("ab"), rng.choice("aaaaxy"), rng.randrange(60) * 7 * MINUTE) for _ in range(120)]
    asked = [(rng.choice("abc"), rng.choice("axz"), rng.randrange(60) * 7 * MINUTE) for _ in range(150)]
    names = "place string, owner string, t long"
    got = with_time_of_other(spark.createDataFrame(asked, names), spark.createDataFrame(events, names),
                             ["place"], "owner", "t", "found", later).collect()

    def nearest(place, owner, t):
        times = [u for p, o, u in events if p == place and o != owner and (u >= t if later else u < t)]
        return (min if later else max)(times) if times else None

    assert sorted(map(tuple, got), key=repr) == sorted(((*row, nearest(*row)) for row in asked), key=repr)


def test_a_passenger_changes_vehicles_but_stays_on_no_broken_journey(spark):
    arrivals = spark.createDataFrame([
        *[("a", t * MINUTE, stop, 1) for t, stop in [(1, 10), (5, 11), (70, 12), (75, 13)]],  # no ride from 11 to 12
        *[("b", t * MINUTE, stop, 2) for t, stop in [(4, 11), (9, 20)]],  # leaves 11 before "a" comes
        *[("c", t * MINUTE, stop, 2) for t, stop in [(5, 11), (29, 21), (58, 22), (61, 23), (64, 24)]],  # goes on past the hour
        *[("d", t * MINUTE, stop, None) for t, stop in [(2, 10), (3, 30)]],  # without a line
        ("e", 0, 10, 3),
    ], "id string, arrived_at long, laststopid int, lineid int")
    got = {r["stopid"]: r["reached_at"] // MINUTE for r in earliest_arrivals(arrivals, 0).collect()}
    assert got == {10: 0, 11: 5, 21: 29, 22: 58, 23: 61, 24: 64}


def test_the_board_ends_at_the_terminus_or_where_stops_repeat(spark):
    names = "id string, lastupdate long, routeid int, finalstopid int, laststopid int"
    past = spark.createDataFrame(
        [(f"p{k}", t * MINUTE, 1, 4, stop) for k in range(2) for t, stop in enumerate([1, 2, 3, 4, 5])]
        + [("q", t * MINUTE, 2, 9, stop) for t, stop in enumerate([1, 2, 3, 1])], names)
    today = spark.createDataFrame([("v", 100 * MINUTE, 1, 4, 2), ("w", 100 * MINUTE, 2, 9, 2), ("x", 100 * MINUTE, 3, 9, 2),
                                   ("y", 90 * MINUTE, 1, 4, 1), ("z", 100 * MINUTE, 1, 4, 4), ("v", 101 * MINUTE, 1, 4, 2)], names)
    got = {(r["id"], r["stopid"], r["expected_at"] // MINUTE) for r in arrival_board(today, past).collect()}
    assert got == {("v", 3, 101), ("v", 4, 102), ("w", 3, 101), ("w", 1, 102)}
    assert arrival_board(today.limit(0), past).count() == arrival_board(today, past.limit(0)).count() == 0


def test_members_at_any_depth_are_reported_once_a_message(spark):
    # Made-up messages that no feed sends.
    texts = ['{"attributes":{"id":5,"ID":"x","lastupdate":"7","vtype":null},"a":{"b":{"c":{"d":[{"e":1}]}}}}',
             '{"a.b":true,"a":{"b":false}}', '{"geometry":{}} trailing', '[{"id":1}]', "{", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").selectExpr("timestamp_seconds(0) AS received_at", "value")
    got = {(r["path"], r["json_type"], r["expected"], r["messages"]) for r in feed_schema_drift(rows).collect()}
    assert got == {
        ("attributes", "object", True, 1), ("attributes.id", "number", False, 1), ("attributes.ID", "string", False, 1),
        ("attributes.lastupdate", "string", True, 1), ("attributes.vtype", "null", True, 1), ("a", "object", False, 2),
        ("a.b", "object", False, 1), ("a.b.c", "object", False, 1), ("a.b.c.d", "array", False, 1), ("a.b", "boolean", False, 1)}
