"""Worked examples of the six fleet questions, plus edge cases.

The rows of the six worked examples are the feed's documented example reports, with
their documented answers.  The rows of the edge cases are made up for the tests.  Only
the columns a query reads are filled.
"""

from __future__ import annotations

import pytest

from fleetpulse.functions.predicates import is_active
from fleetpulse.plans import fleet

COLS = "id string, isinactive string, lastupdate bigint, bearing double, vtype int, laststopid int, delay double"
T = 1703383549000  # a report time in December 2023, epoch ms


def active(spark, rows):
    """Build reports from (id, isinactive, lastupdate, bearing, vtype, laststopid, delay) tuples."""
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, COLS).where(is_active())


def test_northbound(spark):
    df = active(spark, [("7700", "false", T + 7, -1.0), ("2633", "false", T + 8, 90.0),
                        ("7696", "false", T + 7, 45.0), ("7721", "false", T + 6, 0.0),
                        ("7702", "true", T + 7, -1.0)])
    got = {tuple(r) for r in fleet.northbound_vehicles(df).collect()}
    assert got == {("7696", 45.0, T + 7), ("7721", 0.0, T + 6)}


def test_northbound_sector_edges(spark):
    bearings = [0.0, 45.0, 315.0, 360.0, -1.0, 45.1, 314.9, 361.0, None]
    df = active(spark, [(str(i), "false", T, b) for i, b in enumerate(bearings)])
    got = sorted(r["bearing"] for r in fleet.northbound_vehicles(df).collect())
    assert got == [0.0, 45.0, 315.0, 360.0]


def test_train_last_stop(spark):
    df = active(spark, [("30363", "false", T + 7, None, 5, 1286), ("30361", "false", T + 8, None, 5, 1146),
                        ("30361", "false", T + 9, None, 5, 1147), ("7721", "false", T + 6, None, 2, 1397),
                        ("7702", "true", T + 7, None, 2, 1689)])
    got = {tuple(r) for r in fleet.train_last_stop(df).collect()}
    assert got == {("30361", T + 9, 1147), ("30363", T + 7, 1286)}


MOST_DELAYED = [("2654", "true", T + 7, 0.0), ("30354", "false", T + 6, 50.0), ("2645", "false", T + 8, 0.0),
                ("7088", "true", T + 6, 0.0), ("2644", "true", T + 8, 0.0), ("7706", "false", T + 7, 44.0),
                ("2640", "false", T + 8, 45.0), ("7700", "false", T + 7, 46.0), ("2633", "false", T + 8, 47.0),
                ("7696", "false", T + 7, 48.0), ("7721", "false", T + 6, 49.0), ("7702", "true", T + 7, 10000.0)]


def _delays(rows):
    return [(i, s, t, None, None, None, d) for i, s, t, d in rows]


def test_most_delayed(spark):
    got = [tuple(r) for r in fleet.most_delayed(active(spark, _delays(MOST_DELAYED))).collect()]
    assert got == [("30354", T + 6, 50.0), ("7721", T + 6, 49.0), ("7696", T + 7, 48.0),
                   ("2633", T + 8, 47.0), ("7700", T + 7, 46.0)]


def test_recently_delayed(spark):
    rows = [("2654", "true", 1703383549007, 0.0), ("30354", "false", 1703383609009, 50.0),
            ("30354", "false", 1703383109009, 50.0), ("30354", "false", 1703383109008, 50.0),
            ("2645", "false", 1703383549008, 0.0), ("7088", "true", 1703383549006, 0.0),
            ("2644", "true", 1703383549008, 0.0), ("7706", "false", 1703373549007, 44.0),
            ("2640", "false", 1703373459008, 45.0), ("7700", "false", 1703373489007, 46.0),
            ("2633", "false", 1703373519008, 47.0), ("7696", "false", 1703383549007, 48.0),
            ("7721", "false", 1703383579008, 49.0), ("7702", "true", 1703383549007, 10000.0)]
    got = [tuple(r) for r in fleet.recently_delayed(active(spark, _delays(rows))).collect()]
    assert got == [("30354", 1703383609009), ("7721", 1703383579008), ("7696", 1703383549007)]


def test_avg_current_delay(spark):
    rows = [("2654", "true", 1703373609009, 0.0), ("30354", "false", 1703383609009, 50.0),
            ("30354", "false", 1703383609008, 50.0), ("2645", "false", 1703373609009, 0.0),
            ("7088", "true", 1703373609009, 0.0), ("2644", "true", 1703373609009, 0.0),
            ("7706", "false", 1703383609009, 0.0), ("2640", "false", 1703373609009, 45.0),
            ("7700", "false", 1703373609009, 46.0), ("2633", "false", 1703373609009, 47.0),
            ("7696", "false", 1703383609009, 48.0), ("7721", "false", 1703383609009, 49.0),
            ("7702", "true", 1703383609009, 10000.0)]
    assert fleet.avg_current_delay(active(spark, _delays(rows))).collect()[0][0] == pytest.approx(36.75)


def test_avg_report_interval(spark):
    rows = []
    for base in (1703383519000, 1703383559000, 1703383569000):
        rows += [("2633", "false", base + 8), ("7696", "false", base + 7), ("7721", "false", base + 6),
                 ("7702", "true", base + 7)]
    assert fleet.avg_report_interval(active(spark, rows)).collect()[0][0] == pytest.approx(10000.0)


def test_caught_up_vehicle(spark):
    # Delay 9 and then 0, both inside the horizon.
    df = active(spark, _delays([("a", "false", T, 9.0), ("a", "false", T + 10_000, 0.0),
                                ("b", "false", T + 20_000, 4.0)]))
    assert [r["id"] for r in fleet.most_delayed(df).collect()] == ["b"]
    assert {tuple(r) for r in fleet.recently_delayed(df).collect()} == {("a", T), ("b", T + 20_000)}
    assert fleet.avg_current_delay(df).collect()[0][0] == pytest.approx(2.0)


def test_inactive_report_keeps_last_active_state(spark):
    df = active(spark, _delays([("a", "false", T, 7.0), ("a", "true", T + 5, 0.0)]))
    assert [tuple(r) for r in fleet.most_delayed(df).collect()] == [("a", T, 7.0)]


def test_horizon_is_strict(spark):
    df = active(spark, _delays([("old", "false", T - 180_000, 5.0), ("new", "false", T, 1.0)]))
    assert [r["id"] for r in fleet.recently_delayed(df).collect()] == ["new"]
    assert fleet.avg_current_delay(df).collect()[0][0] == pytest.approx(1.0)


def test_recently_delayed_keeps_newest_five(spark):
    df = active(spark, _delays([(str(i), "false", T + i, 1.0) for i in range(6)]))
    assert [r["id"] for r in fleet.recently_delayed(df).collect()] == ["5", "4", "3", "2", "1"]


def test_times_compare_as_integers(spark):
    df = active(spark, _delays([("a", "false", 999, 1.0), ("a", "false", 1000, 2.0)]))
    assert [tuple(r) for r in fleet.most_delayed(df).collect()] == [("a", 1000, 2.0)]


def test_ties(spark):
    df = active(spark, _delays([("b", "false", T, 3.0), ("b", "false", T, 5.0), ("a", "false", T, 5.0),
                                ("c", "false", T, 1.0), ("d", "false", T, 1.0), ("e", "false", T, 1.0),
                                ("f", "false", T, 1.0)]))
    assert [r["id"] for r in fleet.most_delayed(df).collect()] == ["a", "b", "c", "d", "e"]
    assert [r["delay"] for r in fleet.most_delayed(df).collect()][:2] == [5.0, 5.0]


def test_empty_input(spark):
    df = active(spark, [])
    for q in (fleet.northbound_vehicles, fleet.train_last_stop, fleet.most_delayed, fleet.recently_delayed):
        assert q(df).collect() == []
    assert [tuple(r) for r in fleet.avg_current_delay(df).collect()] == [(None,)]
    assert [tuple(r) for r in fleet.avg_report_interval(df).collect()] == [(None,)]


def test_report_interval_choice(spark):
    # Eleven vehicles, each with two reports; vehicle 0 is the stalest and has the largest gap.
    rows = []
    for i in range(11):
        rows += [(str(i), "false", T + i * 1000 - (i + 1) * 10), (str(i), "false", T + i * 1000)]
    rows[1] = ("0", "false", T)
    rows[0] = ("0", "false", T - 1_000_000)
    newest = fleet.avg_report_interval(active(spark, rows)).collect()[0][0]
    oldest = fleet.avg_report_interval(active(spark, rows), order="oldest").collect()[0][0]
    assert newest == pytest.approx(sum((i + 1) * 10 for i in range(1, 11)) / 10)
    assert oldest == pytest.approx((1_000_000 + sum((i + 1) * 10 for i in range(1, 10))) / 10)


def test_single_report_vehicle_keeps_its_place(spark):
    rows = [("solo", "false", T + 50), ("a", "false", T), ("a", "false", T + 10), ("a", "false", T + 10)]
    assert fleet.avg_report_interval(active(spark, rows)).collect()[0][0] == pytest.approx(10.0)


def test_clock_anchor(spark):
    # Reports from 2023 are far outside a three-minute horizon before today's clock.
    df = active(spark, _delays([("a", "false", T, 5.0)]))
    assert fleet.recently_delayed(df, as_of=fleet.clock_now()).collect() == []
    assert fleet.recently_delayed(df, as_of=T + 1).collect()[0]["id"] == "a"
