"""The fleet questions agree with a brute-force Python answer on random small inputs.

Inputs are generated: few vehicle ids (so ties and repeats are common), flags in
several spellings, null times and delays, and times spread around the horizon.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.functions.predicates import is_active
from fleetpulse.plans import fleet

H = fleet.HORIZON_MS
report = st.tuples(st.sampled_from(["1", "2", "10", "999", None]),
                   st.sampled_from(["false", "false", "false", "true", "FALSE", None]),
                   st.one_of(st.none(), st.integers(0, 400_000)),
                   st.one_of(st.none(), st.sampled_from([-2.0, 0.0, 1.0, 3.0, 5.0])))
reports = st.lists(report, max_size=30)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _active(rows):
    return [r for r in rows if r[1] == "false" and r[0] is not None and r[2] is not None]


def _key_delay(d):
    return (0, 0.0) if d is None else (1, d)


def _current(rows):
    cur = {}
    for i, _, t, d in rows:
        if i not in cur or (t, _key_delay(d)) > (cur[i][0], _key_delay(cur[i][1])):
            cur[i] = (t, d)
    return cur


def _df(spark, rows):
    return spark.createDataFrame(rows, "id string, isinactive string, lastupdate bigint, delay double").where(is_active())


@SETTINGS
@given(rows=reports)
def test_most_delayed(spark, rows):
    cur = _current(_active(rows))
    want = sorted([(i, t, d) for i, (t, d) in cur.items() if d is not None and d > 0], key=lambda r: (-r[2], r[0]))[:5]
    assert [tuple(r) for r in fleet.most_delayed(_df(spark, rows)).collect()] == want


@SETTINGS
@given(rows=reports)
def test_recently_delayed(spark, rows):
    act = _active(rows)
    want = []
    if act:
        now = max(r[2] for r in act)
        last = {}
        for i, _, t, d in act:
            if t > now - H and d is not None and d > 0:
                last[i] = max(last.get(i, t), t)
        want = sorted(last.items(), key=lambda r: (-r[1], r[0]))[:5]
    assert [tuple(r) for r in fleet.recently_delayed(_df(spark, rows)).collect()] == want


@SETTINGS
@given(rows=reports)
def test_avg_current_delay(spark, rows):
    act = _active(rows)
    want = None
    if act:
        now = max(r[2] for r in act)
        cur = _current([r for r in act if r[2] > now - H])
        vals = [d for _, d in cur.values() if d is not None]
        want = sum(vals) / len(vals) if vals else None
    got = fleet.avg_current_delay(_df(spark, rows)).collect()[0][0]
    assert (got is None and want is None) or got == pytest.approx(want)


@SETTINGS
@given(rows=reports)
def test_avg_report_interval(spark, rows):
    times = {}
    for i, _, t, _d in _active(rows):
        times.setdefault(i, set()).add(t)
    chosen = sorted(times.items(), key=lambda kv: (-max(kv[1]), kv[0]))[:10]
    gaps = [sorted(ts)[-1] - sorted(ts)[-2] for _, ts in chosen if len(ts) > 1]
    want = sum(gaps) / len(gaps) if gaps else None
    got = fleet.avg_report_interval(_df(spark, rows)).collect()[0][0]
    assert (got is None and want is None) or got == pytest.approx(want)
