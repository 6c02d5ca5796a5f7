"""Approximate queries stay inside their stated error bounds against exact counts."""

from __future__ import annotations

import math

import pytest

from fleetpulse import jobs
from oracle import duck, rows

ACTIVE = ("SELECT a.* FROM (SELECT attributes AS a FROM vehicle_reports) "
          "WHERE a.isinactive = 'false' AND a.id IS NOT NULL AND a.lastupdate IS NOT NULL")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_reporting_vehicles_bounds(spark, data_root, folder):
    tables = data_root / folder
    got = dict(rows(jobs.approx_top_reporting_vehicles(spark, str(tables))))
    truth = dict(duck(tables, "SELECT attributes.id, count(*) FROM vehicle_reports "
                              "WHERE attributes.id IS NOT NULL GROUP BY 1"))
    n = sum(truth.values())
    for vid, c in truth.items():
        if c >= 0.01 * n:
            assert vid in got
    for vid, approx in got.items():
        assert truth[vid] >= 0.005 * n
        assert abs(approx - truth[vid]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delay_percentiles_rank_error(spark, data_root, folder):
    tables = data_root / folder
    got = {r[0]: r[1:] for r in rows(jobs.approx_delay_percentiles_by_line(spark, str(tables)))}
    values = duck(tables, f"SELECT lineid, list_sort(list(delay)) FROM ({ACTIVE}) WHERE delay IS NOT NULL GROUP BY 1")
    assert len(got) == len(values)
    for lineid, vals in values:
        n = len(vals)
        reports, *ps = got[lineid]
        assert reports == n
        for p, est in zip((50, 90, 99), ps):
            target = math.ceil(p * n / 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} not a value of line {lineid}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_vehicles_error(spark, data_root, folder):
    tables = data_root / folder
    got = dict(rows(jobs.approx_distinct_vehicles_per_window(spark, str(tables))))
    exact = {r[0]: r[1] for r in rows(jobs.distinct_vehicles_per_window(spark, str(tables)))}
    assert set(got) == set(exact)
    within5 = sum(abs(got[w] - exact[w]) <= 0.05 * exact[w] for w in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[w] - exact[w]) <= 0.10 * exact[w] for w in exact)
