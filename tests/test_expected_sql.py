"""Every query with expected-result SQL returns what the SQL returns, on clean and on odd tables."""

from __future__ import annotations

import pytest

from fleetpulse import jobs
from fleetpulse.plans.sqltext import expected_sql, expected_sql_names
from oracle import assert_same, duck, rows

# Queries whose row order is part of the answer.
ORDERED = {"most_delayed", "recently_delayed", "recently_delayed_as_of", "top_reporting_vehicles",
           "stream_most_delayed", "stream_recently_delayed",
           "capture_most_delayed", "capture_recently_delayed"}

NAMES = expected_sql_names()
# Query names whose job function is named differently.
JOB_NAMES = {"active_reports": "active_reports_table", "capture_scan": "capture_scan_lines"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_root, name, folder):
    tables = data_root / folder
    query = getattr(jobs, JOB_NAMES.get(name, name))
    got = rows(query(spark, str(tables)))
    want = duck(tables, expected_sql(name))
    assert_same(got, want, ordered=name in ORDERED)
