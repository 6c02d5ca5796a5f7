"""The command line lists every job and runs one."""

from __future__ import annotations

from fleetpulse import __main__ as cli
from fleetpulse import jobs


def test_lists_every_job():
    names = cli.available()
    assert "most_delayed" in names and "active_reports" in names and "capture_scan" in names
    assert len(names) == len([n for n in dir(jobs) if callable(getattr(jobs, n)) and not n.startswith("_")
                              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__])


def test_runs_a_query_to_parquet(spark, data_root, scratch):
    out = scratch / "most_delayed"
    cli.main(["run", "most_delayed", str(data_root / "sf0.001"), "--out", str(out), "--shuffle-partitions", "8"])
    assert 0 < spark.read.parquet(str(out)).count() <= 5
