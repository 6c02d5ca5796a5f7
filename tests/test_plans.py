"""Physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from fleetpulse import jobs

# Jobs that write, stream, iterate or train run actions while they are built.
ACTION_JOBS = {"report_landing", "delay_forecast", "travel_time_model", "stop_network_components",
               "stop_hop_distances"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _batch_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if (fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ACTION_JOBS
                and not name.startswith(("stream_", "capture_")) and name != "vehicle_state_upsert"):
            yield name


def test_scan_prunes_nested_columns_and_pushes_the_activity_filter(spark, data_root):
    plan = _plan(jobs.most_delayed(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<attributes:struct<id:string,delay:double,isinactive:string,lastupdate:bigint>>" in plan
    assert "EqualTo(attributes.isinactive,false)" in plan


def test_top_two_per_vehicle_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.avg_report_interval(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan


def test_sequence_queries_shuffle_rows_once(spark, data_root):
    plan = _plan(jobs.report_gap_stats(spark, str(data_root / "sf0.001")))
    # Rows are shuffled by (id, bucket) only: deduplication happens inside that partitioning,
    # so no shuffle is keyed on (id, lastupdate).
    assert re.search(r"hashpartitioning\(id#\d+, _seq_bucket#\d+L?", plan)
    assert not re.search(r"hashpartitioning\(id#\d+, lastupdate#\d+L?", plan)


@pytest.mark.parametrize("name", sorted(_batch_jobs()))
def test_no_cross_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
