"""Physical plans: filters reach the Parquet scan, and no job plans a nested-loop or cartesian join."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import intakeops.jobs
from intake_support import data_root

SKIP = {"identification_counts_stream", "review_key_stream", "intake_routing_stream", "snapshot_changes"}


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    out = []
    for info in pkgutil.iter_modules(intakeops.jobs.__path__):
        mod = importlib.import_module(f"intakeops.jobs.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in SKIP:
                out.append((name, fn))
    return sorted(out)


JOBS = _jobs()


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_no_nested_loop_or_cartesian_join(spark, name, fn):
    df = fn(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan


def test_report_date_filters_reach_the_scan(spark):
    from intakeops.jobs import reports

    source = os.path.join(data_root(), "sf0.001")
    plan = _plan(reports.identification_report_daily(spark, source))
    assert "GreaterThanOrEqual(form_event_occurred,2024-03-14T00:00)" in plan
    assert "LessThan(form_event_occurred,2024-03-15T00:00)" in plan


def test_inventory_scans_read_only_needed_columns(spark):
    from intakeops.jobs import monitors

    plan = _plan(monitors.hung_batch_check(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<area:string,rel_path:string,mtime:timestamp_ntz>" in plan
