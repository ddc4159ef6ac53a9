"""Every job that states its result in SQL returns exactly the SQL's rows.

A job ``name`` in ``intakeops.jobs.<module>`` is paired with the constant
``NAME_SQL`` of the same module; DuckDB evaluates the SQL over the same
Parquet tables.  Both the regular tables and the copy with extra nulls,
repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import intakeops.jobs
from intake_support import assert_same_rows, data_root

ORDERED = {"scan_report_cardiff", "status_snapshot_report", "stale_batch_check", "intake_health_check"}


def _pairs():
    out = []
    for info in pkgutil.iter_modules(intakeops.jobs.__path__):
        mod = importlib.import_module(f"intakeops.jobs.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                out.append((name, fn, sql))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, name, fn, sql, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(fn(spark, source), source, sql, ordered=name in ORDERED)
