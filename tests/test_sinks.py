"""Sinks and file sources: reports, page-manifest files, a partitioned inventory, the review run.

Every folder and row here is made up for the test and lives under pytest's
temporary directory.
"""

from __future__ import annotations

import datetime as dt
import os

from intake_support import write_source
from intakeops.jobs import reports

T = dt.datetime


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_report_lines_are_written_as_one_file_that_replaces_the_last(spark, tmp_path):
    at = T(2024, 3, 14, 13, 5)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_source(spark, src, {
        "account": [(40, "ann"), (41, None)], "envelope": [(1, 1)], "form_status_type": [(17, "held")], "batch_event": [],
        "batch": [(1, "ENW\n1", "scan_ni", None, at, 1, None), (2, "ENW_2", "scan_sim_1", "op", at, 1, None)],
        "form": [(7, 1, None, 17, " X1 ", at, None)],
        "form_event": [(7, 4, 40, T(2024, 3, 8, 9)), (7, 5, 40, T(2024, 3, 8, 10)), (7, 3, 41, at)]})
    lines = reports.report_run(spark, src, write_to=out)
    got = {(r.report, r.line_no): r.line for r in lines.collect()}
    assert got[("scan_report_belfast", 1)] == "1 2024-03-14 13:05:00 ENW 1 "
    assert got[("qa_report_weekly", 1)] == "ann 1"
    assert got[("identification_report_daily", 1)] == " = 1"
    assert got[("status_snapshot_report", 1)] == "X1,2024-03-14,ENW 1"
    assert _lines(f"{out}/scan_report_cardiff") == ["ENW_2"] and _lines(f"{out}/scan_report_scotland") == []
    assert sum(n.startswith("part-") for n in os.listdir(f"{out}/scan_report_scotland")) == 1
    reports.report_run(spark, src, as_of=T(2025, 1, 1), write_to=out)
    assert _lines(f"{out}/scan_report_cardiff") == []
