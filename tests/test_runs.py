"""Runs over real folders: routing, clean-up, review and monitoring, also after a stop or a failed action.

Every folder and row here is made up for the test and lives under pytest's
temporary directory.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from intake_support import write_source
from intakeops import config as C
from intakeops.jobs import monitors

T = dt.datetime
AS_OF = T(2024, 3, 15, 12)
ROUTED = (C.PRE_OCR, C.PRE_OCR_BACKUP, C.POST_OCR, C.HOTFOLDER, C.HOTFOLDER2, C.DATA)


def tree(root, areas, files):
    """Area folders with these files, as (area, path) or (area, path, days old)."""
    for area in areas:
        (root / area).mkdir(parents=True, exist_ok=True)
    for area, path, *age in files:
        (root / area / path).parent.mkdir(parents=True, exist_ok=True)
        (root / area / path).write_text(path)
        for days in age:
            at = (AS_OF - dt.timedelta(days=days)).replace(tzinfo=dt.UTC).timestamp()
            place = root / area / path
            while place != root / area:
                os.utime(place, (at, at))
                place = place.parent
    return {area: str(root / area) for area in areas}


def found(roots):
    return {f"{a}/{os.path.relpath(os.path.join(d, name), r)}" for a, r in roots.items() for d, folders, names in os.walk(r) for name in [*folders, *names]}


OLD = [(C.HEADERS, "ENW_1.pdf", 40), (C.HEADERS, "ENW_2.pdf", 3), (C.RELEASE, "1_X/a.tif", 0), (C.RELEASE, "tmp/a", 50),
       (C.DATA_BACKUP, "ENW_1/a", 40), (C.DATA_BACKUP, "old/ENW_3/a", 40), (C.RESCAN, "ENW_4/a", 20), (C.DATA, "ENW_5/batch.failed", 0), (C.DATA, "ENW_5/a", 0)]


FEED = [(k + 1, T(2024, 3, 15, 8 + k // 2), f"{k} X{k} C{k} AR01") for k in range(6)] + [(9, T(2024, 3, 15, 10), "0 X0 other AR02")]


def test_a_monitoring_run_writes_every_report_and_alerts_on_findings(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "src"), {
        "batch": [(k, f"ENW\n{k}" if k == 2 else None, "scan_ni", "op", T(2024, 1, k), 1, None) for k in (3, 2)],
        "envelope": [], "form": [], "form_status_type": [], "file_inventory": []})
    sent = {}
    out = monitors.monitoring_run(spark, source, write_to=str(tmp_path / "out"), alert=lambda check, lines: sent.update({check: list(lines)}))
    assert sent == {"stale": ["ENW 2", ""]}
    assert [(r.check, r.line_no) for r in out.orderBy("check", "line_no").collect()] == [("health", 1), ("health", 2), ("stale", 1), ("stale", 2)]
    for check, lines in {"stale": ["ENW 2", ""], "hung": [], "backlog": [], "ocr_queues": []}.items():
        parts = [name for name in os.listdir(tmp_path / "out" / check) if name.startswith("part-")]
        assert len(parts) == 1 and (tmp_path / "out" / check / parts[0]).read_text().splitlines() == lines
