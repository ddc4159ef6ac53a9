"""Hand-built edge cases for every threshold and semantic rule of the operators.

All rows are made up for these tests.  The run time is 2024-03-15 12:00:00
unless a test says otherwise.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from intake_support import frame
from intakeops import config as C
from intakeops.operators import monitors as M
from intakeops.operators import purge as P
from intakeops.operators import reports as R
from intakeops.operators import snapshots as SN

T = dt.datetime
AS_OF = T(2024, 3, 15, 12, 0, 0)


def _batch(i, name="ENW_1_1", scanner="scan_ni", scanned=T(2024, 3, 15), status=1, processed=None, person="op"):
    return (i, name, scanner, person, scanned, status, processed)


def _inv(area, path, is_dir=False, size=0, mtime=T(2024, 3, 15, 11, 55)):
    return (area, path, is_dir, size, mtime)


def test_recent_window_is_strict_with_no_upper_bound(spark):
    b = frame(spark, "batch", [
        _batch(1, scanned=T(2024, 3, 14, 12, 0, 0)), _batch(2, scanned=T(2024, 3, 14, 12, 0, 1)),
        _batch(3, scanned=T(2024, 3, 16)), _batch(4, scanner=None), _batch(5, scanner="SCAN_NI "),
    ])
    assert sorted(r.batch_id for r in R.recent_batches(b, ["scan_ni", "scan_ni"], AS_OF).collect()) == [2, 3]


def test_cardiff_names_sorted_with_nulls_last_and_repeats_kept(spark):
    b = frame(spark, "batch", [
        _batch(1, "b", "scan_sim_1"), _batch(2, None, "scan_sim_2"), _batch(3, "a", "scan_sim_3"),
        _batch(4, "a", "scan_sim_1"), _batch(5, "z", "scan_ni"),
    ])
    assert [r.batch_name for r in R.recent_batch_names(b, as_of=AS_OF).collect()] == ["a", "a", "b", None]


def _account(rows=((1, "ann"), (2, "ann"), (3, "bob"), (4, None))):
    return list(rows)


def test_identification_daily_day_bounds_nulls_and_shared_names(spark):
    ev = frame(spark, "form_event", [
        (10, 3, 1, T(2024, 3, 14, 0, 0, 0)), (11, 3, 2, T(2024, 3, 14, 23, 59, 59)),
        (12, 3, 1, T(2024, 3, 15, 0, 0, 0)), (None, 3, 1, T(2024, 3, 14, 8)),
        (13, 3, 99999, T(2024, 3, 14, 8)), (14, 4, 1, T(2024, 3, 14, 8)),
        (15, 3, 4, T(2024, 3, 14, 9)), (15, 3, 4, T(2024, 3, 14, 9)),
    ])
    acc = frame(spark, "account", _account())
    got = {r.account_username: r.event_count for r in R.identification_daily(ev, acc, AS_OF).collect()}
    assert got == {"ann": 2, None: 2}


def test_identification_monthly_covers_whole_previous_month(spark):
    ev = frame(spark, "form_event", [
        (1, 3, 3, T(2024, 1, 31, 23)), (2, 3, 3, T(2024, 2, 1)), (3, 3, 3, T(2024, 2, 29, 23, 59, 59)),
        (4, 3, 3, T(2024, 3, 1)),
    ])
    got = R.identification_monthly(ev, frame(spark, "account", _account()), AS_OF).collect()
    assert [(r.account_username, r.event_count) for r in got] == [("bob", 2)]


def test_qa_cohort_is_one_day_and_counts_actions_of_any_date(spark):
    ev = frame(spark, "form_event", [
        (100, 4, 1, T(2024, 3, 8, 9)), (100, 4, 1, T(2024, 3, 8, 10)), (100, 5, 1, T(2024, 1, 5)),
        (200, 4, 2, T(2024, 3, 9, 9)), (200, 5, 2, T(2024, 3, 9, 10)),
        (100, 8, 2, T(2024, 3, 10)), (100, 19, 99999, T(2024, 3, 10)),
    ])
    got = {(r.account_id, r.account_username): r.event_count
           for r in R.qa_cohort_activity(ev, frame(spark, "account", _account()), AS_OF, 7).collect()}
    assert got == {(1, "ann"): 1, (2, "ann"): 1}


def test_storage_counts_only_listed_accounts(spark):
    ev = frame(spark, "batch_event", [(1, 6, 130, T(2024, 3, 14, 8)), (2, 6, 131, T(2024, 3, 14, 8)),
                                      (3, 1, 130, T(2024, 3, 14, 8)), (4, 6, 130, T(2024, 3, 13, 8))])
    acc = frame(spark, "account", [(130, "store"), (131, "other")])
    assert [(r.account_username, r.event_count) for r in R.storage_daily(ev, acc, AS_OF).collect()] == [("store", 1)]


def test_status_snapshot_exclusions_trimming_and_order(spark):
    b = frame(spark, "batch", [_batch(1, " ENW_1_1 "), _batch(2, "SC_"), _batch(3, "SCAN"), _batch(4, "EFS_1_1"),
                               _batch(5, None), _batch(6, "SC_12")])
    env = frame(spark, "envelope", [(i, i) for i in range(1, 7)])
    f = frame(spark, "form", [
        (1, 1, None, 17, " X1\t", T(2024, 2, 1), "C"), (2, 2, None, 17, "X2", T(2024, 1, 1), "C"),
        (3, 3, None, 17, "X3", T(2024, 1, 1), "C"), (4, 4, None, 17, "X4", T(2024, 1, 1), "C"),
        (5, 5, None, 17, "X5", T(2024, 1, 1), "C"), (6, 6, None, 17, "X6", T(2024, 1, 1), "C"),
        (7, 1, None, 17, None, None, "C"), (8, 1, None, 8, "X8", T(2024, 1, 1), "C"),
    ])
    st = frame(spark, "form_status_type", [(17, "held"), (8, "accepted")])
    got = [(r.form_id, r.form_barcode, r.batch_name) for r in R.status_snapshot(f, env, b, st).collect()]
    assert got == [(2, "X2", "SC_"), (1, "X1\t", "ENW_1_1"), (7, None, "ENW_1_1")]


def test_stale_batches_strict_cutoff(spark):
    b = frame(spark, "batch", [_batch(1, scanned=T(2024, 2, 14, 12)), _batch(2, scanned=T(2024, 2, 14, 11, 59, 59)),
                               _batch(3, scanned=T(2024, 1, 1), status=2)])
    assert [r.batch_id for r in M.stale_batches(b, 1, AS_OF).collect()] == [2]


def test_invalid_forms_need_a_status_lookup(spark):
    b = frame(spark, "batch", [_batch(1)])
    env = frame(spark, "envelope", [(1, 1)])
    f = frame(spark, "form", [(1, 1, None, 15, "X", None, "C"), (2, 1, None, 3, "Y", None, "C")])
    st = frame(spark, "form_status_type", [(3, "bad")])
    assert [r.form_id for r in M.invalid_status_forms(f, env, b, st).collect()] == [2]


def test_unprocessed_entries_and_queue_depth_prefix_rules(spark):
    inv = frame(spark, "file_inventory", [
        _inv(C.DATA, "SCAN_1", True), _inv(C.HOTFOLDER, "SCAN_1", True), _inv(C.HOTFOLDER, "x/SC_1", True),
        _inv(C.HOTFOLDER2, "NI_1", True),
    ])
    assert [r.rel_path for r in M.unprocessed_entries(inv).collect()] == ["SCAN_1"]
    depths = {r.queue: r.depth for r in M.queue_depths(inv).collect()}
    assert depths == {C.HOTFOLDER: 1, C.HOTFOLDER2: 1}


def test_hung_manifests_by_minutes(spark):
    inv = frame(spark, "file_inventory", [
        _inv(C.DATA, "A/docinfo.txt", mtime=AS_OF - dt.timedelta(minutes=119)),
        _inv(C.DATA, "B/docinfo.txt", mtime=AS_OF - dt.timedelta(minutes=121)),
        _inv(C.DATA, "docinfo.txt", mtime=AS_OF - dt.timedelta(minutes=500)),
    ])
    got = sorted((r.rel_path, r.batch_name) for r in M.hung_batches(inv, AS_OF).collect())
    assert got == [("B/docinfo.txt", "B"), ("docinfo.txt", C.DATA)]


def test_backlog_alerts_above_the_limit(spark):
    def rows(n):
        return [_inv(C.DATA, f"ENW_{i}", True) for i in range(n)] + [_inv(C.DATA, ".snapshot", True),
                                                                    _inv(C.DATA, "ENW_0/deep", True)]
    quiet = M.backlog(frame(spark, "file_inventory", rows(50))).collect()[0]
    loud = M.backlog(frame(spark, "file_inventory", rows(51))).collect()[0]
    empty = M.backlog(frame(spark, "file_inventory", [])).collect()[0]
    assert (quiet.entries, quiet.alert, loud.entries, loud.alert) == (50, False, 51, True)
    assert (empty.entries, empty.alert) == (0, False)


def test_saturation_needs_every_queue_above_the_limit(spark):
    def sat(d1, d2, **kw):
        depths = spark.createDataFrame([(C.HOTFOLDER, d1), (C.HOTFOLDER2, d2)], "queue string, depth bigint")
        return [r.saturated for r in M.ocr_queue_saturation(depths, **kw).collect()]
    assert sat(26, 25) == [False, False]
    assert sat(26, 26) == [True, True]
    assert sat(30, 30, bypass_ocr=True) == []
    assert sat(30, 30, balance=False) == []


def test_purge_candidates_truncate_only_the_processed_side(spark):
    b = frame(spark, "batch", [
        _batch(1, status=6, processed=T(2024, 2, 14, 23)), _batch(2, status=6, processed=T(2024, 2, 15, 0)),
        _batch(3, status=6, processed=None), _batch(4, status=5, processed=T(2024, 1, 1)),
    ])
    assert sorted(r.batch_id for r in P.purge_candidates(b, AS_OF).collect()) == [1]
    assert sorted(r.batch_id for r in P.purge_candidates(b, T(2024, 3, 15)).collect()) == []


def _purge_world(spark):
    b = frame(spark, "batch", [_batch(i, status=6, processed=T(2024, 1, 1)) for i in (1, 2, 3, 4)])
    env = frame(spark, "envelope", [(11, 1), (12, 2), (13, 3), (14, 4), (15, None)])
    f = frame(spark, "form", [
        (101, 11, 1001, 8, "X", None, "C"), (102, 11, 1002, 10, "X", None, "C"),
        (103, 12, 1003, 8, "X", None, "C"), (104, 12, 1004, 3, "X", None, "C"),
        (105, 13, 1005, 8, "X", None, "C"), (106, 13, 1001, None, "X", None, "C"),
    ])
    letters = frame(spark, "covering_letter", [(101, 11, 2001), (201, 12, 2002), (202, 14, None)])
    return b, env, f, letters


def test_purge_blocking_rules(spark):
    b, env, f, letters = _purge_world(spark)
    cand = P.purge_candidates(b, AS_OF)
    blocked = P.purge_blocked(cand, env, f)
    assert [(r.batch_id, r.blocking_forms) for r in blocked.collect()] == [(2, 1)]
    assert sorted(r.batch_id for r in P.purge_eligible(cand, blocked).collect()) == [1, 3, 4]


def test_purge_cascade_asymmetries(spark):
    b, env, f, letters = _purge_world(spark)
    cand = P.purge_candidates(b, AS_OF)
    keys = P.PurgeKeys(P.purge_eligible(cand, P.purge_blocked(cand, env, f)), env, f, letters)
    assert sorted(r.image_id for r in P.purge_images(keys).collect()) == [1001, 1002, 1005, 2001]
    locks = frame(spark, "entity_lock", [(1, 105), (2, 105), (1, 101), (1, 101), (3, 101), (2, 103)])
    got = sorted((r.entity_lock_type_id, r.entity_lock_entity_id) for r in P.purge_locks(locks, keys).collect())
    assert got == [(1, 101), (1, 101), (2, 105)]
    marked = P.mark_image_rows(_image_world(spark), keys)
    gone = {name: df.filter("_removed") for name, df in marked.items()}
    assert sorted(r.image_id for r in gone["image"].collect()) == [1001, 2001]
    assert sorted((r.child_record_table, r.child_record_image_id) for r in gone["child_record"].collect()) == [
        ("form_issue", None), ("image_comment", 1001)]
    assert sorted(r.attachment_id for r in gone["attachment"].collect()) == [1, 2, 3]


def _image_world(spark):
    return {
        "image": frame(spark, "image", [(1001,), (2001,), (9999,)]),
        "child_record": frame(spark, "child_record", [
            (kind, image, form, None, None, None) for kind, image, form in (
                ("image_comment", 2001, None), ("image_comment", 1001, None), ("Image_comment", 1001, None),
                ("form_issue", None, 101), ("form_issue", None, 103), ("form_issue", None, None))]),
        "attachment": frame(spark, "attachment", [(1, 101, 1001), (2, 999, 1001), (3, None, 1005), (4, 103, 1003), (5, None, None)]),
    }


def test_image_purge_plans_have_no_nested_loop(spark):
    b, env, f, letters = _purge_world(spark)
    keys = P.PurgeKeys(P.purge_candidates(b, AS_OF), env, f, letters)
    for df in P.mark_image_rows(_image_world(spark), keys).values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_rows_without_a_key_are_not_purged_by_one_task(spark):
    b, env, f, letters = _purge_world(spark)
    keys = P.PurgeKeys(P.purge_candidates(b, AS_OF), env, f, letters)
    rows = [("image_event", 5000 + i, None, None, None, None) for i in range(400)]
    rows += [("form_issue", None, None, None, None, f"issue {i}") for i in range(400)]
    tables = _image_world(spark) | {"child_record": frame(spark, "child_record", rows),
                                    "attachment": frame(spark, "attachment", [(i, None, None) for i in range(800)])}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        marked = P.mark_image_rows(tables, keys)
        for name in ("child_record", "attachment"):
            by_task = marked[name].groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("_removed").alias("removed")).collect()
            assert sum(r.rows for r in by_task) == 800 and max(r.rows for r in by_task) < 400
            assert not any(r.removed for r in by_task)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _routing_inv(spark, extra=()):
    rows = [
        _inv(C.PRE_OCR, "B1", True), _inv(C.PRE_OCR, "B1/batch.scanned"),
        _inv(C.PRE_OCR, "B1/1_ENVELOPE", True), _inv(C.PRE_OCR, "B1/2_COVLETT_x", True),
        _inv(C.PRE_OCR, "B1/3_envelope", True), _inv(C.PRE_OCR, "B1/misc", True),
        _inv(C.PRE_OCR, "B1/4_RA01", True), _inv(C.PRE_OCR, "B1/4_RA01/1.tif", size=8_500_000),
        _inv(C.PRE_OCR, "B1/5_RA01", True), _inv(C.PRE_OCR, "B1/5_RA01/1.tif", size=8_500_001),
        _inv(C.PRE_OCR, "B1/6_RA01", True), _inv(C.PRE_OCR, "B1/6_RA01/1.TIF", size=9_000_000),
        _inv(C.PRE_OCR, "B1/7_RA01", True), _inv(C.PRE_OCR, "B1/7_RA01/1.tif", size=5_000_000),
        _inv(C.PRE_OCR, "B1/7_RA01/2.tif", size=5_000_000),
        _inv(C.PRE_OCR, "B2", True), _inv(C.PRE_OCR, "B2/batch.scanned"), _inv(C.PRE_OCR, "B2/1_ENVELOPE", True),
        _inv(C.PRE_OCR, "B2/2_COVLETT", True), _inv(C.PRE_OCR, "B2/.hidden"),
        _inv(C.PRE_OCR, "B3", True), _inv(C.PRE_OCR, "B3/batch.scanned"), _inv(C.PRE_OCR, "B3/1_ENVELOPE", True),
        _inv(C.PRE_OCR, "B3/loose.txt"),
        _inv(C.PRE_OCR, "scanner/B4", True), _inv(C.PRE_OCR, "scanner/B4/batch.scanned"),
        _inv(C.PRE_OCR, "batch.scanned"),
    ] + list(extra)
    return frame(spark, "file_inventory", rows)


def test_snapshot_changes_and_prune(spark):
    snaps = spark.createDataFrame(
        [(1, 1, "A"), (1, 2, "A"), (1, 3, "B\nx"), (1, 4, "A"), (1, 4, "A"), (2, 9, "q")],
        "snapshot_key bigint, version bigint, content string")
    got = sorted((r.snapshot_key, r.version, r.is_baseline, r.added, r.removed)
                 for r in SN.snapshot_changes(snaps).collect())
    assert got == [(1, 1, True, [], []), (1, 3, False, ["B", "x"], ["A"]), (1, 4, False, ["A"], ["B", "x"]),
                   (2, 9, True, [], [])]
    many = spark.createDataFrame([(7, v, "c") for v in range(1, 52)] + [(8, 1, "c")] * 3,
                                 "snapshot_key bigint, version bigint, content string")
    assert [(r.snapshot_key, r.version) for r in SN.snapshot_prune(many).collect()] == [(7, 1)]
    assert SN.snapshot_prune(many, keep=2).filter(F.col("snapshot_key") == 8).count() == 1


def _brute_changes(rows):
    from collections import Counter
    out, by_key = [], {}
    for k, v, c in sorted(rows):
        by_key.setdefault(k, []).append((v, c))
    for k, seq in by_key.items():
        for i, (v, c) in enumerate(seq):
            if i == 0:
                out.append((k, v, c, True, [], []))
            elif c != seq[i - 1][1]:
                now, before = Counter(c.split("\n")), Counter(seq[i - 1][1].split("\n"))
                out.append((k, v, c, False, sorted((now - before).elements()), sorted((before - now).elements())))
    return sorted(out)


@pytest.mark.parametrize("inline_lines", [0, 3, 256])
def test_snapshot_changes_match_brute_force_inline_and_by_aggregate(spark, inline_lines):
    rng = random.Random(inline_lines)
    words = ["a", "b", "", "c c", "b"]
    rows = [(rng.randrange(3), rng.randrange(12), "\n".join(rng.choice(words) for _ in range(rng.randrange(1, 6))))
            for _ in range(80)]
    rows += [(9, 1, "x\ny\ny"), (9, 2, "y\nx\ny"), (9, 3, "y\nx\ny"), (9, 3, "y\nx\ny")]
    snaps = spark.createDataFrame(rows, "snapshot_key bigint, version bigint, content string")
    got = sorted((r.snapshot_key, r.version, r.content, r.is_baseline, list(r.added), list(r.removed))
                 for r in SN.snapshot_changes(snaps, inline_lines=inline_lines).collect())
    assert got == _brute_changes(rows)


def test_batch_turnaround_counts_and_nearest_rank_percentiles(spark):
    scan = T(2024, 2, 10, 8)
    rows = [(i, "ENW_1", "s", "op", scan, 6, scan + dt.timedelta(hours=i)) for i in range(1, 26)]
    rows += [
        (100, "ENW_2", "s", "op", scan, 6, scan - dt.timedelta(hours=1)),   # processed before its scan
        (101, "ENW_3", "s", "op", scan, 6, None),
        (102, None, "s", "op", T(2024, 3, 1), 1, T(2024, 3, 1, 0, 30)),
        (103, "SC_1", "s", "op", None, 6, T(2024, 3, 2)),
    ]
    got = {(r.origin, r.scan_month): (r.batches, r.processed, r.turnaround_p50_hours, r.turnaround_p90_hours,
                                      r.turnaround_max_hours)
           for r in R.batch_turnaround(frame(spark, "batch", rows)).collect()}
    assert got == {("ENW", dt.date(2024, 2, 1)): (27, 25, 13.0, 23.0, 25.0),
                   ("other", dt.date(2024, 3, 1)): (1, 1, 0.5, 0.5, 0.5)}
