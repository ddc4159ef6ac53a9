"""Streams across a restart, and the skew-proof ordering helpers against brute force.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from intake_support import frame, write_source
from intakeops import config as C
from intakeops.functions.ordered import replicate, with_previous
from intakeops.jobs.purge import batch_clear_down
from intakeops.streaming import incremental as S

T = dt.datetime


def _events(n_files: int, per_file: int, seed: int = 7):
    rng = random.Random(seed)
    files = []
    for f in range(n_files):
        rows = []
        for _ in range(per_file):
            day = T(2024, 3, 1) + dt.timedelta(days=rng.randrange(0, 10), hours=rng.randrange(0, 24))
            rows.append((rng.choice([None, 1, 2, 3]), rng.choice([3, 3, 4]), rng.choice([1, 2, 3, 99]), day))
        files.append(rows)
    return files


def _expected_counts(rows, accounts):
    out: dict = {}
    for form_id, kind, creator, when in rows:
        if kind == 3 and form_id is not None and creator in accounts:
            key = (when.date(), accounts[creator])
            out[key] = out.get(key, 0) + 1
    return out


def test_identification_stream_resumes_without_loss_or_double_counting(spark, tmp_path):
    accounts = {1: "ann", 2: "ann", 3: "bob"}
    files = _events(4, 50)
    src = str(tmp_path / "src")
    write_source(spark, src, {"account": list(accounts.items())})
    stream_dir = f"{src}/form_event.parquet"
    state = str(tmp_path / "state")
    for i, rows in enumerate(files[:2]):
        frame(spark, "form_event", rows).coalesce(1).write.mode("append").parquet(stream_dir)
    first = S.identification_counts_stream(spark, src, state_dir=state)
    assert first.count() > 0
    for rows in files[2:]:
        frame(spark, "form_event", rows).coalesce(1).write.mode("append").parquet(stream_dir)
    resumed = {(r.event_date, r.account_username): r.event_count
               for r in S.identification_counts_stream(spark, src, state_dir=state).collect()}
    assert resumed == _expected_counts([r for f in files for r in f], accounts)


def test_review_key_stream_emits_each_key_once_across_restarts(spark, tmp_path):
    src = str(tmp_path / "src")
    hour = T(2024, 3, 15, 9)
    write_source(spark, src, {"file_inventory": [("review_images", "9/X9", True, 0, hour)]})
    feed_dir = f"{src}/review_feed.parquet"
    state = str(tmp_path / "state")
    frame(spark, "review_feed", [(1, hour, "1 X1 C1 AR01 "), (2, hour, "9 X9 C9 AR01"), (3, hour, "2 X2")]) \
        .coalesce(1).write.mode("append").parquet(feed_dir)
    S.review_key_stream(spark, src, state_dir=state).collect()
    frame(spark, "review_feed", [(4, hour, "1 X1 C1 AP01"), (5, hour, "2 X2 C2 AR01")]) \
        .coalesce(1).write.mode("append").parquet(feed_dir)
    got = {(r.batch_barcode, r.form_barcode): (r.line_no, r.work_folder)
           for r in S.review_key_stream(spark, src, state_dir=state).collect()}
    assert got == {("1", "X1"): (1, "1_X1_C1_AR01"), ("2", "X2"): (5, "2_X2_C2_AR01")}
    assert spark.read.parquet(f"{state}/keys").count() == 2  # the sink itself holds no key twice


def _listing(rows):
    return [(area, path, is_dir, size, T(2024, 3, 15, 9)) for area, path, is_dir, size in rows]


def test_routing_stream_routes_each_batch_once(spark, tmp_path):
    pre, q2 = C.PRE_OCR, C.HOTFOLDER2
    batch_a = [(pre, "ENW_1", True, 0), (pre, "ENW_1/1_ENVELOPE", True, 0), (pre, "ENW_1/1_ENVELOPE/1.tif", False, 10),
               (pre, "ENW_1/2_CS01", True, 0), (pre, "ENW_1/2_CS01/1.tif", False, 9_000_000),
               (pre, "ENW_1/3_AR01", True, 0), (pre, "ENW_1/3_AR01/1.tif", False, 10)]
    marker_a = [(pre, "ENW_1/batch.scanned", False, 0)]
    batch_b = [(pre, "SC_2", True, 0), (pre, "SC_2/1_ENVELOPE", True, 0), (pre, "SC_2/2_COVLETT", True, 0),
               (pre, "SC_2/2_COVLETT/1.tif", False, 10)]
    marker_b = [(pre, "SC_2/batch.scanned", False, 0)]
    queue = [(q2, "ENW_9", True, 0), (q2, "ENW_9/readme.txt", False, 5)]
    src = str(tmp_path / "src")
    write_source(spark, src, {"docinfo_line": []})
    listing_dir = f"{src}/file_inventory.parquet"
    state = str(tmp_path / "state")
    # Batch B's folder arrives before its marker; batch A's marker is listed again after it was routed.
    frame(spark, "file_inventory", _listing(batch_a + marker_a + batch_b + queue)).coalesce(1) \
        .write.mode("append").parquet(listing_dir)
    first = {r.batch_path for r in S.intake_routing_stream(spark, src, state_dir=state).collect()}
    assert first == {"ENW_1"}
    frame(spark, "file_inventory", _listing(marker_a + marker_b + queue[:1])).coalesce(1) \
        .write.mode("append").parquet(listing_dir)
    got = {r.batch_path: (r.documents, r.to_post_ocr, r.folder_action, r.folder_dest)
           for r in S.intake_routing_stream(spark, src, state_dir=state).collect()}
    assert got == {"ENW_1": (3, 2, "move", C.HOTFOLDER), "SC_2": (2, 2, "delete", None)}


def test_routing_stream_does_not_depend_on_the_order_of_files(spark, tmp_path):
    rows = [(C.PRE_OCR, "ENW_1/1_ENVELOPE", True, 0), (C.PRE_OCR, "ENW_1/2_CS01", True, 0), (C.PRE_OCR, "ENW_1/2_CS01/1.tif", False, 9_000_000)]
    src = str(tmp_path / "src")
    write_source(spark, src, {"docinfo_line": []})
    for part in ([(C.PRE_OCR, "ENW_1/batch.scanned", False, 0)], rows):  # the marker's file comes first
        frame(spark, "file_inventory", _listing(part)).coalesce(1).write.mode("append").parquet(f"{src}/file_inventory.parquet")
    got = [(r.documents, r.to_post_ocr) for r in S.intake_routing_stream(spark, src).collect()]
    assert got == [(2, 2)]


def test_counts_go_on_after_a_purge_into_the_same_source(spark, tmp_path):
    accounts = {1: "ann", 2: "ann", 3: "bob"}
    files = _events(2, 50)
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    old = T(2023, 1, 1)
    write_source(spark, src, {
        "account": list(accounts.items()), "batch": [(1, "ENW_1", "scan_ni", "op", old, 6, old)], "envelope": [(1, 1)],
        "form": [(k, 1, None, 8, None, None, None) for k in range(1, 6)], "covering_letter": [], "batch_event": [], "entity_lock": []})
    frame(spark, "form_event", files[0]).coalesce(1).write.parquet(f"{src}/form_event.parquet")
    S.identification_counts_stream(spark, src, state_dir=state).collect()
    batch_clear_down(spark, src, publish_to=src)
    frame(spark, "form_event", files[1]).coalesce(1).write.mode("append").parquet(f"{src}/form_event.parquet")
    got = {(r.event_date, r.account_username): r.event_count for r in S.identification_counts_stream(spark, src, state_dir=state).collect()}
    assert got == _expected_counts([r for f in files for r in f], accounts)


def _brute_previous(rows):
    out = {}
    by_key: dict = {}
    for k, v, c in sorted(rows):
        by_key.setdefault(k, []).append((v, c))
    for k, seq in by_key.items():
        for i, (v, c) in enumerate(seq):
            out[(k, v, c)] = (seq[i - 1][1] if i else None, i == 0)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 40), st.sampled_from("abc")),
                min_size=1, max_size=60, unique=True))
def test_with_previous_matches_brute_force_even_for_one_dominant_key(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v bigint, c string")
    got = {(r.k, r.v, r.c): (r.prev_c, r.is_first)
           for r in with_previous(df, ["k"], ["v", "c"], ["c"], num_partitions=5).collect()}
    assert got == _brute_previous(rows)


def test_replicate_restores_every_copy(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 25_003)], "x string, copies bigint")
    counts = replicate(df, "copies", chunk=1000).groupBy("x").count().toPandas()
    assert dict(zip(counts.x, counts["count"])) == {"a": 1, "c": 25_003}


def test_snapshot_prune_keeps_exactly_keep_rows_with_many_copies(spark):
    from intakeops.operators.snapshots import snapshot_prune

    rows = [(1, 5, "x")] * 120 + [(1, 9, "y")] * 3 + [(2, 1, "z")] * 10
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["snapshot_key", "version", "content"]))
    pruned = snapshot_prune(df, keep=50).groupBy("snapshot_key", "version").count().collect()
    assert sorted(tuple(r) for r in pruned) == [(1, 5, 73)]
