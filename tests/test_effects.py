"""Effects: publishing a purge, carrying out file plans, listing real folders, strict reading.

Every folder and row here is made up for the test and lives under pytest's
temporary directory.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from intake_support import frame, write_source
from intakeops import config as C
from intakeops.jobs import purge as purge_jobs
from intakeops.plans import versions
from intakeops.sources.tables import SchemaMismatch, Tables, footer_schemas, read_table

T = dt.datetime
AS_OF = T(2024, 3, 15, 12)


def _purge_source(spark, folder):
    return write_source(spark, folder, {
        "batch": [(1, "ENW_1", "scan_ni", "op", T(2024, 1, 1), 6, T(2024, 1, 2)),
                  (2, "ENW_2", "scan_ni", "op", T(2024, 1, 1), 6, T(2024, 1, 2)),
                  (3, "ENW_3", "scan_ni", "op", T(2024, 3, 1), 1, None)],
        "envelope": [(11, 1), (12, 2), (13, 3), (14, None)],
        "form": [(101, 11, 1001, 8, "X1", None, "C"), (102, 12, 1002, 3, "X2", None, "C"),
                 (103, 13, 1003, 8, "X3", None, "C"), (104, None, None, 8, "X4", None, "C")],
        "covering_letter": [(101, 11, 2001), (201, 12, 2002)],
        "form_status_type": [(8, "accepted"), (3, "invalid")],
        "account": [(1, "ann")],
        "form_event": [(101, 3, 1, T(2024, 1, 1)), (101, 3, 1, T(2024, 1, 1)), (102, 3, 1, T(2024, 1, 1)),
                       (None, 3, 1, T(2024, 1, 1))],
        "batch_event": [(1, 6, 1, T(2024, 1, 2)), (1, 6, 1, T(2024, 1, 2)), (2, 6, 1, T(2024, 1, 2))],
        "entity_lock": [(2, 101), (1, 101), (1, 201), (2, 102)],
        "file_inventory": [], "docinfo_line": [], "review_feed": [],
    })


def test_purge_publishes_a_consistent_version_and_a_rerun_removes_nothing(spark, tmp_path):
    src = _purge_source(spark, str(tmp_path / "src"))
    target = str(tmp_path / "published")
    planned = {r.table_name: (r.rows_before, r.rows_removed) for r in purge_jobs.batch_clear_down(spark, src).collect()}
    counts = {r.table_name: (r.rows_before, r.rows_removed, r.rows_after)
              for r in purge_jobs.batch_clear_down(spark, src, publish_to=target).collect()}
    assert {k: v[:2] for k, v in counts.items()} == planned
    assert counts["batch"] == (3, 1, 2)
    assert counts["form_event"] == (4, 2, 2)
    assert counts["entity_lock"] == (4, 2, 2)
    assert counts["batch_event"] == (3, 2, 1)
    assert sorted(r.batch_id for r in read_table(spark, target, "batch").collect()) == [2, 3]
    assert sorted(r.form_id for r in read_table(spark, target, "form").collect()) == [102, 103, 104]
    assert read_table(spark, target, "account").count() == 1
    again = {r.table_name: r.rows_removed for r in purge_jobs.batch_clear_down(spark, target).collect()}
    assert set(again.values()) == {0}
    assert versions.committed_versions(spark, target) == [1]


def _by_files(spark, folder, table, groups):
    """A table stored as one file per group of rows."""
    for rows in groups:
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_purge_rewrites_only_files_that_hold_purged_rows(spark, tmp_path):
    src = _purge_source(spark, str(tmp_path / "a folder"))
    late = [[(k, k % 3 + 2)] for k in range(20, 26)]  # envelopes of batches that stay
    _by_files(spark, src, "envelope", late)
    _by_files(spark, src, "form_event", [[(102, 3, 1, T(2024, 2, k))] for k in range(1, 6)])
    before = {n: versions.table_files(spark, src, n) for n in ("envelope", "form_event", "account")}
    rows = {n: read_table(spark, src, n).count() for n in before}
    counts = {r.table_name: (r.rows_before, r.rows_removed) for r in purge_jobs.batch_clear_down(spark, src, publish_to=src).collect()}
    assert counts["envelope"] == (rows["envelope"], 1) and counts["form_event"] == (rows["form_event"], 2)
    for name in ("envelope", "form_event"):
        files = versions.table_files(spark, src, name)
        assert files.folders[0] == before[name].folders[0] and len(files.folders) == 2 and len(files.replaced) == 1
        assert read_table(spark, src, name).count() == rows[name] - counts[name][1]
        read = read_table(spark, src, name, file_column="file")
        assert not {r.file for r in read.select("file").distinct().collect()} & set(files.replaced)
    assert versions.table_files(spark, src, "account") == before["account"]
    # A row that arrives later is seen, and a second purge takes the rewritten file's place once more.
    _by_files(spark, src, "envelope", [[(99, 3)]])
    assert 99 in {r.envelope_id for r in read_table(spark, src, "envelope").collect()}
    purge_jobs.batch_clear_down(spark, src, as_of=T(2024, 3, 15, 12), publish_to=src).collect()
    assert versions.committed_versions(spark, src) == [1, 2] and read_table(spark, src, "envelope").count() == rows["envelope"]


def test_purge_of_partitioned_tables(spark, tmp_path):
    src = _purge_source(spark, str(tmp_path / "src"))
    folder = str(tmp_path / "parted")
    t = Tables(spark, src)
    for name in ("batch", "envelope", "covering_letter", "form_status_type", "account", "form", "batch_event",
                 "entity_lock", "file_inventory", "docinfo_line", "review_feed"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    t.form_event.write.partitionBy("form_event_type_id").parquet(f"{folder}/form_event.parquet")
    purge_jobs.batch_clear_down(spark, folder, publish_to=folder).collect()
    assert sorted(r.form_event_form_id or 0 for r in read_table(spark, folder, "form_event").collect()) == [0, 102]


def test_purge_keeps_unknown_columns(spark, tmp_path):
    src = _purge_source(spark, str(tmp_path / "src"))
    t = Tables(spark, src)
    # An extra column the purge does not know must survive.
    wide = t.form.withColumn("form_note", F.lit("kept"))
    folder = str(tmp_path / "wide")
    for name in ("batch", "envelope", "covering_letter", "form_status_type", "account", "form_event",
                 "batch_event", "entity_lock", "file_inventory", "docinfo_line", "review_feed"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    wide.write.parquet(f"{folder}/form.parquet")
    purge_jobs.batch_clear_down(spark, folder, publish_to=str(tmp_path / "pub")).collect()
    out = read_table(spark, str(tmp_path / "pub"), "form")
    assert "form_note" in out.columns and {r.form_note for r in out.collect()} == {"kept"}


def test_an_uncommitted_version_is_invisible(spark, tmp_path):
    src = _purge_source(spark, str(tmp_path / "src"))
    target = str(tmp_path / "pub")
    purge_jobs.batch_clear_down(spark, src, publish_to=target).collect()
    # A later run that stopped after writing data but before committing.
    read_table(spark, target, "batch").limit(0).write.parquet(versions.version_dir(target, 2) + "/batch.parquet")
    assert read_table(spark, target, "batch").count() == 2


def test_survivors_and_removed_rows_add_up(spark, tmp_path):
    from intakeops.operators import purge as P
    from intakeops.plans.purge_commit import plan

    src = _purge_source(spark, str(tmp_path / "src"))
    tables, _, keys = plan(spark, src, AS_OF)
    for name, (cols, key_set) in P.removal_plan(keys).items():
        total = tables[name].count()
        assert P.removed_rows(tables[name], cols, key_set).count() + P.surviving_rows(
            tables[name], cols, key_set).count() == total


def test_reading_fails_on_missing_or_mistyped_columns(spark, tmp_path):
    folder = str(tmp_path / "bad")
    spark.createDataFrame([(1, "x")], "batch_id int, batch_name string").write.parquet(f"{folder}/batch.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "batch")
    spark.createDataFrame([(1, 2, "extra")], "envelope_id bigint, envelope_batch_id bigint, note string") \
        .write.parquet(f"{folder}/envelope.parquet")
    assert read_table(spark, folder, "envelope").columns == ["envelope_id", "envelope_batch_id", "note"]


def _tree(root):
    os.makedirs(f"{root}/{C.PRE_OCR}/B1/1_ENVELOPE")
    os.makedirs(f"{root}/{C.PRE_OCR}/B1/empty_dir")
    with open(f"{root}/{C.PRE_OCR}/B1/batch.scanned", "wb"):
        pass
    with open(f"{root}/{C.PRE_OCR}/B1/1_ENVELOPE/1.tif", "wb") as fh:
        fh.write(b"x" * 10)
    os.makedirs(f"{root}/{C.HEADERS}")
    with open(f"{root}/{C.HEADERS}/B1.pdf", "wb") as fh:
        fh.write(b"pdf")
    return {a: f"{root}/{a}" for a in (C.PRE_OCR, C.HEADERS, C.POST_OCR, C.PRE_OCR_BACKUP)}


def test_every_file_of_a_table_is_checked_and_its_extra_columns_kept(spark, tmp_path):
    path = str(tmp_path / "envelope.parquet")
    spark.createDataFrame([(1, 1)], "envelope_id bigint, envelope_batch_id bigint").coalesce(1).write.parquet(path)
    spark.createDataFrame([(2, 1, "x")], "envelope_id bigint, envelope_batch_id bigint, note string").coalesce(1).write.mode("append").parquet(path)
    assert {(r.envelope_id, r.note) for r in read_table(spark, str(tmp_path), "envelope").collect()} == {(1, None), (2, "x")}
    spark.createDataFrame([(3,)], "envelope_id bigint").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "envelope")


def test_footer_schema_matches_spark_and_leaves_partitioned_folders_to_spark(spark, tmp_path):
    rows = [(1, "ENW_1", "scan_ni", "op", T(2024, 3, 1), 6, None, "extra")]
    df = spark.createDataFrame(rows, "batch_id bigint, batch_name string, batch_scanner_name string, "
                                     "batch_scan_person string, batch_scanned timestamp_ntz, batch_status_id int, "
                                     "batch_processed_date timestamp_ntz, note string")
    flat, parted = str(tmp_path / "flat.parquet"), str(tmp_path / "parted.parquet")
    df.repartition(3).write.parquet(flat)
    df.write.partitionBy("batch_status_id").parquet(parted)
    assert footer_schemas(spark, flat) == [spark.read.parquet(flat).schema]
    assert footer_schemas(spark, parted) == []
    assert footer_schemas(spark, str(tmp_path / "missing")) == []
    assert read_table(spark, str(tmp_path), "parted").columns == spark.read.parquet(parted).columns


AREAS = (C.PRE_OCR, C.PRE_OCR_BACKUP, C.POST_OCR, C.HOTFOLDER, C.HOTFOLDER2, C.DATA)


def _shared(root, files):
    """Area folders holding these files, as (area, path, content)."""
    for area in AREAS:
        (root / area).mkdir(parents=True, exist_ok=True)
    for area, path, body in files:
        (root / area / path).parent.mkdir(parents=True, exist_ok=True)
        (root / area / path).write_text(body)
    return {area: str(root / area) for area in AREAS}


BATCHES = [(C.PRE_OCR, f"{b}/{f}", f"{b} {f}") for b in ("ENW_1", "ENW_2")
           for f in ("1_ENVELOPE/1.tif", "2_RA01/1.tif", "2_RA01/2_NOTE/1.tif", "loose.txt", "batch.scanned")]


def _found(roots):
    return {f"{a}/{os.path.relpath(os.path.join(d, f), r)}": open(os.path.join(d, f)).read()
            for a, r in roots.items() for d, _, names in os.walk(r) for f in names}
