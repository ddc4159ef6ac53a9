"""Publishing a purge as one consistent new version of the intake tables.

Steps, each safe to repeat:

1. the key sets are frozen with a reliable checkpoint in the shared
   checkpoint folder, so every table is cut with exactly the same keys even
   if executors are lost and stages recompute;
2. of every purged table, the files that hold purged rows are found, and their
   surviving rows (all columns, known or not) are written to a fresh folder;
3. one manifest is written and committed (see ``intakeops.plans.versions``).  It
   puts the new files in the place of those they were made from; all other files
   serve the new version as they are.

The work so grows with the files that hold old batches, not with the tables.
Until step 3 the previous version stays live; a stopped run is simply run
again.  After step 3 a rerun finds nothing left to purge.  Purged rows remain
in the replaced files until the storage's retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.operators import purge as P
from intakeops.plans import versions
from intakeops.plans.versions import TableFiles
from intakeops.session import checkpoint_dir
from intakeops.sources.tables import Tables, read_table

PURGED_TABLES = ("batch", "envelope", "form", "covering_letter", "form_event", "batch_event", "entity_lock")
#: Tables that may come with a source; the manifest lists those that do.
OPTIONAL_TABLES = (*P.IMAGE_TABLES, "events", "file_plan")
ALL_TABLES = PURGED_TABLES + ("form_status_type", "account", "file_inventory", "docinfo_line", "review_feed")

FILE = "_file"
COUNTS = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
RowChoice = Callable[[DataFrame], DataFrame]


def plan(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF, days: int = C.PURGE_DAYS,
         freeze: bool = False) -> tuple[dict[str, DataFrame], DataFrame, P.PurgeKeys]:
    """The tables, the blocked batches and the purge key sets of one run."""
    t = Tables(spark, source)
    tables = {n: getattr(t, n) for n in PURGED_TABLES}
    candidates = P.purge_candidates(t.batch, as_of, days)
    blocked = P.purge_blocked(candidates, t.envelope, t.form)
    eligible = P.purge_eligible(candidates, blocked)
    if freeze:
        checkpoint_dir(spark)
    keys = P.PurgeKeys(eligible, t.envelope, t.form, t.covering_letter,
                       freeze=(lambda df: df.checkpoint(eager=True)) if freeze else None)
    return tables, blocked, keys


def _without(spark: SparkSession, source: str, name: str, removed: RowChoice, kept: RowChoice, folder: str) -> tuple[TableFiles, int]:
    """The files of a table once its purged rows are gone, and how many these were.

    ``removed`` and ``kept`` pick the purged and the surviving rows of a table.
    Only files with purged rows are read whole and written anew, to ``folder``.
    """
    files = versions.table_files(spark, source, name)
    rows = read_table(spark, source, name, file_column=FILE)
    # One row per file that changes, fewer than the driver lists for any scan of the table.
    touched = {r[FILE]: r["count"] for r in removed(rows).groupBy(FILE).count().collect()}
    if not touched:
        return files, 0
    kept(rows.filter(F.col(FILE).isin(*touched))).drop(FILE).write.parquet(folder)
    return versions.live_files(spark, TableFiles((*files.folders, folder), (*files.replaced, *touched))), sum(touched.values())


def publish_purge(spark: SparkSession, source: str, target: str | None = None, as_of: dt.datetime = C.DEFAULT_AS_OF,
                  days: int = C.PURGE_DAYS, images: bool | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Take the purged rows out of all tables in a new version and switch to it.

    ``target`` is the root that receives the version (default: ``source``
    itself).  The image tables are purged with the rest where the source has
    them, or in any case with ``images``.  Files without purged rows stay where
    they are.  Returns the counts of the seven tables and of the image tables,
    taken with the frozen keys.
    """
    target = target or source
    there = [n for n in OPTIONAL_TABLES if versions.exists(spark, versions.table_files(spark, source, n).folders[0])]
    tables, blocked, keys = plan(spark, source, as_of, days, freeze=True)
    version = versions.next_version(spark, target)
    home = f"{versions.version_dir(target, version)}/{uuid.uuid4().hex}"  # a stopped run's files stay out of the way
    published = {n: versions.table_files(spark, source, n) for n in (*ALL_TABLES, *there)}
    counts, image_counts = [], None
    for name, (cols, key_set) in P.removal_plan(keys).items():
        before = tables[name].count()
        published[name], gone = _without(
            spark, source, name, lambda rows: P.removed_rows(rows.select(*cols, FILE), cols, key_set),
            lambda rows: P.surviving_rows(rows, cols, key_set), f"{home}/{name}.parquet")
        counts.append((name, before, gone, before - gone))
    if images or images is None and set(P.IMAGE_TABLES) <= set(there):
        t = Tables(spark, source)
        stored = {name: getattr(t, name) for name in P.IMAGE_TABLES}
        counted = P.image_purge_counts(P.mark_image_rows(stored, keys))
        image_counts = spark.createDataFrame(counted.collect(), counted.schema)
        for name in P.IMAGE_TABLES:
            marked = lambda rows: P.mark_image_rows({**stored, name: rows}, keys)[name]
            published[name], _ = _without(
                spark, source, name, lambda rows: marked(rows).filter("_removed"),
                lambda rows: marked(rows).filter("not _removed").drop("_removed"), f"{home}/{name}.parquet")
    blocked.write.parquet(f"{home}/purge_blocked.parquet")
    versions.publish(spark, target, version, published)
    return spark.createDataFrame(counts, COUNTS), image_counts
