"""Purge jobs: which finished batches, and which dependent rows, the nightly purge removes.

Every job is read-only except ``batch_clear_down`` with ``publish_to`` set,
which writes the surviving rows as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.operators import purge as P
from intakeops.plans import purge_commit
from intakeops.sources.tables import Tables


def _keys(spark: SparkSession, source: str, as_of: dt.datetime, days: int) -> tuple[Tables, P.PurgeKeys]:
    t = Tables(spark, source)
    candidates = P.purge_candidates(t.batch, as_of, days)
    eligible = P.purge_eligible(candidates, P.purge_blocked(candidates, t.envelope, t.form))
    return t, P.PurgeKeys(eligible, t.envelope, t.form, t.covering_letter)


def purge_candidates(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     days: int = C.PURGE_DAYS) -> DataFrame:
    return P.purge_candidates(Tables(spark, source).batch, as_of, days)


def purge_blocked(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                  days: int = C.PURGE_DAYS) -> DataFrame:
    t = Tables(spark, source)
    return P.purge_blocked(P.purge_candidates(t.batch, as_of, days), t.envelope, t.form)


def purge_eligible(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                   days: int = C.PURGE_DAYS) -> DataFrame:
    t = Tables(spark, source)
    candidates = P.purge_candidates(t.batch, as_of, days)
    return P.purge_eligible(candidates, P.purge_blocked(candidates, t.envelope, t.form))


def purge_keys(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
               days: int = C.PURGE_DAYS) -> DataFrame:
    return _keys(spark, source, as_of, days)[1].tagged()


def purge_form_children(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                        days: int = C.PURGE_DAYS) -> DataFrame:
    t, keys = _keys(spark, source, as_of, days)
    return P.purge_form_children(t.form_event, keys)


def purge_locks(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                days: int = C.PURGE_DAYS) -> DataFrame:
    t, keys = _keys(spark, source, as_of, days)
    return P.purge_locks(t.entity_lock, keys).select("entity_lock_type_id", "entity_lock_entity_id")


def purge_documents(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                    days: int = C.PURGE_DAYS) -> DataFrame:
    return P.purge_documents(_keys(spark, source, as_of, days)[1])


def purge_images(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                 days: int = C.PURGE_DAYS) -> DataFrame:
    return P.purge_images(_keys(spark, source, as_of, days)[1])


def purge_containers(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     days: int = C.PURGE_DAYS) -> DataFrame:
    t, keys = _keys(spark, source, as_of, days)
    return P.purge_containers(keys, t.batch_event)


def batch_clear_down(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     days: int = C.PURGE_DAYS, publish_to: str | None = None) -> DataFrame:
    """Per-table counts of the nightly purge; with ``publish_to``, also publish the new version.

    Without ``publish_to`` no table is written: the counts are the plan.  With
    it, survivors are written under ``publish_to`` as a new committed version,
    so ``publish_to`` becomes the source of the next run.  Either way the key
    sets are derived once and checkpointed, so the seven tables are counted
    (or cut) against the same keys without re-deriving them per table.
    """
    if publish_to is not None:
        return purge_commit.publish_purge(spark, source, publish_to, as_of, days)[0]
    tables, _, keys = purge_commit.plan(spark, source, as_of, days, freeze=True)
    return P.purge_counts(tables, keys)


def _image_rows(spark: SparkSession, source: str, as_of: dt.datetime, days: int) -> dict[str, DataFrame]:
    t, keys = _keys(spark, source, as_of, days)
    return P.mark_image_rows({name: getattr(t, name) for name in P.IMAGE_TABLES}, keys)


def purge_image_children(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                         days: int = C.PURGE_DAYS) -> DataFrame:
    """Events, exceptions and comments of purged form images; letter images lose none."""
    rows = _image_rows(spark, source, as_of, days)["child_record"]
    return rows.filter(F.col("_removed") & F.col("child_record_table").isin(*P.IMAGE_CHILDREN)).select(
        F.col("child_record_table").alias("table_name"), F.col("child_record_image_id").alias("image_id"))


def purge_attachments(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                      days: int = C.PURGE_DAYS) -> DataFrame:
    """Attachments of purged forms, and those that use a purged form's image."""
    return _image_rows(spark, source, as_of, days)["attachment"].filter("_removed").select(
        "attachment_id", "attachment_form_id", "attachment_image_id")


def image_clear_down(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     days: int = C.PURGE_DAYS, publish_to: str | None = None) -> DataFrame:
    """Counts of the images, child records and attachments that go with the purged batches.

    With ``publish_to`` these three tables and the seven of ``batch_clear_down``
    are published there as one new version.
    """
    if publish_to is not None:
        return purge_commit.publish_purge(spark, source, publish_to, as_of, days, images=True)[1]
    return P.image_purge_counts(_image_rows(spark, source, as_of, days))


_CTE = """
WITH candidates AS (
  SELECT batch_id, batch_processed_date FROM batch
  WHERE batch_status_id = 6 AND batch_processed_date IS NOT NULL
    AND CAST(CAST(batch_processed_date AS DATE) AS TIMESTAMP) < TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 30 DAY
),
blocked AS (
  SELECT e.envelope_batch_id AS batch_id, count(DISTINCT f.form_id) AS blocking_forms
  FROM form f JOIN envelope e ON f.form_envelope_id = e.envelope_id
  WHERE e.envelope_batch_id IN (SELECT batch_id FROM candidates)
    AND f.form_status IS NOT NULL AND f.form_status NOT IN (8, 10, 12)
  GROUP BY e.envelope_batch_id
),
eligible AS (SELECT * FROM candidates WHERE batch_id NOT IN (SELECT batch_id FROM blocked)),
p_env AS (SELECT * FROM envelope WHERE envelope_batch_id IN (SELECT batch_id FROM eligible)),
p_form AS (SELECT * FROM form WHERE form_envelope_id IN (SELECT envelope_id FROM p_env)),
p_letter AS (SELECT * FROM covering_letter WHERE covering_letter_envelope_id IN (SELECT envelope_id FROM p_env)),
p_lock_keys AS (
  SELECT 2 AS t, form_id AS i FROM p_form UNION ALL SELECT 1, covering_letter_id FROM p_letter
)
"""

PURGE_CANDIDATES_SQL = _CTE + "SELECT * FROM candidates"
PURGE_BLOCKED_SQL = _CTE + "SELECT * FROM blocked"
PURGE_ELIGIBLE_SQL = _CTE + "SELECT * FROM eligible"
PURGE_KEYS_SQL = _CTE + """
SELECT DISTINCT * FROM (
  SELECT 'envelope' AS kind, envelope_id AS id FROM p_env
  UNION ALL SELECT 'form', form_id FROM p_form
  UNION ALL SELECT 'form_image', form_image_id FROM p_form WHERE form_image_id IS NOT NULL
  UNION ALL SELECT 'letter', covering_letter_id FROM p_letter
  UNION ALL SELECT 'letter_image', covering_letter_image_id FROM p_letter WHERE covering_letter_image_id IS NOT NULL
)
"""
PURGE_FORM_CHILDREN_SQL = _CTE + "SELECT * FROM form_event WHERE form_event_form_id IN (SELECT form_id FROM p_form)"
PURGE_LOCKS_SQL = _CTE + """
SELECT entity_lock_type_id, entity_lock_entity_id FROM entity_lock
WHERE (entity_lock_type_id, entity_lock_entity_id) IN (SELECT (t, i) FROM p_lock_keys)
"""
PURGE_DOCUMENTS_SQL = _CTE + """
SELECT 'form' AS kind, form_id AS doc_id, form_envelope_id AS envelope_id, form_image_id AS image_id FROM p_form
UNION ALL
SELECT 'letter', covering_letter_id, covering_letter_envelope_id, covering_letter_image_id FROM p_letter
"""
PURGE_IMAGES_SQL = _CTE + """
SELECT DISTINCT image_id FROM (
  SELECT form_image_id AS image_id FROM p_form UNION ALL SELECT covering_letter_image_id FROM p_letter
) WHERE image_id IS NOT NULL
"""
PURGE_CONTAINERS_SQL = _CTE + """
SELECT 'envelope' AS kind, envelope_id AS id, CAST(1 AS BIGINT) AS rows FROM p_env
UNION ALL SELECT 'batch', batch_id, 1 FROM eligible
UNION ALL SELECT 'batch_event', batch_event_batch_id, count(*) FROM batch_event
  WHERE batch_event_batch_id IN (SELECT batch_id FROM eligible) GROUP BY batch_event_batch_id
"""
BATCH_CLEAR_DOWN_SQL = _CTE + """
, removed AS (
  SELECT 'batch' AS table_name, (SELECT count(*) FROM batch) AS rows_before,
         (SELECT count(*) FROM batch WHERE batch_id IN (SELECT batch_id FROM eligible)) AS rows_removed
  UNION ALL SELECT 'envelope', (SELECT count(*) FROM envelope), (SELECT count(*) FROM p_env)
  UNION ALL SELECT 'form', (SELECT count(*) FROM form), (SELECT count(*) FROM p_form)
  UNION ALL SELECT 'covering_letter', (SELECT count(*) FROM covering_letter), (SELECT count(*) FROM p_letter)
  UNION ALL SELECT 'form_event', (SELECT count(*) FROM form_event),
    (SELECT count(*) FROM form_event WHERE form_event_form_id IN (SELECT form_id FROM p_form))
  UNION ALL SELECT 'batch_event', (SELECT count(*) FROM batch_event),
    (SELECT count(*) FROM batch_event WHERE batch_event_batch_id IN (SELECT batch_id FROM eligible))
  UNION ALL SELECT 'entity_lock', (SELECT count(*) FROM entity_lock),
    (SELECT count(*) FROM entity_lock WHERE (entity_lock_type_id, entity_lock_entity_id) IN
      (SELECT (t, i) FROM p_lock_keys))
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM removed
"""

_IMAGE_CTE = _CTE + """
, p_img AS (SELECT form_image_id AS i FROM p_form WHERE form_image_id IS NOT NULL),
p_any AS (SELECT i FROM p_img UNION ALL SELECT covering_letter_image_id FROM p_letter WHERE covering_letter_image_id IS NOT NULL),
p_child AS (
  SELECT * FROM child_record
  WHERE child_record_table IN ('image_event', 'image_exception', 'image_comment') AND child_record_image_id IN (SELECT i FROM p_img)
     OR child_record_table = 'form_issue' AND child_record_form_id IN (SELECT form_id FROM p_form)
),
p_att AS (
  SELECT * FROM attachment
  WHERE attachment_form_id IN (SELECT form_id FROM p_form) OR attachment_image_id IN (SELECT i FROM p_img)
)
"""
PURGE_IMAGE_CHILDREN_SQL = _IMAGE_CTE + """
SELECT child_record_table AS table_name, child_record_image_id AS image_id FROM p_child WHERE child_record_table <> 'form_issue'
"""
PURGE_ATTACHMENTS_SQL = _IMAGE_CTE + "SELECT attachment_id, attachment_form_id, attachment_image_id FROM p_att"
IMAGE_CLEAR_DOWN_SQL = _IMAGE_CTE + """
, counts AS (
  SELECT 'image' AS table_name, (SELECT count(*) FROM image) AS rows_before,
         (SELECT count(*) FROM image WHERE image_id IN (SELECT i FROM p_any)) AS rows_removed
  UNION ALL SELECT 'attachment', (SELECT count(*) FROM attachment), (SELECT count(*) FROM p_att)
  UNION ALL SELECT n, (SELECT count(*) FROM child_record WHERE child_record_table = n),
                   (SELECT count(*) FROM p_child WHERE child_record_table = n)
  FROM (VALUES ('image_event'), ('image_exception'), ('image_comment'), ('form_issue')) v(n)
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM counts
"""
