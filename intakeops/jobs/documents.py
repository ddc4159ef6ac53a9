"""Jobs about single documents: the register of filings, scan quality, and documents that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeops.operators import documents as D
from intakeops.sources.tables import Tables


def form_register(spark: SparkSession, source: str) -> DataFrame:
    """Each form's company, batch, status, milestones, last action, lock, attachments and the folders that hold its batch."""
    t = Tables(spark, source)
    return D.form_register(t.form, t.envelope, t.batch, t.form_status_type, t.form_event, t.account, t.entity_lock, t.attachment, t.file_inventory)


def scan_quality(spark: SparkSession, source: str) -> DataFrame:
    """Share of images with a recorded exception, per scanner and operator, to find machines and people that need attention."""
    t = Tables(spark, source)
    return D.scan_quality(t.batch, t.envelope, t.form, t.covering_letter, t.child_record)


def scan_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Documents in each batch's backup copy against those in the database, to find what was scanned and never loaded."""
    t = Tables(spark, source)
    return D.scan_reconciliation(t.file_inventory, t.batch, t.envelope, t.form, t.covering_letter)


_AREAS = """
  SELECT rel_path AS batch_name, list_sort(list(DISTINCT area)) AS areas FROM file_inventory
  WHERE is_dir AND strpos(rel_path, '/') = 0 AND starts_with(area, 'Batches_') AND area <> 'Batches_HEADERS' GROUP BY rel_path
"""

FORM_REGISTER_SQL = f"""
WITH e AS (SELECT * FROM form_event WHERE form_event_form_id IS NOT NULL),
last AS (SELECT form_event_form_id AS form_id, max(form_event_occurred) AS at FROM e GROUP BY 1),
places AS ({_AREAS})
SELECT f.form_id, f.form_barcode, f.form_incorporation_number, b.batch_name,
       (SELECT form_status_type_description FROM form_status_type WHERE form_status_type_id = f.form_status) AS status,
       (SELECT min(form_event_occurred) FROM e WHERE form_event_form_id = f.form_id AND form_event_type_id = 3) AS identified,
       (SELECT min(form_event_occurred) FROM e WHERE form_event_form_id = f.form_id AND form_event_type_id = 4) AS qa_started,
       l.at AS last_event,
       coalesce((SELECT list_sort(list(DISTINCT account_username)) FROM e JOIN account ON account_id = form_event_creator_id
                 WHERE form_event_form_id = f.form_id AND form_event_occurred = l.at AND account_username IS NOT NULL), []::VARCHAR[]) AS last_users,
       f.form_id IN (SELECT entity_lock_entity_id FROM entity_lock WHERE entity_lock_type_id = 2) AS locked,
       (SELECT count(*) FROM attachment WHERE attachment_form_id = f.form_id) AS attachments,
       coalesce(p.areas, []::VARCHAR[]) AS areas
FROM form f LEFT JOIN envelope v ON v.envelope_id = f.form_envelope_id LEFT JOIN batch b ON b.batch_id = v.envelope_batch_id
LEFT JOIN last l ON l.form_id = f.form_id LEFT JOIN places p ON p.batch_name = b.batch_name
"""

SCAN_QUALITY_SQL = """
WITH d AS (
  SELECT form_envelope_id AS envelope_id, form_image_id AS image_id FROM form
  UNION ALL SELECT covering_letter_envelope_id, covering_letter_image_id FROM covering_letter
)
SELECT batch_scanner_name, batch_scan_person, count(DISTINCT image_id) AS images,
       count(DISTINCT image_id) FILTER (WHERE image_id IN (
         SELECT child_record_image_id FROM child_record WHERE child_record_table = 'image_exception' AND child_record_image_id IS NOT NULL)) AS flagged,
       flagged / images AS share
FROM d JOIN envelope USING (envelope_id) JOIN batch ON batch_id = envelope_batch_id
WHERE image_id IS NOT NULL GROUP BY ALL
"""

SCAN_RECONCILIATION_SQL = f"""
WITH top AS (SELECT rel_path AS batch_name FROM file_inventory WHERE area = 'Batches_PRE_OCR_BACKUP' AND is_dir AND strpos(rel_path, '/') = 0),
docs AS (
  SELECT split_part(rel_path, '/', 1) AS batch_name, split_part(regexp_extract(rel_path, '([^/]*)$', 1), '_', 2) AS tag
  FROM file_inventory
  WHERE area = 'Batches_PRE_OCR_BACKUP' AND is_dir AND strpos(rel_path, '/') > 0 AND strpos(regexp_extract(rel_path, '([^/]*)$', 1), '_') > 0
),
owned AS (SELECT envelope_id, batch_name FROM envelope JOIN batch ON batch_id = envelope_batch_id),
places AS ({_AREAS}),
n AS (
  SELECT t.batch_name,
         (SELECT count(*) FROM docs d WHERE d.batch_name = t.batch_name AND tag = 'ENVELOPE') AS scanned_envelopes,
         (SELECT count(*) FROM docs d WHERE d.batch_name = t.batch_name AND tag = 'COVLETT') AS scanned_letters,
         (SELECT count(*) FROM docs d WHERE d.batch_name = t.batch_name AND tag NOT IN ('ENVELOPE', 'COVLETT')) AS scanned_forms,
         (SELECT count(*) FROM owned o WHERE o.batch_name = t.batch_name) AS recorded_envelopes,
         (SELECT count(*) FROM covering_letter JOIN owned o ON envelope_id = covering_letter_envelope_id WHERE o.batch_name = t.batch_name) AS recorded_letters,
         (SELECT count(*) FROM form JOIN owned o ON envelope_id = form_envelope_id WHERE o.batch_name = t.batch_name) AS recorded_forms
  FROM top t
)
SELECT n.*, greatest(scanned_envelopes - recorded_envelopes, 0) + greatest(scanned_letters - recorded_letters, 0)
            + greatest(scanned_forms - recorded_forms, 0) AS missing,
       len(list_intersect(p.areas, ['Batches_PRE_OCR', 'Batches_HOTFOLDER', 'Batches_HOTFOLDER2', 'Batches_POST_OCR', 'Batches_DATA',
                                    'Batches_PROCESSING_FAILED'])) > 0 AS in_flight
FROM n JOIN places p ON p.batch_name = n.batch_name
"""
