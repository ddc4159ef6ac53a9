"""Streaming jobs: run each stream over the whole source and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeops.jobs.review import _FEED
from intakeops.jobs.routing import SCAN_FILE_ROUTING_SQL
from intakeops.streaming import incremental as S


def identification_counts_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    return S.identification_counts_stream(spark, source, state_dir)


def review_key_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    return S.review_key_stream(spark, source, state_dir)


def intake_routing_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    return S.intake_routing_stream(spark, source, state_dir)


IDENTIFICATION_COUNTS_STREAM_SQL = """
SELECT CAST(e.form_event_occurred AS DATE) AS event_date, a.account_username, count(*) AS event_count
FROM form_event e JOIN account a ON e.form_event_creator_id = a.account_id
WHERE e.form_event_type_id = 3 AND e.form_event_form_id IS NOT NULL
GROUP BY 1, 2
"""

REVIEW_KEY_STREAM_SQL = _FEED + """
SELECT line_no, batch_barcode, form_barcode, company_number, doc_type,
       concat_ws('_', batch_barcode, form_barcode, company_number, doc_type) AS work_folder
FROM (SELECT *, row_number() OVER (PARTITION BY batch_barcode, form_barcode ORDER BY line_no) AS rn FROM fresh)
WHERE rn = 1
"""

# With the whole listing in one micro-batch, the stream routes every batch
# against the full inventory, exactly as the batch job does.
INTAKE_ROUTING_STREAM_SQL = "SELECT batch_path, batch_name, documents, to_post_ocr, folder_action, folder_dest FROM (" \
    + SCAN_FILE_ROUTING_SQL + ")"
