"""The table-load job: read every intake table with its declared schema and check references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeops.operators.intake import load_report
from intakeops.schemas import INTAKE_TABLES
from intakeops.sources.tables import read_table


def intake_table_load(spark: SparkSession, source: str) -> DataFrame:
    """Per table, rows read and rows whose parent reference points nowhere.

    Fails with ``SchemaMismatch`` when a stored table lacks a declared column
    or stores it with another type; extra columns are allowed.
    """
    return load_report({n: read_table(spark, source, n) for n in INTAKE_TABLES})


def _orphan_sql(child: str, conds: list[str]) -> str:
    return f"(SELECT count(*) FROM {child} c WHERE " + " OR ".join(f"({x})" for x in conds) + ")"


def _ref(col: str, parent: str, key: str) -> str:
    return f"c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"


INTAKE_TABLE_LOAD_SQL = f"""
SELECT 'batch' AS table_name, (SELECT count(*) FROM batch) AS row_count, CAST(0 AS BIGINT) AS orphan_rows
UNION ALL SELECT 'envelope', (SELECT count(*) FROM envelope),
  {_orphan_sql('envelope', [_ref('envelope_batch_id', 'batch', 'batch_id')])}
UNION ALL SELECT 'form', (SELECT count(*) FROM form),
  {_orphan_sql('form', [_ref('form_envelope_id', 'envelope', 'envelope_id'),
                        _ref('form_status', 'form_status_type', 'form_status_type_id')])}
UNION ALL SELECT 'covering_letter', (SELECT count(*) FROM covering_letter),
  {_orphan_sql('covering_letter', [_ref('covering_letter_envelope_id', 'envelope', 'envelope_id')])}
UNION ALL SELECT 'form_status_type', (SELECT count(*) FROM form_status_type), 0
UNION ALL SELECT 'account', (SELECT count(*) FROM account), 0
UNION ALL SELECT 'form_event', (SELECT count(*) FROM form_event),
  {_orphan_sql('form_event', [_ref('form_event_form_id', 'form', 'form_id'),
                              _ref('form_event_creator_id', 'account', 'account_id')])}
UNION ALL SELECT 'batch_event', (SELECT count(*) FROM batch_event),
  {_orphan_sql('batch_event', [_ref('batch_event_batch_id', 'batch', 'batch_id'),
                               _ref('batch_event_creator_id', 'account', 'account_id')])}
UNION ALL SELECT 'entity_lock', (SELECT count(*) FROM entity_lock),
  (SELECT count(*) FROM entity_lock c WHERE c.entity_lock_type_id IS NULL OR c.entity_lock_type_id NOT IN (1, 2)
     OR (c.entity_lock_type_id = 2 AND c.entity_lock_entity_id NOT IN (SELECT form_id FROM form WHERE form_id IS NOT NULL))
     OR (c.entity_lock_type_id = 1 AND c.entity_lock_entity_id NOT IN
         (SELECT covering_letter_id FROM covering_letter WHERE covering_letter_id IS NOT NULL)))
UNION ALL SELECT 'file_inventory', (SELECT count(*) FROM file_inventory), 0
UNION ALL SELECT 'docinfo_line', (SELECT count(*) FROM docinfo_line), 0
UNION ALL SELECT 'review_feed', (SELECT count(*) FROM review_feed), 0
"""
