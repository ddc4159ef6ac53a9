"""Declared schemas of the intake tables.

Tables are read with these column types and never inferred.  Real tables may
carry more columns; readers keep them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "batch": _struct(
        ("batch_id", _L), ("batch_name", _S), ("batch_scanner_name", _S), ("batch_scan_person", _S),
        ("batch_scanned", _TS), ("batch_status_id", _I), ("batch_processed_date", _TS),
    ),
    "envelope": _struct(("envelope_id", _L), ("envelope_batch_id", _L)),
    "form": _struct(
        ("form_id", _L), ("form_envelope_id", _L), ("form_image_id", _L), ("form_status", _I),
        ("form_barcode", _S), ("form_barcode_date", _TS), ("form_incorporation_number", _S),
    ),
    "covering_letter": _struct(
        ("covering_letter_id", _L), ("covering_letter_envelope_id", _L), ("covering_letter_image_id", _L),
    ),
    "form_status_type": _struct(("form_status_type_id", _I), ("form_status_type_description", _S)),
    "account": _struct(("account_id", _L), ("account_username", _S)),
    "form_event": _struct(
        ("form_event_form_id", _L), ("form_event_type_id", _I), ("form_event_creator_id", _L),
        ("form_event_occurred", _TS),
    ),
    "batch_event": _struct(
        ("batch_event_batch_id", _L), ("batch_event_type_id", _I), ("batch_event_creator_id", _L),
        ("batch_event_occurred", _TS),
    ),
    "entity_lock": _struct(("entity_lock_type_id", _I), ("entity_lock_entity_id", _L)),
    "file_inventory": _struct(
        ("area", _S), ("rel_path", _S), ("is_dir", _B), ("size_bytes", _L), ("mtime", _TS),
    ),
    "docinfo_line": _struct(("batch_name", _S), ("line_no", _I), ("line", _S)),
    "review_feed": _struct(("line_no", _L), ("feed_pulled", _TS), ("line", _S)),
    # Tables of the wider purge cascade; present in some deployments only.
    "image": _struct(("image_id", _L)),
    "child_record": _struct(
        ("child_record_table", _S), ("child_record_image_id", _L), ("child_record_form_id", _L),
        ("child_record_type_id", _I), ("child_record_occurred", _TS), ("child_record_text", _S),
    ),
    "file_plan": _struct(
        ("action_id", _L), ("step", _I), ("batch_name", _S), ("action", _S), ("area", _S), ("rel_path", _S),
        ("dest_area", _S), ("dest_path", _S),
    ),
    "attachment": _struct(("attachment_id", _L), ("attachment_form_id", _L), ("attachment_image_id", _L)),
    # Generic event log the snapshot history is built from.
    "events": _struct(
        ("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
        ("value", T.DoubleType()), ("props", _S),
    ),
}

# The twelve tables of an intake deployment, in load order.
INTAKE_TABLES = (
    "batch", "envelope", "form", "covering_letter", "form_status_type", "account",
    "form_event", "batch_event", "entity_lock", "file_inventory", "docinfo_line", "review_feed",
)

FILE_PLAN_SCHEMA = _struct(
    ("step", _I), ("action", _S), ("area", _S), ("rel_path", _S), ("dest_area", _S), ("dest_path", _S),
)
