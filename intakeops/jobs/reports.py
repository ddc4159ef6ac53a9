"""Report jobs: read a source, run one report, return its rows.

Each job takes ``(spark, source)`` plus the report's parameters with their
production defaults.  The ``*_SQL`` constants state, in plain SQL over the
same tables, what each job returns with its defaults; the tests compare the
two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.operators import reports as R
from intakeops.plans.reports import activity_lines, numbered, write_report
from intakeops.sources.tables import Tables


def recent_batches(spark: SparkSession, source: str, scanners: Sequence[str] = C.SITE_SCANNERS,
                   as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Batches scanned in the last day by the listed scanners (all site scanners by default)."""
    return R.recent_batches(Tables(spark, source).batch, scanners, as_of)


def scan_report_cardiff(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Sorted names of batches scanned in the last day by the Cardiff scanners."""
    return R.recent_batch_names(Tables(spark, source).batch, C.CARDIFF_SCANNERS, as_of)


def scan_report_belfast(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Batches scanned in the last day by the Belfast scanner."""
    return R.recent_batches(Tables(spark, source).batch, C.BELFAST_SCANNERS, as_of)


def scan_report_scotland(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Batches scanned in the last day by the Scotland scanner."""
    return R.recent_batches(Tables(spark, source).batch, C.SCOTLAND_SCANNERS, as_of)


def identification_report_daily(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return R.identification_daily(t.form_event, t.account, as_of)


def identification_report_monthly(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return R.identification_monthly(t.form_event, t.account, as_of)


def qa_report_weekly(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return R.qa_cohort_activity(t.form_event, t.account, as_of, lag_days=7)


def qa_report_monthly(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, source)
    return R.qa_cohort_activity(t.form_event, t.account, as_of, lag_days=31)


def storage_report(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                   accounts: Sequence[int] = C.STORAGE_ACCOUNTS) -> DataFrame:
    t = Tables(spark, source)
    return R.storage_daily(t.batch_event, t.account, as_of, accounts)


def status_snapshot_report(spark: SparkSession, source: str, status: int = C.HELD_FORM_STATUS) -> DataFrame:
    t = Tables(spark, source)
    return R.status_snapshot(t.form, t.envelope, t.batch, t.form_status_type, status)


_RECENT = """
SELECT batch_id, batch_scanned, batch_name, batch_scan_person FROM batch
WHERE batch_scanner_name IN ({scanners})
  AND batch_scanned > TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 1 DAY
"""

RECENT_BATCHES_SQL = _RECENT.format(scanners="'scan_sim_1', 'scan_sim_2', 'scan_sim_3', 'scan_ni', 'scan_scot'")
SCAN_REPORT_BELFAST_SQL = _RECENT.format(scanners="'scan_ni'")
SCAN_REPORT_SCOTLAND_SQL = _RECENT.format(scanners="'scan_scot'")

SCAN_REPORT_CARDIFF_SQL = """
SELECT batch_name FROM batch
WHERE batch_scanner_name IN ('scan_sim_1', 'scan_sim_2', 'scan_sim_3')
  AND batch_scanned > TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 1 DAY
ORDER BY batch_name NULLS LAST
"""

_IDENTIFICATION = """
SELECT a.account_username, count(*) AS event_count
FROM form_event e JOIN account a ON e.form_event_creator_id = a.account_id
WHERE e.form_event_type_id = 3 AND e.form_event_form_id IS NOT NULL
  AND CAST(e.form_event_occurred AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY a.account_username
"""

IDENTIFICATION_REPORT_DAILY_SQL = _IDENTIFICATION.format(first="2024-03-14", last="2024-03-14")
IDENTIFICATION_REPORT_MONTHLY_SQL = _IDENTIFICATION.format(first="2024-02-01", last="2024-02-29")

_QA = """
SELECT a.account_id, a.account_username, count(*) AS event_count
FROM form_event e JOIN account a ON e.form_event_creator_id = a.account_id
WHERE e.form_event_type_id IN (5, 8, 19)
  AND e.form_event_form_id IN (
    SELECT form_event_form_id FROM form_event
    WHERE form_event_type_id = 4 AND CAST(form_event_occurred AS DATE) = DATE '{day}')
GROUP BY a.account_id, a.account_username
"""

QA_REPORT_WEEKLY_SQL = _QA.format(day="2024-03-08")
QA_REPORT_MONTHLY_SQL = _QA.format(day="2024-02-13")

STORAGE_REPORT_SQL = """
SELECT a.account_username, count(*) AS event_count
FROM batch_event e JOIN account a ON e.batch_event_creator_id = a.account_id
WHERE e.batch_event_type_id = 6
  AND CAST(e.batch_event_occurred AS DATE) = DATE '2024-03-14'
  AND e.batch_event_creator_id IN (130, 1551, 1951, 127, 128, 88, 991, 126, 269, 1034)
GROUP BY a.account_username
"""

STATUS_SNAPSHOT_REPORT_SQL = """
SELECT f.form_id, trim(f.form_barcode, ' ') AS form_barcode, f.form_barcode_date,
       trim(b.batch_name, ' ') AS batch_name
FROM form f
JOIN envelope e ON f.form_envelope_id = e.envelope_id
JOIN batch b ON e.envelope_batch_id = b.batch_id
WHERE f.form_status = 17
  AND f.form_status IN (SELECT form_status_type_id FROM form_status_type)
  AND b.batch_name IS NOT NULL
  AND b.batch_name NOT LIKE 'EFS__%' AND b.batch_name NOT LIKE 'SC__%' AND b.batch_name NOT LIKE 'NI__%'
ORDER BY f.form_barcode_date NULLS LAST, f.form_id
"""


ACTIVITY_REPORTS = {
    "scan_report_cardiff": scan_report_cardiff,
    "scan_report_belfast": scan_report_belfast,
    "scan_report_scotland": scan_report_scotland,
    "identification_report_daily": identification_report_daily,
    "identification_report_monthly": identification_report_monthly,
    "qa_report_weekly": qa_report_weekly,
    "qa_report_monthly": qa_report_monthly,
    "storage_report": storage_report,
    "status_snapshot_report": status_snapshot_report,
}


def report_run(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF, write_to: str | None = None) -> DataFrame:
    """The lines of all activity reports of a run date.

    With ``write_to`` each report is also written to its own folder there,
    replacing the last one.
    """
    rows = {name: job(spark, source) if name == "status_snapshot_report" else job(spark, source, as_of=as_of)
            for name, job in ACTIVITY_REPORTS.items()}
    lines = numbered([activity_lines(name, df) for name, df in rows.items()])
    for name in ACTIVITY_REPORTS if write_to is not None else ():
        write_report(lines.filter(F.col("report") == name), f"{write_to.rstrip('/')}/{name}")
    return lines


def double_scans(spark: SparkSession, source: str) -> DataFrame:
    """Barcodes that several form rows carry, with how many of these were accepted and in how many batches they came."""
    t = Tables(spark, source)
    return R.double_scans(t.form, t.envelope)


def _text(column: str) -> str:
    return f"translate(coalesce(CAST({column} AS VARCHAR), ''), chr(13) || chr(10), '  ')"


_SCAN_LINE = f"""{_text('batch_id')} || ' ' || coalesce(strftime(batch_scanned, '%Y-%m-%d %H:%M:%S'), '') || ' ' ||
  {_text('batch_name')} || ' ' || {_text('batch_scan_person')}"""
_COUNT_LINE = f"{_text('account_username')} || ' = ' || {_text('event_count')}"
_QA_LINE = f"{_text('account_username')} || ' ' || {_text('event_count')}"
_SNAPSHOT_LINE = f"""{_text('form_barcode')} || ',' || coalesce(strftime(form_barcode_date, '%Y-%m-%d'), '') || ',' || {_text('batch_name')}"""


def _numbered(report: str, rows: str, line: str, order: str = "line") -> str:
    return f"""SELECT '{report}' AS report, row_number() OVER (ORDER BY {order}) AS line_no, line
    FROM (SELECT *, {line} AS line FROM ({rows}))"""


REPORT_RUN_SQL = " UNION ALL ".join([
    _numbered("scan_report_cardiff", SCAN_REPORT_CARDIFF_SQL, _text("batch_name"), "batch_name NULLS LAST"),
    _numbered("scan_report_belfast", SCAN_REPORT_BELFAST_SQL, _SCAN_LINE),
    _numbered("scan_report_scotland", SCAN_REPORT_SCOTLAND_SQL, _SCAN_LINE),
    _numbered("identification_report_daily", IDENTIFICATION_REPORT_DAILY_SQL, _COUNT_LINE),
    _numbered("identification_report_monthly", IDENTIFICATION_REPORT_MONTHLY_SQL, _COUNT_LINE),
    _numbered("qa_report_weekly", QA_REPORT_WEEKLY_SQL, _QA_LINE),
    _numbered("qa_report_monthly", QA_REPORT_MONTHLY_SQL, _QA_LINE),
    _numbered("storage_report", STORAGE_REPORT_SQL, _COUNT_LINE),
    _numbered("status_snapshot_report", STATUS_SNAPSHOT_REPORT_SQL, _SNAPSHOT_LINE, "form_barcode_date NULLS LAST, form_id"),
])

DOUBLE_SCANS_SQL = """
WITH f AS (
  SELECT translate(trim(form_barcode, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS barcode,
         form_status, form_envelope_id
  FROM form WHERE trim(form_barcode, ' ' || chr(9)) <> ''
),
n AS (SELECT barcode, count(*) AS forms, count(*) FILTER (WHERE form_status = 8) AS accepted FROM f GROUP BY barcode HAVING count(*) > 1)
SELECT barcode, forms, accepted,
       (SELECT count(DISTINCT envelope_batch_id) FROM f JOIN envelope ON form_envelope_id = envelope_id WHERE f.barcode = n.barcode) AS batches
FROM n
"""


def scanner_daily_volume(spark: SparkSession, source: str) -> DataFrame:
    """Batches scanned per scanner and day."""
    return R.scanner_daily_volume(Tables(spark, source).batch)


def form_status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Forms per batch origin and status."""
    t = Tables(spark, source)
    return R.form_status_summary(t.form, t.envelope, t.batch, t.form_status_type)


def batch_turnaround(spark: SparkSession, source: str) -> DataFrame:
    """Scan-to-processing hours per batch origin and scan month."""
    return R.batch_turnaround(Tables(spark, source).batch)


SCANNER_DAILY_VOLUME_SQL = """
SELECT CAST(batch_scanned AS DATE) AS scan_date, batch_scanner_name, count(*) AS batches
FROM batch GROUP BY 1, 2
"""

FORM_STATUS_SUMMARY_SQL = """
WITH o AS (
  SELECT coalesce(CASE WHEN b.batch_id IS NULL THEN NULL
                       WHEN starts_with(b.batch_name, 'ENW_') THEN 'ENW' WHEN starts_with(b.batch_name, 'SC_') THEN 'SC'
                       WHEN starts_with(b.batch_name, 'NI_') THEN 'NI' WHEN starts_with(b.batch_name, 'EFS_') THEN 'EFS'
                       ELSE 'other' END, 'unknown') AS origin,
         f.form_status
  FROM form f LEFT JOIN envelope e ON f.form_envelope_id = e.envelope_id
  LEFT JOIN batch b ON e.envelope_batch_id = b.batch_id
)
SELECT o.origin, o.form_status, t.form_status_type_description, count(*) AS forms
FROM o LEFT JOIN form_status_type t ON o.form_status = t.form_status_type_id
GROUP BY 1, 2, 3
"""

# The percentile columns state the nearest-rank value.
BATCH_TURNAROUND_SQL = """
WITH b AS (
  SELECT CASE WHEN starts_with(batch_name, 'ENW_') THEN 'ENW' WHEN starts_with(batch_name, 'SC_') THEN 'SC'
              WHEN starts_with(batch_name, 'NI_') THEN 'NI' WHEN starts_with(batch_name, 'EFS_') THEN 'EFS'
              ELSE 'other' END AS origin,
         CAST(date_trunc('month', batch_scanned) AS DATE) AS scan_month,
         CASE WHEN batch_processed_date >= batch_scanned
              THEN date_diff('second', batch_scanned, batch_processed_date) / 3600.0 END AS hours
  FROM batch WHERE batch_scanned IS NOT NULL
),
ranked AS (
  SELECT origin, scan_month, hours,
         row_number() OVER (PARTITION BY origin, scan_month ORDER BY hours) AS r,
         count(hours) OVER (PARTITION BY origin, scan_month) AS n
  FROM b WHERE hours IS NOT NULL
),
q AS (
  SELECT origin, scan_month,
         min(CASE WHEN r >= ceil(0.5 * n) THEN hours END) AS p50,
         min(CASE WHEN r >= ceil(0.9 * n) THEN hours END) AS p90
  FROM ranked GROUP BY 1, 2
)
SELECT b.origin, b.scan_month, count(*) AS batches, count(b.hours) AS processed,
       any_value(q.p50) AS turnaround_p50_hours, any_value(q.p90) AS turnaround_p90_hours,
       max(b.hours) AS turnaround_max_hours
FROM b LEFT JOIN q ON b.origin = q.origin AND b.scan_month = q.scan_month
GROUP BY b.origin, b.scan_month
"""
