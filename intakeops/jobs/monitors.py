"""Monitor jobs: stuck, invalid or backed-up work, and one digest of all alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions import paths
from intakeops.operators import monitors as M
from intakeops.plans.reports import lines, numbered, text_of, write_report
from intakeops.sources.tables import Tables


def stale_batch_check(spark: SparkSession, source: str, status: int = 1, as_of: dt.datetime = C.DEFAULT_AS_OF,
                      days: int = C.STALE_DAYS) -> DataFrame:
    """Batches that have sat in ``status`` for more than ``days`` since scanning, by id."""
    return M.stale_batches(Tables(spark, source).batch, status, as_of, days)


def intake_health_check(spark: SparkSession, source: str) -> DataFrame:
    """Forms in an invalid status, then batch entries still sitting in processing folders."""
    t = Tables(spark, source)
    invalid = M.invalid_status_forms(t.form, t.envelope, t.batch, t.form_status_type)
    return M.health_report(invalid, M.unprocessed_entries(t.file_inventory))


def hung_batch_check(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     minutes: int = C.HUNG_MINUTES) -> DataFrame:
    return M.hung_batches(Tables(spark, source).file_inventory, as_of, minutes)


def backlog_check(spark: SparkSession, source: str, limit: int = C.BACKLOG_LIMIT) -> DataFrame:
    return M.backlog(Tables(spark, source).file_inventory, limit)


def queue_depths(spark: SparkSession, source: str) -> DataFrame:
    return M.queue_depths(Tables(spark, source).file_inventory)


def ocr_queue_saturation(spark: SparkSession, source: str, limit: int = C.QUEUE_LIMIT, bypass_ocr: bool = False,
                         balance: bool = True) -> DataFrame:
    return M.ocr_queue_saturation(M.queue_depths(Tables(spark, source).file_inventory), limit, bypass_ocr, balance)


def stage_backlog(spark: SparkSession, source: str) -> DataFrame:
    return M.stage_backlog(Tables(spark, source).file_inventory)


def batch_whereabouts(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return M.batch_whereabouts(t.batch, t.file_inventory)


def alert_findings(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF, status: int = 1,
                   write_to: str | None = None) -> DataFrame:
    """Every finding behind the alerts of ``alert_digest``, as (check, finding).

    With ``write_to`` the list is also written there as text, one folder
    ``check=<name>`` per check, so that an alert can point to its own.
    """
    inv = Tables(spark, source).file_inventory
    health = intake_health_check(spark, source)
    entries = M.backlog_entries(inv).withColumn("_alert", M.backlog(inv).select("alert").scalar())
    found = {
        "stale": stale_batch_check(spark, source, status, as_of).select(F.col("batch_name").alias("finding")),
        "health": health.select(F.when(F.col("section") == "invalid_form", F.col("form_id").cast("string"))
                                .otherwise(F.concat_ws("/", "area", "rel_path")).alias("finding")),
        "hung": hung_batch_check(spark, source, as_of).select(F.col("batch_name").alias("finding")),
        "backlog": entries.filter("_alert").select(F.col("rel_path").alias("finding")),
        "ocr_queues": ocr_queue_saturation(spark, source).filter("saturated").select(F.col("queue").alias("finding")),
    }
    out = M.named_findings(found)
    if write_to is not None:
        out.select("check", F.coalesce("finding", F.lit("")).alias("value")).write.mode("overwrite").partitionBy("check").text(write_to)
    return out


#: Lines that a report of this check always has.
HEADINGS = {"health": 2}
CHECKS = ("stale", "health", "hung", "backlog", "ocr_queues")


def monitoring_run(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF, status: int = 1,
                   write_to: str | None = None, alert: Callable[[str, Iterator[str]], None] | None = None) -> DataFrame:
    """The lines of every check's report: (check, line_no, line).

    With ``write_to`` each report is also written to its own folder there,
    replacing the last one.  ``alert`` is called once for each check with
    findings, with the check's name and its lines one after the other.
    """
    t = Tables(spark, source)
    invalid = M.invalid_status_forms(t.form, t.envelope, t.batch, t.form_status_type)
    entries = M.unprocessed_entries(t.file_inventory)
    stale = stale_batch_check(spark, source, status, as_of)
    full = M.ocr_queue_saturation(M.queue_depths(t.file_inventory)).filter("saturated").groupBy().pivot("queue", list(C.OCR_QUEUES)).agg(F.first("depth"))
    one = spark.range(1)
    say = lambda *parts: F.concat(*[F.lit(p) if i % 2 == 0 else text_of(p) for i, p in enumerate(parts)])
    area = F.array_position(F.array(*[F.lit(a) for a in C.UNPROCESSED_AREAS]), F.col("area"))
    backlog = backlog_check(spark, source).filter("alert")
    out = numbered([
        lines("stale", stale, text_of("batch_name"), id=F.col("batch_id")),
        lines("health", one, F.lit("Checking for forms with invalid status ...")),
        lines("health", invalid, say("Batch: ", "batch_name", " - form id: ", "form_id", " form barcode: ", "form_barcode", " has status: ",
                                     "form_status", " (", "form_status_type_description", ") - please investigate"),
              part=1, rank=F.col("form_status"), at=F.col("batch_scanned"), id=F.col("form_id")),
        lines("health", one, F.lit("Checking for unprocessed folders ...."), part=2),
        lines("health", entries.withColumn("_name", paths.name_of()), said := say("", "area", " contains unprocessed folder ", "_name", " - please investigate"),
              part=3, rank=area, text=said),
        lines("hung", hung_batch_check(spark, source, as_of), text_of("batch_name")),
        lines("backlog", backlog, say("", "entries", f" batches in {C.DATA}")),
        lines("backlog", backlog, F.lit(f"Too many batches in {C.DATA} - please investigate!"), part=1),
        lines("ocr_queues", full.filter(F.col(C.HOTFOLDER).isNotNull()),
              say("WARNING: HOT FOLDER 1 count is ", C.HOTFOLDER, " and HOT FOLDER 2 count is ", C.HOTFOLDER2)),
    ]).withColumnRenamed("report", "check")
    for check in CHECKS if write_to is not None else ():
        write_report(out.filter(F.col("check") == check), f"{write_to.rstrip('/')}/{check}")
    if alert is not None:
        counts = {r.check: r["count"] for r in out.groupBy("check").count().collect()}
        for check in CHECKS:
            if counts.get(check, 0) > HEADINGS.get(check, 0):
                alert(check, (r.line for r in out.filter(F.col("check") == check).orderBy("line_no").toLocalIterator()))
    return out


def alert_digest(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF, status: int = 1) -> DataFrame:
    """One alert row per monitor with findings, for a single job to send; ``alert_findings`` names them all."""
    one = F.lit(1).cast("bigint").alias("n")
    stale = stale_batch_check(spark, source, status, as_of).select(one, F.col("batch_name").alias("subject"))
    health = intake_health_check(spark, source).select(
        one, F.coalesce("batch_name", "rel_path").alias("subject"))
    hung = hung_batch_check(spark, source, as_of).select(one, F.col("batch_name").alias("subject"))
    backlog = backlog_check(spark, source).select(
        F.when(F.col("alert"), F.col("entries")).otherwise(F.lit(0)).cast("bigint").alias("n"),
        F.lit(None).cast("string").alias("subject"))
    queues = ocr_queue_saturation(spark, source).filter("saturated").select(one, F.col("queue").alias("subject"))
    return M.alert_rows(
        {"stale": stale, "health": health, "hung": hung, "backlog": backlog, "ocr_queues": queues}, as_of
    )


_NAME = "regexp_extract(rel_path, '([^/]*)$', 1)"

_STALE_ROWS = """
SELECT batch_id, batch_name FROM batch
WHERE batch_status_id = 1 AND batch_scanned < TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 30 DAY
"""

STALE_BATCH_CHECK_SQL = _STALE_ROWS + "ORDER BY batch_id\n"

_HEALTH_ROWS = f"""
  SELECT 'invalid_form' AS section, f.form_id, f.form_barcode, b.batch_name, b.batch_scanned, f.form_status,
         t.form_status_type_description, CAST(NULL AS VARCHAR) AS area, CAST(NULL AS VARCHAR) AS rel_path
  FROM form f JOIN envelope e ON f.form_envelope_id = e.envelope_id
  JOIN batch b ON e.envelope_batch_id = b.batch_id
  JOIN form_status_type t ON f.form_status = t.form_status_type_id
  WHERE f.form_status IN (3, 4, 13, 14, 15)
  UNION ALL
  SELECT 'unprocessed', NULL, NULL, NULL, NULL, NULL, NULL, area, rel_path FROM file_inventory
  WHERE area IN ('Batches_DATA', 'Batches_PRE_OCR', 'Batches_POST_OCR', 'Batches_PROCESSING_FAILED')
    AND ({_NAME} LIKE 'ENW\\_%' ESCAPE '\\' OR {_NAME} LIKE 'SC%' OR {_NAME} LIKE 'NI\\_%' ESCAPE '\\')
"""

INTAKE_HEALTH_CHECK_SQL = f"""
SELECT * FROM ({_HEALTH_ROWS}) ORDER BY section, form_status NULLS LAST, batch_scanned NULLS LAST, form_id NULLS LAST,
           area NULLS LAST, rel_path NULLS LAST
"""

HUNG_BATCH_CHECK_SQL = f"""
SELECT rel_path,
       CASE WHEN strpos(rel_path, '/') > 0 THEN regexp_extract(rel_path, '([^/]*)/[^/]*$', 1)
            ELSE 'Batches_DATA' END AS batch_name,
       mtime
FROM file_inventory
WHERE area = 'Batches_DATA' AND {_NAME} = 'docinfo.txt'
  AND mtime < TIMESTAMP '2024-03-15 12:00:00' - INTERVAL 120 MINUTE
"""

BACKLOG_CHECK_SQL = """
SELECT count(*) AS entries, count(*) > 50 AS alert FROM file_inventory
WHERE area = 'Batches_DATA' AND strpos(rel_path, '/') = 0 AND NOT starts_with(rel_path, '.')
"""

_DEPTHS = f"""
SELECT q.queue, count(i.area) AS depth
FROM (VALUES ('Batches_HOTFOLDER'), ('Batches_HOTFOLDER2')) q(queue)
LEFT JOIN file_inventory i ON i.area = q.queue
  AND (starts_with({_NAME}, 'ENW_') OR starts_with({_NAME}, 'SC_') OR starts_with({_NAME}, 'NI_'))
GROUP BY q.queue
"""

QUEUE_DEPTHS_SQL = _DEPTHS

OCR_QUEUE_SATURATION_SQL = f"""
WITH d AS ({_DEPTHS})
SELECT queue, depth, (SELECT bool_and(depth > 25) FROM d) AS saturated FROM d
"""

STAGE_BACKLOG_SQL = """
SELECT s.area, count(i.area) AS folders, min(i.mtime) AS oldest_mtime
FROM (VALUES ('Batches_PRE_OCR'), ('Batches_HOTFOLDER'), ('Batches_HOTFOLDER2'), ('Batches_POST_OCR'),
             ('Batches_DATA'), ('Batches_PROCESSING_FAILED')) s(area)
LEFT JOIN file_inventory i ON i.area = s.area AND i.is_dir AND strpos(i.rel_path, '/') = 0
  AND (starts_with(i.rel_path, 'ENW_') OR starts_with(i.rel_path, 'SC_') OR starts_with(i.rel_path, 'NI_'))
GROUP BY s.area
"""

BATCH_WHEREABOUTS_SQL = """
WITH folders AS (
  SELECT rel_path AS batch_name, list_sort(list(DISTINCT area)) AS areas
  FROM file_inventory
  WHERE is_dir AND strpos(rel_path, '/') = 0 AND starts_with(area, 'Batches_') AND area <> 'Batches_HEADERS'
  GROUP BY rel_path
)
SELECT b.batch_id, b.batch_name, b.batch_status_id, coalesce(f.areas, []::VARCHAR[]) AS areas,
       coalesce(len(list_intersect(coalesce(f.areas, []::VARCHAR[]),
         ['Batches_PRE_OCR', 'Batches_HOTFOLDER', 'Batches_HOTFOLDER2', 'Batches_POST_OCR', 'Batches_DATA',
          'Batches_PROCESSING_FAILED'])) > 0, false) AS in_flight
FROM batch b LEFT JOIN folders f ON f.batch_name = b.batch_name
WHERE b.batch_name IS NOT NULL
"""

ALERT_DIGEST_SQL = f"""
WITH stale AS ({_STALE_ROWS}),
health AS ({_HEALTH_ROWS}),
hung AS ({HUNG_BATCH_CHECK_SQL}),
backlog AS ({BACKLOG_CHECK_SQL}),
sat AS ({OCR_QUEUE_SATURATION_SQL}),
checks AS (
  SELECT 'stale' AS "check", count(*) AS n, min(batch_name) AS subject FROM stale
  UNION ALL SELECT 'health', count(*), min(coalesce(batch_name, rel_path)) FROM health
  UNION ALL SELECT 'hung', count(*), min(batch_name) FROM hung
  UNION ALL SELECT 'backlog', sum(CASE WHEN alert THEN entries ELSE 0 END), NULL FROM backlog
  UNION ALL SELECT 'ocr_queues', count(*) FILTER (WHERE saturated), min(queue) FILTER (WHERE saturated) FROM sat
)
SELECT "check", CAST(n AS BIGINT) AS n_findings,
       "check" || ': ' || CAST(n AS VARCHAR) || ' finding(s)'
         || CASE WHEN subject IS NOT NULL THEN ', first ' || subject ELSE '' END AS body,
       TIMESTAMP '2024-03-15 12:00:00' AS as_of
FROM checks WHERE n > 0
"""

ALERT_FINDINGS_SQL = f"""
WITH d AS ({_DEPTHS}), health AS ({_HEALTH_ROWS}), waiting AS (
  SELECT rel_path FROM file_inventory WHERE area = 'Batches_DATA' AND strpos(rel_path, '/') = 0 AND NOT starts_with(rel_path, '.')
)
SELECT 'stale' AS "check", batch_name AS finding FROM ({_STALE_ROWS})
UNION ALL SELECT 'health', CASE section WHEN 'invalid_form' THEN CAST(form_id AS VARCHAR) ELSE area || '/' || rel_path END FROM health
UNION ALL SELECT 'hung', batch_name FROM ({HUNG_BATCH_CHECK_SQL})
UNION ALL SELECT 'backlog', rel_path FROM waiting WHERE (SELECT count(*) FROM waiting) > 50
UNION ALL SELECT 'ocr_queues', queue FROM d WHERE (SELECT bool_and(depth > 25) FROM d)
"""

_PRINTED = "translate(coalesce(CAST({} AS VARCHAR), ''), chr(13) || chr(10), '  ')"
_INVALID_LINE = " || ".join(
    part for text, column in [("Batch: ", "batch_name"), (" - form id: ", "form_id"), (" form barcode: ", "form_barcode"),
                              (" has status: ", "form_status"), (" (", "form_status_type_description")]
    for part in (f"'{text}'", _PRINTED.format(column))) + " || ') - please investigate'"

MONITORING_RUN_SQL = f"""
WITH d AS ({_DEPTHS}), health AS ({_HEALTH_ROWS}), backlog AS ({BACKLOG_CHECK_SQL}), l AS (
  SELECT 'stale' AS "check", 0 AS part, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS TIMESTAMP) AS scanned, batch_id AS id,
         '' AS text, {_PRINTED.format("batch_name")} AS line FROM ({_STALE_ROWS})
  UNION ALL SELECT 'health', 0, NULL, NULL, NULL, '', 'Checking for forms with invalid status ...'
  UNION ALL SELECT 'health', 1, form_status, batch_scanned, form_id, '', {_INVALID_LINE} FROM health WHERE section = 'invalid_form'
  UNION ALL SELECT 'health', 2, NULL, NULL, NULL, '', 'Checking for unprocessed folders ....'
  UNION ALL SELECT 'health', 3, list_position(['Batches_DATA', 'Batches_PRE_OCR', 'Batches_POST_OCR', 'Batches_PROCESSING_FAILED'], area),
                   NULL, NULL, line, line
    FROM (SELECT area, area || ' contains unprocessed folder ' || {_PRINTED.format(_NAME)} || ' - please investigate' AS line
          FROM health WHERE section = 'unprocessed')
  UNION ALL SELECT 'hung', 0, NULL, NULL, NULL, line, line FROM (SELECT {_PRINTED.format("batch_name")} AS line FROM ({HUNG_BATCH_CHECK_SQL}))
  UNION ALL SELECT 'backlog', 0, NULL, NULL, NULL, '', entries || ' batches in Batches_DATA' FROM backlog WHERE alert
  UNION ALL SELECT 'backlog', 1, NULL, NULL, NULL, '', 'Too many batches in Batches_DATA - please investigate!' FROM backlog WHERE alert
  UNION ALL SELECT 'ocr_queues', 0, NULL, NULL, NULL, '', 'WARNING: HOT FOLDER 1 count is ' || max(depth) FILTER (WHERE queue = 'Batches_HOTFOLDER')
                   || ' and HOT FOLDER 2 count is ' || max(depth) FILTER (WHERE queue = 'Batches_HOTFOLDER2') FROM d HAVING bool_and(depth > 25)
)
SELECT "check", row_number() OVER (PARTITION BY "check" ORDER BY part, rank NULLS LAST, scanned NULLS LAST, id NULLS LAST, text) AS line_no, line FROM l
"""
