"""Review-queue and snapshot-history jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from intakeops import config as C
from intakeops.functions import times
from intakeops.operators import review as RV
from intakeops.operators import snapshots as SN
from intakeops.sources.feed import parse_review_feed, review_ledger
from intakeops.sources.tables import Tables


def review_feed_parse(spark: SparkSession, source: str) -> DataFrame:
    return parse_review_feed(Tables(spark, source).review_feed)


def _new_docs(spark: SparkSession, source: str, as_of: dt.datetime,
              feed: dt.datetime | None = None) -> tuple[Tables, DataFrame]:
    t = Tables(spark, source)
    parsed = parse_review_feed(t.review_feed)
    which = times.ts(feed) if feed is not None else RV.latest_feed(parsed, as_of)
    return t, RV.review_new_documents(parsed, review_ledger(t.file_inventory), which)


def review_queue_run(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                     feed: dt.datetime | None = None) -> DataFrame:
    """Forms of one feed (default: the newest not after ``as_of``) not sent to review before."""
    return _new_docs(spark, source, as_of, feed)[1]


def review_image_manifest(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                          feed: dt.datetime | None = None) -> DataFrame:
    t, docs = _new_docs(spark, source, as_of, feed)
    return RV.review_image_manifest(docs, RV.store_images(t.file_inventory))


def review_ledger_append(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                         feed: dt.datetime | None = None) -> DataFrame:
    t, docs = _new_docs(spark, source, as_of, feed)
    return RV.review_ledger_after(review_ledger(t.file_inventory), docs)


def review_feed_replay(spark: SparkSession, source: str) -> DataFrame:
    t = Tables(spark, source)
    return RV.review_replay(parse_review_feed(t.review_feed), review_ledger(t.file_inventory))


def review_waiting_times(spark: SparkSession, source: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """How long each form has waited for manual review, to find those that wait too long or were missed."""
    t = Tables(spark, source)
    return RV.review_waiting_times(t.review_feed, parse_review_feed(t.review_feed), review_ledger(t.file_inventory), as_of)


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    return SN.snapshot_changes(SN.snapshots_from_events(Tables(spark, source).events))


def snapshot_prune(spark: SparkSession, source: str, keep: int = C.SNAPSHOT_KEEP) -> DataFrame:
    return SN.snapshot_prune(SN.snapshots_from_events(Tables(spark, source).events), keep)


_FEED = r"""
WITH f AS (
  SELECT line_no, feed_pulled,
         string_split(CASE WHEN ends_with(line, ' ') THEN left(line, length(line) - 1) ELSE line END, ' ') AS p
  FROM review_feed
),
parsed AS (
  SELECT line_no, feed_pulled, ok AS valid,
         CASE WHEN ok THEN p[1] END AS batch_barcode, CASE WHEN ok THEN p[2] END AS form_barcode,
         CASE WHEN ok THEN p[3] END AS company_number, CASE WHEN ok THEN p[-1] END AS doc_type
  FROM (SELECT *, coalesce(len(p) >= 4 AND p[1] <> '' AND p[2] <> '' AND p[3] <> '' AND p[-1] <> '', false) AS ok
        FROM f)
),
ledger AS (
  SELECT DISTINCT split_part(rel_path, '/', 1) AS batch_barcode, split_part(rel_path, '/', 2) AS form_barcode
  FROM file_inventory
  WHERE area = 'review_images' AND is_dir AND length(rel_path) - length(replace(rel_path, '/', '')) = 1
),
fresh AS (
  SELECT * FROM parsed p WHERE valid
    AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.batch_barcode = p.batch_barcode
                    AND l.form_barcode = p.form_barcode)
),
run AS (
  SELECT line_no, batch_barcode, form_barcode, company_number, doc_type,
         concat_ws('_', batch_barcode, form_barcode, company_number, doc_type) AS work_folder
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_barcode, form_barcode ORDER BY line_no) AS rn
        FROM fresh WHERE feed_pulled = (SELECT max(feed_pulled) FROM review_feed
                                        WHERE feed_pulled <= TIMESTAMP '2024-03-15 12:00:00'))
  WHERE rn = 1
),
images AS (
  SELECT string_split(rel_path, '/')[3] AS batch_barcode, string_split(rel_path, '/')[4] AS form_barcode,
         rel_path AS image_path
  FROM file_inventory
  WHERE area = 'image_store' AND NOT is_dir AND len(string_split(rel_path, '/')) = 5
    AND NOT starts_with(string_split(rel_path, '/')[1], '.') AND string_split(rel_path, '/')[2] = 'day1'
    AND NOT starts_with(string_split(rel_path, '/')[5], '.') AND ends_with(rel_path, '.TIF')
)
"""

REVIEW_FEED_PARSE_SQL = _FEED + """
SELECT line_no, feed_pulled, batch_barcode, form_barcode, company_number, doc_type, valid FROM parsed
"""
REVIEW_QUEUE_RUN_SQL = _FEED + "SELECT * FROM run"
REVIEW_IMAGE_MANIFEST_SQL = _FEED + """
SELECT r.work_folder, r.batch_barcode, r.form_barcode, i.image_path
FROM run r LEFT JOIN images i ON i.batch_barcode = r.batch_barcode AND i.form_barcode = r.form_barcode
"""
REVIEW_LEDGER_APPEND_SQL = _FEED + """
SELECT batch_barcode, form_barcode, false AS is_new FROM ledger
WHERE (batch_barcode, form_barcode) NOT IN (SELECT (batch_barcode, form_barcode) FROM run)
UNION ALL SELECT batch_barcode, form_barcode, true FROM run
"""
REVIEW_FEED_REPLAY_SQL = _FEED + """
SELECT line_no, batch_barcode, form_barcode, company_number, doc_type,
       concat_ws('_', batch_barcode, form_barcode, company_number, doc_type) AS work_folder, feed_pulled
FROM (SELECT *, row_number() OVER (PARTITION BY batch_barcode, form_barcode ORDER BY feed_pulled, line_no) AS rn
      FROM fresh)
WHERE rn = 1
"""

REVIEW_WAITING_TIMES_SQL = _FEED + """
, w AS (
  SELECT batch_barcode, form_barcode, min(feed_pulled) AS first_listed, max(feed_pulled) AS last_listed, count(DISTINCT feed_pulled) AS feeds
  FROM parsed WHERE valid AND feed_pulled <= TIMESTAMP '2024-03-15 12:00:00' GROUP BY ALL
),
o AS (
  SELECT *, last_listed = (SELECT max(feed_pulled) FROM review_feed WHERE feed_pulled <= TIMESTAMP '2024-03-15 12:00:00') AS outstanding FROM w
)
SELECT batch_barcode, form_barcode, first_listed, last_listed, feeds, outstanding,
       (batch_barcode, form_barcode) IN (SELECT (batch_barcode, form_barcode) FROM ledger) AS sent,
       date_sub('hour', first_listed, CASE WHEN outstanding THEN TIMESTAMP '2024-03-15 12:00:00' ELSE last_listed END) AS waited_hours
FROM o
"""

_SNAP = r"""
WITH s AS (
  SELECT user_id AS snapshot_key, event_id AS version,
         'job base' || chr(10) || 'job ' || coalesce(event_type, '') AS content
  FROM events WHERE user_id IS NOT NULL
)
"""

SNAPSHOT_PRUNE_SQL = _SNAP + """
SELECT snapshot_key, version, content FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_key ORDER BY version DESC, content DESC) AS rn FROM s
) WHERE rn > 50
"""

SNAPSHOT_CHANGES_SQL = _SNAP + r"""
, o AS (
  SELECT *, lag(content) OVER (PARTITION BY snapshot_key ORDER BY version, content) AS prev,
         row_number() OVER (PARTITION BY snapshot_key ORDER BY version, content) AS rn
  FROM s
), k AS (
  SELECT * FROM o WHERE rn = 1 OR content <> prev
)
SELECT snapshot_key, version, content, rn = 1 AS is_baseline,
  CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE list_sort(list_concat(
    [], flatten(list_transform(list_distinct(string_split(content, chr(10))), lambda x:
      list_transform(range(greatest(0,
        len(list_filter(string_split(content, chr(10)), lambda y: y = x))
        - len(list_filter(string_split(prev, chr(10)), lambda y: y = x)))), lambda i: x))))) END AS added,
  CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE list_sort(list_concat(
    [], flatten(list_transform(list_distinct(string_split(prev, chr(10))), lambda x:
      list_transform(range(greatest(0,
        len(list_filter(string_split(prev, chr(10)), lambda y: y = x))
        - len(list_filter(string_split(content, chr(10)), lambda y: y = x)))), lambda i: x))))) END AS removed
FROM k
"""
