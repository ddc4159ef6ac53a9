"""Activity reports: who did how much, and what was scanned, in a period.

All counts are pre-aggregated per account id before the account lookup is
joined, so the join sees one row per active account rather than one per
event, and a dominant account (an automated identifier creates a large share
of all events) is combined map-side instead of piling into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions import times
from intakeops.functions.joins import bounded_broadcast, semi_join


def recent_batches(batch: DataFrame, scanners: Sequence[str], as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Batches from the given scanners scanned strictly after ``as_of - 24h``.

    There is no upper bound, so batches stamped after ``as_of`` are included.
    Scanner names match exactly; a null scanner matches nothing.
    """
    names = sorted(set(scanners))
    if not names:
        raise ValueError("scanners must list at least one scanner name")
    return batch.filter(
        F.col("batch_scanner_name").isin(names) & (F.col("batch_scanned") > times.minus_days(as_of, 1))
    ).select("batch_id", "batch_scanned", "batch_name", "batch_scan_person")


def recent_batch_names(batch: DataFrame, scanners: Sequence[str] = C.CARDIFF_SCANNERS,
                       as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Names of recent batches, one row per batch, sorted by name with nulls last."""
    return recent_batches(batch, scanners, as_of).select("batch_name").orderBy(F.col("batch_name").asc_nulls_last())


def _identified(form_event: DataFrame) -> DataFrame:
    # An EXISTS on the event's own form only removes events without a form id.
    return form_event.filter(
        (F.col("form_event_type_id") == C.EVENT_IDENTIFIED) & F.col("form_event_form_id").isNotNull()
    )


def count_per_username(events: DataFrame, creator_col: str, account: DataFrame) -> DataFrame:
    """Event counts per account user name; accounts sharing a name are merged.

    Events are first counted per creator id (a partial, map-side-combined
    aggregate), then joined to the small account lookup, then summed per name.
    Creators with no account row are dropped; a null name is one group.
    """
    per_creator = events.groupBy(F.col(creator_col).alias("account_id")).agg(F.count(F.lit(1)).alias("n"))
    accounts = bounded_broadcast(account.select("account_id", "account_username"))
    return (
        per_creator.join(accounts, "account_id", "inner")
        .groupBy("account_username")
        .agg(F.sum("n").cast("bigint").alias("event_count"))
    )


def identification_daily(form_event: DataFrame, account: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Identification events on the day before ``as_of``'s date, per user name."""
    day = times.day_of(as_of) - dt.timedelta(days=1)
    events = _identified(form_event).filter(times.on_day("form_event_occurred", day))
    return count_per_username(events, "form_event_creator_id", account)


def identification_monthly(form_event: DataFrame, account: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Identification events in the calendar month before ``as_of``'s month, per user name."""
    first, last = times.previous_month_bounds(as_of)
    events = _identified(form_event).filter(times.in_days("form_event_occurred", first, last))
    return count_per_username(events, "form_event_creator_id", account)


def qa_cohort_activity(form_event: DataFrame, account: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF,
                       lag_days: int = 7) -> DataFrame:
    """QA actions per account on forms whose QA started exactly ``lag_days`` before ``as_of``'s date.

    The cohort is a one-day set of form ids; the counted actions (types 5, 8
    and 19) may have any date.  Accounts sharing a name stay apart.
    """
    day = times.day_of(as_of) - dt.timedelta(days=lag_days)
    cohort = (
        form_event.filter(
            (F.col("form_event_type_id") == C.EVENT_QA_STARTED)
            & F.col("form_event_form_id").isNotNull()
            & times.on_day("form_event_occurred", day)
        )
        .select("form_event_form_id")
        .distinct()
    )
    actions = semi_join(
        form_event.filter(F.col("form_event_type_id").isin(list(C.EVENT_QA_ACTIONS))), cohort, ["form_event_form_id"]
    )
    per_creator = actions.groupBy(F.col("form_event_creator_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    accounts = bounded_broadcast(account.select("account_id", "account_username"))
    return per_creator.join(accounts, "account_id", "inner").select("account_id", "account_username", "event_count")


def storage_daily(batch_event: DataFrame, account: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF,
                  accounts: Sequence[int] = C.STORAGE_ACCOUNTS) -> DataFrame:
    """Stored-batch events on the day before ``as_of``'s date by the listed accounts, per user name."""
    day = times.day_of(as_of) - dt.timedelta(days=1)
    events = batch_event.filter(
        (F.col("batch_event_type_id") == C.BATCH_EVENT_STORED)
        & times.on_day("batch_event_occurred", day)
        & F.col("batch_event_creator_id").isin(list(accounts))
    )
    return count_per_username(events, "batch_event_creator_id", account)


def _excluded_batch_name(col: str) -> F.Column:
    # '_' is a one-character wildcard: the prefix plus at least two characters.
    cond = F.lit(False)
    for p in C.SNAPSHOT_EXCLUDED_PREFIXES:
        cond = cond | F.col(col).like(p + "__%")
    return cond


def trim_spaces(col: str) -> F.Column:
    """Strip leading and trailing space characters only; tabs are kept."""
    return F.trim(F.col(col))


def status_snapshot(form: DataFrame, envelope: DataFrame, batch: DataFrame, form_status_type: DataFrame,
                    status: int = C.HELD_FORM_STATUS) -> DataFrame:
    """Forms in ``status`` outside electronic, Scottish and Northern Irish batches, by barcode date.

    The status lookup selects nothing but still filters: a status without a
    lookup row drops its forms.  Sorted by barcode date (nulls last), then id.
    """
    forms = form.filter(F.col("form_status") == status).select(
        "form_id", "form_envelope_id", "form_status", "form_barcode", "form_barcode_date"
    )
    batches = batch.filter(F.col("batch_name").isNotNull() & ~_excluded_batch_name("batch_name")).select(
        "batch_id", "batch_name"
    )
    statuses = bounded_broadcast(form_status_type.select(F.col("form_status_type_id").alias("form_status")))
    return (
        forms.join(envelope.select(F.col("envelope_id").alias("form_envelope_id"), "envelope_batch_id"),
                   "form_envelope_id", "inner")
        .join(batches.withColumnRenamed("batch_id", "envelope_batch_id"), "envelope_batch_id", "inner")
        .join(statuses, "form_status", "left_semi")
        .select(
            "form_id",
            trim_spaces("form_barcode").alias("form_barcode"),
            "form_barcode_date",
            trim_spaces("batch_name").alias("batch_name"),
        )
        .orderBy(F.col("form_barcode_date").asc_nulls_last(), F.col("form_id").asc())
    )


def batch_origin(name: F.Column) -> F.Column:
    """Origin of a batch from its name prefix: 'ENW', 'SC', 'NI', 'EFS', or 'other'."""
    return (
        F.when(name.startswith("ENW_"), F.lit("ENW")).when(name.startswith("SC_"), F.lit("SC"))
        .when(name.startswith("NI_"), F.lit("NI")).when(name.startswith("EFS_"), F.lit("EFS"))
        .otherwise(F.lit("other"))
    )


def scanner_daily_volume(batch: DataFrame) -> DataFrame:
    """Batches scanned per scanner and calendar day, for capacity planning; a null scanner is one group."""
    return batch.groupBy(
        F.to_date("batch_scanned").alias("scan_date"), "batch_scanner_name"
    ).agg(F.count(F.lit(1)).alias("batches"))


def batch_turnaround(batch: DataFrame) -> DataFrame:
    """Hours from scanning to processing, per batch origin and scan month.

    ``batches`` counts every batch scanned in the month; ``processed`` those
    with a processing time not before the scan, which alone enter the median,
    90th percentile and maximum.  Batches are first counted by whole seconds, so
    the percentiles are exact and an origin that holds most batches sends on one
    row per distinct duration.
    """
    seconds = F.timestamp_diff("SECOND", F.col("batch_scanned"), F.col("batch_processed_date"))
    done = F.col("batch_processed_date").isNotNull() & (F.col("batch_processed_date") >= F.col("batch_scanned"))
    group = ["origin", "scan_month"]
    counts = (
        batch.filter(F.col("batch_scanned").isNotNull())
        .groupBy(batch_origin(F.col("batch_name")).alias("origin"),
                 F.trunc(F.col("batch_scanned"), "month").alias("scan_month"), F.when(done, seconds).alias("s"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    timed = F.when(F.col("s").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    counts = counts.withColumn("upto", F.sum(timed).over(whole.orderBy(F.col("s").asc_nulls_last()))).withColumn(
        "all", F.sum(timed).over(whole))
    hours = F.col("s") / F.lit(3600.0)
    reached = lambda share: F.min(F.when(F.col("upto") >= F.ceil(F.col("all") * F.lit(share)), hours))
    return counts.groupBy(*group).agg(
        F.sum("n").alias("batches"), F.sum(timed).alias("processed"), reached(0.5).alias("turnaround_p50_hours"),
        reached(0.9).alias("turnaround_p90_hours"), F.max(hours).alias("turnaround_max_hours"))


def double_scans(form: DataFrame, envelope: DataFrame, accepted: int = C.ACCEPTED_FORM_STATUS) -> DataFrame:
    """Barcodes on two or more form rows, padding and ASCII case aside: ``(barcode, forms, accepted, batches)``.

    Batches are looked up for these forms alone, and an envelope without a row
    adds no batch.
    """
    barcode = F.translate(F.btrim("form_barcode", F.lit(" \t")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    forms = form.select(barcode.alias("barcode"), "form_status", "form_envelope_id").filter("barcode <> ''")
    counts = forms.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("forms"), F.count(F.when(F.col("form_status") == accepted, 1)).alias("accepted")).filter("forms > 1")
    batches = (
        forms.join(counts, "barcode", "left_semi")
        .join(envelope.select(F.col("envelope_id").alias("form_envelope_id"), "envelope_batch_id"), "form_envelope_id")
        .groupBy("barcode").agg(F.count_distinct("envelope_batch_id").alias("batches"))
    )
    return counts.join(batches, "barcode", "left").select(
        "barcode", "forms", "accepted", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"))


def form_status_summary(form: DataFrame, envelope: DataFrame, batch: DataFrame,
                        form_status_type: DataFrame) -> DataFrame:
    """Forms per batch origin and status, with the status description where one exists.

    Forms are counted per (envelope id, status) first, so the joins to
    envelopes and batches see one row per envelope and status rather than
    one per form; forms whose envelope or batch is missing count as origin
    'unknown'.
    """
    per_env = form.groupBy("form_envelope_id", "form_status").agg(F.count(F.lit(1)).alias("n"))
    env = envelope.select(F.col("envelope_id").alias("form_envelope_id"), "envelope_batch_id")
    origins = batch.select(F.col("batch_id").alias("envelope_batch_id"), batch_origin(F.col("batch_name")).alias("origin"))
    lookup = bounded_broadcast(form_status_type.select(
        F.col("form_status_type_id").alias("form_status"), "form_status_type_description"))
    return (
        per_env.join(env, "form_envelope_id", "left")
        .join(origins, "envelope_batch_id", "left")
        .groupBy(F.coalesce(F.col("origin"), F.lit("unknown")).alias("origin"), "form_status")
        .agg(F.sum("n").cast("bigint").alias("forms"))
        .join(lookup, "form_status", "left")
        .select("origin", "form_status", "form_status_type_description", "forms")
    )
