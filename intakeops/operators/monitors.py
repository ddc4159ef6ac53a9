"""Monitors: what is stuck, invalid or backed up.

Folder checks read the file inventory table, listed once, rather than walking
the trees again per check.  Per-queue and per-stage counts are conditional
aggregates computed in one pass into a single row, then unpivoted, so every
queue or stage gets a row even when empty and no join is needed to add the
zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions import paths, times
from intakeops.functions.joins import bounded_broadcast


def stale_batches(batch: DataFrame, status: int, as_of: dt.datetime = C.DEFAULT_AS_OF,
                  days: int = C.STALE_DAYS) -> DataFrame:
    """Batches in ``status`` scanned strictly before ``as_of - days``, sorted by id."""
    return (
        batch.filter((F.col("batch_status_id") == status) & (F.col("batch_scanned") < times.minus_days(as_of, days)))
        .select("batch_id", "batch_name")
        .orderBy("batch_id")
    )


HEALTH_COLUMNS = ["section", "form_id", "form_barcode", "batch_name", "batch_scanned", "form_status",
                  "form_status_type_description", "area", "rel_path"]


def invalid_status_forms(form: DataFrame, envelope: DataFrame, batch: DataFrame, form_status_type: DataFrame,
                         statuses: Sequence[int] = C.INVALID_FORM_STATUSES) -> DataFrame:
    """Forms in an invalid status with their batch and status description.

    Inner joins throughout: a form whose envelope, batch or status lookup is
    missing is dropped.  The status filter runs before the joins.
    """
    forms = form.filter(F.col("form_status").isin(list(statuses))).select(
        "form_id", "form_barcode", "form_envelope_id", "form_status"
    )
    lookup = bounded_broadcast(form_status_type.select(
        F.col("form_status_type_id").alias("form_status"), "form_status_type_description"))
    return (
        forms.join(envelope.select(F.col("envelope_id").alias("form_envelope_id"), "envelope_batch_id"),
                   "form_envelope_id", "inner")
        .join(batch.select(F.col("batch_id").alias("envelope_batch_id"), "batch_name", "batch_scanned"),
              "envelope_batch_id", "inner")
        .join(lookup, "form_status", "inner")
        .select("form_id", "form_barcode", "batch_name", "batch_scanned", "form_status",
                "form_status_type_description")
    )


def unprocessed_entries(inv: DataFrame, areas: Sequence[str] = C.UNPROCESSED_AREAS,
                        prefixes: Sequence[str] = C.HEALTH_PREFIXES) -> DataFrame:
    """Entries at any depth of the processing areas named like a batch."""
    return inv.filter(F.col("area").isin(list(areas)) & paths.starts_with_any(paths.name_of(), prefixes)).select(
        "area", "rel_path"
    )


def health_report(invalid: DataFrame, unprocessed: DataFrame) -> DataFrame:
    """Invalid forms, by status then scan time (nulls last), followed by unprocessed entries."""
    a = invalid.select(
        F.lit("invalid_form").alias("section"), "form_id", "form_barcode", "batch_name", "batch_scanned",
        "form_status", "form_status_type_description",
        F.lit(None).cast("string").alias("area"), F.lit(None).cast("string").alias("rel_path"),
    )
    b = unprocessed.select(
        F.lit("unprocessed").alias("section"), F.lit(None).cast("bigint").alias("form_id"),
        F.lit(None).cast("string").alias("form_barcode"), F.lit(None).cast("string").alias("batch_name"),
        F.lit(None).cast("timestamp_ntz").alias("batch_scanned"), F.lit(None).cast("int").alias("form_status"),
        F.lit(None).cast("string").alias("form_status_type_description"), "area", "rel_path",
    )
    return a.unionByName(b).orderBy(
        F.col("section").asc(), F.col("form_status").asc_nulls_last(), F.col("batch_scanned").asc_nulls_last(),
        F.col("form_id").asc_nulls_last(), F.col("area").asc_nulls_last(), F.col("rel_path").asc_nulls_last(),
    )


def hung_batches(inv: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF, minutes: int = C.HUNG_MINUTES) -> DataFrame:
    """Page manifests in the data folder older than ``minutes``, with the batch holding each."""
    return inv.filter(
        (F.col("area") == C.DATA)
        & (paths.name_of() == C.PAGE_MANIFEST)
        & (F.col("mtime") < times.minus_minutes(as_of, minutes))
    ).select(
        "rel_path",
        F.coalesce(paths.parent_name_of(), F.lit(C.DATA)).alias("batch_name"),
        "mtime",
    )


def backlog_entries(inv: DataFrame, area: str = C.DATA) -> DataFrame:
    """Visible direct children of the data folder."""
    return inv.filter((F.col("area") == area) & paths.is_top_level() & ~F.col("rel_path").startswith("."))


def backlog(inv: DataFrame, limit: int = C.BACKLOG_LIMIT, area: str = C.DATA) -> DataFrame:
    """One row: visible direct children of the data folder, and whether they exceed ``limit``."""
    return (
        backlog_entries(inv, area)
        .agg(F.count(F.lit(1)).alias("entries"))
        .select("entries", (F.col("entries") > limit).alias("alert"))
    )


def _unpivot(row: DataFrame, names: Sequence[str], cols: dict[str, Sequence[str]], name_col: str) -> DataFrame:
    """Turn a one-row frame of per-name columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(src[i]).alias(out) for out, src in cols.items()])
        for i, n in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def queue_depths(inv: DataFrame, queues: Sequence[str] = C.OCR_QUEUES,
                 prefixes: Sequence[str] = C.BATCH_PREFIXES) -> DataFrame:
    """Entries named like a batch, at any depth, in each OCR queue; an empty queue counts 0."""
    hits = inv.filter(F.col("area").isin(list(queues)) & paths.starts_with_any(paths.name_of(), prefixes))
    row = hits.agg(*[F.count(F.when(F.col("area") == q, 1)).alias(f"d{i}") for i, q in enumerate(queues)])
    return _unpivot(row, queues, {"depth": [f"d{i}" for i in range(len(queues))]}, "queue")


def ocr_queue_saturation(depths: DataFrame, limit: int = C.QUEUE_LIMIT, bypass_ocr: bool = False,
                         balance: bool = True) -> DataFrame:
    """Queue depths with ``saturated`` true only when every queue is above ``limit``.

    Empty when OCR is bypassed or balancing is off, because no depth is taken then.
    """
    if bypass_ocr or not balance:
        return depths.select("queue", "depth", F.lit(False).alias("saturated")).limit(0)
    all_full = depths.agg(F.bool_and(F.col("depth") > limit)).scalar()
    return depths.select("queue", "depth", F.coalesce(all_full, F.lit(False)).alias("saturated"))


def stage_backlog(inv: DataFrame, stages: Sequence[str] = C.PROCESSING_STAGES,
                  prefixes: Sequence[str] = C.BATCH_PREFIXES) -> DataFrame:
    """Top-level batch folders waiting in each stage, with the oldest one's time."""
    hits = inv.filter(
        F.col("area").isin(list(stages)) & F.col("is_dir") & paths.is_top_level()
        & paths.starts_with_any("rel_path", prefixes)
    )
    aggs = []
    for i, s in enumerate(stages):
        aggs.append(F.count(F.when(F.col("area") == s, 1)).alias(f"n{i}"))
        aggs.append(F.min(F.when(F.col("area") == s, F.col("mtime"))).alias(f"t{i}"))
    row = hits.agg(*aggs)
    return _unpivot(row, stages, {"folders": [f"n{i}" for i in range(len(stages))],
                                  "oldest_mtime": [f"t{i}" for i in range(len(stages))]}, "area")


def folders_by_name(inv: DataFrame) -> DataFrame:
    """For each name of a top-level batch folder, the sorted stage and backup areas that hold one."""
    return (
        inv.filter(
            F.col("is_dir") & paths.is_top_level() & F.col("area").startswith("Batches_")
            & (F.col("area") != C.HEADERS)
        )
        .select(F.col("rel_path").alias("batch_name"), "area")
        .groupBy("batch_name")
        .agg(F.array_sort(F.collect_set("area")).alias("areas"))
    )


def in_flight(areas: Column, stages: Sequence[str] = C.PROCESSING_STAGES) -> Column:
    """Whether one of the areas is a processing stage."""
    return F.arrays_overlap(areas, F.array(*[F.lit(a) for a in stages]))


def batch_whereabouts(batch: DataFrame, inv: DataFrame, in_flight_areas: Sequence[str] = C.PROCESSING_STAGES) -> DataFrame:
    """Each named batch with the stage or backup folders that hold a top-level folder of its name.

    Folder names are reduced to one row per name first (at most one area list
    per name, each bounded by the number of areas), so the join to the batch
    table is many-to-one.
    """
    return (
        batch.filter(F.col("batch_name").isNotNull())
        .select("batch_id", "batch_name", "batch_status_id")
        .join(folders_by_name(inv), "batch_name", "left")
        .select(
            "batch_id", "batch_name", "batch_status_id",
            F.coalesce(F.col("areas"), F.array().cast("array<string>")).alias("areas"),
        )
        .withColumn("in_flight", in_flight(F.col("areas"), in_flight_areas))
    )


def named_findings(found: dict[str, DataFrame]) -> DataFrame:
    """The findings of several checks (``finding``) in one table, by check."""
    parts = [df.select(F.lit(check).alias("check"), "finding") for check, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_rows(findings: dict[str, DataFrame], as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """One alert row per check that has findings; checks without findings give no row.

    ``findings`` maps a check name to a frame of ``n`` (a count) and
    ``subject`` (a name to quote): one row per finding with ``n = 1``, or
    rows already counted.  The body gives the count and the first subject in
    sort order, so it stays bounded however many findings there are; the
    findings themselves stay in their own reports.
    """
    parts = []
    for check, df in findings.items():
        agg = df.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_findings"),
            F.min("subject").alias("first_subject"),
        )
        parts.append(agg.select(F.lit(check).alias("check"), "n_findings", "first_subject"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_findings") > 0).select(
        "check",
        "n_findings",
        F.concat(
            F.col("check"), F.lit(": "), F.col("n_findings").cast("string"), F.lit(" finding(s)"),
            F.when(F.col("first_subject").isNotNull(), F.concat(F.lit(", first "), F.col("first_subject")))
            .otherwise(F.lit("")),
        ).alias("body"),
        times.ts(as_of).alias("as_of"),
    )
