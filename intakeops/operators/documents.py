"""Questions about single documents: where a filing stands, how well it was scanned, whether it ever arrived.

Child tables are reduced to one row per form, envelope or image before they are
joined, so a form with very many events or a batch with very many documents
never multiplies rows, and no join has more than one match per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions import paths
from intakeops.functions.joins import bounded_broadcast
from intakeops.operators.monitors import folders_by_name, in_flight
from intakeops.operators.routing import document_kind


def form_milestones(form_event: DataFrame, account: DataFrame) -> DataFrame:
    """Per form: when it was first identified and first taken into QA, its last event, and who caused that."""
    users = bounded_broadcast(account.select(F.col("account_id").alias("form_event_creator_id"), "account_username"))
    first = lambda kind: F.min(F.when(F.col("form_event_type_id") == kind, F.col("form_event_occurred")))
    # Events of one moment first, so that only the names of the last moment are kept.
    moments = (
        form_event.filter(F.col("form_event_form_id").isNotNull()).join(users, "form_event_creator_id", "left")
        .groupBy(F.col("form_event_form_id").alias("form_id"), F.col("form_event_occurred").alias("at"))
        .agg(first(C.EVENT_IDENTIFIED).alias("identified"), first(C.EVENT_QA_STARTED).alias("qa_started"), F.collect_set("account_username").alias("users"))
    )
    return moments.groupBy("form_id").agg(
        F.min("identified").alias("identified"), F.min("qa_started").alias("qa_started"), F.max("at").alias("last_event"),
        F.array_sort(F.max_by("users", "at")).alias("last_users"))


def form_register(form: DataFrame, envelope: DataFrame, batch: DataFrame, form_status_type: DataFrame, form_event: DataFrame,
                  account: DataFrame, entity_lock: DataFrame, attachment: DataFrame, inv: DataFrame) -> DataFrame:
    """One row per form with all that an enquiry about it may ask, whatever is missing around it."""
    none = F.array().cast("array<string>")
    batches = batch.select("batch_id", "batch_name").join(folders_by_name(inv), "batch_name", "left")
    of_envelope = (envelope.filter(F.col("envelope_batch_id").isNotNull())
                   .join(batches, F.col("envelope_batch_id") == F.col("batch_id")).select(F.col("envelope_id").alias("form_envelope_id"), "batch_name", "areas"))
    statuses = bounded_broadcast(form_status_type.select(F.col("form_status_type_id").alias("form_status"), F.col("form_status_type_description").alias("status")))
    locks = entity_lock.filter(F.col("entity_lock_type_id") == C.LOCK_FORM).select(F.col("entity_lock_entity_id").alias("form_id")).distinct()
    attached = (attachment.filter(F.col("attachment_form_id").isNotNull())
                .groupBy(F.col("attachment_form_id").alias("form_id")).agg(F.count("*").alias("attachments")))
    return (
        form.select("form_id", "form_barcode", "form_incorporation_number", "form_envelope_id", "form_status")
        .join(of_envelope, "form_envelope_id", "left").join(statuses, "form_status", "left")
        .join(form_milestones(form_event, account), "form_id", "left")
        .join(locks.withColumn("locked", F.lit(True)), "form_id", "left")
        .join(attached, "form_id", "left")
        .select("form_id", "form_barcode", "form_incorporation_number", "batch_name", "status", "identified", "qa_started", "last_event",
                F.coalesce("last_users", none).alias("last_users"), F.coalesce("locked", F.lit(False)).alias("locked"),
                F.coalesce("attachments", F.lit(0)).cast("bigint").alias("attachments"), F.coalesce("areas", none).alias("areas"))
    )


def scan_quality(batch: DataFrame, envelope: DataFrame, form: DataFrame, covering_letter: DataFrame, child_record: DataFrame) -> DataFrame:
    """Images per scanner and operator, and the share with a recorded exception."""
    used = form.select(F.col("form_envelope_id").alias("envelope_id"), F.col("form_image_id").alias("image_id")).unionByName(
        covering_letter.select(F.col("covering_letter_envelope_id").alias("envelope_id"), F.col("covering_letter_image_id").alias("image_id")))
    scanned = envelope.join(batch, F.col("envelope_batch_id") == F.col("batch_id")).select("envelope_id", "batch_scanner_name", "batch_scan_person")
    flagged = (child_record.filter((F.col("child_record_table") == "image_exception") & F.col("child_record_image_id").isNotNull())
               .select(F.col("child_record_image_id").alias("image_id")).distinct().withColumn("flagged", F.lit(1)))
    pair = ["batch_scanner_name", "batch_scan_person"]
    # Joined by image first: that leaves equal images together, so telling them apart needs no further shuffle.
    images = (used.filter("image_id is not null and envelope_id is not null").join(scanned, "envelope_id").drop("envelope_id")
              .join(flagged, "image_id", "left").distinct())
    return images.groupBy(*pair).agg(F.count("*").alias("images"), F.count("flagged").alias("flagged")).withColumn("share", F.col("flagged") / F.col("images"))


KINDS = {"envelope": "envelopes", "letter": "letters", "form": "forms"}


def recorded_documents(batch: DataFrame, envelope: DataFrame, form: DataFrame, covering_letter: DataFrame) -> DataFrame:
    """Envelopes, letters and forms in the database per batch name."""
    per_envelope = lambda df, column, name: df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("envelope_id")).agg(F.count("*").alias(name))
    return (
        envelope.filter(F.col("envelope_batch_id").isNotNull())
        .join(per_envelope(covering_letter, "covering_letter_envelope_id", "letters"), "envelope_id", "left")
        .join(per_envelope(form, "form_envelope_id", "forms"), "envelope_id", "left")
        .groupBy(F.col("envelope_batch_id").alias("batch_id")).agg(F.count("*").alias("envelopes"), F.sum("letters").alias("letters"), F.sum("forms").alias("forms"))
        .join(batch.filter(F.col("batch_name").isNotNull()).select("batch_id", "batch_name"), "batch_id")
        .groupBy("batch_name").agg(*[F.sum(name).alias(f"recorded_{name}") for name in KINDS.values()])
    )


def scan_reconciliation(inv: DataFrame, batch: DataFrame, envelope: DataFrame, form: DataFrame, covering_letter: DataFrame) -> DataFrame:
    """Per backed-up batch folder: documents scanned and recorded by kind, and how many of the scanned ones are missing."""
    # The folder itself counts as a row, so batches without documents are there too.
    folders = inv.filter((F.col("area") == C.PRE_OCR_BACKUP) & F.col("is_dir"))
    kind = F.when(~paths.is_top_level() & paths.name_of().contains("_"), document_kind(paths.name_of()))
    scanned = (
        folders.select(F.substring_index("rel_path", "/", 1).alias("batch_name"), kind.alias("kind"), paths.is_top_level().alias("top"))
        .groupBy("batch_name").agg(F.bool_or("top").alias("top"), *[F.count(F.when(F.col("kind") == k, 1)).alias(f"scanned_{name}") for k, name in KINDS.items()])
        .filter("top")
    )
    found = scanned.join(recorded_documents(batch, envelope, form, covering_letter), "batch_name", "left").join(folders_by_name(inv), "batch_name", "left")
    recorded = {name: F.coalesce(f"recorded_{name}", F.lit(0)).cast("bigint") for name in KINDS.values()}
    missing = [F.greatest(F.col(f"scanned_{name}") - recorded[name], F.lit(0)) for name in KINDS.values()]
    return found.select(
        "batch_name", *[f"scanned_{name}" for name in KINDS.values()], *[recorded[name].alias(f"recorded_{name}") for name in KINDS.values()],
        (missing[0] + missing[1] + missing[2]).alias("missing"), in_flight(F.col("areas")).alias("in_flight"))
