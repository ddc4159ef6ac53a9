"""The cascading purge of finished batches and everything that hangs off them.

Row-by-row deletion loops become key sets computed once: purged batches, then
their envelopes, then the forms and covering letters in those envelopes and
their images.  Each dependent table's removed rows are a semi join against
one key set and its survivors the matching anti join, so every table is
handled by one hash-partitioned join instead of per-batch probes.

Eligibility of a batch depends only on its own forms, so the set-based form
removes exactly the rows the per-batch loop would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions import times
from intakeops.functions.joins import anti_join, semi_join
from intakeops.schemas import TABLE_SCHEMAS


def processed_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    """The instant before which a processed time qualifies.

    The rule truncates only the processed side: ``midnight(processed) <
    as_of - days``.  That equals ``processed < cutoff`` with cutoff the
    threshold itself when it falls on a midnight, else the next midnight; a
    plain range that reaches the Parquet scan.
    """
    t = as_of - dt.timedelta(days=days)
    if t.time() == dt.time():
        return t
    return dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time())


def purge_candidates(batch: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF, days: int = C.PURGE_DAYS,
                     status: int = C.BATCH_STATUS_FINISHED) -> DataFrame:
    """Finished batches whose processing day lies more than ``days`` back."""
    return batch.filter(
        (F.col("batch_status_id") == status)
        & F.col("batch_processed_date").isNotNull()
        & (F.col("batch_processed_date") < times.ts(processed_cutoff(as_of, days)))
    ).select("batch_id", "batch_processed_date")


def _envelopes_of(batches: DataFrame, envelope: DataFrame) -> DataFrame:
    return semi_join(envelope, batches, ["envelope_batch_id"], ["batch_id"])


def purge_blocked(candidates: DataFrame, envelope: DataFrame, form: DataFrame,
                  terminal: tuple[int, ...] = C.TERMINAL_FORM_STATUSES) -> DataFrame:
    """Candidates holding a form whose status is set and not terminal, with the count of such forms.

    A null status does not block, as ``status NOT IN (...)`` is then unknown.
    """
    blocking = form.filter(F.col("form_status").isNotNull() & ~F.col("form_status").isin(list(terminal))).select(
        "form_id", F.col("form_envelope_id").alias("envelope_id")
    )
    envs = _envelopes_of(candidates, envelope).select("envelope_id", F.col("envelope_batch_id").alias("batch_id"))
    return (
        blocking.join(envs, "envelope_id", "inner")
        .groupBy("batch_id")
        .agg(F.countDistinct("form_id").alias("blocking_forms"))
    )


def purge_eligible(candidates: DataFrame, blocked: DataFrame) -> DataFrame:
    """Candidates without a blocking form, including those with no envelopes or forms."""
    return candidates.join(blocked.select("batch_id"), "batch_id", "left_anti")


class PurgeKeys:
    """The id sets the purge removes, derived once from the purged batches.

    With ``freeze`` (for example a reliable checkpoint), each set is frozen
    as soon as it is made and the next one is derived from the frozen one,
    so freezing the four sets costs one join step each rather than
    re-deriving eligibility and every parent set four times.
    """

    def __init__(self, batches: DataFrame, envelope: DataFrame, form: DataFrame, covering_letter: DataFrame,
                 freeze=None):
        keep = freeze or (lambda df: df)
        self.batches = keep(batches.select("batch_id"))
        self.envelopes = keep(_envelopes_of(self.batches, envelope).select("envelope_id"))
        self.forms = keep(semi_join(form, self.envelopes, ["form_envelope_id"], ["envelope_id"]).select(
            "form_id", "form_envelope_id", "form_image_id"
        ))
        self.letters = keep(semi_join(
            covering_letter, self.envelopes, ["covering_letter_envelope_id"], ["envelope_id"]
        ).select("covering_letter_id", "covering_letter_envelope_id", "covering_letter_image_id"))

    def form_images(self) -> DataFrame:
        return self.forms.filter(F.col("form_image_id").isNotNull()).select(
            F.col("form_image_id").alias("image_id")).distinct()

    def letter_images(self) -> DataFrame:
        return self.letters.filter(F.col("covering_letter_image_id").isNotNull()).select(
            F.col("covering_letter_image_id").alias("image_id")).distinct()

    def tagged(self) -> DataFrame:
        """Every ``(kind, id)`` pair the purge removes; an id may appear under several kinds."""
        parts = [
            self.envelopes.select(F.lit("envelope").alias("kind"), F.col("envelope_id").alias("id")),
            self.forms.select(F.lit("form").alias("kind"), F.col("form_id").alias("id")),
            self.form_images().select(F.lit("form_image").alias("kind"), F.col("image_id").alias("id")),
            self.letters.select(F.lit("letter").alias("kind"), F.col("covering_letter_id").alias("id")),
            self.letter_images().select(F.lit("letter_image").alias("kind"), F.col("image_id").alias("id")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()


def purge_form_children(form_event: DataFrame, keys: PurgeKeys, id_col: str = "form_event_form_id") -> DataFrame:
    """Rows of a form's child table (events, issues) whose form is purged, repeats included."""
    return semi_join(form_event, keys.forms, [id_col], ["form_id"])


def _lock_keys(keys: PurgeKeys) -> DataFrame:
    return keys.forms.select(
        F.lit(C.LOCK_FORM).alias("entity_lock_type_id"), F.col("form_id").alias("entity_lock_entity_id")
    ).unionByName(
        keys.letters.select(
            F.lit(C.LOCK_LETTER).alias("entity_lock_type_id"),
            F.col("covering_letter_id").alias("entity_lock_entity_id"),
        )
    )


def purge_locks(entity_lock: DataFrame, keys: PurgeKeys) -> DataFrame:
    """Form locks on purged forms and letter locks on purged letters; other types stay."""
    return semi_join(entity_lock, _lock_keys(keys), ["entity_lock_type_id", "entity_lock_entity_id"])


def purge_documents(keys: PurgeKeys) -> DataFrame:
    """The removed form and covering-letter rows, as ``(kind, doc_id, envelope_id, image_id)``."""
    forms = keys.forms.select(
        F.lit("form").alias("kind"), F.col("form_id").alias("doc_id"),
        F.col("form_envelope_id").alias("envelope_id"), F.col("form_image_id").alias("image_id"),
    )
    letters = keys.letters.select(
        F.lit("letter").alias("kind"), F.col("covering_letter_id").alias("doc_id"),
        F.col("covering_letter_envelope_id").alias("envelope_id"),
        F.col("covering_letter_image_id").alias("image_id"),
    )
    return forms.unionByName(letters)


def purge_images(keys: PurgeKeys) -> DataFrame:
    """Distinct image ids of purged forms and letters, even if a surviving form shares one."""
    return keys.form_images().unionByName(keys.letter_images()).distinct()


IMAGE_CHILDREN = ("image_event", "image_exception", "image_comment")
IMAGE_TABLES = ("image", "child_record", "attachment")


def _flagged(rows: DataFrame, flag: str, ids: DataFrame, key: Column, spread_by: list[str]) -> DataFrame:
    """``rows`` with ``flag``, true where ``key`` is among the distinct ``ids`` and null elsewhere.

    Most rows can lack a key.  They match nothing, but a join would send all of
    them to one task, so they are dealt out by the columns ``spread_by``.
    """
    ids = ids.toDF("_id").withColumn(flag, F.lit(True))
    return rows.join(ids, (F.coalesce(key, F.xxhash64(*spread_by)) == F.col("_id")) & key.isNotNull(), "left").drop("_id")


def mark_image_rows(tables: dict[str, DataFrame], keys: PurgeKeys) -> dict[str, DataFrame]:
    """The tables ``image``, ``child_record`` and ``attachment`` with ``_removed``, true where the purge takes the row.

    Image rows go with their form or letter; events, exceptions and comments
    with a purged form's image; issues and attachments with a purged form;
    attachments also with a purged form's image.  Each key set is joined once
    and no row is split off, so every other column stays as it is.
    """
    forms = keys.forms.select("form_id").distinct()
    images = keys.form_images()
    image = _flagged(tables["image"], "_image", purge_images(keys), F.col("image_id"), ["image_id"])
    kind = F.col("child_record_table")
    contents = [f.name for f in TABLE_SCHEMAS["child_record"].fields]
    child = _flagged(tables["child_record"], "_image", images, F.when(kind.isin(*IMAGE_CHILDREN), F.col("child_record_image_id")), contents)
    child = _flagged(child, "_form", forms, F.when(kind == "form_issue", F.col("child_record_form_id")), contents)
    attachment = _flagged(tables["attachment"], "_image", images, F.col("attachment_image_id"), ["attachment_id"])
    attachment = _flagged(attachment, "_form", forms, F.col("attachment_form_id"), ["attachment_id"])
    removed = F.coalesce("_image", "_form", F.lit(False))
    return {
        "image": image.withColumn("_removed", F.coalesce("_image", F.lit(False))).drop("_image"),
        "child_record": child.withColumn("_removed", removed).drop("_image", "_form"),
        "attachment": attachment.withColumn("_removed", removed).drop("_image", "_form"),
    }


def image_purge_counts(marked: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows_before, rows_removed, rows_after)`` for image, attachment and the four child tables."""
    names = ("image", "attachment", *IMAGE_CHILDREN, "form_issue")
    rows = marked["image"].select(F.lit("image").alias("table_name"), "_removed")
    rows = rows.unionByName(marked["attachment"].select(F.lit("attachment").alias("table_name"), "_removed"))
    rows = rows.unionByName(marked["child_record"].filter(F.col("child_record_table").isin(*names[2:]))
                            .select(F.col("child_record_table").alias("table_name"), "_removed"))
    one = rows.agg(*[F.count(F.when((F.col("table_name") == n) & keep, 1)).alias(f"{c}{i}")
                     for i, n in enumerate(names) for c, keep in (("n", F.lit(True)), ("r", F.col("_removed")))])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(f"n{i}").alias("rows_before"), F.col(f"r{i}").alias("rows_removed"),
                 (F.col(f"n{i}") - F.col(f"r{i}")).alias("rows_after")) for i, n in enumerate(names)])))


def purge_containers(keys: PurgeKeys, batch_event: DataFrame) -> DataFrame:
    """Removed envelope, batch and batch-event rows, counted per key."""
    envs = keys.envelopes.select(F.lit("envelope").alias("kind"), F.col("envelope_id").alias("id"),
                                 F.lit(1).cast("bigint").alias("rows"))
    batches = keys.batches.select(F.lit("batch").alias("kind"), F.col("batch_id").alias("id"),
                                  F.lit(1).cast("bigint").alias("rows"))
    events = (
        semi_join(batch_event, keys.batches, ["batch_event_batch_id"], ["batch_id"])
        .groupBy(F.col("batch_event_batch_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("batch_event").alias("kind"), "id", "rows")
    )
    return envs.unionByName(batches).unionByName(events)


# How each table of the purge is keyed: (table, key columns, key-set builder).
def removal_plan(keys: PurgeKeys) -> dict[str, tuple[list[str], DataFrame]]:
    """For each of the seven purged tables, its key columns and the key set to remove."""
    return {
        "batch": (["batch_id"], keys.batches),
        "envelope": (["envelope_id"], keys.envelopes),
        "form": (["form_id"], keys.forms.select("form_id")),
        "covering_letter": (["covering_letter_id"], keys.letters.select("covering_letter_id")),
        "form_event": (["form_event_form_id"], keys.forms.select(F.col("form_id").alias("form_event_form_id"))),
        "batch_event": (["batch_event_batch_id"], keys.batches.select(F.col("batch_id").alias("batch_event_batch_id"))),
        "entity_lock": (["entity_lock_type_id", "entity_lock_entity_id"], _lock_keys(keys)),
    }


def removed_rows(table: DataFrame, key_cols: list[str], key_set: DataFrame) -> DataFrame:
    return semi_join(table, key_set, key_cols)


def surviving_rows(table: DataFrame, key_cols: list[str], key_set: DataFrame) -> DataFrame:
    """Rows the purge keeps, with every column, including ones the purge does not know."""
    return anti_join(table, key_set, key_cols)


def purge_counts(tables: dict[str, DataFrame], keys: PurgeKeys) -> DataFrame:
    """``(table_name, rows_before, rows_removed, rows_after)`` for the seven purged tables."""
    parts = []
    for name, (cols, key_set) in removal_plan(keys).items():
        removed = removed_rows(tables[name], cols, key_set).agg(F.count(F.lit(1))).scalar()
        parts.append(
            tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
            .select(F.lit(name).alias("table_name"), "rows_before", removed.alias("rows_removed"))
            .withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
