"""Loading the intake tables: row counts and references that point nowhere.

Each check reads its table once, joined to the distinct keys of every table that it
refers to; a row counts once if any of its references finds none.  Rows without
a reference are never orphans.  They share a shuffle partition, which adaptive
execution splits where it grows large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions.joins import bounded_broadcast

# (child table, [(reference column, parent table, parent key column), ...]).
REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "envelope": [("envelope_batch_id", "batch", "batch_id")],
    "form": [("form_envelope_id", "envelope", "envelope_id"), ("form_status", "form_status_type", "form_status_type_id")],
    "covering_letter": [("covering_letter_envelope_id", "envelope", "envelope_id")],
    "form_event": [("form_event_form_id", "form", "form_id"), ("form_event_creator_id", "account", "account_id")],
    "batch_event": [("batch_event_batch_id", "batch", "batch_id"), ("batch_event_creator_id", "account", "account_id")],
}

#: Keys of lookup tables, which are broadcast after a check of their size.
SMALL_KEYS = ("account_id", "form_status_type_id")


def _orphans(child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of ``child`` with at least one non-null reference that matches no parent."""
    dangling = F.lit(False)
    for i, (col, parent, key) in enumerate(refs):
        # Distinct keys, so that a repeated parent does not repeat its children.
        keys = parent.select(F.col(key).alias(col)).filter(F.col(col).isNotNull()).distinct().withColumn(f"_found_{i}", F.lit(True))
        child = child.join(bounded_broadcast(keys) if key in SMALL_KEYS else keys, col, "left")
        dangling = dangling | (F.col(col).isNotNull() & F.col(f"_found_{i}").isNull())
    return child.filter(dangling)


def _lock_orphans(entity_lock: DataFrame, form: DataFrame, covering_letter: DataFrame) -> DataFrame:
    forms = form.select(F.lit(C.LOCK_FORM).alias("entity_lock_type_id"), F.col("form_id").alias("entity_lock_entity_id"))
    letters = covering_letter.select(
        F.lit(C.LOCK_LETTER).alias("entity_lock_type_id"), F.col("covering_letter_id").alias("entity_lock_entity_id"))
    keys = forms.unionByName(letters)
    known = F.col("entity_lock_type_id").isin(C.LOCK_FORM, C.LOCK_LETTER)
    typed = entity_lock.filter(known & F.col("entity_lock_entity_id").isNotNull())
    return entity_lock.filter(~known | F.col("entity_lock_type_id").isNull()).unionByName(
        typed.join(keys, ["entity_lock_type_id", "entity_lock_entity_id"], "left_anti"))


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, orphan_rows)`` for each table, repeats included."""
    parts = []
    for name, df in tables.items():
        if name in REFERENCES:
            orphans = _orphans(df, [(c, tables[p], k) for c, p, k in REFERENCES[name]])
        elif name == "entity_lock":
            orphans = _lock_orphans(df, tables["form"], tables["covering_letter"])
        else:
            orphans = None
        n_orphans = orphans.agg(F.count(F.lit(1))).scalar() if orphans is not None else F.lit(0).cast("bigint")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", n_orphans.alias("orphan_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



