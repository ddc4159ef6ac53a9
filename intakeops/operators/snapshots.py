"""Versioned text snapshots: which versions changed, and which old versions to prune.

Rows of a key are ordered by ``version`` then ``content``; exact copies stay
separate rows.  Copies are first collapsed to one row with a multiplicity
(a map-side-combined aggregate), which is all either question needs: a copy
never differs from the row before it, and pruning only needs how many copies
fall outside the newest ``keep``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeops import config as C
from intakeops.functions.ordered import replicate, with_previous

KEY, VERSION, CONTENT = "snapshot_key", "version", "content"


def snapshots_from_events(events: DataFrame) -> DataFrame:
    """A snapshot per event: key = user, version = event id, two lines of job text."""
    return events.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias(KEY),
        F.col("event_id").alias(VERSION),
        F.concat(F.lit("job base\njob "), F.coalesce(F.col("event_type"), F.lit(""))).alias(CONTENT),
    )


def _distinct_with_copies(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(KEY, VERSION, CONTENT).agg(F.count(F.lit(1)).alias("copies"))


def multiset_minus(a: Column, b: Column) -> Column:
    """Elements of array ``a`` not matched in ``b``, counted as multisets, sorted."""
    def surplus(x):
        n = F.size(F.filter(a, lambda y: y == x)) - F.size(F.filter(b, lambda y: y == x))
        return F.array_repeat(x, F.greatest(n, F.lit(0)))

    return F.array_sort(F.flatten(F.transform(F.array_distinct(a), surplus)))


# Rows whose text and predecessor hold at most this many lines together are
# compared inside the row; longer texts are compared by an aggregate over
# their lines, so no row does work quadratic in its length.
INLINE_LINES = 256


def _line_changes_by_aggregate(rows: DataFrame) -> DataFrame:
    """``added`` / ``removed`` of each row from per-line counts: +1 per line of the row, -1 per line before."""
    ids = [KEY, VERSION, CONTENT]
    lines = rows.select(*ids, F.explode(F.split(F.col(CONTENT), "\n", -1)).alias("line"), F.lit(1).alias("d")) \
        .unionByName(rows.select(*ids, F.explode(F.split(F.col(f"prev_{CONTENT}"), "\n", -1)).alias("line"),
                                 F.lit(-1).alias("d")))
    net = lines.groupBy(*ids, "line").agg(F.sum("d").alias("n")).filter(F.col("n") != 0)
    surplus = F.array_repeat(F.col("line"), F.abs(F.col("n")).cast("int"))
    per_row = net.groupBy(*ids).agg(
        F.array_sort(F.flatten(F.collect_list(F.when(F.col("n") > 0, surplus)))).alias("added"),
        F.array_sort(F.flatten(F.collect_list(F.when(F.col("n") < 0, surplus)))).alias("removed"),
    )
    empty = F.array().cast("array<string>")
    return rows.join(per_row, ids, "left").select(
        *ids, F.lit(False).alias("is_baseline"),
        F.coalesce(F.col("added"), empty).alias("added"), F.coalesce(F.col("removed"), empty).alias("removed"),
    )


def snapshot_changes(snapshot: DataFrame, inline_lines: int = INLINE_LINES) -> DataFrame:
    """Each key's first snapshot and every later one that differs from its predecessor.

    ``added`` and ``removed`` list the lines gained and lost against the
    previous row, as sorted multisets; both are empty on baselines.
    """
    distinct = _distinct_with_copies(snapshot).drop("copies")
    ordered = with_previous(distinct, [KEY], [VERSION, CONTENT], [CONTENT])
    kept = ordered.filter(F.col("is_first") | (F.col(CONTENT) != F.col(f"prev_{CONTENT}")))
    lines = F.split(F.col(CONTENT), "\n", -1)
    prev_lines = F.split(F.col(f"prev_{CONTENT}"), "\n", -1)
    empty = F.array().cast("array<string>")
    short = F.col("is_first") | (F.size(lines) + F.size(prev_lines) <= inline_lines)
    inline = kept.filter(short).select(
        KEY, VERSION, CONTENT,
        F.col("is_first").alias("is_baseline"),
        F.when(F.col("is_first"), empty).otherwise(multiset_minus(lines, prev_lines)).alias("added"),
        F.when(F.col("is_first"), empty).otherwise(multiset_minus(prev_lines, lines)).alias("removed"),
    )
    return inline.unionByName(_line_changes_by_aggregate(kept.filter(~short)))


def snapshot_prune(snapshot: DataFrame, keep: int = C.SNAPSHOT_KEEP) -> DataFrame:
    """Rows beyond the newest ``keep`` of each key, copies counted one by one.

    The newest ``keep`` distinct rows per key come from a ``row_number`` limit,
    which Spark evaluates as a partial top-k before the shuffle, so a large
    key sends at most ``keep`` rows per map task.  A running sum over their
    copies finds the row where the ``keep`` newest end.  Every row is then
    compared with its key's end alone.
    """
    d = _distinct_with_copies(snapshot)
    newest = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc(), F.col(CONTENT).desc())
    top = d.withColumn("_rank", F.row_number().over(newest)).filter(F.col("_rank") <= keep)
    so_far = F.sum("copies").over(Window.partitionBy(KEY).orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    row = F.struct(VERSION, CONTENT)
    ends = (top.select(KEY, row.alias("_end"), so_far.alias("_so_far")).filter(F.col("_so_far") >= keep)
            .groupBy(KEY).agg(F.max("_end").alias("_end"), F.min("_so_far").alias("_so_far")))
    older = F.when(row < F.col("_end"), F.col("copies")).when(row == F.col("_end"), F.col("_so_far") - keep).otherwise(F.lit(0))
    pruned = d.join(ends, KEY).select(KEY, VERSION, CONTENT, older.cast("bigint").alias("copies"))
    return replicate(pruned, "copies").select(KEY, VERSION, CONTENT)
