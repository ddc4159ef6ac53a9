"""Join helpers that keep plans safe when data grows or keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (accounts, status descriptions, policy rows) are broadcast
# only when they hold at most this many rows.
LOOKUP_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the
    planner (and adaptive execution at run time) chooses the join strategy,
    typically a shuffled hash or sort-merge join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str], right_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``; null keys are kept.

    Null-key rows never match, but a plain anti join still hash-partitions them
    to one task.  They are split off first and added back unchanged, so a key
    column that is mostly null does not pile up in one partition.
    """
    right_on = list(right_on or on)
    keys = right.select(*[F.col(r).alias(l) for l, r in zip(on, right_on)])
    any_null = F.lit(False)
    for k in on:
        any_null = any_null | F.col(k).isNull()
    nulls = left.filter(any_null)
    present = left.filter(~any_null)
    return present.join(keys, list(on), "left_anti").unionByName(nulls)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str], right_on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches some row of ``right`` (an ``IN`` / ``EXISTS``)."""
    right_on = list(right_on or on)
    keys = right.select(*[F.col(r).alias(l) for l, r in zip(on, right_on)])
    return left.join(keys, list(on), "left_semi")
