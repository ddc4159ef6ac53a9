"""Column expressions over ``/``-separated relative paths of the file inventory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_of(path: str | Column = "rel_path") -> Column:
    """Last segment of a path: its file or folder name."""
    return F.substring_index(_c(path), "/", -1)


def parent_of(path: str | Column = "rel_path") -> Column:
    """Everything before the last '/'; the empty string at the top of an area."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def parent_name_of(path: str | Column = "rel_path") -> Column:
    """Name of the folder holding the entry: the second-last segment, or null at the top."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def is_top_level(path: str | Column = "rel_path") -> Column:
    return F.instr(_c(path), "/") == 0


def depth_of(path: str | Column = "rel_path") -> Column:
    """1 for a direct child of the area, 2 below that, and so on."""
    p = _c(path)
    return F.length(p) - F.length(F.regexp_replace(p, "/", "")) + 1


def starts_with_any(col: str | Column, prefixes: Iterable[str]) -> Column:
    """Case-sensitive test for any of several literal prefixes."""
    c = _c(col)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def explode_ancestors(df: DataFrame, path_col: str = "rel_path", out_col: str = "ancestor",
                      include_self: bool = False) -> DataFrame:
    """One row per (entry, proper ancestor path) — plus the entry itself with ``include_self``.

    ``a/b/c`` gives ancestors ``a`` and ``a/b``.  Joining on the exploded
    ancestor turns "lies below folder X" into an equi-join, which
    hash-partitions, instead of a prefix comparison that only a nested-loop
    join can evaluate.  Built from ``sequence`` and ``substring_index``, so it
    stays in generated code.
    """
    p = F.col(path_col)
    top = depth_of(p) if include_self else depth_of(p) - 1
    rows = df if include_self else df.filter(F.instr(p, "/") > 0)
    return rows.withColumn("_i", F.explode(F.sequence(F.lit(1), top))).withColumn(
        out_col, F.call_function("substring_index", p, F.lit("/"), F.col("_i"))
    ).drop("_i")


def strip_prefix(path: str | Column, prefix: str | Column) -> Column:
    """``path`` without its first ``length(prefix)`` characters."""
    p = _c(path)
    pre = _c(prefix)
    return F.substring(p, F.length(pre) + 1, F.length(p))
