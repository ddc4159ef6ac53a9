"""Removing boilerplate lines: lines that stand on many distinct sites.

A HyperLogLog sketch per line counts the sites it stands on; sketches merge
while rows are aggregated, so a line on every page costs one sketch per task.
Where an estimate lies near the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, saved, table, unpacked

#: log2 of the sketch's registers: a standard error of 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are counted exactly; over six standard errors.
NEAR = 0.1
#: White space that does not count at the ends of a line.
WHITE = " \t\r\x0b\x0c"


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without surrounding white space."""
    return F.xxhash64(F.btrim(line, F.lit(WHITE)))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on at least ``min_sites`` sites, from rows of (line, site)."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = saved(spread.filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    sure = spread.filter(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = spread.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", key: str = "doc_id",
                       min_sites: int = 10, count_as: str | None = "lines_removed") -> DataFrame:
    """``docs`` with every widespread line taken out of ``text``, and their number added as ``count_as``, if given.

    A line counts as widespread if it stands, white space at its ends aside, on
    ``min_sites`` sites or more; blank lines stay.  A document may end up empty
    but is kept.  A null site is a site of its own, a null text stays null with
    0 lines removed, rows that share a key (or have none) are each cleaned, and
    an input column named like the added one is replaced.
    """
    added = [count_as] if count_as else []
    lines = docs.select(docs[key].alias("key"), F.xxhash64(docs[site]).alias("site"),
                        F.explode(F.split(docs[text], "\n")).alias("line"))
    lines = saved(lines.filter(F.btrim("line", F.lit(WHITE)) != "").withColumn("line", line_key(F.col("line"))), "lines")
    wide = widespread_lines(lines.select("line", "site"), min_sites)
    found = (lines.join(wide, "line", "left_semi").groupBy(F.col("key").alias("of"))
             .agg(F.collect_set("line").alias("wide")))
    rows = docs.select(packed(docs).alias("row"), docs[key].alias("key"), docs[text].alias("text"))
    rows = rows.join(found, F.col("key").eqNullSafe(F.col("of")), "left")
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains(F.col("wide"), line_key(x)))
    rows = rows.withColumn("kept", F.when(F.col("wide").isNotNull(), kept))
    rows = rows.select(
        "row", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(text),
        *[F.coalesce(F.size(parts) - F.size("kept"), F.lit(0)).alias(c) for c in added])
    return unpacked(rows, "row", [text, *added]).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {a.lower() for a in added}], *added)


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return remove_boilerplate(table(spark, folder, "documents"))
