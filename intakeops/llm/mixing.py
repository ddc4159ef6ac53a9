"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Within a source each document is
expected ``target / source size`` times.  These expectations are summed along
the documents; one random offset per source is added, and a document is taken
once for every whole number its stretch of the sum crosses.  Documents stand in
serpentine order: by size class, sizes rising in one class and falling in the
next.  As neighbours are alike in size and errors of neighbouring classes cancel,
the words taken stay within about one document of the target, at any number of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, saved, table, unpacked

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Size classes per doubling of the size.
CLASSES_PER_DOUBLING = 4


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Word targets for a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``max_repeats`` times its source's
    size; what is left over goes to the others by weight.  That settles at one
    level ``t``, with targets ``min(cap, t * weight)``: going through the
    sources in the order in which they fill up, ``t`` is the highest share per
    weight that the sources not yet passed would get.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    w = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), turn.cast("int")))
    w = w.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    passed = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    w = w.withColumn("share", (F.sum("source_size").over(everything) - passed) / left)
    return w.select("source", "source_size",
                    F.least("cap", F.max("share").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                carry: list[str] | None = None, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """``docs`` with size, source_size, target, taken and copies, one row per document.

    ``copies`` says how often the mix holds the document, ``taken`` how many
    words that makes.  ``carry`` names the columns to keep (all by default).
    Only sizes, keys, texts and ``seed`` decide, so
    reruns agree.  A null text has size 0, a null source is a source of its own,
    a source without words has target 0 and gives nothing, equal rows are
    separate documents, and an input column named like an added one is replaced.
    """
    sized = docs.select(
        packed(docs, carry).alias("row"), docs[source].cast("string").alias("source"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        docs[key].alias("tie"), F.xxhash64(docs[text]).alias("tie2"))
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)
    sized = sized.withColumn("class", size_class).withColumn("turn", F.when(size_class % 2 == 0, F.col("size")).otherwise(-F.col("size")))
    order = [F.col("source").asc_nulls_last(), *map(F.col, ("class", "turn", "tie", "tie2"))]
    # Sorted ranges number their rows on their own; the numbers are made global below.
    ranged = saved(sized.repartitionByRange(*order).sortWithinPartitions(*order).drop("class", "turn", "tie", "tie2")
                   .withColumn("place", F.monotonically_increasing_id()), "mix-order")
    ranged = ranged.withColumn("range", F.shiftright("place", 33))
    ranges = ranged.groupBy("source", "range").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    t = targets.withColumnRenamed("source", "of")
    ranges = ranges.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    ranges = (ranges.join(t, F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("range").alias("at"), "base", "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    nth = F.col("place") + F.col("base")
    copies = F.floor(offset + rate * (nth + 1)) - F.floor(offset + rate * nth)
    mixed = (ranged.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
             .withColumn("copies", F.least(copies, F.lit(max_repeats)).cast("long"))
             .withColumn("taken", F.col("copies") * F.col("size")))
    return unpacked(mixed, "row", ["size", "source_size", "target", "taken", "copies"])


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, numbered from 1 in ``copy``."""
    return (mixed.filter(F.col("copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, with its source's size and target."""
    return mix_sources(table(spark, folder, "documents"), carry=["doc_id"])
