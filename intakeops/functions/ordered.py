"""Row-order operations that stay balanced when one key holds most of the rows.

``lag()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task.  ``with_previous`` gets the same answer from a range partitioning on the
*whole* sort key, which splits a large key over many tasks:

1. rows are range-partitioned and sorted on ``keys + order``, and stored with the
   number of their range in the shared checkpoint folder, so that later steps see
   one and the same partitioning even when tasks run again;
2. within each range, ``lag()`` gives each row the one before it of its key;
3. the first row of a range looks at the last row of the nearest earlier range,
   and takes it if the key matches.  There is one last row per range, a proven
   bound, so these are broadcast.

The sort key must be unique: collapse exact copies first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeops.session import checkpoint_dir


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``carry`` column and ``is_first``.

    ``prev_<c>`` is the value in the previous row of the same key in
    ``order``; on a key's first row it is null and ``is_first`` is true.
    ``carry`` must not repeat a key column.
    """
    spark = df.sparkSession
    keys, order, carry = list(keys), list(order), list(carry)
    if set(keys) & set(carry):
        raise ValueError("carry columns must not be key columns")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    placed = (
        df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
        .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    )
    here = Window.partitionBy("_range", *keys).orderBy(*order)
    rows = placed.select("*", *[F.lag(c).over(here).alias(f"_before_{c}") for c in carry], F.row_number().over(here).alias("_nth"))
    # One row per range that holds rows: what the range before it ends with.
    last = placed.groupBy("_range").agg(F.max(F.struct(*keys, *order, F.struct(*carry).alias("_carried"))).alias("_own"))
    last = last.select("_range", F.lag("_own").over(Window.orderBy("_range")).alias("_last"))
    joined = rows.join(F.broadcast(last), "_range", "left")
    at_edge = F.col("_nth") == 1
    for k in keys:
        at_edge = at_edge & F.coalesce(F.col(k) == F.col(f"_last.{k}"), F.lit(False))
    # Only the key that opens a range can match; any other starts within it.
    return joined.select(
        *df.columns,
        *[F.when(at_edge, F.col(f"_last._carried.{c}")).otherwise(F.col(f"_before_{c}")).alias(f"prev_{c}") for c in carry],
        ((F.col("_nth") == 1) & ~at_edge).alias("is_first"),
    )


def replicate(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times, without the count column.

    Large counts are first cut into chunks of at most ``chunk`` copies, and the
    chunks are spread round-robin before being expanded, so a row that stands
    for millions of identical copies is written by many tasks and no array
    larger than ``chunk`` is ever built.
    """
    cols = [c for c in df.columns if c != count_col]
    m = F.col(count_col)
    chunks = df.filter(m > 0).select(
        *cols, m.alias("_m"),
        F.explode(F.sequence(F.lit(0), ((m - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk"),
    ).select(*cols, F.least(F.lit(chunk).cast("bigint"), F.col("_m") - F.col("_chunk") * chunk).alias("_n"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(n).select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_i")) \
        .drop("_i")
