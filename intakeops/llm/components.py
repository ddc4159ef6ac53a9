"""Connected components of a table of links, by repeated contraction.

Each round every node moves to the neighbour (or itself) of lowest rank, ranks
being hashes of the ids, and links between nodes that have met vanish.  Stars
are gone after two rounds and long chains shrink by a constant share per round.
Everything stays in tables: a node with very many links only adds rows that are
combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeops.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); ``component`` is an id of the component, the same for all."""
    links = saved(links.select("a", "b").filter("a <> b").distinct(), "links")
    where = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
        step = saved(both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                     .select(F.col("a").alias("id"), F.least(rank("a"), "near")["id"].alias("to")), "component-step")
        if where is None:
            where = step.select("id", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("id").alias("component"), "to")
            where = saved(where.join(moved, "component", "left")
                          .select("id", F.coalesce("to", "component").alias("component")), "component-of")
        a = step.select(F.col("id").alias("a"), F.col("to").alias("a2"))
        b = step.select(F.col("id").alias("b"), F.col("to").alias("b2"))
        links = saved(links.join(a, "a").join(b, "b").filter("a2 <> b2")
                      .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
    return where if where is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
