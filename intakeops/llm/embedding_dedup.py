"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

Vectors are unit vectors at heart, so a cosine of c means a distance of
``sqrt(2 - 2 c)``.  They are dealt to cells around a few far-apart centres, and
each cell is cut into blocks of bounded size.  Every block carries a cover tree:
nested levels of centres whose radii halve.  Two cells, and within two blocks
two tree nodes, can hold a link only if their centres lie no further apart than
their covering radii and the link distance together, so all others are left out.
What remains is compared in double precision.

A block pair reports how many links each vector has and just enough links to
keep the groups connected, so a dense cloud does not turn into all its pairs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.components import components
from intakeops.llm.frames import saved, table

BLOCK = 2048
#: Cell centres are chosen among so many vectors, those with the lowest hashes.
CENTRE_SAMPLE = 4096
MOST_CELLS = 1024
RADII = (1.0, 0.5, 0.25)
#: Covers rounding in single precision; pairs are settled in double precision.
SLACK = 1e-3


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of two arrays."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """An order of the vectors, and per level each node's centre, parent and covering radius.

    Centres of a level lie more than its radius apart, every vector lies within
    the radius of one, and a centre stays one on all finer levels.
    """
    n = len(vectors)
    apart = distances(vectors, vectors)
    centres: list[int] = []
    nearest = []
    for radius in RADII:
        free = np.ones(n, bool)
        for c in centres:
            free &= apart[c] > radius
        while free.any():
            c = int(np.argmax(free))
            centres.append(c)
            free &= apart[c] > radius
        nearest.append((np.array(centres), np.argmin(apart[centres], axis=0)))
    # A vector belongs to its nearest finest centre, and that one to its nearest coarser centre.
    member = nearest[-1][1]
    paths = [member]
    for (finer, _), (_, coarse) in zip(nearest[:0:-1], nearest[-2::-1]):
        member = coarse[finer][member]
        paths.insert(0, member)
    order = np.lexsort(paths[::-1])
    levels, parent = [], np.zeros(n, np.int64)
    for (points, _), path in zip(nearest, paths):
        path = path[order]
        starts = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (parent[1:] != parent[:-1])))
        centre = points[path[starts]]
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        reach = np.maximum.reduceat(apart[centre[node], order], starts)
        reach[np.diff(np.append(starts, n)) == 1] = 0
        levels.append((centre, parent[starts], reach))
        parent = node
    place = np.argsort(order)
    levels = [(place[c], p, r) for c, p, r in levels]
    return order, [*levels, (np.arange(n), parent, np.zeros(n, np.float32))]


def near_pairs(a: np.ndarray, tree_a: list, b: np.ndarray, tree_b: list, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors within ``reach``, going down both trees at once."""
    none = np.zeros(0, np.int64)
    alive = np.ones((1, 1), bool)
    for (ca, pa_, ra), (cb, pb, rb) in zip(tree_a, tree_b):
        rows, cols = np.flatnonzero(alive.any(1)[pa_]), np.flatnonzero(alive.any(0)[pb])
        if not len(rows) or not len(cols):
            return none, none
        found = []
        # Nodes of a single vector, often most of them, are compared by themselves, so that wide ones don't loosen their bound.
        for r in (rows[ra[rows] == 0], rows[ra[rows] > 0]):
            for c in (cols[rb[cols] == 0], cols[rb[cols] > 0]):
                if len(r) and len(c):
                    cosine = a[ca[r]] @ b[cb[c]].T
                    widest = ra[r].max() + rb[c].max() + reach + SLACK
                    i, j = np.nonzero(cosine >= 1 - widest * widest / 2)
                    cosine = cosine[i, j]
                    i, j = r[i], c[j]
                    near = alive[pa_[i], pb[j]] & (2 - 2 * cosine <= (ra[i] + rb[j] + reach + SLACK) ** 2)
                    found.append((i[near], j[near]))
        i, j = (np.concatenate(x) for x in zip(*found))
        alive = np.zeros((len(ca), len(cb)), bool)
        alive[i, j] = True
    order = np.lexsort((j, i))
    return i[order], j[order]


def _block(group: pa.Table) -> pa.Table:
    vectors = group["v"].combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1)
    order, tree = cover_tree(unit(vectors).astype(np.float32))
    out = io.BytesIO()
    parts = {f"{name}{i}": x for i, level in enumerate(tree) for name, x in zip("cpr", level)}
    np.savez(out, ids=group["node"].to_numpy()[order], copies=group["copies"].to_numpy()[order], v=vectors[order], **parts)
    return pa.table({"block": group["block"][:1], "body": pa.array([out.getvalue()], pa.binary())})


def _opened(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    f = np.load(io.BytesIO(body))
    return f["ids"], f["copies"], unit(f["v"]), [(f[f"c{i}"], f[f"p{i}"], f[f"r{i}"]) for i in range(len(RADII) + 1)]


def spanning(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """Indices of links (i, j) between numbers below ``n`` that connect all that the links connect, without circles."""
    label = np.arange(n)
    used = []
    ends = np.flatnonzero(np.append(i[1:] != i[:-1], True))
    for lo, hi in zip(np.append(0, ends[:-1] + 1), ends + 1):  # links come ordered by i
        met, at = np.unique(label[j[lo:hi]], return_index=True)
        new = met != label[i[lo]]
        if new.any():
            used.extend(lo + at[new])
            label[np.isin(label, met[new])] = label[i[lo]]
    return np.array(used, np.int64)


def _block_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, n): the vector a has n links here; b, if not null, is a vector that a is linked to."""
    reach = float(np.sqrt(2 - 2 * threshold))
    for batch in batches:
        for same, body_a, body_b in zip(batch.column("same"), batch.column("body_a"), batch.column("body_b")):
            ids_a, copies_a, a, tree_a = _opened(body_a.as_py())
            same = same.as_py()
            ids_b, copies_b, b, tree_b = (ids_a, copies_a, a, tree_a) if same else _opened(body_b.as_py())
            i, j = near_pairs(a.astype(np.float32), tree_a, b.astype(np.float32), tree_b, reach)
            exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) >= threshold
                                    for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
            if same:
                exact &= i != j
            i, j = i[exact], j[exact]
            if not len(i):
                continue
            n_a = np.bincount(i, copies_b[j], len(a)).astype(np.int64)
            n_b = np.zeros(0, np.int64) if same else np.bincount(j, copies_a[i], len(b)).astype(np.int64)
            kept = spanning(i, j, len(a)) if same else spanning(i, j + len(a), len(a) + len(b))
            at_a, at_b = np.flatnonzero(n_a), np.flatnonzero(n_b)
            none = pa.nulls(len(at_a) + len(at_b), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids_a[at_a], ids_b[at_b], ids_a[i[kept]]])),
                 pa.concat_arrays([none, pa.array(ids_b[j[kept]])]),
                 pa.array(np.concatenate([n_a[at_a], n_b[at_b], np.zeros(len(kept), np.int64)]))], ["a", "b", "n"])


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those before it."""
    picked = [0]
    near = distances(vectors, vectors[:1])[:, 0]
    while len(picked) < min(count, len(vectors)) and near.max() > 0:
        picked.append(int(np.argmax(near)))
        near = np.minimum(near, distances(vectors, vectors[picked[-1:]])[:, 0])
    return vectors[picked]


def _cells(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest centre and its distance; the origin serves where a length of vector has no centre."""
    for batch in batches:
        v = batch.column("v")
        dims = v.value_lengths().to_numpy()
        cell, away = np.zeros(len(dims), np.int32), np.ones(len(dims))
        for d in np.unique(dims):
            rows = np.flatnonzero(dims == d)
            if int(d) in centres:
                for at in np.array_split(rows, len(rows) // BLOCK + 1):
                    x = unit(v.take(pa.array(at)).flatten().to_numpy().reshape(len(at), d))
                    far = distances(x, centres[int(d)])
                    cell[at], away[at] = far.argmin(1), far.min(1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("copies"), v, pa.array(dims), pa.array(cell), pa.array(away)],
            ["node", "copies", "v", "dims", "cell", "away"])


def is_comparable(v: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(v, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Rows (a, b, n) as :func:`_block_links` makes them, for distinct vectors (node, copies, v)."""
    spark = vectors.sparkSession
    kind = vectors.schema["v"].dataType.simpleString()
    total = vectors.count()
    sample = vectors.orderBy("node").limit(CENTRE_SAMPLE).select("v").toArrow()["v"].to_pylist()
    count = min(MOST_CELLS, max(1, total // BLOCK))
    by_length: dict[int, list] = {}
    for v in sample:
        by_length.setdefault(len(v), []).append(v)
    centres = {d: far_apart(unit(np.array(rows)), count) for d, rows in by_length.items()}
    cells = saved(vectors.mapInArrow(partial(_cells, centres=centres),
                                     f"node long, copies long, v {kind}, dims int, cell int, away double"), "vector-cells")
    stats = cells.groupBy("dims", "cell").agg(F.max("away").alias("away"), F.ceil(F.count("*") / BLOCK).cast("long").alias("parts"))
    cell = F.struct("dims", "cell")
    placed = cells.join(F.broadcast(stats.drop("away")), ["dims", "cell"])  # one row per cell
    placed = placed.withColumn("block", F.struct("dims", "cell", F.pmod(F.xxhash64("node"), "parts").alias("part")))
    block_kind = placed.schema["block"].dataType.simpleString()
    blocks = saved(placed.select("block", "node", "copies", "v").groupBy("block").applyInArrow(
        _block, f"block {block_kind}, body binary"), "vector-blocks")

    sides = [(r["dims"], r["cell"], r["away"]) for r in stats.collect()]  # at most MOST_CELLS per length
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    close = []
    for d in {s[0] for s in sides}:
        own = [s for s in sides if s[0] == d]
        at = centres.get(d, np.zeros((1, 1)))[[s[1] for s in own]]
        away = np.array([s[2] for s in own])
        i, j = np.nonzero(np.triu(distances(at, at) <= away[:, None] + away + reach))
        close += [(d, own[x][1], own[y][1]) for x, y in zip(i, j)]
    if not close:
        return spark.createDataFrame([], "a long, b long, n long")
    close = spark.createDataFrame(close, "dims int, cell int, cell2 int")
    one = blocks.select("block.dims", "block.cell", F.col("block").alias("one"))
    two = blocks.select("block.dims", F.col("block.cell").alias("cell2"), F.col("block").alias("two"))
    pairs = close.join(one, ["dims", "cell"]).join(two, ["dims", "cell2"]).filter(
        (F.col("cell") != F.col("cell2")) | (F.col("one") <= F.col("two"))).select("one", "two")
    pairs = pairs.join(blocks.select(F.col("block").alias("one"), F.col("body").alias("body_a")), "one")
    pairs = pairs.join(blocks.select(F.col("block").alias("two"), F.col("body").alias("body_b")), "two")
    pairs = pairs.select((F.col("one") == F.col("two")).alias("same"), "body_a", "body_b")
    return saved(pairs.mapInArrow(partial(_block_links, threshold=threshold), "a long, b long, n long"), "vector-links")


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: its key, n_links, component_id and kept.

    Two vectors are linked if their cosine is ``threshold`` or more.
    ``n_links`` counts the other vectors linked to this one, ``component_id`` is
    the smallest key that links lead to, its own included, and ``kept`` marks the
    vector with that key.  Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths.  Rows that repeat a key are vectors of their own.
    """
    rows = vectors.select(vectors[key].alias("key"), F.xxhash64(vectors[vector]).alias("node"), vectors[vector].alias("v"))
    rows = rows.withColumn("good", is_comparable(F.col("v")))
    distinct = saved(rows.filter("good").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("first"), F.min("v").alias("v")), "vectors")
    found = near_vectors(distinct.select("node", "copies", "v"), threshold)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = components(found.filter("b is not null")).withColumnRenamed("id", "node")
    each = saved(distinct.drop("v").join(links, "node", "left").join(groups, "node", "left").select(
        "node", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("group")), "vector-groups")
    each = each.join(each.groupBy("group").agg(F.min("first").alias("component_id")), "group").select(
        F.col("node").alias("of"), "n_links", "component_id")
    rows = rows.select("key", "node", "good").join(each, F.col("good") & (F.col("node") == F.col("of")), "left")
    component = F.when(F.col("of").isNull(), F.col("key")).otherwise(F.col("component_id")).cast("long")
    return rows.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return linked_vectors(table(spark, folder, "embeddings"))
