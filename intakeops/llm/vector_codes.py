"""Compressing vectors to short codes by product quantisation, in whole numbers.

Vectors are cut into parts; each part is replaced by the number of the nearest
entry of its position's codebook.  The nearest entry is found by equal-average
search: entries stand in order of their component sums, the search starts at the
part's own sum and moves outwards, and it ends on a side where the squared gap
between the sums, divided by the number of components, exceeds the best squared
distance, as no entry further out can then be nearer or as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, table, unpacked

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Whole components are held within these bounds, the second divided by the width of a part, so that all sums stay exact in 64 bits.
MOST, MOST_SUM = 1 << 26, 1 << 30
#: Rows of one label are dealt to so many groups when its sum is joined back.
SALTS = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_parts(vectors: pa.Array, width: int, parts: int = PARTS) -> np.ndarray:
    """Vectors as whole numbers ``floor(256 x)``, in ``parts`` parts of ``width`` components; short vectors end in zeros."""
    length = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    whole = np.zeros((len(vectors), parts * width), np.int64)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    most = min(MOST, MOST_SUM // max(width, 1))
    whole[np.arange(parts * width) < length[:, None]] = np.clip(flat, -most, most).astype(np.int64)
    return whole.reshape(len(vectors), parts, width)


def nearest(book: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry of ``book`` nearest to each row of ``x``, ties to the lower number, and its squared distance."""
    order = np.argsort(book.sum(1), kind="stable")
    entries, sums = book[order], book.sum(1)[order]
    own = x.sum(1)
    start = np.searchsorted(sums, own)
    best = np.full(len(x), np.iinfo(np.int64).max)
    found = np.full(len(x), len(book))
    open_ = {-1: np.arange(len(x)), 1: np.arange(len(x))}
    for out in range(len(book)):
        for side, rows in open_.items():
            at = start[rows] + (out if side > 0 else -1 - out)
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            # Compared as gap² / width > best, without leaving whole numbers or overflowing.
            gap = sums[at] - own[rows]
            near = (gap * gap + book.shape[1] - 1) // book.shape[1] <= best[rows]
            rows, at = rows[near], at[near]
            apart = ((entries[at] - x[rows]) ** 2).sum(1)
            better = (apart < best[rows]) | ((apart == best[rows]) & (order[at] < found[rows]))
            best[rows[better]], found[rows[better]] = apart[better], order[at[better]]
            open_[side] = rows
    return found, best


def assigned(books: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For vectors in parts: the nearest entry's number per part, and the squared distances summed over the parts."""
    codes, error = np.zeros(x.shape[:2], np.int64), np.zeros(len(x), np.int64)
    for part, book in enumerate(books):
        codes[:, part], apart = nearest(book, x[:, part])
        error += apart
    return codes, error


def first_books(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """Codebooks of the vectors with the smallest keys, as (part, entry, component); no entries if there are no rows."""
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    start = rows.select("key", "vector").orderBy("key", "vector").limit(entries).toArrow()
    vectors = start["vector"].combine_chunks()
    return whole_parts(vectors, width, parts).transpose(1, 0, 2)


def refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the averages, rounded down, of the parts they are nearest to; unused ones stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            x = whole_parts(batch.column(0), width, parts)
            slot = (assigned(books, x)[0] + np.arange(parts) * entries).ravel()
            np.add.at(total, slot, x.reshape(-1, width))
            count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        slots = np.repeat(used, width)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(np.tile(np.arange(width), len(used))), pa.array(total[used].ravel()),
                                          pa.array(np.repeat(count[used], width))], ["slot", "component", "total", "n"])

    # One row per component of every entry: small, whatever the input.
    got = (rows.select("vector").mapInArrow(sums, "slot long, component long, total long, n long")
           .groupBy("slot", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    slot, component, total, n = (got[name].to_numpy() for name in got.column_names)
    new = books.copy().reshape(-1, width)
    new[slot, component] = total // n
    return new.reshape(books.shape)


def compress_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", carry: list[str] | None = None,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Rows of ``df`` (or its columns ``carry``) with code and error, and the codebooks as (part, entry, component).

    ``code`` holds two hex digits per part.  Codebooks start from the 64 vectors
    of smallest key and are refined ``rounds`` times over all vectors.  Rows
    whose vector is null or holds null or non-finite components are left out.
    Vectors shorter than the longest count as ending in zeros, components beyond
    ±262,144 (less if parts have over 16 components) as that, equal rows get equal codes, null keys come first, and
    input columns named like the added ones are replaced.
    """
    rows = df.select(packed(df, carry).alias("row"), df[key].alias("key"), df[vector].alias("vector")).filter(usable(F.col("vector")))
    books = first_books(rows)
    for _ in range(rounds if books.size else 0):
        books = refined(rows, books)
    parts, _, width = books.shape

    @F.arrow_udf("struct<code: string, error: long>")
    def encode(vectors: pa.Array) -> pa.Array:
        if not width:  # all vectors are empty
            return pa.StructArray.from_arrays([pa.array(["00" * parts] * len(vectors), pa.string()), pa.array(np.zeros(len(vectors), np.int64))], ["code", "error"])
        codes, error = assigned(books, whole_parts(vectors, width, parts))
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string()), pa.array(error)], ["code", "error"])

    coded = rows.select("row", encode.asNondeterministic()("vector").alias("found"))
    return unpacked(coded.select("row", "found.code", "found.error"), "row", ["code", "error"]), books


def with_group_sum(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows of equal ``group``, nulls together; a group may hold most rows."""
    sums = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    sums = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = df.withColumn("_turn", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int"))
    return (salted.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_turn") == F.col("_salt")))
            .drop("_group", "_salt", "_turn"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its error, its label's error and a checksum of the codebooks."""
    rows, books = compress_vectors(table(spark, folder, "embeddings"), carry=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_sum(rows, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
