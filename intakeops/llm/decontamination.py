"""Finding benchmark passages in documents by greedy string tiling.

Documents and benchmark items that share runs of five words are paired by a
join.  For each pair the longest common run that is still free on both sides is
marked, again and again, until no run of five words is left.  The share of the
item's words under these tiles decides, so a passage whose sentences were moved
about is found as well as one copied whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, saved, table
from intakeops.llm.tokens import BASE, chunks, powers, shingles, words

#: Shortest run of words that counts as a match.
LEAST_RUN = 5
#: The filter that keeps most of a document's runs from the join has 64 bits for each of these
#: slots.  With a very large benchmark it lets more through; the join settles what matches.
SLOTS = 1 << 18


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            seeds, text, _ = shingles(found, LEAST_RUN, short=False)
            at = np.searchsorted(text, np.arange(chunk.hi - chunk.lo + 1)).astype(np.int32)
            rows = slice(chunk.lo, chunk.hi)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item")[rows], batch.column("key")[rows],
                 pa.ListArray.from_arrays(found.first.astype(np.int32), found.hashes.view(np.int64)),
                 pa.ListArray.from_arrays(at, seeds.view(np.int64))], ["item", "item_key", "item_words", "seeds"])


def _shared_runs(batches: Iterator[pa.RecordBatch], known: Broadcast) -> Iterator[pa.RecordBatch]:
    """Texts with runs that the filter knows: the words under these runs, 0 between separate ones, and the runs' hashes."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            seeds, text, first = shingles(found, LEAST_RUN, short=False)
            slot = known.value[((seeds >> np.uint64(6)) % np.uint64(SLOTS)).astype(np.int64)]
            hit = np.flatnonzero((slot >> (seeds & np.uint64(63))) & np.uint64(1))
            if not len(hit):
                continue
            seeds, text, first = seeds[hit], text[hit], first[hit]
            under = np.unique((first[:, None] + np.arange(LEAST_RUN)).ravel())
            texts, starts = np.unique(text, return_index=True)
            parts, runs = [], []
            for t, lo, hi in zip(texts, starts, np.append(starts[1:], len(text))):
                at = under[np.searchsorted(under, found.first[t]):np.searchsorted(under, found.first[t + 1])]
                parts.append(np.insert(found.hashes[at], np.flatnonzero(np.diff(at) > 1) + 1, 0).view(np.int64))
                runs.append(np.unique(seeds[lo:hi]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(texts + chunk.lo)), pa.array(parts, pa.list_(pa.int64())),
                 pa.array(runs, pa.list_(pa.int64()))], ["node", "words", "seeds"])


def _run_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every run of ``n`` tokens."""
    size = 1 << len(tokens).bit_length()
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers(size, BASE)[:len(tokens)], out=total[1:])
    starts = max(len(tokens) - n + 1, 0)
    return (total[n:] - total[:starts]) * powers(size, pow(BASE, -1, 2**64))[:starts] if starts else total[:0]


def tile(a: np.ndarray, b: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in a, start in b, length) of two uint64 token arrays, longest first; 0 matches nothing.

    Of equally long matches the first in ``b``, then the first in ``a``, is taken.
    """
    a, b = a.copy(), b.copy()
    taken = iter(range(1, 2 * (len(a) + len(b)) + 2))  # small numbers that no hashed token has
    for tokens in (a, b):
        for i in np.flatnonzero(tokens == 0):
            tokens[i] = next(taken)
    tiles = []
    longest = min(len(a), len(b))
    while True:
        lo, hi = least - 1, longest
        while lo < hi:  # a common run of n tokens holds common runs of all lesser lengths
            n = (lo + hi + 1) // 2
            lo, hi = (n, hi) if np.isin(_run_hashes(b, n), _run_hashes(a, n)).any() else (lo, n - 1)
        if lo < least:
            return tiles
        longest = lo
        in_a, in_b = _run_hashes(a, lo), _run_hashes(b, lo)
        j = int(np.flatnonzero(np.isin(in_b, in_a))[0])
        i = int(np.flatnonzero(in_a == in_b[j])[0])
        tiles.append((i, j, lo))
        for k in range(lo):
            a[i + k], b[j + k] = next(taken), next(taken)


def _coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = [tile(np.array(a.values, dtype=np.int64).view(np.uint64), np.array(b.values, dtype=np.int64).view(np.uint64))
                 for a, b in zip(batch.column("words"), batch.column("item_words"))]
        covered = [sum(t[2] for t in found) for found in tiles]
        share = [c / max(len(b), 1) for c, b in zip(covered, batch.column("item_words"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("item_key"), pa.array(share, pa.float64()),
             pa.array(covered, pa.int32()), pa.array(map(len, tiles), pa.int32())],
            ["node", "item_key", "coverage", "covered_words", "tiles"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                       item_key: str = "item_id", threshold: float = 0.5) -> DataFrame:
    """(node, item_key, coverage, covered_words, tiles) for every distinct text that holds a benchmark item.

    ``node`` is ``xxhash64`` of the text.  A text holds an item if tiles of five
    words or more cover ``threshold`` of the item's words.  Null and empty texts
    hold nothing, items of fewer than five words are never found, and items of
    equal text are one, under the smallest key.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.xxhash64(benchmark[item_text]).alias("item"), benchmark[item_key].alias("key"),
                             benchmark[item_text].alias("text")).filter("text is not null")
    items = items.groupBy("item").agg(F.min("key").alias("key"), F.min("text").alias("text"))
    kind = items.schema["key"].dataType.simpleString()
    items = saved(items.mapInArrow(_item_words, f"item long, item_key {kind}, item_words array<long>, seeds array<long>"), "items")
    seeds = (items.select("item", F.size("item_words").alias("length"), F.explode("seeds").alias("seed"))
             .groupBy("item", "length", "seed").agg(F.count("*").alias("times")))
    slot = F.pmod(F.shiftrightunsigned("seed", 6), F.lit(SLOTS))
    bits = seeds.groupBy(slot.alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits")).toArrow()  # at most SLOTS rows
    known = np.zeros(SLOTS, np.uint64)
    known[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)

    docs = docs.select(F.xxhash64(docs[text]).alias("node"), docs[text].alias("text")).filter("text is not null")
    runs = docs.mapInArrow(partial(_shared_runs, known=spark.sparkContext.broadcast(known)),
                           "node long, words array<long>, seeds array<long>")
    runs = saved(runs, "shared-runs")
    runs = runs.groupBy("node").agg(F.min(F.struct("words", "seeds")).alias("r")).select("node", "r.*")
    # Tiles cover words of shared runs only, at most five for each place where such a run stands in the item.
    pairs = (runs.select("node", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .groupBy("node", "item", "length").agg(F.sum("times").alias("places"))
             .filter(F.col("places") * LEAST_RUN >= F.col("length") * threshold)
             .select("node", "item"))
    pairs = pairs.join(items.drop("seeds"), "item").join(runs.drop("seeds"), "node").select("node", "item_key", "words", "item_words")
    found = pairs.mapInArrow(_coverage, f"node long, item_key {kind}, coverage double, covered_words int, tiles int")
    return saved(found.filter(F.col("coverage") >= threshold), "benchmark-passages")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that it holds: key, item_id, coverage, covered_words and tiles.

    See :func:`benchmark_passages`; rows that repeat a key are each reported.
    """
    found = benchmark_passages(docs, benchmark, text, threshold=threshold).withColumnRenamed("node", "of")
    rows = docs.select(docs[key].alias(key), F.xxhash64(docs[text]).alias("node"))
    return rows.join(found, F.col("node") == F.col("of")).select(
        key, F.col("item_key").alias("item_id"), "coverage", "covered_words", "tiles")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    found = benchmark_passages(docs, benchmark, text, threshold=threshold).select(F.col("node").alias("of")).distinct()
    rows = docs.select(packed(docs).alias("row"), F.xxhash64(docs[text]).alias("node"))
    return rows.join(found, F.col("node") == F.col("of"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
