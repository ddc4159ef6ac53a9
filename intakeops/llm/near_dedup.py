"""Near-duplicate documents by weighted MinHash.

A document is a weighted set of five-word shingles, each weighing its count
times its inverse document frequency.  Improved consistent weighted sampling
draws shingles so that two documents draw the same one with a probability equal
to their weighted Jaccard similarity.  Documents that agree on a whole band of
draws are compared exactly, and similar ones form groups.

Document frequencies count a large group of near copies about once, however many
members it has: otherwise its common shingles would lose weight, and its members
would seem less alike than the same texts in a small group.  An unweighted sketch
finds such groups beforehand.

Every member of a band's bucket is compared with one member chosen at random,
a different one per band, so a bucket of a million copies costs a million
comparisons.  Where a bucket still holds documents of different groups after
that, its members are compared with a few more of them, which joins most of what
belongs together, and then all pairs across the groups that are left.  The members of buckets
with very many of these, such as that of a passage on every tenth page, are dealt
out anew by many longer bands of a finer sketch: similar documents share at least
one of them, others seldom do.  The same sketch rules out pairs that are not quite
similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeops.llm.components import components
from intakeops.llm.frames import packed, saved, table
from intakeops.llm.tokens import Chunk, chunks, mixed, shingles, words

WIDTH = 5
HAS_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"
BANDS, ROWS = 12, 3
#: Pairs that agree on fewer draws than this share are not similar: for a similarity of 0.8,
#: 36 draws fall below half once in a million pairs.
LEAST_AGREEMENT = 0.5
#: The members of a bucket with more pairs across groups than this are dealt out anew by the finer sketch.
MOST_ACROSS = 1000
#: Members of an open bucket that all of its other groups are compared with before all pairs across groups are.
MORE_HEADS = 8
#: Sums of weights are off by less than this share.
ROUNDING = 1e-6
#: Document frequencies are counted per hash slot.  Texts of a few hundred words put about
#: 0.2 % of all documents in every slot, whatever their number, which FREQUENT makes no odds.
SLOTS = 1 << 18
#: Shingles found in a smaller share of all documents weigh the same.
FREQUENT = 0.05
#: The unweighted sketch: bands of least hashes.  A document's group is as large as the third largest of its buckets.
#: Buckets with a smaller share of all documents than LARGE are left out, as they hardly change a frequency.
PLAIN_BANDS, PLAIN_ROWS, LARGE = 8, 3, 0.001
#: Frequencies are whole numbers of this part of a document, so that their sum does not depend on its order.
PART = 1 << 20

_GEN = np.random.Generator(np.random.PCG64(77))
_DRAWS = 1 << 16
#: The random numbers of consistent weighted sampling; a shingle's hash picks its row anew for each draw.
GAMMA = _GEN.gamma(2, 1, _DRAWS).astype(np.float32)
LOG_GAMMA = np.log(_GEN.gamma(2, 1, _DRAWS)).astype(np.float32)
UNIFORM = _GEN.random(_DRAWS, np.float32)
#: The finer sketch has one bit of each of so many draws.  At a similarity of 0.8 its estimate is off by
#: 0.027, so pairs estimated below 0.7 are not similar.
FINE_DRAWS, LEAST_ESTIMATE = 512, 0.7
#: Its draws also make bands.  A pair at 0.8 shares none of them three times in 10,000.
FINE_BANDS, FINE_ROWS = 56, 9
DRAW_KEY = _GEN.integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FINE_KEY = _GEN.integers(1, 2**62, FINE_DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLAIN_KEY = _GEN.integers(1, 2**62, PLAIN_BANDS * PLAIN_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROW_KEY = _GEN.integers(1, 2**62, FINE_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def counted_shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, 48-bit hash and count of each distinct shingle, ordered by text and hash."""
    h, text, _ = shingles(words(chunk), WIDTH)
    both = np.sort((text.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16)))
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(both)))
    both = both[first]
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64(2**48 - 1), count


def plain_buckets(text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and the buckets of each in the unweighted sketch."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    out = np.zeros((len(first), PLAIN_BANDS), np.uint64)
    for k in range(len(PLAIN_KEY) if len(first) else 0):
        out[:, k // PLAIN_ROWS] = mixed(out[:, k // PLAIN_ROWS] + np.minimum.reduceat(h * PLAIN_KEY[k], first) + np.uint64(k))
    return text[first], out.view(np.int64)


def _bucket_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            text, h, _ = counted_shingles(chunk)
            buckets, n = np.unique(plain_buckets(text, h)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(n.astype(np.int64))], ["bucket", "n"])


def large_buckets(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the unweighted sketch that hold many of the documents, sorted, and their sizes."""
    sizes = saved(docs.select(text).mapInArrow(_bucket_sizes, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")), "bucket-sizes")
    total = (sizes.agg(F.sum("n")).first()[0] or 0) / PLAIN_BANDS
    got = sizes.filter((F.col("n") > 1) & (F.col("n") >= total * LARGE)).orderBy("bucket").toArrow()  # at most PLAIN_BANDS / LARGE rows
    return got["bucket"].to_numpy(), got["n"].to_numpy()


def _slot_counts(batches: Iterator[pa.RecordBatch], large: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    texts = 0
    known, sizes = np.append(large[0], 2**63 - 1), np.append(large[1], 1)
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            text, h, _ = counted_shingles(chunk)
            at, buckets = plain_buckets(text, h)
            place = np.searchsorted(known, buckets)
            group = np.sort(np.where(known[place] == buckets, sizes[place], 1), axis=1)[:, -3]
            part = np.zeros(chunk.hi - chunk.lo, np.int64)
            part[at] = np.maximum(PART // group, 1)
            np.add.at(total, (h % np.uint64(SLOTS)).astype(np.int64), part[text])
            texts += int(part.sum())
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(total[slots], texts))], ["slot", "n"])


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency per hash slot, counted over all documents, a large group of near copies as about one."""
    parts = docs.select(text).mapInArrow(partial(_slot_counts, large=large_buckets(docs, text)), "slot long, n long")
    got = parts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # at most SLOTS + 1 rows
    slot, n = got["slot"].to_numpy(), got["n"].to_numpy()
    total = max(int(n[slot < 0].sum()), PART)
    df = np.zeros(SLOTS)
    df[slot[slot >= 0]] = n[slot >= 0]
    return np.log1p(total / np.maximum(df, max(total * FREQUENT, PART))).astype(np.float32)


def draw(text: np.ndarray, h: np.ndarray, weight: np.ndarray, keys: np.ndarray = DRAW_KEY) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and for each one draw per key."""
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    out = np.zeros((len(first), len(keys)), np.int32)
    log_weight = np.log(weight)
    for k in range(len(keys) if len(first) else 0):
        pick = (h * keys[k]) >> np.uint64(48)
        r = GAMMA[pick]
        t = np.floor(log_weight / r + UNIFORM[pick])
        score = LOG_GAMMA[pick] - r * (t - UNIFORM[pick] + np.float32(1))
        bits = score.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64)
        drawn = (h.astype(np.int64) + t.astype(np.int64) * 0x9E3779B1) & 0xFFFFFFFF
        out[:, k] = np.minimum.reduceat((ordered << 32) | drawn, first).astype(np.uint32).view(np.int32)
    return text[first], out


def _signatures(batches: Iterator[pa.RecordBatch], idf: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            text, h, count = counted_shingles(chunk)
            weight = count.astype(np.float32) * idf.value[(h % np.uint64(SLOTS)).astype(np.int64)]
            at, draws = draw(text, h, weight)
            rows = pa.array(at + chunk.lo)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(rows), batch.column("key").take(rows),
                 pa.ListArray.from_arrays(np.arange(0, draws.size + 1, BANDS * ROWS, dtype=np.int32), draws.ravel())],
                ["node", "key", "draws"])


def fine_bands(draws: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each band of the finer sketch."""
    rows = draws[:, :FINE_BANDS * FINE_ROWS].astype(np.uint64).reshape(-1, FINE_BANDS, FINE_ROWS)
    return (mixed((rows * ROW_KEY).sum(2, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _vectors(batches: Iterator[pa.RecordBatch], idf: Broadcast, fine: bool) -> Iterator[pa.RecordBatch]:
    """Each text's shingle hashes (sorted) and weights, as bytes, and if asked for its finer sketch and the bands of that."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            text, h, count = counted_shingles(chunk)
            weight = count.astype(np.float32) * idf.value[(h % np.uint64(SLOTS)).astype(np.int64)]
            at, draws = draw(text, h, weight, FINE_KEY if fine else FINE_KEY[:0])
            ends = np.append(np.searchsorted(text, at), len(text))
            made = [h[a:b].tobytes() + weight[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            bits = np.packbits((draws & 1).astype(bool), axis=1).view(np.int64) if fine else np.zeros((len(at), 0), np.int64)
            bands = fine_bands(draws) if fine else np.zeros((len(at), 0), np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(at + chunk.lo)), pa.array(made, pa.binary()),
                 pa.array(list(bits), pa.list_(pa.int64())), pa.array(list(bands), pa.list_(pa.int32()))],
                ["node", "vector", "bits", "bands"])


def _whole_weights(vectors: pa.Array) -> pa.Array:
    """Sum of each vector's weights."""
    data = [v.as_py() for v in vectors]
    return pa.array([float(np.frombuffer(x, np.float32, len(x) // 12, len(x) // 12 * 8).sum(dtype=np.float64)) for x in data], pa.float64())


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """Sum of the smaller weights over sum of the larger ones."""
    (ha, wa), (hb, wb) = (
        (np.frombuffer(x, np.uint64, len(x) // 12), np.frombuffer(x, np.float32, len(x) // 12, len(x) // 12 * 8)) for x in (a, b))
    at = np.minimum(np.searchsorted(hb, ha), len(hb) - 1)
    same = hb[at] == ha
    common = float(np.minimum(wa[same], wb[at[same]]).sum(dtype=np.float64))
    return common / (float(wa.sum(dtype=np.float64)) + float(wb.sum(dtype=np.float64)) - common)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [weighted_jaccard(a.as_py(), b.as_py()) for a, b in zip(batch.column("va"), batch.column("vb"))]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.float64())], ["a", "b", "similarity"])


def band_keys(draws: str = "draws") -> Column:
    """One hash per band of draws."""
    return F.array(*[F.xxhash64(F.lit(i), *[F.col(draws)[i * ROWS + j] for j in range(ROWS)]) for i in range(BANDS)])


def agree(a: str, b: str) -> Column:
    """Whether two documents share enough draws to be worth comparing."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) >= LEAST_AGREEMENT * BANDS * ROWS


def estimate(a: str, b: str) -> Column:
    """Similarity by the finer sketches: unrelated draws agree in every other bit."""
    differ = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(FINE_DRAWS // 64)), F.lit(0))
    return 1 - differ * 2.0 / FINE_DRAWS


def other(rows: DataFrame, *names: str) -> DataFrame:
    """The same rows for the right side of a join, with a 2 after each name."""
    return rows.select(*[F.col(name).alias(f"{name}2") for name in names])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each vector."""
    for batch in batches:
        for node, vector in zip(batch.column("node"), batch.column("vector")):
            data = vector.as_py()
            n = len(data) // 12
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(node, n), pa.array(np.frombuffer(data, np.int64, n)), pa.array(np.frombuffer(data, np.float32, n, n * 8).astype(np.float64))],
                ["node", "shingle", "weight"])


def shared_weights(vectors: DataFrame) -> DataFrame:
    """Per text its whole weight, and how much of it lies in shingles that at least one other of these texts has."""
    entries = vectors.select("node", "vector").mapInArrow(_entries, "node long, shingle long, weight double")
    # Of a shingle that one text alone has, the least node and weight are that text's.
    found = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.min("weight").alias("weight"))
    own = found.filter("n = 1").groupBy("node").agg(F.sum("weight").alias("own"))
    whole = vectors.select("node", F.arrow_udf(_whole_weights, "double")("vector").alias("whole"))
    return saved(whole.join(own, "node", "left").select("node", "whole", (F.col("whole") - F.coalesce("own", F.lit(0.0))).alias("shared")), "shared-weights")


def maybe_similar(threshold: float) -> Column:
    """Whether neither the weights that two texts share with others nor their finer sketches rule the pair out."""
    common = F.least("shared", "shared2")
    possible = common >= (threshold - ROUNDING) * (F.col("whole") + F.col("whole2") - common)
    return possible & (estimate("bits", "bits2") >= LEAST_ESTIMATE)


def ordered_pair() -> tuple[Column, Column]:
    return F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")


def pairs_with_heads(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that may be similar, of a few members of each bucket and all members of its other parts."""
    drawn = Window.partitionBy("bucket").orderBy(F.xxhash64("bucket", "node"), "node")
    heads = placed.withColumn("nth", F.row_number().over(drawn)).filter(F.col("nth") <= MORE_HEADS)
    together = (F.col("bucket") == F.col("bucket2")) & (F.col("part") != F.col("part2")) & maybe_similar(threshold)
    heads = other(heads, "bucket", "node", "part", "draws", "bits", "whole", "shared")
    return placed.join(heads, together & agree("draws", "draws2")).select(*ordered_pair()).distinct()


def pairs_across(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that may be similar, of different parts but one bucket.

    Rows are (bucket, node, part, draws, bits, bands, whole, shared).
    """
    pair = ordered_pair()
    apart = (F.col("part") < F.col("part2")) & maybe_similar(threshold)
    sizes = placed.groupBy("bucket", "part").count().groupBy("bucket").agg(
        ((F.pow(F.sum("count"), F.lit(2)) - F.sum(F.col("count") * F.col("count"))) / 2).alias("across")).filter("across > 0")
    placed = saved(placed.join(sizes, "bucket"), "open-buckets")
    few = placed.filter(F.col("across") <= MOST_ACROSS)
    found = few.join(other(few, "bucket", "node", "part", "draws", "bits", "whole", "shared"),
                     (F.col("bucket") == F.col("bucket2")) & apart & agree("draws", "draws2")).select(*pair)

    crowd = placed.filter(F.col("across") > MOST_ACROSS).select("node", "part", "bits", "bands", "whole", "shared").dropDuplicates(["node"])
    dealt = crowd.select("*", F.posexplode("bands").alias("band", "hash"))
    parted = dealt.groupBy("band", "hash").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p <> q")
    dealt = saved(dealt.join(parted, ["band", "hash"], "left_semi"), "dealt-members")
    # Of all the bands that a pair shares, the first one yields it.
    first = F.array_position(F.zip_with("bands", "bands2", lambda x, y: x == y), True) == F.col("band") + 1
    close = dealt.join(other(dealt, "band", "hash", "node", "part", "bits", "bands", "whole", "shared"),
                       (F.col("band") == F.col("band2")) & (F.col("hash") == F.col("hash2")) & apart & first).select(*pair)
    return found.unionByName(close).distinct()


def shingle_vectors(nodes: DataFrame, texts: DataFrame, docs: DataFrame, idf: Broadcast, fine: bool = False) -> DataFrame:
    """(node, vector, bits, bands) of the texts named in ``nodes``, each read from its first document."""
    first = texts.join(nodes, "node", "left_semi").select(F.col("node").alias("n"), F.col("key").alias("k"))
    whole = docs.join(first, (F.col("node") == F.col("n")) & F.col("key").eqNullSafe(F.col("k"))).select("node", "text")
    found = whole.mapInArrow(partial(_vectors, idf=idf, fine=fine), "node long, vector binary, bits array<long>, bands array<int>")
    return saved(found, "shingle-vectors").dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Those of the candidate pairs (a, b) of texts whose weighted Jaccard similarity reaches the threshold."""
    va = vectors.select(F.col("node").alias("a"), F.col("vector").alias("va"))
    vb = vectors.select(F.col("node").alias("b"), F.col("vector").alias("vb"))
    found = pairs.join(va, "a").join(vb, "b").select("a", "b", "va", "vb").mapInArrow(_compare, "a long, b long, similarity double")
    return saved(found.filter(F.col("similarity") >= threshold), "similar-pairs")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """Groups of near-duplicate texts: (node, key, group, first_key), one row per distinct text with words.

    ``node`` is ``xxhash64`` of the text, ``key`` the smallest key that has it,
    ``group`` is one node of its group, and ``first_key`` the smallest key there.  A text of fewer than five words
    is one shingle; texts without a word are not compared and have no row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.xxhash64(docs[text]).alias("node"), docs[key].alias("key"), docs[text].alias("text")).filter("text is not null")
    idf = spark.sparkContext.broadcast(shingle_weights(docs))
    kind = docs.schema["key"].dataType.simpleString()
    rows = saved(docs.mapInArrow(partial(_signatures, idf=idf), f"node long, key {kind}, draws array<int>"), "signatures")
    texts = saved(rows.groupBy("node").agg(F.min("key").alias("key"), F.min("draws").alias("draws")), "texts")

    members = texts.select("node", F.posexplode(band_keys()).alias("band", "bucket"))
    rank = F.struct(F.xxhash64("node", "bucket").alias("rank"), F.col("node").alias("node"))
    heads = (members.groupBy("bucket").agg(F.min(rank)["node"].alias("head"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    shared = saved(members.join(heads, "bucket"), "buckets")
    draws_a = texts.select(F.col("node").alias("a"), F.col("draws").alias("da"))
    draws_b = texts.select(F.col("node").alias("b"), F.col("draws").alias("db"))
    pairs = shared.filter("head <> node").select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    pairs = saved(pairs.join(draws_a, "a").join(draws_b, "b").filter(agree("da", "db")).select("a", "b"), "candidates")
    compared = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    links = similar_pairs(pairs, shingle_vectors(compared, texts, docs, idf), threshold)
    groups = components(links)

    # What the comparisons with heads left apart within a bucket.
    placed = shared.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("part"))
    parted = placed.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p <> q").select("bucket")
    placed = saved(placed.join(parted, "bucket", "left_semi"), "open-members")
    vectors = shingle_vectors(placed.select("node").distinct(), texts, docs, idf, fine=True)
    placed = placed.join(texts.select("node", "draws"), "node").join(vectors.select("node", "bits", "bands"), "node")
    placed = saved(placed.join(shared_weights(vectors), "node"), "open-members")
    more = saved(pairs_with_heads(placed, threshold).join(links, ["a", "b"], "left_anti"), "candidates")
    links = links.unionByName(similar_pairs(more, vectors, threshold))
    placed = placed.drop("part").join(components(links).withColumnRenamed("id", "node"), "node", "left").withColumn(
        "part", F.coalesce("component", "node")).drop("component")
    rest = saved(pairs_across(placed, threshold).join(links, ["a", "b"], "left_anti"), "candidates")
    links = links.unionByName(similar_pairs(rest, vectors, threshold))
    groups = components(links)

    found = texts.select("node", "key").join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "node", "key", F.coalesce("component", "node").alias("group"))
    found = saved(found, "text-groups")
    return found.join(found.groupBy("group").agg(F.min("key").alias("first_key")), "group").select("node", "key", "group", "first_key")


def duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """One row per document: its key, ``class_id`` (the smallest key of its group) and ``kept``.

    One document per group is kept, that with the smallest key.  Exact copies
    belong together.  Documents without words (null and empty texts too) are
    kept, each in a class of its own.  Of rows that repeat both key and text,
    all are marked alike.
    """
    groups = near_duplicates(docs, text, key, threshold).select(F.col("node").alias("of"), "first_key")
    rows = docs.select(docs[key].alias(key), F.xxhash64(docs[text]).alias("node"))
    rows = rows.join(groups, F.col("node") == F.col("of"), "left")
    alone = F.col("of").isNull()
    return rows.select(key, F.when(alone, F.col(key)).otherwise(F.col("first_key")).alias("class_id"),
                       (alone | F.col(key).eqNullSafe(F.col("first_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: one with the smallest key.

    Documents without words all stay.  Rows that repeat both key and text count once.
    """
    groups = near_duplicates(docs, text, key, threshold)
    row_id = lambda node, k: F.xxhash64(F.lit(key), node, k)
    heads = groups.filter(F.col("key").eqNullSafe(F.col("first_key"))).select(row_id(F.col("node"), F.col("key")).alias("of"))
    rows = docs.select(packed(docs).alias("row"), row_id(F.xxhash64(docs[text]), docs[key]).alias("id"),
                       F.coalesce(docs[text].rlike(HAS_WORD), F.lit(False)).alias("worded"))
    rows = rows.join(heads, F.col("id") == F.col("of"), "left").filter(F.col("of").isNotNull() | ~F.col("worded"))
    return rows.dropDuplicates(["id"]).select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(table(spark, folder, "documents"))
