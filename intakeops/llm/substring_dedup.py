"""Removing every passage of 100 bytes that stands earlier in the corpus as well.

The work is a merge sort of suffixes, spread over the cluster.  Not every suffix
has to take part: of the 16-byte strings in a 100-byte window one is picked by its
hash alone, the anchor.  Equal windows have the same anchor at the same place, so
only the suffixes at anchors are sorted, each with the stretch of text that its
windows span.

Every task sorts its suffixes into runs and front-codes them: a suffix is stored
as the length of the prefix that it shares with the one before, and the rest.
Runs are exchanged by the hash of the anchor and merged by a loser tree that
knows these lengths, so it never compares a byte twice.  In the merged order equal
anchors are neighbours; there the earliest place of each window is settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, saved, table, unpacked
from intakeops.llm.tokens import BASE, CHUNK_BYTES, Chunk, chunks, mixed, powers

WINDOW, GRAM = 100, 16
STARTS = WINDOW - GRAM + 1
#: Longest stretch that the windows of one anchor span, and a last byte that tells where the anchor stands in it.
WIDEST = WINDOW + STARTS
RUN = 1 << 17
LEVEL = 3
#: Bytes of text whose suffixes one merging task takes.
MERGE_BYTES = 1 << 24

_GEN = np.random.Generator(np.random.PCG64(41))
BYTE_KEY = _GEN.integers(1, 2**63, 256, dtype=np.uint64)


def stretches(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and anchor of each stretch of windows with a common anchor, and the anchor's hash."""
    data, at = chunk.data, chunk.offsets
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none, none, none, none.astype(np.uint64)
    size = max(CHUNK_BYTES, 1 << (n - 1).bit_length()) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_KEY[data] * powers(size, BASE)[:n], out=total[1:])
    grams = mixed((total[GRAM:] - total[:-GRAM]) * powers(size, pow(BASE, -1, 2**64))[:n - GRAM + 1])
    # The least hash wins and, of equal ones, the first: the place stands in the low bits.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= STARTS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < STARTS:
        least = np.minimum(least[:len(least) - (STARTS - span)], least[STARTS - span:])
    whole = np.ones(len(least), bool)  # windows that do not cross into the next text
    over = (at[1:-1, None] - np.arange(1, WINDOW)).ravel()
    whole[over[(over >= 0) & (over < len(whole))]] = False
    start = np.flatnonzero(whole)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1))) if len(start) else none
    last = np.append(first[1:], len(start)) - 1 if len(first) else none
    return start[first], start[last] + WINDOW, anchor[first], grams[anchor[first]]


def suffixes(data: np.ndarray, lo: np.ndarray, hi: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A row of bytes per stretch: from the anchor to the end, then what stands before the anchor, then how much that is."""
    column = np.arange(WIDEST, dtype=np.int32)
    right = (hi - anchor).astype(np.int32)[:, None]
    length = (hi - lo).astype(np.int32)[:, None]
    place = column + np.where(column < right, anchor.astype(np.int32)[:, None], lo.astype(np.int32)[:, None] - right)
    rows = data[np.minimum(place, len(data) - 1)]
    rows[column > length] = 0
    rows[np.arange(len(rows)), length[:, 0]] = (anchor - lo + 1).astype(np.uint8)
    return rows


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row the number of bytes that it shares with the one before; WIDEST if they are equal."""
    if not len(rows):
        return np.zeros(0, np.int64)
    differ = rows[1:] != rows[:-1]
    return np.append(0, np.where(differ.any(1), differ.argmax(1), WIDEST))


class Run:
    """Suffixes gathered by one task, with the text (key, row id) and first byte of each."""

    def __init__(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, rows: np.ndarray, bucket: np.ndarray, key: np.ndarray, text: np.ndarray, start: np.ndarray) -> None:
        self.parts.append((rows, bucket, key, text, start))
        self.size += len(rows)

    def blocks(self) -> Iterator[tuple[int, str, bytes]]:
        """The run, sorted and cut by bucket; and the stretches that stand earlier in the run itself."""
        columns, self.parts = [*zip(*self.parts)], []
        rows = np.concatenate(columns.pop(0))
        bucket, key, text, start = map(np.concatenate, columns)
        order = np.lexsort((start, text, key))
        order = order[np.argsort(rows[order].view(f"S{WIDEST}")[:, 0], kind="stable")]
        ordered = rows[order].view(f"S{WIDEST}")[:, 0]
        again = np.append(np.zeros(min(len(rows), 1), bool), ordered[1:] == ordered[:-1])
        del ordered
        late = order[again]
        before = order[np.flatnonzero(again) - 1]  # for a row that occurs twice: itself
        late = late[(key[late] != key[before]) | (text[late] != text[before]) | (start[late] != start[before])]
        length = WIDEST - 1 - np.argmax(rows[late][:, ::-1] != 0, axis=1) if len(late) else late
        covered = np.array([key[late], text[late], start[late], start[late] + length], np.int64)
        yield int(covered[1, 0] % self.buckets) if len(late) else 0, "covered", covered.tobytes()
        order = order[~again]
        order = order[np.argsort(bucket[order], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            own = rows[part]
            shared = shared_prefixes(own)
            length = WIDEST - np.argmax(own[:, ::-1] != 0, axis=1)
            column = np.arange(WIDEST)
            texts, number = np.unique(np.column_stack([key[part], text[part]]), axis=0, return_inverse=True)
            rest = own[(column >= shared[:, None]) & (column < length[:, None])]
            yield int(bucket[part[0]]), "run", b"".join(
                [np.array([len(part), len(texts)], np.int64).tobytes(), texts.tobytes(), number.astype(np.int32).tobytes(),
                 start[part].astype(np.int32).tobytes(), shared.astype(np.uint8).tobytes(), length.astype(np.uint8).tobytes(), rest.tobytes()])


def _runs(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", compression_level=LEVEL)
    run = Run(buckets)

    def written() -> pa.RecordBatch:
        made = list(run.blocks())
        return pa.RecordBatch.from_arrays(
            [pa.array([m[0] for m in made], pa.int32()), pa.array([m[1] for m in made]), pa.array([len(m[2]) for m in made], pa.int64()),
             pa.array([codec.compress(m[2], asbytes=True) for m in made], pa.binary())], ["bucket", "kind", "size", "body"])

    for batch in batches:
        keys, texts = batch.column("key").to_numpy(), batch.column("row").to_numpy()
        for chunk in chunks(batch.column("text")):
            lo, hi, anchor, gram = stretches(chunk)
            for at in np.array_split(np.arange(len(lo)), len(lo) // RUN + 1):
                text = np.searchsorted(chunk.offsets, lo[at], "right") - 1
                run.add(suffixes(chunk.data, lo[at], hi[at], anchor[at]), (gram[at] % np.uint64(buckets)).astype(np.int64),
                        keys[chunk.lo + text], texts[chunk.lo + text], lo[at] - chunk.offsets[text])
                if run.size >= RUN:
                    yield written()
                    run = Run(buckets)
    if run.size:
        yield written()


Suffix = tuple[bytes, int, tuple[int, int, int]]


def front_coded(body: bytes) -> Iterator[Suffix]:
    """The suffixes of a block, the prefix each shares with the one before, and the places."""
    n, texts = np.frombuffer(body, np.int64, 2).tolist()
    at = 16 + 16 * texts
    names = [tuple(x) for x in np.frombuffer(body, np.int64, 2 * texts, 16).reshape(-1, 2).tolist()]
    number, start = np.frombuffer(body, np.int32, 2 * n, at).reshape(2, n).tolist()
    shared, length = np.frombuffer(body, np.uint8, 2 * n, at + 8 * n).reshape(2, n)
    lo = at + 10 * n
    ends = (lo + np.cumsum(length.astype(np.int64) - shared)).tolist()
    last = b""
    for same, hi, name, first in zip(shared.tolist(), ends, number, start):
        last = last[:same] + body[lo:hi]
        yield last, same, (*names[name], first)
        lo = hi


def merged(runs: list[Iterator[Suffix]]) -> Iterator[Suffix]:
    """All suffixes in order, each with the number of bytes that it shares with the one before.

    Each run's next suffix comes with the prefix it shares with the last one put
    out.  The longer prefix wins without a look at the text; only if two are
    equal are bytes compared, from there on.
    """
    count = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[Suffix | None] = [next(r, None) for r in runs] + [None] * (count - len(runs))
    shared = [0] * count
    losers = [0] * count

    def beats(a: int, b: int) -> bool:
        """Whether head a comes before head b; the loser learns what it shares with the winner."""
        if heads[b] is None:
            return True
        if heads[a] is None:
            return False
        at = shared[a]
        if at != shared[b]:
            return at > shared[b]
        x, y = heads[a][0], heads[b][0]
        if x == y:
            shared[b] = len(y)
            return True
        end = min(len(x), len(y))
        while at + 8 <= end and x[at:at + 8] == y[at:at + 8]:
            at += 8
        while at < end and x[at] == y[at]:
            at += 1
        if x[at:at + 1] < y[at:at + 1]:
            shared[b] = at
            return True
        shared[a] = at
        return False

    winners = list(range(count)) * 2  # the second half are the leaves
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        first = beats(a, b)
        winners[node], losers[node] = (a, b) if first else (b, a)
    best = winners[1] if count > 1 else 0
    while (head := heads[best]) is not None:
        yield head[0], shared[best], head[2]
        heads[best] = after = next(runs[best], None)
        shared[best] = after[1] if after else 0
        node = (best + count) >> 1
        while node:
            other = losers[node]
            if heads[other] is not None and not beats(best, other):
                losers[node], best = best, other
            node >>= 1


Covered = tuple[int, int, int, int]


def repeated(group: list[Suffix]) -> Iterator[Covered]:
    """What stands earlier too, among stretches with one anchor: (key, row id, first byte, end)."""
    distinct: list[list] = []  # suffix, bytes shared with the one before, earliest place
    for text, shared, place in group:
        if distinct and distinct[-1][0] == text:
            late = max(place, distinct[-1][2])
            if place != distinct[-1][2]:
                yield *late, late[2] + len(text) - 1
            distinct[-1][2] = min(place, distinct[-1][2])
        else:
            distinct.append([text, shared, place])
    if len(distinct) < 2:
        return
    windows = []
    earliest: dict[bytes, tuple[int, int, int]] = {}
    for i, (text, shared, (key, row, start)) in enumerate(distinct):
        before = text[-1] - 1
        right = len(text) - 1 - before
        # A window reaches no further right than what a neighbour shares.
        alike = max(shared if i else 0, distinct[i + 1][1] if i + 1 < len(distinct) else 0)
        text = text[right:-1] + text[:right]
        for k in range(min(len(text), before + alike) - WINDOW + 1):
            window, place = text[k:k + WINDOW], (key, row, start + k)
            windows.append((window, place))
            if place < earliest.setdefault(window, place):
                earliest[window] = place
    for window, place in windows:
        if earliest[window] < place:
            yield *place, place[2] + WINDOW


def _merge(group: pa.Table) -> pa.Table:
    found: list[np.ndarray] = []
    runs = []
    codec = pa.Codec("zstd")
    for kind, size, body in zip(*(group[c].to_pylist() for c in ("kind", "size", "body"))):
        body = codec.decompress(body, size, asbytes=True)
        if kind == "covered":
            found.append(np.frombuffer(body, np.int64).reshape(4, -1).T)
        else:
            runs.append(front_coded(body))
    own: list[Covered] = []
    same: list[Suffix] = []
    for suffix in merged(runs) if runs else ():
        if suffix[1] < GRAM:
            if len(same) > 1:
                own.extend(repeated(same))
            same = []
        same.append(suffix)
    if len(same) > 1:
        own.extend(repeated(same))
    found.append(np.array(own, np.int64).reshape(-1, 4))
    spans = np.concatenate(found)
    spans = spans[np.lexsort(spans.T[[2, 1, 0]])]
    joined = np.append(False, (spans[1:, :2] == spans[:-1, :2]).all(1) & (spans[1:, 2] == spans[:-1, 2] + 1)) if len(spans) else np.zeros(0, bool)
    first = np.flatnonzero(~joined)  # windows that start byte after byte become one span
    ends = np.maximum.reduceat(spans[:, 3], first) if len(first) else spans[:, 3]
    return pa.table({"key": spans[first, 0], "row": spans[first, 1], "lo": spans[first, 2], "hi": ends})


def compressed(texts: pa.Array) -> pa.Array:
    """Each text's length in bytes, in eight bytes, and the text compressed; null counts as empty."""
    codec = pa.Codec("zstd", compression_level=LEVEL)
    bodies = ((text.as_py() or "").encode() for text in texts)
    return pa.array([len(body).to_bytes(8, "little") + codec.compress(body, asbytes=True) for body in bodies], pa.binary())


def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each compressed text outside the spans, the number of bytes removed and that of the gaps left."""
    kept, removed, gaps = [], [], []
    codec = pa.Codec("zstd")
    for text, own in zip(texts, spans):
        body = text.as_py()
        body = codec.decompress(body[8:], int.from_bytes(body[:8], "little"), asbytes=True)
        own = own.values
        if own is None or not len(own):
            kept.append(body)
            removed.append(0)
            gaps.append(0)
            continue
        lo, hi = own.field("lo").to_numpy(), own.field("hi").to_numpy()
        order = np.argsort(lo)
        lo, hi = lo[order], np.maximum.accumulate(hi[order])
        first = np.flatnonzero(np.append(True, lo[1:] > hi[:-1]))
        lo, hi = lo[first], hi[np.append(first[1:], len(hi)) - 1]
        edges = np.concatenate([[0], np.column_stack([lo, hi]).ravel(), [len(body)]]).tolist()
        kept.append(b"".join(body[a:b] for a, b in list(pairwise(edges))[::2]))
        removed.append(int((hi - lo).sum()))
        gaps.append(len(lo))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(gaps, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with kept, n_removed and n_spans.

    ``kept`` holds the text's UTF-8 bytes but for those in a 100-byte string that
    also starts earlier: under a smaller key, or before in the same text.  Strings
    are judged on the text as it came, and may overlap.  A null text counts as
    empty, a null key as the largest.  Rows equal in key and text are one
    document; of texts under one key, that with the smaller hash comes first.
    Input columns named like the added ones are replaced.
    """
    rows = docs.select(packed(docs, carry).alias("data"), F.coalesce(docs[key].cast("long"), F.lit(2**63 - 1)).alias("key"),
                       F.xxhash64(docs[key], docs[text]).alias("row"), docs[text].alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-total // MERGE_BYTES) or 1
    runs = rows.select("key", "row", "text").mapInArrow(partial(_runs, buckets=buckets), "bucket int, kind string, size long, body binary")
    spans = saved(runs.groupBy("bucket").applyInArrow(_merge, "key long, row long, lo long, hi long"), "repeated-spans")
    spans = spans.groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct("lo", "hi")).alias("spans"))
    # Whole texts travel to their spans, so they travel compressed.
    bodies = rows.select("data", "row", F.arrow_udf(compressed, "binary")("text").alias("text"))
    cut = bodies.join(spans, F.col("row") == F.col("of"), "left").select(
        "data", F.arrow_udf(without, "kept binary, n_removed long, n_spans long")("text", "spans").alias("cut"))
    return unpacked(cut.select("data", "cut.*"), "data", ["kept", "n_removed", "n_spans"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(table(spark, folder, "documents"), carry=["doc_id"])
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
