"""Scoring texts with a language model that sees both sides of every word.

A small window network predicts each word from the two words before and the two
after it; the sum of the log-probabilities is the text's pseudo-likelihood.  The
vocabulary comes from counts over all documents and grows with them.  Rare words
share numbers; the chance of such a number is divided among its words by their
counts, so every word is predicted.  Training runs where the
documents are: each task fits the network to all of its texts, starting from the
plain word frequencies, and the networks are averaged by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, saved, table, unpacked
from intakeops.llm.tokens import Words, chunks, words

AROUND = (-2, -1, 1, 2)
#: Words are predicted in two steps, first their class, then the word in it.  There are as many classes as words in each:
#: at least LEAST_SIDE, and so many that the numbers are GROWTH times the square root of the number of distinct words.
LEAST_SIDE, GROWTH = 64, 8
#: So many of the numbers are shared, by hash, among words that are not frequent enough for their own.
SHARED = 256
#: What a hash is shifted by to leave its first 16 bits.
BEGINNING = np.uint64(48)
WIDTH, HIDDEN = 8, 24
STEP_WORDS = 1 << 14
#: Words scored together; more of them share the work for each class.
SCORED_WORDS = 1 << 16
#: Weights of the network that tasks send in one row.
SENT = 1 << 10
SCORE_COLUMNS = ["of", "word", "words", "log"]
#: Rows whose chances are worked out together: their products stay in a processor's cache and need no repacking.
BLOCK = 1 << 8


def side(distinct: int) -> int:
    """Number of classes for so many distinct words."""
    return max(LEAST_SIDE, int(np.ceil(np.sqrt(GROWTH * np.sqrt(distinct)))))


def shapes(n: int) -> dict[str, tuple[int, ...]]:
    """The network's weights for n classes of n words; the last row of ``embed`` stands for what is beyond either end of a text."""
    return {"embed": (n * n + 1, WIDTH), "mix": (len(AROUND) * WIDTH, HIDDEN), "mix0": (HIDDEN,), "klass": (HIDDEN, n),
            "klass0": (n,), "word": (n, HIDDEN, n), "word0": (n, n)}


@dataclass
class Vocabulary:
    """Hashes of the words with a number of their own, sorted, and these numbers; frequent words have low ones.

    ``size`` is how many numbers there are, the last SHARED of them for all other words.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    size: int

    def __post_init__(self) -> None:
        """Note where the hashes of each beginning start, so that a word is compared with a few of them only."""
        begins = (self.hashes >> BEGINNING).astype(np.int64)
        self.starts = np.searchsorted(begins, np.arange(1 << 16))
        self.most = int(np.bincount(begins).max()) if len(begins) else 0

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        out = self.size - SHARED + (hashes % np.uint64(SHARED)).astype(np.int64)
        start = self.starts[(hashes >> BEGINNING).astype(np.int64)]
        for k in range(self.most):
            at = np.minimum(start + k, len(self.hashes) - 1)
            same = np.flatnonzero(self.hashes[at] == hashes)
            out[same] = self.numbers[at[same]]
        return out


class WindowNetwork:
    """The network; ``parts`` holds its weights under the names of ``shapes``."""

    def __init__(self, parts: dict[str, np.ndarray]) -> None:
        self.parts = parts

    @classmethod
    def started(cls, frequency: np.ndarray, seed: int = 3) -> WindowNetwork:
        """A network that predicts plain word frequencies."""
        rng = np.random.default_rng(seed)
        n = int(np.sqrt(len(frequency)))
        share = (frequency + 1.0).reshape(n, n)
        parts = {name: np.zeros(shape, np.float32) for name, shape in shapes(n).items()}
        parts["embed"] = rng.normal(0, 0.3, parts["embed"].shape).astype(np.float32)
        parts["mix"] = rng.normal(0, 0.3, parts["mix"].shape).astype(np.float32)
        parts["klass0"] = np.log(share.sum(1) / share.sum()).astype(np.float32)
        parts["word0"] = np.log(share / share.sum(1, keepdims=True)).astype(np.float32)
        return cls(parts)

    def run(self, near: np.ndarray, target: np.ndarray, learn: bool = False) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log-probability of each target from the words around it and, to learn, the gradient of their mean."""
        p, n = self.parts, len(target)
        classes, per_class = p["word0"].shape
        klass, word = np.divmod(target.astype(np.int32), np.int32(per_class))
        order = np.argsort(klass.astype(np.uint16), kind="stable")
        near, klass, word = near.take(order, 0), klass[order], word[order]
        x = p["embed"].take(near, 0).reshape(n, -1)
        # The last column, always 1, takes the weights that do not depend on the surroundings.
        h = np.ones((n, HIDDEN + 1), np.float32)
        h[:, :-1] = np.tanh(x @ p["mix"] + p["mix0"])
        to_class = np.vstack([p["klass"], p["klass0"]])
        to_word = np.concatenate([p["word"], p["word0"][:, None]], 1)
        log, back = np.zeros(n, np.float32), np.zeros((n, HIDDEN + 1), np.float32)
        by_class, by_word = np.zeros_like(to_class), np.zeros_like(to_word) if learn else None
        _choose(h, to_class, klass, _stays_small(to_class), log, back, by_class if learn else None)
        small = _stays_small(to_word)
        ends = np.searchsorted(klass, np.arange(classes + 1))
        for c in np.flatnonzero(np.diff(ends)):
            at = slice(ends[c], ends[c + 1])
            _choose(h[at], to_word[c], word[at], small, log[at], back[at], by_word[c] if learn else None)
        out = np.empty(n)
        out[order] = log
        if not learn:
            return out, {}
        h, back = h[:, :-1], back[:, :-1]
        back = back * ((1 - h * h) / np.float32(n))
        to_words = (back @ p["mix"].T).reshape(-1, WIDTH)
        at = near.ravel()
        by_class /= n
        by_word /= n
        return out, {"klass": by_class[:-1], "klass0": by_class[-1], "word": by_word[:, :-1], "word0": by_word[:, -1],
                     "mix": sum(x[lo:lo + BLOCK].T @ back[lo:lo + BLOCK] for lo in range(0, n, BLOCK)), "mix0": np.ones(n, np.float32) @ back,
                     "embed": np.column_stack([np.bincount(at, to_words[:, k], len(p["embed"])).astype(np.float32) for k in range(WIDTH)])}


def _stays_small(weights: np.ndarray) -> bool:
    """Whether no exponential of a score can overflow or vanish, as no input lies beyond 1."""
    return np.abs(weights).sum(-2).max() < 80


def _choose(h: np.ndarray, weights: np.ndarray, target: np.ndarray, small: bool, log: np.ndarray, back: np.ndarray,
            by_weight: np.ndarray | None) -> None:
    """Add to ``log`` the log-probability of each row's target under a softmax.

    Where ``by_weight`` is given, the gradients of its sum by ``h`` and by ``weights`` are added to ``back`` and ``by_weight``.
    """
    ones, turned = np.ones(weights.shape[1], np.float32), np.ascontiguousarray(weights.T)
    for lo in range(0, len(h), BLOCK):
        x = h[lo:lo + BLOCK]
        z = x @ weights
        if not small:
            z -= z.max(1, keepdims=True)
        np.exp(z, out=z)
        total = z @ ones
        flat, at = z.reshape(-1), np.arange(0, z.size, z.shape[1]) + target[lo:lo + BLOCK]
        log[lo:lo + BLOCK] += np.log(flat[at] / total + 1e-30)
        if by_weight is not None:
            # Dividing the few columns of h by the totals does the same as dividing all of z.
            flat[at] -= total
            total = total[:, None]
            back[lo:lo + BLOCK] += (z @ turned) / total
            by_weight += (x / total).T @ z


def surroundings(numbers: np.ndarray, found: Words, outside: int) -> np.ndarray:
    """For each word the numbers of the words around it, ``outside`` where the text has none."""
    n, most = len(numbers), max(AROUND)
    text, wide = np.full(n + 2 * most, -1, np.int32), np.zeros(n + 2 * most, numbers.dtype)
    inner = slice(most, most + n)
    text[inner] = np.repeat(np.arange(len(found.first) - 1, dtype=np.int32), np.diff(found.first))
    wide[inner] = numbers
    out = np.full((n, len(AROUND)), outside)
    for column, k in enumerate(AROUND):
        there = slice(most + k, most + k + n)
        np.copyto(out[:, column], wide[there], where=text[there] == text[inner])
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            hashes, n = np.unique(words(chunk).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def vocabulary(docs: DataFrame) -> tuple[Vocabulary, np.ndarray, DataFrame]:
    """The vocabulary of the column ``text``, how often each number occurs, and how often each word (word, n)."""
    counts = saved(docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = side(counts.count()) ** 2
    top = counts.orderBy(F.desc("n"), "word").limit(size - SHARED).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    frequency = np.zeros(size)
    frequency[:len(n)] = n
    rest = counts.join(F.broadcast(docs.sparkSession.createDataFrame(top)), "word", "left_anti") if len(n) else counts
    # The hash's low bits, as the numbering takes them.
    for slot, total in rest.groupBy(F.expr(f"word & {SHARED - 1}")).agg(F.sum("n")).collect():
        frequency[size - SHARED + slot] = total
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order, size), frequency, counts


def _trained(batches: Iterator[pa.RecordBatch], start: dict[str, np.ndarray], known: Vocabulary, passes: int) -> Iterator[pa.RecordBatch]:
    """The task's network in blocks (block, sums), weighted by its number of words, which stands before the weights."""
    net = WindowNetwork({name: x.copy() for name, x in start.items()})
    seen = {name: np.full(x.shape, 1e-8, np.float32) for name, x in start.items()}
    rng, total = np.random.default_rng(11), 0
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            found = words(chunk)
            numbers = known.numbered(found.hashes)
            near = surroundings(numbers, found, known.size)
            total += len(numbers)
            for _ in range(passes if len(numbers) else 0):
                order = rng.permutation(len(numbers))
                for at in np.array_split(order, -(-len(order) // STEP_WORDS)):
                    _, grads = net.run(near[at], numbers[at], learn=True)
                    for name, g in grads.items():
                        seen[name] += g * g
                        net.parts[name] -= (0.05 * g / np.sqrt(seen[name])).astype(np.float32)
    if total:
        flat = np.concatenate([[1.0], *(part.ravel() for part in net.parts.values())]) * total
        blocks = [flat[lo:lo + SENT].tobytes() for lo in range(0, len(flat), SENT)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "sums"])


def _added(group: pa.Table) -> pa.Table:
    """One block of all tasks' networks, added up."""
    total = np.sum([np.frombuffer(sums.as_py()) for sums in group["sums"]], axis=0)
    return pa.table({"block": group["block"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def trained_networks(docs: DataFrame, net: WindowNetwork, known: Vocabulary, passes: int) -> DataFrame:
    """Every task's network after its texts, as ``_trained`` sends it."""
    return docs.mapInArrow(partial(_trained, start=net.parts, known=known, passes=passes), "block int, sums binary")


def train(docs: DataFrame, text: str = "text", passes: int = 1) -> tuple[WindowNetwork, Vocabulary, np.ndarray, DataFrame]:
    """The network fitted to all documents, each read ``passes`` times, and what ``vocabulary`` returns for them."""
    docs = docs.select(docs[text].alias("text"))
    known, frequency, counts = vocabulary(docs)
    net = WindowNetwork.started(frequency)
    got = trained_networks(docs, net, known, passes).groupBy("block").applyInArrow(_added, "block int, sums binary").toArrow()  # the size of one network
    if got.num_rows:
        values = np.concatenate([np.frombuffer(sums) for sums in got.sort_by("block")["sums"].to_pylist()])
        flat, lo = (values[1:] / values[0]).astype(np.float32), 0
        for name, part in net.parts.items():
            net.parts[name] = flat[lo:lo + part.size].reshape(part.shape)
            lo += part.size
    return net, known, frequency, counts


def _scores(batches: Iterator[pa.RecordBatch], net: WindowNetwork, known: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Per text a row with its number of words and their log-probability, and a row for each word that shares its number.

    The rows of texts have the text's hash as ``word``, so that they are spread like the others.
    """
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = words(chunk)
            numbers = known.numbered(found.hashes)
            near = surroundings(numbers, found, known.size)
            log = [net.run(near[k:k + SCORED_WORDS], numbers[k:k + SCORED_WORDS])[0] for k in range(0, len(numbers), SCORED_WORDS)]
            running = np.append(0.0, np.cumsum(np.concatenate(log or [np.zeros(0)])))
            of = batch.column("of").slice(chunk.lo, chunk.hi - chunk.lo)
            count = np.diff(found.first)
            yield pa.RecordBatch.from_arrays(
                [of, of, pa.array(count.astype(np.int64)), pa.array(running[found.first[1:]] - running[found.first[:-1]])], SCORE_COLUMNS)
            rare = numbers >= known.size - SHARED
            text = np.repeat(np.arange(len(count)), count)[rare]
            yield pa.RecordBatch.from_arrays(
                [of.take(pa.array(text)), pa.array(found.hashes[rare].view(np.int64)), pa.nulls(len(text), pa.int64()),
                 pa.nulls(len(text), pa.float64())], SCORE_COLUMNS)


def text_scores(docs: DataFrame, net: WindowNetwork, known: Vocabulary, frequency: np.ndarray, counts: DataFrame) -> DataFrame:
    """(of, words, log_likelihood) by the hash of a text.

    A word that shares its number has the number's chance times its share in it by ``counts``.
    Each number keeps a share of one occurrence for words that were never counted.
    """
    rows = docs.select(F.xxhash64("text").alias("of"), "text").mapInArrow(
        partial(_scores, net=net, known=known), "of long, word long, words long, log double")
    total = F.array(*[F.lit(float(n) + 1) for n in frequency[-SHARED:]])[F.expr(f"cast(word & {SHARED - 1} as int)")]
    logs = rows.join(counts, "word", "left").select("of", "words", F.coalesce("log", F.log(F.coalesce("n", F.lit(1)) / total)).alias("log"))
    # Equal texts have one hash: their sum is divided by their number.
    return saved(logs.groupBy("of").agg(F.max("words").alias("words"), (F.sum("log") / F.count("words")).alias("log_likelihood")), "text-scores")


def scored_texts(docs: DataFrame, text: str = "text", passes: int = 1, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with words, log_likelihood and mean_log_likelihood.

    The network is trained on these same documents.  A null text or one without
    words has 0 words, log-likelihood 0 and a null mean.  Equal rows score alike;
    input columns named like the added ones are replaced.
    """
    scores = text_scores(docs.select(docs[text].alias("text")), *train(docs, text, passes))
    rows = docs.select(packed(docs, carry).alias("row"), F.xxhash64(docs[text]).alias("id"))
    rows = rows.join(scores, F.col("id") == F.col("of"), "left").select("row", "words", "log_likelihood")
    mean = F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words"))
    return unpacked(rows.withColumn("mean_log_likelihood", mean), "row", ["words", "log_likelihood", "mean_log_likelihood"])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document."""
    return scored_texts(table(spark, folder, "documents"), carry=["doc_id"])
