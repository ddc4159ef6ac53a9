"""Scoring text quality from trusted good documents and unlabelled ones.

A small network is trained by positive-unlabelled learning: its risk is put
together from the good documents, a mixture of all kinds and the estimated share
of good ones in that mixture, so no document has to be marked as bad.  The part
of the risk that stands for bad documents is kept from falling below zero, which
is what overfitting would do to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import packed, table, unpacked
from intakeops.llm.tokens import Chunk, chunks, shingles, words

#: The network is fitted on at most so many labelled documents, those with the lowest hashed keys.
TRAINING_ROWS = 20_000
FOLDS = 5
HIDDEN = 32


def features(chunk: Chunk) -> np.ndarray:
    """What the network sees of each text: its mix of characters, and how long, varied and repetitive its words are."""
    size = np.diff(chunk.offsets)
    n = len(size)
    kind = np.minimum(chunk.data, 127).astype(np.int64)
    mix = np.bincount(np.repeat(np.arange(n) * 128, size) + kind, minlength=n * 128).reshape(n, 128)
    found = words(chunk)
    count = np.diff(found.first)
    some = np.maximum(count, 1)
    of = np.repeat(np.arange(n), count)
    length = np.bincount(of, found.ends - found.starts, n) / some
    lines = mix[:, 10] + 1
    shares = []
    for width in (1, 2, 5):
        h, text, _ = shingles(found, width, short=False)
        key = np.unique((text.astype(np.uint64) << np.uint64(48)) | (h >> np.uint64(16)))
        distinct = np.bincount((key >> np.uint64(48)).astype(np.int64), minlength=n)
        shares.append(distinct / np.maximum(np.bincount(text, minlength=n), 1))
    return np.column_stack([np.sqrt(mix / np.maximum(size, 1)[:, None]), np.log1p(size), np.log1p(count), length / 10,
                            np.log1p(count / lines), *shares]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(np.clip((x - self.mean) / self.scale, -6, 6) @ self.weights[0] + self.weights[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.hidden(x) @ self.weights[2] + self.weights[3])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, prior: float, epochs: int = 60, batch: int = 512, rate: float = 3e-3,
        decay: float = 1e-3, seed: int = 5) -> Network:
    """Minimise the non-negative unbiased risk with logistic loss; all rows serve as the unlabelled mixture."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), x.std(0) + 1e-2
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    net = Network(mean, scale, weights)
    z = np.clip((x - mean) / scale, -6, 6)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(max(epochs, 2000 * batch // max(len(x), batch) // 4)):
        order = rng.permutation(len(x))
        for at in np.array_split(order, max(len(x) // batch, 1)):
            rows, positive = z[at], good[at]
            p = np.maximum(positive.sum(), 1)
            h = np.tanh(rows @ weights[0] + weights[1])
            out = h @ weights[2] + weights[3]
            s = _sigmoid(out)
            as_bad = np.logaddexp(0, out)
            # Risk of calling the mixture bad, less the part of it that the good documents explain.
            bad_weight = 1 / len(at) - prior * positive / p
            slope = s * bad_weight
            if (as_bad * bad_weight).sum() < 0:
                slope = -slope
            else:
                slope = slope + (s - 1) * positive * prior / p
            back = np.outer(slope, weights[2]) * (1 - h * h)
            grads = [rows.T @ back, back.sum(0), h.T @ slope, np.array([slope.sum()])]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                g = g + decay * w * (w.ndim == 2)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def in_held_out_fold(key: Column) -> Column:
    """Whether a key belongs to the fold whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> Network | None:
    """The network for these labels, or None if no labelled good document lies outside the held-out fold.

    The sample's labelled rows are the mixture; of their labels only the good
    ones and their share, the estimated class prior, are used.
    """
    marks = labels.select(labels[key].alias("of"), labels[label].alias("label")).filter(
        F.col("of").isNotNull() & F.col("label").isNotNull() & ~in_held_out_fold(F.col("of")))
    marks = marks.orderBy(F.xxhash64("of"), "of", "label").limit(TRAINING_ROWS)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(marks), F.col("key") == F.col("of"))

    def described(batches):
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                x = features(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name)[chunk.lo:chunk.hi] for name in ("key", "label")] + [pa.array([row.tobytes() for row in x], pa.binary())],
                    ["key", "label", "x"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    got = rows.select("key", "label", "text").mapInArrow(described, f"key {kinds['key']}, label {kinds['label']}, x binary").toArrow()
    got = got.sort_by([("key", "ascending"), ("x", "ascending")])
    good = np.array(got["label"].to_pylist()) == 1
    if not good.any():
        return None
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(len(good), -1).astype(np.float64)
    return fit(x, good.astype(float), float(good.mean()))


def quality_score(net: Network | None) -> callable:
    """A function from a text column to its score between 0 and 1; without a network every text scores 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if net is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(np.concatenate([net.score(features(chunk)) for chunk in chunks(texts)] or [np.zeros(0)]))
    return score.asNondeterministic()  # so that a filter on the score does not compute it again


def scored_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                     threshold: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with held_out, score and predicted.

    ``score`` depends on the text alone and is higher the likelier a document is
    to be good; ``predicted`` is 1 from ``threshold`` on.  A null text scores as
    an empty one, a null key is not held out, equal rows score alike, and input
    columns named like the added ones are replaced.
    """
    score = quality_score(train(docs, labels, text, key, label))
    rows = docs.select(packed(docs, carry).alias("row"), in_held_out_fold(docs[key]).alias("held_out"), score(docs[text]).alias("score"))
    rows = rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return unpacked(rows, "row", ["held_out", "score", "predicted"])


def good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                   threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all of their columns as they were."""
    score = quality_score(train(docs, labels, text, key, label))
    rows = docs.select(packed(docs).alias("row"), score(docs[text]).alias("score"))
    return unpacked(rows.filter(F.col("score") >= threshold), "row", [])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), carry=["doc_id"])
