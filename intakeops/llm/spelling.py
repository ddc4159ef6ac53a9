"""Grouping spelling variants: each word's near words, one edit away, and the common form it probably stands for.

A word becomes a vector of letter counts.  One edit changes it by at most one
letter more and one letter less, so the near words of a word lie in a small box
around its vector.  Words of each length are kept in k-d trees over these
vectors; a word searches the trees of its own length and of the lengths next to
it, leaves out every branch whose box is too far away, and compares letters with
what remains.

Counts are written as bits, "at least one" and "at least two" of each letter, in
one 64-bit number.  A split of the tree is then one bit, the corners of a box are
the bits that all and that any of its words have, and distances are bit counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeops.llm.frames import saved

#: Words of one cell, which one task searches, and of one leaf of its tree.
CELL = 1 << 15
LEAF = 32
#: Cells are laid out on about so many words, chosen by their hashes.
SAMPLE = 1 << 17
#: Pairs of words of up to 16 letters that are compared at once.
PAIRS = 1 << 20
LETTERS = r"[A-Za-zÀ-ÿ]"
LATIN = "ISO-8859-1"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALL = np.uint64(2**64 - 1)
FOUND = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.binary())])


def letter_runs(docs: DataFrame, text: str = "text", shortest: int = 7, carry: list[str] | None = None) -> DataFrame:
    """One row per run of at least ``shortest`` Latin letters: the columns ``carry`` and the word, A to Z in lower case."""
    runs = F.regexp_extract_all(docs[text], F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    rows = docs.select(*[docs[c] for c in carry or []], F.explode(runs).alias("word"))
    return rows.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def letter_bits(words: np.ndarray) -> np.ndarray:
    """Letter counts of Latin-1 words of one length, given as rows of bytes: two bits per letter, set from one and from two on.

    Accented letters share the bits of a plain one, which only brings words closer.
    """
    bits = np.zeros(len(words), np.uint64)
    for letter in words.T:
        one = np.uint64(1) << ((letter & 31).astype(np.uint64) << np.uint64(1))
        bits |= one | ((bits & one) << np.uint64(1))
    return bits


@dataclass
class Tree:
    """A k-d tree over letter bits: per node its box, splitting bit, first child (0 for a leaf) and stretch of ``order``."""

    low: np.ndarray
    high: np.ndarray
    split: np.ndarray
    child: np.ndarray
    start: np.ndarray
    end: np.ndarray
    order: np.ndarray


def tree_of(bits: np.ndarray, leaf: int, tight: bool = True) -> Tree:
    """Split the words at the most even bit until no node has over ``leaf`` of them or they are all alike.

    Boxes fit the given words tightly, or else hold all words that the splits send there.
    """
    order = np.arange(len(bits))
    nodes = [[np.uint64(0), ALL, np.uint64(0), 0, 0, len(bits)]]
    for node in nodes:  # grows while it is walked
        low, high, _, _, start, end = node
        own = order[start:end]
        held = bits[own]
        if tight and len(own):
            node[0], node[1] = np.bitwise_and.reduce(held), np.bitwise_or.reduce(held)
        if len(own) <= leaf:
            continue
        having = np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
        best = int(np.abs(having - len(own) / 2).argmin())
        if having[best] in (0, len(own)):
            continue
        bit = np.uint64(1) << np.uint64(best)
        right = (held & bit) > 0
        order[start:end] = np.concatenate([own[~right], own[right]])
        node[2], node[3] = bit, len(nodes)
        middle = end - int(having[best])
        nodes += [[low, high & ~bit, np.uint64(0), 0, start, middle], [low | bit, high, np.uint64(0), 0, middle, end]]
    kinds = (np.uint64, np.uint64, np.uint64, np.int64, np.int64, np.int64)
    return Tree(*[np.array(column, kind) for column, kind in zip(zip(*nodes), kinds)], order)


def leaves_within(tree: Tree, bits: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, leaf) for each leaf whose box holds vectors with at most ``more`` letters more and ``less`` letters less."""
    word, node = np.arange(len(bits)), np.zeros(len(bits), np.int64)
    found = []
    while len(word):
        own = bits[word]
        near = (np.bitwise_count(tree.low[node] & ~own) <= more) & (np.bitwise_count(own & ~tree.high[node]) <= less)
        word, node = word[near], node[near]
        child = tree.child[node]
        found.append((word[child == 0], node[child == 0]))
        word, child = word[child > 0], child[child > 0]
        word, node = np.concatenate([word, word]), np.concatenate([child, child + 1])
    return tuple(np.concatenate(c) if c else np.zeros(0, np.int64) for c in (list(zip(*found)) or [(), ()]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= short.shape[1]


def near_words(tree: Tree, bits: np.ndarray, words: np.ndarray, asking_bits: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (asking word, word of the tree) one edit apart, comparing at most about PAIRS pairs at once, fewer if words are long."""
    longer = words.shape[1] - asking.shape[1]
    more, less = int(longer >= 0), int(longer <= 0)
    most = max(PAIRS * 16 // max(words.shape[1], 16), 1)
    found = [(np.zeros(0, np.int64),) * 2]
    for first in range(0, len(asking), PAIRS >> 8):
        at, leaf = leaves_within(tree, asking_bits[first:first + (PAIRS >> 8)], more, less)
        at = at + first
        size = tree.end[leaf] - tree.start[leaf]
        cuts = np.searchsorted(np.cumsum(size), np.arange(most, size.sum() + most, most), "right")
        for lo, hi in zip((0, *cuts), (*cuts, len(size))):
            n = size[lo:hi]
            a = np.repeat(at[lo:hi], n)
            b = tree.order[np.arange(n.sum()) + np.repeat(tree.start[leaf[lo:hi]] - (np.cumsum(n) - n), n)]
            own, other = asking_bits[a], bits[b]
            near = (np.bitwise_count(other & ~own) <= more) & (np.bitwise_count(own & ~other) <= less)
            a, b = a[near], b[near]
            near = one_edit_apart(asking[a], words[b])
            found.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found)))


def letters_of(words: pa.Array, length: int) -> np.ndarray:
    """Latin-1 words of one length as rows of bytes."""
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(-1, length)


def _dealt(trees: dict[int, Tree], first: dict[int, np.ndarray], blocks: dict[int, np.ndarray]) -> callable:
    """A function that sends each word to the cell that keeps it and to all cells it has to search."""
    def deal(batches):
        for batch in batches:
            lengths = pa.compute.binary_length(batch.column("word")).to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                letters = letters_of(own.column("word"), length)
                bits = letter_bits(letters)
                # A cell whose words no split can part is dealt to several blocks, each searched in turn.
                turn = (letters * np.arange(1, 2 * length, 2)).sum(1) * 40503 >> 8
                node = np.zeros(len(bits), np.int64)
                while (inner := trees[length].child[node] > 0).any():
                    node = np.where(inner, trees[length].child[node] + ((bits & trees[length].split[node]) > 0), node)
                rows, cells = [np.arange(len(bits))], [first[length][node] + turn % blocks[length][node]]
                for other in (length - 1, length, length + 1):
                    if other in trees:
                        word, leaf = leaves_within(trees[other], bits, int(other >= length), int(other <= length))
                        n = blocks[other][leaf]
                        rows.append(np.repeat(word, n))
                        cells.append(np.arange(n.sum()) + np.repeat(first[other][leaf] - (np.cumsum(n) - n), n))
                home = np.arange(sum(map(len, rows))) < len(bits)
                taken = own.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(home), *taken.columns], ["cell", "home", "word", "n"])
    return deal


def _searched(table: pa.Table) -> pa.Table:
    """For one cell: how many near words of each word it keeps, and the most frequent one, ties to the first in code-point order."""
    table = table.combine_chunks()
    kept = table.filter(table["home"])
    length = len(kept["word"][0].as_py()) if len(kept) else 0
    out = [pa.table([kept["word"], kept["n"], pa.array(np.zeros(len(kept), np.int64)), pa.nulls(len(kept), pa.int64()), pa.nulls(len(kept), pa.binary())],
                    schema=FOUND)]
    if length:
        kept = kept.sort_by([("n", "descending"), ("word", "ascending")])
        words = letters_of(kept["word"], length)
        bits = letter_bits(words)
        tree = tree_of(bits, LEAF)
        asking = table.filter(pa.compute.invert(table["home"]))
        lengths = pa.compute.binary_length(asking["word"]).to_numpy()
        for other in np.unique(lengths).tolist():
            own = asking.filter(pa.array(lengths == other))
            letters = letters_of(own["word"], other)
            a, b = near_words(tree, bits, words, letter_bits(letters), letters)
            count = np.bincount(a, minlength=len(own))
            best = np.full(len(own), len(kept))
            np.minimum.at(best, a, b)
            some = np.flatnonzero(count)
            own, best = own.take(some), kept.take(best[some])
            out.append(pa.table([own["word"], own["n"], pa.array(count[some]), best["n"], best["word"]], schema=FOUND))
    return pa.concat_tables(out)


def near_word_counts(words: DataFrame) -> DataFrame:
    """For a table of distinct (word, n): word, n, the number of near words, and the most frequent one with its n."""
    spark = words.sparkSession
    words = words.select(F.encode("word", LATIN).alias("word"), F.col("n").cast("long"))
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, SAMPLE / max(sum(sizes.values()), 1))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").toArrow()["word"].combine_chunks()
    lengths = pa.compute.binary_length(sample).to_numpy()
    trees, first, blocks, cells = {}, {}, {}, 0
    for length in sizes:
        target = CELL * share
        tree = tree_of(np.sort(letter_bits(letters_of(sample.filter(pa.array(lengths == length)), length))), max(int(target), 1), tight=False)
        n = np.where(tree.child > 0, 0, np.maximum(np.ceil((tree.end - tree.start) / max(target, 1)), 1)).astype(np.int64)
        trees[length], blocks[length], first[length] = tree, n, cells + np.cumsum(n) - n
        cells += int(n.sum())
    dealt = words.mapInArrow(_dealt(trees, first, blocks), "cell long, home boolean, word binary, n long")
    found = dealt.groupBy("cell").applyInArrow(_searched, "word binary, n long, n_near long, form_n long, form binary")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    found = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select(F.decode("word", LATIN).alias("word"), "n", "n_near", F.decode("best.form", LATIN).alias("near"),
                        (-F.col("best.rank")).alias("near_n"))


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has one row per occurrence.  Words of characters up to U+00FF, of
    ``shortest`` letters or more, that occur at least ``fewest`` times (``n``) take
    part.  ``form`` is the most frequent of a word's ``n_near`` near words, ties
    to the first in code-point order, if it is at least ``ratio`` times as
    frequent (``form_n``), else null.  ``root`` is the last word reached from
    form to form, or the word itself.  Null words don't count, and other columns
    play no part.
    """
    counted = words.select(words[word].alias("word")).filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted = counted.filter((F.col("n") >= fewest) & ~F.col("word").rlike(r"[^\x{0}-\x{FF}]"))
    found = near_word_counts(saved(counted, "words"))
    common = F.col("near_n") >= ratio * F.col("n")
    found = saved(found.select("word", F.when(common, F.col("near")).alias("form"), "n", "n_near",
                               F.when(common, F.col("near_n")).alias("form_n")), "word-forms")
    # Forms grow more frequent at every step, so the paths are short and end; each round doubles the steps taken.
    roots = found.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
