"""Near words and forms against brute force, on small made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from intakeops.llm import spelling
from intakeops.llm.spelling import letter_runs, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}
    return near - {word}


def plain_variants(words: list[str | None]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 7 and k >= 2}
    letters = "".join(set("".join(n)))
    near = {w: [v for v in edits(w, letters) if v in n] for w in n}
    best = {w: min(own, key=lambda v: (-n[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def made_up_words(rng: random.Random, letters: str, count: int) -> list[str]:
    words = []
    for _ in range(count):
        word = "".join(rng.choices(letters, k=rng.randint(6, 11)))
        words += [word] * rng.choice([1, 2, 300])
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            words += [changed] * rng.choice([1, 2, 25])
            word = rng.choice([word, changed])
    return words


@pytest.mark.parametrize(("letters", "cell", "sample", "pairs"), [
    ("abcdefghijklmnopqrstuvwxyzéÿß", 1 << 15, 1 << 17, 1 << 20), ("abcdeé", 40, 500, 2000), ("ab", 20, 60, 300)])
def test_variants_match_brute_force(spark, monkeypatch, letters, cell, sample, pairs):
    for name, value in {"CELL": cell, "SAMPLE": sample, "PAIRS": pairs, "LEAF": 4}.items():
        monkeypatch.setattr(spelling, name, value)
    words = made_up_words(random.Random(3), letters, 500)
    words += [None, None, "", "short", "short", "日本日本日本日本", "日本日本日本日本", "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001]
    frame = spark.createDataFrame([(w, 1, "a") for w in words], "word string, n int, form string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(frame).collect()}
    want = plain_variants([w for w in words if w is None or "日" not in w and len(w) < 3000])
    want |= {"x" * 3000: (None, "x" * 3000, 2, 1, None), "x" * 3001: (None, "x" * 3001, 2, 1, None)}
    assert got == want and any(form for form, *_ in got.values()) and any(v[0] and v[0] != v[1] for v in got.values())
    assert spelling_variants(frame.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "An Élan-VITALES, straßenbahn7abcdefgh\nabcdef×ghi", "w"), (2, None, "w"), (3, "", "w")], "doc_id int, text string, word string")
    assert [tuple(r) for r in letter_runs(docs, carry=["doc_id"]).collect()] == [(1, "vitales"), (1, "straßenbahn"), (1, "abcdefgh"), (1, "abcdef×ghi")]
