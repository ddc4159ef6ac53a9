"""Vector codes against plain product quantisation, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from intakeops.llm.vector_codes import compress_vectors, nearest, with_group_sum


def plain_codes(vectors: dict[int, list[float]], width: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes and errors by comparing every part with every entry."""
    parts = {k: [[math.floor(256 * x) for x in v[i:i + width]] for i in range(0, 16 * width, width)] for k, v in vectors.items()}
    books = [[parts[k][p] for k in sorted(parts)[:64]] for p in range(16)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda p, x: min((apart(x, e), i) for i, e in enumerate(books[p]))
    for _ in range(2):
        held = [[[] for _ in book] for book in books]
        for x in parts.values():
            for p in range(16):
                held[p][best(p, x[p])[1]].append(x[p])
        books = [[[sum(c) // len(own) for c in zip(*own)] if own else entry for entry, own in zip(books[p], held[p])] for p in range(16)]
    found = {k: [best(p, x[p]) for p in range(16)] for k, x in parts.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def test_search_finds_the_nearest_entry_with_ties_to_the_lower_number():
    rng = np.random.default_rng(1)
    for spread, width in [(3, 4), (200, 4), (5, 1), (1 << 24, 16)]:
        book, x = rng.integers(-spread, spread, (64, width)), rng.integers(-spread, spread, (500, width))
        apart = ((x[:, None] - book[None]) ** 2).sum(2)
        found, best = nearest(book, x)
        assert (found == apart.argmin(1)).all() and (best == apart.min(1)).all()


@pytest.mark.parametrize(("n", "width"), [(400, 2), (20, 1), (150, 4)])
def test_codes_match_plain_quantisation(spark, n, width):
    rng = np.random.default_rng(n)
    v = (rng.normal(size=(n, 16 * width)) * rng.choice([0.01, 0.5], (n, 1))).astype(np.float32)
    v[5:9] = v[4]
    rows = [(7 * k, [float(x) for x in x], k % 3 or None, "old") for k, x in enumerate(v)]
    odd = [(1, None), (2, [None] * 16), (3, [float("nan")] * 16 * width), (4, [float("-inf")] * 16)]
    frame = spark.createDataFrame([*rows, *[(*o, 1, None) for o in odd]], "vec_id long, embedding array<float>, label int, code string")
    coded, books = compress_vectors(frame.repartition(5))
    assert coded.columns == ["vec_id", "embedding", "label", "code", "error"]
    want, entries = plain_codes({r[0]: r[1] for r in rows}, width)
    got = {r.vec_id: r for r in with_group_sum(coded, "label", "error", "label_error").collect()}
    assert {k: (r.code, r.error) for k, r in got.items()} == want and books.tolist() == entries
    for r in got.values():
        assert r.label_error == sum(o.error for o in got.values() if o.label == r.label)


def test_short_huge_and_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    frame = spark.createDataFrame([(None, [1e38] * 20), (2, []), (2, []), (3, [0.5] * 7)], schema)
    got = compress_vectors(frame)[0].collect()
    assert len(got) == 4 and all(r.error == 0 for r in got)
    assert compress_vectors(frame.limit(0))[0].count() == 0
    assert [r.code for r in compress_vectors(frame.filter("size(embedding) = 0"))[0].collect()] == ["00" * 16] * 2
