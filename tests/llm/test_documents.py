"""Document operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from intakeops.llm import near_dedup
from intakeops.llm.components import components
from intakeops.llm.decontamination import contaminated_documents, drop_contaminated, tile
from intakeops.llm.line_dedup import remove_boilerplate
from intakeops.llm.mixing import emit_copies, mix_sources
from intakeops.llm.near_dedup import drop_near_duplicates, duplicate_classes
from intakeops.llm.pseudo_likelihood import SHARED, Vocabulary, WindowNetwork, scored_texts, side, trained_networks
from intakeops.llm.quality import scored_documents
from intakeops.llm.substring_dedup import remove_repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, rows, schema=DOCS):
    width = len(schema.split(","))
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    rng.shuffle(links)
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = {}
    for k, v in found.items():
        groups.setdefault(v, set()).add(k)
    assert sorted(map(min, groups.values())) == [1, 100, 200]
    assert sorted(map(len, groups.values())) == [3, 60, 60]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for k in range(60):
        words = prose(rng, rng.randint(40, 120)).split()
        rows.append((len(rows), " ".join(words)))
        for _ in range(rng.randrange(4)):
            changed = words[:]
            for _ in range(rng.randrange(5)):
                changed[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(changed)))
    got = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, rows)).collect()}
    shingles = {k: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    best = {k: k for k in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if best[a] != best[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((best[a], best[b]))
            best = {k: low if v == high else v for k, v in best.items()}
    # Rare shingles weigh a little more than those of a group, so only pairs at the very threshold may differ.
    assert sum(got[k] != best[k] for k in best) <= 0.02 * len(rows)


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MOST_ACROSS", 3)
    rng = random.Random(2)
    shared = prose(rng, 60)
    rows = []
    for k in range(40):  # all hold one long passage; each has one near copy
        own = prose(rng, 40)
        rows += [(2 * k, f"{shared} {own}"), (2 * k + 1, f"{shared} {own} end")]
    got = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, rows)).collect()}
    assert all(got[2 * k] == got[2 * k + 1] for k in range(40))


def test_pairs_just_alike_enough_are_linked_in_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "MOST_ACROSS", 3)
    monkeypatch.setattr(near_dedup, "FREQUENT", 1.0)  # all shingles weigh the same
    rng = random.Random(12)
    shared = prose(rng, 170, 10**6)
    rows = []
    for k in range(200):  # 0.81 alike within a pair, 0.70 across pairs
        own = prose(rng, 14, 10**6)
        rows += [(2 * k + i, f"{shared} {own} {prose(rng, 21, 10**6)}") for i in (0, 1)]
    got = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, rows)).collect()}
    assert [k for k in range(200) if got[2 * k] != got[2 * k + 1]] == []
    assert len(set(got.values())) == 200


def test_copies_are_as_alike_in_a_large_group_as_in_a_small_one(spark):
    rng = random.Random(13)
    rows = []
    for size in (150, 2):  # within each group any two texts are 0.85 alike
        shared = prose(rng, 170, 10**6)
        rows += [(len(rows) + i, f"{shared} {prose(rng, 15, 10**6)}") for i in range(size)]
    rows += [(len(rows) + i, prose(rng, 100, 10**6)) for i in range(298)]
    got = [r.class_id for r in duplicate_classes(documents(spark, rows)).orderBy("doc_id").collect()]
    assert got == [0] * 150 + [150] * 2 + list(range(152, 450))


def test_near_duplicates_with_nulls_repeats_and_clashing_names(spark):
    text = prose(random.Random(3), 30)
    schema = "doc_id long, text string, node long, key string, class_id int"
    docs = documents(spark, [(5, text), (3, text.upper()), (5, text), (None, text), (7, None), (8, ""), (9, "!?"), (10, "")], schema)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9, 10]
    classes = duplicate_classes(docs).collect()
    assert len(classes) == 8 and {r.class_id for r in classes if r.doc_id in (3, 5, None)} == {3}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_widespread_lines_go_and_others_stay(spark):
    rows = [(k, f"own {k}\n  menu \n\nmenu{k % 3}", "en", f"site{k}") for k in range(12)]
    rows += [(50, None, "en", "site1"), (51, "menu", "en", None), (51, "menu\nx", "en", None), (None, "menu\ny", "en", "site2"), (60, "", None, "a")]
    docs = documents(spark, [(*r, 1) for r in rows])
    out = remove_boilerplate(docs, min_sites=10)
    assert out.columns == [*docs.columns, "lines_removed"]
    got = sorted(((r.doc_id, r.text, r.lines_removed) for r in out.collect()), key=str)
    want = [(k, f"own {k}\n\nmenu{k % 3}", 1) for k in range(12)]
    want += [(50, None, 0), (51, "", 1), (51, "x", 1), (None, "y", 1), (60, "", 0)]
    assert got == sorted(want, key=str)
    assert remove_boilerplate(docs, min_sites=15).agg(F.sum("lines_removed")).first()[0] == 0
    assert remove_boilerplate(docs.limit(0)).count() == 0


def filled(sizes, weights, most=3):
    """Targets by sharing out what is left, again and again."""
    total, target, open_ = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(target[i] for i in range(len(sizes)) if i not in open_)
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        full = {i for i in open_ if share[i] > most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else share[i]
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    counts = {"B": 300, "a": 20, "b": 900, "é": 5, None: 100}
    rows = [(k, prose(rng, rng.randint(0, 60)), "en", s) for k, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(99999, None, "en", "b"), (5, rows[5][1], "en", rows[5][3]), (5, rows[5][1], "en", rows[5][3])]
    docs = documents(spark, rows, DOCS + ", size string, copies int")
    mixed = mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes = [sum(r.size for r in got if r.source == s) for s in counts]
    targets = filled(sizes, [1, 2, 3, 1, 2])
    for source, size, target in zip(counts, sizes, targets):
        own = [r for r in got if r.source == source]
        assert all(r.source_size == size and abs(r.target - target) < 1e-6 * target and r.taken == r.copies * r.size <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 120
    again = mix_sources(docs.repartition(7)).collect()
    order = lambda rows: sorted((str(r.doc_id), r.taken) for r in rows)
    assert order(again) == order(got)
    assert emit_copies(mixed).count() == sum(r.copies for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_tiles_cover_moved_passages():
    a = np.array([9, 1, 2, 3, 4, 5, 6, 0, 11, 12, 13, 14, 15], np.uint64) + np.uint64(10**6)
    a[7] = 0
    b = np.array([11, 12, 13, 14, 15, 77, 1, 2, 3, 4, 5, 6], np.uint64) + np.uint64(10**6)
    assert tile(a, b) == [(1, 6, 6), (8, 0, 5)]
    rng = np.random.default_rng(0)
    for _ in range(30):
        x, y = (rng.integers(10**6, 10**6 + 3, n).astype(np.uint64) for n in (40, 30))
        tiles = tile(x, y, 3)
        assert all((x[i:i + n] == y[j:j + n]).all() for i, j, n in tiles)
        for side in (0, 1):
            used = [k for t in tiles for k in range(t[side], t[side] + t[2])]
            assert len(used) == len(set(used))
        assert [t[2] for t in tiles] == sorted((t[2] for t in tiles), reverse=True)


def test_benchmark_passages_are_found_whole_and_reordered(spark):
    rng = random.Random(6)
    items = [prose(rng, 40, 10**6) for _ in range(5)]
    halves = items[1].split()
    rows = [(0, f"{prose(rng, 50)}. {items[0].upper()}! {prose(rng, 20)}"), (1, " ".join(halves[20:] + ["between"] + halves[:20])),
            (2, " ".join(items[2].split()[:10]) + prose(rng, 50)), (3, prose(rng, 200)), (4, None), (5, ""), (None, items[3]), (0, items[4])]
    docs = documents(spark, rows, DOCS + ", node int, words int")
    benchmark = spark.createDataFrame([*enumerate(items), (7, items[0]), (8, None), (9, "too short"), (None, "")], "item_id int, text string")
    found = contaminated_documents(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted([(0, 0), (0, 4), (1, 1), (None, 3)], key=str)
    assert all(r.coverage == 1 for r in found)
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_repetitive_passages_are_found(spark):
    item = " ".join(["no"] * 12)
    docs = documents(spark, [(1, f"he said {item} and left"), (2, "no no no, he said")])
    found = contaminated_documents(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered_words) for r in found] == [(1, 7, 12)]


def test_lines_that_differ_in_white_space_at_their_ends_are_equal(spark):
    docs = documents(spark, [(k, f"own {k}\n{'menu' + chr(13) if k % 2 else chr(9) + 'menu'}\n{chr(9)}", "en", f"site{k}") for k in range(12)])
    assert sorted(r.text for r in remove_boilerplate(docs).collect()) == sorted(f"own {k}\n\t" for k in range(12))


def test_quality_is_learned_from_good_documents(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for k in range(600):
        good = k % 4 > 0
        text = prose(rng, rng.randint(20, 80))
        rows.append((k, text.capitalize() + "." if good else text.replace(" ", " $$$ ")))
        if k % 3:
            labels.append((k, int(good)))
    rows += [(1000, None), (1001, ""), (None, "some text"), (1, rows[1][1])]
    docs = documents(spark, rows, DOCS + ", score string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    out = scored_documents(docs, marks)
    got = [r for r in out.collect() if r.doc_id is not None and r.doc_id < 600 and r.held_out]
    assert len(got) > 80 and sum(r.predicted == int(r.doc_id % 4 > 0) for r in got) >= 0.97 * len(got)
    assert out.count() == len(rows) and out.filter("score between 0 and 1").count() == len(rows)
    assert scored_documents(docs.limit(0), marks).count() == 0
    assert scored_documents(docs, marks.limit(0)).filter("predicted = 1").count() == len(rows)


def test_both_sided_model_prefers_text_in_order(spark):
    rng = random.Random(8)
    follow = {w: [rng.randrange(60) for _ in range(2)] for w in range(60)}

    def sentence(n):
        w = rng.randrange(60)
        out = []
        for _ in range(n):
            out.append(f"t{w}")
            w = rng.choice(follow[w])
        return out

    rows = [(k, " ".join(sentence(60))) for k in range(400)]
    for k in range(20):
        mixed = sentence(60)
        rng.shuffle(mixed)
        rows.append((1000 + k, " ".join(mixed)))
    rows += [(5000, None), (5001, "?!"), (None, "t1 t2"), (0, rows[0][1])]
    out = {r.doc_id: r for r in scored_texts(documents(spark, rows, DOCS + ", words int"), passes=12).collect()}
    ordered = np.mean([out[k].mean_log_likelihood for k in range(400)])
    shuffled = np.mean([out[1000 + k].mean_log_likelihood for k in range(20)])
    assert ordered > shuffled + 0.5
    assert (out[5000].words, out[5000].log_likelihood, out[5000].mean_log_likelihood) == (0, 0.0, None)
    assert out[0].words == 60 and scored_texts(documents(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 400])  # at 400, exponentials of plain scores overflow
def test_the_network_follows_the_plain_softmax_and_its_gradient(scale):
    rng = np.random.default_rng(5)
    net = WindowNetwork.started(rng.integers(1, 50, 64))
    p = net.parts
    p["klass"], p["word"] = ((scale * rng.normal(size=p[k].shape)).astype(np.float32) for k in ("klass", "word"))
    near, target = rng.integers(0, 65, (3000, 4)), rng.integers(0, 64, 3000)

    def plain():
        q = {k: v.astype(float) for k, v in p.items()}
        h = np.tanh(q["embed"][near].reshape(3000, -1) @ q["mix"] + q["mix0"])
        out = 0
        for z, at in ((h @ q["klass"] + q["klass0"], target // 8),
                      (np.einsum("nh,nhw->nw", h, q["word"][target // 8]) + q["word0"][target // 8], target % 8)):
            z -= z.max(1, keepdims=True)
            out = out + np.log(np.exp(z[np.arange(3000), at]) / np.exp(z).sum(1) + 1e-30)
        return out

    log, grads = net.run(near, target, learn=True)
    assert np.allclose(log, plain(), rtol=1e-3, atol=1e-2) and np.allclose(log, net.run(near, target)[0])
    for name in p if scale == 1 else ():
        at = np.unravel_index(np.abs(grads[name]).argmax(), p[name].shape)
        before, ends = p[name][at], []
        for step in (0.01, -0.01):
            p[name][at] = before + step
            ends.append(-plain().mean())
        p[name][at] = before
        assert np.isclose((ends[0] - ends[1]) / 0.02, grads[name][at], rtol=0.02), name


def test_chances_of_all_words_sum_to_one(spark):
    rows = [(k, f"v{k}") for k in range(9000)]
    out = scored_texts(documents(spark, [*rows, (9000, "v1"), (9001, "v1")])).filter("doc_id < 9000")
    assert 0.9 < out.agg(F.sum(F.exp("log_likelihood"))).first()[0] < 1.001
    assert side(10**8) > side(10**7) > side(10**6) > side(10**4)


def test_words_are_numbered_by_their_whole_hash():
    rng = np.random.default_rng(2)
    # Many hashes begin alike, and some words differ from a known one in the last bits only.
    known = np.unique(rng.integers(0, 1 << 20, 300, dtype=np.uint64) << np.uint64(32))
    asked = np.concatenate([known, known + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    number = {int(h): k for k, h in enumerate(known)}
    for hashes in (known, known[:0]):
        got = Vocabulary(hashes, np.arange(len(hashes)), 4096).numbered(asked)
        assert got.tolist() == [number[int(h)] if len(hashes) and int(h) in number else 4096 - SHARED + int(h) % SHARED for h in asked]


def test_tasks_send_their_networks_in_few_rows(spark):
    net = WindowNetwork.started(np.ones(4096))
    known = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), 4096)
    sent = trained_networks(documents(spark, [(k, "some words to learn") for k in range(40)]).repartition(4).select("text"), net, known, 1)
    weights = sum(part.size for part in net.parts.values())
    assert 0 < sent.count() <= 4 * (weights // 1000 + 1)


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(9)
    passages = [prose(rng, rng.randint(15, 50)) + "\x00é\n" for _ in range(5)]
    rows = [(k, "".join(rng.choice(passages) if rng.random() < 0.5 else prose(rng, rng.randint(1, 60)) for _ in range(rng.randrange(5))))
            for k in range(60)]
    rows += [(60, "a" * 450), (61, "ab" * 200), (62, rows[3][1]), (63, None), (64, passages[0] * 3)]
    seen, want = set(), {}
    for k, text in sorted(rows):
        body = (text or "").encode()
        out = np.zeros(len(body) + 1, bool)
        for p in range(len(body) - 99):
            if body[p:p + 100] in seen:
                out[p:p + 100] = True
            seen.add(body[p:p + 100])
        kept = bytes(b for b, gone in zip(body, out) if not gone)
        want[k] = (hashlib.sha256(kept).hexdigest(), int(out.sum()), int((np.diff(out.astype(int)) == 1).sum() + out[0]))
    rng.shuffle(rows)
    docs = documents(spark, rows, DOCS + ", row int, lo int").repartition(5)
    got = {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), r.n_removed, r.n_spans) for r in remove_repeats(docs).collect()}
    assert got == want
    twice = documents(spark, [(1, "b" * 99 + "c" * 50), (1, "b" * 99 + "c" * 50), (None, "c" * 120)])
    assert [r.n_removed for r in remove_repeats(twice).orderBy("doc_id").collect()] == [119, 0, 0]
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_boilerplate, remove_repeats, mix_sources, scored_texts])
def test_very_long_text(spark, operator):
    docs = documents(spark, [(1, prose(random.Random(1), 500_000)), (2, "short")])
    assert operator(docs).count() == 2
