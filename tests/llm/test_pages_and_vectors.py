"""Page and embedding operators against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from intakeops.llm import embedding_dedup
from intakeops.llm.embedding_dedup import cover_tree, linked_vectors, near_pairs, unit
from intakeops.llm.html_text import extract_text, visible_text
from intakeops.llm.url_filter import judged_urls, split_words


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<head><title>no</title><style>p{}</style></head><body>yes<script>if (a<b) '</p>'</script>", "yes"),
    ("<div>a<div hidden>b</div><span style='display: none'>c</span> d</div>", "a d"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  3. x\n  4. y\n- c"),
    ("<table><tr><th>Name<th>n<tr><td>long name<td>1</table>after", "Name       n\nlong name  1\nafter"),
    ("<table><tr><td>a<br>b<td>c</table>", "a  c\nb"), ("<pre>a\n  b</pre>", "a\n  b"), ("x<!-- <p>no</p> -->y", "xy"),
    ("<p>it's <a title=\"x > y\">here</a></p>", "it's here"), ("a < b and <b>c", "a < b and c"), ("<table>loose<tr><td>x</table>", "loose\nx"),
    ("<table><tr><td rowspan=2>aa<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>wide cell here<td>f</table>",
     "aa  b           c\n    dd          e\nwide cell here  f"),
    ("<div style='visibility: hidden'>no <b style='visibility: visible'>yes</b></div>", "yes"),
    ("<svg><title>t</title><defs/><text>one</text><text>two</text></svg>", "one\ntwo"), ("<object data=x>instead</object>", "instead"),
    ("pick <select><option>a<option>b</select> now", "pick\na\nb\nnow"), ("<div>" * 300 + "<ul><li>one<li>two</ul><p>x<p>y", "- one\n- two\n\nx\n\ny"),
    ("<h1>T</h1>text</p></div>more", "T\n\ntextmore"), ("<p>a <b> b </b> c", "a b c"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_deep_and_broken_pages():
    assert visible_text("<div>" * 50_000 + "deep") == "deep"
    assert visible_text("<ul><li>a" * 2000).count("- a") == 2000
    assert visible_text("<table><tr><td>a<td>b<br>" * 500).count("a") == 500
    assert visible_text("<a href=\"x>" * 300 + "end").endswith("end") or visible_text("<a href=\"x>" * 300 + "end") == ""
    rng = random.Random(1)
    pieces = ["<", ">", "</", "table", "<td>", "<tr>", "<li>", "<ul>", "</ul>", "text", "\"", "'", "=", "<!--", "-->", "<p ", "&amp", " "]
    for _ in range(300):
        visible_text("".join(rng.choices(pieces, k=60)))


def test_extraction_keeps_all_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (1, "u", "<p>a", "old"), (None, None, None, None)], "page_id int, url string, html string, text string")
    out = extract_text(pages)
    assert out.columns == ["page_id", "url", "html", "text"]
    assert sorted(r.text for r in out.collect()) == ["", "a", "a"]
    assert extract_text(pages.limit(0)).count() == 0


def test_words_are_split_at_the_likeliest_places():
    known = {"free": 50, "bets": 10, "re": 40, "the": 900, "rapist": 1, "therapist": 3}
    assert split_words("freebets", known, 1000) == ["free", "bets"]
    assert split_words("therapist", known, 1000) == ["therapist"]
    best = max((sum(math.log(known.get(w, 1) / 1000 if w in known else 10.0 ** (1 - len(w)) / 1000) for w in cut), cut)
               for n in range(9) for at in itertools.combinations(range(1, 8), n)
               for cut in [["refreqxe"[a:b] for a, b in zip((0, *at), (*at, 8))]])
    assert split_words("refreqxe", known, 1000) == best[1]


def test_rules_and_learned_verdicts(spark):
    urls = [("http://Shop.Example.NET/en/1?q", "example.net/en/", "allow"), ("http://x.net/a", "net/", "block"), ("http://x.net", None, "allow"),
            ("http://m.example.com/de/", "example.com/de/", "block"), ("http://a.org/fr/x#y", "org/fr/", "allow"), ("http://notexample.com/de/1", None, "allow"),
            ("http://bestcasino.example.com/en/", None, "block"), ("no scheme", None, "allow"), (None, None, "allow"), ("http://", None, "allow")]
    urls += [(f"http://garden{k}.example.com/plants/{k}", None, "allow") for k in range(30)]
    pages = spark.createDataFrame([(k, u, "best garden plants <b>example</b>", "x") for k, (u, *_) in enumerate(urls)],
                                  "page_id int, url string, html string, host string")
    got = {r.page_id: r for r in judged_urls(pages).collect()}
    assert [(got[k].rule, got[k].verdict) for k in range(len(urls))] == [(r, v) for _, r, v in urls]
    assert (got[0].host, got[0].path) == ("shop.example.net", "/en/1") and (got[7].host, got[8].path) == ("", "")
    assert judged_urls(pages.limit(0)).count() == 0


def clouds(rng, n, dims=8):
    centres = rng.normal(size=(5, dims))
    return (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, dims)) * rng.choice([0.05, 0.3, 2], (n, 1))).astype(np.float32)


def test_tree_pairs_are_exact():
    rng = np.random.default_rng(1)
    a, b = (unit(clouds(rng, n)).astype(np.float32) for n in (300, 200))
    (order_a, tree_a), (order_b, tree_b) = cover_tree(a), cover_tree(b)
    a, b = a[order_a], b[order_b]
    i, j = near_pairs(a, tree_a, b, tree_b, 0.3)
    apart = np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))
    found = np.zeros(apart.shape, bool)
    found[i, j] = True
    assert found[apart <= 0.3].all() and not found[apart > 0.302].any()


@pytest.mark.parametrize("block", [40, 2048])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    v = clouds(rng, 250)
    rows = [(k, [float(x) for x in x], 1) for k, x in enumerate(v)] + [(300 + k, [float(x) for x in v[0]], 1) for k in range(30)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [1.0, None] * 4, 1), (404, [], 1), (405, [1.0] * 3, 1),
           (406, [float("inf")] * 8, 1), (407, [2.0] * 3, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in linked_vectors(frame).collect()}
    x = unit(np.array([r[1] for r in rows]))
    link = x @ x.T >= 0.95
    np.fill_diagonal(link, False)
    ids = [r[0] for r in rows]
    low = np.array(ids)
    while (new := np.minimum(low, np.where(link, low, 10**6).min(1))).tolist() != low.tolist():
        low = new
    assert [got[k].n_links for k in ids] == link.sum(1).tolist()
    assert [got[k].component_id for k in ids] == low.tolist()
    assert all(got[k].kept == (k == got[k].component_id) for k in got)
    assert [got[k].n_links for k in range(400, 408)] == [0, 0, 0, 0, 0, 1, 0, 1] and got[407].component_id == 405
    assert linked_vectors(frame.limit(0)).count() == 0 and linked_vectors(frame.filter(F.col("vec_id") == 401)).count() == 1


def test_words_that_keep_company_with_unwanted_ones_count_against_an_address(spark):
    urls = [f"http://jackpotcasino{k}.com/play" for k in range(30)] + [f"http://garden{k}.com/plants" for k in range(60)]
    urls += ["http://jackpotworld.com/", "http://gardenworld.com/"]
    pages = spark.createDataFrame([(k, u, "jackpot casino garden plants world play") for k, u in enumerate(urls)], "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in judged_urls(pages).collect()}
    assert (got[90], got[91]) == ("block", "allow")
