"""Judging page addresses by rules and, where none fits, by the words in them.

Site names run words together.  Each run of letters in an address is split into
the likeliest sequence of words by a unigram model with the Viterbi method; word
counts come from all pages.  Multinomial naive Bayes then weighs the words of
host and path.  It learns from the addresses themselves: those with a word from
a short list of unwanted terms stand for unwanted ones, so it also picks up the
words that keep them company.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.llm.frames import saved, table

#: (verdict, host, path): a rule fits the host and its subdomains where the path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Words that mark an address as unwanted.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "lottery", "pill", "pills", "poker", "porn",
            "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
LONGEST_WORD = 24
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with ASCII capitals made small, and path; both empty for null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def letter_runs(text: Column) -> Column:
    """The runs of ASCII letters in a text, made small."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit("([a-z]+)"), 1)


def split_words(run: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``run``; unknown words get rarer tenfold with every letter."""
    best, back = [0.0], [0]
    for end in range(1, len(run) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = run[start:end]
            odds = known[word] / total if word in known else 10.0 ** (1 - len(word)) / total
            options.append((best[start] + math.log(odds), start))
        score, start = max(options)
        best.append(score)
        back.append(start)
    found, end = [], len(run)
    while end:
        found.append(run[back[end]:end])
        end = back[end]
    return found[::-1]


def segmented(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """(run, words) for distinct letter runs, with word counts from the column ``text`` of ``texts``."""
    at = F.sequence(F.lit(1), F.length("run"))
    pieces = runs.select("run", F.explode(at).alias("start")).select(
        "run", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("run") - F.col("start") + 1)),
                                     lambda n: F.substring("run", F.col("start"), n))).alias("word")).distinct()
    counts = saved(texts.select(F.explode(letter_runs(F.col("text"))).alias("word")).groupBy("word").count(), "word-counts")
    total = int(counts.agg(F.sum("count")).first()[0] or 0) + 1
    listed = F.when(F.col("word").isin(*UNWANTED), 1 + total // 10_000)
    known = (pieces.join(counts, "word", "left").withColumn("n", F.greatest("count", listed)).filter("n is not null")
             .groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known")))

    @F.arrow_udf("array<string>")
    def words_of(run: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([split_words(r, dict(k or ()), total) for r, k in zip(run.to_pylist(), known.to_pylist())],
                        pa.list_(pa.string()))

    return runs.join(known, "run", "left").select("run", words_of("run", "known").alias("words"))


def word_odds(addresses: DataFrame) -> DataFrame:
    """Per word of the addresses (words, unwanted, n), the log odds that naive Bayes gives it; null is the prior's row."""
    bad, good = F.sum(F.when(F.col("unwanted"), F.col("n")).otherwise(0)), F.sum(F.when(~F.col("unwanted"), F.col("n")).otherwise(0))
    counts = saved(addresses.select("unwanted", "n", F.explode("words").alias("word")).groupBy("word").agg(
        bad.alias("bad"), good.alias("good")), "address-words")
    all_bad, all_good, kinds = (x or 0 for x in counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    odds = counts.select("word", (F.log((F.col("bad") + 1) / (all_bad + kinds))
                                  - F.log((F.col("good") + 1) / (all_good + kinds))).alias("odds"))
    prior = addresses.agg(bad.alias("bad"), good.alias("good")).select(
        F.lit(None).cast("string").alias("word"), F.log((F.coalesce("bad", F.lit(0)) + 1) / (F.coalesce("good", F.lit(0)) + 1)).alias("odds"))
    return odds.unionByName(prior)


def judged_urls(pages: DataFrame, url: str = "url", text: str = "html", key: str = "page_id",
                rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """One row per page: key, host, path, rule and verdict (allow or block), and the odds behind it.

    The longest fitting rule decides; else naive Bayes does, and ``odds`` above 0
    mean block.  An address without words gets the prior's verdict, which is
    allow unless most addresses are unwanted.  Word counts come from ``text``,
    null counting as empty.  Rows that repeat a key are judged one by one.
    """
    host, path = host_and_path(pages[url])
    rows = pages.select(pages[key].alias("key"), host.alias("host"), path.alias("path"))
    addresses = saved(rows.groupBy("host", "path").agg(F.count("*").alias("n"))
                      .withColumn("runs", F.concat(letter_runs(F.col("host")), letter_runs(F.col("path"))))
                      .withColumn("id", F.xxhash64("host", "path")), "addresses")
    runs = addresses.select("id", "n", F.explode("runs").alias("run"))
    words = saved(segmented(runs.select("run").distinct(), pages.select(pages[text].alias("text"))), "address-runs")
    spread = saved(runs.join(words, "run").groupBy("id", "n").agg(F.flatten(F.collect_list("words")).alias("words"))
                   .withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))), "address-segments")
    odds = saved(word_odds(spread), "word-odds")
    prior = odds.filter("word is null").first()["odds"]
    scores = (spread.select("id", F.explode("words").alias("word")).join(odds, "word")
              .groupBy("id").agg((F.sum("odds") + prior).alias("odds")).withColumnRenamed("id", "of"))
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("id", F.xxhash64("host", "path"))
    rows = rows.join(scores, F.col("id") == F.col("of"), "left").withColumn("odds", F.coalesce("odds", F.lit(prior)))
    learned = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return rows.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", learned).alias("verdict"), "odds")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address may be crawled."""
    return judged_urls(table(spark, folder, "pages"))
