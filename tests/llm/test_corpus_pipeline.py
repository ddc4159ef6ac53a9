"""The corpus pipeline over the test tables, stage by stage."""

from __future__ import annotations

import os

import pytest
from intake_support import data_root
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_narrow_the_corpus_and_keep_its_columns(spark, folder):
    source = os.path.join(data_root(), folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert counts[1] == counts[2] > counts[3]  # lines go, not documents; copies go
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert set(columns) <= set(mix.columns) and mix.count() > 0


def test_columns_named_like_working_ones_keep_their_values(spark):
    source = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    names = ["score", "predicted", "lines_removed", "meta.url"]
    out = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:2]:
        out = stage(spark, out, source)
        assert out.columns == [*docs.columns, *names]
    rows = out.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert corpus_pipeline.remove_shared_lines(spark, corpus_pipeline.keep_good(spark, docs.limit(0), source), source).count() == 0
