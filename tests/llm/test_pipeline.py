"""The classifier on held-out texts, and the whole pipeline on a small corpus."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portolan.llm import site_quality
from tests.llm.rows import ODD, documents, prose


def labelled(spark):
    """Made-up rows: good prose, and texts with an insult or with noise. Site c is mostly bad."""
    rows = []
    for i in range(400):
        bad = i % 10 < (8 if i % 4 == 3 else 2)
        text = prose(i, 60)
        rows.append((i, f"{text} dreadful {prose(i + 999, 9)}" if bad and i % 2 else " ".join(w + "##" for w in text.split()) if bad else text, "abac"[i % 4], "x", not bad))
    rows += [(None, None, None, None, True), (900, "", "rare", None, None), (901, "", "rare", None, True), (901, "", "rare", None, False)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")


def test_held_out_documents(spark):
    rows = labelled(spark)
    found = site_quality.judge_documents(rows, rows.where("doc_id % 3 > 0").select("doc_id", "good"))
    assert found.count() == rows.count()
    held = found.join(rows.where("doc_id % 3 = 0 and doc_id < 400").select("doc_id", "good", "source"), "doc_id").toPandas()
    assert (held.kept == held.good).mean() > 0.93
    assert held[held.source == "c"].site_quality.mean() < 0.5 < held[held.source == "a"].site_quality.mean()
    assert found.where("quality is null or quality < 0 or quality > 1").count() == 0
    alone = site_quality.judge_documents(rows.withColumn("source", F.xxhash64("doc_id", "text")).where("doc_id < 400"), rows.select("doc_id", "good"))
    low, high = alone.agg(F.min("site_quality"), F.max("site_quality")).first()
    assert high - low < 1e-9  # a site's only document says nothing about its site
    none = site_quality.judge_documents(rows, rows.where("good").select("doc_id", "good"))
    assert none.where("kept").count() == rows.count()
    assert site_quality.judge_documents(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_stages(spark, tmp_root):
    texts = [*ODD, *(prose(i, 200) for i in range(12)), prose(3, 200) + " more", "too short", "SHOUTING " + prose(5, 60).upper()]
    documents(spark, texts, extra=True).write.parquet(f"{tmp_root}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, tmp_root).cache()
        assert docs.columns == columns
        kept[name] = {r["doc_id"] for r in docs.collect()}
    whole = {i for i, t in enumerate(texts) if isinstance(t, str) and t in {prose(i, 200) for i in range(12)}}
    assert whole <= kept["repeated passages"] and len(texts) - 1 not in kept["quality rules"]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_root).collect()} == kept["repeated passages"]
