"""Tables kept up to date in steps equal those built at once, and model calls are never repeated."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from portolan.backends.models import ExtractiveAnswerer, HashingEmbedder
from portolan.operators import answers, documents, projects
from portolan.operators.ledger import CallLedger
from portolan.plans import document_jobs, gold_upkeep, project_jobs
from portolan.sources.tables import read_input
from tests.compare import same_rows


@pytest.mark.parametrize("batches", [1, 4])
def test_gold_and_features_equal_a_rebuild(spark, sf001, tmp_root, batches):
    api = read_input(spark, sf001, "api_pages")
    gold = gold_upkeep.upsert_gold(spark, api, tmp_root, batches)
    silver = project_jobs.silver(spark, sf001)
    assert same_rows(gold.collect(), projects.commitments_by_sector(silver).collect())
    state = gold_upkeep.GoldState(spark, tmp_root)
    features = projects.build_features(silver)
    assert same_rows(state.read("ml.project_features").select(features.columns).collect(), features.collect())
    before = dict(state.tables)
    gold_upkeep.upsert_gold(spark, api, tmp_root)
    assert gold_upkeep.GoldState(spark, tmp_root).tables == before


def test_replaced_amounts_leave_no_trace(spark):
    """Made-up silver rows, one with an amount beyond fixed-point numbers that is later corrected."""
    schema = "region string, primary_sector string, commitment_usd double, sign int"
    first = gold_upkeep._signed_sums(spark.createDataFrame([("a", None, 1e40, 1), ("a", None, 5.25, 1), ("b", "x", None, 1)], schema))
    empty = first.limit(0).withColumn("large_total", F.lit(None).cast("double"))
    silver = spark.createDataFrame([("a", None, 1e40), ("a", None, 5.25), ("b", "x", None)], schema[:-10])
    gold = gold_upkeep.GoldState._add(empty, first, silver)
    assert {r["region"]: r["large_total"] for r in gold.collect()} == {"a": 1e40, "b": None}
    assert projects.commitments_by_sector(silver).where("region = 'a'").first()["total_commitment_usd"] == 1e40
    change = gold_upkeep._signed_sums(spark.createDataFrame([("a", None, 1e40, -1), ("a", None, 2.5, 1), ("b", "x", None, -1)], schema))
    gold = gold_upkeep.GoldState._add(gold, change, silver.where("commitment_usd < 9"))
    assert [(r["region"], float(r["total"]), r["n_large"], r["large_total"]) for r in gold.collect()] == [("a", 7.75, 0, None)]


class Unsteady(ExtractiveAnswerer):
    """Fails for some prompts until ``mended``."""

    def __init__(self, mended: bool):
        super().__init__("unsteady-v1")
        self.mended = mended

    def __call__(self, prompts):
        if not self.mended and len(prompts[0]) % 3 == 0:
            raise TimeoutError("made up for the test")
        return ["reply to " + p for p in prompts]


def test_calls_are_paid_for_once(spark, tmp_root):
    prompts = spark.createDataFrame([("p" * (i % 20 + 1),) for i in range(50)] + [(None,)], "prompt string").repartition(3)
    ledger = CallLedger(spark, f"{tmp_root}/calls")
    first = ledger.replies(prompts, Unsteady(False)).collect()
    assert len(first) == 20 and sum(r["n_questions"] for r in first) == 50
    assert {r["n_calls"] for r in first} == {1} and sum(r["reply"] is None for r in first) == 6
    assert all((r["reply"] is None) == (r["error"] == "TimeoutError: made up for the test") for r in first)
    with open(f"{tmp_root}/calls/cut-short", "w") as log:
        log.write('{"model": "unsteady-v1", "prompt_sha')
    second = ledger.replies(prompts, Unsteady(True)).collect()
    assert all(r["error"] is None and r["n_calls"] == 1 + (f["reply"] is None) for f, r in zip(
        sorted(first, key=lambda r: r["prompt_sha256"]), sorted(second, key=lambda r: r["prompt_sha256"])))
    assert ledger.replies(prompts, ExtractiveAnswerer("other")).agg(F.sum("n_calls")).first()[0] == 20


class Counting(HashingEmbedder):
    """Writes down every text it is sent, and fails on batches with the word ``broken``."""

    def __init__(self, path: str):
        super().__init__("counting-v1", 8)
        self.path = path

    def __call__(self, texts):
        with open(self.path, "a") as log:
            log.writelines(f"{t}\n" for t in texts)
        if any("broken" in t for t in texts):
            raise ValueError("made up for the test")
        return super().__call__(texts)


def test_failed_texts_are_not_sent_again(spark, tmp_root):
    texts = [f"text {i % 150}" for i in range(300)] + ["broken"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(1)
    found = answers.embed_texts(rows, Counting(f"{tmp_root}/sent")).collect()
    sent = open(f"{tmp_root}/sent").read().splitlines()
    assert sorted(sent) == sorted(set(texts))
    missing = {r["text"] for r in found if r["embedding"] is None}
    assert "broken" in missing and len(missing) <= answers.EMBED_BATCH and len(found) == 301


def test_stable_chunks(spark, sf001):
    texts = document_jobs.texts(spark, sf001)
    chunks = documents.stable_chunks(texts)
    rows = chunks.orderBy("doc_id", "chunk_index").collect()
    assert rows and len({r["chunk_id"] for r in rows}) == len(rows)
    whole = {}
    for r, after in zip(rows, [*rows[1:], None]):
        own = r["text"][min(200, r["start"]) :]
        assert r["start"] == len(whole.get(r["doc_id"], "")) and len(own) <= 1300
        assert len(own) >= 500 or after is None or after["doc_id"] != r["doc_id"]
        whole[r["doc_id"]] = whole.get(r["doc_id"], "") + own
    expected = documents.chunk_text(texts, 10**9, 0).collect()
    assert whole == {r["doc_id"]: r["text"] for r in expected}

    rng = random.Random(3)
    words = [[f"w{rng.randrange(9999)}" for _ in range(6000)] for _ in range(20)]
    pairs = [(f"d{i}", "p", ("A new sentence comes first. " if new else "") + " ".join(w)) for new in (0, 1) for i, w in enumerate(words)]
    before, now = (documents.stable_chunks(spark.createDataFrame(p, "doc_id string, project_id string, text string")).select("chunk_id", "text")
                   for p in (pairs[:20], pairs[20:]))
    assert before.intersect(now).count() > 0.9 * before.count()


def test_every_character_is_lowered_alone(spark):
    from portolan.functions.text import normalize_question

    rows = spark.createDataFrame([("ΟΔΟΣ  İX",)], "q string").select(normalize_question(F.col("q")))
    assert rows.first()[0] == "οδοσ ix"
