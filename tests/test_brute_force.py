"""Jobs whose results SQL can't state, against plain loops over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.operators import answers, audit, documents, ml, retrieval
from portolan.operators.hybrid import hybrid_topk
from portolan.plans import model_jobs, project_jobs
from portolan.sources.tables import read_input


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_hybrid_search_equals_full_ranking(spark, folder, request, monkeypatch):
    from portolan.operators import hybrid

    monkeypatch.setattr(hybrid, "C_BLOCK", 40)
    root = request.getfixturevalue(folder)
    questions, chunks = read_input(spark, root, "questions"), read_input(spark, root, "chunk_embeddings")
    found = defaultdict(list)
    for r in hybrid_topk(questions, chunks).orderBy("question_id", "rank").collect():
        found[r["question_id"]].append((r["rank"], r["chunk_id"], r["keyword_rank"], r["vector_rank"]))

    rows = chunks.collect()
    words = lambda text: re.findall(r"[^\W_]+", text.lower())
    texts = {r["chunk_id"]: Counter(words(f"[Project {r['project_id']}] {r['text']}")) for r in rows}
    df, mean = Counter(w for t in texts.values() for w in t), np.mean([t.total() for t in texts.values()])
    vectors = {r["chunk_id"]: np.array(r["embedding"], float) for r in rows if r["embedding"] and any(r["embedding"])}
    expected = {}
    for q in {r["question_id"]: r for r in questions.collect() if r["question"].strip()}.values():
        own = {w for w in words(q["question"]) if w in df}
        keyword = {c: round(sum(math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * t[w] / (t[w] + 0.3 + 0.9 * t.total() / mean) for w in own), 9)
                   for c, t in texts.items()}
        v = np.array(q["embedding"] or [], float)
        cosine = {c: round(float(v @ x / np.linalg.norm(v) / np.linalg.norm(x)), 12) for c, x in vectors.items() if len(v) == len(x) and v.any()}
        ranks = [{c: i for i, c in enumerate(sorted((c for c in s if s[c] > low), key=lambda c: (-s[c], c)), 1)} for s, low in ((keyword, 0), (cosine, -9))]
        fused = {c: sum(1 / (60 + r[c]) for r in ranks if c in r) for c in {*ranks[0], *ranks[1]}}
        best = sorted(fused, key=lambda c: (-fused[c], c))[: q["k"] or 5]
        if best:
            expected[q["question_id"]] = [(i, c, ranks[0].get(c), ranks[1].get(c)) for i, c in enumerate(best, 1)]
    assert found == expected


def test_chunks_get_the_version_of_their_time(spark, sf001):
    chunks, history = read_input(spark, sf001, "chunk_embeddings"), project_jobs.build_project_history(spark, sf001).collect()
    versions = defaultdict(list)
    for h in sorted(history, key=lambda h: h["version"]):
        versions[h["project_id"]].append(h)
    found = documents.link_chunks_as_embedded(chunks, project_jobs.build_project_history(spark, sf001)).collect()
    assert len(found) == chunks.count()
    for r in found:
        own = versions.get(r["project_id"], [])
        last = ([h for h in own if h["valid_from"] <= r["embedded_at"]] or own[:1] or [None])[-1]
        assert r["version"] == (last and last["version"]) and r["status"] == (last and last["status"])
        assert r["changed_since"] == (None if last is None else last["version"] < len(own))


def test_calibrated_chances(spark):
    """Made-up scores: the fit may not fall, and open projects lie between tested ones."""
    tested = [("a", 0, 0.1), ("b", 1, 0.2), ("c", 0, 0.3), ("d", 0, 0.3), ("e", 1, 0.5), ("f", 1, 0.9)]
    rows = spark.createDataFrame(tested + [("x", None, 0.4), ("y", None, 0.05), ("z", None, 0.95)], "project_id string, label int, p_raw double")
    found = {r["project_id"]: r["p_closed"] for r in ml.calibrated(rows.where("label is not null"), rows).collect()}
    third = pytest.approx(1 / 3)
    assert found == {"a": 0, "b": third, "c": third, "d": third, "e": 1, "f": 1, "x": pytest.approx(2 / 3), "y": 0, "z": 1}
    assert ml.calibrated(rows.limit(0), rows).where("p_closed is not null").count() == 0


def test_text_columns_that_give_the_label_away(spark):
    """Made-up rows: one column copies the label, one is unique, one is mostly noise."""
    rows = [(f"P{i:04}", int(i % 3 > 0), "yes" if i % 3 else None, f"name {i}", "ab"[i * 7919 % 11 % 2]) for i in range(400)]
    table = spark.createDataFrame(rows, "id string, label int, copy string, name string, noise string")
    found = {r["feature"]: r for r in ml.text_leakage_screen(table, "id", ("id", "copy", "name", "noise")).collect()}
    assert [f for f, r in found.items() if r["flagged"]] == ["copy"] and found["copy"]["auc"] == 1 and found["copy"]["n_values"] == 2
    assert found["name"]["auc"] == found["id"]["auc"] == 0.5 and found["id"]["n_values"] == 400

    folds, score = defaultdict(int), {}
    for i, (_, label, *_, noise) in enumerate(rows):
        score[i] = (noise, folds[label] % 5, label)
        folds[label] += 1
    values = [np.mean([z for x, y, z in score.values() if x == n and y != f]) for n, f, _ in score.values()]
    pairs = [(values[i], values[j]) for i in score for j in score if score[i][2] > score[j][2]]
    assert found["noise"]["auc"] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a, b in pairs]))


def test_statement_patterns(spark, sf001):
    cases = {
        "SELECT *  FROM t WHERE a IN (1, 2.5 ,'x''y')\n": "select * from t where a in (?)", "x1 = 1.2.3 and é2": "x1 = 1.2.3 and é?",
        "f('a' , b, 3)": "f(? , b, ?)", "don't 5": "don't ?", "'a' 'b'": "? ?", "?,?,c": "?,c", None: None, "-- Note 7\nÉ": "-- note ? É",
        "IN (" + ",".join(["'v''w'"] * 20_000) + ")": "in (?)"}
    found = spark.createDataFrame([(k, v) for k, v in cases.items()], "a string, b string").select(audit.statement_pattern(F.col("a")), "b").collect()
    assert all(x == y for x, y in found)
    queries = read_input(spark, sf001, "query_history")
    assert audit.statement_patterns(queries).agg(F.sum("n_statements")).first()[0] == queries.count()


def test_regressions_between_runs(spark):
    """Made-up judge replies of three runs."""
    judge = lambda a, b: f'{{"relevance": {a}, "correctness": {b}, "rationale": "r"}}'
    rows = [(1, 7, "one", judge(5, 5), "2026-01-01"), (2, 7, "two", judge(1, 1), "2026-02-01"), (3, 7, "two", judge(5, 3), "2026-02-02"),
            (4, 7, "three", "no scores", "2026-03-01"), (5, 7, "four", judge(5, 4), "2026-04-01"), (6, 8, "two", judge(2, 2), "2026-02-01")]
    table = spark.createDataFrame(rows, "reply_id long, question_id long, run_name string, reply string, requested_at string").withColumn("kind", F.lit("judge"))
    found = answers.evaluation_regressions(table).orderBy("run_name").collect()
    assert [tuple(r) for r in found] == [(7, "four", "two", 0, 1, False), (7, "two", "one", 0, -2, True)]


def test_vectors_from_text(spark):
    texts = ["[3, 4.0]", " [ 3e0 ,\n4 ] ", "[0,0]", "[]", "[1,null]", "[NaN]", "[1e999]", "__import__('os')", "[1,2", '["1"]', "[[1]]", None]
    found = [r[0] for r in retrieval.parse_vectors(spark.createDataFrame([(t,) for t in texts], "embedding string").coalesce(1)).collect()]
    assert found[:2] == [[pytest.approx(0.6), pytest.approx(0.8)]] * 2 and found[2:4] == [[0, 0], []] and found[4:] == [None] * 8


def test_explained_scores(spark, sf0001):
    small = {"n_trees": 5, "max_depth": 4}
    rows = model_jobs.explain_project_scores(spark, sf0001, small).collect()
    scores = {r["project_id"]: r["p_closed"] for r in model_jobs.score_projects_batch(spark, sf0001, small).collect()}
    own = defaultdict(list)
    for r in rows:
        own[r["project_id"]].append(r)
        assert r["p_closed"] == scores[r["project_id"]] and r["effect"] == r["p_closed"] - r["p_baseline"]
        assert r["effect"] == 0 or not r["at_baseline"]
    assert own.keys() == scores.keys()
    for features in own.values():
        assert [r["rank"] for r in sorted(features, key=lambda r: (r["effect"], r["feature"]))] == [1, 2, 3, 4]
