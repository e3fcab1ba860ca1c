"""Cosine top-k against a NumPy brute force, with ties, zero vectors and odd lengths."""

from __future__ import annotations

import numpy as np

from portolan.operators import hybrid, retrieval


def brute_force(questions, chunks):
    out = {}
    for qid, k, q in questions:
        q = np.asarray(q, dtype=np.float64)
        scored = []
        for cid, _, c in chunks:
            c = np.asarray(c, dtype=np.float64)
            if len(c) != len(q) or not np.linalg.norm(c) or not np.linalg.norm(q):
                continue
            scored.append((-(q @ c) / (np.linalg.norm(q) * np.linalg.norm(c)), cid))
        out[qid] = [cid for _, cid in sorted(scored)[:k]]
    return out


def test_topk_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 16)).astype(np.float32)
    chunks = [(f"c{i:03d}", "P", base[i].tolist()) for i in range(40)]
    chunks += [("c900", "P", base[3].tolist()), ("c901", "P", base[3].tolist())]  # exact ties
    chunks += [("zero", "P", [0.0] * 16), ("short", "P", [1.0] * 8)]
    questions = [(1, 5, base[3].tolist()), (2, 3, rng.normal(size=16).tolist()), (3, 60, base[10].tolist()),
                 (4, 5, [0.0] * 16)]
    qdf = spark.createDataFrame(questions, "question_id long, k int, embedding array<float>")
    cdf = spark.createDataFrame(chunks, "chunk_id string, project_id string, embedding array<float>")
    expected = brute_force(questions, chunks)
    for blocks in [(1, 1), (2, 3)]:
        hits = retrieval.cosine_topk(qdf, cdf, q_blocks=blocks[0], c_blocks=blocks[1]).collect()
        got = {}
        for h in sorted(hits, key=lambda h: (h["question_id"], h["rank"])):
            got.setdefault(h["question_id"], []).append(h["chunk_id"])
        assert got.get(1) == expected[1]
        assert got[1][:3] == ["c003", "c900", "c901"]
        assert got.get(2) == expected[2]
        assert len(got[3]) == 42 and got[3] == expected[3]
        assert 4 not in got
    approx = retrieval.approx_cosine_topk(qdf, cdf).collect()
    top1 = {h["question_id"]: h["chunk_id"] for h in approx if h["rank"] == 1}
    assert top1[1] == "c003" and top1[3] == expected[3][0]


def test_scoped_topk_matches_brute_force_per_scope(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(30, 8)).astype(np.float32)
    # Scope "a" holds most chunks (a hot scope); "c" has a question but no chunks.
    scopes = ["a"] * 20 + ["b"] * 10
    chunks = [(f"c{i:03d}", "P", base[i].tolist(), scopes[i]) for i in range(30)]
    questions = [(1, 4, base[2].tolist(), "a"), (2, 4, base[2].tolist(), "b"), (3, 15, base[25].tolist(), "b"),
                 (4, 3, base[0].tolist(), "c")]
    qdf = spark.createDataFrame(questions, "question_id long, k int, embedding array<float>, scope string")
    cdf = spark.createDataFrame(chunks, "chunk_id string, project_id string, embedding array<float>, scope string")
    for blocks in [(1, 1), (2, 3)]:
        hits = retrieval.cosine_topk(qdf, cdf, q_blocks=blocks[0], c_blocks=blocks[1], scope="scope").collect()
        got = {}
        for h in sorted(hits, key=lambda h: (h["question_id"], h["rank"])):
            got.setdefault(h["question_id"], []).append(h["chunk_id"])
        for qid, k, q, sc in questions:
            expected = brute_force([(qid, k, q)], [(c, p, v) for c, p, v, s in chunks if s == sc])
            assert got.get(qid, []) == expected[qid]
        assert len(got[3]) == 10 and 4 not in got


def test_pairs_of_blocks_do_not_copy_the_tables(spark):
    """Rows are shuffled once, not once for every block that they meet."""
    vector = "transform(sequence(1, 8), i -> cast(hash(id, i) as float))"
    questions = spark.range(30).selectExpr("id as question_id", "'which roads were built' as question", "5 as k", f"{vector} as embedding")
    chunks = spark.range(50).selectExpr("cast(id as string) as chunk_id", "'P1' as project_id", "'roads were built' as text", f"{vector} as embedding")
    for hits in (retrieval.cosine_topk(questions, chunks.drop("text"), q_blocks=3, c_blocks=4), hybrid.hybrid_topk(questions, chunks)):
        plan = hits._jdf.queryExecution().toString()
        assert "CartesianProduct" in plan and "explode" not in plan
        assert hits.count() == 150


def test_copies_of_a_vector_in_several_blocks_tie(spark):
    """One vector under many ids: the smallest ids win, whichever blocks they are in."""
    rng = np.random.default_rng(3)
    same, others = rng.normal(size=33).astype(np.float32).tolist(), rng.normal(size=(40, 33)).astype(np.float32).tolist()
    chunks = [(f"s{i:03}", "P", same) for i in range(60)] + [(f"o{i:03}", "P", v) for i, v in enumerate(others)]
    cdf = spark.createDataFrame(chunks, "chunk_id string, project_id string, embedding array<float>")
    qdf = spark.createDataFrame([(i, 7, v) for i, v in enumerate([same, *others[:5]])], "question_id long, k int, embedding array<float>")
    hits = retrieval.cosine_topk(qdf, cdf, q_blocks=2, c_blocks=11).where("question_id = 0").orderBy("rank").collect()
    assert [h["chunk_id"] for h in hits] == [f"s{i:03}" for i in range(7)] and len({h["score"] for h in hits}) == 1
