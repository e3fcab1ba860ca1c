"""Components of near-duplicates against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from portolan.llm.links import components
from portolan.llm.near_duplicates import keep_one_of_each, near_duplicates, spanning_links
from tests.llm.rows import ODD, documents, prose


def brute(rows, width, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def edited(text, n, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent", "block"), [(2, 80, 1000), (5, 80, 2)])
def test_components_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr("portolan.llm.near_duplicates.BLOCK", block)
    texts = [t for t in ODD if not isinstance(t, tuple)]
    texts += [prose(50 + i, 150) for i in range(15)]
    texts += [edited(prose(50 + i % 5, 150), i % 12, i) for i in range(90)]  # families with links of every strength
    texts += ["a b", "A B", "a b c d e f", "a b c d e f g", "b a"]
    random.Random(3).shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    found = near_duplicates(documents(spark, rows, extra=True), width, percent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute(rows, width, percent)
    kept = keep_one_of_each(documents(spark, rows, extra=True), width, percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in found if r["kept"])


def test_repeated_missing_and_no_rows(spark):
    text = prose(1, 80)
    docs = documents(spark, [(4, text), (4, text), (9, text), (None, text), (None, None), (5, None), (6, "")], extra=True)
    found = sorted(map(str, map(tuple, near_duplicates(docs).collect())))
    assert found == sorted(map(str, [(4, 76, 4, True)] * 2 + [(9, 76, 4, False), (None, 76, None, True), (None, 0, None, True), (5, 0, 5, True), (6, 0, 6, True)]))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["4", "5", "6", "None", "None"]
    assert near_duplicates(docs.limit(0)).count() == keep_one_of_each(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b, c, d = (prose(i, 80) for i in range(4))
    near_a, near_d = edited(a, 1, 0), edited(d, 1, 0)
    rows = [(1, a), (4, near_a), (4, b), (5, c), (5, d), (5, ""), (6, near_d), (7, d), (7, near_d), (3, "x y"), (3, "X  y")]
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_each(documents(spark, rows, extra=True)).collect()]
    assert sorted(k for k in kept if k[0] != 3) == sorted([(1, a), (4, b), (5, c), (5, d), (5, "")])
    assert [k[0] for k in kept].count(3) == 1
    found = near_duplicates(documents(spark, rows)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == sorted(
        [(1, 1, True), (4, 1, False), (4, 4, True), *[(5, 5, True)] * 3, (6, 5, False), *[(7, 5, False)] * 2, *[(3, 3, True)] * 2])


def test_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 90)] + [(95, 96), (96, 95), (97, 97)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 1 for i in range(2, 90)}, 96: 95}


def test_few_links_join_the_same_nodes():
    rng = np.random.default_rng(1)
    for density in (0, 0.01, 0.03, 0.5, 1):
        left, right = np.arange(0, 40), np.arange(20, 90)  # some nodes stand on both sides
        linked = rng.random((40, 70)) < density

        def groups(pairs):
            root = {n: n for n in range(90)}
            for a, b in pairs:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
            return root

        found = list(zip(*(side.tolist() for side in spanning_links(linked, left, right))))
        assert groups(found) == groups((left[x], right[y]) for x, y in np.argwhere(linked))
        assert len(found) <= 40 + 70
