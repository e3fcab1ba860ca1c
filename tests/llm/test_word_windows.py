"""Removed words against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from portolan.llm import word_windows as ww
from tests.llm.rows import ODD, documents, prose


def brute(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bytes]]:
    first, texts = {}, {i: (t or "").encode().split() for i, t in rows}
    for doc_id in sorted(texts, reverse=True):
        for i in range(len(texts[doc_id]) - 49):
            first[tuple(texts[doc_id][i : i + 50])] = doc_id
    found = {}
    for doc_id, own in texts.items():
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] < doc_id for j in range(i, i + 50)}
        found[doc_id] = len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone)
    return found


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    texts = [t for t in ODD if not isinstance(t, tuple)]
    passage, family = prose(70, 400).split(), prose(71, 700).split()
    for i in range(90):  # stretches of one passage at any distance from the start, from just too short to long
        low, n = rng.randrange(300), rng.choice([48, 49, 50, 51, 60, 80, 81, 130])
        texts.append(" ".join([*prose(1000 + i, rng.randrange(70)).split(), *passage[low : low + n], *prose(2000 + i, rng.randrange(40)).split()]))
    for i in range(40):  # copies with changed words
        copy = list(family)
        for _ in range(i % 9):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(3)}"
        texts.append(" ".join(copy))
    texts += ["again " * 200, "again " * 120, "two words " * 90, " ".join(passage * 2), " ".join(passage[:50]), " ".join(passage[:49])]
    rng.shuffle(texts)
    return [(5 * i, t) for i, t in enumerate(texts)]


def test_cover_has_every_difference():
    assert {(a - b) % ww.PERIOD for a in ww.COVER for b in ww.COVER} == set(range(ww.PERIOD))


@pytest.mark.parametrize("tasks", [1, 25])  # documents of one task are settled there
def test_removed_words_equal_brute_force(spark, tasks):
    rows = corpus()
    found = ww.remove_repeated_windows(documents(spark, rows, extra=True).repartition(tasks))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in found.collect()} == brute(rows)


def test_odd_rows(spark):
    long, other = prose(1, 60), prose(2, 60)
    docs = documents(spark, [(1, long), (1, long), (2, "é " + long + " end"), (4, other), (4, long), (None, long), (None, None), (5, None)], extra=True)
    found = ww.remove_repeated_windows(docs)
    assert set(docs.columns) < set(found.columns) and len(set(found.columns)) == len(found.columns)
    removed = sorted((str(r["doc_id"]), r["n_removed"]) for r in found.collect())
    assert removed in ([*[("1", 0)] * 2, ("2", 60), ("4", 0), ("4", n), ("5", 0), ("None", 0), ("None", 0)] for n in (0, 60))
    assert ww.remove_repeated_windows(docs.limit(0)).count() == 0
