"""Removed bytes against a dictionary of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from portolan.llm import passages
from tests.llm.rows import ODD, documents, prose


def brute(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        kept[doc_id] = (int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return kept


def corpus():
    rng = random.Random(4)
    texts = [t for t in ODD if not isinstance(t, tuple)]
    passage = prose(90, 40)
    for i in range(60):
        low = rng.randrange(60)
        texts.append(prose(100 + i, rng.randrange(80)) + passage[low : low + rng.randrange(90, 260)] + prose(200 + i, 20))
    family = prose(91, 200)
    for i in range(30):  # copies with changed characters
        changed = list(family)
        for _ in range(i % 7):
            changed[rng.randrange(len(changed))] = rng.choice("xyzé")
        texts.append("".join(changed))
    texts += ["ab" * 300, "b" + "ab" * 100, "abc" * 70, "é" * 130, "x" + "é" * 90, passage[:100], passage[:99]]
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("crowd", "part"), [(5_000, 1 << 20), (3, 700)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowd, part):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "PART", part)
    rows = corpus()
    found = {}
    for r in passages.remove_repeats(documents(spark, rows, extra=True)).collect():
        found[r["doc_id"]] = (sum(s["stop"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r[-1]))
    assert found == brute(rows)


def test_suffix_order_equals_sorted():
    rng = random.Random(5)
    text = passages.Hashed([bytes(rng.choice(b"ab") for _ in range(3000)) + b"a" * 500 + b"ab" * 300])
    starts = np.array(rng.sample(range(len(text.bytes) - 100), 900))
    group, rank = np.sort(np.array([rng.randrange(9) ** 2 for _ in starts])), np.array(rng.sample(range(900), 900))
    order = passages.suffix_order(text, starts, group, rank)
    data = text.bytes.tobytes()
    assert order.tolist() == sorted(range(900), key=lambda i: (group[i], data[starts[i] : starts[i] + 100], rank[i]))


def test_cut_texts_and_odd_rows(spark):
    long, other = prose(1, 60), prose(2, 60)
    docs = documents(spark, [(1, long), (1, long), (2, "é" + long + "end"), (3, long), (4, other), (4, long), (None, long), (None, None), (5, None), (6, "")], extra=True)
    cut = passages.cut_repeats(docs)
    assert cut.columns == docs.columns
    texts = sorted((str(r["doc_id"]), str(r["text"])) for r in cut.collect())
    first = min([other, long], key=lambda t: spark.range(1).selectExpr(f"xxhash64(cast('{t}' as binary))").head()[0])
    fours = [("4", long), ("4", other)] if first == other else [("4", other)]
    assert texts == sorted([("1", long), ("1", long), ("2", "éend"), *fours, ("None", long), ("None", "None"), ("5", "None"), ("6", "")])
    assert passages.cut_repeats(docs.limit(0)).count() == 0
