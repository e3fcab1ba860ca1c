"""Removed lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from portolan.llm import repeated_lines
from portolan.llm.repeated_lines import drop_repeated_lines
from tests.llm.rows import ODD, documents, prose


def brute(rows):
    lines = [(i, n, line, set(line.encode().split())) for i, text in sorted(rows) if text is not None for n, line in enumerate(text.split("\n"))]
    kept = {i: [] for i, text in rows if text is not None}
    for k, (i, _, line, words) in enumerate(lines):
        if not any(words & w and 100 * len(words & w) >= 80 * len(words | w) for *_, w in lines[:k]):
            kept[i].append(line)
    return {i: None if text is None else "\n".join(kept[i]) for i, text in rows}


def test_kept_lines_equal_all_pairs(spark):
    rng = random.Random(1)
    bank = [prose(i, 4 + i).replace("\n", "") for i in range(24)]
    texts = [t for t in ODD if not isinstance(t, tuple)]
    for _ in range(70):
        lines = []
        for _ in range(rng.randrange(1, 7)):
            words = rng.choice(bank).split(" ") if rng.random() < 0.6 else prose(rng.randrange(10**6), 9).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["new", "word", str(rng.randrange(50))])
            rng.shuffle(words)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    rows = [(5 * i, t) for i, t in enumerate(texts)]
    docs = documents(spark, rows, extra=True)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_removed_lines"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute(rows)


def test_short_lines_go_too(spark):
    lines = ["All rights reserved.", "one", "版权所有，保留所有权利。", "a b c d", "a b c"]
    again = ["reserved. All rights", "one", "版权所有，保留所有权利。", "a b c d e", "a b", "", ""]
    found = drop_repeated_lines(documents(spark, ["\n".join(lines), "\n".join(again)])).orderBy("doc_id").collect()
    assert [(r["text"], r["n_removed_lines"]) for r in found] == [("\n".join(lines), 0), ("a b\n\n", 4)]


def test_repeated_missing_and_no_rows(spark):
    line, other = "one two three four five six", "seven eight nine ten eleven"
    twice = [f"{other}\n{line}\n\n", f"x\n{line}"]
    docs = documents(spark, [(1, line), (1, line), (2, twice[0]), (2, twice[1]), (None, line), (3, None), (4, "")])
    found = sorted((str(r["doc_id"]), str(r["text"]), r["n_removed_lines"]) for r in drop_repeated_lines(docs).collect())
    one, both = ("2", f"{other}\n\n", 1), ("2", "x", 1)  # either text may stand for the repeated id
    rest = [("1", line, 0), ("1", line, 0), ("None", line, 0), ("3", "None", 0), ("4", "", 0)]
    assert found in (sorted([*rest, one, ("2", twice[1], 0)]), sorted([*rest, both, ("2", twice[0], 0)]))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_unrelated_long_lines_are_told_apart_early(spark, monkeypatch):
    rng, compared, confirm = random.Random(2), [], repeated_lines._confirmed
    monkeypatch.setattr(repeated_lines, "_confirmed", lambda pairs, texts: compared.append(pairs.count()) or confirm(pairs, texts))
    lines = [rng.sample(range(900), 220) for _ in range(120)]
    lines.append([*lines[7][:200], *range(1000, 1020)])
    found = drop_repeated_lines(documents(spark, [" ".join(map(str, line)) for line in lines]))
    assert [r["doc_id"] for r in found.where("n_removed_lines = 1").collect()] == [120]
    assert 1 <= sum(compared) < 20


def test_lines_of_frequent_words_meet_a_few_times(spark, monkeypatch):
    rng, met, places = random.Random(3), [], repeated_lines._places
    monkeypatch.setattr(repeated_lines, "_places", lambda pairs, *sides: met.append(pairs.count()) or places(pairs, *sides))
    monkeypatch.setattr(repeated_lines, "RARE", 0)
    line = [f"word{i}" for i in range(60)]
    changed = []
    for k in range(12):  # each like the line, but not like one another
        places_changed = rng.sample(range(60), 5)
        changed.append(" ".join(f"new{k}x{i}" if i in places_changed else word for i, word in enumerate(line)))
    rows = list(enumerate([*changed[:6], " ".join(line), *changed[6:]]))
    found = drop_repeated_lines(documents(spark, rows))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute(rows)
    assert 6 <= met[1] < 60
