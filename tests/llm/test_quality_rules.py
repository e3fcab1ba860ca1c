"""Ledger measurements against plain Python, and policies against the bits."""

from __future__ import annotations

import re

import pytest

from portolan.llm import quality_rules as rules
from tests.llm.rows import ODD, documents, prose


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(spark):
    loop = "round and round the same eight words go "
    texts = [*ODD, loop * 5, prose(3, 30) + " " + loop * 2 + prose(4, 30) + " " + loop, "#*$ a|b <c>\nsame line\nsame line\n \n \n", "a " * 40]
    docs = documents(spark, texts, extra=True)
    for row in rules.ledger(docs).collect():
        assert tuple(row["measures"])[:5] == brute(row["text"]), row["text"]


def test_policies_read_bits_only(spark):
    good, loop = prose(5, 200), "round and round the same eight words go " * 9
    docs = documents(spark, [good, "too short", loop, "SHOUTED " + prose(6, 90).upper(), " ".join(w + "***" for w in prose(7, 80).split())])
    entries = rules.ledger(docs).cache()
    kept = {p: [r["kept"] for r in rules.apply_policy(entries, p).orderBy("doc_id").collect()] for p in rules.POLICIES}
    assert kept["base"] == [True, False, False, True, True]
    assert kept["v1"] == [True, False, False, False, False]
    effects = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in rules.ablation(entries).collect()}
    assert effects["too_few_words"] == (1, 1) and effects["mostly_capitals"] == (1, 1)
    assert rules.keep_good(docs).collect() == docs.where("doc_id = 0").collect()


def test_rejected_columns_and_empty_table(spark):
    docs = documents(spark, ODD, extra=True)
    assert rules.keep_good(docs).columns == docs.columns
    assert rules.keep_good(docs.limit(0)).count() == 0
    assert rules.ablation(rules.ledger(docs.limit(0))).count() == 0


@pytest.mark.parametrize("policy", list(rules.POLICIES))
def test_masks_lie_within_the_rules(policy):
    assert 0 < rules.mask(policy) < 1 << len(rules.RULES)
