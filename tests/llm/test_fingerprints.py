"""Fingerprints of edited and next documents against a walk over sorted rows; the bit search against all pairs."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portolan.llm import fingerprints as fp
from portolan.llm.words import mix, shingles
from tests.llm.rows import ODD, documents, prose


def article(seed, n_words):
    """A text that shares no words with those of other seeds."""
    return " ".join(f"{word}{seed}" for word in prose(seed, n_words).split())


def test_weighted_words_vote():
    texts = ["", "one", "b a b  b\n", "a b", *(prose(i, 300) for i in range(5)), prose(0, 300)]
    for text, found in zip(texts, fp.fingerprints([t.encode() for t in texts])):
        votes = [0] * 128
        for word, uses in Counter(text.split()).items():
            first = int(shingles([word.encode()], 1)[0][0])
            second = int(mix(np.array([first], np.uint64) + np.uint64(1))[0])
            # Each half is stored with its lowest byte first.
            bits = "".join(f"{byte:08b}" for half in (first, second) for byte in half.to_bytes(8, "little"))
            for i, bit in enumerate(bits):
                votes[i] += round(64 * (1 + math.log(uses))) * (1 if bit == "1" else -1)
        assert f"{found[0]:064b}{found[1]:064b}" == "".join("1" if v > 0 else "0" for v in votes)


@pytest.mark.parametrize("texts", [ODD, [prose(i, 120) for i in range(70)], ["alone"], [(5, "x y"), (5, "x y"), (9, "z")]])
def test_edits_follow_document_order(spark, texts):
    docs = documents(spark, texts, extra=True)
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, (r["text"] or "").encode()))
    expected = []
    for i, row in enumerate(rows):
        text, following = row["text"] or "", rows[(i + 1) % len(rows)]["text"] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected.append((row["doc_id"], len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fp.fingerprint_documents(docs)
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found.select("doc_id", "n_chars", "edited_sha256").collect())


def test_likeness_follows_shared_text(spark):
    texts = [article(i, 400) for i in range(40)]
    rows = fp.fingerprint_documents(documents(spark, [*texts, texts[0]])).orderBy("doc_id").collect()
    assert (rows[0]["f0"], rows[0]["f1"]) == (rows[-1]["f0"], rows[-1]["f1"]) and rows[-1]["near_next"] == 1.0
    assert min(r["near_edited"] for r in rows[:-1]) > 0.15 > sum(r["near_next"] for r in rows[:-1]) / 40
    assert fp.fingerprint_documents(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(("radius", "block"), [(0, 1 << 13), (3, 1 << 13), (6, 7), (17, 7), (17, 1 << 13), (23, 1 << 13)])
def test_search_finds_all_within_radius(spark, monkeypatch, radius, block):
    monkeypatch.setattr(fp, "BLOCK", block)
    rng = random.Random(radius)
    prints = [rng.getrandbits(128) for _ in range(20)]
    for value in prints[:20]:
        prints += [value ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(radius + 4))) for _ in range(6)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = [(i, signed(v >> 64), signed(v & (1 << 64) - 1)) for i, v in enumerate(prints)]
    found = fp.count_similar(spark.createDataFrame(rows, "doc_id long, f0 long, f1 long"), F.col("doc_id") % 2 == 0, radius)
    counts = {(r["f0"], r["f1"]): r["n_similar"] for r in found.collect()}
    for i, f0, f1 in rows[::2]:
        assert counts[f0, f1] == sum((prints[i] ^ other).bit_count() <= radius for other in prints)


def test_edited_copies_are_similar(spark):
    texts = [article(i, 500) for i in range(12)]
    copies = []
    for i, text in enumerate(texts):
        words = text.split(" ")
        for at in range(0, 500, 50 if i % 2 else 125):  # four or ten words
            words[at] = "changed"
        copies.append(" ".join(words))
    report = fp.fingerprint_report(documents(spark, [*texts, *copies]), F.col("doc_id") < 12).orderBy("doc_id").collect()
    assert [r["n_similar"] for r in report] == [2] * 12 + [None] * 12
