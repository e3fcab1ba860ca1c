"""Small tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "stone river lamp winter garden écho bread über mountain paper señal copper window autumn silver maple".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "s", "en", "ly", str(rng.randrange(99))]) for _ in range(n_words)]
    return " ".join(w + ("\n" if rng.random() < 0.05 else "") for w in words)


def documents(spark, texts, extra: bool = False):
    """A row for each text, or for each (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    if extra:  # columns whose names the operators use themselves
        rows = [(*r, "x", 1, "y", None) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, measures string, length int, key string, kept string")
    return spark.createDataFrame(rows, "doc_id long, text string")


ODD = [None, "", " ", "one", "\n\n", "a b\tc\x0bd\x1ce", "😀 " * 30, prose(1, 60), prose(1, 60), prose(2, 9000), "x" * 50_000,
       (7, "a second row of one id"), (None, "a row without an id"), (None, None)]
