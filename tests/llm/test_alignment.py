"""Alignments against the two libraries' own ids and a comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from portolan.llm import alignment
from portolan.llm.queries import tokenizer_file
from tests.llm.rows import ODD, documents, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
TEXTS = [t for t in ODD if not isinstance(t, tuple)] + [
    "a  b   c ", " leading", "line one\nline two\n\n  indented\n ", "tab\tand\r\nreturn; {\r\n  }\r\n", "<|endoftext|> <s> </s> <0x0A>", "marks ▁ change",
    " no-break  space   wide", "zero\x00byte \x1c\x1d sep", "中文没有空格的句子。 然后", "it's they'll 12345 3.14 x=y+1", "\n", "  ", "ﬁ ́combining é"]


def by_library(text: str | None) -> tuple[list, list]:
    """Ids with their byte ranges for both tokenizers; nothing where the bytes differ."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    if not text:
        return [], []
    values = alignment.byte_values()
    found = [], []
    for tokens, ids in zip(found, (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))):
        at = 0
        for i in ids:
            if tokens is found[0]:
                own = bytes(values[c] for c in a.id_to_token(i))
            else:
                piece = b.id_to_piece(i)
                own = bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
            tokens.append((i, at, at + len(own), own))
            at += len(own)
    if any(b"".join(t[3] for t in tokens) != (" " + text).encode() for tokens in found):
        return [], []
    return found


def brute(texts):
    aligned, counts = [], Counter()
    for text in texts:
        a, b = by_library(text)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ";".join("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))
        counts.update(set(links))
        aligned.append((len(a), len(b), len(ends), links, groups))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), groups)
            for n_a, n_b, n_groups, links, groups in aligned]


@pytest.mark.parametrize("tasks", [1, 6])
def test_statistics_equal_brute_force(spark, tasks):
    texts = [t[:2000] if t else t for t in TEXTS] + [prose(i, 40) for i in range(30)]
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, texts, extra=True).repartition(tasks)
    expected = brute(texts)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.link_statistics(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == [(*e[:6], sha256(e[6].encode()).hexdigest() if e[6] else "") for e in expected]
    groups = {r["doc_id"]: r["groups"] for r in alignment.aligned_groups(docs, *files).collect()}
    assert [groups[i] for i in range(len(texts))] == [e[6] for e in expected]


def test_odd_tables(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, [(None, "a row"), (None, None), (3, "same"), (3, "same"), (3, "other")], extra=True)
    assert alignment.link_statistics(docs, *files).count() == 5
    assert alignment.link_statistics(docs.where("text is null"), *files).collect()[0]["n_links"] == 0
    assert alignment.link_statistics(docs.limit(0), *files).count() == 0


def test_walk_over_long_runs_equals_intersection():
    rng = random.Random(6)
    for density in (0.5, 0.05, 0.001, 0.0):
        ends = sorted({*range(3, 20_000, 3)} | {20_000})
        a, b = ([e for e in ends[:-1] if rng.random() >= density] + [20_000] for _ in range(2))
        link_a, link_b, group_a, group_b = alignment.align(a, b)
        assert [a[i - 1] for i in group_a] == [b[j - 1] for j in group_b] == sorted({*a} & {*b})
        union = sorted({*a} | {*b})  # each stretch between two ends lies in one token of either
        assert [min(a[i], b[j]) for i, j in zip(link_a, link_b)] == union
    assert [len(x) for x in alignment.align([], [])] == [0, 0, 0, 0]
