"""Token ids against the tokenizers' own libraries; files and packed sequences against the ids they were made from."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portolan.llm import packing, pieces, token_files, tokens
from portolan.llm.queries import tokenizer_file
from portolan.llm.tokens import WordEncoder
from tests.llm.rows import ODD, documents, prose

WORD_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(WORD_FILE), reason="TOKENIZER_DIR names no tokenizers")
STRANGE = ["ΟΔΟΣ Σας", "it's 'S !''s don't", "x<|endoftext|>y", "İ ǅ ﬁ é", "  two  spaces ", "日本語 テキスト", "aaaaaaaaaaa", "▁a▁ ▁", "\u00a0x\u2028y"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(WORD_FILE)


def crc(ids, end):
    return zlib.crc32(np.array([*ids, end], "<u4").tobytes())


def test_word_encoder_equals_library(library):
    words = WordEncoder(open(WORD_FILE).read())
    for text in [*STRANGE, prose(1, 500)]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_new_words_of_a_text_are_encoded_together(library):
    words, calls = WordEncoder(open(WORD_FILE).read()), []

    class Counted:
        normalizer = library.normalizer

        def encode(self, text, **options):
            calls.append(text)
            return library.encode(text, **options)

    words.tokenizer = Counted()
    for text in [prose(1, 500), "Épée, x2 façade's", "ΟΔΟΣ Σας"]:
        calls.clear()
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(calls) == 1


def test_tables_stay_small_within_a_batch(library, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 100)
    monkeypatch.setattr(tokens, "MAX_PIECES", 100)
    spec = open(WORD_FILE).read()
    monkeypatch.setattr(tokens, "_ENCODERS", {hash(spec): WordEncoder(spec)})
    words, texts = tokens.encoder(spec), [f"{prose(i % 9, 40)} {prose(100 + i, 40)}" for i in range(60)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(60)), "text": texts})
    for (_, ids), text in zip(tokens.encoded(iter([batch]), spec, 1), texts):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
        assert max(len(t) + len(t.older) for t in (words.word_ids, words.piece_ids)) < 500


def test_pieces_equal_library_and_come_back(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, [*ODD, *STRANGE], extra=True)
    encoded = pieces.encode_documents(docs, path)
    own = pieces.PieceEncoder(pieces.read_model(spark, path)).library
    texts = docs.toPandas()["text"]
    rows = encoded.collect()
    assert [r["ids"] for r in rows] == [None if t is None else own.encode(t) for t in texts]
    assert all(r["restored"] for r in rows)
    back = [r["text"] for r in pieces.decode_documents(encoded, path).collect()]
    assert back == [None if t is None else t.replace("▁", " ") for t in texts]
    assert pieces.encode_documents(docs.limit(0), path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=400), st.integers(1, 60))
def test_compressed_ids_expand_again(ids, copies):
    ids = np.array(ids * copies, np.uint32)
    first, rules, symbols = token_files.compress(ids)
    assert (token_files.expand(symbols, first, rules) == ids).all()
    lengths = token_files.expansion_lengths(first, rules)
    assert [len(token_files.expand(np.array([first + i], np.uint32), first, rules)) for i in range(len(rules))] == lengths.tolist()


def test_no_frequent_pair_is_left():
    text = np.random.default_rng(1).integers(0, 5000, 1001).astype(np.uint32)
    first, rules, symbols = token_files.compress(np.tile(text, 50))
    assert (token_files.expand(symbols, first, rules) == np.tile(text, 50)).all()
    assert max(Counter(zip(symbols[::2].tolist(), symbols[1::2].tolist())).values()) < token_files.LEAST_USES
    assert len(symbols) < 100


def test_later_rounds_only_count_pairs_that_may_be_frequent(monkeypatch):
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, minlength=0: counted.append(len(x)) or count(x, minlength=minlength))
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 40_000, 50_000), np.tile(rng.integers(0, 40_000, 64), 40)]).astype(np.uint32)
    first, rules, symbols = token_files.compress(ids)
    assert (token_files.expand(symbols, first, rules) == ids).all() and len(rules) > 60
    assert sum(counted) < 1.5 * len(ids)


def test_token_files(spark, library, tmp_root, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 3000)  # several shards in each partition
    docs = documents(spark, [*ODD, *STRANGE, *(prose(i, 300) for i in range(40))], extra=True)
    path = f"{tmp_root}/ids"
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    first_null = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, (r["text"] or "").encode()))
    start = 0
    for row, doc in zip(rows, first_null, strict=True):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        assert tuple(row) == (doc["doc_id"], start, len(ids) + 1, crc(ids, 1))
        start += len(ids) + 1
    for row in spark.read.parquet(path).collect():  # any range decodes alone
        shard = token_files.Shard(row.asDict())
        whole = shard.ids(0, row["n_ids"])
        for low in range(0, row["n_ids"], 997):
            assert (shard.ids(low, min(low + 1500, row["n_ids"])) == whole[low : low + 1500]).all()
    token_files.write_token_files(docs.limit(0), f"{tmp_root}/none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{tmp_root}/none").count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit_equals_scan_of_open_windows(lengths):
    lengths.sort(reverse=True)
    filled = defaultdict(int)
    for (number, offset), length in zip(packing.best_fit_decreasing(lengths, 64), lengths):
        assert filled[number] == offset
        filled[number] += length
    room: list[int] = []
    for length in lengths:
        tightest = min((r for r in room if r >= length), default=None)
        room.append((64 if tightest is None else tightest) - length)
        if tightest is not None:
            room.remove(tightest)
    assert sorted(64 - r for r in room) == sorted(filled.values())


def test_packed_sequences_hold_every_id(spark, library):
    texts = [*ODD[:11], *STRANGE, *(prose(i, 50 + 7 * i) for i in range(80))]
    docs = documents(spark, texts, extra=True)
    path = tokenizer_file("word_bpe_49k.json")
    placed = packing.pack(docs, path, window=512).cache()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(docs, placed, path).collect()}
    seen, spots = defaultdict(int), defaultdict(int)
    for r in placed.orderBy("doc_id", "start").collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (r["start"], r["doc_tokens"]) == (seen[r["doc_id"]], len(ids[r["doc_id"]]))
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == part
        seen[r["doc_id"]] += r["length"]
        spots[r["sequence_id"]] += r["length"]
    assert seen == {i: len(x) for i, x in ids.items()} and spots == {k: len(v) for k, v in whole.items()}
    assert max(spots.values()) <= 512 and 512 * len(spots) < 1.05 * sum(spots.values()) + 512
    assert packing.pack(documents(spark, [*ODD]), path).where("doc_id is null").count() == 2
    assert packing.pack(docs.limit(0), path).count() == 0
