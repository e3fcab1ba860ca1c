"""Fast encoding of texts inside tasks with a ready-made tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

#: Entries of each table before it is renewed, at some 160 bytes. Up to twice as many are kept. Pieces cost most to encode anew.
MAX_WORDS, MAX_PIECES = 100_000, 500_000


def read_spec(spark, path: str) -> str:
    """The text of a tokenizer file, read by Spark so that any shared store will do."""
    return spark.read.text(path, wholetext=True).head()[0]


class _Table(dict):
    """A dictionary that computes what it lacks, and forgets what hasn't been used for long."""

    def __init__(self, make):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key):
        value = self.older.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value

    def renew(self) -> None:
        self.older = dict(self)
        self.clear()


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words and of their pieces.

    For tokenizers that drop white space and cut words by a fixed pattern, as the file's ``pre_tokenizer`` says. Ids
    come as bytes, little-endian and 32 bits each, equal to those of ``Tokenizer.encode`` without special tokens added.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        splitter = parts["pre_tokenizer"]["pretokenizers"][0]
        if splitter["type"] != "Split" or [x["type"] for x in parts["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer doesn't split its text into lower-case words without white space")
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [x["content"] for x in parts["added_tokens"]]
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        self.piece_ids, self.word_ids = _Table(self._encode), _Table(self._word)
        vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a piece
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        #: Characters that Python lower-cases like the tokenizer, and others. In Python a sigma's lower case depends on its place.
        self.plain, self.odd = set(map(chr, range(128))), {"\u03a3"}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _lower(self, text: str) -> str:
        """The text as the tokenizer normalizes it, but for white space."""
        if text.isascii():
            return text.lower()
        found = set(text)
        for c in found - self.plain - self.odd:
            known = unicodedata.category(c) != "Cn" and (c.isspace() or self.tokenizer.normalizer.normalize_str(c) == c.lower())
            (self.plain if known else self.odd).add(c)
        if found.isdisjoint(self.odd) and unicodedata.is_normalized("NFC", text):
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def _cut(self, word: str) -> list[str]:
        if word.isalpha():
            return [word]
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return [word[:-1], word[-1]]
        return self.pieces.findall(word)

    def _word(self, word: str) -> bytes:
        return b"".join([self.piece_ids[x] for x in self._cut(word)])

    def _learn(self, words: list[str]) -> None:
        """Encode all new pieces of new words in one call, which costs about half as much as one call for each."""
        known, older = self.piece_ids, self.piece_ids.older
        cut = [self._cut(word) for word in words]
        new = list({x for pieces in cut for x in pieces if x not in known and x not in older})
        ids = np.array(self.tokenizer.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) == len(new):  # else each piece is encoded alone when it is looked up
            whole = ids.tobytes()
            known.update(zip(new, [whole[low:high] for low, high in zip([0, *ends], ends)]))
        self.word_ids.update(zip(words, [b"".join([known[x] for x in pieces]) for pieces in cut]))

    def encode(self, text: str | None) -> bytes:
        if not text or any(x in text for x in self.special):
            return self._encode(text or "")
        words, known, older = self._lower(text).replace("\n", " ").split(" "), self.word_ids, self.word_ids.older
        new = [word for word in set(words) if word not in known and word not in older]
        if new:
            self._learn(new)
        return b"".join(map(known.__getitem__, words))

    def tidy(self) -> None:
        """Call between texts: it keeps the tables' memory bounded."""
        for table, limit in ((self.word_ids, MAX_WORDS), (self.piece_ids, MAX_PIECES)):
            if len(table) > limit:
                table.renew()


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    if hash(spec) not in _ENCODERS:
        _ENCODERS[hash(spec)] = WordEncoder(spec)
    return _ENCODERS[hash(spec)]


def encoded(batches: Iterator[pa.RecordBatch], spec: str, end_id: int) -> Iterator[tuple[int | None, bytes]]:
    """Id and encoded text, end id included, of each document of Arrow batches with the columns doc_id and text."""
    words, end = encoder(spec), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            yield doc_id, words.encode(text.as_py()) + end
            words.tidy()
