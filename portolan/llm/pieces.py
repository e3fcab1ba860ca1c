"""SentencePiece encoding and decoding, with the work on common beginnings of words shared.

A text is cut into marked words (a word with the mark for the space before it). Each batch's distinct words are sorted,
which is a depth-first walk of their trie: every word starts from the forward states that it shares with the one
before. The state of a prefix is the last piece of its best encoding. For a byte-pair model that piece is the one whose
boundary with the piece before it no merge would have crossed, so the result equals the library's own.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from portolan.session import prepare

MARK = "▁"
MAX_WORDS = 1_000_000
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """Encodes and decodes texts with a byte-pair SentencePiece model, given as bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        self.text = [self.library.id_to_piece(i) for i in range(n)]
        self.ids = {t: i for i, t in enumerate(self.text) if not special[i]}
        self.rank = [-self.library.get_score(i) if len(t) > 1 else -1.0 for i, t in enumerate(self.text)]
        self.bytes = [self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.surface = [b"" if s else t.replace(MARK, " ").encode() for s, t in zip(special, self.text)]
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        self.halves = {i: self._last_merge(t) for t, i in self.ids.items() if len(t) > 1}
        self.crossed: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one, or None if merging its characters never gives it."""
        parts = list(piece)
        while len(parts) > 2:
            merges = [(self.rank[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not merges:
                return None
            at = min(merges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 and all(p in self.ids for p in parts) else None

    def _crosses(self, left: int, right: int) -> bool:
        """Whether merging would join characters on both sides of the boundary between two pieces.

        Merges are undone, last one first, so each look compares the pieces that met at the boundary at that time. Of
        equal merges the leftmost comes first.
        """
        before, ties = float("inf"), False
        while True:
            joined = self.ids.get(self.text[left] + self.text[right])
            if joined is not None and (self.rank[joined] < before or ties and self.rank[joined] == before):
                return True
            if self.rank[left] < 0 and self.rank[right] < 0:
                return False
            if self.rank[left] > self.rank[right]:
                before, ties, left = self.rank[left], False, self.halves[left][1]
            else:
                before, ties, right = self.rank[right], True, self.halves[right][0]

    def _step(self, word: str, end: int, states: list[tuple[int, int]]) -> tuple[int, int]:
        """Start and id of the last piece of ``word[:end]``; -1 is a character that the model spells in bytes."""
        for start in range(max(0, end - self.longest), end):
            piece = self.ids.get(word[start:end])
            if piece is None or end - start > 1 and self.halves[piece] is None:
                continue
            last = states[start][1]
            if last < 0:
                return start, piece
            crossed = self.crossed.get((last, piece))
            if crossed is None:
                crossed = self.crossed[last, piece] = self._crosses(last, piece)
            if not crossed:
                return start, piece
        return end - 1, -1

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, in sorted order."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
            self.crossed.clear()
        before, states = "", [(0, -1)]
        for word in sorted(w for w in words if w not in self.words):
            if word[1:2] == MARK:  # several spaces: rare, and their pieces have no order of merging
                self.words[word] = _pack(self.library.encode(word[1:].replace(MARK, " ")))
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._step(word, end, states))
            ids, end = [], len(word)
            while end:
                start, piece = states[end]
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())]
                end = start
            self.words[word] = _pack(ids[::-1])
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        marked = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn(set().union(*marked))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in marked]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. Marks in the original text come back as the spaces they stand for."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model, kept from task to task."""
    if hash(model) not in _ENCODERS:
        _ENCODERS[hash(model)] = PieceEncoder(model)
    return _ENCODERS[hash(model)]


def read_model(spark, path: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ``n_pieces``, the piece ``ids``, and whether decoding them gives the text back (``restored``).

    ``model`` is the path of a byte-pair SentencePiece model. A null text gives null ids, an empty one none. Every
    input row gives one row, repeated ones too. Nothing is shuffled.
    """
    content = read_model(prepare(docs.sparkSession), model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(content)
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                texts = batch.column("text").to_pylist()
                ids = pieces.encode(texts)
                restored = [t is None or pieces.decode(i) == t.replace(MARK, " ") for t, i in zip(texts, ids)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)), mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)), lists, pa.array(restored)],
                    ["doc_id", "n_pieces", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and ``text`` from rows with doc_id and ``ids``; null ids give a null text."""
    content = read_model(prepare(encoded.sparkSession), model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(content)
        for batch in batches:
            texts = [None if i is None else pieces.decode(np.array(i, np.uint32)) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")
