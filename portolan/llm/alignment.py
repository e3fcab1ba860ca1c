"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes, and which go together across a corpus.

Both tokenizers' tokens end at certain bytes. Where they end together, a group closes. The two lists of ends are walked
by diagonal run skipping: as long as tokens match one to one, both lists are equal at some shift of their indexes, so slices of
doubling length are compared at that shift and whole stretches are jumped. Where they differ, the walk goes
token by token until both end together again, which gives the next shift.

Neither tokenizer's tokens reach over the beginning of a word with its space, so words are encoded and aligned once per
batch of new words, all in one walk, and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from portolan.llm.pieces import MARK, read_model
from portolan.llm.stored import stored
from portolan.llm.tokens import read_spec
from portolan.llm.words import slices
from portolan.session import prepare

#: Words kept per Python worker (some 150 MB); the table starts anew beyond it.
MAX_WORDS = 400_000
#: Pairs of ids, counted once for each document, that go into one block.
BLOCK_PAIRS = 4_000_000
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_STARTS = re.compile(f"(?<=[^{_SPACES}])(?= )")


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (index in a, index in b) of overlapping tokens, and groups as numbers of tokens of a and b before their ends.

    ``a`` and ``b`` are the tokens' ends in bytes, ascending, with the same last value.
    """
    runs, left, right, ends = [(0, 0, 0)], [], [], []
    i = j = 0
    while i < len(a):
        start, step = i, 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1 and i < len(a):
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i >= len(a):
            runs.append((start, j - i + start, len(a) - start))
            break
        if i > start:
            runs.append((start, j - i + start, i - start))
        while a[i] != b[j]:
            left.append(i)
            right.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        left.append(i)
        right.append(j)
        i, j = i + 1, j + 1
        ends.append((i, j))
    first, second, length = np.array(runs, np.int64).T
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    same_a, same_b = np.repeat(first, length) + inside, np.repeat(second, length) + inside
    ends = np.array(ends, np.int64).reshape(-1, 2)
    # Both sides of links and groups only grow, so each can be put in order on its own.
    merged = [(same_a, np.array(left, np.int64)), (same_b, np.array(right, np.int64)), (same_a + 1, ends[:, 0]), (same_b + 1, ends[:, 1])]
    return tuple(np.sort(np.concatenate(parts), kind="stable") for parts in merged)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned words of a byte-level tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        values, self.n_b = byte_values(), self.b.get_piece_size()
        self.bytes_a = [bytes(values.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.n_b)]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.mark = self.b.piece_to_id(MARK)
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each word: tokens of a and b, groups, links and whether it can be aligned; and where its pairs begin.
        self.counts, self.pairs, self.begins = np.zeros((0, 5), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        ids_b = [ids or [self.mark] for ids in self.b.encode(words, num_threads=1)]
        fits = [b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y)) == b" " + w.encode()
                for w, x, y in zip(words, ids_a, ids_b)]
        ids_a, ids_b = ([x if fit else [] for x, fit in zip(ids, fits)] for ids in (ids_a, ids_b))
        n = [np.array([*map(len, ids)], np.int64) for ids in (ids_a, ids_b)]
        flat = [list(chain.from_iterable(ids)) for ids in (ids_a, ids_b)]
        ends = [np.cumsum([len(surface[i]) for i in ids]).tolist() for ids, surface in zip(flat, (self.bytes_a, self.bytes_b))]
        link_a, link_b, group_a, group_b = align(*ends)

        a, b = (np.array(ids, np.int64) for ids in flat)
        last = np.cumsum(n[0])
        links, groups = np.searchsorted(link_a, last), np.searchsorted(group_a, last, "right")
        n_links, n_groups = np.diff(links, prepend=0), np.diff(groups, prepend=0)
        names = [[*map(str, ids)] for ids in flat]
        lows = [[0, *g.tolist()] for g in (group_a, group_b)]
        texts = [f"{','.join(names[0][i:k])}|{','.join(names[1][j:m])}" for i, k, j, m in zip(lows[0], lows[0][1:], lows[1], lows[1][1:])]
        self.groups += [";".join(texts[low:high]) for low, high in zip([0, *groups.tolist()], groups.tolist())]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.begins = np.append(self.begins, len(self.pairs) + links - n_links)
        self.pairs = np.append(self.pairs, a[link_a] * self.n_b + b[link_b])
        self.counts = np.concatenate([self.counts, np.stack([*n, n_groups, n_links, np.array(fits, np.int64)], 1)])

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text the numbers of tokens, groups and links, and its groups as text; and all distinct pairs, as text number, pair and uses."""
        if len(self.numbers) > MAX_WORDS:
            self.clear()
        words = [self._words(t) if t else [] for t in texts]
        new = set(chain.from_iterable(words)).difference(self.numbers)
        if new:
            self.learn(sorted(new))
        sizes = np.array([*map(len, words)], np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(owner, 1 - self.counts[number, 4], len(texts)) == 0  # a text counts only if all its words do
        totals = np.stack([np.bincount(owner, self.counts[number, i], len(texts)) for i in range(4)], 1).astype(np.int64) * whole[:, None]
        groups, at = [], 0
        for n, fits in zip(sizes.tolist(), whole.tolist()):
            groups.append(";".join(map(self.groups.__getitem__, number[at : at + n].tolist())) if fits else "")
            at += n
        number, owner = number[whole[owner]], owner[whole[owner]]
        n_links = self.counts[number, 3]
        place = np.repeat(self.begins[number] - (np.cumsum(n_links) - n_links), n_links) + np.arange(n_links.sum())
        keys = np.sort((np.repeat(owner, n_links) << 40) | self.pairs[place])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return totals, groups, keys[first] >> 40, keys[first] & ((1 << 40) - 1), np.diff(first, append=len(keys))

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text, each without the space before it; further spaces belong to the word after them."""
        if "  " in f" {text} ":
            return [w[1:] for w in _WORD_STARTS.split(f" {text}")]
        return text.split(" ")


_ALIGNERS: dict[int, Aligner] = {}


def aligner(spec: str, model: bytes) -> Aligner:
    """This worker's aligner for two tokenizers, kept from task to task."""
    key = hash((spec, model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(spec, model)
    return _ALIGNERS[key]


def aligned_groups(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """doc_id and ``groups``, the token ids that cover the same bytes: ``a1,a2|b1;a3|b2,b3``, ids of the tokenizer first.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``model`` that of a SentencePiece model. Each text is read
    with a space before it. Texts that are null or empty, or that one of the two changes, have no groups.
    """
    spark = prepare(docs.sparkSession)
    spec, content = read_spec(spark, tokenizer), read_model(spark, model)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = aligner(spec, content)(batch.column("text").to_pylist())[1]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(groups, "doc_id long, groups string")


_DOCUMENTS = "array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,n_pairs:long>>"


def link_statistics(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """How well each document's links fit those of the whole corpus.

    A link is an overlapping pair of tokens. The count of a pair of ids is the number of documents that have it linked. Per
    row of ``docs``: doc_id; ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose count is the highest of their
    first id; ``count_sum`` over links; and the SHA-256 of the groups as ``aligned_groups`` writes them ('' without any).
    Rows that repeat a doc_id count as documents of their own.
    """
    spark = prepare(docs.sparkSession)
    spec, content = read_spec(spark, tokenizer), read_model(spark, model)
    n_b = SentencePieceProcessor(model_proto=content).get_piece_size()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents by the block, each pair of ids being named once for a block."""
        number, rows, pairs, uses = TaskContext.get().partitionId() << 32, [], [], []

        def block() -> pa.RecordBatch:
            known, place, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            columns = [number], [rows], [known], [n], [place.astype("<i4").tobytes()], [np.concatenate(uses).astype("<i4").tobytes()]
            types = pa.int64(), _DOCUMENT_ROWS, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "docs", "pairs", "n", "places", "uses"])

        for whole in batches:
            for batch in slices(whole, "text"):
                totals, groups, owner, pair, times = aligner(spec, content)(batch.column("text").to_pylist())
                hashes = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                held = np.bincount(owner, minlength=len(batch)).tolist()
                rows += [dict(zip(_DOCUMENT_ROWS.value_type.names, (i, *t, h, n)))
                         for i, t, h, n in zip(batch.column("doc_id").to_pylist(), totals.tolist(), hashes, held)]
                pairs.append(pair)
                uses.append(times)
                if sum(map(len, pairs)) > BLOCK_PAIRS:
                    yield block()
                    number, rows, pairs, uses = number + 1, [], [], []
        if rows:
            yield block()

    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        blocks, f"block long, docs {_DOCUMENTS}, pairs array<long>, n array<long>, places binary, uses binary"))
    listed = found.select("block", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "p")).select("block", "place", "p.*")
    counts = listed.groupBy("pairs").agg(F.sum("n").alias("count"))
    # An id of the tokenizer has at most one row for each piece of the model.
    best = F.col("count") == F.max("count").over(Window.partitionBy(F.floor(F.col("pairs") / n_b)))
    known = listed.drop("n").join(counts.withColumn("best", best), "pairs").select(
        F.col("block").alias("own"), "place", "count", "best")

    def judge(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["place"].to_numpy())
        count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy()[order]
        rows = pa.Table.from_pylist(blocks["docs"][0].as_py())
        place, uses = (np.frombuffer(blocks[c][0].as_py(), "<i4").astype(np.int64) for c in ("places", "uses"))
        owner = np.repeat(np.arange(len(rows)), rows["n_pairs"].to_numpy())
        sums = []
        for values in (uses * best[place], uses * count[place]) if len(place) else (uses, uses):
            total = np.append(0, np.cumsum(values))
            last = np.searchsorted(owner, np.arange(len(rows)), "right")
            sums.append(pa.array(np.diff(total[last], prepend=0)))
        return pa.table([*(rows[c].cast(pa.int64()) for c in _COLUMNS[:5]), *sums, rows["groups_sha256"]], _COLUMNS)

    return found.select("block", "docs", "places", "uses").groupBy("block").cogroup(known.groupBy("own")).applyInArrow(
        judge, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in _COLUMNS))


_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_DOCUMENT_ROWS = pa.list_(pa.struct([
    (name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split(":") for c in _DOCUMENTS[13:-2].split(","))]))
