"""Removal of word passages that also start in an earlier document, found through anchors at difference-cover positions.

Windows of ``WIDTH`` words repeat if another document holds the same words in the same order. Hashing every window would
move each word's place many times over, so only runs of ``ANCHOR`` words at some positions of every document are hashed:
those whose place modulo ``PERIOD`` lies in a difference cover. Whatever the two places of a repeated window are, both
copies have an anchor at the same distance from their start, so they meet. They are then extended in two steps:

1. All words that can share a window with an anchor are its surroundings. Where these occur in an earlier document as
   a whole, they all repeat.
2. Where one anchor has different surroundings, as at the edges of copied passages, the windows there are compared
   one by one.

Tasks settle what repeats within their own documents first and pass on one occurrence, so even a passage that most
documents share sends few rows to one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.passages import first_texts
from portolan.llm.stored import stored
from portolan.llm.words import mix, shingles, slices
from portolan.session import prepare

WIDTH = 50
PERIOD = 31
#: Every number modulo PERIOD is the difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WIDTH - PERIOD + 1
#: Kinds of rows that tasks pass on: stretches that repeat, stretches whose windows must be compared, and single anchors or windows.
REPEATED, COMPARED, SINGLE = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_PLACES = "kind byte, key long, check long, several boolean, doc_id long, start int, stop int"


class Hashed:
    """Hashes of the words of texts, one text after another, summed up so that the hash of any run takes two look-ups."""

    def __init__(self, texts: list[bytes], doc_ids: np.ndarray):
        self.words, self.sizes = shingles(texts, 1)
        self.doc_ids, self.last = doc_ids, np.cumsum(self.sizes)
        self.first = self.last - self.sizes
        self.powers, self.inverses = (
            np.cumprod(np.append(np.uint64(1), np.full(len(self.words), b, np.uint64)), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = self.summed(self.words)

    def summed(self, words: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(words * self.powers[:-1], dtype=np.uint64))

    def of(self, start: np.ndarray, stop: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
        sums = self.sums if sums is None else sums
        return mix((sums[stop] - sums[start]) * self.inverses[start])

    def joined(self, owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """The stretches (text, start, stop) that ranges of words of their ``owner`` texts cover together."""
        size = len(self.words) + len(self.sizes)  # a gap after each text keeps stretches apart
        change = np.bincount(start + owner, minlength=size + 1) - np.bincount(stop + owner, minlength=size + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        text = np.searchsorted(self.last + np.arange(len(self.last)), edges[::2], "right")
        return text, edges[::2] - text, edges[1::2] - text

    def rows(self, kind: int, owner: np.ndarray, start: np.ndarray, stop: np.ndarray, key: np.ndarray | None = None,
             check: np.ndarray | None = None, several: np.ndarray | None = None) -> pa.RecordBatch:
        ids, places = self.doc_ids[owner], (start - self.first[owner], stop - self.first[owner])
        if key is None:  # any key will do, so they spread over all tasks
            key = check = mix(ids.astype(np.uint64) + mix(places[0].astype(np.uint64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(owner), kind, np.int8)), pa.array(key.astype(np.int64)), pa.array(check.astype(np.int64)),
             pa.array(np.zeros(len(owner), bool) if several is None else several), pa.array(ids), *(pa.array(p.astype(np.int32)) for p in places)],
            [c.split()[0] for c in _PLACES.split(", ")])


def _least(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the smallest value of its group; rows of a group lie together."""
    if not len(group):
        return values
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return np.repeat(np.minimum.reduceat(values, starts), np.diff(starts, append=len(group)))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with the hash of their surroundings, except where a task's own documents already settle them."""
    covered = np.isin(np.arange(PERIOD), COVER)
    for whole in batches:
        for batch in slices(whole, "text"):
            text = Hashed(batch.column("text").to_pylist(), batch.column("doc_id").to_numpy())
            counts = np.where(text.sizes >= WIDTH, text.sizes - ANCHOR + 1, 0)
            owner = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            chosen = covered[inside % PERIOD]
            owner, at = owner[chosen], (text.first[owner] + inside)[chosen]
            start, stop = np.maximum(at - PERIOD + 1, text.first[owner]), np.minimum(at + WIDTH, text.last[owner])
            anchor, around = text.of(at, at + ANCHOR), text.of(start, stop) + (at - start).astype(np.uint64)
            order = np.lexsort((around, anchor))
            anchor, around, owner, start, stop = (x[order] for x in (anchor, around, owner, start, stop))
            ids = text.doc_ids[owner]
            repeated = _least(anchor + mix(around), ids) < ids
            differs = np.append(False, (anchor[1:] == anchor[:-1]) & (around[1:] != around[:-1]))[: len(anchor)]
            several = (_least(anchor, ~differs) == 0) & (_least(anchor, ids) != -_least(anchor, -ids))
            compared = several & ~repeated
            for kind, rows in ((REPEATED, repeated), (COMPARED, compared)):
                yield text.rows(kind, *text.joined(owner[rows], start[rows], stop[rows]))
            # One occurrence tells other tasks about an anchor with several surroundings.
            place = np.arange(len(anchor))
            told = ~repeated & (~several | (_least(anchor, np.where(compared, place, len(place))) == place))
            yield text.rows(SINGLE, owner[told], start[told], stop[told], anchor[told], around[told], several[told])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows within the ``spans`` of texts, except those that a task's own documents settle."""
    for whole in batches:
        for batch in slices(whole, "text"):
            text = Hashed(batch.column("text").to_pylist(), batch.column("doc_id").to_numpy())
            spans = batch.column("spans")
            owner = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(spans).to_numpy())
            inner = spans.flatten()
            low, high = (text.first[owner] + inner.field(i).to_numpy() for i in (0, 1))
            owner, low, high = text.joined(owner, low, high)
            counts = np.maximum(high - low - WIDTH + 1, 0)
            owner, start = np.repeat(owner, counts), np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            key, check = text.of(start, start + WIDTH), text.of(start, start + WIDTH, text.summed(mix(text.words + np.uint64(1))))
            order = np.argsort(key)
            key, check, owner, start = (x[order] for x in (key, check, owner, start))
            ids = text.doc_ids[owner]
            repeated = _least(key, ids) < ids
            yield text.rows(REPEATED, *text.joined(owner[repeated], start[repeated], start[repeated] + WIDTH))
            told = ~repeated
            yield text.rows(SINGLE, owner[told], start[told], start[told] + WIDTH, key[told], check[told])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id and the array ``spans`` (start, stop) of words that repeat earlier documents, where any do; spans may overlap.

    ``texts`` has doc_id (long, not null, each once or with equal texts) and text (binary, not null).
    """
    anchors = texts.mapInArrow(_anchors, _PLACES).repartition("key")
    around, anchor = Window.partitionBy("key", "check"), Window.partitionBy("key")
    single = F.col("kind") == SINGLE
    repeated = anchors.withColumn("repeated", single & (F.min("doc_id").over(around) < F.col("doc_id")))
    ids_differ = F.min("doc_id").over(anchor) != F.max("doc_id").over(anchor)
    several = F.max("several").over(anchor) | (F.min("check").over(anchor) != F.max("check").over(anchor))
    kind = F.when(~single, F.col("kind")).when(F.col("repeated"), REPEATED).when(ids_differ & several, COMPARED)
    met = stored(repeated.select(kind.cast("byte").alias("kind"), "doc_id", "start", "stop").where("kind is not null"))

    def spans_of(places: DataFrame) -> DataFrame:
        return places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    compared = stored(spans_of(met.where(F.col("kind") == COMPARED)))
    windows = texts.join(compared, "doc_id").select("doc_id", "text", "spans").mapInArrow(_windows, _PLACES)
    first = F.min("doc_id").over(Window.partitionBy("key", "check"))
    again = windows.withColumn("first", first).where((F.col("kind") == REPEATED) | (F.col("first") < F.col("doc_id")))
    return stored(spans_of(met.where(F.col("kind") == REPEATED).select("doc_id", "start", "stop").union(again.select("doc_id", "start", "stop"))))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Number of words, number of words within spans, and the other words joined by spaces."""
    rows = []
    for text, own in zip(texts, spans):
        words, kept, at = text.as_py().split(), [], 0
        for span in sorted((s["start"], s["stop"]) for s in own.as_py() or ()):
            kept += words[at : span[0]]
            at = max(at, span[1])
        kept += words[at:]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the UTF-8 text of the words that stay, joined by spaces.

    A word goes if ``WIDTH`` consecutive words around it also stand in a document with a smaller doc_id. Words are what
    space and U+0009 to U+000D separate. What counts is the input, not what is left of it; repeats within a document
    stay. Null texts have no words. Rows without a doc_id stay whole. Rows that repeat a doc_id and its text are one document;
    where the texts differ, one text is that document, and the other rows stay whole. Columns of these three names are replaced.
    """
    prepare(docs.sparkSession)

    def body(text: str) -> Column:
        return F.coalesce(text, F.lit("")).cast("binary")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body("text").alias("text")).where("doc_id is not null")
    texts, clashing = first_texts(rows)
    spans = repeated_windows(texts).withColumnRenamed("doc_id", "_id")
    nested = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    found = nested.join(spans, "_id", "left").join(clashing.select(F.col("doc_id").alias("_id"), "own"), "_id", "left")
    own = F.when(F.col("own").isNull() | (F.col("own") == F.xxhash64(body("_row.text"))), F.col("spans"))
    without = F.arrow_udf(_without, "n_words long, n_removed long, kept binary")
    new = ("n_words", "n_removed", "kept")
    return found.select("_row", without(body("_row.text"), own).alias("_new")).select(
        *[F.col(f"_row.`{c}`") for c in docs.columns if c not in new], *[f"_new.{c}" for c in new])
