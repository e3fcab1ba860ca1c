"""Removal of repeated passages: every byte covered by a string of 100 bytes that also starts earlier in the corpus.

Sorting every suffix of the corpus would move a hundred times its size. Instead each window of 100 bytes is led by an
anchor, the 32 bytes in it with the smallest hash (the leftmost of equal ones). Equal windows have equal anchors, so
only windows whose anchor occurs twice can repeat. These are settled in two steps:

1. Neighbouring windows with one anchor form a stretch. Where the whole stretch occurs earlier, all of it repeats.
2. First occurrences of stretches that share an anchor but differ, as at the edges of copied passages, have their
   suffixes sorted: a mergesort whose comparisons find the common beginning of two suffixes by binary search over
   prefix hashes. Neighbours in that order with 100 bytes in common, checked byte by byte, repeat.

Anchors with very many different stretches around them are settled by counting whole windows instead, which spreads
them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.stored import stored
from portolan.llm.words import mix
from portolan.session import prepare

LENGTH = 100
ANCHOR = 32
#: Bytes handled at once; longer texts are cut into parts that overlap by LENGTH - 1 bytes.
PART = 1 << 20
#: Different stretches around one anchor that one task sorts.
CROWD = 5_000
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (
    np.cumprod(np.array([1] + [b] * (4 * PART), np.uint64), dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class Hashed:
    """Bytes with their prefix hashes, so that the hash of any range takes two look-ups."""

    def __init__(self, parts: list[bytes]):
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)
        terms = (self.bytes.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(self.bytes)]
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * _INVERSES[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes have in common at their beginning, up to LENGTH."""
        found = np.zeros(len(a), np.int64)
        for step in (64, 32, 16, 8, 4, 2, 1):
            fits = np.flatnonzero(found + step <= LENGTH)
            x, y = a[fits] + found[fits], b[fits] + found[fits]
            found[fits[self.of(x, step) == self.of(y, step)]] += step
        return found


def stretches(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the whole stretch, part, first window and number of windows, for every stretch."""
    text, sizes = Hashed(parts), np.array([len(p) for p in parts])
    n = len(text.bytes)
    if n < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    grams = mix(text.of(np.arange(n - ANCHOR + 1), ANCHOR))
    # High bits order the grams, low bits hold the place, so a minimum gives the leftmost smallest gram.
    low = np.uint64((1 << 23) - 1)
    lead, reach, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * reach <= width:
        lead, reach = np.minimum(lead[:-reach], lead[reach:]), 2 * reach
    lead = np.minimum(lead[: len(lead) - (width - reach)], lead[width - reach :])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(parts)), sizes)[: len(lead)]
    windows = np.flatnonzero(np.arange(len(lead)) + LENGTH <= ends[owner])
    place, owner = (lead[windows] & low).astype(np.int64), owner[windows]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    count = np.diff(first, append=len(windows))
    start = windows[first]
    whole = mix(text.of(start, count + LENGTH - 1) + count.astype(np.uint64))
    return grams[place[first]], whole, owner[first], start - (ends - sizes)[owner[first]], count


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of documents."""

    def finish(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ids, offsets = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        anchor, whole, part, start, count = stretches([h[2] for h in held])
        columns = anchor.astype(np.int64), whole.astype(np.int64), ids[part], start + offsets[part], count.astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "whole", "doc_id", "start", "count"])

    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            for at in range(0, len(text) - LENGTH + 1, PART):
                held.append((doc_id, at, text[at : at + PART + LENGTH - 1]))
                size += len(held[-1][2])
                if size > PART:
                    yield finish(held)
                    held, size = [], 0
    if held:
        yield finish(held)


def suffix_order(text: Hashed, starts: np.ndarray, group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The order that sorts suffixes within their groups, equal ones (up to LENGTH) by rank. Groups must lie together.

    A bottom-up mergesort of all groups at once: an element's place in the merged run is its own place plus the
    number of smaller elements in the run beside it, which a binary search finds.
    """
    n = len(starts)
    begins = np.flatnonzero(np.diff(group, prepend=group[0] - 1 if n else 0))
    sizes = np.diff(begins, append=n)
    begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    order, place, width = np.arange(n), np.arange(n) - begin, 1
    while width < sizes.max(initial=0):
        run = place // width
        low, high = (run ^ 1) * width, np.minimum((run ^ 1) * width + width, size)
        moving = np.flatnonzero(low < high)
        own, base, first = order[moving], begin[moving], low[moving]
        low, high = first.copy(), high[moving]
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) // 2
            a, b = own[searching], order[base[searching] + middle]
            common = text.common(starts[a], starts[b])
            at = np.minimum(common, LENGTH - 1)
            smaller = np.where(common == LENGTH, rank[b] < rank[a], text.bytes[starts[b] + at] < text.bytes[starts[a] + at])
            low[searching[smaller]] = middle[smaller] + 1
            high[searching[~smaller]] = middle[~smaller]
        target = base + np.minimum(run[moving], run[moving] ^ 1) * width + place[moving] % width + low - first
        order = order.copy()
        order[target] = own
        width *= 2
    return order


def repeated_windows(contexts: list[bytes], anchors: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context number and offset of each window that also starts earlier, in another context of its anchor."""
    text, sizes = Hashed(contexts), np.array([len(c) for c in contexts])
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(contexts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (np.cumsum(sizes) - sizes)[owner] + offset
    # Suffixes compete only with those of the same anchor and the same first bytes.
    key = mix(anchors[owner] + mix(text.of(place, ANCHOR)))
    order = np.argsort(key, kind="stable")
    changes = np.diff(key[order], prepend=key[order[0]] + np.uint64(1)) != 0
    group = np.cumsum(changes)
    several = np.bincount(group)[group] > 1
    order, group = order[several], group[several]
    if not len(order):
        return owner[:0], offset[:0]
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((starts[owner[order]] + offset[order], doc_ids[owner[order]]))] = np.arange(len(order))
    order = order[suffix_order(text, place[order], group, rank)]
    before, after = order[:-1], order[1:]
    beside = np.flatnonzero((group[1:] == group[:-1]) & (text.common(place[before], place[after]) == LENGTH))
    x, y = owner[before[beside]], owner[after[beside]]
    # A row that stands in the table twice is no earlier place.
    same = (doc_ids[x] != doc_ids[y]) | (starts[x] + offset[before[beside]] != starts[y] + offset[after[beside]])
    for step in range(LENGTH):
        same &= text.bytes[place[before[beside]] + step] == text.bytes[place[after[beside]] + step]
    found = after[beside[same]]
    return owner[found], offset[found]


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of contexts that arrive sorted by anchor, as spans."""

    def finish(table: pa.Table) -> pa.RecordBatch:
        ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        context, offset = repeated_windows(table["context"].to_pylist(), table["anchor"].to_numpy().astype(np.uint64), ids, starts)
        order = np.lexsort((offset, context))
        context, offset = context[order], offset[order]
        new = np.flatnonzero((np.diff(context, prepend=-1) != 0) | (np.diff(offset, prepend=-9) != 1))
        last = np.append(new[1:], len(context))[: len(new)] - 1
        begin = starts[context[new]] + offset[new]
        columns = ids[context[new]], begin, begin + offset[last] - offset[new] + LENGTH
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])

    held: list[pa.RecordBatch] = []
    for whole in batches:
        for low in range(0, len(whole), 5000):
            held.append(whole.slice(low, 5000))
            if sum(map(len, held)) >= 10_000:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield finish(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if held and sum(map(len, held)):
        yield finish(pa.Table.from_batches(held))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each document as one."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            own: list[dict] = []
            for span in sorted(spans, key=lambda s: s["start"]):
                if own and span["start"] <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], span["stop"])
                else:
                    own.append(span)
            merged.append(own)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(merged, batch.column("spans").type)], ["doc_id", "spans"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """doc_id and the array ``spans`` (start, stop) of what repeats, for documents where something does.

    ``texts`` has the columns doc_id (long, not null) and text (binary, not null).
    """
    found = texts.mapInArrow(_find, "anchor long, whole long, doc_id long, start long, count int")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = stored(found.join(shared, "anchor"))
    place = F.struct("doc_id", "start")
    firsts = stored(repeated.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.first("count").alias("count")))
    again = (
        repeated.join(firsts.select("anchor", "whole", "first"), ["anchor", "whole"]).where(place != F.col("first"))
        .select("doc_id", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("stop")))

    differing = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    edges = firsts.join(differing, "anchor").select(
        F.col("first.doc_id").alias("doc_id"), F.struct("anchor", "n", "first.start", "count").alias("edge"))
    contexts = (
        edges.groupBy("doc_id").agg(F.collect_list("edge").alias("edges")).join(texts, "doc_id")
        .select("doc_id", "text", F.explode("edges").alias("e"))
        .select(F.col("e.anchor").alias("anchor"), F.col("e.n").alias("n"), "doc_id", F.col("e.start").alias("start"),
                F.substring("text", (F.col("e.start") + 1).cast("int"), F.col("e.count") + LENGTH - 1).alias("context")))
    contexts = stored(contexts)
    at_edges = (
        contexts.where(F.col("n") <= CROWD).drop("n").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sort, "doc_id long, start long, stop long"))

    offsets = F.explode(F.sequence(F.lit(0), F.length("context") - LENGTH)).alias("offset")
    crowded = contexts.where(F.col("n") > CROWD).select("doc_id", "start", "context", offsets).select(
        F.substring("context", F.col("offset") + 1, F.lit(LENGTH)).alias("window"),
        F.struct("doc_id", (F.col("start") + F.col("offset")).alias("start")).alias("place"))
    earliest = crowded.groupBy("window").agg(F.min("place").alias("first"))
    in_crowds = crowded.join(earliest, "window").where("place != first").select(
        "place.doc_id", "place.start", (F.col("place.start") + LENGTH).alias("stop"))

    spans = again.union(at_edges).union(in_crowds)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")).mapInArrow(
        _merge, "doc_id long, spans array<struct<start:long,stop:long>>")


def first_texts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of doc_id and text with one text for each doc_id; and the ids that had several, with the ``own`` text's hash."""
    text = F.xxhash64("text")
    clashing = stored(rows.groupBy("doc_id").agg(F.min(text).alias("own"), F.max(text).alias("last")).where("own < last"))
    if clashing.isEmpty():
        return rows, clashing
    return rows.join(clashing, "doc_id", "left").where("own is null or own = xxhash64(text)").select("doc_id", "text"), clashing


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the byte ranges that repeat, and ``kept``, the other bytes of the UTF-8 text.

    A null text counts as empty. Rows without a doc_id stay whole. Rows that repeat a doc_id and its text are one
    document; where the texts differ, the first text is that document, and the other rows stay whole.
    """
    prepare(docs.sparkSession)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("text"))
    ids = rows.where("doc_id is not null")
    texts, clashing = first_texts(ids)
    spans = repeated_spans(texts).withColumnRenamed("doc_id", "_id")
    nested = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    found = nested.join(spans, "_id", "left").join(clashing.select(F.col("doc_id").alias("_id"), "own"), "_id", "left")
    found = found.withColumn("_text", F.coalesce("_row.text", F.lit("")).cast("binary"))  # after the shuffle, which moves texts once
    spans = F.when(F.col("own").isNull() | (F.col("own") == F.xxhash64("_text")), F.col("spans"))
    whole = found.select("_row", "_text", F.coalesce(spans, F.array().cast("array<struct<start:bigint,stop:bigint>>")).alias("spans"))

    def cut(taken, span):
        piece = F.substring("_text", (taken["at"] + 1).cast("int"), (span["start"] - taken["at"]).cast("int"))
        return F.struct(F.concat(taken["kept"], piece).alias("kept"), span["stop"].alias("at"))

    begin = F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at"))
    kept = F.aggregate("spans", begin, cut, lambda taken: F.concat(
        taken["kept"], F.substring("_text", (taken["at"] + 1).cast("int"), F.length("_text"))))
    return whole.select("_row.*", "spans", F.when(F.size("spans") > 0, kept).otherwise(F.col("_text")).alias("kept"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Characters that lose some of their bytes go whole (in texts that hold U+FFFD already, they become that).
    Documents of which nothing is left go too; those that were empty stay.
    """
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}  # so that none clashes with the new ones
    held = docs.withColumnsRenamed(others)
    found = remove_repeats(held).where("length(kept) > 0 or size(spans) = 0")
    valid = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may fall inside a character
    shorter = F.when(F.contains("text", F.lit("\ufffd")), valid).otherwise(F.replace(valid, F.lit("\ufffd"), F.lit("")))
    cut = found.withColumn("text", F.when(F.size("spans") > 0, shorter).otherwise(F.col("text")))
    return cut.select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])
