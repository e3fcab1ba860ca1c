"""Packing of tokenized documents into training sequences of a fixed window.

Documents longer than the window are first cut into full windows and a rest. The pieces are then packed best-fit
decreasing: longest first, each into the open window with the least room that still holds it. Packing needs only
lengths, so token ids never leave the task that made them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.stored import stored
from portolan.llm.tokens import encoded, read_spec
from portolan.session import prepare

#: Tokens packed together in one task. Enough windows that the few half-empty ones at the end hardly count.
GROUP_TOKENS = 8_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Window number and offset of each piece; ``lengths`` must fall and lie in 1 to ``window``.

    A segment tree over remaining capacities counts the open windows in each range, so the tightest open window is
    found in logarithmic time.
    """
    size = 1 << window.bit_length()
    tree = [0] * (2 * size)
    open_windows: list[list[int]] = [[] for _ in range(size)]
    placed, n_windows = [], 0

    def count(capacity: int, change: int) -> None:
        node = size + capacity
        while node:
            tree[node] += change
            node //= 2

    for length in lengths:
        node = size + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node //= 2
            node = node + 1 if node > 1 else 0
        if node:
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - size
            number = open_windows[room].pop()
            count(room, -1)
        else:
            room, number, n_windows = window, n_windows, n_windows + 1
        placed.append((number, window - room))
        if room > length:
            open_windows[room - length].append(number)
            count(room - length, 1)
    return placed


def cut_documents(docs: DataFrame, spec: str, end_id: int, window: int) -> DataFrame:
    """One row for each piece of each document: full windows, then the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, ids in encoded(batches, spec, end_id):
            total = len(ids) // 4
            for start in range(0, total, window):
                part = ids[4 * start : 4 * (start + window)]
                rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            if len(rows) >= 10_000:
                yield _batch(rows, 5)
                rows = []
        yield _batch(rows, 5)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple], n_columns: int) -> pa.RecordBatch:
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")[:n_columns]
    columns = zip(*rows) if rows else [[]] * n_columns
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], list(names))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Where each piece of each document lies: ``sequence_id`` and ``offset``, gapless from 0.

    Also returns the piece's place in its document (``start``, ``length``), the CRC of its ids and the document's
    token count. ``tokenizer`` is the path of a tokenizer file. Each document ends with ``end_id``, so null and empty
    texts take one token. Rows that repeat a doc_id, and rows without one, are packed as documents of their own.
    Sequence ids are unique but not consecutive.
    """
    spark = prepare(docs.sparkSession)
    pieces = stored(cut_documents(docs, read_spec(spark, tokenizer), end_id, window))
    total = pieces.agg(F.sum("length")).head()[0] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        rows.sort(key=lambda r: (-r[2], r[0] is None, r[0] or 0, r[1], r[3]))
        first = TaskContext.get().partitionId() << 32
        spots = best_fit_decreasing([r[2] for r in rows], window)
        for at in range(0, len(rows), 10_000):
            yield _batch([(*row, first + number, offset) for row, (number, offset) in
                          zip(rows[at : at + 10_000], spots[at : at + 10_000])], 7)

    groups = 1 + int(total) // GROUP_TOKENS
    return pieces.repartition(groups, "doc_id", "start").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids``, without padding.

    ``placed`` is what ``pack`` returned for ``docs``, whose doc_ids must be unique and not null.
    """
    spec = read_spec(prepare(docs.sparkSession), tokenizer)
    spots = placed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("spots"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (_, ids), places in zip(encoded(iter([batch]), spec, end_id), batch.column("spots").to_pylist()):
                rows += [(p["sequence_id"], p["offset"], ids[4 * p["start"] : 4 * (p["start"] + p["length"])]) for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([memoryview(r[2]).cast("I").tolist() for r in rows], pa.list_(pa.int64()))],
                ["sequence_id", "offset", "ids"])

    parts = docs.join(spots, "doc_id").select("doc_id", "text", "spots").mapInArrow(
        fill, "sequence_id long, offset long, ids array<long>")
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids"))
