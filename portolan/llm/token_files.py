"""Token-id files compressed with a grammar of repeated id pairs.

Documents are tokenized in ascending doc_id order and written as shards of about a million ids, a row each of a
Parquet table, so Spark's own commit protects the files. Inside a shard, frequent neighbouring pairs are replaced by
new symbols, round after round, until no pair pays for a rule (Re-Pair, with the most frequent pairs of a round replaced
at once). The shard keeps the rules, how many ids each symbol stands for, and the ids before every thousandth symbol, so any range of ids can be
decoded without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.tokens import encoded, read_spec
from portolan.llm.words import mix
from portolan.session import prepare

SHARD_TOKENS = 1_000_000
#: A rule takes 12 bytes, and each use saves about two.
LEAST_USES = 12
BLOCK = 1024
FORMAT = ("partition int, shard int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
          "first_symbol long, rules binary, lengths binary, symbols binary, blocks binary")


def _planes(values: np.ndarray) -> bytes:
    """32-bit values by byte position, which general compression packs far better than whole values."""
    return np.ascontiguousarray(values.astype("<u4").view("u1").reshape(-1, 4).T).tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, -1).T).view("<u4").ravel()


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """First symbol free for rules, the rules (pairs of symbols; rule i makes first + i), and the remaining symbols."""
    first = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), []
    free = first
    places = np.arange(len(symbols) - 1)  # of pairs that may be frequent; the others never become so again
    while True:
        left, right = symbols[places], symbols[places + 1]
        # Counts by a hash of the pair are never too low, so they leave few positions to count exactly.
        slots = ((left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA6B))) >> np.uint32(12)
        often = np.flatnonzero(np.bincount(slots, minlength=1 << 20)[slots] >= LEAST_USES)
        places = likely = places[often]
        left, right, slots = left[often], right[often], slots[often]
        # In a run of one symbol, every second pair counts, from the left.
        same = left == right
        if same.any():
            order = np.arange(len(likely))
            goes_on = same & (np.diff(likely, prepend=-2) == 1) & np.append(False, same[:-1])[: len(same)]
            counted = (order - np.maximum.accumulate(np.where(goes_on, 0, order))) % 2 == 0
            likely, left, right, slots = likely[counted], left[counted], right[counted], slots[counted]
        keys = (left.astype(np.uint64) << np.uint64(32)) | right
        pairs, uses = np.unique(keys, return_counts=True)
        frequent = uses >= max(LEAST_USES, uses.max(initial=0) // 4)
        chosen, uses = pairs[frequent], uses[frequent]
        if not len(chosen):
            break
        # The hashes of chosen pairs leave few places to look up.
        high, low = (chosen >> np.uint64(32)).astype(np.uint32), chosen.astype(np.uint32)
        taken = np.zeros(1 << 20, bool)
        taken[((high * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA6B))) >> np.uint32(12)] = True
        some = np.flatnonzero(taken[slots])
        rule = np.minimum(np.searchsorted(chosen, keys[some]), len(chosen) - 1)
        found = chosen[rule] == keys[some]
        at, rule = likely[some[found]], rule[found]
        # Where chosen pairs overlap, the more frequent one is replaced, so copies of a text are replaced alike.
        rank = np.empty(len(chosen), np.int64)
        rank[np.lexsort((mix(chosen), uses))] = np.arange(len(chosen))
        more, overlap = np.diff(rank[rule]), np.diff(at) == 1
        kept = ~(np.append(False, overlap & (more < 0)) | np.append(overlap & (more > 0), False))
        at, rule = at[kept], rule[kept]
        pays = np.bincount(rule, minlength=len(chosen)) >= LEAST_USES
        at, rule, chosen = at[pays[rule]], (np.cumsum(pays) - 1)[rule[pays[rule]]], chosen[pays]
        # Only pairs beside a replacement are new.
        again = np.zeros(len(symbols) + 1, bool)
        again[places] = again[at] = True
        again[at - 1] = True  # before the first symbol this is the spare last place
        again[-1] = False
        symbols = symbols.copy()
        symbols[at] = free + rule
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, places = symbols[stay], np.flatnonzero(again[:-1][stay])
        places = places[places < len(symbols) - 1]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        free += len(chosen)
    return first, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), symbols


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule's symbol stands for. Rules only name symbols of earlier rounds."""
    lengths = np.zeros(len(rules), np.int64)
    while len(rules) and not lengths.all():
        parts = np.where(rules < first, 1, lengths[np.maximum(rules.astype(np.int64) - first, 0)])
        lengths = np.where(parts.all(1), parts.sum(1), 0)
    return lengths


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while (composed := symbols >= first).any():
        at = np.cumsum(composed + 1) - composed - 1
        pairs = rules[symbols[composed] - first]
        symbols = np.repeat(symbols, composed + 1)
        symbols[at[composed]], symbols[at[composed] + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


class Shard:
    """A written shard; ``ids`` decodes any range of it."""

    def __init__(self, row: dict):
        self.first = row["first_symbol"]
        self.rules = _values(row["rules"]).reshape(-1, 2)
        self.symbols = _values(row["symbols"])
        self.blocks = np.frombuffer(row["blocks"], "<i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        low = np.searchsorted(self.blocks, start, "right") - 1
        high = np.searchsorted(self.blocks, stop, "left")
        part = expand(self.symbols[low * BLOCK : high * BLOCK], self.first, self.rules)
        return part[start - self.blocks[low] : stop - self.blocks[low]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer file. Null and empty texts give the end id alone. Rows that repeat a
    doc_id are all written, in the order of their texts; rows without one come first.
    """
    spec = read_spec(prepare(docs.sparkSession), tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        partition, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            first, rules, symbols = compress(ids)
            lengths = expansion_lengths(first, rules)
            spans = np.concatenate([np.ones(first, np.int64), lengths])[symbols]
            blocks = np.concatenate([[0], np.cumsum(spans)])[:-1:BLOCK]
            row = (partition, number, before, len(ids), doc_ids, [len(t) // 4 for t in texts], first, _planes(rules.ravel()),
                   _planes(lengths), _planes(symbols), blocks.astype("<i8").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES)], _NAMES)

        for doc_id, ids in encoded(batches, spec, end_id):
            doc_ids.append(doc_id)
            texts.append(ids)
            size += len(ids) // 4
            if size >= SHARD_TOKENS:
                yield shard()
                number, before, doc_ids, texts, size = number + 1, before + size, [], [], 0
        if texts:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(shards, FORMAT).write.option("compression", "zstd").parquet(path)


_NAMES = [column.split()[0] for column in FORMAT.split(", ")]
_TYPES = [{"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}[column.split()[1]]
          for column in FORMAT.split(", ")]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: its place (``start``, ``n_tokens``) in the whole stream of ids, and the ids' CRC."""
    files = spark.read.schema(FORMAT).parquet(path)
    # One total for each partition that wrote, so this is a short list however large the files are.
    totals = sorted(files.groupBy("partition").agg(F.sum("n_ids").alias("n")).collect())
    starts, base = {}, 0
    for partition, n in totals:
        starts[partition], base = base, base + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, at = Shard(row), 0
                start, rows = starts[row["partition"]] + row["first_id"], []
                ids = shard.ids(0, row["n_ids"]).astype("<u4").tobytes()
                for doc_id, n in zip(row["doc_ids"], row["doc_lengths"]):
                    rows.append((doc_id, start + at, n, zlib.crc32(ids[4 * at : 4 * (at + n)])))
                    at += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
