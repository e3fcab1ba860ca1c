"""SimHash fingerprints of documents, and the search for fingerprints that differ in few bits.

Every distinct word of a text votes on each of 128 bits, with a weight of one plus the logarithm of its count; the majority
sets the bit. The share of equal bits then estimates the cosine between two documents' weighted words.

The search splits fingerprints into six blocks of bits. Two that differ in at most 17 bits have, by pigeonhole, a block
with at most two errors. So each fingerprint is listed in six tables, sorted by another block in each, and a query
looks up its own block and all that differ from it in one or two bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from portolan.llm.stored import stored
from portolan.llm.words import mix, shingles
from portolan.session import prepare

BITS = 128
#: Weights are whole numbers, so that a sum doesn't depend on its order; a word that occurs once has this one.
UNIT = 64
#: Words whose votes are counted at once, few enough for the processor's cache, and bytes of text that are fingerprinted at once.
SLICE, TEXT_BYTES = 4096, 2_000_000
#: Bits in which copies with some edits differ at most: of documents that share four fifths of their five-word runs, nearly all.
RADIUS = 17
#: The half of the fingerprint, lowest bit and width of the block that each table is sorted by.
TABLES = [(half, low, width) for half in (0, 1) for low, width in ((0, 22), (22, 21), (43, 21))]
#: Fingerprints of each side that one task compares, and look-ups or pairs that are held at once.
BLOCK, PAIRS = 1 << 13, 1 << 20


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of two 64-bit halves for each UTF-8 text; texts without words get zeros."""
    words, sizes = shingles(texts, 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[: len(words)])
    weights = np.rint(UNIT * (1 + np.log(np.diff(np.append(new, len(words)))))).astype(np.int64)
    words, owner = words[new], owner[new]
    order = np.lexsort((weights, owner))
    words, owner, weights = words[order], owner[order], weights[order]
    votes = np.zeros((len(texts), BITS), np.int64)
    for low in range(0, len(words), SLICE):
        part, texts_of, weight = (x[low : low + SLICE] for x in (words, owner, weights))
        # One byte for each bit: adding 64-bit numbers counts eight bits at once, for up to 255 words of one text and weight.
        bits = np.unpackbits(np.stack([part, mix(part + np.uint64(1))], 1).view("u1"), axis=1).view(np.uint64)
        runs = np.flatnonzero((np.diff(texts_of, prepend=-1) != 0) | (np.diff(weight, prepend=-1) != 0))
        starts = np.union1d(runs, np.arange(0, len(part), 255))
        counts = np.add.reduceat(bits, starts, axis=0).view("u1")
        firsts = np.flatnonzero(np.diff(texts_of[starts], prepend=-1))
        votes[texts_of[starts][firsts]] += np.add.reduceat(counts * weight[starts, None], firsts, axis=0)
    totals = np.bincount(owner, weights, len(texts))
    return np.packbits(2 * votes > totals[:, None], axis=1).view(">u8").astype(np.uint64)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated cosine, from 0 to 1, between the documents of two columns of fingerprints."""
    differing = np.bitwise_count(one ^ other).sum(1)
    return np.where(differing == 0, 1.0, np.clip(np.cos(np.pi * differing / BITS), 0, 1))


def hexadecimal(half_0: str, half_1: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(half_0), 16, "0"), F.lpad(F.hex(half_1), 16, "0")))


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in stretches of ascending doc_id, each stretch followed by the first document of the next one.

    A stretch is a range of ids, so no task holds more than its share. Only a few ids for each stretch reach the driver.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = np.unique(np.array(keyed.approxQuantile("key", [i / n for i in range(1, n)], 0.2 / n), np.float64))

    @pandas_udf("int")
    def stretch(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy().astype(np.float64), "right").astype(np.int32))

    placed = keyed.withColumn("stretch", stretch("key"))
    firsts = sorted(placed.groupBy("stretch").agg(F.min("key")).collect())
    before = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    following = keyed.where(F.col("key").isin([key for key, _ in before])).join(
        F.broadcast(spark.createDataFrame(before, "key long, stretch int")), "key")
    return (
        placed.withColumn("follows", F.lit(False))
        .unionByName(following.withColumn("follows", F.lit(True)))
        .repartitionByRange("stretch")
        .sortWithinPartitions("stretch", "follows", "key", "text")
        .select("doc_id", "text", "stretch", "follows"))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Each document with the text of the next one."""
    held = done = None
    for batch in batches:
        for doc_id, text, stretch, follows in zip(*(batch.column(i) for i in range(4))):
            stretch, text = stretch.as_py(), text.as_py().decode()
            if stretch == done:
                continue  # a repeated row of the next stretch's first document
            if held is not None:
                yield *held, text
            held = None if follows.as_py() else (doc_id.as_py(), text)
            if held is None:
                done = stretch


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``fingerprint_documents``: fingerprints of documents, edited documents and next documents."""

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, edited, following = zip(*rows)
        n = len(rows)
        # The next text is mostly that of the next row, whose fingerprint is made anyway.
        apart = [i for i in range(n) if i + 1 == n or following[i] != texts[i + 1]]
        found = fingerprints([*texts, *edited, *(following[i] for i in apart)])
        own, changed, other = found[:n], found[n : 2 * n], np.roll(found[:n], -1, axis=0)
        other[apart] = found[2 * n :]
        columns = {
            "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(t.decode()) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
            **{f"f{i}": pa.array(own[:, i].astype(np.int64)) for i in (0, 1)},
            **{f"e{i}": pa.array(changed[:, i].astype(np.int64)) for i in (0, 1)},
            "near_edited": pa.array(likeness(own, changed)), "near_next": pa.array(likeness(own, other)),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows, size = [], 0
    for doc_id, text, following in _pairs(batches):
        half = len(text) // 2
        rows.append((doc_id, text.encode(), (text[: len(text) - half] + following[:half]).encode(), following.encode()))
        size += len(text) + len(following)
        if size > TEXT_BYTES:
            yield finish(rows)
            rows, size = [], 0
    if rows:
        yield finish(rows)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints, and how they move when the second half of a text is replaced by the next document's beginning.

    The next document is that with the next larger doc_id; after the last comes the first. Null texts count as empty.
    Rows that repeat a doc_id follow each other in the order of their texts, and rows without one come first.
    Returns doc_id, n_chars, edited_sha256, the halves f0, f1 (own) and e0, e1 (edited text), near_edited, near_next.
    """
    prepare(docs.sparkSession)
    return _with_next(docs).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, f0 long, f1 long, e0 long, e1 long, near_edited double, near_next double")


def _masks(width: int, errors: int) -> np.ndarray:
    """All numbers of ``width`` bits with at most ``errors`` of them set."""
    found = [0]
    for bit in range(width):
        found += [mask | 1 << bit for mask in found if mask.bit_count() < errors]
    return np.array(found, np.uint64)


def _block(halves: np.ndarray, table: int) -> np.ndarray:
    half, low, width = TABLES[table]
    return halves[:, half] >> np.uint64(low) & np.uint64((1 << width) - 1)


def _count_pairs(asked: pa.Table, known: pa.Table, radius: int, cell_bits: int) -> pa.Table:
    """For one cell of one table: how many rows the known fingerprints near each asked one stand for."""
    errors, table = radius // len(TABLES), known["table"][0].as_py()
    queries, others = (np.stack([t[c].to_numpy() for c in ("f0", "f1")], 1).view(np.uint64) for t in (asked, known))
    order = np.argsort(_block(others, table))
    others, copies = others[order], known["copies"].to_numpy()[order]
    keys = _block(others, table)
    rest = TABLES[table][2] - cell_bits  # bits of the block below those that name the cell
    own = _block(queries, table)
    there = np.uint64(asked["cell"][0].as_py() << rest) | own & np.uint64((1 << rest) - 1)
    spent, counts = np.bitwise_count(own ^ there), np.zeros(len(queries), np.int64)
    for used in range(errors + 1):
        masks, rows = _masks(rest, errors - used), np.flatnonzero(spent == used)
        step = max(1, PAIRS // max(len(masks), len(keys)))
        for at in (rows[low : low + step] for low in range(0, len(rows), step)):
            wanted = (there[at, None] ^ masks).ravel()
            first = np.searchsorted(keys, wanted)
            hits = np.searchsorted(keys, wanted, "right") - first
            other = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            query = np.repeat(np.repeat(at, len(masks)), hits)
            differing = queries[query] ^ others[other]
            near = np.bitwise_count(differing).sum(1) <= radius
            for earlier in range(table):  # a pair counts in the first table where it meets
                near &= np.bitwise_count(_block(differing, earlier)) > errors
            counts += np.bincount(query[near], copies[other[near]], len(queries)).astype(np.int64)
    return asked.select(["f0", "f1"]).append_column("n", pa.array(counts)).filter(pa.array(counts > 0))


def count_similar(prints: DataFrame, queries: Column, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint (f0, f1) of the rows where ``queries`` holds: ``n_similar``, the rows within ``radius`` bits.

    The tables are cut into cells by the first bits of their block, the more the larger the corpus, and a query visits the
    cells that lie within its errors. Cells that hold many fingerprints, as of a large family of edited copies, are dealt into
    blocks on both sides. Pairs are counted inside the tasks and never become rows. The count includes the query's own row.
    """
    distinct = stored(prints.groupBy("f0", "f1").agg(
        F.count("*").alias("copies"), F.max(F.coalesce(queries, F.lit(False))).alias("asked")))
    cell_bits = min(20, max(6, (distinct.count() // BLOCK).bit_length()))
    cells = F.array(*[
        F.shiftrightunsigned(f"f{half}", low + width - cell_bits).bitwiseAND(F.lit((1 << cell_bits) - 1)) for half, low, width in TABLES])
    listed = distinct.select("f0", "f1", "copies", "asked", F.posexplode(cells).alias("table", "cell"))
    near = F.explode(F.array(*[F.lit(int(mask)) for mask in _masks(cell_bits, radius // len(TABLES))]))
    visits = listed.where("asked").select("f0", "f1", "table", "cell", near.alias("mask")).withColumn("cell", F.col("cell").bitwiseXOR(F.col("mask")))

    place = ["table", "cell"]
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = listed.groupBy(place).agg(blocks.alias("n_known")).join(visits.groupBy(place).agg(blocks.alias("n_asked")), place)

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("f0", "f1"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    known = listed.join(sizes, place).select("f0", "f1", "copies", *place, own("n_known").alias("i"), every("n_asked").alias("j"))
    asked = visits.join(sizes, place).select("f0", "f1", *place, every("n_known").alias("i"), own("n_asked").alias("j"))
    asked = asked.toDF(*asked.columns)  # columns of their own, as both sides come from one table

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("f0", "f1", "n")})
        return _count_pairs(left, right, radius, cell_bits)

    key = [*place, "i", "j"]
    found = asked.groupBy(key).cogroup(known.groupBy(key)).applyInArrow(compare, "f0 long, f1 long, n long")
    return found.groupBy("f0", "f1").agg(F.sum("n").alias("n_similar"))


def fingerprint_report(docs: DataFrame, queries: Column, radius: int = RADIUS) -> DataFrame:
    """``fingerprint_documents`` with hexadecimal fingerprints and, for rows where ``queries`` holds, ``n_similar``.

    That counts the documents, with the row's own, whose fingerprints differ from its own in at most ``radius`` bits.
    """
    prints = stored(fingerprint_documents(docs))
    found = count_similar(prints, queries, radius)
    # Only queries look their count up, so equal fingerprints of other rows are not shuffled to one place.
    asked = prints.where(queries).join(found, ["f0", "f1"])
    rest = prints.where(~F.coalesce(queries, F.lit(False))).withColumn("n_similar", F.lit(None).cast("long"))
    return asked.unionByName(rest).select(
        "doc_id", "n_chars", "edited_sha256", hexadecimal("f0", "f1").alias("fingerprint"),
        hexadecimal("e0", "e1").alias("edited_fingerprint"), "near_edited", "near_next", "n_similar")
