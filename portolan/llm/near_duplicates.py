"""Near-duplicate documents by MinHash signatures and a multi-index search over them.

A document's signature holds 72 symbols of 16 bits, each the smallest of its shingles under another hash; the share of equal
symbols estimates the Jaccard similarity. The signature is split into 12 chunks of 6 symbols. Two signatures that
differ in at most 23 symbols have, by pigeonhole, a chunk with at most one error. So every document is listed under
each chunk with each one symbol left out, and such pairs always meet. A pair at similarity 0.8 is missed with a
probability of some ten in a million, more similar ones far more rarely. Every link is confirmed on the full sets.

Large groups of copies cost no more than their size. Documents with equal sets are one class from the start. In each
list, all classes are first compared with the one that meets the most others; only those that end up outside its component are then
compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.links import components
from portolan.llm.stored import stored
from portolan.llm.words import mix, shingles, slices
from portolan.session import prepare

CHUNKS, SYMBOLS = 12, 6
#: Four bits of each of 64 symbols are compared before any texts are. At similarity 0.8 about 12 symbols differ there,
#: and more than this with a probability of a few in a million; at 0.4 it is 36.
SKETCH_ERRORS = 26
SKETCH = ["s0", "s1", "s2", "s3"]
#: Documents of a group that one task compares with as many others.
BLOCK = 1000
_MULTIPLIERS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, A-Z lower-cased, sorted, one text after another; and their counts."""
    runs, sizes = shingles([text.lower() for text in texts], width)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.bincount(owner[new], minlength=len(texts))


def signatures(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of symbols for each set; every set must have members."""
    starts = np.cumsum(sizes) - sizes
    lowest = [np.minimum.reduceat(runs * m, starts) for m in _MULTIPLIERS]
    return (mix(np.stack(lowest, 1)) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk with every one of its symbols left out."""
    keys = []
    for chunk in range(CHUNKS):
        own = symbols[:, chunk * SYMBOLS : (chunk + 1) * SYMBOLS].astype(np.uint64)
        marked = mix(own + (np.arange(SYMBOLS, dtype=np.uint64) + np.uint64(chunk * SYMBOLS + 1)) * np.uint64(1 << 20))
        keys.append(marked.sum(1, dtype=np.uint64)[:, None] - marked)
    return np.concatenate(keys, 1)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set hash and signature of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                runs, sizes = shingle_sets(batch.column("text").to_pylist(), width)
                full = sizes > 0
                sums, signed = np.zeros((len(batch), 2), np.uint64), np.zeros((len(batch), CHUNKS * SYMBOLS), np.uint16)
                if full.any():
                    starts = (np.cumsum(sizes) - sizes)[full]
                    sums[full] = np.stack([np.add.reduceat(mix(runs + np.uint64(i)), starts) for i in (1, 2)], 1)
                    signed[full] = signatures(runs, sizes[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes.astype(np.int64)), *(pa.array(sums[:, i].astype(np.int64)) for i in (0, 1)),
                     pa.array([row.tobytes() for row in signed], pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "h0", "h1", "signature"])

    return docs.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, h0 long, h1 long, signature binary")


def _list(classes: DataFrame) -> DataFrame:
    """Each class under all keys of its signature."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(len(batch), -1)
                found = chunk_keys(symbols)
                nodes = np.repeat(batch.column("node").to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().astype(np.int64)), pa.array(nodes)], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(keys, "key long, node long")


def _sketches(classes: DataFrame) -> DataFrame:
    """Set size, and one number for each of the four lowest bits of the first 64 symbols."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(len(batch), -1)[:, :64]
                bits = [np.packbits((symbols >> i & 1).astype(bool), axis=1).view("<i8").ravel() for i in range(len(SKETCH))]
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n_shingles"), *map(pa.array, bits)], ["node", "size", *SKETCH])

    return classes.select("node", "n_shingles", "signature").mapInArrow(
        sketch, "node long, size long, " + ", ".join(f"{s} long" for s in SKETCH))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow two sets to have ``percent`` of their union in common."""
    differing = reduce(Column.bitwiseOR, [F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}")) for s in SKETCH])
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (F.bit_count(differing) <= SKETCH_ERRORS)


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs a, b whose full sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text_a", "text_b"):
                n = len(batch)
                runs, sizes = shingle_sets(batch.column("text_a").to_pylist() + batch.column("text_b").to_pylist(), width)
                owner = np.repeat(np.arange(2 * n) % n, sizes)
                order = np.lexsort((runs, owner))
                runs, owner = runs[order], owner[order]
                common = np.bincount(owner[1:][(runs[1:] == runs[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
                linked = (100 * common >= percent * (sizes[:n] + sizes[n:] - common)) & (common > 0)
                yield batch.filter(pa.array(linked)).select(["a", "b"])

    left = texts.toDF("a", "text_a")
    right = texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct()


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as all pairs where the matrix ``linked`` holds, but only one for each node."""
    a, b, waiting = [left[:0]], [left[:0]], linked.any(1)
    while waiting.any():
        first = int(np.argmax(waiting))
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        rows[first], new = True, np.array([first])
        while len(new):
            found = linked[new].any(0) & ~columns
            columns |= found
            new = np.flatnonzero(linked[:, found].any(1) & ~rows)
            rows[new] = True
        members = np.concatenate([left[rows], right[columns]])
        a.append(np.full(len(members), left[first]))
        b.append(members)
        waiting &= ~rows
    return np.concatenate(a), np.concatenate(b)


def _compare_outside(groups: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links a, b that join the ``outside`` nodes of each pivot with those of all its nodes that they resemble.

    Both sides are dealt into blocks, and each pair of blocks is one matrix product that returns one link for each node, so
    that neither a task nor the number of rows grows with the square of a group.
    """
    sizes = groups.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if("outside").alias("n_outside")).where("n > 1 and n_outside > 0")
    blocks = {n: F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n", "n_outside")}
    sized = groups.join(sizes, "pivot").select("*", F.xxhash64("node").alias("hash"))
    numbers = {n: F.pmod("hash", blocks[n]).cast("int") for n in blocks}
    every = {n: F.explode(F.sequence(F.lit(0), blocks[n] - 1)) for n in blocks}
    left = sized.where("outside").select("pivot", numbers["n_outside"].alias("i"), every["n"].alias("j"), F.lit(True).alias("left"), "node")
    right = sized.select("pivot", every["n_outside"].alias("i"), numbers["n"].alias("j"), F.lit(False).alias("left"), "node")

    def links(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        runs, lengths = shingle_sets(rows["text"].to_pylist(), width)
        nodes, on_left = rows["node"].to_numpy(), rows["left"].to_numpy()
        keys = np.stack([rows[c].to_numpy() for c in ("pivot", "i", "j")], 1)
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        for low, high in zip(edges, np.append(edges[1:], len(nodes))):
            side, size = on_left[low:high], lengths[low:high]
            owner = np.repeat(np.arange(high - low), size)
            _, member = np.unique(runs[ends[low] : ends[high]], return_inverse=True)
            common = np.zeros((side.sum(), (~side).sum()), np.float32)
            for at in range(0, member.max(initial=-1) + 1, 5000):
                part = (member >= at) & (member < at + 5000)
                held = np.zeros((high - low, 5000), np.float32)
                held[owner[part], member[part] - at] = 1
                common += held[side] @ held[~side].T
            linked = (100 * common >= percent * (size[side][:, None] + size[~side] - common)) & (common > 0)
            yield spanning_links(linked, nodes[low:high][side], nodes[low:high][~side])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: pa.Table) -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*links(rows)))
            new = a != b
            return pa.RecordBatch.from_arrays([pa.array(a[new]), pa.array(b[new])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for whole in batches:
            for batch in slices(whole, "text") if len(whole) else ():
                held.append(batch)
                rows = pa.Table.from_batches(held)
                last = [rows[c].to_numpy() == rows[c][-1].as_py() for c in ("pivot", "i", "j")]
                cut = int(np.argmax(last[0] & last[1] & last[2]))  # the last pair of blocks may go on
                if cut:
                    yield finish(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield finish(pa.Table.from_batches(held))

    key = ["pivot", "i", "j"]
    return (
        left.union(right).join(texts.toDF("node", "text"), "node").select(*key, "left", "node", "text")
        .repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long").distinct())


def _body(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _judged(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, with each row's ``text_hash`` and ``root``, which names its component.

    Different components have the same ``component_id`` where different texts share a doc_id, but never the same root.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _body("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    described = stored(_describe(rows, width))
    by_set = ["n_shingles", "h0", "h1"]
    classes = stored(
        described.where("doc_id is not null and n_shingles > 0")
        .groupBy(by_set).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("signature").alias("signature"))
        .select(*by_set, F.col("first.doc_id").alias("node"), "first", "signature"))
    # A class goes by its first doc_id. Where different texts share that, their classes go by hashes of their sets.
    clashing = stored(classes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"))
    clean = clashing.isEmpty()
    if not clean:
        node = F.when(F.col("n").isNotNull(), F.shiftright(F.xxhash64(*by_set), 1)).otherwise(F.col("node"))
        classes = stored(classes.join(clashing, "node", "left").withColumn("node", node).drop("n"))

    listed = _list(classes)
    # Most keys name one class only and go at once.
    shared = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(listed.join(shared, "key"))
    # The original of many edited copies is closer to them than they are to each other. It shares the most places.
    places = met.groupBy("node").agg(F.sum("n").alias("places"))
    pivots = met.join(places, "node").groupBy("key").agg(F.max(F.struct("places", (-F.col("node")).alias("low"))).alias("hub"))
    met = stored(met.select("key", "node").join(pivots.select("key", (-F.col("hub.low")).alias("pivot")), "key"))
    sketches = stored(_sketches(classes).join(met.select("node").distinct(), "node"))
    firsts = classes.select("node", "first.*").join(sketches.select("node"), "node")
    texts = stored(rows.join(firsts, ["doc_id", "text_hash"]).select("node", "text").distinct())

    stars = met.where("node != pivot").select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct()
    near = (
        stars.join(sketches.withColumnRenamed("node", "a").alias("x"), "a").join(sketches.withColumnRenamed("node", "b").alias("y"), "b")
        .where(_alike("x", "y", percent)).select("a", "b"))
    links = stored(_confirm(near, texts, width, percent))

    # Whoever met a pivot and is outside its component is compared with everybody else who met it.
    roots = components(links)
    stars = stars.union(stars.select("b", "a")).join(met.select("pivot").distinct(), F.col("a") == F.col("pivot"))
    groups = stars.select("pivot", F.col("b").alias("node"))
    placed = stored(
        groups.join(roots, "node", "left").join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
        .select("pivot", "node", (F.coalesce("root", "node") != F.coalesce("pivot_root", "pivot")).alias("outside")))
    more = stored(_compare_outside(placed, texts, width, percent))
    if not more.isEmpty():
        roots = components(links.union(more))

    merged = classes.join(roots, "node", "left").select(*by_set, F.coalesce("root", "node").alias("root"), "first.doc_id")
    if clean:
        merged = merged.withColumn("component_id", F.col("root"))
    else:
        merged = merged.join(merged.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
    return described.drop("signature").join(merged.drop("doc_id"), by_set, "left").select(
        "doc_id", "text_hash", "n_shingles", "root", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` (size of its set), ``component_id`` and ``kept``.

    Documents are linked where their sets of ``width``-word shingles (A-Z lower-cased; fewer words: all of them as
    one) share at least ``percent`` of their union. ``component_id`` is the smallest doc_id reachable by links, and that
    document is ``kept``. Null and empty texts have empty sets and no links. Rows that repeat a doc_id all
    stay, each judged by its text. Rows without a doc_id are kept and take no part.
    """
    return _judged(docs, width, percent).select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates of an earlier one, with their own columns.

    Rows that repeat a doc_id are judged by their own texts; of those that are near-duplicates of each other one stays. Rows
    without a doc_id all stay.
    """
    judged = _judged(docs, width, percent).where("kept and doc_id is not null")
    chosen = judged.groupBy("doc_id", "root").agg(F.min("text_hash").alias("_hash")).select(F.col("doc_id").alias("_id"), "_hash")
    nested = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64(_body("text")).alias("_hash"),
                         F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    first = nested.join(chosen, ["_id", "_hash"]).groupBy("_id", "_hash").agg(F.first("_row").alias("_row"))
    return first.select("_row").unionByName(nested.where("_id is null").select("_row")).select("_row.*")
