"""Merkle manifest of a table: a hash for every row, for every group of rows and for the whole, and proofs that tie them together.

Rows of a group are ordered and hashed; every ``FAN`` consecutive hashes are hashed again until one is left for the group, and the
groups' hashes are combined into one root in the same way. A row's proof lists the hashes beside its own path to the root, so
anybody who trusts the root can check a single row.

Proofs are built by pointer jumping. Every node holds the siblings on its way to some ancestor, at first its parent. A
self-join appends what that ancestor holds, which doubles the distance, so a tree of depth d takes log d joins. Rows
under one parent share everything above it, so the joins run over inner nodes only, a seventh of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.stored import stored
from portolan.session import prepare

FAN = 8
#: Name of the tree over the groups. Names of groups start with "=", or are empty for null.
_TOP = "top"
_SIBLINGS = "array<struct<before:string,after:string>>"


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 over a row's values, each as its length in bytes, a colon and its text, or ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(hash_: Column, proof: Column) -> Column:
    """The root that a row's hash leads to by its proof."""
    return F.aggregate(proof, hash_, lambda found, s: F.sha2(F.concat(s["before"], found, s["after"]), 256))


def proof_hashes(proof: Column) -> Column:
    """All sibling hashes of a proof, from the row up and from left to right, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 within their ``tree`` in the given order, and the tree's ``total``.

    Rows are dealt into ranges of (tree, order), so a large group spreads over all tasks. ``salt`` parts even equal rows.
    """
    placed = stored(
        rows.repartitionByRange("tree", *order, "salt").sortWithinPartitions("tree", *order, "salt")
        .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")  # the task that wrote the row
    spans = placed.groupBy("tree", part).agg(F.min("at").alias("lowest"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # a row for each task at most
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.select("tree", "part", "lowest", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    return placed.withColumn("part", F.shiftright("at", 33)).join(starts, ["tree", "part"]).withColumn(
        "index", F.col("before") + F.col("at") - F.col("lowest")).drop("part", "lowest", "before", "at", "salt", "place")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The runs of every level: ``members`` (hash and ``row``) and the run's own hash; ``total`` counts the level's runs.

    ``leaves`` has tree, index, total, hash and row. A tree of one leaf has one run, whose hash is the leaf's.
    """
    levels, nodes = [], leaves
    while True:
        members = F.array_sort(F.collect_list(F.struct("index", "hash", "row")))
        runs = nodes.groupBy("tree", F.floor(F.col("index") / FAN).alias("run")).agg(members.alias("members"), F.first("total").alias("below"))
        joined = F.sha2(F.array_join(F.transform("members", lambda m: m["hash"]), ""), 256)
        alone = (F.col("below") == 1) if not levels else F.lit(False)
        runs = stored(runs.select(
            "tree", F.lit(len(levels) + 1).alias("level"), F.col("run").alias("index"), F.ceil(F.col("below") / FAN).alias("total"), "members",
            F.when(alone, F.col("members")[0]["hash"]).otherwise(joined).alias("hash")))
        levels.append(runs)
        nodes = runs.where("total > 1").select("tree", "index", "total", "hash", F.struct("tree", "level", "index").alias("row"))
        if nodes.isEmpty():
            return levels


def _alone() -> Column:
    """Whether a run is a tree's only leaf, which has no hash above it."""
    return (F.size("members") == 1) & (F.col("hash") == F.col("members")[0]["hash"])


def _beside() -> Column:
    """The siblings of the member at ``at`` of a run."""
    hashes = F.transform("members", lambda m: m["hash"])
    before, after = F.slice(hashes, F.lit(1), F.col("at")), F.slice(hashes, F.col("at") + 2, F.lit(FAN))
    siblings = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
    return F.when(F.col("alone"), F.array().cast(_SIBLINGS)).otherwise(F.array(siblings))


def _children(runs: DataFrame) -> DataFrame:
    """Each run's members as nodes that point ``up`` to it."""
    found = runs.select(F.struct("tree", "level", "index").alias("up"), "members", _alone().alias("alone"), F.posexplode("members").alias("at", "m"))
    return found.select(F.col("m.row").alias("id"), "up", F.col("m.hash").alias("hash"), _beside().alias("path"))


def manifest(rows: DataFrame, hash_: Column, group: str, order: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` of every row with its ``leaf`` hash, its group's ``subroot``, the ``root`` and its ``proof``.

    Rows of a group ascend by ``order`` (nulls first), equal ones by their hashes; groups ascend by the bytes of their
    text, null first. Every input row gives one row, repeated ones too. ``proof`` is an array from the row up; each
    entry holds the hashes ``before`` and ``after`` the row's own path as text. An empty table gives an empty result.
    """
    prepare(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = stored(rows.select(
        tree, F.col(order).alias("place"), hash_.alias("hash"), F.struct(*[c.alias(n) for n, c in keep.items()]).alias("row"),
        F.monotonically_increasing_id().alias("salt")))
    runs = _grow(_numbered(leaves, "place", "hash"))
    # The last run of each tree stands for the group, and is a leaf of the tree above.
    subroots = None
    for level in runs:
        last = level.where("total = 1").select("tree", "hash", F.struct("tree", "level", "index").alias("row"))
        subroots = last if subroots is None else subroots.union(last)
    named = subroots.select(F.lit(_TOP).alias("tree"), F.col("tree").alias("place"), "hash", "row", F.lit(0).alias("salt"))
    top = _grow(_numbered(named, "place"))
    root = top[-1].select("hash").head()

    nodes = _children(top[0]).withColumn("subroot", F.col("hash"))
    for level in [*runs[1:], *top[1:]]:
        nodes = nodes.union(_children(level).withColumn("subroot", F.lit(None).cast("string")))
    nodes, reach = stored(nodes.drop("hash")), 1
    while reach < len(runs) + len(top):
        # Only nodes this far up are pointed to. They get fewer as more nodes share one, so no key gathers many rows.
        high = (F.col("id.tree") == _TOP) | (F.col("id.level") > reach)
        above = nodes.where(high).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"), F.col("subroot").alias("known"))
        nodes = stored(nodes.join(above, "up", "left").select(
            "id", F.col("next").alias("up"), F.concat("path", F.coalesce("more", F.array().cast(_SIBLINGS))).alias("path"),
            F.coalesce("subroot", "known").alias("subroot")))
        reach *= 2

    above = nodes.select(F.col("id").alias("up"), F.col("path").alias("more"), "subroot")
    joined = runs[0].withColumn("up", F.struct("tree", "level", "index")).join(above, "up")
    found = joined.select("members", "more", "subroot", _alone().alias("alone"), F.posexplode("members").alias("at", "m"))
    return found.select(
        "m.row.*", F.col("m.hash").alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
        F.concat(_beside(), "more").alias("proof"))
