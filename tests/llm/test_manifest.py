"""The manifest against trees built one row at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from portolan.llm import manifest
from tests.llm.rows import ODD, documents, prose


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def brute(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over leaves, and the siblings of each leaf from its run up."""
    proofs, paths, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, at in enumerate(paths):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(level)))
            proofs[leaf] += [level[i] for i in run if i != at]
            paths[leaf] = at // 8
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def text_of(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 600, "de": 65, "é": 8, None: 3, "": 2, "zh": 64}])
def test_hashes_and_proofs_equal_brute_force(spark, sizes):
    rows = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    rows = [(k * 7919 % 1_000_003, lang, None if k % 50 == 3 else f"text é {i}") for k, (lang, i) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    columns = [F.col(c) for c in table.columns]
    found = manifest.manifest(table, manifest.row_hash(columns), "lang", "doc_id", {"doc_id": F.col("doc_id"), "subroot_": F.lit(1)})
    found = found.withColumn("hashes", manifest.proof_hashes(F.col("proof"))).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof")))
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(rows)

    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        ids = sorted(r for r in rows if r[1] == lang)
        leaves = [digest(*map(text_of, r)) for r in ids]
        trees[lang] = ids, leaves, *brute(leaves)
    root, above = brute([t[2] for t in trees.values()])
    for (ids, leaves, subroot, proofs), siblings in zip(trees.values(), above):
        for row, leaf, proof in zip(ids, leaves, proofs):
            r = found[row[0]]
            assert (r["leaf"], r["subroot"], r["root"], r["hashes"]) == (leaf, subroot, root, "".join(proof + siblings))
            assert r["folded"] == root


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = documents(spark, [*ODD, (3, "one"), (3, "one"), *(prose(i, 5) for i in range(20, 40))], extra=True)
    hashes = [manifest.row_hash([F.col("doc_id"), text]) for text in (F.col("text"), F.upper("text"))]
    found = manifest.manifest(docs, hashes[0], "kept", "doc_id", {"doc_id": F.col("doc_id"), "text": F.col("text"), "changed": hashes[1]})
    for r in found.select("*", *(manifest.folded(F.col(c), F.col("proof")).alias(f"by_{c}") for c in ("leaf", "changed"))).collect():
        assert r["by_leaf"] == r["root"]
        assert (r["by_changed"] == r["root"]) == (r["text"] is None or r["text"] == r["text"].upper())
    assert found.count() == docs.count()
    assert manifest.manifest(docs.limit(0), hashes[0], "kept", "doc_id", {"doc_id": F.col("doc_id")}).count() == 0
