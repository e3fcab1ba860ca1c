"""Report extraction and chunking laws."""

from __future__ import annotations

import math

from portolan.operators import documents


def test_chunk_lengths_and_reassembly(spark):
    texts = {"d0": "", "d1": "x" * 1300, "d2": "y" * 1301, "d3": "z" * 1500, "d4": "".join(chr(65 + i % 26) for i in range(2601))}
    df = spark.createDataFrame([(k, "P1", v) for k, v in texts.items()], "doc_id string, project_id string, text string")
    chunks = documents.chunk_text(df).collect()
    by_doc = {}
    for c in sorted(chunks, key=lambda c: (c["doc_id"], c["chunk_index"])):
        by_doc.setdefault(c["doc_id"], []).append(c["text"])
    assert "d0" not in by_doc
    assert [len(x) for x in by_doc["d1"]] == [1300]
    assert [len(x) for x in by_doc["d2"]] == [1301, 1]
    assert [len(x) for x in by_doc["d3"]] == [1500, 200]
    assert [len(x) for x in by_doc["d4"]] == [1500, 1301, 1]
    for doc, parts in by_doc.items():
        assert len(parts) == math.ceil(len(texts[doc]) / 1300)
        assert "".join(p[:1300] for p in parts[:-1]) + parts[-1] == texts[doc]


def test_extraction_pages_and_unreadable(spark):
    files = spark.createDataFrame(
        [("/r/a.pdf", bytearray("p1\fp2\f".encode())), ("/r/b.pdf", bytearray(b"\xff\xfe")),
         ("/r/c.pdf", bytearray(b"")), ("/r/x.pdf", bytearray(b"ignored"))],
        "path string, content binary",
    )
    meta = spark.createDataFrame([("a", "P1", "/r/a.pdf"), ("b", "P2", "/r/b.pdf"), ("c", "P3", "/r/c.pdf")],
                                 "doc_id string, project_id string, path string")
    got = {r["doc_id"]: r for r in documents.extract_text(files, meta).collect()}
    assert got["a"]["text"] == "p1\np2\n" and got["a"]["n_pages"] == 3 and got["a"]["error"] is None
    assert got["b"]["text"] is None and got["b"]["error"] == "unreadable"
    assert got["c"]["text"] == "" and got["c"]["n_pages"] == 0
    assert set(got) == {"a", "b", "c"}


def test_plugged_extractor_errors_are_rows(spark):
    files = spark.createDataFrame([("/r/a.pdf", bytearray(b"ok")), ("/r/b.pdf", bytearray(b"bad"))],
                                  "path string, content binary")
    meta = spark.createDataFrame([("a", "P1", "/r/a.pdf"), ("b", "P2", "/r/b.pdf")],
                                 "doc_id string, project_id string, path string")

    def extractor(data: bytes):
        if data == b"bad":
            raise ValueError("cannot parse")
        return [data.decode(), "second page"]

    got = {r["doc_id"]: r for r in documents.extract_text(files, meta, extractor).collect()}
    assert got["a"]["text"] == "ok\nsecond page" and got["a"]["n_pages"] == 2
    assert got["b"]["text"] is None and "cannot parse" in got["b"]["error"]
