"""Completion reports: download manifest, metadata, text extraction and chunks.

The default extractor reads a report file as UTF-8 text whose pages are
separated by form feeds, entirely with Spark expressions. Another extractor
(a real PDF parser, say) plugs in as a Python callable and runs batched in
``mapInPandas``; a file it cannot read becomes an error row, never a failed job.

Chunks are fixed character windows (``size`` code points every
``size - overlap``), produced by ``posexplode`` over the window starts, so a
long report fans out across rows without leaving the JVM.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions.numeric import pct_half_up
from portolan.functions.text import normalize_whitespace

REPORT_ROOT = "/landing/reports"
CHUNK_SIZE = 1500
CHUNK_OVERLAP = 200
UNREADABLE = "unreadable"


def report_manifest(listing: DataFrame, root: str = REPORT_ROOT) -> DataFrame:
    """Listing entries to download: a non-empty URL and a project id other than
    ``unknown`` (an empty project id is kept). Path is ``<root>/<project>_<doc>.pdf``."""
    usable = (
        F.col("pdfurl").isNotNull() & (F.col("pdfurl") != "")
        & F.col("projectid").isNotNull() & (F.col("projectid") != "unknown")
    )
    return listing.where(usable).select(
        "doc_id",
        F.col("projectid").alias("project_id"),
        F.col("pdfurl").alias("pdf_url"),
        F.col("docdt").alias("doc_date"),
        F.concat(F.lit(root + "/"), F.col("projectid"), F.lit("_"), F.col("doc_id"), F.lit(".pdf")).alias("path"),
    )


def downloaded_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Report metadata: manifest entries whose file exists at exactly its path.

    Only file paths take part in the join; file contents are not read here.
    """
    return manifest.join(files.select("path"), "path", "left_semi").select("doc_id", "project_id", "path", "doc_date")


def missing_reports(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Failed downloads: manifest entries whose file is absent."""
    return manifest.join(files.select("path"), "path", "left_anti").select("doc_id", "project_id", "pdf_url", "path")


def _utf8_pages(files: DataFrame) -> DataFrame:
    """Text, number of pages and error of each file, all as Spark expressions."""
    text = F.col("content").cast("string")
    readable = F.expr("is_valid_utf8(cast(content as string))")
    form_feeds = F.length(text) - F.length(F.regexp_replace(text, "\f", ""))
    return files.select(
        "doc_id",
        "project_id",
        "path",
        F.when(readable, F.translate(text, "\f", "\n")).alias("text"),
        F.when(readable, F.when(F.length(text) == 0, F.lit(0)).otherwise(form_feeds + 1)).cast("int").alias("n_pages"),
        F.when(~readable, F.lit(UNREADABLE)).alias("error"),
    )


_EXTRACT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_pages", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def _plugged_pages(files: DataFrame, extractor: Callable[[bytes], list[str]]) -> DataFrame:
    """Run a Python page extractor over file bytes, batch by batch."""

    def run(batches):
        for pdf in batches:
            out = {"text": [], "n_pages": [], "error": []}
            for content in pdf["content"]:
                try:
                    pages = list(extractor(bytes(content)))
                    out["text"].append("\n".join(p or "" for p in pages))
                    out["n_pages"].append(len(pages))
                    out["error"].append(None)
                except Exception as exc:  # an unreadable file is data, not a failure
                    out["text"].append(None)
                    out["n_pages"].append(None)
                    out["error"].append(f"{type(exc).__name__}: {exc}")
            yield pdf[["doc_id", "project_id", "path"]].assign(**{name: pd.Series(values, pdf.index, object) for name, values in out.items()})

    return files.select("doc_id", "project_id", "path", "content").mapInPandas(run, _EXTRACT_SCHEMA)


def extract_text(files: DataFrame, metadata: DataFrame,
                 extractor: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Text of every downloaded report; an unreadable file gives an error row.

    Files not in the metadata are skipped before any content is decoded. File
    contents take part in one join only.
    """
    wanted = metadata.select("doc_id", "project_id", "path").join(files.select("path", "content"), "path")
    return _utf8_pages(wanted) if extractor is None else _plugged_pages(wanted, extractor)


def chunk_text(texts: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Normalised text cut into ``size``-character windows every ``size - overlap``.

    Chunk j starts at ``(size - overlap) * j`` for every start below the
    normalised length; a final window lying inside the previous overlap is
    kept. Empty text gives no chunks.
    """
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below size")
    step = size - overlap
    norm = texts.where(F.col("text").isNotNull()).select(
        "doc_id", "project_id", normalize_whitespace(F.col("text")).alias("text")
    ).where(F.length("text") > 0)
    starts = norm.select(
        "doc_id", "project_id", "text",
        F.posexplode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(step))).alias("chunk_index", "start"),
    )
    return starts.select(
        F.concat_ws("_", F.col("doc_id"), F.col("chunk_index").cast("string")).alias("chunk_id"),
        "doc_id",
        "project_id",
        F.col("chunk_index").cast("int").alias("chunk_index"),
        F.expr(f"substring(text, start + 1, {size})").alias("text"),
    )


def stable_chunks(texts: DataFrame, least: int = 500, most: int = 1300, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Normalised text cut where its own characters say so, so that an edit changes only the chunks near it.

    From one cut to the next it is ``least`` to ``most`` characters; of these places the one is taken whose preceding
    characters have the smallest hash. Text that moves as a whole is therefore cut at the same places again after a few cuts.
    A chunk's text begins with up to ``overlap`` characters of the one before. ``start`` is the place of its own part. Its id
    names the document, the text and, where a document repeats a text, the number of the repeat.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, project_id, text in zip(batch["doc_id"], batch["project_id"], batch["text"]):
                seen: Counter = Counter()
                edges = _stable_cuts(text, least, most)
                for i, (start, stop) in enumerate(zip(edges, edges[1:])):
                    chunk = text[max(0, start - overlap) : stop]
                    name = hashlib.sha256(chunk.encode()).hexdigest()[:32]
                    rows.append((f"{doc_id}_{name}" + (f"_{seen[name]}" if seen[name] else ""), doc_id, project_id, i, start, chunk))
                    seen[name] += 1
            yield pd.DataFrame(rows, columns=["chunk_id", "doc_id", "project_id", "chunk_index", "start", "text"])

    whole = texts.select("doc_id", "project_id", normalize_whitespace(F.col("text")).alias("text")).where(F.length("text") > 0)
    return whole.mapInPandas(cut, "chunk_id string, doc_id string, project_id string, chunk_index int, start int, text string")


def _stable_cuts(text: str, least: int, most: int, context: int = 24) -> list[int]:
    """The places, first and last included, at which ``stable_chunks`` cuts."""
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes = np.zeros(len(characters) + 1, np.uint64)  # of the characters before each place
    for back in range(1, context + 1):
        hashes[back:] = hashes[back:] * np.uint64(0x9E3779B97F4A7C15) + characters[: len(characters) + 1 - back]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    edges = [0]
    while len(text) - edges[-1] > most:
        low = edges[-1] + least
        edges.append(low + int(np.argmin(hashes[low : edges[-1] + most + 1] >> np.uint64(8))))
    return [*edges, len(text)]


def chunk_counts(metadata: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunks per downloaded report, zeros included."""
    per = chunks.groupBy("doc_id").agg(F.count("*").alias("n"))
    return metadata.select("doc_id", "project_id").join(per, "doc_id", "left").select(
        "doc_id", "project_id", F.coalesce("n", F.lit(0)).alias("n_chunks")
    )


def report_coverage_by_sector(silver: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per sector: projects, projects with a downloaded report, and those reports.

    Reports are counted per project id first (one row per project), so the
    join to silver is one-to-one and a project with many reports cannot skew it.
    """
    per_project = metadata.groupBy("project_id").agg(F.count("*").alias("reports"))
    joined = silver.where(F.col("primary_sector").isNotNull()).select("project_id", "primary_sector").join(
        per_project, "project_id", "left"
    )
    return joined.groupBy("primary_sector").agg(
        F.count("*").alias("n_projects"),
        F.count("reports").alias("n_with_report"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("n_reports"),
    ).withColumn("coverage_pct", pct_half_up(F.col("n_with_report"), F.col("n_projects")))


def sector_evidence_summary(features: DataFrame, metadata: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per sector: completion statistics next to report and chunk counts."""
    chunks_per_doc = chunks.groupBy("doc_id").agg(F.count("*").alias("chunks"))
    per_project = (
        metadata.join(chunks_per_doc, "doc_id", "left")
        .groupBy("project_id")
        .agg(F.count("*").alias("reports"), F.coalesce(F.sum("chunks"), F.lit(0)).alias("chunks"))
    )
    joined = features.select("project_id", "primary_sector", "label").join(per_project, "project_id", "left")
    return joined.groupBy("primary_sector").agg(
        F.count("*").alias("n_projects"),
        F.sum("label").alias("closed"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("n_reports"),
        F.coalesce(F.sum("chunks"), F.lit(0)).alias("n_chunks"),
    ).select(
        "primary_sector",
        "n_projects",
        pct_half_up(F.col("closed"), F.col("n_projects")).alias("completion_rate_pct"),
        F.col("n_reports").cast("long").alias("n_reports"),
        F.col("n_chunks").cast("long").alias("n_chunks"),
    )


def link_chunks_to_projects(chunks: DataFrame, silver: DataFrame) -> DataFrame:
    """Each chunk with the sector, region and status of its project (null if unknown)."""
    projects = silver.select("project_id", "primary_sector", "region", "status")
    return chunks.select("chunk_id", "project_id").join(projects, "project_id", "left").select(
        "chunk_id", "project_id", "primary_sector", "region", "status"
    )


def link_chunks_as_embedded(chunks: DataFrame, history: DataFrame) -> DataFrame:
    """Each chunk with the version of its project that was valid when the chunk was embedded, and whether later ones exist.

    Chunks older than all versions get the first; those of unknown projects get nulls.
    """
    at = F.col("embedded_at")
    valid = ((F.col("valid_from") <= at) | (F.col("version") == 1)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    versions = history.withColumnRenamed("project_id", "_project")
    return chunks.select("chunk_id", "project_id", "embedded_at").join(versions, (F.col("project_id") == F.col("_project")) & valid, "left").select(
        "chunk_id", "project_id", "embedded_at", "version", "primary_sector", "region", "status", "commitment_usd",
        (~F.col("is_current")).alias("changed_since"))
