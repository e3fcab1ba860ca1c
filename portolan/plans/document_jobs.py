"""Report and retrieval jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators import documents, hybrid, projects, retrieval
from portolan.plans import project_jobs
from portolan.sources import api_pages as pages
from portolan.session import materialize
from portolan.sources.tables import pipeline_tables, read_input

SCOPED_SECTOR = "Social Protection"


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return documents.report_manifest(pages.listing_entries(read_input(spark, root, "api_pages")))


def metadata(spark: SparkSession, root: str) -> DataFrame:
    return documents.downloaded_reports(manifest(spark, root), read_input(spark, root, "report_files"))


def texts(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_text(read_input(spark, root, "report_files"), metadata(spark, root))


def chunks(spark: SparkSession, root: str) -> DataFrame:
    return documents.chunk_text(texts(spark, root))


def report_listing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Download manifest from the logged report listing."""
    return manifest(spark, root)


def ingest_report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Report metadata: manifest entries whose file was downloaded. Failed downloads go to a table of their own."""
    wh = pipeline_tables(spark, root)
    wh.write(missing_report_files(spark, root), "docs.missing_reports")
    return wh.replace(metadata(spark, root), "docs.icr_metadata")


def missing_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Failed downloads: manifest entries without a file."""
    return documents.missing_reports(manifest(spark, root), read_input(spark, root, "report_files"))


def extract_report_text(spark: SparkSession, root: str) -> DataFrame:
    return texts(spark, root)


def chunk_reports(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping chunks of all report texts."""
    return pipeline_tables(spark, root).replace(chunks(spark, root), "docs.icr_chunks")


def edit_stable_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Report chunks that an edit elsewhere in the report leaves as they are, ids included."""
    return documents.stable_chunks(texts(spark, root))


def chunk_counts(spark: SparkSession, root: str) -> DataFrame:
    meta = metadata(spark, root)
    return documents.chunk_counts(meta, documents.chunk_text(
        documents.extract_text(read_input(spark, root, "report_files"), meta)))


def report_coverage_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return documents.report_coverage_by_sector(project_jobs.silver(spark, root), metadata(spark, root))


def sector_evidence_summary(spark: SparkSession, root: str) -> DataFrame:
    meta = metadata(spark, root)
    ch = documents.chunk_text(documents.extract_text(read_input(spark, root, "report_files"), meta))
    return documents.sector_evidence_summary(project_jobs.features(spark, root), meta, ch)


def link_chunks_to_projects(spark: SparkSession, root: str) -> DataFrame:
    return documents.link_chunks_to_projects(read_input(spark, root, "chunk_embeddings"), project_jobs.silver(spark, root))


def chunk_projects_as_embedded(spark: SparkSession, root: str) -> DataFrame:
    """Report chunks with their projects as these were when the chunk was embedded."""
    return documents.link_chunks_as_embedded(
        read_input(spark, root, "chunk_embeddings"), project_jobs.build_project_history(spark, root))


def embedding_dims(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Preview of stored vectors: the n smallest chunk ids with vector length and text."""
    emb = read_input(spark, root, "chunk_embeddings")
    return emb.select("chunk_id", F.size("embedding").alias("dims"), "text").orderBy("chunk_id").limit(n).select(
        "chunk_id", F.when(F.col("dims") >= 0, F.col("dims")).cast("int").alias("dims"), "text"
    )


def golden_eval_set(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.golden_set(read_input(spark, root, "questions"))


def question_frequency(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.question_frequency(read_input(spark, root, "questions"))


def topk(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.cosine_topk(
        retrieval.eligible_questions(read_input(spark, root, "questions")),
        retrieval.candidate_chunks(read_input(spark, root, "chunk_embeddings")),
    )


def question_topk_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Exact cosine top-k stored chunks for every eligible question."""
    return topk(spark, root)


def hybrid_topk_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Passages for every question by words and by meaning together."""
    return hybrid.hybrid_topk(read_input(spark, root, "questions"), read_input(spark, root, "chunk_embeddings"))


def approx_topk_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-k (int8 scan, exact re-score) for every eligible question."""
    return retrieval.approx_cosine_topk(
        retrieval.eligible_questions(read_input(spark, root, "questions")),
        retrieval.candidate_chunks(read_input(spark, root, "chunk_embeddings")),
    )


def sector_scoped_topk(spark: SparkSession, root: str, sector: str = SCOPED_SECTOR) -> DataFrame:
    """Top-k restricted to chunks of one sector's projects."""
    emb = read_input(spark, root, "chunk_embeddings")
    # Block sizing counts the scoped chunks before the search reads them: silver is built once.
    linked = documents.link_chunks_to_projects(emb, materialize(project_jobs.silver(spark, root)))
    in_sector = linked.where(F.col("primary_sector") == F.lit(sector)).select("chunk_id")
    scoped = retrieval.candidate_chunks(emb).join(in_sector, "chunk_id", "left_semi")
    return retrieval.cosine_topk(retrieval.eligible_questions(read_input(spark, root, "questions")), scoped)


def passage_preview(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.passage_preview(topk(spark, root), read_input(spark, root, "chunk_embeddings"))


def assemble_question_context(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.assemble_context(topk(spark, root), read_input(spark, root, "chunk_embeddings"))


def cited_sources(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.cited_sources(topk(spark, root))


def build_answer_prompts(spark: SparkSession, root: str) -> DataFrame:
    contexts = retrieval.assemble_context(topk(spark, root), read_input(spark, root, "chunk_embeddings"))
    return retrieval.build_prompts(contexts, read_input(spark, root, "questions"))


# Used by the project side too; kept here to avoid an import cycle.
__all__ = [name for name in dir() if not name.startswith("_") and name not in ("projects",)]
