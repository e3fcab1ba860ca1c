"""The weekly refresh and the incremental silver merge.

The weekly refresh runs ingest, silver, gold, features and model, then
documents, chunks, embeddings and evaluation. Every step writes its tables
under a warehouse folder on shared storage and then notes that it is done; the
next step reads the written tables, which also cuts the lineage so a lost
executor only recomputes the current step.

The incremental silver merge records which fetched pages it has merged, and merges all others in one job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.backends.models import HashingEmbedder
from portolan.operators import answers, documents, portfolio, projects
from portolan.plans import answer_jobs, document_jobs, model_jobs, project_jobs
from portolan.session import materialize, state_path
from portolan.sources import api_pages as pages
from portolan.sources.tables import Warehouse, folder_version, read_input, read_text_file, write_text_file

REFRESH_TABLES = (
    "bronze.projects_raw",
    "silver.projects",
    "gold.commitments_by_sector",
    "ml.project_features",
    "docs.icr_metadata",
    "docs.icr_chunks",
    "docs.icr_embeddings",
)


# ------------------------------------------------------------ silver merge

_MERGE_KEYS = ("fetched_at", "page_offset")


def _merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    rest = [c for c in rows.columns if c != "project_id"]
    return (
        rows.groupBy("project_id")
        .agg(F.max_by(F.struct(*rest), F.struct(*_MERGE_KEYS)).alias("r"))
        .select("project_id", "r.*")
    )


def upsert_silver(spark: SparkSession, api_pages: DataFrame, table_root: str) -> DataFrame:
    """Merge the kept pages that silver lacks into it, in one job; returns silver. Only their records are read.

    Latest fetch wins, then highest offset. The merged table is written as a new version, then the ids of its pages are. A stop
    in between only means that the next run merges those pages again, which changes nothing.
    """
    wh = Warehouse(spark, table_root)
    kept = materialize(pages.scan_status(pages.offset_attempts(api_pages, pages.PROJECTS)).where("kept"))
    new, current = kept, None
    if wh.exists("silver.projects"):
        current = wh.read("silver.projects")
        if wh.exists("silver.merged_pages"):
            new = kept.join(wh.read("silver.merged_pages").toDF("chosen_fetch_id"), "chosen_fetch_id", "left_anti")
    if current is None or not new.isEmpty():
        records = pages.project_records(pages.chosen_pages(api_pages, new))
        wh.write(_merge(current, projects.type_records(records, *_MERGE_KEYS)), "silver.projects")
        wh.write(kept.select(F.col("chosen_fetch_id").alias("fetch_id")), "silver.merged_pages")
    return wh.read("silver.projects").select(*projects.SILVER_COLUMNS)


def upsert_silver_projects(spark: SparkSession, root: str) -> DataFrame:
    """Silver maintained incrementally by merging new pages by project id."""
    return upsert_silver(spark, read_input(spark, root, "api_pages"), state_path(spark, "silver_merge", root))


# ------------------------------------------------------------ table counts


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline row count of each table the refresh writes."""
    # Each table feeds the counts of the ones after it, so the shared steps are built once.
    bronze = materialize(project_jobs.bronze(spark, root))
    silver = materialize(projects.build_silver(bronze))
    meta = document_jobs.metadata(spark, root)
    chunks = materialize(documents.chunk_text(documents.extract_text(read_input(spark, root, "report_files"), meta)))
    return portfolio.table_counts({
        "bronze.projects_raw": bronze,
        "silver.projects": silver,
        "gold.commitments_by_sector": projects.commitments_by_sector(silver),
        "ml.project_features": projects.build_features(silver),
        "docs.icr_metadata": meta,
        "docs.icr_chunks": chunks,
        # The embedding refresh writes exactly one row per current chunk, so
        # its count needs no embedding calls.
        "docs.icr_embeddings": chunks,
    })


# ------------------------------------------------------------ weekly refresh


def weekly_refresh(spark: SparkSession, root: str, warehouse_root: str, embedder=None,
                   model_params: dict | None = None) -> DataFrame:
    """Run (or resume) the weekly refresh; one status row per written table.

    One small file holds the version of the inputs and the steps finished on them. A stopped run goes on after its last
    finished step; inputs that changed since start a new run, which replaces every table.
    """
    wh = Warehouse(spark, warehouse_root)
    embedder = embedder or HashingEmbedder("hashed-words-v1")
    api, files, questions, replies, stored = (
        read_input(spark, root, t) for t in ("api_pages", "report_files", "questions", "model_replies", "chunk_embeddings"))

    def ingest_projects():
        project_jobs.ingest(wh, api)
        return "bronze.projects_raw", "bronze.page_fetch_status", "landing.projects"

    def transform_projects():
        bronze = wh.read("bronze.projects_raw")
        silver = wh.replace(projects.build_silver(bronze), "silver.projects")
        wh.write(projects.silver_parse_issues(bronze), "silver.parse_issues")
        wh.write(projects.commitments_by_sector(silver), "gold.commitments_by_sector")
        return "silver.projects", "silver.parse_issues", "gold.commitments_by_sector"

    def build_features():
        projects.assert_both_classes(wh.replace(projects.build_features(wh.read("silver.projects")), "ml.project_features"))
        return "ml.project_features",

    def train_model():
        run = model_jobs.ModelRun(spark, root, "honest", table=wh.read("ml.project_features"), **(model_params or {}))
        run.record("honest", wh.replace(run.metrics(), "ml.honest_metrics").first())
        wh.write(run.scored_test(), "ml.scored_test")
        return "ml.honest_metrics", "ml.scored_test"

    def ingest_documents():
        manifest = materialize(documents.report_manifest(pages.listing_entries(api)))
        wh.write(documents.downloaded_reports(manifest, files), "docs.icr_metadata")
        wh.write(documents.missing_reports(manifest, files), "docs.missing_reports")
        return "docs.icr_metadata", "docs.missing_reports"

    def chunk_documents():
        wh.write(documents.chunk_text(documents.extract_text(files, wh.read("docs.icr_metadata"))), "docs.icr_chunks")
        return "docs.icr_chunks",

    def embed_chunks():
        before = wh.read("docs.icr_embeddings") if wh.exists("docs.icr_embeddings") else stored
        now = wh.replace(answers.refresh_embeddings(wh.read("docs.icr_chunks"), before, embedder), "docs.icr_embeddings")
        wh.write(answers.refresh_counts(now, before), "docs.embedding_refresh_counts")
        return "docs.icr_embeddings", "docs.embedding_refresh_counts"

    def evaluate():
        wh.write(answer_jobs.evaluation(questions, wh.read("docs.icr_embeddings"), replies, embedder=embedder), "ml.rag_eval_results")
        return "ml.rag_eval_results",

    steps = (ingest_projects, transform_projects, build_features, train_model, ingest_documents, chunk_documents, embed_chunks,
             evaluate)
    progress, version = f"{wh.root}/_PROGRESS", folder_version(spark, root)
    done = json.loads(read_text_file(spark, progress) or "{}")
    if done.get("inputs") != version:
        done = {"inputs": version, "steps": {}}
    status = []
    for step in steps:
        name, state = step.__name__, "resumed"
        if name not in done["steps"]:
            done["steps"][name], state = {table: _read_back(wh, table).count() for table in step()}, "ran"
            write_text_file(spark, progress, json.dumps(done))
        status.extend((name, table, n, state) for table, n in done["steps"][name].items())
    return spark.createDataFrame(status, "step string, table_name string, n_rows bigint, status string")


def _read_back(wh: Warehouse, table: str) -> DataFrame:
    return (Warehouse(wh.spark, wh.root, "text") if table.startswith("landing.") else wh).read(table)


def weekly_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The weekly entry point over a folder of inputs."""
    return weekly_refresh(spark, root, state_path(spark, "weekly_refresh", root))


def weekly_refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the tables that a finished weekly refresh wrote."""
    weekly_refresh_run(spark, root)
    wh = Warehouse(spark, state_path(spark, "weekly_refresh", root))
    return portfolio.table_counts({name: wh.read(name) for name in (*REFRESH_TABLES, "ml.rag_eval_results")})
