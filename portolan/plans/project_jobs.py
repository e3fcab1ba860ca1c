"""Project-side jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables and returns
the DataFrame it computes. Those that build a table of the pipeline (bronze,
silver, gold, features) write it and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import portfolio, projects
from portolan.sources import api_pages as pages
from portolan.session import materialize
from portolan.sources.tables import Warehouse, land_jsonl, pipeline_tables, read_input


def bronze(spark: SparkSession, root: str, max_offset: int | None = None) -> DataFrame:
    return projects.ingest_bronze(read_input(spark, root, "api_pages"), max_offset=max_offset)


def silver(spark: SparkSession, root: str) -> DataFrame:
    return projects.build_silver(bronze(spark, root))


def features(spark: SparkSession, root: str) -> DataFrame:
    return projects.build_features(silver(spark, root))


def gold(spark: SparkSession, root: str) -> DataFrame:
    return projects.commitments_by_sector(silver(spark, root))


def ingest_project_pages(spark: SparkSession, root: str) -> DataFrame:
    """Bronze: one row per project record of every page the replayed scan keeps.

    Also lands the raw records as JSON Lines and writes one status row per logged offset.
    """
    return ingest(pipeline_tables(spark, root), read_input(spark, root, "api_pages"))


def ingest(wh: Warehouse, api_pages: DataFrame) -> DataFrame:
    """Write the raw landing, the page status and the bronze table; returns bronze."""
    scanned = materialize(pages.scan_status(pages.offset_attempts(api_pages)))
    kept = materialize(pages.kept_project_pages(api_pages, scanned=scanned))
    land_jsonl(pages.raw_project_records(kept), wh, "landing.projects")
    wh.write(pages.page_fetch_status(api_pages, scanned), "bronze.page_fetch_status")
    return wh.replace(projects.ingest_bronze(api_pages, kept=kept), "bronze.projects_raw")


def landed_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types of the landed project records, to notice when the API changes them."""
    wh = pipeline_tables(spark, root)
    kept = pages.kept_project_pages(read_input(spark, root, "api_pages"))
    return pages.field_types(land_jsonl(pages.raw_project_records(kept), wh, "landing.projects"))


def build_project_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each project with the time it was valid."""
    return projects.project_history(bronze(spark, root))


def page_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts, failures and kept flag per endpoint and logged offset."""
    return pages.page_fetch_status(read_input(spark, root, "api_pages"))


def build_silver_projects(spark: SparkSession, root: str) -> DataFrame:
    """Silver projects: cleaned, typed, one row per project. Values that can't be parsed go to a table of their own."""
    wh = pipeline_tables(spark, root)
    records = materialize(projects.latest_records(bronze(spark, root).select(*projects.SILVER_SOURCES)))
    wh.write(projects.silver_parse_issues(records), "silver.parse_issues")
    return wh.replace(projects.build_silver(records), "silver.projects")


def silver_parse_issues(spark: SparkSession, root: str) -> DataFrame:
    """Date and amount texts of surviving records that could not be parsed."""
    return projects.silver_parse_issues(bronze(spark, root))


def build_gold_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Gold: total commitment and project count per (region, primary sector)."""
    return pipeline_tables(spark, root).replace(gold(spark, root), "gold.commitments_by_sector")


def build_project_features(spark: SparkSession, root: str) -> DataFrame:
    """Outcome-model feature table; fails if a class has vanished from it."""
    written = pipeline_tables(spark, root).replace(features(spark, root), "ml.project_features")
    projects.assert_both_classes(written)
    return written


def non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and non-null counts of silver, plus raw date texts of bronze."""
    b = bronze(spark, root)
    return portfolio.non_null_counts(projects.build_silver(b), b)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.status_counts(silver(spark, root))


def completeness_by_status(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.completeness_by_status(silver(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.label_balance(features(spark, root))


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    s = silver(spark, root)
    return portfolio.filter_funnel(s, projects.build_features(s))


def distinct_sectors(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.distinct_sectors(features(spark, root))


def top_sectors_by_region(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.top_sectors_by_region(gold(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.top_countries(silver(spark, root))


def top_countries_funded(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.top_countries_funded(silver(spark, root))


def portfolio_growth(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_growth(silver(spark, root))


def portfolio_trend(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.portfolio_trend(silver(spark, root))


def completion_by_region(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.completion_by_region(features(spark, root))


def sector_completion(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.sector_completion(features(spark, root))


def lowest_region_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.lowest_region_by_sector(features(spark, root))
