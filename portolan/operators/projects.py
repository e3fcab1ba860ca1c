"""Project tables: bronze records, silver projects, gold commitments, features.

bronze ``projects_raw``  one row per record of every kept API page, all text
silver ``projects``      one typed row per project (latest fetch wins)
gold ``commitments_by_sector``  commitment and count per (region, sector)
ml ``project_features``  Closed/Dropped projects with label and date features

The silver survivor per project is picked with one aggregate keyed by
project id (``max_by`` on (fetched_at, page_offset)), which combines map-side
before the shuffle, instead of a window sort over every record.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.dates import parse_mixed_date
from portolan.functions.numeric import parse_amount, total_money
from portolan.sources import api_pages as pages

SILVER_COLUMNS = (
    "project_id",
    "project_name",
    "country",
    "region",
    "primary_sector",
    "lending_instrument",
    "status",
    "approval_date",
    "closing_date",
    "commitment_usd",
)

FEATURE_COLUMNS = (
    "project_id",
    "region",
    "primary_sector",
    "lending_instrument",
    "commitment_usd",
    "approval_year",
    "planned_duration_days",
    "has_approval_date",
    "has_closing_date",
    "label",
)

# Categories the features fill with a sentinel instead of dropping the row.
CATEGORY_COLUMNS = ("region", "primary_sector", "lending_instrument")
UNKNOWN = "Unknown"
POSITIVE_STATUS = "Closed"
NEGATIVE_STATUS = "Dropped"

# Raw text field -> silver column it parses into.
PARSED_FIELDS = (
    ("boardapprovaldate", "approval_date"),
    ("closingdate", "closing_date"),
    ("totalamt", "commitment_usd"),
)


# The bronze columns silver is made of. Long texts such as abstracts stay out of its shuffle.
SILVER_SOURCES = (
    "project_id", "fetched_at", "page_offset", "project_name", "countryshortname", "regionname", "sector_name", "lendinginstr",
    "status", "boardapprovaldate", "closingdate", "totalamt",
)


def ingest_bronze(
    api_pages: DataFrame,
    ingest_time: _dt.datetime | None = None,
    max_offset: int | None = None,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Bronze rows: every record of every page the replayed scan keeps.

    ``_ingested_at`` is ``ingest_time``; when not given, the time of the last
    logged project fetch, so a replay of the same log is reproducible. ``kept``
    holds the kept pages if the caller has them already.
    """
    if kept is None:
        kept = pages.kept_project_pages(api_pages, max_offset)
    records = pages.project_records(kept)
    if ingest_time is None:
        stamp = (
            api_pages.where(F.col("endpoint") == pages.PROJECTS)
            .agg(F.max("fetched_at").alias("_ingested_at"))
        )
        return records.crossJoin(F.broadcast(stamp))
    return records.withColumn("_ingested_at", F.lit(ingest_time).cast("timestamp"))


def latest_records(bronze: DataFrame) -> DataFrame:
    """One bronze row per project: latest fetched_at, then highest page_offset."""
    rest = [c for c in bronze.columns if c not in ("project_id",)]
    return (
        bronze.groupBy("project_id")
        .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "page_offset")).alias("r"))
        .select("project_id", "r.*")
    )


def type_records(records: DataFrame, *keep: str) -> DataFrame:
    """Bronze text fields renamed and typed as silver columns (no dedup).

    ``keep`` names extra bronze columns to carry along (e.g. merge keys).
    """
    return records.select(
        *keep,
        "project_id",
        "project_name",
        F.col("countryshortname").alias("country"),
        F.col("regionname").alias("region"),
        F.col("sector_name").alias("primary_sector"),
        F.col("lendinginstr").alias("lending_instrument"),
        "status",
        parse_mixed_date(F.col("boardapprovaldate")).alias("approval_date"),
        parse_mixed_date(F.col("closingdate")).alias("closing_date"),
        parse_amount(F.col("totalamt")).alias("commitment_usd"),
    )


def build_silver(bronze: DataFrame) -> DataFrame:
    """Silver projects: deduplicated by project id and typed.

    Text columns are kept exactly as given; dates accept the ISO and US forms;
    amounts drop commas and reject NaN, infinities and junk.
    """
    return type_records(latest_records(bronze.select(*SILVER_SOURCES)))


def project_history(bronze: DataFrame) -> DataFrame:
    """Every version of each project's silver values, numbered from 1, with the time it was valid.

    A record that repeats the values before it continues their version, so values that change and change back give three.
    A project has one record per fetched page it was on, so ordering them per project stays small.
    """
    values = [c for c in SILVER_COLUMNS if c != "project_id"]
    in_order = Window.partitionBy("project_id").orderBy("fetched_at", "page_offset")
    records = type_records(bronze.select(*SILVER_SOURCES), "fetched_at", "page_offset")
    before = F.lag(F.struct(*values)).over(in_order)
    starts = records.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.struct(*values))).where("_new")
    valid_to = F.lead("fetched_at").over(in_order)
    return starts.select(
        "project_id", F.row_number().over(in_order).alias("version"), *values,
        F.col("fetched_at").alias("valid_from"), valid_to.alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


def silver_parse_issues(bronze: DataFrame) -> DataFrame:
    """Quarantine: raw date and amount texts of surviving records that did not parse."""
    latest = latest_records(bronze.select(*SILVER_SOURCES))
    typed = type_records(latest).select("project_id", *[c for _, c in PARSED_FIELDS])
    joined = latest.select("project_id", *[f for f, _ in PARSED_FIELDS]).join(typed, "project_id")
    issues = F.array(*[
        F.when(
            F.col(raw).isNotNull() & (F.col(raw) != "") & F.col(parsed).isNull(),
            F.struct(F.lit(raw).alias("field"), F.col(raw).alias("raw_value")),
        )
        for raw, parsed in PARSED_FIELDS
    ])
    return (
        joined.select("project_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
        .select("project_id", "i.field", "i.raw_value")
    )


def commitments_by_sector(silver: DataFrame) -> DataFrame:
    """Gold: total commitment and project count per (region, primary_sector).

    Null is a value of either key; the sum is exact (fixed-point), except beyond 1e34, and null
    when a group has no commitment.
    """
    return silver.groupBy("region", "primary_sector").agg(
        total_money(F.col("commitment_usd")).alias("total_commitment_usd"),
        F.count("*").alias("project_count"),
    )


def label_outcomes(silver: DataFrame) -> DataFrame:
    """Closed and Dropped projects with label 1 for Closed, 0 for Dropped."""
    return (
        silver.where(F.col("status").isin(POSITIVE_STATUS, NEGATIVE_STATUS))
        .withColumn("label", (F.col("status") == POSITIVE_STATUS).cast("int"))
    )


def add_features(labelled: DataFrame) -> DataFrame:
    """Date features, missingness flags and sentinel fills (before the null drop)."""
    return labelled.select(
        "project_id",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORY_COLUMNS],
        "commitment_usd",
        F.coalesce(F.year("approval_date"), F.lit(0)).cast("int").alias("approval_year"),
        F.coalesce(F.datediff("closing_date", "approval_date"), F.lit(-1)).cast("int").alias("planned_duration_days"),
        F.col("approval_date").isNotNull().cast("int").alias("has_approval_date"),
        F.col("closing_date").isNotNull().cast("int").alias("has_closing_date"),
        "label",
    )


def build_features(silver: DataFrame) -> DataFrame:
    """Feature table: labelled, featured, then rows without a commitment dropped.

    One narrow stage; only the commitment is required, because every Dropped
    project lacks dates and requiring them would remove the whole class.
    """
    return add_features(label_outcomes(silver)).where(F.col("commitment_usd").isNotNull())


def assert_both_classes(features: DataFrame) -> None:
    """Fail loudly when a class has vanished from the feature table."""
    present = {r["label"] for r in features.select("label").distinct().collect()}
    missing = {0, 1} - present
    if missing:
        raise ValueError(f"feature table lacks label(s) {sorted(missing)}")
