"""Replay of the logged paged API pull.

The project and document APIs are read page by page (200 records per page,
retries per offset). Every fetch attempt is logged in ``api_pages``; these
jobs replay that log into the bronze table instead of calling the API again.

Scan rule for the ``projects`` endpoint: walk the logged offsets ascending.
An offset succeeds when some attempt returned HTTP 200 with a body; its page is
the latest such attempt (then highest fetch id). The scan ends at the third
consecutive dead offset, at a page with an empty ``projects`` object, or at an
offset above ``max_offset`` or not below its page's ``total``; that offset and
all later ones are dropped.

Scale notes: one scan reads the bodies to note each page's total and number of
records. All decisions (copies, retries, the scan rule) then work on that narrow
log with one row per fetch, and no body is shuffled for them. Only the kept pages
are read again, for their records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.session import materialize

PROJECTS = "projects"
DOCUMENTS = "documents"

# Record fields the bronze table carries as text, in the API's own names.
PROJECT_FIELDS = (
    "project_name",
    "countryshortname",
    "regionname",
    "status",
    "boardapprovaldate",
    "closingdate",
    "totalamt",
    "lendinginstr",
    "sector_name",
    "borrower",
    "project_abstract",
)

_PAGE_SCHEMA = "struct<total:string, projects:map<string,string>, documents:map<string,string>>"
_PROJECT_PAGE_SCHEMA = "struct<projects:map<string,map<string,string>>>"
_DOCUMENT_PAGE_SCHEMA = "struct<documents:map<string,map<string,string>>>"


def _ok() -> Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def fetch_log(api_pages: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per logged fetch (copies of a fetch count once), with its page's numeric total and number of records.

    Both are null for a fetch without a page; a page without the records object has 0 records.
    """
    df = api_pages if endpoint is None else api_pages.where(F.col("endpoint") == endpoint)
    page = F.from_json(F.when(_ok(), F.col("body")), _PAGE_SCHEMA)
    parsed = df.select("endpoint", "page_offset", "fetch_id", "fetched_at", _ok().alias("ok"), page.alias("page"))
    records = F.size(F.when(F.col("endpoint") == PROJECTS, F.col("page.projects")).otherwise(F.col("page.documents")))
    return parsed.select(
        "endpoint", "page_offset", "fetch_id", "fetched_at", "ok",
        F.trim("page.total").try_cast("double").alias("total"),
        F.when(F.col("ok"), F.greatest(F.coalesce(records, F.lit(0)), F.lit(0))).cast("long").alias("records"),
    ).dropDuplicates(["fetch_id"])


def offset_attempts(api_pages: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Per (endpoint, offset): attempts, failures, success and the chosen fetch with its total and records.

    The chosen fetch is the latest successful attempt, ties by highest fetch id.
    """
    chosen = F.max(F.when(F.col("ok"), F.struct("fetched_at", "fetch_id", "total", "records")))
    return (
        fetch_log(api_pages, endpoint)
        .groupBy("endpoint", "page_offset")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("ok")).alias("failures"),
            F.max("ok").alias("succeeded"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            chosen.alias("chosen"),
        )
        .select("*", F.col("chosen.fetch_id").alias("chosen_fetch_id"), "chosen.total", "chosen.records")
        .drop("chosen")
    )


def chosen_pages(api_pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """The chosen page row of every successful offset in ``attempts``, one row per offset.

    A semi-join on the chosen fetch ids keeps the scan partitions (AQE turns it
    into a broadcast when the id list is small enough at run time); logged copies
    of one fetch are then collapsed.
    """
    chosen = attempts.where(F.col("succeeded")).select(F.col("chosen_fetch_id").alias("fetch_id"))
    return (
        api_pages.where(_ok())
        .join(chosen, "fetch_id", "left_semi")
        .select("endpoint", "page_offset", "fetch_id", "fetched_at", "body")
        .dropDuplicates(["fetch_id"])
    )


# Offsets per range when finding runs of dead offsets (a range is one window
# partition; the ranges themselves are ordered on a table of four rows each).
OFFSET_RANGE = 200 * 4096


def _third_dead(df: DataFrame) -> DataFrame:
    """Adds ``third_dead``: this offset and the two logged offsets before it are dead.

    Offsets are ordered inside ranges of ``OFFSET_RANGE`` (one window partition
    each, so the sort is spread over many tasks). Only the first two rows of a
    range need rows of earlier ranges; those are fixed on a small table of the
    first two and last two rows of every range, ordered per endpoint.
    """
    dead = ~F.col("succeeded")
    ranged = df.withColumn("_range", F.floor(F.col("page_offset") / F.lit(OFFSET_RANGE)))
    w = Window.partitionBy("endpoint", "_range").orderBy("page_offset")
    w_desc = Window.partitionBy("endpoint", "_range").orderBy(F.col("page_offset").desc())
    local = ranged.select(
        "*",
        F.lag(dead, 1).over(w).alias("_dead1"),
        F.lag(dead, 2).over(w).alias("_dead2"),
        F.row_number().over(w).alias("_head"),
        F.row_number().over(w_desc).alias("_tail"),
    )
    ends = local.where((F.col("_head") <= 2) | (F.col("_tail") <= 2)).select("endpoint", "page_offset", "succeeded")
    w_ends = Window.partitionBy("endpoint").orderBy("page_offset")
    fixed = ends.select(
        "endpoint",
        "page_offset",
        F.lag(dead, 1).over(w_ends).alias("_fix1"),
        F.lag(dead, 2).over(w_ends).alias("_fix2"),
    )
    joined = local.join(fixed, ["endpoint", "page_offset"], "left")
    head = F.col("_head") <= 2
    dead1 = F.coalesce(F.when(head, F.col("_fix1")).otherwise(F.col("_dead1")), F.lit(False))
    dead2 = F.coalesce(F.when(head, F.col("_fix2")).otherwise(F.col("_dead2")), F.lit(False))
    return joined.withColumn("third_dead", dead & dead1 & dead2).drop(
        "_range", "_dead1", "_dead2", "_head", "_tail", "_fix1", "_fix2"
    )


def scan_status(attempts: DataFrame, max_offset: int | None = None) -> DataFrame:
    """Adds ``kept`` under the paged-scan rule (per endpoint).

    Runs on one row per logged offset (one row per 200 records, no bodies).
    That table is checkpointed once, because the run test and the stop
    minimum read it in several branches, each of which would otherwise redo
    the page parse. The stop offset is a per-endpoint minimum, joined back as
    one row per endpoint.
    """
    df = _third_dead(materialize(attempts))
    stop = (
        F.col("third_dead")
        | (F.col("succeeded") & (F.col("records") == 0))
        | (F.col("succeeded") & F.col("total").isNotNull() & (F.col("page_offset") >= F.col("total")))
    )
    if max_offset is not None:
        stop = stop | (F.col("page_offset") > F.lit(max_offset))
    stops = df.groupBy("endpoint").agg(F.min(F.when(stop, F.col("page_offset"))).alias("_stop_at"))
    return (
        df.join(F.broadcast(stops), "endpoint", "left")
        .withColumn("kept", F.col("succeeded") & (F.col("_stop_at").isNull() | (F.col("page_offset") < F.col("_stop_at"))))
        .drop("_stop_at", "third_dead")
    )


def kept_project_pages(api_pages: DataFrame, max_offset: int | None = None, scanned: DataFrame | None = None) -> DataFrame:
    """Chosen page rows of the offsets the project scan keeps.

    ``scanned`` is the result of ``scan_status`` if the caller has it already; ``max_offset`` is then not applied again.
    """
    if scanned is None:
        scanned = scan_status(offset_attempts(api_pages, PROJECTS), max_offset)
    projects = F.col("endpoint") == PROJECTS
    return chosen_pages(api_pages.where(projects), scanned.where(projects & F.col("kept")))


def raw_project_records(pages: DataFrame) -> DataFrame:
    """The JSON text of every project record of each page, with all the fields the API delivered."""
    return pages.select(F.explode(F.map_values(F.from_json("body", _PAGE_SCHEMA)["projects"])).alias("value")).where("value is not null")


def field_types(records: DataFrame) -> DataFrame:
    """How many JSON records (column ``value``) hold each top-level field with each JSON type."""
    kind = F.schema_of_variant("v")
    json_type = (
        F.when(F.col("v").isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )
    fields = records.select(F.explode(F.from_json("value", "map<string,variant>")).alias("field", "v"))
    return fields.groupBy("field", json_type.alias("json_type")).agg(F.count("*").alias("n_records"))


def project_records(pages: DataFrame) -> DataFrame:
    """One row per project record of each page, every field as text.

    JSON strings are unquoted, numbers keep their JSON text, missing fields
    are null; ``sector_name`` is ``sector1.Name``.
    """
    parsed = F.from_json("body", _PROJECT_PAGE_SCHEMA)
    exploded = pages.select("page_offset", "fetched_at", F.explode(parsed["projects"]).alias("project_id", "rec"))
    fields = []
    for name in PROJECT_FIELDS:
        if name == "sector_name":
            fields.append(F.get_json_object(F.col("rec")["sector1"], "$.Name").alias(name))
        else:
            fields.append(F.col("rec")[name].alias(name))
    return exploded.select("page_offset", "fetched_at", "project_id", *fields)


def page_fetch_status(api_pages: DataFrame, scanned: DataFrame | None = None) -> DataFrame:
    """Audit of the paged pull: one row per (endpoint, logged offset).

    ``kept`` follows the scan rule for projects (no offset cap) and equals
    ``succeeded`` for the document listing; ``records`` counts the keys of the
    kept page's object, else 0. ``scanned`` is the result of ``scan_status``
    over both endpoints if the caller has it already.
    """
    if scanned is None:
        scanned = scan_status(offset_attempts(api_pages))
    kept = F.when(F.col("endpoint") == PROJECTS, F.col("kept")).otherwise(F.col("succeeded"))
    return scanned.select(
        "endpoint",
        "page_offset",
        "attempts",
        "failures",
        "succeeded",
        kept.alias("kept"),
        F.when(kept, F.coalesce("records", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("records"),
        "first_fetched_at",
        "last_fetched_at",
    )


def listing_entries(api_pages: DataFrame) -> DataFrame:
    """Report listing entries, one per document key; the latest fetch of a key wins."""
    attempts = offset_attempts(api_pages, DOCUMENTS)
    pages = chosen_pages(api_pages, attempts)
    parsed = F.from_json("body", _DOCUMENT_PAGE_SCHEMA)
    entries = pages.select("fetched_at", "fetch_id", F.explode(parsed["documents"]).alias("doc_id", "rec"))
    latest = entries.groupBy("doc_id").agg(F.max_by("rec", F.struct("fetched_at", "fetch_id")).alias("rec"))
    return latest.select(
        "doc_id",
        F.col("rec")["projectid"].alias("projectid"),
        F.col("rec")["pdfurl"].alias("pdfurl"),
        F.col("rec")["docdt"].alias("docdt"),
    )
