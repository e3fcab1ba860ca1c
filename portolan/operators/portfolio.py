"""Profiling checks and portfolio dashboard aggregates over silver and features.

All rates are rounded half up on the exact quotient and every ranking carries
a unique tie-break, so results do not depend on partitioning. Top-n per group
filters ``row_number`` against a literal, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.numeric import money, pct_half_up, round_half_up_quotient
from portolan.operators.projects import (
    SILVER_COLUMNS,
    UNKNOWN,
    add_features,
    label_outcomes,
)

BILLION = 10**9
MILLION = 10**6


def billions_2dp(total_money: Column) -> Column:
    """A fixed-point USD total in billions, rounded half up to 2 decimals."""
    return round_half_up_quotient(total_money, F.lit(BILLION), 2)


# ---------------------------------------------------------------- profiling


def non_null_counts(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Load check: row count and non-null count of every silver column, plus raw
    date texts present in bronze (stale copies included, empty text counted)."""
    s = silver.agg(
        F.count("*").alias("n_rows"),
        *[F.count(F.col(c)).alias(f"n_{c}") for c in SILVER_COLUMNS],
    )
    b = bronze.agg(
        F.count("boardapprovaldate").alias("n_raw_boardapprovaldate"),
        F.count("closingdate").alias("n_raw_closingdate"),
    )
    return s.crossJoin(b)


def status_counts(silver: DataFrame) -> DataFrame:
    """Projects per exact status text; null status is its own group."""
    return silver.groupBy("status").agg(F.count("*").alias("n"))


def completeness_by_status(silver: DataFrame, exclude: tuple[str, ...] = ("Closed",)) -> DataFrame:
    """Per status other than ``exclude`` (null status left out): total, rows with
    an approval date, rows with a commitment."""
    return (
        silver.where(F.col("status").isNotNull() & ~F.col("status").isin(*exclude))
        .groupBy("status")
        .agg(
            F.count("*").alias("total"),
            F.count("approval_date").alias("has_approval_date"),
            F.count("commitment_usd").alias("has_commitment"),
        )
    )


def label_balance(features: DataFrame) -> DataFrame:
    """Rows and share of all rows per label.

    The whole-table total is a window over the already aggregated label rows
    (one per class), not over the feature rows.
    """
    counts = features.groupBy("label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", pct_half_up(F.col("n"), total).alias("pct"))


def filter_funnel(silver: DataFrame, features: DataFrame) -> DataFrame:
    """Class counts after each feature-build step, so a vanishing class shows.

    One pass per source: each row is tagged with every stage it survives and
    all stages are counted in a single aggregation.
    """
    labelled = add_features(label_outcomes(silver))
    steps = labelled.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("step"), F.col("label")),
            F.struct(F.lit(2).alias("step"), F.col("label")),
            F.when(F.col("commitment_usd").isNotNull(), F.struct(F.lit(3).alias("step"), F.col("label"))),
        )).alias("s")
    ).where(F.col("s").isNotNull()).select("s.step", "s.label")
    saved = features.select(F.lit(4).alias("step"), "label")
    counts = steps.unionByName(saved).groupBy("step", "label").agg(F.count("*").alias("n"))
    names = F.element_at(F.array(*[F.lit(x) for x in ("status_filter", "features", "commitment_drop", "saved")]), F.col("step"))
    klass = F.when(
        F.col("step") == 1, F.when(F.col("label") == 1, F.lit("Closed")).otherwise(F.lit("Dropped"))
    ).otherwise(F.col("label").cast("string"))
    grid = counts.sparkSession.range(1).select(
        F.explode(F.array(*[
            F.struct(F.lit(step).alias("step"), F.lit(label).alias("label"))
            for step in (1, 2, 3, 4) for label in (1, 0)
        ])).alias("g")
    ).select("g.*")
    return (
        grid.join(counts, ["step", "label"], "left")
        .select(names.alias("stage"), klass.alias("class"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Headline row count of each named table, one row per table."""
    parts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_sectors(features: DataFrame) -> DataFrame:
    """Sorted distinct sectors offered by the sector pickers, with 1-based position.

    The distinct set is small (one row per sector), so the final rank runs on it.
    """
    sectors = features.where(F.col("primary_sector").isNotNull()).select("primary_sector").distinct()
    return sectors.withColumn("position", F.row_number().over(Window.orderBy("primary_sector")))


# ------------------------------------------------------------ dashboards


def top_sectors_by_region(gold: DataFrame, n: int = 3) -> DataFrame:
    """The n sectors with the largest commitment in each known region."""
    w = Window.partitionBy("region").orderBy(
        F.col("total_commitment_usd").desc_nulls_last(), F.col("primary_sector").asc()
    )
    return (
        gold.where(F.col("region").isNotNull() & F.col("primary_sector").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )


def top_countries(silver: DataFrame, n: int = 15) -> DataFrame:
    """Top countries by commitment in billions (ranked on the rounded value)."""
    per = (
        silver.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count("*").alias("projects"), F.sum(money(F.col("commitment_usd"))).alias("total"))
        .select("country", "projects", billions_2dp(F.col("total")).alias("total_commitment_billions"))
    )
    w = Window.orderBy(F.col("total_commitment_billions").desc_nulls_last(), F.col("country").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_countries_funded(silver: DataFrame, n: int = 15) -> DataFrame:
    """App variant: known country and commitment only, ranked on the unrounded total."""
    per = (
        silver.where(F.col("country").isNotNull() & F.col("commitment_usd").isNotNull())
        .groupBy("country")
        .agg(F.sum(money(F.col("commitment_usd"))).alias("total"))
    )
    w = Window.orderBy(F.col("total").desc(), F.col("country").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("country", billions_2dp(F.col("total")).alias("commitment_billions"), "rank")
    )


def portfolio_growth(silver: DataFrame) -> DataFrame:
    """Projects approved and commitment in billions per approval year."""
    return (
        silver.where(F.col("approval_date").isNotNull())
        .groupBy(F.year("approval_date").cast("int").alias("approval_year"))
        .agg(F.count("*").alias("projects_approved"), F.sum(money(F.col("commitment_usd"))).alias("total"))
        .select("approval_year", "projects_approved", billions_2dp(F.col("total")).alias("total_commitment_billions"))
    )


def portfolio_trend(silver: DataFrame, first: int = 1970, last: int = 2026) -> DataFrame:
    """Billions per approval year within [first, last]; an all-null year is 0."""
    year = F.year("approval_date")
    return (
        silver.where(F.col("approval_date").isNotNull() & year.between(first, last))
        .groupBy(year.cast("int").alias("approval_year"))
        .agg(F.sum(money(F.col("commitment_usd"))).alias("total"))
        .select("approval_year", F.coalesce(billions_2dp(F.col("total")), F.lit(0.0)).alias("total_commitment_billions"))
    )


def _known_region(features: DataFrame) -> DataFrame:
    return features.where(F.col("region") != UNKNOWN)


def completion_by_region(features: DataFrame, min_projects: int = 50) -> DataFrame:
    """Completion rate per known region with more than ``min_projects`` projects."""
    return (
        _known_region(features)
        .groupBy("region")
        .agg(F.count("*").alias("n_projects"), F.sum("label").alias("closed"))
        .where(F.col("n_projects") > min_projects)
        .select("region", "n_projects", pct_half_up(F.col("closed"), F.col("n_projects")).alias("completion_rate_pct"))
    )


def _region_rates(features: DataFrame, by: list[str]) -> DataFrame:
    return (
        _known_region(features)
        .groupBy(*by, "region")
        .agg(
            F.count("*").alias("n_projects"),
            F.sum("label").alias("closed"),
            F.sum(money(F.col("commitment_usd"))).alias("commitment"),
        )
        .withColumn("rate", F.col("closed") / F.col("n_projects"))
    )


def sector_completion(features: DataFrame, sector: str = "Social Protection") -> DataFrame:
    """For one sector: completion and mean commitment (USD millions) per known
    region, worst region first."""
    rates = _region_rates(features.where(F.col("primary_sector") == F.lit(sector)), [])
    w = Window.orderBy(F.col("closed") / F.col("n_projects"), F.col("region"))
    return rates.select(
        "region",
        "n_projects",
        pct_half_up(F.col("closed"), F.col("n_projects")).alias("completion_rate_pct"),
        round_half_up_quotient(F.col("commitment"), F.col("n_projects") * F.lit(MILLION), 1).alias("avg_commitment_musd"),
        F.row_number().over(w).alias("rank"),
    )


def regions_by_sector(features: DataFrame) -> DataFrame:
    """Per sector, what ``sector_completion`` says of it, as one array with the worst region first."""
    row = F.struct(
        "rate", "region", "n_projects",
        pct_half_up(F.col("closed"), F.col("n_projects")).alias("completion_rate_pct"),
        round_half_up_quotient(F.col("commitment"), F.col("n_projects") * F.lit(MILLION), 1).alias("avg_commitment_musd"),
    )
    ranked = _region_rates(features, ["primary_sector"]).groupBy("primary_sector").agg(F.array_sort(F.collect_list(row)).alias("r"))
    return ranked.select("primary_sector", F.transform("r", lambda x: x.dropFields("rate")).alias("regions"))


def lowest_region_by_sector(features: DataFrame) -> DataFrame:
    """For every sector, the known region with the lowest completion rate.

    Rates are compared exactly (closed_a * n_b vs closed_b * n_a) via
    ``min_by`` over a per-(sector, region) aggregate; no window sort.
    """
    rates = _region_rates(features, ["primary_sector"])
    # rate = closed / n; order by the exact fraction, then region.
    key = F.struct(
        (F.col("closed").cast("decimal(38,18)") / F.col("n_projects")).alias("rate"), F.col("region")
    )
    best = rates.groupBy("primary_sector").agg(
        F.min_by(F.struct("region", "n_projects", "closed"), key).alias("b")
    )
    return best.select(
        "primary_sector",
        "b.region",
        "b.n_projects",
        pct_half_up(F.col("b.closed"), F.col("b.n_projects")).alias("completion_rate_pct"),
    )
