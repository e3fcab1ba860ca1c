"""Approximate aggregates for logs too large to count exactly in one pass.

Both use Spark's mergeable sketches, so they aggregate map-side and a user or
service holding a large share of the rows never lands in one task:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 2 %).
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summary: positions within n / 10,000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_users_by_service_day(audit: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user e-mails per audited service and day."""
    email = F.col("user_identity.email")
    return (
        audit.where(email.isNotNull())
        .groupBy("service_name", "event_date")
        .agg(F.approx_count_distinct(email, rsd).cast("double").alias("distinct_users"))
    )


def approx_query_duration_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median, p90 and p99 statement duration per user."""
    valid = history.where(F.col("total_duration_ms").isNotNull() & (F.col("total_duration_ms") >= 0))
    q = F.percentile_approx("total_duration_ms", list(QUANTILES), accuracy)
    return valid.groupBy("executed_by").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "executed_by", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
