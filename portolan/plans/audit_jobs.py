"""Operational-log report jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import approx, audit
from portolan.sources.tables import read_input


def job_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """The weekly refresh job's run timeline with minutes elapsed."""
    return audit.job_run_durations(read_input(spark, root, "job_runs"))


def task_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """The weekly refresh job's task timeline with minutes elapsed."""
    return audit.task_run_durations(read_input(spark, root, "task_runs"))


def refresh_table_writes(spark: SparkSession, root: str) -> DataFrame:
    """Which task of the weekly refresh wrote each table version, to find changes made outside it."""
    return audit.refresh_table_writes(read_input(spark, root, "table_history"), read_input(spark, root, "task_runs"), audit.REFRESH_JOB_ID)


def statement_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which kinds of SQL statement take the most time."""
    return audit.statement_patterns(read_input(spark, root, "query_history"))


def job_lookup(spark: SparkSession, root: str) -> DataFrame:
    return audit.job_lookup(read_input(spark, root, "jobs"))


def recent_queries(spark: SparkSession, root: str) -> DataFrame:
    return audit.recent_queries(read_input(spark, root, "query_history"))


def recent_access(spark: SparkSession, root: str) -> DataFrame:
    return audit.recent_access(read_input(spark, root, "access_audit"))


def endpoint_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.endpoint_usage_summary(read_input(spark, root, "endpoint_usage"))


def recent_endpoint_usage(spark: SparkSession, root: str) -> DataFrame:
    return audit.recent_endpoint_usage(read_input(spark, root, "endpoint_usage"))


def layer_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.layer_history(read_input(spark, root, "table_history"))


def table_history_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.table_history_report(read_input(spark, root, "table_history"))


def recent_billing(spark: SparkSession, root: str) -> DataFrame:
    """The latest billing rows of the period, all columns."""
    return audit.recent_billing(read_input(spark, root, "billing"), tie_break=("record_id",))


def job_billed_usage(spark: SparkSession, root: str) -> DataFrame:
    """What each job costs per month, and how much of it went into runs that did not succeed."""
    return audit.job_billed_usage(*(read_input(spark, root, t) for t in ("billing", "job_runs", "jobs")))


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.job_run_summary(read_input(spark, root, "job_runs"))


def job_success_rate_by_week(spark: SparkSession, root: str) -> DataFrame:
    return audit.job_success_rate_by_week(read_input(spark, root, "job_runs"))


def task_duration_by_key(spark: SparkSession, root: str) -> DataFrame:
    return audit.task_duration_by_key(read_input(spark, root, "task_runs"))


def token_usage_by_day(spark: SparkSession, root: str) -> DataFrame:
    return audit.token_usage_by_day(read_input(spark, root, "endpoint_usage"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.user_activity_summary(read_input(spark, root, "access_audit"), read_input(spark, root, "query_history"))


def approx_distinct_users_by_service_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per audited service and day (HyperLogLog++)."""
    return approx.approx_distinct_users_by_service_day(read_input(spark, root, "access_audit"))


def approx_query_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 statement duration per user."""
    return approx.approx_query_duration_quantiles(read_input(spark, root, "query_history"))
