"""Reports over the platform's operational logs.

Job and task run timelines, SQL statement history, access audit events,
model-serving usage and table commit history. The ids, users, endpoints and
cut-offs the reports filter on are parameters.

Global "latest n" reports sort with ``orderBy(...).limit(n)`` (a distributed
partial top-n) and number only the n survivors. Logs delivered twice are
collapsed on their id before counting; per-user counts use distinct-aware
two-phase aggregation so a user holding a large share of rows does not land
in one task.
"""

from __future__ import annotations

import datetime as _dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.dates import exact_epoch_seconds, whole_epoch_seconds
from portolan.functions.numeric import money, pct_half_up, round_half_up_quotient
from portolan.functions.text import WHITESPACE_CLASS, normalize_whitespace
from portolan.session import materialize

REFRESH_JOB_ID = "731904455210386"
ETL_USER = "etl-owner@corp.example"
# The three pipeline tables whose history the layer report lists, by layer.
LAYER_TABLES = (
    ("bronze", "bronze.projects_raw"),
    ("silver", "silver.projects"),
    ("gold", "gold.commitments_by_sector"),
)


def _ts(value) -> Column:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp")


def _numbered(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """First n rows under ``order`` with a 1-based number; the window only sees n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def _duration_mins(start: Column, end: Column) -> Column:
    """Whole epoch seconds difference / 60, half up to 1 decimal; null without an end."""
    return F.when(
        end.isNotNull(),
        round_half_up_quotient(whole_epoch_seconds(end) - whole_epoch_seconds(start), F.lit(60), 1),
    )


def job_run_durations(job_runs: DataFrame, job_id: str = REFRESH_JOB_ID) -> DataFrame:
    """One job's timeline rows (slices not merged) with minutes elapsed."""
    return (
        job_runs.where(F.col("job_id") == F.lit(job_id))
        .select(
            "job_id", "run_id", "run_name", "result_state", "period_start_time", "period_end_time",
            _duration_mins(F.col("period_start_time"), F.col("period_end_time")).alias("duration_mins"),
        )
    )


def task_run_durations(task_runs: DataFrame, job_id: str = REFRESH_JOB_ID) -> DataFrame:
    """One job's task timeline rows with minutes elapsed."""
    return (
        task_runs.where(F.col("job_id") == F.lit(job_id))
        .select(
            "job_id", "run_id", "task_key", "result_state", "period_start_time", "period_end_time",
            _duration_mins(F.col("period_start_time"), F.col("period_end_time")).alias("duration_mins"),
        )
    )


def job_lookup(jobs: DataFrame, job_id: str = REFRESH_JOB_ID) -> DataFrame:
    """Name, creator and creation time of one job."""
    return jobs.where(F.col("job_id") == F.lit(job_id)).select("job_id", "name", "creator_id", "create_time")


def recent_queries(history: DataFrame, user: str = ETL_USER, after="2026-06-01 00:00:00", n: int = 20) -> DataFrame:
    """A user's latest statements strictly after ``after``."""
    rows = history.where((F.col("executed_by") == F.lit(user)) & (F.col("start_time") > _ts(after)))
    top = _numbered(rows, [F.col("start_time").desc(), F.col("statement_id").asc()], n)
    return top.select("rank", "statement_id", "statement_text", "executed_by", "total_duration_ms",
                      "execution_status", "start_time")


def unique_events(audit: DataFrame) -> DataFrame:
    """Access events with repeated deliveries of one event collapsed."""
    return audit.dropDuplicates(["event_id"])


def recent_access(audit: DataFrame, after="2026-06-01 00:00:00", n: int = 20) -> DataFrame:
    """Latest access events strictly after ``after``, with the user's e-mail.

    The event-date predicate is implied by the time predicate; it lets a
    date-partitioned log skip whole partitions.
    """
    cut = _ts(after)
    rows = audit.where((F.col("event_time") > cut) & (F.col("event_date") >= F.to_date(cut)))
    rows = unique_events(
        rows.select("event_id", "event_time", F.col("user_identity.email").alias("email"),
                    "service_name", "action_name")
    )
    top = _numbered(rows, [F.col("event_time").desc(), F.col("event_id").asc()], n)
    return top.select("rank", "event_id", "event_time", "email", "service_name", "action_name")


def endpoint_usage_summary(usage: DataFrame) -> DataFrame:
    """Per served entity: requests, token sums and first/last request, busiest first."""
    per = usage.groupBy("served_entity_id").agg(
        F.count("*").alias("total_requests"),
        F.sum("input_token_count").alias("total_input_tokens"),
        F.sum("output_token_count").alias("total_output_tokens"),
        F.min("request_time").alias("first_request"),
        F.max("request_time").alias("last_request"),
    )
    w = Window.orderBy(F.col("total_requests").desc(), F.col("served_entity_id").asc())
    return per.withColumn("busiest_rank", F.row_number().over(w))


def recent_endpoint_usage(usage: DataFrame, endpoint: str = "project-success", n: int = 10) -> DataFrame:
    """Latest usage rows of one serving endpoint, every column."""
    rows = usage.where(F.col("endpoint_name") == F.lit(endpoint))
    order = [F.col("window_start_time").desc(), F.col("request_time").desc(), F.col("request_id").asc()]
    top = _numbered(rows, order, n)
    return top.select("rank", *usage.columns)


def _history_versions(history: DataFrame) -> DataFrame:
    """History rows with logged copies of one (table, version) collapsed."""
    return history.dropDuplicates(["table_name", "version"])


def _newest_first(rows: DataFrame, *ties: Column) -> DataFrame:
    """``rows`` with their ``position`` by descending timestamp, numbered day by day.

    Only the counts of days meet in one task.
    """
    rows = materialize(rows.withColumn("_day", F.coalesce(F.unix_date(F.to_date("timestamp")), F.lit(-(2**31)))))
    days = rows.groupBy("_day").agg(F.count("*").alias("n"))
    newer = days.select("_day", (F.sum("n").over(Window.orderBy(F.col("_day").desc())) - F.col("n")).alias("_newer"))
    w = Window.partitionBy("_day").orderBy(F.col("timestamp").desc(), *ties)
    numbered = rows.withColumn("position", F.row_number().over(w)).join(newer, "_day")
    return numbered.withColumn("position", (F.col("position") + F.col("_newer")).cast("int")).drop("_day", "_newer")


def layer_history(history: DataFrame, tables=LAYER_TABLES) -> DataFrame:
    """Write operations of the bronze, silver and gold tables, newest first."""
    names = F.create_map(*[x for layer, table in tables for x in (F.lit(table), F.lit(layer))])
    rows = (
        _history_versions(history.where(F.col("table_name").isin(*[t for _, t in tables])))
        .select(names[F.col("table_name")].alias("layer"), "version", "operation", "timestamp", "userName")
    )
    return _newest_first(rows, F.col("layer").asc(), F.col("version").desc())


def table_history_report(history: DataFrame, table: str = "bronze.projects_raw") -> DataFrame:
    """One table's operations with parameter and metric maps, newest first."""
    rows = _history_versions(history.where(F.col("table_name") == F.lit(table))).select(
        "version", "operation", "timestamp", "userName", "operationParameters", "operationMetrics"
    )
    return _newest_first(rows, F.col("version").desc())


def recent_billing(billing: DataFrame, since="2026-06-01", n: int = 20,
                   date_col: str = "usage_date", tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Latest billing rows on or after ``since`` (inclusive), every column.

    Ties on the usage date are broken by ``tie_break`` columns (a record id),
    so the n rows are the same on every run.
    """
    rows = billing.where(F.col(date_col) >= F.lit(since).cast("date"))
    order = [F.col(date_col).desc()] + [F.col(c).asc() for c in tie_break]
    top = _numbered(rows, order, n)
    return top.select("rank", *billing.columns)


def job_run_summary(job_runs: DataFrame) -> DataFrame:
    """One row per run: its hourly slices merged, with final state and duration."""
    per = job_runs.groupBy("run_id").agg(
        F.max("job_id").alias("job_id"),
        F.max_by(F.struct("run_name", "result_state"), F.col("period_start_time")).alias("last"),
        F.count("*").alias("n_slices"),
        F.min("period_start_time").alias("first_start"),
        F.max("period_end_time").alias("max_end"),
        F.count_if(F.col("period_end_time").isNull()).alias("open_slices"),
    )
    last_end = F.when(F.col("open_slices") == 0, F.col("max_end"))
    return per.select(
        "run_id",
        "job_id",
        F.col("last.run_name").alias("run_name"),
        "n_slices",
        "first_start",
        last_end.alias("last_end"),
        F.col("last.result_state").alias("final_state"),
        ((exact_epoch_seconds(last_end) - exact_epoch_seconds(F.col("first_start"))) / 60.0).alias("duration_mins"),
    )


def job_success_rate_by_week(job_runs: DataFrame) -> DataFrame:
    """Finished runs, successful runs and success rate per job and UTC week (Monday)."""
    runs = job_run_summary(job_runs).where(F.col("final_state").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("first_start")))
    return (
        runs.groupBy("job_id", week.alias("week_start"))
        .agg(F.count("*").alias("n_runs"), F.count_if(F.col("final_state") == "SUCCEEDED").alias("n_succeeded"))
        .withColumn("success_rate_pct", pct_half_up(F.col("n_succeeded"), F.col("n_runs")))
    )


def task_duration_by_key(task_runs: DataFrame, job_id: str = REFRESH_JOB_ID) -> DataFrame:
    """Per task of one job: finished task runs, mean and max minutes."""
    per_run = (
        task_runs.where(F.col("job_id") == F.lit(job_id))
        .groupBy("run_id", "task_key")
        .agg(
            F.min("period_start_time").alias("start"),
            F.max("period_end_time").alias("end"),
            F.count_if(F.col("period_end_time").isNull()).alias("open_slices"),
        )
        .where(F.col("open_slices") == 0)
        .withColumn("minutes", (exact_epoch_seconds(F.col("end")) - exact_epoch_seconds(F.col("start"))) / 60.0)
    )
    return per_run.groupBy("task_key").agg(
        F.count("*").alias("n_runs"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def token_usage_by_day(usage: DataFrame) -> DataFrame:
    """Daily requests, failures and token sums per endpoint and served entity."""
    return usage.groupBy("endpoint_name", "served_entity_id", F.to_date("request_time").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code") != 200).alias("failed"),
        F.sum("input_token_count").alias("input_tokens"),
        F.sum("output_token_count").alias("output_tokens"),
    )


def user_activity_summary(audit: DataFrame, history: DataFrame) -> DataFrame:
    """Per user: audit events and SQL statements side by side, first and last seen."""
    email = F.col("user_identity.email")
    events = (
        audit.where(email.isNotNull())
        .groupBy(email.alias("user_email"))
        .agg(
            F.count_distinct("event_id").alias("audit_events"),
            F.min("event_time").alias("a_first"),
            F.max("event_time").alias("a_last"),
        )
    )
    statements = history.groupBy(F.col("executed_by").alias("user_email")).agg(
        F.count("*").alias("queries"),
        F.count_if(F.col("execution_status") == "FAILED").alias("failed_queries"),
        F.min("start_time").alias("q_first"),
        F.max("start_time").alias("q_last"),
    )
    both = events.join(statements, "user_email", "full_outer")
    return both.select(
        "user_email",
        F.coalesce("audit_events", F.lit(0)).alias("audit_events"),
        F.coalesce("queries", F.lit(0)).alias("queries"),
        F.coalesce("failed_queries", F.lit(0)).alias("failed_queries"),
        F.least("a_first", "q_first").alias("first_seen"),
        F.greatest("a_last", "q_last").alias("last_seen"),
    )


def job_billed_usage(billing: DataFrame, job_runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Billed usage per job, month and unit, and the part of it spent on runs that did not succeed.

    Retractions carry negative quantities, so they cancel the rows they take back. Usage is first added up per run, which
    keeps a run's hour slices from multiplying it and leaves few rows for the joins.
    """
    run = F.col("usage_metadata.job_run_id").alias("run_id")
    per_run = (
        billing.where(F.col("usage_metadata.job_id").isNotNull())
        .groupBy(F.col("usage_metadata.job_id").alias("job_id"), F.trunc("usage_date", "month").alias("month"), "usage_unit", run)
        .agg(F.sum(money(F.col("usage_quantity"))).alias("used"))
    )
    failed = job_run_summary(job_runs).where(F.col("final_state") != "SUCCEEDED").select("run_id", F.lit(True).alias("failed"))
    names = jobs.groupBy("job_id").agg(F.max("name").alias("job_name"))
    total = per_run.join(failed, "run_id", "left").groupBy("job_id", "month", "usage_unit").agg(
        F.count("run_id").alias("n_runs"),
        F.sum("used").alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("used"))), F.lit(0)).alias("unsuccessful"),
    )
    return total.join(names, "job_id", "left").select(
        "job_id", "month", "usage_unit", "job_name", "n_runs",
        F.round("quantity", 4).cast("double").alias("quantity"),
        F.round("unsuccessful", 4).cast("double").alias("unsuccessful_quantity"),
    )


def refresh_table_writes(history: DataFrame, task_runs: DataFrame, job_id: str) -> DataFrame:
    """Every table version with the task run of one job that was going on when it was written; nulls for writes from outside.

    Of several task runs the one that started last counts. Versions and runs meet by the hour, so no version is compared with all runs.
    """
    runs = task_runs.where(F.col("job_id") == job_id).groupBy("run_id", "task_key").agg(
        F.min("period_start_time").alias("began"),
        F.when(F.count("*") == F.count("period_end_time"), F.max("period_end_time")).alias("ended"))
    last = history.agg(F.max("timestamp").alias("last"))

    def hour(c: Column) -> Column:
        return F.floor(F.unix_timestamp(c) / 3600)

    until = F.least(F.coalesce("ended", "last"), F.col("last"))
    hours = F.sequence(hour(F.col("began")), F.greatest(hour(until), hour(F.col("began"))))
    going = runs.crossJoin(F.broadcast(last)).select("run_id", "task_key", "began", "ended", F.explode(hours).alias("hour"))
    at = F.col("timestamp")
    found = history.select("table_name", "version", "timestamp", hour(at).alias("hour")).join(going, "hour").where(
        (F.col("began") <= at) & (F.col("ended").isNull() | (at < F.col("ended"))))
    chosen = found.groupBy("table_name", "version").agg(F.max(F.struct("began", "run_id", "task_key")).alias("r"))
    return history.join(chosen, ["table_name", "version"], "left").select(
        "table_name", "version", "timestamp", "userName", "operation", "r.run_id", "r.task_key")


def statement_pattern(text: Column) -> Column:
    """A SQL statement without what varies from run to run: values and lists of them become ``?``, spacing and case are evened out."""
    name, space = "[A-Za-z0-9_.]", f"{WHITESPACE_CLASS}*+"
    # Repeated groups have a fixed length, as others would take a stack frame for every value of a long list.
    text = F.regexp_replace(F.regexp_replace(text, "'[^']*+'", "''"), "(?:'')++", "?")
    text = F.regexp_replace(text, rf"(?<!{name})[0-9]++(?:\.[0-9]++)?(?!{name})", "?")
    text = F.regexp_replace(text, rf"(?<=\?){space},{space}(?=\?)", "\x01")
    text = F.regexp_replace(text, "\\?(?:\x01\\?)++", "?")
    return F.translate(normalize_whitespace(text), string.ascii_uppercase, string.ascii_lowercase)


def statement_patterns(queries: DataFrame) -> DataFrame:
    """Statements, users, failures and total duration by pattern."""
    ms = F.col("total_duration_ms")
    return queries.withColumn("pattern", statement_pattern(F.col("statement_text"))).groupBy("pattern").agg(
        F.count("*").alias("n_statements"), F.count_distinct("executed_by").alias("n_users"),
        F.count_if(F.col("execution_status") == "FAILED").alias("n_failed"), F.sum(F.when(ms >= 0, ms)).alias("total_duration_ms"))
