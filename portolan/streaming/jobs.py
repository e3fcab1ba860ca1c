"""Structured Streaming versions of the log and retrieval jobs.

Each job reads its input table as a file stream, processes it in
micro-batches with a checkpoint under the shared checkpoint root, and writes
exactly once: either through Spark's file sink (append mode, committed by the
sink's own log) or through ``foreachBatch`` writing each batch to a folder
named by its batch id, overwriting that folder if the batch is replayed after a
failure. A restart therefore resumes at the first unprocessed input without
losing or repeating rows.

Windowed counts are kept as per-batch partial aggregates and combined when
read, so a row arriving days late still lands in its window: nothing is
dropped as late and no aggregation state is held between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators import retrieval
from portolan.session import materialize, prepare, state_path
from portolan.sources.tables import path_exists, read_input

HOUR = "1 hour"
FAILED_STATES = ("FAILED", "TIMED_OUT")


def _stream(spark: SparkSession, root: str, name: str, bytes_per_batch: int = 64 << 30) -> tuple[DataFrame, str]:
    prepare(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A log is usually a folder that new files land in; a single file is
    # streamed through a glob matching only itself.
    fs, jpath = _fs(spark, path)
    source = path if fs.getFileStatus(jpath).isDirectory() else path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source), path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = state_path(spark, f"streams/{job}", source)
    return f"{base}/checkpoint", f"{base}/sink"


def _read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def _run_batches(stream: DataFrame, checkpoint: str, sink: str, transform) -> None:
    """Run ``transform`` on every new micro-batch; each writes ``sink/batch=<id>``."""

    _start(stream, checkpoint, lambda batch, batch_id: transform(batch, batch_id).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))


def _start(stream: DataFrame, checkpoint: str, write) -> None:
    """Hand every new micro-batch to ``write`` until none is left."""
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _run_append(stream: DataFrame, checkpoint: str, sink: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------ serving usage

_TOKEN_PARTIALS = T.StructType([
    T.StructField("served_entity_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
])


def hourly_token_partials(batch: DataFrame) -> DataFrame:
    """Requests and token sums per served entity and hour, for one batch."""
    return batch.groupBy("served_entity_id", F.window("request_time", HOUR).start.alias("window_start")).agg(
        F.count("*").alias("requests"),
        F.sum("input_token_count").alias("input_tokens"),
        F.sum("output_token_count").alias("output_tokens"),
    )


def combine_token_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("served_entity_id", "window_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
    )


def stream_endpoint_token_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request and token totals per served entity, maintained as a stream."""
    stream, path = _stream(spark, root, "endpoint_usage")
    checkpoint, sink = _dirs(spark, "endpoint_token_windows", path)
    _run_batches(stream, checkpoint, sink, lambda b, _: hourly_token_partials(b))
    return combine_token_partials(_read_sink(spark, sink, _TOKEN_PARTIALS))


# ------------------------------------------------------------ statements

_STATEMENT_PARTIALS = T.StructType([
    T.StructField("executed_by", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("statements", T.LongType()),
    T.StructField("failed", T.LongType()),
])


def hourly_statement_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("executed_by", F.window("start_time", HOUR).start.alias("window_start")).agg(
        F.count("*").alias("statements"), F.count_if(F.col("execution_status") == "FAILED").alias("failed")
    )


def stream_failed_queries_by_user_hour(spark: SparkSession, root: str) -> DataFrame:
    """Statements and failed statements per user and hour; late arrivals counted."""
    stream, path = _stream(spark, root, "query_history")
    checkpoint, sink = _dirs(spark, "failed_queries_by_user_hour", path)
    _run_batches(stream, checkpoint, sink, lambda b, _: hourly_statement_partials(b))
    partials = _read_sink(spark, sink, _STATEMENT_PARTIALS)
    return partials.groupBy("executed_by", "window_start").agg(
        F.sum("statements").alias("statements"), F.sum("failed").alias("failed")
    )


# ------------------------------------------------------------ audit dedup

def audit_events(events: DataFrame) -> DataFrame:
    """Access events with repeated deliveries dropped and the e-mail flattened."""
    return events.dropDuplicates(["event_id"]).select(
        "event_id", "event_time", "event_date", F.col("user_identity.email").alias("email"),
        "service_name", "action_name", "status_code")


def _append_new_events(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append the events of a batch that no earlier batch wrote.

    Copies of an event share its date, so only the table's partitions of the dates in the batch are compared. That needs no
    state and no bound on how late a copy may come. A batch that is run again replaces its own folder.
    """
    spark = batch.sparkSession
    events = materialize(audit_events(batch))
    if path_exists(spark, sink):
        dates = [r[0] for r in events.select("event_date").distinct().collect()]
        written = spark.read.schema("event_id string, batch int, event_date date").parquet(sink)
        earlier = written.where((F.col("batch") < batch_id) & F.col("event_date").isin(dates))
        events = events.join(earlier.select("event_id"), "event_id", "left_anti")
    events.write.mode("overwrite").partitionBy("event_date").parquet(f"{sink}/batch={batch_id}")


def stream_audit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated audit table appended by a stream, each event exactly once."""
    stream, path = _stream(spark, root, "access_audit")
    checkpoint, sink = _dirs(spark, "audit_dedup_by_date", path)
    _start(stream, checkpoint, lambda batch, batch_id: _append_new_events(batch, batch_id, sink))
    return _read_sink(spark, sink, audit_events(spark.read.schema(stream.schema).parquet(path)).schema)


# ------------------------------------------------------------ job alerts


def failure_alerts(stream: DataFrame) -> DataFrame:
    """One alert per run whose final slice ends FAILED or TIMED_OUT."""
    return stream.where(F.col("result_state").isin(*FAILED_STATES)).select(
        "run_id", "job_id", "run_name", "result_state", F.col("period_end_time").alias("failed_at")
    )


def stream_job_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    stream, path = _stream(spark, root, "job_runs")
    checkpoint, sink = _dirs(spark, "job_failure_alerts", path)
    out = failure_alerts(stream)
    _run_append(out, checkpoint, sink)
    return _read_sink(spark, sink, out.schema)


# ------------------------------------------------------------ retrieval

_HITS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("chunk_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _answer_new_questions(batch: DataFrame, batch_id: int, chunks: DataFrame, sink: str, answered: str) -> None:
    """Write the top-k chunks of the batch's questions that no earlier batch answered.

    ``answered`` holds one id per question, so the hits written so far are never read again. A batch that is run again leaves
    out its own ids and replaces both of its folders.
    """
    spark = batch.sparkSession
    earlier = _read_sink(spark, answered, T.StructType([T.StructField("question_id", T.LongType()), T.StructField("batch", T.LongType())]))
    fresh = materialize(retrieval.eligible_questions(batch).join(earlier.where(F.col("batch") != batch_id), "question_id", "left_anti"))
    fresh.select("question_id").write.mode("overwrite").parquet(f"{answered}/batch={batch_id}")
    retrieval.cosine_topk(fresh, chunks).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def stream_question_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """Top-k chunks for questions as they arrive; a question id is answered once."""
    stream, path = _stream(spark, root, "questions")
    checkpoint, sink = _dirs(spark, "question_retrieval_by_id", path)
    answered = f"{sink}-answered"
    chunks = retrieval.candidate_chunks(read_input(spark, root, "chunk_embeddings"))
    _start(stream, checkpoint, lambda batch, batch_id: _answer_new_questions(batch, batch_id, chunks, sink, answered))
    return _read_sink(spark, sink, _HITS)
