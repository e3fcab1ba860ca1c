"""Embedding, answering and judging as Spark jobs over pluggable backends.

Model calls run over Arrow batches in ``mapInArrow``, so the optimizer never
duplicates or reorders a paid call, and a task holds few results at a time. Each distinct text is
sent once: texts are deduplicated before the call and vectors joined back.
Incremental refresh keeps every stored vector that is still valid (same
chunk id, identical text, current model, full length) and embeds only the
rest, so a second run over its own output embeds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.backends.models import JUDGE_INSTRUCTION
from portolan.functions.judge import judge_scores
from portolan.functions.text import is_blank
from portolan.operators.ledger import PARALLEL_CALLS, ask
from portolan.operators.retrieval import unique_questions

VECTOR = T.ArrayType(T.FloatType())
KEPT, EMBEDDED = "kept", "embedded"


#: Texts that one call embeds. A failed call leaves only these without vectors until the next refresh.
EMBED_BATCH = 64
#: Replies that a task holds before it hands them on.
ANSWER_BATCH = 256


def _embed_in_parts(embedder):
    """Vectors for (key, text) rows, a call's worth at a time, so that a task never holds more. No text is sent twice: those of a failed call get nulls."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, EMBED_BATCH):
                keys, texts = batch.slice(low, EMBED_BATCH).columns
                try:
                    vectors = [None if v is None else np.asarray(v, np.float32) for v in embedder(texts.to_pylist())]
                except Exception:
                    vectors = [None] * len(texts)
                yield pa.RecordBatch.from_arrays([keys, pa.array(vectors, pa.list_(pa.float32()))], ["_text_key", "_vector"])

    return run


def embed_texts(df: DataFrame, embedder, text_col: str = "text", out_col: str = "embedding") -> DataFrame:
    """Adds one vector per row; each distinct text is embedded once. Vectors come back by a hash of the text."""
    keyed = df.withColumn("_text_key", F.sha2(text_col, 256))
    distinct = keyed.where(F.col(text_col).isNotNull()).groupBy("_text_key").agg(F.first(text_col).alias("_text"))
    vectors = distinct.mapInArrow(_embed_in_parts(embedder), T.StructType().add("_text_key", "string").add("_vector", VECTOR)).withColumnRenamed("_vector", out_col)
    return keyed.join(vectors, "_text_key", "left").drop("_text_key")


def embed_all(chunks: DataFrame, embedder) -> DataFrame:
    """Every current chunk with the embedder's vector for its text."""
    out = embed_texts(chunks.select("chunk_id", "doc_id", "project_id", "text"), embedder)
    return out.select("chunk_id", "doc_id", "project_id", "text", F.lit(embedder.model).alias("model"), "embedding")


def _reusable(current: DataFrame, stored: DataFrame, model: str, dim: int) -> DataFrame:
    """Current chunks joined to a stored row that can be reused as is."""
    valid = stored.where(
        (F.col("model") == F.lit(model)) & F.col("embedding").isNotNull() & (F.size("embedding") == dim)
    ).select("chunk_id", F.col("text").alias("_stored_text"), F.col("embedding").alias("_stored"))
    joined = current.join(valid, "chunk_id", "left")
    return joined.withColumn("_reuse", F.coalesce(F.col("_stored_text") == F.col("text"), F.lit(False)))


def refresh_embeddings(current: DataFrame, stored: DataFrame, embedder, force: bool = False) -> DataFrame:
    """One row per current chunk: stored vector kept when reusable, else embedded."""
    base = current.select("chunk_id", "doc_id", "project_id", "text")
    joined = _reusable(base, stored, embedder.model, embedder.dim)
    if force:
        joined = joined.withColumn("_reuse", F.lit(False))
    kept = joined.where("_reuse").select(
        "chunk_id", "doc_id", "project_id", "text", F.lit(KEPT).alias("status"), F.col("_stored").alias("embedding")
    )
    todo = joined.where(~F.col("_reuse")).select("chunk_id", "doc_id", "project_id", "text")
    fresh = embed_texts(todo, embedder).select(
        "chunk_id", "doc_id", "project_id", "text", F.lit(EMBEDDED).alias("status"), "embedding"
    )
    return kept.unionByName(fresh).select(
        "chunk_id", "doc_id", "project_id", "text", F.lit(embedder.model).alias("model"), "status", "embedding"
    )


def refresh_plan(current: DataFrame, stored: DataFrame, model: str, dim: int) -> DataFrame:
    """Per document: chunks to keep, to embed, and stored rows that go stale."""
    joined = _reusable(current.select("chunk_id", "doc_id", "text"), stored, model, dim)
    cur = joined.groupBy("doc_id").agg(F.count("*").alias("n_current"), F.count_if("_reuse").alias("n_kept"))
    old = stored.groupBy("doc_id").agg(F.count("*").alias("n_stored"))
    both = cur.join(old, "doc_id", "full_outer")
    n_current = F.coalesce("n_current", F.lit(0))
    n_kept = F.coalesce("n_kept", F.lit(0))
    return both.select(
        "doc_id",
        n_current.alias("n_current"),
        n_kept.alias("n_kept"),
        (n_current - n_kept).alias("n_to_embed"),
        (F.coalesce("n_stored", F.lit(0)) - n_kept).alias("n_dropped"),
    )


def refresh_counts(refreshed: DataFrame, stored: DataFrame) -> DataFrame:
    """Chunks that one refresh kept and embedded, and stored chunks that no longer exist."""
    dropped = stored.join(refreshed.select("chunk_id"), "chunk_id", "left_anti").agg(F.count("*").alias("n_dropped"))
    counts = refreshed.agg(
        F.count_if(F.col("status") == KEPT).alias("n_kept"), F.count_if(F.col("status") == EMBEDDED).alias("n_embedded")
    )
    return counts.crossJoin(dropped)


def embed_questions(questions: DataFrame, embedder, reuse: bool = True) -> DataFrame:
    """Every question that isn't blank with a vector: the stored one where usable, else the embedder's.

    With ``reuse`` off all questions are embedded anew, for an embedder other than the one that made the stored vectors.
    """
    asked = unique_questions(questions.where(F.col("question").isNotNull() & ~is_blank(F.col("question"))))
    usable = F.lit(reuse) & (F.size("embedding") == embedder.dim) & F.exists("embedding", lambda x: x != 0)
    rows = asked.withColumn("status", F.when(usable, KEPT).otherwise(EMBEDDED))
    fresh = embed_texts(rows.where(F.col("status") == EMBEDDED).drop("embedding"), embedder, "question")
    return rows.where(F.col("status") == KEPT).unionByName(fresh)


def with_vectors(chunks: DataFrame, embedder) -> DataFrame:
    """Stored chunks with vectors of one embedder: the stored ones if it made them, else new ones."""
    usable = F.coalesce((F.col("model") == embedder.model) & (F.size("embedding") == embedder.dim), F.lit(False))
    rows = chunks.select("chunk_id", "project_id", "text", "embedding", usable.alias("_usable"))
    fresh = embed_texts(rows.where(~F.col("_usable")).drop("embedding"), embedder)
    return rows.where("_usable").unionByName(fresh).drop("_usable")


# ------------------------------------------------------------ answering


def generate(prompts: DataFrame, generator, key: str = "question_id") -> DataFrame:
    """One model call per prompt, several at a time in each task: (key, answer, error)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
            for batch in batches:
                for low in range(0, batch.num_rows, ANSWER_BATCH):
                    keys, texts = batch.slice(low, ANSWER_BATCH).columns
                    replies = list(pool.map(lambda text: ask(generator, text), texts.to_pylist()))
                    yield pa.RecordBatch.from_arrays([keys, *(pa.array(column, pa.string()) for column in zip(*replies))], [key, "answer", "error"])

    schema = T.StructType([prompts.schema[key]]).add("answer", "string").add("error", "string")
    return prompts.select(key, "prompt").mapInArrow(run, schema)


def judge_prompts(answers: DataFrame, golden: DataFrame) -> DataFrame:
    """Judge prompts for answers of golden questions (question, reference, answer)."""
    prompt = F.concat(
        F.lit(JUDGE_INSTRUCTION + "\n\nQuestion: "), F.col("question"),
        F.lit("\n\nReference answer: "), F.col("reference_answer"),
        F.lit("\n\nAnswer to grade: "), F.col("answer"), F.lit("\n"),
    )
    return answers.join(golden, "question_id").select("*", prompt.alias("prompt"))


def parse_replies(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Adds relevance, correctness and rationale parsed from judge replies."""
    parsed = replies.withColumn("_j", judge_scores(F.col(reply_col)))
    return parsed.select(*replies.columns, "_j.relevance", "_j.correctness", "_j.rationale")


def judge_reply_scores(model_replies: DataFrame) -> DataFrame:
    """Scores of every logged judge reply."""
    judge = model_replies.where(F.col("kind") == "judge").select("reply_id", "question_id", "run_name", "reply")
    return parse_replies(judge).drop("reply")


def judge_summary(scores: DataFrame) -> DataFrame:
    """Per run: judged questions, scored replies and mean scores."""
    return scores.groupBy("run_name").agg(
        F.count_distinct("question_id").alias("n_questions"),
        F.count_if(F.col("relevance").isNotNull() & F.col("correctness").isNotNull()).alias("n_scored"),
        F.avg("relevance").alias("mean_relevance"),
        F.avg("correctness").alias("mean_correctness"),
    )


def answer_coverage(model_replies: DataFrame, golden: DataFrame) -> DataFrame:
    """Per run: answered, failed and judged questions, and golden questions unanswered."""
    is_answer = F.col("kind") == "answer"
    per_run = model_replies.groupBy("run_name").agg(
        F.count_distinct(F.when(is_answer & F.col("reply").isNotNull(), F.col("question_id"))).alias("n_answered"),
        F.count_if(is_answer & F.col("reply").isNull()).alias("n_failed"),
        F.count_distinct(F.when(F.col("kind") == "judge", F.col("question_id"))).alias("n_judged"),
    )
    answered = model_replies.where(is_answer & F.col("reply").isNotNull()).select("run_name", "question_id").distinct()
    golden_ids = golden.select("question_id")
    golden_answered = answered.join(golden_ids, "question_id", "left_semi").groupBy("run_name").agg(
        F.count("*").alias("_golden_answered")
    )
    n_golden = golden_ids.agg(F.count("*").alias("_n_golden"))
    return (
        per_run.join(golden_answered, "run_name", "left")
        .crossJoin(n_golden)
        .select(
            "run_name", "n_answered", "n_failed", "n_judged",
            (F.col("_n_golden") - F.coalesce("_golden_answered", F.lit(0))).alias("golden_missing"),
        )
    )


def latest_answers(model_replies: DataFrame, run_name: str | None = None) -> DataFrame:
    """The latest non-null logged answer per (run, question)."""
    answers = model_replies.where((F.col("kind") == "answer") & F.col("reply").isNotNull())
    if run_name is not None:
        answers = answers.where(F.col("run_name") == F.lit(run_name))
    return answers.groupBy("run_name", "question_id").agg(
        F.max_by("reply", F.struct("requested_at", "reply_id")).alias("answer")
    )


def unique_golden(questions: DataFrame) -> DataFrame:
    return unique_questions(questions.where(F.col("reference_answer").isNotNull())).select(
        "question_id", "question", "reference_answer"
    )


def passages_column(hits: DataFrame) -> DataFrame:
    """Per question, its hits as an array of (rank, chunk_id, project_id, score) in rank order."""
    return hits.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk_id", "project_id", "score"))).alias("passages")
    )


def citation_audit(model_replies: DataFrame, sources: DataFrame) -> DataFrame:
    """The project ids each logged answer cites, and those among them that were not retrieved for its question.

    An answer is grounded if it cites something and all of it was retrieved. Nothing is known about the last two columns
    where the question has no retrieved passages.
    """
    ids = F.regexp_extract_all("reply", F.lit(r"(?<![A-Za-z0-9])P[0-9]+(?![A-Za-z0-9])"), F.lit(0))
    cited = model_replies.where((F.col("kind") == "answer") & F.col("reply").isNotNull()).select(
        "reply_id", "question_id", "run_name", F.array_sort(F.array_distinct(ids)).alias("cited"))
    return cited.join(sources.select("question_id", "sources"), "question_id", "left").select(
        "reply_id", "question_id", "run_name", "cited", F.array_except("cited", "sources").alias("unsupported"),
        F.when(F.col("sources").isNotNull(), (F.size("cited") > 0) & (F.size(F.array_except("cited", "sources")) == 0)).alias("grounded"),
    )


def evaluation_regressions(model_replies: DataFrame) -> DataFrame:
    """Changes of each question's scores from one judged evaluation run to the next, and whether either fell.

    The last judge reply of a run counts; runs without both scores for a question are passed over.
    """
    judged = model_replies.where(F.col("kind") == "judge")
    runs = judged.groupBy("run_name").agg(F.min("requested_at").alias("began"))
    last = judged.groupBy("question_id", "run_name").agg(F.max_by("reply", F.struct("requested_at", "reply_id")).alias("reply"))
    scored = parse_replies(last).where("relevance is not null and correctness is not null").join(runs, "run_name")
    by_run = Window.partitionBy("question_id").orderBy("began", "run_name")
    before = {c: F.lag(c).over(by_run) for c in ("run_name", "relevance", "correctness")}
    found = scored.select(
        "question_id", "run_name", before["run_name"].alias("previous_run"), *[(F.col(c) - before[c]).alias(f"{c}_change") for c in ("relevance", "correctness")])
    return found.where("previous_run is not null").withColumn("regressed", F.least("relevance_change", "correctness_change") < 0)
