"""Embedding, question-answering and evaluation jobs over a folder of inputs.

Backends default to the offline stand-ins of ``portolan.backends.models``;
pass hosted-model clients with the same call signature to use real models.
Stored vectors are searched only if the embedder's model made them; otherwise
questions and chunks are both embedded anew, so that their vectors compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.backends.models import ExtractiveAnswerer, HashingEmbedder, OverlapJudge
from portolan.operators import answers, documents, portfolio, retrieval
from portolan.operators.ledger import CallLedger
from portolan.plans import document_jobs, project_jobs
from portolan.session import materialize, state_path
from portolan.sources.tables import pipeline_tables, read_input

CURRENT_MODEL = "embed-large-v1"
NO_PASSAGES = "no report passages were found"


def _embedder(embedder=None):
    return embedder or HashingEmbedder(CURRENT_MODEL, 1024)


def refresh_chunk_embeddings(spark: SparkSession, root: str, embedder=None, force: bool = False) -> DataFrame:
    """Current chunks with stored vectors kept where valid, the rest embedded."""
    return pipeline_tables(spark, root).replace(answers.refresh_embeddings(
        document_jobs.chunks(spark, root), read_input(spark, root, "chunk_embeddings"), _embedder(embedder), force
    ), "docs.icr_embeddings")


def embedding_refresh_counts(spark: SparkSession, root: str, embedder=None) -> DataFrame:
    """How many chunks one embedding refresh kept, embedded and dropped."""
    return answers.refresh_counts(refresh_chunk_embeddings(spark, root, embedder), read_input(spark, root, "chunk_embeddings"))


def embed_questions(spark: SparkSession, root: str, embedder=None) -> DataFrame:
    """Every question that isn't blank with a vector."""
    return answers.embed_questions(read_input(spark, root, "questions"), _embedder(embedder)).select(
        "question_id", "question", "status", "embedding")


def answer_citation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether logged answers cite projects, and only those retrieved for the question."""
    return answers.citation_audit(read_input(spark, root, "model_replies"), document_jobs.cited_sources(spark, root))


def embed_all_chunks(spark: SparkSession, root: str, embedder=None) -> DataFrame:
    """Every current chunk embedded with the configured model."""
    return pipeline_tables(spark, root).replace(
        answers.embed_all(document_jobs.chunks(spark, root), _embedder(embedder)), "docs.icr_embeddings")


def embedding_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: vectors to keep, chunks to embed, stored rows gone stale."""
    return answers.refresh_plan(
        document_jobs.chunks(spark, root), read_input(spark, root, "chunk_embeddings"), CURRENT_MODEL, 1024
    )


def judge_reply_scores(spark: SparkSession, root: str) -> DataFrame:
    return answers.judge_reply_scores(read_input(spark, root, "model_replies"))


def judge_summary(spark: SparkSession, root: str) -> DataFrame:
    return answers.judge_summary(answers.judge_reply_scores(read_input(spark, root, "model_replies")))


def answer_coverage_by_run(spark: SparkSession, root: str) -> DataFrame:
    return answers.answer_coverage(
        read_input(spark, root, "model_replies"), answers.unique_golden(read_input(spark, root, "questions"))
    )


def _search_embedder(embedder=None):
    return embedder or HashingEmbedder("hashed-words-v1", 1024)


def _rag(questions: DataFrame, chunks: DataFrame, embedder, generator) -> DataFrame:
    """Retrieve, assemble, prompt and generate for a table of questions."""
    asked = materialize(answers.embed_questions(questions, embedder, reuse=embedder.model == CURRENT_MODEL))
    vectors = materialize(answers.with_vectors(chunks, embedder))
    hits = materialize(retrieval.cosine_topk(retrieval.eligible_questions(asked), retrieval.candidate_chunks(vectors)))
    generated = answers.generate(retrieval.build_prompts(retrieval.assemble_context(hits, chunks), asked), generator)
    found = generated.join(retrieval.cited_sources(hits), "question_id").join(answers.passages_column(hits), "question_id")
    return asked.select("question_id", "question").join(found, "question_id", "left").select(
        "question_id", "question", "answer",
        F.when(F.col("answer").isNull(), F.coalesce("error", F.lit(NO_PASSAGES))).alias("error"), "sources", "passages",
    )


def generate_answers(spark: SparkSession, root: str, generator=None) -> DataFrame:
    """One model answer (or error) per grounded prompt of every eligible question."""
    prompts = document_jobs.build_answer_prompts(spark, root)
    return answers.generate(prompts, generator or ExtractiveAnswerer())


def answer_call_ledger(spark: SparkSession, root: str, generator=None) -> DataFrame:
    """Every distinct prompt with its reply, asking the model only for those without one.

    The ledger lies beside the jobs' other state, so replies outlive the run, whatever stops it.
    """
    ledger = CallLedger(spark, state_path(spark, "model_calls", root))
    return ledger.replies(document_jobs.build_answer_prompts(spark, root), generator or ExtractiveAnswerer())


def rag_answer_questions(spark: SparkSession, root: str, generator=None, embedder=None) -> DataFrame:
    """Answer, sources and passages for every question that isn't blank."""
    return _rag(read_input(spark, root, "questions"), read_input(spark, root, "chunk_embeddings"), _search_embedder(embedder),
                generator or ExtractiveAnswerer())


def judge_answers(spark: SparkSession, root: str, judge=None) -> DataFrame:
    """Judge the latest logged answer of every golden question in every run."""
    golden = answers.unique_golden(read_input(spark, root, "questions"))
    logged = answers.latest_answers(read_input(spark, root, "model_replies"))
    prompts = answers.judge_prompts(logged, golden).select("run_name", "question_id", "prompt", "answer")
    judge = judge or OverlapJudge()
    keyed = prompts.withColumn("_key", F.concat_ws("\u0001", "run_name", F.col("question_id").cast("string")))
    replies = answers.generate(keyed.select("_key", "prompt"), judge, key="_key").withColumnRenamed("answer", "reply")
    scored = answers.parse_replies(replies.select("_key", "reply"))
    return keyed.select("_key", "run_name", "question_id", "answer").join(scored, "_key").select(
        "run_name", "question_id", "answer", "reply", "relevance", "correctness", "rationale"
    )


def evaluate_rag_answers(spark: SparkSession, root: str, generator=None, judge=None, embedder=None) -> DataFrame:
    """Answer and judge every golden question; recorded judge scores of the
    latest logged run sit alongside for comparison."""
    return evaluation(*(read_input(spark, root, t) for t in ("questions", "chunk_embeddings", "model_replies")),
                      generator, judge, embedder)


def _judged(questions: DataFrame, chunks: DataFrame, generator, judge, embedder) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The golden questions, their answers from ``chunks``, and the judge's scores of these."""
    golden = answers.unique_golden(questions)
    # Written before judging, so that the answers judged are the ones returned.
    rag = materialize(_rag(questions.join(golden.select("question_id"), "question_id", "left_semi"),
                           chunks, _search_embedder(embedder), generator or ExtractiveAnswerer()))
    prompts = answers.judge_prompts(rag.select("question_id", "answer", "sources").where(F.col("answer").isNotNull()),
                                    golden)
    replies = answers.generate(prompts.select("question_id", "prompt"), judge or OverlapJudge())
    return golden, rag, answers.parse_replies(replies.withColumnRenamed("answer", "reply").select("question_id", "reply"))


def chunk_size_ablation(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1500, 800), generator=None, judge=None, embedder=None) -> DataFrame:
    """Judged answer quality with reports cut into chunks of each size. Tables in use are not touched."""
    embedder, report = _search_embedder(embedder), None
    texts = materialize(document_jobs.texts(spark, root))
    questions = read_input(spark, root, "questions").withColumn("k", F.lit(retrieval.DEFAULT_K))
    for size in sizes:
        chunks = materialize(answers.embed_all(documents.chunk_text(texts, size), embedder))
        golden, _, scored = _judged(questions, chunks, generator, judge, embedder)
        means = scored.agg(F.count_if(F.col("relevance").isNotNull() & F.col("correctness").isNotNull()).alias("n_scored"),
                           F.avg("relevance").alias("mean_relevance"), F.avg("correctness").alias("mean_correctness"))
        row = chunks.agg(F.lit(size).alias("chunk_size"), F.count("*").alias("n_chunks")).crossJoin(
            golden.agg(F.count("*").alias("n_questions"))).crossJoin(means)
        report = row if report is None else report.union(row)
    return report


def evaluation_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Answers that are judged worse than in the question's previous evaluation run."""
    return answers.evaluation_regressions(read_input(spark, root, "model_replies"))


def evaluation(questions: DataFrame, chunks: DataFrame, replies_log: DataFrame, generator=None, judge=None,
               embedder=None) -> DataFrame:
    """One row per golden question with its answer, scores, rationale and sources."""
    golden, rag, scored = _judged(questions, chunks, generator, judge, embedder)
    logged = answers.judge_reply_scores(replies_log)
    latest_run = replies_log.where(F.col("kind") == "judge").agg(F.max_by("run_name", "requested_at").alias("run_name"))
    recorded = logged.join(latest_run, "run_name", "left_semi").groupBy("question_id").agg(
        F.max_by(F.struct("relevance", "correctness"), "reply_id").alias("r")
    )
    return (
        golden.join(rag.select("question_id", "answer", "sources"), "question_id", "left")
        .join(scored.select("question_id", "relevance", "correctness", "rationale"), "question_id", "left")
        .join(recorded, "question_id", "left")
        .select(
            "question_id", "question", "answer", "relevance", "correctness", "rationale", "sources",
            F.col("r.relevance").alias("recorded_relevance"), F.col("r.correctness").alias("recorded_correctness"),
        )
    )


def hybrid_sector_report(spark: SparkSession, root: str, generator=None, embedder=None) -> DataFrame:
    """Per sector: completion by region, the weakest region, and what the reports say about challenges and lessons."""
    embedder = _search_embedder(embedder)
    feats = materialize(project_jobs.features(spark, root))
    question = F.concat(F.lit("What challenges and lessons are reported in "), F.col("primary_sector"), F.lit(" projects?"))
    sectors = materialize(feats.select("primary_sector").distinct().select(
        "primary_sector", question.alias("question"), F.monotonically_increasing_id().alias("question_id"), F.lit(5).alias("k")))
    chunks = read_input(spark, root, "chunk_embeddings")
    asked = materialize(answers.embed_texts(sectors, embedder, "question"))
    vectors = materialize(answers.with_vectors(chunks, embedder))
    hits = materialize(retrieval.cosine_topk(retrieval.eligible_questions(asked), retrieval.candidate_chunks(vectors)))
    generated = answers.generate(retrieval.build_prompts(retrieval.assemble_context(hits, chunks), sectors),
                                 generator or ExtractiveAnswerer())
    return (
        sectors.join(portfolio.regions_by_sector(feats), "primary_sector", "left")
        .join(generated, "question_id", "left")
        .join(retrieval.cited_sources(hits), "question_id", "left")
        .select(
            "primary_sector", F.coalesce("regions", F.array()).alias("regions"), F.get("regions", F.lit(0))["region"].alias("lowest_region"),
            "question", "answer", F.when(F.col("answer").isNull(), F.coalesce("error", F.lit(NO_PASSAGES))).alias("error"),
            F.coalesce("sources", F.array()).alias("sources"),
        )
    )
