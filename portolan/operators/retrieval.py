"""Cosine top-k retrieval of report chunks for whole tables of questions.

Exact search scores every (question, chunk) pair, but never materialises the
pairs as rows: both tables are packed into blocks (see ``pairs``), and each
pair of blocks is a dense NumPy product. The product is in single precision
and only finds the candidates; these, and all others that rounding might have
hidden, are then scored in double precision, each pair by itself, so equal
vectors get equal scores and exact ties are ordered by chunk id. A final
per-question window merges what the tasks found.

Blocks hold a bounded number of vectors whatever the table sizes; nothing is
broadcast and no group grows with the data.

The approximate variant finds a widened list of candidates per question from
int8-quantised vectors instead, and scores those exactly.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import is_blank
from portolan.operators.pairs import SHARES, block_count, over_pairs, packed, places

DEFAULT_K = 5

HITS = "question_id long, k int, chunk_id string, project_id string, score double"


def unique_questions(questions: DataFrame) -> DataFrame:
    """Questions with rows logged twice (same id, same values) collapsed."""
    return questions.dropDuplicates(["question_id"])


def eligible_questions(questions: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Questions that can be searched: embedded, not blank, logged copies collapsed."""
    q = questions.where(F.col("embedding").isNotNull() & ~is_blank(F.col("question")))
    return unique_questions(q.select("question_id", "question", "k", "embedding")).select(
        "question_id",
        F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k"),
        "embedding",
    )


def candidate_chunks(chunks: DataFrame) -> DataFrame:
    """Stored chunks with a vector (zero vectors drop out during scoring)."""
    return chunks.where(F.col("embedding").isNotNull()).select("chunk_id", "project_id", "embedding")


def _vectors(rows: pd.DataFrame, dim: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The rows with a vector of ``dim`` numbers that has a direction, their vectors and the lengths of these."""
    rows = rows[rows["embedding"].map(len) == dim]
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    usable = (lengths > 0) & np.isfinite(lengths)
    return rows[usable], vectors[usable], lengths[usable]


def _first_copies(vectors: np.ndarray, n: int) -> np.ndarray:
    """Places of the vectors, without those that ``n`` equal ones precede."""
    seen, out = Counter(), []
    for i, vector in enumerate(vectors):
        key = vector.tobytes()
        seen[key] += 1
        if seen[key] <= n:
            out.append(i)
    return np.array(out, int)


def _close(q: np.ndarray, c: np.ndarray, k: int) -> np.ndarray:
    """Which of the unit vectors ``c`` may be among the ``k`` nearest of each ``q``, whatever single precision rounds away."""
    scores = q.astype(np.float32) @ c.astype(np.float32).T
    least = np.partition(scores, -k, axis=1)[:, -k]
    return scores >= least[:, None] - q.shape[1] * 2.0**-22


def _close_codes(q: np.ndarray, c: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest of ``c`` for each ``q`` by vectors rounded to 8 bits, with ties."""
    q, c = (np.rint(v * (127 / np.abs(v).max(axis=1, keepdims=True))).astype(np.int8).astype(np.float32) for v in (q, c))
    scores = q @ (c / np.sqrt((c * c).sum(axis=1, keepdims=True))).T
    return scores >= np.partition(scores, -k, axis=1)[:, -k][:, None]


def _nearest(questions: pd.DataFrame, chunks: pd.DataFrame, close=_close, widen: int = 1) -> pd.DataFrame:
    """The k nearest chunks of each question, and perhaps more, with exact cosines. Chunks come in the order of their ids."""
    found = []
    for dim in set(questions["embedding"].map(len)) & set(chunks["embedding"].map(len)) - {0}:
        (qs, q, q_lengths), (cs, c, c_lengths) = _vectors(questions, dim), _vectors(chunks, dim)
        most = int(qs["k"].max()) if len(qs) else 0
        if most <= 0 or not len(cs):
            continue
        first = _first_copies(c, most)
        cs, c, c_lengths = cs.iloc[first], c[first], c_lengths[first]
        units = c / c_lengths[:, None]
        for low in range(0, len(q), 256):
            part = slice(low, low + 256)
            i, j = np.nonzero(close(q[part] / q_lengths[part, None], units, min(most * widen, len(c))))
            i += low
            # Row by row, so that a pair's score depends on nothing but its two vectors.
            dots = [(q[i[at : at + 2048]] * c[j[at : at + 2048]]).sum(axis=1) for at in range(0, len(i), 2048)]
            found.append(pd.DataFrame({
                "question_id": qs["question_id"].to_numpy()[i], "k": qs["k"].to_numpy()[i], "chunk_id": cs["chunk_id"].to_numpy()[j],
                "project_id": cs["project_id"].to_numpy()[j], "score": np.concatenate(dots) / (q_lengths[i] * c_lengths[j])}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame()


def _best(hits: pd.DataFrame) -> pd.DataFrame:
    return hits[places(hits, "score") < hits["k"]]


def _merge(hits: DataFrame) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("chunk_id").asc())
    return (
        hits.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.col("k"))
        .select("question_id", F.col("rank").cast("int"), "chunk_id", "project_id", "score")
    )


def cosine_topk(questions: DataFrame, chunks: DataFrame, q_block: int = 2048, c_block: int = 4096,
                q_blocks: int | None = None, c_blocks: int | None = None, scope: str | None = None) -> DataFrame:
    """Exact cosine top-k chunks per question.

    ``questions`` has (question_id, k, embedding), ``chunks`` has (chunk_id,
    project_id, embedding). Scores are double-precision cosine; a question
    gets its k best, ties by chunk id, fewer when fewer candidates; zero
    vectors and vectors of another length never match.

    With ``scope`` (a column of both inputs), a question is scored only
    against chunks of the same scope value: blocks hold one scope each, so
    out-of-scope pairs are never formed. Block counts come from the
    whole tables, so a scope holding most of the chunks is still cut into
    bounded cells.
    """
    return _search(questions, chunks, _nearest, q_blocks or block_count(questions, q_block), c_blocks or block_count(chunks, c_block), scope)


def _search(questions: DataFrame, chunks: DataFrame, nearest, q_blocks: int, c_blocks: int, scope: str | None = None) -> DataFrame:
    q = packed(questions, "question_id", q_blocks, "questions", q_blocks, scope)
    c = packed(chunks, "chunk_id", c_blocks, "chunks", min(c_blocks, SHARES), scope)
    return _merge(over_pairs(q, c, nearest, _best, HITS, scope is not None))


def parse_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` with a vector that arrives as text (``[0.5, -1e-3, ...]``) read and scaled to unit length.

    Text that isn't a list of finite numbers gives null. Zeros stay zeros.
    """
    numbers = F.rlike(column, F.lit(r"^\s*\[[-+0-9.eE,\s]*\]\s*$"))

    def once(value: Column, use) -> Column:
        """``use`` of a value that is computed only once, however often it occurs there."""
        return F.transform(F.array(value), use)[0]

    def scaled(vector: Column) -> Column:
        length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)) + 1e-9
        return once(length, lambda n: F.transform(vector, lambda x: (x / n).cast("float")))

    def finite(vector: Column) -> Column:
        return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    return rows.withColumn(column, once(F.from_json(column, "array<double>"), lambda v: F.when(numbers & finite(v), scaled(v))))


# ------------------------------------------------------------ approximate


def approx_cosine_topk(questions: DataFrame, chunks: DataFrame, widen: int = 4, q_block: int = 2048, c_block: int = 4096) -> DataFrame:
    """Approximate top-k: int8 scan for k * widen candidates, exact re-score.

    Returned scores are true double-precision cosines of the returned chunks;
    only the neighbour set is approximate.
    """
    return _search(questions, chunks, partial(_nearest, close=_close_codes, widen=widen), block_count(questions, q_block), block_count(chunks, c_block))


# ------------------------------------------------------------ passages


def passage_preview(hits: DataFrame, chunks: DataFrame, chars: int = 400) -> DataFrame:
    """Display rows: project id, score to 3 decimals and the first ``chars`` characters."""
    return hits.join(chunks.select("chunk_id", "text"), "chunk_id").select(
        "question_id", "rank", "project_id",
        F.round("score", 3).alias("score_3dp"),
        F.substring("text", 1, chars).alias("preview"),
    )


PASSAGE_SEPARATOR = "\n\n---\n\n"


def assemble_context(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per question, its passages in rank order, each under ``[Project <id>]``."""
    passages = hits.join(chunks.select("chunk_id", "text"), "chunk_id").select(
        "question_id", "rank",
        F.concat(F.lit("[Project "), F.coalesce("project_id", F.lit("")), F.lit("]\n"), F.col("text")).alias("passage"),
    )
    grouped = passages.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "passage"))).alias("ps")
    )
    return grouped.select(
        "question_id",
        F.size("ps").cast("int").alias("n_passages"),
        F.array_join(F.transform("ps", lambda p: p["passage"]), PASSAGE_SEPARATOR).alias("context"),
    )


def cited_sources(hits: DataFrame) -> DataFrame:
    """Sorted distinct project ids of each question's retrieved chunks."""
    return hits.groupBy("question_id").agg(
        F.array_sort(F.collect_set("project_id")).alias("sources")
    ).withColumn("n_sources", F.size("sources").cast("int"))


ANSWER_INSTRUCTION = (
    "You answer questions about development projects using only the context below, "
    "which is drawn from project completion reports. Cite the project ids you rely on "
    "in square brackets, as in [Project P0000000]. If the context does not hold enough "
    "evidence to answer, say that the reports are insufficient instead of guessing."
)


def build_prompts(contexts: DataFrame, questions: DataFrame, instruction: str = ANSWER_INSTRUCTION) -> DataFrame:
    """One grounded prompt per question: instruction, context, then the question."""
    q = unique_questions(questions).select("question_id", "question")
    return contexts.join(q, "question_id").select(
        "question_id",
        F.concat(
            F.lit(instruction + "\n\nContext:\n"), F.col("context"),
            F.lit("\n\nQuestion: "), F.col("question"), F.lit("\nAnswer:"),
        ).alias("prompt"),
    )


def question_frequency(questions: DataFrame) -> DataFrame:
    """How often each distinct question is asked, ignoring case and spacing."""
    from portolan.functions.text import normalize_question

    q = unique_questions(questions).where(~is_blank(F.col("question")))
    return q.groupBy(normalize_question(F.col("question")).alias("question_norm")).agg(
        F.count("*").alias("n_asks"),
        F.count_distinct("asked_by").alias("n_askers"),
        F.min("asked_at").alias("first_asked_at"),
    )


def golden_set(questions: DataFrame) -> DataFrame:
    """Questions that carry a reference answer, as stored."""
    return unique_questions(questions.where(F.col("reference_answer").isNotNull())).select(
        "question_id", "question", "reference_answer"
    )
