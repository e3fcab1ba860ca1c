"""Passages for questions by words and by meaning together.

Each question ranks all chunks twice: by BM25 over its words, and by cosine of the vectors. The two ranks are fused. A chunk
among the k best must stand among the first ``RANK_OFFSET + 2 k`` of either list, as k chunks with a better sum exist otherwise. So tasks first
keep only so many candidates per question, and a second pass counts the chunks ahead of them. Pairs of questions and chunks
are never rows, and no vector is shuffled once per pair (see ``pairs``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import is_blank
from portolan.operators.pairs import SHARES, block_count, over_pairs, packed, places
from portolan.operators.retrieval import DEFAULT_K, unique_questions
from portolan.session import materialize

RANK_OFFSET = 60
Q_BLOCK, C_BLOCK = 1024, 2048
#: Questions that are scored at a time.
AT_ONCE = 128
_CANDIDATES = "question_id long, k int, chunk_id string, project_id string, keyword double, cosine double"
_AHEAD = "question_id long, chunk_id string, keyword long, cosine long"


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), lambda w: F.xxhash64(F.lower(w)))


def _scores(questions: pd.DataFrame, chunks: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Some questions at a time, with their keyword scores and cosines (rows) with all chunks; -inf where a chunk isn't in the list."""
    n = len(chunks)
    terms = [{t["word"]: t["weight"] for t in own} if own is not None else {} for own in questions["terms"]]
    words = np.array(sorted(set().union(*terms)), np.int64)
    flat = np.concatenate([*chunks["words"], np.zeros(0, np.int64)]).astype(np.int64)
    known = np.isin(flat, words)
    word, owner = np.searchsorted(words, flat[known]), np.repeat(np.arange(n), chunks["words"].map(len))[known]
    dims = [df["embedding"].map(lambda v: 0 if v is None else len(v)).to_numpy() for df in (questions, chunks)]
    vectors = {dim: np.stack(chunks["embedding"][dims[1] == dim]).astype(float) for dim in set(dims[0]) & set(dims[1]) - {0}}

    for low in range(0, len(questions), AT_ONCE):
        part, own = questions.iloc[low : low + AT_ONCE], terms[low : low + AT_ONCE]
        used = np.searchsorted(words, sorted(set().union(*own)))
        column = np.full(len(words), -1)
        column[used] = np.arange(len(used))
        idf = np.zeros((len(part), len(used)))
        for i, weights in enumerate(own):
            if weights:
                idf[i, column[np.searchsorted(words, list(weights))]] = list(weights.values())
        here = column[word] >= 0
        uses = np.bincount(column[word[here]] * n + owner[here], minlength=len(used) * n).reshape(len(used), n).astype(float)
        keyword = np.round(idf @ (2.2 * uses / (uses + chunks["spread"].to_numpy())), 9)

        cosine = np.full(keyword.shape, -np.inf)
        for dim, c in vectors.items():
            rows = np.flatnonzero(dims[0][low : low + AT_ONCE] == dim)
            if len(rows):
                q = np.stack(part["embedding"].iloc[rows]).astype(float)
                lengths = np.outer(np.sqrt((q * q).sum(1)), np.sqrt((c * c).sum(1)))
                # Rounding makes equal vectors tie whatever block they are in.
                cosine[np.ix_(rows, np.flatnonzero(dims[1] == dim))] = np.where(
                    lengths > 0, np.round(q @ c.T / np.where(lengths > 0, lengths, 1), 12), -np.inf)
        yield part, np.where(keyword > 0, keyword, -np.inf), cosine


def _candidates(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """For each question, the chunks that are among the first of this block in either list."""
    found = []
    for part, *scores in _scores(questions, chunks):
        limits = RANK_OFFSET + 2 * part["k"].to_numpy()[:, None]
        chosen = np.zeros(scores[0].shape, bool)
        for s in scores:
            order = np.argsort(-s, axis=1, kind="stable")[:, : limits.max()]  # chunks come in the order of their ids, which breaks ties
            first = (np.arange(order.shape[1]) < limits) & (np.take_along_axis(s, order, 1) > -np.inf)
            np.put_along_axis(chosen, order, first | np.take_along_axis(chosen, order, 1), 1)
        i, j = np.nonzero(chosen)
        found.append(pd.DataFrame({
            **{c: part[c].to_numpy()[i] for c in ("question_id", "k")}, **{c: chunks[c].to_numpy()[j] for c in ("chunk_id", "project_id")},
            **{name: np.where(s[i, j] > -np.inf, s[i, j], np.nan) for name, s in zip(("keyword", "cosine"), scores)}}))
    return pd.concat(found, ignore_index=True)


def _first(found: pd.DataFrame) -> pd.DataFrame:
    limit = RANK_OFFSET + 2 * found["k"]
    return found[np.logical_or(*((places(found, s) < limit) & found[s].notna() for s in ("keyword", "cosine")))]


def _ahead(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """For each question's candidates, how many of these chunks are ahead in either list."""
    ids, n, counts = chunks["chunk_id"].to_numpy(object), len(chunks), {"keyword": [], "cosine": []}
    for part, *scores in _scores(questions, chunks):
        for i, found in enumerate(part["ids"]):
            before = np.searchsorted(ids, found)  # of these chunks, by id
            for (name, out), s in zip(counts.items(), scores):
                order = np.argsort(-s[i], kind="stable")
                falling, own = -s[i][order], -np.nan_to_num(part[name].iloc[i], nan=np.inf)
                higher, tied = np.searchsorted(falling, own), np.searchsorted(falling, own, "right")
                place = np.searchsorted(falling, falling) * (n + 1) + order  # rises by score, then id
                out.append(np.where(tied > higher, np.searchsorted(place, higher * (n + 1) + before), higher))
    return pd.DataFrame({"question_id": np.repeat(questions["question_id"].to_numpy(), questions["ids"].map(len)),
                         "chunk_id": np.concatenate(questions["ids"].tolist()), **{name: np.concatenate(out) for name, out in counts.items()}})


def _added(counts: pd.DataFrame) -> pd.DataFrame:
    return counts.groupby(["question_id", "chunk_id"], as_index=False, sort=False).sum()


def hybrid_topk(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """The k best chunks of every question that isn't blank, by the sum of 1 / (60 + rank) over both lists.

    ``questions`` has question_id, question, k and embedding (null: words only), ``chunks`` has chunk_id, project_id, text and
    embedding. A chunk's words include its project id. Ties go by chunk_id.
    """
    body = F.concat(F.lit("[Project "), F.coalesce("project_id", F.lit("")), F.lit("] "), "text")
    worded = materialize(chunks.select("chunk_id", "project_id", "embedding", word_hashes(body).alias("words")))
    n, mean = worded.agg(F.count("*"), F.avg(F.size("words"))).first()
    known = worded.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("d"))
    asked = unique_questions(questions.where(~is_blank(F.col("question")))).select(
        "question_id", F.coalesce("k", F.lit(DEFAULT_K)).cast("int").alias("k"), "embedding", F.array_distinct(word_hashes(F.col("question"))).alias("words"))
    weight = F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("weight")
    terms = asked.select("question_id", F.explode("words").alias("word")).join(known, "word").groupBy("question_id").agg(
        F.collect_list(F.struct("word", weight)).alias("terms"))
    asked = materialize(asked.drop("words").join(terms, "question_id", "left"))

    q_blocks, c_blocks = block_count(asked, Q_BLOCK), -(-n // C_BLOCK) or 1
    spread = (0.3 + 0.9 * F.size("words") / F.lit(mean or 1.0)).alias("spread")
    chunk_blocks = packed(worded.select("*", spread), "chunk_id", c_blocks, "chunks", min(c_blocks, SHARES))
    found = over_pairs(packed(asked, "question_id", q_blocks, "questions", q_blocks), chunk_blocks, _candidates, _first, _CANDIDATES)
    ranks = [F.row_number().over(Window.partitionBy("question_id").orderBy(F.col(s).desc_nulls_last(), "chunk_id")) for s in ("keyword", "cosine")]
    limit = RANK_OFFSET + 2 * F.col("k")
    found = materialize(found.select("*", ranks[0].alias("r0"), ranks[1].alias("r1")).where((F.col("r0") <= limit) | (F.col("r1") <= limit)).drop("r0", "r1"))

    listed = found.groupBy("question_id").agg(F.collect_list(F.struct("chunk_id", "keyword", "cosine")).alias("found")).select(
        "question_id", F.col("found.chunk_id").alias("ids"), "found.keyword", "found.cosine")
    counted = over_pairs(packed(asked.join(listed, "question_id"), "question_id", q_blocks, "questions", q_blocks), chunk_blocks, _ahead, _added, _AHEAD)
    ahead = counted.groupBy("question_id", "chunk_id").agg(F.sum("keyword").alias("before_keyword"), F.sum("cosine").alias("before_cosine"))
    fused = F.coalesce(1 / (RANK_OFFSET + F.col("keyword_rank")), F.lit(0.0)) + F.coalesce(1 / (RANK_OFFSET + F.col("vector_rank")), F.lit(0.0))
    best = found.join(ahead, ["question_id", "chunk_id"]).select(
        "question_id", "k", "chunk_id", "project_id", *[F.when(F.col(score).isNotNull(), F.col(f"before_{score}") + 1).alias(rank)
                                                        for score, rank in (("keyword", "keyword_rank"), ("cosine", "vector_rank"))]).withColumn("fused_score", fused)
    order = Window.partitionBy("question_id").orderBy(F.col("fused_score").desc(), "chunk_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("k")).select(
        "question_id", "rank", "chunk_id", "project_id", "keyword_rank", "vector_rank", "fused_score")
