"""Pluggable model backends for embedding, answering and judging.

A backend is a picklable object whose ``__call__`` maps a list of texts to a
list of outputs; jobs call it batch by batch inside Arrow UDFs, so each
executor handles its own share of the calls and partitions bound concurrency.
Hosted models plug in by implementing the same call (an HTTP client per
batch); a failed call yields a null output for its rows, never a failed job.

The backends here run offline and deterministically, so the data flow can be
tested end to end without network access:

* ``HashingEmbedder``   signed feature hashing of word tokens to unit vectors
* ``ExtractiveAnswerer`` answers by quoting the passages it was given
* ``OverlapJudge``      scores an answer by word overlap with the reference

They say nothing about answer quality; swap in real models for that.
"""

from __future__ import annotations

import json
import re

import numpy as np
import xxhash

_WORD = re.compile(r"\w+", re.UNICODE)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class HashingEmbedder:
    """Unit vectors from signed hashing of lower-cased word tokens."""

    def __init__(self, model: str = "embed-large-v1", dim: int = 1024, seed: int = 17):
        self.model = model
        self.dim = dim
        self.seed = seed

    def embed_one(self, text: str) -> np.ndarray:
        vec = np.zeros(self.dim, dtype=np.float64)
        for token in words(text):
            h = xxhash.xxh64_intdigest(token, seed=self.seed)
            vec[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norm = np.linalg.norm(vec)
        return (vec / norm if norm > 0 else vec).astype(np.float32)

    def __call__(self, texts: list[str]) -> list[np.ndarray | None]:
        return [self.embed_one(t) if isinstance(t, str) else None for t in texts]


_PASSAGE = re.compile(r"\[Project ([^\]]*)\]\n(.*?)(?=\n\n---\n\n|\n\nQuestion: )", re.DOTALL)


class ExtractiveAnswerer:
    """Answers a grounded prompt with its passages, each cited."""

    def __init__(self, model: str = "extractive-v1"):
        self.model = model

    def answer(self, prompt: str) -> str:
        passages = _PASSAGE.findall(prompt)
        if not passages:
            return "The reports in the context are insufficient to answer this question."
        return "\n".join(f"According to [Project {project}]: {passage.strip()}" for project, passage in passages)

    def __call__(self, prompts: list[str]) -> list[str | None]:
        return [self.answer(p) if isinstance(p, str) else None for p in prompts]


JUDGE_INSTRUCTION = (
    "You are grading an answer to a question about development projects. Compare it with the "
    "reference answer. Reply with a JSON object with integer fields relevance and correctness, "
    "each from 1 to 5, and a one-sentence rationale."
)


def judge_prompt_text(question: str, reference: str, answer: str) -> str:
    return (f"{JUDGE_INSTRUCTION}\n\nQuestion: {question}\n\nReference answer: {reference}\n\n"
            f"Answer to grade: {answer}\n")


_JUDGE_PARTS = re.compile(r"Question: (.*?)\n\nReference answer: (.*?)\n\nAnswer to grade: (.*)\n\Z", re.DOTALL)


class OverlapJudge:
    """Scores relevance by overlap with the question and correctness by overlap
    with the reference answer, on a 1 to 5 scale, as a JSON reply."""

    def __init__(self, model: str = "overlap-judge-v1"):
        self.model = model

    @staticmethod
    def _overlap(a: str, b: str) -> float:
        wa, wb = set(words(a)), set(words(b))
        return len(wa & wb) / len(wa | wb) if wa and wb else 0.0

    def judge(self, prompt: str) -> str:
        m = _JUDGE_PARTS.search(prompt)
        if m is None:
            return "The prompt could not be graded."
        question, reference, answer = m.groups()
        relevance = 1 + round(4 * min(1.0, 3 * self._overlap(question, answer)))
        correctness = 1 + round(4 * min(1.0, 3 * self._overlap(reference, answer)))
        return json.dumps({
            "relevance": relevance,
            "correctness": correctness,
            "rationale": f"Word overlap with the question and the reference answer gives {relevance} and {correctness}.",
        })

    def __call__(self, prompts: list[str]) -> list[str | None]:
        return [self.judge(p) if isinstance(p, str) else None for p in prompts]
