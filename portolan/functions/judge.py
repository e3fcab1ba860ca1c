"""Parsing of judge-model replies into scores.

A judge reply should be a JSON object with integer ``relevance`` and
``correctness`` (1 to 5) and a ``rationale`` string, but models wrap it in
prose or code fences, quote numbers, nest braces or stop mid-object. The
object is located by brace counting (every brace counts, even inside
strings): from the first ``{``, the shortest text holding as many ``}`` as
``{``. This runs as a vectorised pandas UDF; it is a small per-row helper.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATIONALE_PREVIEW = 100
SCORE_RANGE = (1, 5)

JUDGE_SCHEMA = T.StructType([
    T.StructField("relevance", T.IntegerType()),
    T.StructField("correctness", T.IntegerType()),
    T.StructField("rationale", T.StringType()),
])


def balanced_object(text: str) -> str | None:
    """From the first '{', the shortest prefix with as many '}' as '{'."""
    start = text.find("{")
    if start < 0:
        return None
    depth = 0
    for i in range(start, len(text)):
        ch = text[i]
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
            if depth == 0:
                return text[start:i + 1]
    return None


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _score(value) -> int | None:
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if SCORE_RANGE[0] <= value <= SCORE_RANGE[1] else None


def parse_judge_reply(reply: str | None) -> tuple[int | None, int | None, str | None]:
    """(relevance, correctness, rationale) of one reply."""
    if reply is None:
        return None, None, None
    span = balanced_object(reply)
    if span is None:
        return None, None, reply[:RATIONALE_PREVIEW]
    try:
        obj = json.loads(span, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None
    rationale = obj.get("rationale")
    if isinstance(rationale, str):  # escapes can name half a character, which no text can hold
        rationale = rationale.encode("utf-8", "replace").decode()
    else:
        rationale = None
    return _score(obj.get("relevance")), _score(obj.get("correctness")), rationale


@F.pandas_udf(JUDGE_SCHEMA)
def _parse_batch(replies: pd.Series) -> pd.DataFrame:
    parsed = [parse_judge_reply(r if isinstance(r, str) else None) for r in replies]
    out = pd.DataFrame(parsed, columns=["relevance", "correctness", "rationale"])
    for c in ("relevance", "correctness"):
        out[c] = out[c].astype("Int32")
    return out


def judge_scores(reply: Column) -> Column:
    """Struct (relevance, correctness, rationale) parsed from a reply column."""
    return _parse_batch(reply)
