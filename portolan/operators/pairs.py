"""Every question with every chunk, a block of each at a time.

Both tables are packed into blocks, one row each, and written once. A cross join then reads the blocks again for each pair of
them, so what is shuffled and written grows with the tables and not with their product. A task holds one block of
questions, goes through its share of the chunk blocks one by one, and returns only what the search keeps of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from portolan.session import materialize

#: Tasks that share the chunks for one block of questions. Each returns rows of its own for every question.
SHARES = 8


def block_count(rows: DataFrame, per_block: int) -> int:
    return max(1, -(-rows.count() // per_block))


def packed(rows: DataFrame, key: str, n_blocks: int, name: str, n_tasks: int, scope: str | None = None) -> DataFrame:
    """``rows`` as blocks (``name``: an array in the order of ``key``), written and dealt evenly to ``n_tasks`` partitions."""
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int").alias(f"{name}_block")
    others = [c for c in rows.columns if c not in (key, scope)]
    keys = [block] if scope is None else [block, F.col(scope).alias(f"{name}_scope")]
    blocks = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(key, *others))).alias(name))
    return materialize(blocks.repartitionById(n_tasks, F.col(f"{name}_block") % n_tasks))


def over_pairs(questions: DataFrame, chunks: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
               keep: Callable[[pd.DataFrame], pd.DataFrame], schema: str, scoped: bool = False) -> DataFrame:
    """``compare`` of each pair of packed blocks; ``keep`` reduces what a task has found for a block of questions so far.

    With ``scoped``, only blocks of the same scope are compared.
    """
    # Blocks are few but large, so neither side may be broadcast.
    same = F.col("questions_scope").eqNullSafe(F.col("chunks_scope")) if scoped else F.lit(True)
    pairs = chunks.hint("shuffle_replicate_nl").join(questions, same).select(
        F.struct(*[c for c in questions.columns if c != "questions"]).cast("string").alias("block"), "questions", "chunks")
    types = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, found = {}, {}
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                if block not in asked:
                    asked[block] = _frame(batch["questions"][i])
                new = compare(asked[block], _frame(batch["chunks"][i]))
                if len(new):
                    found[block] = keep(pd.concat([found[block], new], ignore_index=True) if block in found else new)
        for rows in found.values():
            yield pa.RecordBatch.from_pandas(rows, types, preserve_index=False)

    return pairs.mapInArrow(run, schema)


def _frame(block: pa.ListScalar) -> pd.DataFrame:
    return pa.RecordBatch.from_struct_array(block.values).to_pandas()


def places(rows: pd.DataFrame, score: str) -> np.ndarray:
    """Each row's place (from 0) among those of its question by falling ``score``; ties go by chunk_id, rows without a score come last."""
    ids, _ = pd.factorize(rows["chunk_id"], sort=True)
    questions = rows["question_id"].to_numpy()
    order = np.lexsort((ids, -rows[score].to_numpy(float), questions))
    ordered, out = questions[order], np.empty(len(rows), int)
    out[order] = np.arange(len(rows)) - np.searchsorted(ordered, ordered)
    return out
