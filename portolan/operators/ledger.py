"""A ledger of model calls: every distinct prompt is paid for once, and no finished reply is lost.

Tasks write each reply to a file of their own on shared storage as soon as it arrives, a JSON line per call. A run that stops
at any point, and a task that is started anew, read what was written and ask only for the rest.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.session import materialize

#: Calls that one task has under way at a time.
PARALLEL_CALLS = 8
NO_ANSWER = "the model gave no answer"
_CALLS = "model string, prompt_sha256 string, reply string, error string, finished_at double"


def ask(model: Callable[[list[str]], list[str | None]], prompt: str) -> tuple[str | None, str | None]:
    """One call's reply, or why there is none."""
    try:
        reply, = model([prompt])
    except Exception as exc:  # a failed call concerns its own prompt only
        return None, f"{type(exc).__name__}: {exc}"
    return reply, None if reply is not None else NO_ANSWER


class CallLedger:
    """The calls logged in the folder ``path``, on storage that the driver and all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)

    def calls(self) -> DataFrame:
        """A row for every finished call; a line cut short by a stop is no call."""
        lines = self.spark.read.schema("value string").text(self.path)
        return lines.select(F.from_json("value", _CALLS).alias("c")).select("c.*").where("finished_at is not null")

    def replies(self, prompts: DataFrame, model) -> DataFrame:
        """Ask ``model`` for what the ledger lacks, then return one row for each distinct ``prompt`` of ``prompts``.

        Columns: model, prompt_sha256, ``n_questions`` (rows with this prompt), ``n_calls`` (so far, over all runs), and the
        reply or the last error. Failed prompts are asked again. Other models' replies don't count.
        """
        asked = materialize(prompts.where("prompt is not null").groupBy(F.sha2("prompt", 256).alias("prompt_sha256")).agg(
            F.count("*").alias("n_questions"), F.first("prompt").alias("prompt")))
        answered = self.calls().where((F.col("model") == model.model) & F.col("reply").isNotNull())
        self._ask(asked.join(answered, "prompt_sha256", "left_anti").select("prompt_sha256", "prompt"), model)
        logged = self.calls().where(F.col("model") == model.model).groupBy("prompt_sha256").agg(
            F.count("*").alias("n_calls"), F.max("reply").alias("reply"), F.max_by("error", "finished_at").alias("error"))
        return asked.join(logged, "prompt_sha256", "left").select(
            F.lit(model.model).alias("model"), "prompt_sha256", "n_questions", "n_calls", "reply",
            F.when(F.col("reply").isNull(), F.col("error")).alias("error"))

    def _ask(self, prompts: DataFrame, model) -> None:
        path, run = self.path, uuid.uuid4().hex

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get()
            store, folder = fs.FileSystem.from_uri(path)
            own, done = f"{folder}/{run}-{task.partitionId()}", set()
            for attempt in range(task.attemptNumber()):  # what this task finished before it was lost
                if store.get_file_info(f"{own}-{attempt}").type == fs.FileType.File:
                    for line in store.open_input_stream(f"{own}-{attempt}").read().splitlines():
                        done.update(_finished(line))
            n = 0
            with store.open_output_stream(f"{own}-{task.attemptNumber()}") as log, ThreadPoolExecutor(PARALLEL_CALLS) as pool:
                for batch in batches:
                    todo = [(h, p) for h, p in zip(*(c.to_pylist() for c in batch.columns)) if h not in done]
                    waiting = {pool.submit(ask, model, prompt): key for key, prompt in todo}
                    for call in as_completed(waiting):
                        reply, error = call.result()
                        row = {"model": model.model, "prompt_sha256": waiting[call], "reply": reply, "error": error, "finished_at": time.time()}
                        log.write(json.dumps(row).encode() + b"\n")
                        log.flush()
                        n += 1
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

        # Prompts are grouped by their hash, which deals them out evenly; each task makes its own calls.
        prompts.mapInArrow(call, "n long").agg(F.sum("n")).collect()


def _finished(line: bytes) -> list[str]:
    try:
        row = json.loads(line)
    except ValueError:  # the line that was being written when the task was lost
        return []
    return [row["prompt_sha256"]] if row["reply"] is not None else []
