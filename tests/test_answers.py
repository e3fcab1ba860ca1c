"""Model calls in tasks."""

from __future__ import annotations

import pyarrow as pa

from portolan.backends.models import HashingEmbedder
from portolan.operators import answers


def test_vectors_leave_the_task_call_by_call():
    sent = []

    class Embedder(HashingEmbedder):
        def __call__(self, texts):
            sent.append(len(texts))
            if len(sent) == 2:
                raise ConnectionError
            return super().__call__(texts)

    rows = pa.RecordBatch.from_pydict({"_text_key": [str(i) for i in range(150)], "_text": [f"text {i}" for i in range(150)]})
    parts = answers._embed_in_parts(Embedder(dim=16))(iter([rows]))
    first = next(parts)
    assert sent == [first.num_rows] == [answers.EMBED_BATCH]
    rest = list(parts)
    assert [p.num_rows for p in rest] == [64, 22] and rest[0]["_vector"].null_count == 64 and rest[1]["_vector"].null_count == 0
