"""Hashes of words and of word shingles, computed in bulk inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

#: Words whose hashes are kept. Hashing anew costs little, and a larger table is slower to read.
MAX_WORDS = 100_000
#: Bytes of text that a task handles at once.
TEXT_BYTES = 2_000_000
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> bytes:
        self[word] = value = xxhash.xxh3_64_digest(word)
        return value


_HASHES = _Hashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, each to its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of UTF-8 texts, one text after another, and how many each text has.

    Words are split at space and U+0009 to U+000D. A text with fewer words has one run, all of its words; one
    without words has none.
    """
    if len(_HASHES) > MAX_WORDS:
        _HASHES.clear()
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    pad = [b""] * (width - 1)  # an empty string is no word, so padded runs equal no full one
    hashes = np.frombuffer(b"".join(map(_HASHES.__getitem__, chain.from_iterable(
        w if len(w) >= width or not w else w + pad[len(w) - 1 :] for w in words))), ">u8").astype(np.uint64)
    held = np.where(sizes > 0, np.maximum(sizes, width), 0)
    if not len(hashes):
        return hashes, held
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for step in range(width):
        runs += mix(hashes[step : step + len(runs)] * _STEPS[step % 8] + np.uint64(step))
    last = np.cumsum(held)  # runs may not reach over the end of their text
    inside = np.ones(len(hashes), bool)
    for step in range(1, width):
        inside[last[held > 0] - step] = False
    return mix(runs[inside[: len(runs)]]), np.where(held > 0, held - width + 1, 0)


def slices(batch: pa.RecordBatch, *texts: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have a bounded size, unless one row alone is larger."""
    size = sum(np.diff(np.frombuffer(pa.array(batch.column(t), pa.binary()).buffers()[1], np.int32)[
        batch.column(t).offset : batch.column(t).offset + len(batch) + 1]).astype(np.int64) for t in texts)
    part = np.cumsum(size) // TEXT_BYTES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for low, high in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(low, high - low)
