"""Text helpers that run inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space (space, tab to carriage return)."""
    return text.encode().split()


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(width, len(each))
    run = np.full(len(each) - width + 1, width, np.uint64)
    for k in range(width):
        run = (run ^ each[k : len(each) - width + 1 + k]) * _MIX
        run ^= run >> np.uint64(31)
    return np.unique(run * _SPREAD)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Runs of rows with an equal ``key`` from batches sorted by it."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row[key] != held[0][key]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def sized(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, none of them empty.

    Small batches are joined and large ones cut; only a single row can be much larger."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            if sum(b.nbytes for b in held) >= size:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)
