"""Pack documents into training windows, reporting where every token goes."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.best_fit import best_fit_decreasing, cut_lengths
from clinarc.llm.text import sized
from clinarc.llm.tokens import load

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, chunk: int = 1 << 20) -> DataFrame:
    """Place every document's tokens, ``end_id`` last, in windows of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that window.
    Overlong documents are first cut into full windows; the rests and the short
    documents are packed best fit decreasing, ``chunk`` pieces at a time, so memory
    is bounded and only the last windows of a chunk can stay open.  A null text is
    empty and holds ``end_id`` alone.  Repeated rows are packed each for itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(lambda batches: _cut(batches, tokenizer, window, end_id), PIECES)
    # Pieces are a few numbers each; dealt anew, they fill large chunks.
    dealt = pieces.hint("rebalance").withColumn("task", F.spark_partition_id().cast("long"))
    return dealt.mapInArrow(lambda batches: _place(batches, window, chunk), f"{PIECES}, sequence_id long, offset long")


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    coder = load(tokenizer)
    for batch in sized(batches):
        rows = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text")), strict=True):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            start = 0
            for n in cut_lengths(len(ids), window):
                rows.append((doc, start, n, crc32(ids[start : start + n].tobytes()), len(ids)))
                start += n
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def _place(batches: Iterator[pa.RecordBatch], window: int, chunk: int) -> Iterator[pa.RecordBatch]:
    held, size, first = [], 0, 0

    def placed() -> pa.RecordBatch:
        nonlocal first
        table = pa.Table.from_batches(held).combine_chunks()
        bins, offsets = best_fit_decreasing(table.column("length").to_numpy(), window)
        number = (table.column("task").to_numpy() << 40) + first + bins
        first += int(bins.max()) + 1
        table = table.drop_columns(["task"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets))
        return table.combine_chunks().to_batches()[0]

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= chunk:
            yield placed()
            held, size = [], 0
    if size:
        yield placed()
