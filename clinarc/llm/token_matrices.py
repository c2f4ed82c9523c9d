"""Write packed token ids as matrices that a training loader can map."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.llm.best_fit import best_fit_decreasing, cut_lengths
from clinarc.llm.text import sized
from clinarc.llm.tokens import load

MATRIX = (
    "matrix_id long, n_rows int, width int, ids binary, n_tokens long, "
    "cu_seqlens array<int>, position_resets array<int>, doc_ids array<long>, doc_starts array<long>"
)


def write_matrices(
    docs: DataFrame, tokenizer: str, path: str, width: int = 1024, rows: int = 128, end_id: int = 0, chunk_tokens: int = 1 << 23
) -> DataFrame:
    """Pack all documents into id matrices, write them as Parquet to ``path`` and return that table.

    A row is one matrix of ``n_rows`` x ``width`` ids, row by row, as little-endian
    unsigned 16-bit numbers, padded with ``end_id``.  Segment k lies between
    ``cu_seqlens`` k and k + 1 of the flattened matrix; padding is a segment
    without document that starts at -1.  ``position_resets`` holds where position numbers begin again at
    0: at each segment.  ``doc_ids`` and ``doc_starts`` name each segment's
    document and the tokens of the document before it, so every text can be put
    together again.  Documents longer than a row are cut into full rows first; the
    rest is packed best fit decreasing, ``chunk_tokens`` at a time.  A null text is
    empty and holds ``end_id`` alone; a null id is written as null.  Repeated rows
    are packed each for itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().cast("long").alias("task"))
    packed = texts.mapInArrow(lambda batches: _matrices(batches, tokenizer, width, rows, end_id, chunk_tokens), MATRIX)
    packed.write.parquet(path)
    return docs.sparkSession.read.schema(packed.schema).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every segment of written matrices, padding left out."""
    return spark.read.parquet(path).mapInArrow(_segments, "doc_id long, start long, ids array<int>")


def _matrices(batches: Iterator[pa.RecordBatch], tokenizer: str, width: int, rows: int, end_id: int, chunk: int) -> Iterator[pa.RecordBatch]:
    coder = load(tokenizer)
    docs, held, size, number = [], [], 0, 0
    for batch in sized(batches):
        for doc, ids, task in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text")), batch.column("task").to_pylist(), strict=True):
            ids = np.append(ids, np.uint32(end_id))
            if ids.max() > 0xFFFF:
                raise ValueError("token ids above 65535 do not fit these matrices")
            docs.append(doc)
            held.append(ids.astype("<u2"))
            size += len(ids)
            if size >= chunk:
                for matrix in _fill(docs, held, width, rows, end_id):
                    yield _record(matrix, (task << 40) + number)
                    number += 1
                docs, held, size = [], [], 0
    if held:
        for matrix in _fill(docs, held, width, rows, end_id):
            yield _record(matrix, (task << 40) + number)
            number += 1


def _fill(docs: list, texts: list[np.ndarray], width: int, rows: int, end_id: int) -> Iterator[tuple]:
    """Matrices of one chunk as (ids, segments); a segment is (position, length, document, start)."""
    pieces = [(k, s * width, n) for k, ids in enumerate(texts) for s, n in enumerate(cut_lengths(len(ids), width))]
    bins, offsets = best_fit_decreasing(np.array([p[2] for p in pieces]), width)
    order = np.lexsort((offsets, bins))
    matrix_of = bins[order] // rows
    for part in np.split(order, np.flatnonzero(np.diff(matrix_of)) + 1):
        first = int(bins[part[0]]) // rows * rows
        ids = np.full((int(bins[part[-1]]) - first + 1) * width, end_id, "<u2")
        segments, end = [], 0
        for i in part.tolist():
            doc, start, n = pieces[i]
            at = (int(bins[i]) - first) * width + int(offsets[i])
            if at > end:
                segments.append((end, at - end, None, -1))
            ids[at : at + n] = texts[doc][start : start + n]
            segments.append((at, n, docs[doc], start))
            end = at + n
        if end < len(ids):
            segments.append((end, len(ids) - end, None, -1))
        yield ids, width, segments


def _record(matrix: tuple, number: int) -> pa.RecordBatch:
    ids, width, segments = matrix
    at, lengths, docs, starts = zip(*segments, strict=True)
    row = {
        "matrix_id": number, "n_rows": len(ids) // width, "width": width, "ids": ids.tobytes(),
        "n_tokens": sum(n for n, s in zip(lengths, starts, strict=True) if s >= 0),
        "cu_seqlens": [*at, len(ids)], "position_resets": at, "doc_ids": docs, "doc_starts": starts,
    }
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], "<u2").astype(np.int32)
            ends = row["cu_seqlens"]
            found = [(d, s, ids[a:b]) for d, s, a, b in zip(row["doc_ids"], row["doc_starts"], ends, ends[1:], strict=False) if s >= 0]
            docs, starts, parts = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.list_(pa.int32()))], ["doc_id", "start", "ids"]
            )
