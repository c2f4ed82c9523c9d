"""Compress vectors to one byte a part, by codebooks learned from all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.tables import stored

SCALE = 256
# Larger components count as this one, so that all sums stay exact.
_LIMIT = 1 << 24
_STATE = ("parts", "codes", "bounds", "stamps")


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Learn ``parts`` codebooks in ``rounds`` of k-means over all vectors, and encode them.

    A component x counts as the integer floor(256 x).  The first codebooks hold the
    vectors of the ``entries`` smallest ``vec_id``.  A part goes to its nearest entry,
    ties to the lower index; an entry becomes the componentwise floor of its parts'
    mean, and stays if it has none.

    Returns (``vec_id``, the columns in ``keep``, ``code``: an index a part, two hex digits
    each, ``error``: squared distance to the entries), and the codebooks as an array of (part, entry,
    component).  Left out are vectors that are null, hold null or non-finite
    components, or differ in length from the one with the smallest id.  Repeated rows
    have a row each.  Without vectors, the table and the codebooks are empty.
    """
    clean = vectors.select("vec_id", *keep, F.col(vector_col).cast("array<double>").alias("vector")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    first = clean.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    width = len(first[0]["vector"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components do not divide into {parts} parts")
    seeds = [_whole(np.array(r["vector"])) for r in first if len(r["vector"]) == width]
    books = np.array(seeds, np.int64).reshape(len(seeds), parts, width // parts).swapaxes(0, 1)
    history = [books]
    rows = clean.where(F.size("vector") == width)
    kept = _schema(clean.drop("vector"))
    state = rows.mapInArrow(lambda batches: _assign_new(batches, books), ", ".join([*kept, *(f"{c} binary" for c in _STATE)]))
    for _ in range(rounds if first else 0):
        state = stored(state, "vector-codes")
        history.append(_means(state, history[-1]))
        state = _reassigned(state, tuple(history))
    shape = books.shape
    final = history[-1]
    return state.mapInArrow(lambda batches: _coded(batches, final, shape), ", ".join([*kept, "code string", "error long"])), final


def label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the ``error`` summed over rows with the same ``label``, nulls together."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def _schema(df: DataFrame) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -_LIMIT, _LIMIT).astype(np.int32)


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of integer parts to a codebook's entries; exact, as they stay below 2**53."""
    x, book = x.astype(float), book.astype(float)
    return (x * x).sum(axis=1)[:, None] - 2 * x @ book.T + (book * book).sum(axis=1)


def _nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, and a lower bound of the distance to all others."""
    far = _distances(x, book)
    code = far.argmin(axis=1)
    far[np.arange(len(x)), code] = np.inf
    return code, np.sqrt(far.min(axis=1)).astype(np.float32) * np.float32(1 - 1e-6)


def _assign_new(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _whole(batch.column("vector").flatten().to_numpy()).reshape(batch.num_rows, len(books), -1)
            found = [_nearest(x[:, p], book) for p, book in enumerate(books)]
            yield _record(batch.drop_columns(["vector"]), x, np.stack([c for c, _ in found], 1), np.stack([b for _, b in found], 1), np.zeros(x.shape[:2]))


def _reassigned(state: DataFrame, history: tuple[np.ndarray, ...]) -> DataFrame:
    """Assign all parts anew to the last codebooks of ``history``.

    A part keeps its entry without a scan while that entry is nearer than any other
    can be: the bound from the round of its stamp, less the farthest that another
    entry has moved since.  The codebooks of both rounds give that move itself; the
    moves of the single rounds would add up to more.
    """
    shape, now = history[-1].shape, len(history) - 1
    # Per round, part and assigned entry: the largest move of any other entry since then.
    moved = np.zeros((now, *shape[:2]))
    for then in range(now):
        move = np.sqrt(((history[-1] - history[then]) ** 2).sum(axis=2))
        largest = np.sort(move, axis=1)[:, -2:]
        moved[then] = np.where(move == largest[:, -1:], largest[:, :1], largest[:, -1:]) if shape[1] > 1 else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, codes, bounds, stamps = _read(batch, shape)
            codes, bounds, stamps = codes.copy(), bounds.copy(), stamps.copy()
            for p, book in enumerate(history[-1]):
                own = np.sqrt(((x[:, p].astype(np.int64) - book[codes[:, p]]) ** 2).sum(axis=1))
                unsure = np.flatnonzero(own >= (bounds[:, p] - moved[stamps[:, p], p, codes[:, p]]) * (1 - 1e-9))
                codes[unsure, p], bounds[unsure, p] = _nearest(x[unsure, p], book)
                stamps[unsure, p] = now
            yield _record(batch.drop_columns(list(_STATE)), x, codes, bounds, stamps)

    return state.mapInArrow(run, state.schema)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The next codebooks.  Each task sums its rows, so an entry is one row a task."""
    shape = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                x, codes, _, _ = _read(batch, shape)
                for p in range(shape[0]):
                    np.add.at(sums[p], codes[:, p], x[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *(f"s{k}" for k in range(shape[2]))]
    totals = state.mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]])
    following = books.copy()
    for part, entry, n, *sums in totals.collect():
        following[part, entry] = [s // n for s in sums]
    return following


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, shape: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x, codes, _, _ = _read(batch, shape)
            error = ((x - books[np.arange(shape[0]), codes]) ** 2).sum(axis=(1, 2))
            code = [row.tobytes().hex() for row in codes]
            kept = batch.drop_columns(list(_STATE))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(code, pa.string()), pa.array(error, pa.int64())], [*kept.schema.names, "code", "error"])


def _record(kept: pa.RecordBatch, *columns: np.ndarray) -> pa.RecordBatch:
    """Add one binary cell a row for the parts, codes, bounds and stamps."""
    cells = [[row.tobytes() for row in c.astype(t)] for c, t in zip(columns, (np.int32, np.uint8, np.float32, np.uint8), strict=True)]
    return pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c, pa.binary()) for c in cells)], [*kept.schema.names, *_STATE])


def _read(batch: pa.RecordBatch, shape: tuple[int, ...]) -> list[np.ndarray]:
    sizes = [(np.int32, (shape[0], shape[2])), (np.uint8, shape[:1]), (np.float32, shape[:1]), (np.uint8, shape[:1])]
    cells = (b"".join(batch.column(name).to_pylist()) for name in _STATE)
    return [np.frombuffer(c, t).reshape(batch.num_rows, *s) for c, (t, s) in zip(cells, sizes, strict=True)]
