"""Nearest neighbours by inner product over multi-index hashed binary codes.

A rotation learned from a sample turns vectors into binary codes that keep
neighbours close in Hamming distance.  Codes are split into substrings, each with
an index of its own: two codes within distance r agree up to r / m bits in at
least one of their m substrings, so probing each index that far finds every code
within the radius.  What is found is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.tables import stored

PART = 8


@dataclass(frozen=True)
class Codes:
    """Centre and rotation of the binary codes, and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of byte substrings per vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, coverage: float = 0.97, rounds: int = 30) -> Codes:
    """Fit a rotation by iterative quantisation, and the radius to its own neighbours.

    The radius covers ``coverage`` of the ``k`` nearest sample rows of every eighth
    row.  The sample is sparser than the table, so its neighbours are farther away
    and the radius errs on the safe side.
    """
    centre = sample.mean(axis=0)
    around = sample - centre
    width = sample.shape[1]
    bits = -(-width // PART) * PART
    basis = np.linalg.svd(around, full_matrices=False)[2] if len(sample) >= width else np.eye(width)
    basis = np.pad(basis.T, ((0, 0), (0, bits - width)))
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(bits, bits)))[0]
    spread = around @ basis
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(spread @ turn > 0, 1.0, -1.0).T @ spread)
        turn = (left @ right).T
    codes = Codes(centre, basis @ turn, bits)
    packed = codes.of(sample)
    asked = np.arange(0, len(sample), 8)
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    apart = np.bitwise_count(packed[asked][:, None] ^ packed[best]).sum(axis=2)
    return Codes(centre, codes.rotation, int(np.quantile(apart, coverage)) if apart.size else bits)


class MultiIndex:
    """One inverted index per byte of the codes."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._order = [np.argsort(c, kind="stable") for c in codes.T]
        self._starts = [np.searchsorted(c[o], np.arange(257)) for c, o in zip(codes.T, self._order, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self._codes), bool)
        masks = _masks(radius // len(code))
        for value, order, starts in zip(code, self._order, self._starts, strict=True):
            for probe in (value ^ masks).tolist():
                found[order[starts[probe] : starts[probe + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self._codes[rows] ^ code).sum(axis=1) <= radius]


def _masks(most: int) -> np.ndarray:
    """All bytes with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(min(most, PART) + 1) for bits in combinations(range(PART), n)], np.uint8)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, without null, zero or non-finite vectors."""
    found = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return found.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 8000, shard_rows: int = 1 << 14, query_rows: int = 1 << 12,
) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product
    in double precision); ties go to the smaller id.  Vectors that are null, zero or
    hold null or non-finite numbers take no part.  All usable vectors must have one
    length.  A query with fewer than ``k`` codes within the radius is ranked against
    its whole shard.  Codes are learned from at most ``sample_rows`` vectors; every
    vector is indexed.  Equal vectors are indexed once with their ``k`` + 1 smallest
    ids, which is all that a result can show.
    """
    rows = usable(vectors, id_col, vector_col)
    asked = usable(queries, id_col, vector_col).distinct()
    copies = Window.partitionBy("vector").orderBy("id")
    kept = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    indexed = stored(kept.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    count = indexed.count()
    sample = np.array([r[0] for r in _lowest(indexed, count, sample_rows).orderBy(F.xxhash64("vector")).limit(sample_rows).select("vector").collect()])
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(sample, k)
    shards, blocks = -(-count // shard_rows), max(1, -(-asked.count() // query_rows))
    # Every block of queries meets every shard of the index.
    held = indexed.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.explode(_numbers(blocks)).alias("block"), "vector", "ids")
    posed = asked.select(F.explode(_numbers(shards)).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector")
    found = held.groupBy("shard", "block").cogroup(posed.groupBy("shard", "block")).applyInPandas(
        lambda base, wanted: _search(base, wanted, codes, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _lowest(indexed: DataFrame, count: int, sample_rows: int) -> DataFrame:
    """About twice the rows of a sample by smallest hash, as a limit takes that many of every partition."""
    wanted = 2 * sample_rows + 64
    if wanted >= count:
        return indexed
    return indexed.where(F.xxhash64("vector") < F.lit((wanted << 64) // count - (1 << 63)))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _search(base: pd.DataFrame, wanted: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    parts: list[tuple[np.ndarray, ...]] = []
    if len(base) and len(wanted):
        vectors, questions = np.stack(base["vector"]), np.stack(wanted["vector"])
        ids = base["ids"].to_numpy()
        index = MultiIndex(codes.of(vectors))
        for query, question, code in zip(wanted["id"], questions, codes.of(questions), strict=True):
            rows = index.within(code, codes.radius)
            if len(rows) <= k:
                rows = np.arange(len(vectors))
            parts.append((query, *_best(vectors, ids, rows, question, query, k)))
    return pd.DataFrame(
        {
            "query_id": np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]) if parts else np.empty(0, np.int64),
            "vec_id": np.concatenate([p[1] for p in parts]) if parts else np.empty(0, np.int64),
            "score": np.concatenate([p[2] for p in parts]) if parts else np.empty(0),
        }
    )


def _best(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, question: np.ndarray, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates among ``rows`` and their copies."""
    scores = vectors[rows] @ question
    if len(rows) > k + 1:  # one row may hold nothing but the query itself
        bound = np.partition(scores, -(k + 1))[-(k + 1)]
        rows, scores = rows[scores >= bound], scores[scores >= bound]
    copies = np.array([len(ids[r]) for r in rows])
    found, scores = np.concatenate([ids[r] for r in rows]), np.repeat(scores, copies)
    found, scores = found[found != query], scores[found != query]
    order = np.lexsort((found, -scores))[:k]
    return found[order].astype(np.int64), scores[order]
