"""Text quality by compression with dictionaries of good and of bad texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.compression import Sizer, excerpt, raw_dictionary, sample_by_class
from clinarc.llm.tables import stored

# Letters, capitals and digits as one sign each: the form of a text without its words.
_FORM = bytes(
    ord("a") if chr(b).islower() or b > 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (good, bad; words, then forms) and the calibration of the score."""

    dictionaries: list[bytes]
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(np.c_[(features - self.mean) / self.spread, np.ones(len(features))] @ self.weights)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000, dictionary_rows: int = 250, dictionary_size: int = 1 << 17) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad; null is ignored).  The
    first ``dictionary_rows`` of a class, or half of a small class, fill its
    dictionaries with excerpts of up to 2,000 characters from hashed places in their
    texts; the others calibrate the score, weighted to the class shares of
    all labels.  With no example of a class the score is the share of good labels,
    or 0.5 without labels.
    """
    totals = {int(r["label"]): r["count"] for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    if len(totals) < 2:
        sure = 0.5 if not totals else float(next(iter(totals)))
        return QualityModel([b""] * 4, np.zeros(4), np.ones(4), np.array([0, 0, 0, 0, np.log((sure + 1e-3) / (1 - sure + 1e-3))]))
    rows = {c: min(dictionary_rows, (min(n, per_class) + 1) // 2) for c, n in totals.items()}
    sample = stored(sample_by_class(docs, labels.where("label in (0, 1)"), per_class), "quality-sample")
    first = F.when(F.col("label") == 1, rows[1]).otherwise(rows[0])
    known = sample.where(F.col("rank") <= first).select("label", "rank", excerpt(2000).alias("text")).orderBy("label", "rank").collect()
    texts = [[r["text"].encode() for r in known if r["label"] == c] for c in (1, 0)]
    dictionaries = [raw_dictionary(t, dictionary_size) for t in texts]
    dictionaries += [raw_dictionary([x.translate(_FORM) for x in t], dictionary_size) for t in texts]
    measured = sample.where(F.col("rank") > first).select("label", "text").mapInArrow(
        lambda batches: _measure(batches, dictionaries), "label int, features array<double>"
    ).collect()
    if not measured:
        measured = [(c, _features(Sizer(dictionaries), t[0].decode(errors="ignore") if t else "")) for c, t in zip((1, 0), texts, strict=True)]
    return _calibrate(dictionaries, np.array([m[1] for m in measured]), np.array([m[0] for m in measured]), totals)


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from ``threshold`` on).

    ``docs`` needs a ``text`` column; null counts as empty.  Columns of ``docs``
    with these names are replaced.
    """
    kept = docs.drop("score", "predicted")
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizer = Sizer(model.dictionaries)
        for batch in batches:
            if batch.num_rows:
                found = model.scores(np.array([_features(sizer, t.as_py()) for t in batch.column("text")]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, ", ".join(schema)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _features(sizer: Sizer, text: str | None) -> list[float]:
    """For words and for forms: normalised size difference, and size against length."""
    raw = (text or "").encode()
    good, bad = sizer.sizes(raw, slice(0, 2))
    good_form, bad_form = sizer.sizes(raw.translate(_FORM), slice(2, 4))
    out = []
    for a, b in ((good, bad), (good_form, bad_form)):
        out += [(b - a) / max(1.0, a + b), float(np.log((a + b + 1) / (len(raw) + 8)))]
    return out


def _measure(batches: Iterator[pa.RecordBatch], dictionaries: list[bytes]) -> Iterator[pa.RecordBatch]:
    sizer = Sizer(dictionaries)
    for batch in batches:
        features = [_features(sizer, t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(features, pa.list_(pa.float64()))], ["label", "features"])


def _calibrate(dictionaries: list[bytes], features: np.ndarray, good: np.ndarray, totals: dict[int, int]) -> QualityModel:
    """Logistic regression by Newton steps, with a small penalty that keeps it finite."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.c_[(features - mean) / spread, np.ones(len(features))]
    share = {c: totals[c] / max(1, (good == c).sum()) for c in totals}
    each = np.where(good == 1, share[1], share[0])
    each = each / each.mean()
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ (each * (p - good)) + 0.05 * weights
        bend = (x * (each * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return QualityModel(dictionaries, mean, spread, weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
