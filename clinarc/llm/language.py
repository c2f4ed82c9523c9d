"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.compression import Sizer, excerpt, raw_dictionary, sample_by_class

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Language names in order and the dictionary of each."""

    languages: list[str]
    dictionaries: list[bytes]


def fit(docs: DataFrame, labels: DataFrame, per_language: int = 1500, dictionary_size: int = 1 << 17) -> LanguageModel:
    """Learn dictionaries from at most ``per_language`` labelled documents of each language.

    ``labels`` has ``doc_id`` and ``label``.  Each document gives an excerpt of 600
    characters from a hashed place in its text.  First dictionaries sort out samples
    that another language codes better, which are mostly mislabelled; the final
    ones hold the rest.  Without labelled documents the model knows no language.
    """
    rows = sample_by_class(docs, labels, per_language).select("label", excerpt(600).alias("text"), "rank").collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["label"], r["rank"])):
        texts.setdefault(row["label"], []).append(row["text"].lower().encode())
    names = sorted(texts)
    first = [raw_dictionary(texts[n][: max(1, len(texts[n]) // 4)], dictionary_size) for n in names]
    sizer = Sizer(first)
    clean = [[t for t in texts[n] if sizer.sizes(t).argmin() == k] or texts[n] for k, n in enumerate(names)]
    return LanguageModel(names, [raw_dictionary(t[: dictionary_size // 400], dictionary_size) for t in clean])


def identify(docs: DataFrame, model: LanguageModel, min_margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``reliable`` to ``docs``, which needs a ``text`` column.

    ``score`` is the share of bytes that the best language saves over the next.
    Below ``min_margin`` the choice is not ``reliable``.  A null text or one
    without letters gets ``und`` and score 0.  Columns of ``docs`` with these
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "reliable")
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "lang_pred string", "score double", "reliable boolean"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizer = Sizer(model.dictionaries)
        for batch in batches:
            found = [_best(sizer, model.languages, t.as_py()) for t in batch.column("text")]
            score = pa.array([s for _, s in found], pa.float64())
            reliable = pc.greater_equal(score, min_margin)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n for n, _ in found], pa.string()), score, reliable],
                [*batch.schema.names, "lang_pred", "score", "reliable"],
            )

    return kept.mapInArrow(run, ", ".join(schema))


def _best(sizer: Sizer, names: list[str], text: str | None) -> tuple[str, float]:
    if not names or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    sizes = sizer.sizes(text.lower().encode())
    order = np.argsort(sizes, kind="stable")
    second = sizes[order[1]] if len(order) > 1 else sizes[order[0]] * 2
    return names[order[0]], float(1 - sizes[order[0]] / second)
