"""Text classes by compression: a text costs least with the dictionary of its own kind."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVEL = 6
PIECE = 2048


def sample_by_class(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """(label, rank, text) of at most ``per_class`` labelled documents of each class.

    ``labels`` has ``id_col`` and ``label``.  The choice follows a hash of the id,
    so it repeats.  Only ids are ranked; the bound on them allows the broadcast.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64(id_col), id_col)
    chosen = (
        labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, "label")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_class)
    )
    texts = docs.where(F.col("text").isNotNull()).select(id_col, "text")
    return texts.join(F.broadcast(chosen), id_col).select("label", "rank", "text")


def excerpt(length: int) -> Column:
    """``length`` characters of ``text`` from a place that a hash chooses in the whole text."""
    last = F.greatest(F.length("text") - length, F.lit(0)) + 1
    return F.substring("text", (F.pmod(F.xxhash64("text"), last) + 1).cast("int"), length)


def raw_dictionary(texts: list[bytes], size: int) -> bytes:
    """Excerpts of equal length from all ``texts``, ``size`` bytes together."""
    cut = max(256, size // max(1, len(texts)))
    return b"\n".join(t[:cut] for t in texts)[:size]


class Sizer:
    """Compressed sizes of texts under several raw-content dictionaries.

    A text is coded in pieces, so that a long one is measured against the
    dictionary throughout and not against its own beginning.
    """

    def __init__(self, dictionaries: list[bytes]):
        self._coders = []
        for raw in dictionaries:
            # A dictionary shorter than eight bytes is not valid; blanks stand in for it.
            known = zstandard.ZstdCompressionDict(raw.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self._coders.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
            )

    def sizes(self, text: bytes, use: slice = slice(None)) -> np.ndarray:
        pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self._coders[use]], float)
