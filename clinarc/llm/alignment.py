"""Align the tokens of two tokenizers by the bytes of the text they share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.tables import stored
from clinarc.llm.text import sized
from clinarc.llm.tokens import load

# Both tokenizers start a token at a single blank before a visible character, so
# a text can be cut there.  Texts with other uses of blanks are aligned in one piece.
_UNCUT = r"^( |$)| ([\s\x{85}\p{Z}]|$)|\v"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
# Bytes of distinct text aligned at once, and parts of documents put together at once.
# Each takes many times its size in memory; neither changes a result.
_ALIGNED_BYTES = 1 << 19
_JOINED_PARTS = 1 << 17


class Csr(NamedTuple):
    """A sparse matrix of ones: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Csr(np.searchsorted(self.columns[order], np.arange(width + 1)), rows[order])


def row_products(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every entry that is not 0 in the product of two matrices.

    Gustavson's method: row i of the product gathers the rows of ``right`` that the
    columns of row i of ``left`` name.  All rows are gathered at once.
    """
    size = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), size)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
    columns = right.columns[np.repeat(right.starts[left.columns], size) + within]
    found, _ = _runs(np.sort(rows << 32 | columns))
    return found >> 32, found & 0xFFFFFFFF


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ordered array of numbers from 0 on, and how often each comes."""
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.diff(starts, append=len(ordered))


@lru_cache
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentencepiece model and the bytes each of its pieces stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class _Parts(NamedTuple):
    """Alignment of distinct text parts: numbers, groups as text and links of each.

    A link is the place of its id pair, A << 32 | B, in ``pairs``."""

    counts: np.ndarray
    groups: pa.Array
    links: pa.ListArray
    pairs: np.ndarray
    ok: np.ndarray


def _align(words: pa.Array, texts: pa.Array, ranks: str, pieces: str) -> _Parts:
    """Align ``words``, which hold no blank, and whole ``texts``, each with a blank before it."""
    coder, (model, piece_bytes) = load(ranks), _pieces(pieces)
    a, ends = coder.after_blank(words)
    whole = coder.encode(pc.binary_join_element_wise("", texts, " "))
    a = np.concatenate([a, *whole]).astype(np.int64)
    n_a = np.concatenate([np.diff(ends, prepend=0), np.array([len(ids) for ids in whole], np.int64)])
    parts = pa.concat_arrays([words, texts]).to_pylist()
    listed = model.encode(parts, num_threads=1)
    n_b = np.fromiter(map(len, listed), np.int64, len(parts))
    b = np.fromiter(chain.from_iterable(listed), np.int64, n_b.sum())
    lengths_a, lengths_b = (np.fromiter(map(len, tokens), np.int64)[ids] for tokens, ids in ((coder.tokens, a), (piece_bytes, b)))

    # Tokens that don't spell their part exactly are left out.
    size = 1 + pc.binary_length(pa.array(parts, pa.string())).to_numpy().astype(np.int64)
    part_a, part_b = (np.repeat(np.arange(len(parts)), n) for n in (n_a, n_b))
    ok = (np.bincount(part_a, lengths_a, len(parts)) == size) & (np.bincount(part_b, lengths_b, len(parts)) == size)
    spelt = [b"".join(map(tokens.__getitem__, ids.tolist())) for tokens, ids in ((coder.tokens, a[ok[part_a]]), (piece_bytes, b[ok[part_b]]))]
    raw = "".join(" " + p for p, fits in zip(parts, ok.tolist(), strict=True) if fits).encode()
    if spelt != [raw, raw]:
        at = np.cumsum([0, *np.where(ok, size, 0)]).tolist()
        ok &= [spelt[0][i:j] == spelt[1][i:j] == raw[i:j] for i, j in pairwise(at)]
    a, lengths_a, b, lengths_b = a[ok[part_a]], lengths_a[ok[part_a]], b[ok[part_b]], lengths_b[ok[part_b]]
    n_a, n_b = np.where(ok, n_a, 0), np.where(ok, n_b, 0)
    ends_a, ends_b = np.cumsum([0, *lengths_a]), np.cumsum([0, *lengths_b])
    # All parts lie in a row on one axis of bytes; a token's row holds the bytes it covers.
    size = int(ends_a[-1])
    bytes_a, bytes_b = Csr(ends_a, np.arange(size)), Csr(ends_b, np.arange(size))
    row, column = row_products(bytes_a, bytes_b.transposed(size))
    # A group ends where a token of each ends; its tokens share it.
    borders = np.intersect1d(ends_a[1:], ends_b[1:], assume_unique=True)
    group_a, group_b = np.searchsorted(borders, ends_a[1:]), np.searchsorted(borders, ends_b[1:])
    in_a, in_b = (Csr(np.arange(len(g) + 1), g) for g in (group_a, group_b))
    shared, _ = row_products(in_a, in_b.transposed(len(borders)))

    part_of = np.repeat(np.arange(len(parts)), n_a)
    bounds = np.arange(len(parts) + 1)
    group_starts = np.searchsorted(part_of[np.searchsorted(group_a, np.arange(len(borders)))], bounds)
    link_starts = np.searchsorted(part_of[row], bounds)
    counts = np.column_stack([n_a, n_b, np.diff(group_starts), np.diff(link_starts), np.bincount(part_of[shared], minlength=len(parts))])
    sides = [_joined(pa.array(ids).cast(pa.string()), np.searchsorted(g, np.arange(len(borders) + 1)), ",") for ids, g in ((a, group_a), (b, group_b))]
    texts = _joined(pc.binary_join_element_wise(*sides, "|"), group_starts, ";")
    linked = a[row] << 32 | b[column]
    pairs, _ = _runs(np.sort(linked))
    links = pa.ListArray.from_arrays(pa.array(link_starts, pa.int32()), pa.array(np.searchsorted(pairs, linked), pa.int32()))
    return _Parts(counts, texts, links, pairs, ok)


def _spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a row of items into spans of about ``most`` in size; only a single item can be much larger."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, most + (ends[start - 1] if start else 0), "right")))
        yield start, end
        start = end


def _align_all(words: pa.Array, texts: pa.Array, ranks: str, pieces: str) -> _Parts:
    """:func:`_align` for any number of parts, a bounded number of bytes at a time."""
    sizes = np.concatenate([pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (words, texts)]) + 1
    n = len(words)
    found = [
        _align(words[min(i, n) : min(j, n)], texts[max(i - n, 0) : max(j - n, 0)], ranks, pieces)
        for i, j in _spans(sizes, _ALIGNED_BYTES)
    ]
    if len(found) < 2:
        return found[0] if found else _align(words, texts, ranks, pieces)
    pairs = np.unique(np.concatenate([part.pairs for part in found]))
    links = [
        pa.ListArray.from_arrays(part.links.offsets, pa.array(np.searchsorted(pairs, part.pairs)[part.links.values.to_numpy()], pa.int32()))
        for part in found
    ]
    return _Parts(
        np.concatenate([part.counts for part in found]), pa.concat_arrays([part.groups for part in found]),
        pa.concat_arrays(links), pairs, np.concatenate([part.ok for part in found]))


def _joined(texts: pa.Array, starts: np.ndarray, sign: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), texts), sign)


def align(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Align each text's tokens of a byte-level BPE (A) and of a sentencepiece model (B).

    ``ranks`` and ``pieces`` are the tokenizer files.  Both read the text with a
    blank before it, special tokens as ordinary text.  Returns ``doc_id``; ``n_a``
    and ``n_b`` tokens; ``n_groups`` between byte offsets where tokens of both end;
    ``n_links`` between tokens that share a byte and ``n_shared`` between tokens of
    one group; ``groups`` as text, ids in order, ``a1,a2|b1;a3|b2``; and ``links``,
    one row a linked id pair with the number ``n`` of its links here.

    A text that is null or empty, or that the tokens don't spell exactly, has no
    tokens: zeros, an empty text and no links.  Repeated rows have a result each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            start = 0
            for found in _documents(batch.column("text"), ranks, pieces):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(found[0])), *found], names)
                start += len(found[0])

    names = ["doc_id", *_COUNTS, "groups", "links"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, links array<struct<a:int,b:int,n:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _documents(texts: pa.Array, ranks: str, pieces: str) -> Iterator[list[pa.Array]]:
    """Result columns of all ``texts`` in order, some documents at a time."""
    texts = texts.cast(pa.string()).fill_null("")
    uncut = pc.match_substring_regex(texts, _UNCUT).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(texts, " ")
    size = np.where(uncut, 1, pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words, whole = split.filter(pa.array(~uncut)).flatten().dictionary_encode(), texts.filter(pa.array(uncut))
    which = np.empty(size.sum(), np.int64)
    which[~np.repeat(uncut, size)] = words.indices.to_numpy()
    which[np.repeat(uncut, size)] = len(words.dictionary) + np.arange(len(whole))
    known = _align_all(words.dictionary, whole, ranks, pieces)
    del split, words, whole
    starts = np.cumsum([0, *size])
    for i, j in _spans(size, _JOINED_PARTS):
        yield _put_together(which[starts[i] : starts[j]], size[i:j], known)


def _put_together(which: np.ndarray, size: np.ndarray, known: _Parts) -> list[pa.Array]:
    """Result columns of documents that consist of the next ``size`` parts of ``which`` each."""
    starts = np.cumsum([0, *size])
    fits = np.logical_and.reduceat(known.ok[which], starts[:-1])
    kept = np.repeat(fits, size)
    which, size = which[kept], np.where(fits, size, 0)
    starts = np.cumsum([0, *size])
    doc = np.repeat(np.arange(len(size)), size)
    totals = [np.bincount(doc, known.counts[which, k], len(size)).astype(np.int64) for k in range(len(_COUNTS))]
    groups = _joined(known.groups.take(pa.array(which)), starts, ";")

    links = known.links.take(pa.array(which))
    found, n = _runs(np.sort(np.repeat(doc, pc.list_value_length(links).to_numpy()) << 32 | links.flatten().to_numpy()))
    at, pair = found >> 32, known.pairs[found & 0xFFFFFFFF]
    fields = [pa.array(v, pa.int32()) for v in (pair >> 32, pair & 0xFFFFFFFF, n)]
    rows = pa.StructArray.from_arrays(fields, ["a", "b", "n"])
    linked = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(size) + 1)), pa.int32()), rows)
    return [*map(pa.array, totals), groups, linked]


def score_links(aligned: DataFrame) -> DataFrame:
    """Weigh every document's links by how often their id pair is linked in all documents.

    ``aligned`` has ``links`` as :func:`align` returns them, and is stored first.
    Instead of them come ``count_sum``, the pair counts summed over the document's
    links, and ``n_best``, its links whose pair is the most frequent of their B id
    (ties included).  Documents without links have zeros.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    # A B id meets each A id once, so the vocabulary of A bounds these windows.
    of_b = Window.partitionBy("b")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count")).withColumn("best", (F.col("count") == F.max("count").over(of_b)).cast("int"))
    scored = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return rows.drop("links").join(scored, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
