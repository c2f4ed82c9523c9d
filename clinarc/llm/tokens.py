"""Token ids of whole texts, a batch at a time."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A blank before a visible character starts a token, so a text can be cut there.
# Texts with other uses of blanks, or with the mark, are encoded as they are.
_MARK = "\v"
_UNCUT = r" ([\s\x{85}\p{Z}]|$)|\v"


class ByteBpe:
    """Byte-level BPE ids from a rank file (base64 token and rank a line).

    Texts that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._mark = ranks[_MARK.encode()]
        self.tokens = sorted(ranks, key=ranks.get)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit numbers; a null text has none.

        Every distinct word of the batch is encoded once.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        uncut = pc.match_substring_regex(texts, _UNCUT)
        cut = iter(self._by_words(texts.filter(pc.invert(uncut))))
        return [
            np.array(self._encoding.encode_ordinary(text.as_py()), np.uint32) if whole else next(cut)
            for text, whole in zip(texts, uncut.to_pylist(), strict=True)
        ]

    def after_blank(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, each with a blank before it, in a row, and where each word's ids end.

        A word is not empty and holds neither a blank nor a vertical tab."""
        return self._words(words, " ") if len(words) else (np.empty(0, np.uint32), np.empty(0, np.int64))

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        words = pc.split_pattern(texts, " ")
        firsts = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        flat = words.flatten()
        coded = flat.dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        ids, ends = self._words(coded.dictionary, " ")
        first_ids, first_ends = self._words(flat.take(pa.array(firsts)), "")
        which[firsts] = len(ends) + np.arange(len(firsts))
        starts = np.concatenate([[0], ends, ends[-1] + first_ends])
        lists = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(np.concatenate([ids, first_ids])))
        found = lists.take(pa.array(which))
        bounds = found.offsets.to_numpy()
        return np.split(found.flatten().to_numpy(), (bounds - bounds[0])[firsts[1:]])

    def _words(self, words: pa.Array, lead: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids end."""
        whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string()))
        marked = lead + pc.binary_join(whole, _MARK + lead)[0].as_py() + _MARK
        ids = self._encoding.encode_to_numpy(marked)
        marks = ids == self._mark
        return ids[~marks], np.flatnonzero(marks) - np.arange(len(words))


@lru_cache
def load(path: str) -> ByteBpe:
    """The tokenizer of a file, kept for later tasks of this Python worker."""
    return ByteBpe(path)
