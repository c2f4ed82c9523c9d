"""Byte-pair encoding of whole texts with a vocabulary of word ends, and back."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from clinarc.llm.text import sized

_KNOWN_WORDS = 1 << 18


class _Known(dict):
    """Results of a function by its argument, worked out when first asked for.

    Two generations bound the memory: results asked for again outlive the others.
    Long arguments are not kept.
    """

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self._function = function
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self._older.get(key)
        if found is None:
            found = self._function(key)
        if len(key) <= 64:
            if len(self) >= _KNOWN_WORDS:
                self._older = dict(self)
                self.clear()
            self[key] = found
        return found


class WordBpe:
    """A tokenizer file (JSON) whose words end in a mark such as ``</w>``.

    Text is brought to Unicode form C and lower case, then split by the file's
    pattern; white space is dropped.  Special tokens are found in the text as written.
    Letters are those of the Unicode version that the ``regex`` package knows.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, special = settings["model"], {t["content"]: t["id"] for t in settings["added_tokens"]}
        vocabulary = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self._results = [merged for _, _, merged in merges]
        signs = _byte_signs()
        self._inner = [vocabulary[s] for s in signs]
        self._last = [vocabulary[s + model["end_of_word_suffix"]] for s in signs]
        self._special = special
        self._specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self._words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._known = _Known(self._merged)
        self._parts = _Known(self._between_blanks)
        strings = {i: t for t, i in (vocabulary | special).items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit numbers."""
        parts = self._specials.split(text)
        parts[::2] = map(self._plain, parts[::2])
        parts[1::2] = [np.int32(self._special[p]).tobytes() for p in parts[1::2]]
        return np.frombuffer(b"".join(parts), np.int32)

    def _plain(self, text: str) -> bytes:
        # A capital sigma becomes the same small letter at the end of a word as elsewhere.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self._parts.__getitem__, lowered.split(" ")))

    def _between_blanks(self, part: str) -> bytes:
        return b"".join(map(self._known.__getitem__, self._words.findall(part)))

    def _merged(self, text: str) -> bytes:
        """Merge the neighbours of lowest rank, the leftmost first, until none can merge.

        Symbols form a doubly linked list.  A queue entry holds the rank and the left
        position; it is stale when that symbol is gone or no longer merges with the
        next one into the same result.
        """
        word = text.encode()
        symbols = [self._inner[b] for b in word]
        symbols[-1] = self._last[word[-1]]
        n = len(symbols)
        rank_of, results = self._ranks.get, self._results
        queue = [rank << 32 | k for k, pair in enumerate(pairwise(symbols)) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            left, merged = entry & 0xFFFFFFFF, results[entry >> 32]
            right = after[left]
            if symbols[left] < 0 or right == n:
                continue
            rank = rank_of((symbols[left], symbols[right]))
            if rank is None or results[rank] != merged:
                continue
            symbols[left], symbols[right] = merged, -1
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                if (rank := rank_of((merged, symbols[follower]))) is not None:
                    heappush(queue, rank << 32 | left)
            leader = before[left]
            if leader >= 0 and (rank := rank_of((symbols[leader], merged))) is not None:
                heappush(queue, rank << 32 | leader)
        return array("i", [s for s in symbols if s >= 0]).tobytes()


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where Latin-1 prints it, else the next free one from code 256 on."""
    free = iter(range(256, 512))
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in shown else next(free)) for b in range(256)]


@lru_cache
def load(path: str) -> WordBpe:
    """The tokenizer of a file, kept for later tasks of this Python worker."""
    return WordBpe(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) with the token ids of each whole text; no tokens are added.

    A null or empty text has no ids.  Repeated rows have their own result each;
    other columns of ``docs`` are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(tokenizer)
        for batch in sized(batches):
            ids = [coder.encode(t.as_py() or "") for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded`` to (doc_id, ids): the vocabulary strings of the ids, word ends
    and special tokens included, with a blank between two.  Null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = load(tokenizer).strings
        for batch in batches:
            ids = batch.column("ids")
            found = pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values), mask=ids.is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(found, " ")], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
