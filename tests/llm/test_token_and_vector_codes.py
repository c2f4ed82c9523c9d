"""Word-end BPE, token alignment and vector codes against plain versions on small invented rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clinarc.llm import alignment, vector_codes, word_bpe
from clinarc.llm.queries import default_tokenizer

WORDS = ["the", "Rivers", "élan", "ΟΔΟΣ", "don't", "x9y", "日本語", "\U0001f44d", "naïve,", "tokenization", "a\x00b", "(see", "ß.", "<|endoftext|>"]
ODD_TEXTS = [None, "", " ", "\n", " a", "a ", "a  b", "a \n b", "a\vb \vc", "a▁b c", "it's  'll\n\n x", "x" * 3000, "<|endoftext|> x<|startoftext|>", "<s> </s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 5, 40, 5000 if k == 7 else 9]))) for k in range(60)]
    rows = [(i, t, "clash", 1) for i, t in enumerate([*ODD_TEXTS, *texts])]
    # One document comes twice.
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, ids string, n_a int")


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_bpe_equals_its_library_and_decodes(docs):
    path = _file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    found = word_bpe.decode(word_bpe.encode(docs, path), path).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == docs.count()
    for row in found:
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def _aligned(texts):
    """Tokens, groups and links of each text by walking over both token lists."""
    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    known = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    known.encode_special_tokens = True
    for text in texts:
        a, b = known.encode(" " + (text or ""), add_special_tokens=False), model.encode(text or "")
        pieces = [model.id_to_piece(i) for i in b]
        spelt = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(spelt) != (" " + text).encode():
            yield [], [], [], []
            continue
        # One sign of the vocabulary stands for one byte.
        ends_a, ends_b = np.cumsum([len(t) for t in a.tokens]), np.cumsum([len(s) for s in spelt])
        links = [(i, j) for i, e in enumerate(ends_a) for j in range(np.searchsorted(ends_b, e - len(a.tokens[i]), "right"), np.searchsorted(ends_b, e) + 1)]
        borders = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
        groups = [([i for i, e in zip(a.ids, ends_a, strict=True) if low < e <= high], [i for i, e in zip(b, ends_b, strict=True) if low < e <= high])
                  for low, high in zip([0, *borders], borders, strict=False)]
        yield a.ids, b, groups, [(a.ids[i], b[j]) for i, j in links]


def test_alignment_equals_a_walk_over_both_token_lists(docs):
    rows = docs.collect()
    expected = list(_aligned([r["text"] for r in rows]))
    counts = Counter(pair for *_, links in expected for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = Counter(
        (r["doc_id"], len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
         sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for r, (a, b, groups, links) in zip(rows, expected, strict=True)
    )
    aligned = alignment.align(docs, default_tokenizer(), _file("piece_bpe_32k.model"))
    found = alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups", "n_best", "count_sum")
    assert Counter(map(tuple, found.collect())) == wanted


def test_alignment_works_on_a_bounded_number_of_bytes(monkeypatch):
    sizes, product = [], alignment.row_products
    monkeypatch.setattr(alignment, "row_products", lambda left, right: sizes.append(len(left.columns)) or product(left, right))
    # Made-up words that are nearly all distinct, 3 MB of them, and a document of one long word.
    rng = random.Random(7)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(900)) for _ in range(300)] + ["ab" * 5000]
    found = list(alignment._documents(pa.array(texts), default_tokenizer(), _file("piece_bpe_32k.model")))
    assert max(sizes) < 1 << 20 and sum(sizes) > 3 << 20
    assert sum(len(columns[0]) for columns in found) == len(texts)


def test_sparse_product_equals_dense():
    rng = np.random.default_rng(0)
    left, right = rng.random((7, 9)) < 0.3, rng.random((9, 5)) < 0.3
    sparse = [alignment.Csr(np.cumsum([0, *m.sum(1)]), np.nonzero(m)[1]) for m in (left, right)]
    assert np.array_equal(np.column_stack(alignment.row_products(*sparse)), np.argwhere(left.astype(int) @ right.astype(int)))


def _coded(rows, parts, entries, rounds):
    """K-means with a full scan in every round."""
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 8 and all(c is not None and math.isfinite(c) for c in r[1])), key=lambda r: r[:2])
    x = np.array([[math.floor(256 * c) for c in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    nearest = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                own = x[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes = nearest()
    errors = ((x - books[np.arange(parts), codes]) ** 2).sum((1, 2)).tolist()
    by_label = Counter()
    for r, e in zip(kept, errors, strict=True):
        by_label[r[2]] += e
    return Counter((r[0], r[2], bytes(c).hex(), e, by_label[r[2]]) for r, c, e in zip(kept, codes.tolist(), errors, strict=True)), books


@pytest.mark.parametrize(("n", "rounds"), [(400, 2), (400, 6), (5, 2), (1, 1)])
def test_vector_codes_equal_full_scans(spark, n, rounds):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) / 20).tolist(), None if i % 7 == 0 else i % 3) for i in range(n)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8, [1.0] * 4]
    rows += [rows[-1], *((n + k, v, 1) for k, v in enumerate(odd))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    coded, books = vector_codes.compress(frame, parts=4, entries=16, rounds=rounds, keep=("label",))
    expected, expected_books = _coded(rows, 4, 16, rounds)
    assert np.array_equal(books, expected_books)
    assert Counter(map(tuple, vector_codes.label_errors(coded).select("vec_id", "label", "code", "error", "label_error").collect())) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = _file("word_bpe_49k.json")
    assert word_bpe.decode(word_bpe.encode(docs, path), path).count() == 0
    assert alignment.score_links(alignment.align(docs, default_tokenizer(), _file("piece_bpe_32k.model"))).count() == 0
    coded, books = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0
