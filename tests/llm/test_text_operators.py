"""Classifiers, host rules, packing and token matrices on small invented rows."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinarc.llm import host_rules, language, packing, quality_classifier, token_matrices
from clinarc.llm.best_fit import best_fit_decreasing
from clinarc.llm.queries import default_tokenizer
from clinarc.llm.tokens import load

ODD_TEXTS = [None, "", " ", "a  b", " a", "a ", "a \n b", "it's  'll\n\n x", "<|endoftext|> x", "a\vb c", "x  y", "ça été\r\n là", "foo.\n bar\n\n baz"]


def _language_texts():
    """Invented words with endings typical of each made-up language."""
    rng = random.Random(1)
    ends = {"aa": ["ing", "the", "tion"], "bb": ["ung", "sch", "keit"], "cc": ["eau", "oux", "ère"]}
    rows = []
    for i in range(300):
        name = rng.choice(sorted(ends))
        rows.append((i, " ".join("".join(rng.choice(ends[name]) for _ in range(rng.randint(1, 3))) for _ in range(60)), name, "clash"))
    return rows


def test_language_held_out_accuracy(spark):
    rows = _language_texts()
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "123 !?", None, None)], "doc_id long, text string, lang string, score string")
    model = language.fit(docs, docs.where("doc_id < 200").selectExpr("doc_id", "lang as label"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert np.mean([found[i]["lang_pred"] == name for i, _, name, _ in rows[200:]]) > 0.95
    assert (found[900]["lang_pred"], found[901]["lang_pred"], found[900]["score"]) == ("und", "und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_quality_held_out_accuracy(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["the", "tree", "stands", "near", "old", "river", "and"]) + rng.choice(["", "", ","]) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["BUY", "NOW", "WIN"]) + rng.choice(["!!", "$$$", "###"]) for _ in range(80))
    rows = [(i, bad() if i % 4 == 0 else good(), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, label int")
    model = quality_classifier.fit(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    found = {r["doc_id"]: r for r in quality_classifier.score(docs, model).collect()}
    assert np.mean([found[i]["predicted"] == label for i, _, label in rows[300:]]) > 0.95
    assert 0 <= found[999]["score"] <= 1


def test_quality_signs_late_in_a_text(spark):
    """Bad texts begin like good ones; only their second half gives them away."""
    rng = random.Random(5)
    plain = lambda n: " ".join(rng.choice(["the", "tree", "stands", "near", "old", "river", "and"]) for _ in range(n))
    junk = lambda n: " ".join(rng.choice(["qzx", "vvkp", "jjwq", "xxkz"]) + rng.choice("0123456789") for _ in range(n))
    rows = [(i, plain(600) + " " + (junk(600) if i % 2 else plain(600)), (i + 1) % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.fit(docs, docs.where("doc_id < 140").select("doc_id", "label"))
    bad = b"".join(model.dictionaries[1:2])
    assert b"qzx" in bad and b"qzx" not in model.dictionaries[0]
    found = {r["doc_id"]: r["predicted"] for r in quality_classifier.score(docs, model).collect()}
    assert np.mean([found[i] == label for i, _, label in rows[140:]]) > 0.95


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality_classifier.score(docs, quality_classifier.fit(docs, none)).first()["score"] == pytest.approx(0.5)
    assert language.identify(docs, language.fit(docs, none.selectExpr("doc_id", "cast(label as string) label"))).first()["lang_pred"] == "und"


def _measured(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(runs)
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    repeated = {i + k for i, r in enumerate(runs) if seen[r] > 1 for k in range(3)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_text_measures():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é#\n ") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    for text in [None, "", "a b c a b c", "x\n\nx\n x\nx", *texts]:
        assert host_rules.text_measures(text) == _measured(text)


def test_bad_host_takes_all_its_documents(spark):
    # Invented: one host full of symbols, one with a single bad page, and good ones.
    good = " ".join(f"word{i}" for i in range(60))
    bad = " ".join(f"wo#rd{i}$" for i in range(60))
    rows = [(i, bad if i % 10 else good, "spam") for i in range(50)] + [(50, bad, "new")]
    rows += [(100 + i, good, f"host{i % 20}") for i in range(400)] + [(900, good, None), (901, "short", "host1"), (902, None, None)]
    found = {r["doc_id"]: r["kept"] for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == len(rows)
    assert {i for i, kept in found.items() if not kept} >= {*range(50), 901, 902}
    assert all(found[100 + i] for i in range(400)) and found[900]


def test_documents_that_break_a_rule_fall_on_good_hosts(spark):
    # Invented: ten hosts with 5 or 10 % of junk, a loud one with 40 %, and texts just below the limit of symbols.
    good = " ".join(f"word{i}" for i in range(60))
    symbols = " ".join(f"wo#rd{i}$" for i in range(60))
    tiny = " ".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    near = " ".join(f"word{i}" + "#" * (i < 9) for i in range(95))
    rows = [(100 * h + i, (symbols if h % 2 else tiny) if i < 2 + 2 * (h % 2) else good, f"host{h}") for h in range(10) for i in range(40)]
    rows += [(2000 + i, symbols if i < 40 else good, "loud") for i in range(100)]
    rows += [(3000, near, "host0"), (3001, near, "loud"), (3002, near, None), (3003, symbols, None)]
    found = {r["doc_id"]: r for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r["host_rejected"] for r in found.values())
    assert {i for i, r in found.items() if not r["kept"]} == {i for i, text, _ in rows if text in (symbols, tiny)} | {3001}


def test_token_ids_equal_the_tokenizer():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    for texts in (ODD_TEXTS, ["only one"], [], ["plain words here", "and more, here."]):
        found = load(default_tokenizer()).encode(pa.array(texts, pa.string()))
        assert [f.tolist() for f in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_best_fit_chooses_the_tightest_window():
    rng = np.random.default_rng(4)
    for _ in range(100):
        window = int(rng.integers(1, 20))
        lengths = rng.integers(1, window + 1, int(rng.integers(1, 40)))
        bins, offsets = best_fit_decreasing(lengths, window)
        room = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [k for k, r in enumerate(room) if r >= lengths[i]]
            k = min(fits, key=room.__getitem__) if fits else len(room)
            room[k:] = [*([window] if k == len(room) else [room[k]]), *room[k + 1 :]]
            room[k] -= lengths[i]
        assert sorted(window - np.bincount(bins, lengths)) == sorted(room)
        for b in set(bins.tolist()):
            spans = sorted((o, o + n) for o, n, at in zip(offsets, lengths, bins, strict=True) if at == b)
            assert [s for s, _ in spans] == [0, *(e for _, e in spans[:-1])]


def _documents(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 30, 900]))) for _ in range(40)]
    return list(enumerate(texts + ODD_TEXTS))


def test_packed_pieces_hold_every_token_once(spark):
    rows = _documents(spark)
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), window=256).collect()
    ids = {i: np.append(x, 0).astype("<u4") for (i, _), x in zip(rows, load(default_tokenizer()).encode(pa.array([t for _, t in rows])), strict=True)}
    for doc, whole in ids.items():
        pieces = sorted((r for r in found if r["doc_id"] == doc), key=lambda r: r["start"])
        assert [p["start"] for p in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p["length"] for p in pieces) == len(whole) == pieces[0]["doc_tokens"]
        assert all(p["ids_crc32"] == crc32(whole[p["start"] : p["start"] + p["length"]].tobytes()) for p in pieces)
    for sequence in {r["sequence_id"] for r in found}:
        inside = sorted((r["offset"], r["length"]) for r in found if r["sequence_id"] == sequence)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 256


def test_matrices_give_back_every_text(spark, scratch):
    rows = [(i - 1, t) for i, t in _documents(spark)]
    path = f"{scratch}/matrices"
    matrices = token_matrices.write_matrices(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), path, width=64, rows=8)
    for m in matrices.collect():
        assert len(m["ids"]) == 2 * m["n_rows"] * m["width"]
        assert m["cu_seqlens"][0] == 0 and m["cu_seqlens"][-1] == m["n_rows"] * m["width"]
        assert m["position_resets"] == m["cu_seqlens"][:-1]
        assert all(a // 64 == (b - 1) // 64 for a, b, s in zip(m["cu_seqlens"], m["cu_seqlens"][1:], m["doc_starts"], strict=False) if s >= 0)
    parts = sorted(token_matrices.read_documents(spark, path).collect())
    joined = {}
    for doc, start, ids in parts:
        assert start == len(joined.setdefault(doc, []))
        joined[doc] += ids
    expected = load(default_tokenizer()).encode(pa.array([t for _, t in rows]))
    assert joined == {i: [*x.tolist(), 0] for (i, _), x in zip(rows, expected, strict=True)}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(none, default_tokenizer()).count() == 0
    assert host_rules.judge(none).count() == 0
    assert token_matrices.write_matrices(none, default_tokenizer(), f"{scratch}/none").count() == 0
