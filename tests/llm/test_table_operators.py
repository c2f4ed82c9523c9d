"""URL lists, shards, mixing and nearest vectors against plain Python."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from clinarc.llm.ann import _lowest, nearest
from clinarc.llm.mixing import mix, take_mixture
from clinarc.llm.sharding import _earliest, split_evenly
from clinarc.llm.url_lists import apply_lists


def test_lists_as_they_stood_at_fetch_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [
            ("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "Bad.example", True, day(20)),
            ("pages", "ok.example/x", True, day(1)), ("both", "bad.example", True, day(5)), ("both", "bad.example", False, day(5)), ("spam", None, True, day(1)),
        ],
        "list string, target string, listed boolean, dated_at timestamp_ntz",
    )
    cases = [
        ("http://bad.example/a", 4, []), ("http://bad.example/a", 5, ["spam"]), ("https://u@Sub.BAD.example:80/a?q", 9, ["spam"]),
        ("http://bad.example", 10, []), ("http://bad.example#x", 25, ["spam"]), ("http://notbad.example/", 6, []),
        ("http://ok.example/x?page=1", 2, ["pages"]), ("http://ok.example/x/y", 2, []), ("no url", 6, []), ("", 6, []), (None, 6, []),
    ]
    captures = [(k, url, day(d), "clash") for k, (url, d, _) in enumerate(cases)] + [(99, "http://bad.example/a", None, None)]
    found = apply_lists(spark.createDataFrame([*captures, captures[1]], "page_id long, url string, fetched_at timestamp_ntz, lists string"), entries).collect()
    assert len(found) == len(captures) + 1
    assert {r["page_id"]: r["lists"] for r in found} == {**{k: want for k, (_, _, want) in enumerate(cases)}, 99: []}
    assert all(r["blocked"] == bool(r["lists"]) for r in found)


@pytest.mark.parametrize("hot", [0, 400])
def test_shards_are_near_equal_and_slots_gapless(spark, hot):
    rng = np.random.default_rng(6)
    rows = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 200, 800))] + [(1000 + i, "hot " * 25) for i in range(hot)] + [(None, None), (5, None)]
    found = split_evenly(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert sorted(r["size"] for r in found) == sorted(len(t or "") + 1 for _, t in rows)
    sizes = [sum(r["size"] for r in found if r["shard"] == k) for k in range(4)]
    assert max(sizes) < 1.15 * min(sizes)
    for k in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == k)
        assert slots == list(range(len(slots)))


def test_equal_texts_share_a_shard_unless_they_outgrow_it(spark):
    # One text fills 1.5 shards and one 0.6; few ranges put small groups of copies beside them.
    texts = ["huge" * 25] * 600 + ["large" * 20] * 240 + [f"{i:04d}" * 25 for i in range(190) for _ in range(4)]
    found = split_evenly(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4, ranges=4).collect()
    shards = {}
    for r in found:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(shards.pop("huge" * 25)) > 1
    assert all(len(k) == 1 for k in shards.values())
    sizes = [sum(r["size"] for r in found if r["shard"] == k) for k in range(4)]
    assert max(sizes) < 1.15 * min(sizes)
    for k in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == k) == list(range(sum(r["shard"] == k for r in found)))


def test_shards_of_an_empty_table(spark):
    assert split_evenly(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _sources(spark):
    rows = [(i, "w " * 10, "big") for i in range(600)] + [(1000 + i, "w " * 10, "small") for i in range(60)] + [(2000 + i, "w " * 10, None) for i in range(120)]
    return spark.createDataFrame([*rows, (3000, None, "small"), (3001, "", "big")], "doc_id long, text string, source string")


def _drawn(mixture):
    totals = {}
    for r in mixture.collect():
        totals[r["source"]] = totals.get(r["source"], 0) + r["tokens"]
    return totals


def test_repeats_stay_below_the_limit_and_nothing_is_lost(spark):
    docs = _sources(spark)
    mixture = mix(docs, max_repeats=3, block_tokens=100)
    counts = [r["count"] for r in mixture.groupBy("doc_id").count().collect()]
    assert len(counts) == docs.count() and max(counts) <= 3
    totals = _drawn(mixture)
    assert totals["small"] / 601 == pytest.approx(3, abs=0.1) and totals["big"] == 6001
    assert 1 < totals[None] / 1200 < 3
    assert take_mixture(docs, max_repeats=3, block_tokens=100).columns == docs.columns


def test_rows_without_an_id_of_their_own_are_mixed_like_others(spark):
    rows = [(i, f"big {i}", "big") for i in range(300)] + [(None, f"none {i}", "small") for i in range(30)] + [(7, f"shared {i}", "small") for i in range(30)]
    rows += [(8, "same", "small")] * 2
    found = Counter(r["text"] for r in take_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2, block_tokens=20).collect())
    assert found.keys() == {text for _, text, _ in rows}
    assert found.pop("same") <= 4 and max(found.values()) == 2


def test_entropy_target_and_budget(spark):
    totals = _drawn(mix(_sources(spark), min_entropy=0.95, budget=3000, block_tokens=100))
    share = np.array(list(totals.values())) / sum(totals.values())
    assert -(share * np.log(share)).sum() / np.log(3) == pytest.approx(0.95, abs=0.02)
    assert sum(totals.values()) == pytest.approx(3000, abs=40)


def test_mixing_an_empty_table(spark):
    assert mix(_sources(spark).limit(0), max_repeats=2).count() == 0


def test_nearest_vectors_recall_and_order(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:760] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [None] + [1.0] * 15), (2004, [float("inf")] * 16)]
    table = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=20, shard_rows=400, query_rows=40).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        got = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in got)
        hits += len({r["vec_id"] for r in got} & set(best))
    assert hits / (75 * 20) > 0.9
    assert {r["query_id"] for r in found} == set(range(0, 1500, 20))


def test_samples_leave_most_rows_out_before_they_are_ordered(spark):
    table = spark.range(0, 20000, 1, 50).selectExpr("array(cast(id as double)) vector", "id key", "(id + 1) / 1000 time")
    few = _lowest(table, 20000, 500)
    smallest = lambda df: [r[0] for r in df.selectExpr("xxhash64(vector) h").orderBy("h").limit(500).collect()]
    assert 500 <= few.count() < 1500 and smallest(few) == smallest(table)
    assert _lowest(table, 20000, 20000).count() == 20000
    early = _earliest(table, 500)
    assert 500 <= early.count() < 1000 and early.where("key < 500").count() == 500
    assert _earliest(table, 30000).count() == 20000


def test_nearest_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest(few, few.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(1, 1), (2, 2)]
    assert nearest(few.limit(0), few).count() == 0
