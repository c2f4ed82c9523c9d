"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from clinarc.llm.components import connected_components
from clinarc.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, n_shingles int"


def _shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t, *_ in rows}
    lowest = {i: i for i in sets}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def _texts(seed):
    """Invented texts: originals, exact copies and copies with changed words."""
    rng = random.Random(seed)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([2, 5, 60, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3, 12])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy), "clash", 7))
    return rows + [(len(rows), None, None, None), (len(rows) + 1, "", None, None), (len(rows) + 2, " \n\t", None, None)]


@pytest.mark.parametrize(("width", "percent", "node_size"), [(3, 85, 2048), (5, 80, 2048), (3, 85, 3)])
def test_groups_equal_all_pairs(spark, width, percent, node_size):
    rows = _texts(width + node_size)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width, percent=percent, node_size=node_size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _expected(rows, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text.upper()), (None, text), (3, None)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0) for r in drop_near_duplicates(docs).collect())
    assert kept == [0, 1, 3]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}
