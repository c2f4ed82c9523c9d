"""Near-duplicate groups by a chosen-path set similarity join.

Every document is a set of word shingles with a fixed row of minwise tokens.  A
node of the search tree holds the documents that agree on the tokens along its
path; it branches on a few chosen token positions.  Two sets of similarity s
share a chosen token with probability s, so with two branches a node, pairs at
0.8 or more survive to the leaves of one tree with a chance above 0.93 however
deep it is, and independent trees make up the rest.  Small nodes are compared
exhaustively: first all pairs on their minwise tokens and set sizes, then the
members that can have a partner on their full sets.

A node whose members stay together when it branches is a large group of near
copies.  It is dealt into blocks that share a few pivots; what the blocks leave
outside the node's main component is then compared with every member, so no
link is lost and no task holds the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clinarc.llm.components import connected_components
from clinarc.llm.tables import stored
from clinarc.llm.text import groups, shingle_hashes

TREES = 4
BRANCHES = 2
POSITIONS = 32
MAX_DEPTH = 12
PIVOTS = 8
_FEW = 16
_ROOT = TREES * BRANCHES
_FACTORS = np.random.default_rng(20).integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``POSITIONS`` orders over a non-empty set."""
    low = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0))
    return low


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, node_size: int = 2048
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (true for the smallest id of a group).  A null text or one without
    words has an empty set, links with nothing and is kept.  Rows that repeat an
    id count as one document with several texts; a row without an id stays alone
    with a null component and is kept.  Nodes of more than ``node_size`` sets
    branch further.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(
        texts.mapInArrow(
            lambda batches: _describe(batches, width), "id long, n_shingles long, digest binary, tokens array<long>"
        ),
        "shingle-sets",
    )
    # Equal sets are one node of the search, however many copies there are.
    classes = stored(
        sets.where("id is not null and n_shingles > 0").groupBy("digest").agg(F.min_by(F.struct("id", "n_shingles", "tokens"), "id").alias("x")).select("digest", "x.*"),
        "set-classes",
    )
    small, dense = _search_nodes(classes, node_size)
    members = texts.where("id is not null")
    links = stored(_compare(small.unionByName(_blocks(dense, node_size)), classes, members, width, percent), "near-links")
    components = stored(connected_components(links), "components")
    if not dense.isEmpty():
        rest = _compare(_left_over(dense, components, node_size), classes, members, width, percent)
        rest = stored(rest, "near-links")
        if not rest.isEmpty():
            components = connected_components(rest.unionByName(components.toDF("a", "b")))
    groups_of = classes.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("lowest"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id"))
    return sets.join(groups_of, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Repeated rows of one id and text leave one; see :func:`near_duplicates`.
    """
    dropped = near_duplicates(docs, **options).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti").dropDuplicates([id_col, text_col])


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, tokens = [], [], []
        for text in batch.column("text"):
            found = shingle_hashes(text.as_py(), width)
            sizes.append(len(found))
            digests.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            tokens.append(minwise_tokens(found).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
            ["id", "n_shingles", "digest", "tokens"],
        )


def _search_nodes(classes: DataFrame, node_size: int) -> tuple[DataFrame, DataFrame]:
    """Tree nodes to compare: small ones as (cell, id, fresh), dense ones as (node, n, id)."""
    roots = classes.select("id", F.posexplode(F.slice("tokens", 1, _ROOT)).alias("at", "token"))
    level = roots.select(F.lit(0).cast("long").alias("parent"), F.xxhash64("at", "token").alias("node"), "id")
    small, dense, above = [], [], None
    for depth in range(MAX_DEPTH + 1):
        sizes = level.groupBy("parent", "node").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")
        )
        if above is not None:  # a node that does not fall apart is a group of near copies
            sizes = stored(sizes, "node-sizes")
            together = sizes.groupBy("parent").agg(F.max("n").alias("most")).withColumnRenamed("parent", "node")
            apart = F.col("most") * 2 <= F.col("n")
            split = above.join(together, "node")
            dense.append(split.where(~apart).select("node", "n", "id"))
            sizes = sizes.join(split.where(apart).select(F.col("node").alias("parent")).distinct(), "parent", "left_semi")
        # Nodes with the same members need one comparison.
        nodes = sizes.where("n > 1").groupBy("n", "x", "y").agg(F.min(F.struct("parent", "node")).alias("k")).select("n", "k.*")
        level = stored(level.join(nodes, ["parent", "node"]).select("node", "n", "id"), "nodes")
        small.append(level.where(F.col("n") <= node_size))
        above = level.where(F.col("n") > node_size)
        if above.isEmpty():
            break
        if depth == MAX_DEPTH:
            dense.append(above)
            break
        inner = POSITIONS - _ROOT
        first = F.pmod(F.xxhash64("node"), F.lit(inner))
        second = F.pmod(first + 1 + F.pmod(F.xxhash64("node", F.lit(1)), F.lit(inner - 1)), F.lit(inner))
        chosen = above.join(classes.select("id", "tokens"), "id").select(
            F.col("node").alias("parent"), "id", "tokens", F.explode(F.array(first, second)).alias("at")
        )
        token = F.element_at("tokens", (F.col("at") + _ROOT + 1).cast("int"))
        level = chosen.select("parent", F.xxhash64("parent", "at", token).alias("node"), "id")
    pairs = small[0]
    for more in small[1:]:
        pairs = pairs.unionByName(more)
    held = above.limit(0)
    for more in dense:
        held = held.unionByName(more)
    whole = F.struct("node", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("other"))
    return pairs.select(whole.alias("cell"), "id", F.lit(True).alias("fresh")), stored(held, "dense-nodes")


def _blocks(dense: DataFrame, node_size: int) -> DataFrame:
    """Deal dense nodes into blocks; a few members of a node go to all its blocks."""
    count = F.ceil(F.col("n") / node_size)
    own = F.array(F.pmod(F.xxhash64("id"), count))
    pivot = F.pmod(F.xxhash64("id", "node"), F.col("n")) < PIVOTS
    every = F.sequence(F.lit(0).cast("long"), count - 1)
    dealt = dense.select("node", "id", F.explode(F.when(pivot, every).otherwise(own)).alias("block"))
    return dealt.select(F.struct("node", "block", F.lit(-1).cast("long").alias("other")).alias("cell"), "id", F.lit(True).alias("fresh"))


def _left_over(dense: DataFrame, components: DataFrame, node_size: int) -> DataFrame:
    """Pair the members outside a dense node's main component with all its members."""
    placed = dense.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = placed.groupBy("node", "component").count().groupBy("node").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = placed.join(main, "node").where("component != main").select("node", "n", "id")
    parts = outside.groupBy("node").agg(F.ceil(F.count("*") / node_size).alias("parts"))
    count = F.ceil(F.col("n") / node_size)
    fresh = outside.join(parts, "node").select(
        "node", "id", F.pmod(F.xxhash64("id"), "parts").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block")
    )
    known = dense.join(parts, "node").select(
        "node", "id", F.pmod(F.xxhash64("id"), count).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    )
    rows = fresh.withColumn("fresh", F.lit(True)).unionByName(known.withColumn("fresh", F.lit(False)))
    return rows.select(F.struct("node", "block", "other").alias("cell"), "id", "fresh")


def _compare(cells: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that span each cell's groups.

    Only the texts of members with a likely partner in their cell are shuffled.
    """
    keyed = cells.select(F.xxhash64("cell.node", "cell.block", "cell.other").alias("cell"), "id", "fresh")
    sketches = keyed.join(classes.select("id", "n_shingles", "tokens"), "id").repartition("cell").sortWithinPartitions("cell")
    likely = sketches.mapInArrow(lambda batches: _likely_members(batches, percent), "cell long, id long, fresh boolean")
    likely = stored(likely, "likely-members")
    # The bare ids are few bytes, so the texts left out are mostly dropped by a broadcast before any shuffle.
    needed = texts.join(stored(likely.select("id").distinct(), "likely-ids"), "id", "left_semi")
    rows = likely.join(needed, "id").repartition("cell").sortWithinPartitions("cell", "id")
    return rows.mapInArrow(lambda batches: _link_cells(batches, width, percent), "a long, b long")


def fewest_equal_tokens(percent: int, risk: float = 1e-6) -> int:
    """Minwise tokens that two sets of similarity ``percent`` / 100 have in common, but for a chance of ``risk``."""
    same, below = percent / 100, 0.0
    for n in range(POSITIONS):
        below += comb(POSITIONS, n) * same**n * (1 - same) ** (POSITIONS - n)
        if below > risk:
            return n
    return POSITIONS


def _likely_members(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    fewest = fewest_equal_tokens(percent)
    for rows in groups(batches, "cell"):
        found = likely_partners(
            np.array([r["tokens"] for r in rows]), np.array([r["n_shingles"] for r in rows]), np.array([r["fresh"] for r in rows]), fewest, percent
        )
        if found.any():
            members = {(r["cell"], r["id"], r["fresh"]) for r, near in zip(rows, found, strict=True) if near}
            cell, ids, fresh = zip(*members, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(ids, pa.int64()), pa.array(fresh)], ["cell", "id", "fresh"])


def likely_partners(tokens: np.ndarray, sizes: np.ndarray, fresh: np.ndarray, fewest: int, percent: int) -> np.ndarray:
    """Which sets have another one of alike size with ``fewest`` equal minwise tokens or more."""
    found = np.zeros(len(sizes), bool)
    for at in range(0, len(sizes), 64):
        part = slice(at, at + 64)
        near = (tokens[part, None] == tokens).sum(axis=2) >= fewest
        near &= 100 * np.minimum(sizes[part, None], sizes) >= percent * np.maximum(sizes[part, None], sizes)
        near &= fresh[part, None] | fresh
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        found[part] = near.any(axis=1)
    return found


def _link_cells(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for rows in groups(batches, "cell"):
        links = link_sets([r["id"] for r in rows], [shingle_hashes(r["text"], width) for r in rows], [r["fresh"] for r in rows], percent)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])


def link_sets(ids: list[int], sets: list[np.ndarray], fresh: list[bool], percent: int) -> list[tuple[int, int]]:
    """Compare every set marked ``fresh`` with all others; return links that span the similar ones."""
    sizes = np.array([len(s) for s in sets], np.int32)
    common = _common(sets)
    similar = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (sizes > 0)[:, None] & (sizes > 0)
    similar &= np.array(fresh)[:, None] | np.array(fresh)
    links, seen = [], np.zeros(len(ids), bool)
    for i in range(len(ids)):
        if seen[i]:
            continue
        seen[i], edge = True, np.array([i])
        while len(edge):
            edge = np.flatnonzero(similar[edge].any(axis=0) & ~seen)
            seen[edge] = True
            links += [(ids[i], ids[j]) for j in edge]
    return links


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs, from the shingles that two sets or more have.

    Pairs are counted one by one for shingles of few sets, and by matrix products
    for the frequent ones, which are few.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = owner[np.argsort(column, kind="stable")]
    starts = np.cumsum(count) - count
    common = np.zeros((len(sets), len(sets)), np.int32)
    for n in range(2, _FEW + 1):
        own = owner[starts[count == n][:, None] + np.arange(n)]
        np.add.at(common, (own[:, :, None], own[:, None, :]), 1)
    frequent = np.flatnonzero(count > _FEW)
    for at in range(0, len(frequent), 4096):
        part = frequent[at : at + 4096]
        has = np.zeros((len(sets), len(part)), np.float32)
        for k, (start, n) in enumerate(zip(starts[part], count[part], strict=True)):
            has[owner[start : start + n], k] = 1
        common += (has @ has.T).astype(np.int32)
    return common
