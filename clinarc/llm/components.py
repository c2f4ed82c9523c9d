"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinarc.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` has two long columns ``a`` and ``b``; rows with a null or with equal
    ends link nothing.  Returns (id, component), one row per linked id, the
    component's own smallest id left out.  Each round hangs an id's neighbours
    below the smallest of them, first the larger ones, then the smaller ones, so
    the number of rounds grows with the logarithm of the longest chain and every
    step is a partial minimum and a join.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(below.union(lowest.select("a", "low")).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
