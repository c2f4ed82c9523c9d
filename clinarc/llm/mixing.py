"""Mix sources to target weights by temperature, in budgeted block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.tables import stored

_CUTS = 16


def word_count(text: str = "text") -> Column:
    """Words between white space, the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def temperature(
    sources: DataFrame, min_entropy: float | None = None, max_repeats: float | None = None, budget: float | None = None
) -> float:
    """The exponent (0 to 1) of source shares that meets the target and is nearest to it.

    ``sources`` has positive ``tokens``.  1 keeps the natural shares, 0 makes all
    sources equal.  Give one target.  ``min_entropy``, as a share of the largest
    possible entropy, asks for weights at least that even.  ``max_repeats`` bounds
    how often any source is gone through when ``budget`` tokens are drawn; without
    a budget, when the source used least is gone through once.  Where no exponent
    meets a target, the best end of the range is taken.  Each round cuts the
    interval by one aggregation over the sources, whatever their number.
    """
    if (min_entropy is None) == (max_repeats is None):
        raise ValueError("give either min_entropy or max_repeats")
    total, count = sources.agg(F.sum("tokens"), F.count("*")).first()
    if count < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    power = F.pow(share, "exponent")
    low, high = 0.0, 1.0
    for _ in range(4):
        steps = [low + (high - low) * i / _CUTS for i in range(_CUTS + 1)]
        tried = sources.select("tokens", F.explode(F.array(*map(F.lit, steps))).alias("exponent")).groupBy("exponent").agg(
            F.sum(power).alias("sum"), F.sum(power * F.log(power)).alias("log"), F.max(power / share).alias("most"), F.min(power / share).alias("least")
        )
        rows = sorted(tried.collect())
        if min_entropy is not None:
            even = [r["exponent"] for r in rows if math.log(r["sum"]) - r["log"] / r["sum"] >= min_entropy * math.log(count) - 1e-12]
            low = max(even, default=0.0)
            high = min((s for s in steps if s > low), default=low)
        else:
            once = [r["least"] if budget is None else r["sum"] * total / budget for r in rows]
            few = [r["exponent"] for r, o in zip(rows, once, strict=True) if r["most"] / o <= max_repeats + 1e-12]
            high = min(few, default=1.0)
            low = max((s for s in steps if s < high), default=high)
    return low if min_entropy is not None else high


def mix(
    docs: DataFrame, tokens: Column | None = None, source_col: str = "source", min_entropy: float | None = None,
    max_repeats: float | None = None, budget: int | None = None, block_tokens: int = 1 << 20, seed: int = 0,
    row_col: str | None = None,
) -> DataFrame:
    """Draw documents so that sources reach their tempered weights within a token budget.

    Returns ``doc_id``, ``source``, ``tokens``, ``epoch`` (from 0) and ``place`` (0 to
    1, where in the mixture the document comes; all sources run through evenly).
    Without a ``budget`` it is as large as needed for every source to be used whole
    at least once, so no document is lost.  Each source is cut into blocks of about
    ``block_tokens``; every epoch goes through them in a new order and stops where
    the source's share of the budget ends, with the document that reaches it.  A
    null source is a source of its own.  A document without tokens counts one.
    Repeated rows are drawn each for itself; ``row_col`` names a column that tells
    them apart, to be returned as well.
    """
    row = [] if row_col is None else [row_col]
    measure = word_count() if tokens is None else tokens
    counted = docs.select("doc_id", F.col(source_col).alias("source"), F.greatest(measure, F.lit(1)).cast("long").alias("tokens"), *row)
    counted = stored(counted, "token-counts")
    sources = stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    power = temperature(sources, min_entropy, max_repeats, budget)
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    weight = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(power))
    sums = sources.agg(F.sum(weight), F.min(weight / F.col("tokens"))).first()
    scale = budget / sums[0] if budget is not None else 1 / (sums[1] or 1)
    wanted = sources.select(
        F.col("source").alias("s"), F.round(weight * scale).cast("long").alias("wanted"), F.col("tokens").alias("held"),
        F.ceil(F.col("tokens") / block_tokens).alias("blocks"),
    )
    dealt = counted.join(wanted, F.col("source").eqNullSafe(F.col("s"))).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks"))
    dealt = dealt.select("doc_id", "source", "tokens", "block", *row)
    blocks = dealt.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))
    epochs = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.greatest("wanted", F.lit(1)) - 1) / F.col("held"))))
    runs = blocks.join(wanted, F.col("source").eqNullSafe(F.col("s"))).select("source", "block", "block_tokens", "wanted", epochs.alias("epoch"))
    line = Window.partitionBy("source").orderBy("epoch", F.xxhash64("block", "epoch", F.lit(seed)), "block")
    runs = runs.withColumn("before", F.sum("block_tokens").over(line) - F.col("block_tokens")).where("before < wanted")
    runs = runs.select(F.col("source").alias("s"), F.col("block").alias("b"), "block_tokens", "wanted", "epoch", "before")
    drawn = dealt.join(runs, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    inside = Window.partitionBy("source", "block", "epoch").orderBy(F.xxhash64("doc_id", "epoch", F.lit(seed)), "doc_id")
    at = F.col("before") + F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    return drawn.withColumn("at", at).where("at < wanted").select("doc_id", "source", "tokens", "epoch", (F.col("at") / F.col("wanted")).alias("place"), *row)


def take_mixture(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as often as :func:`mix` draws them, with all their columns.

    Every row is drawn for itself, whether it shares its ``doc_id`` or has none.
    """
    # Numbers are stored with the rows, as a second run of ``docs`` could number them otherwise.
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    # Draws follow the content, so that they repeat however the rows are numbered; maps have no hash.
    content = [f"`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    drawn = mix(numbered.withColumn("doc_id", F.xxhash64(*content)), row_col="_row", **options).select("_row")
    return numbered.join(drawn, "_row").select(docs.columns)
