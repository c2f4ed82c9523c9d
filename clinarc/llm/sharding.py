"""Shards of near equal size by sampled splitters."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.llm.tables import stored

_GROUP = 32


def split_evenly(docs: DataFrame, shards: int = 16, ranges: int = 1024, sample: int = 1 << 14) -> DataFrame:
    """Deal documents into ``shards`` of near equal bytes, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (from 0 without gaps in each shard).  A size-weighted
    sample of at most ``sample`` keys gives the quantile boundaries of ``ranges``
    key ranges, whose exact sizes then decide where each shard begins.  The key is a
    hash of the text.  A text whose copies take much of a shard has a range of its
    own, and only one with more than a shard's bytes is spread over several.  A null
    text counts as empty; repeated rows and null ids each take a slot.
    """
    body = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("key")),
        "sized-keys",
    )
    bounds = _splitters(rows, ranges, sample)
    placed = rows.withColumn("range", _range_of(F.col("key"), bounds))
    sizes = {r["range"]: r["bytes"] for r in placed.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(sizes.values()) or 1
    most = max(1, total // (4 * shards))
    full = placed.where(F.col("range").isin([k for k, n in sizes.items() if n > most]))
    # At most four a shard, as each has more than ``most`` bytes.
    heavy = full.groupBy("range", "key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most).orderBy(F.desc("bytes"), "key").collect()
    loads = [sizes.get(k, 0) for k in range(len(bounds) + 1)] + [h["bytes"] for h in heavy]
    for h in heavy:
        loads[h["range"]] -= h["bytes"]
    homes, ends = _homes([h["bytes"] for h in heavy], total, shards)
    # Copies of a heavy text are numbered in parts by document id, other texts of a full range in parts by text.
    own = F.array_position(_literal([h["key"] for h in heavy], "long"), F.col("key"))
    parts = F.element_at(_literal([-(-8 * n // most) if n > most else 1 for n in loads], "long"), F.col("range") + 1)
    mark = F.when(own > 0, F.xxhash64("doc_id", F.lit(1))).otherwise(F.xxhash64("key", F.lit(1)))
    split = placed.withColumn("range", F.when(own > 0, own + len(bounds)).otherwise(F.col("range")).cast("int"))
    split = split.withColumn("part", F.pmod(mark, parts)).drop("key")
    # At most a few thousand pieces, whatever the number of documents.
    pieces = split.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    home = F.element_at(_literal([-1] * (len(bounds) + 1) + homes, "int"), F.col("range") + 1)
    loose = F.when(home < 0, F.col("bytes")).otherwise(0)
    before = F.sum(loose).over(Window.orderBy("range", "part")) - F.col("bytes") / 2
    shard = F.when(home < 0, F.size(F.filter(_literal(ends, "double"), lambda end: end <= before))).otherwise(home)
    pieces = pieces.withColumn("shard", shard.cast("int"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    pieces = pieces.select("range", "part", "shard", first.alias("first"))
    within = F.row_number().over(Window.partitionBy("range", "part").orderBy("text_crc32", "doc_id")) - 1
    return split.join(F.broadcast(pieces), ["range", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("first") + within).cast("long").alias("slot"))


def _homes(heavy: list[int], total: int, shards: int) -> tuple[list[int], list[float]]:
    """The shard of each heavy text, -1 for one larger than a shard, and where the other bytes change shards.

    ``heavy`` has the largest first; each goes to the emptiest shard, and all else fills the room left.
    """
    held, homes = [0] * shards, []
    for size in heavy:
        homes.append(held.index(min(held)) if size * shards <= total else -1)
        if homes[-1] >= 0:
            held[homes[-1]] += size
    room = [max(0.0, total / shards - n) for n in held]
    scale = (total - sum(held)) / (sum(room) or 1)
    return homes, [end * scale for end in accumulate(room[:-1])]


def _literal(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _splitters(rows: DataFrame, ranges: int, sample: int) -> list[int]:
    """Boundaries of about equal bytes: quantiles of keys drawn with odds that follow their size."""
    # The smallest of exponential times with rates ``size`` are such a draw; hashes make it repeatable.
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "key"), 11) + 1) / F.lit(float(1 << 53))
    timed = rows.select("key", (-F.log(chance) / F.col("size")).alias("time"))
    drawn = _earliest(timed, sample).orderBy("time").limit(sample).select("key").collect()
    keys = sorted(r["key"] for r in drawn)
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def _earliest(timed: DataFrame, sample: int) -> DataFrame:
    """The rows of the ``sample`` smallest times and few more, as a limit takes that many of every partition."""
    step = F.floor(F.log2("time") * 4)
    counts = timed.where("time > 0").groupBy(step.alias("step")).count().orderBy("step").collect()
    sums = accumulate(r["count"] for r in counts)
    last = next((r["step"] for r, n in zip(counts, sums, strict=True) if n >= sample), None)
    return timed if last is None else timed.where((F.col("time") <= 0) | (step <= last))


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of boundaries at or below ``key``, counted in two steps over groups of boundaries."""
    if not bounds:
        return F.lit(0)
    groups = [bounds[i : i + _GROUP] for i in range(0, len(bounds), _GROUP)]
    heads = F.from_json(F.lit(json.dumps([g[0] for g in groups])), "array<long>")
    below = F.size(F.filter(heads, lambda b: b <= key))
    inside = F.element_at(F.from_json(F.lit(json.dumps(groups)), "array<array<long>>"), F.greatest(below, F.lit(1)))
    return F.when(below == 0, 0).otherwise((below - 1) * _GROUP + F.size(F.filter(inside, lambda b: b <= key)))
