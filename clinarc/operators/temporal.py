"""Time-ordered joins that stay parallel when one key is very hot.

``next_event`` is a forward as-of join: for every left row, the minimum of some
expressions over the right rows of the same key that happen at or after it.
A plain window per key (or a range join on the key) puts a hot key — a test
patient present in every file, say — into one task.  Here the time axis is cut
into day buckets: a window inside each (key, day) finds later events of the
same day, and a small table with one row per (key, day) carries the minimum of
all later days.  Both steps are exact and spread a hot key over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def epoch_day(ts: Column) -> Column:
    """Days since 1970-01-01 of a wall-clock timestamp (zone independent)."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, computed
    from calendar fields so the session time zone plays no part."""
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (epoch_day(ts).cast("long") * 86_400_000_000 + secs.cast("long") * 1_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


# Day blocks: sizes 1, 2, 4 ... up to 2**22 days, counted from long before any date.
_BLOCK_SIZES = 23
_BEFORE_ALL_DAYS = 1_000_000


def _block(size: Column, number: Column) -> Column:
    return size.cast("long") * 2**32 + number


def blocks_of_day(day: Column) -> Column:
    """The block of every size that holds an epoch day; NULL for a NULL day."""
    number = day.cast("long") + _BEFORE_ALL_DAYS
    sizes = F.sequence(F.lit(0), F.lit(_BLOCK_SIZES - 1))
    return F.when(day.isNotNull(), F.transform(sizes, lambda k: _block(k, F.call_function("shiftright", number, k))))


def day_blocks(first: Column, last: Column) -> Column:
    """Blocks that cover the epoch days ``first`` to ``last``, each day exactly once.

    At most two of each size are needed, so the longest range takes a few dozen."""
    low, end = first.cast("long") + _BEFORE_ALL_DAYS, last.cast("long") + _BEFORE_ALL_DAYS + 1

    def at(k: Column) -> Column:
        a = -F.call_function("shiftright", -low, k)  # rounded up
        b = F.call_function("shiftright", end, k)
        return F.array_compact(F.array(F.when((a < b) & (a % 2 == 1), _block(k, a)), F.when((a < b) & (b % 2 == 1), _block(k, b - 1))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_BLOCK_SIZES - 1)), at))


def next_event(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
               picks: dict[str, Column], strict: bool, null_salts: int = 1024) -> DataFrame:
    """Left rows (all kept, repeats included) plus, per name in ``picks``, the
    minimum of that expression over right rows with the same ``key`` and
    ``right_ts > left_ts`` (``strict``) or ``>=``.  Expressions are evaluated on
    right rows; NULL values are ignored; no candidate gives NULL.  Structs are
    allowed, so "earliest, then by type" is one pick.

    Both inputs are scanned and shuffled once, on (key, day).  The per-day
    minima come from that same partitioning, and only the small per-(key, day)
    carry table is shuffled again.  Left rows with a NULL key or time cannot
    match; they travel in the same union under a salted day so they never pile
    up in one task."""
    names = list(picks)
    lcols = left.columns
    l_struct = left.select(F.struct(*lcols)).schema[0].dataType

    r = right.where(F.col(key).isNotNull() & F.col(right_ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(l_struct).alias("_l"), *[picks[n].alias(n) for n in names],
    )
    pick_types = {f.name: f.dataType for f in r.schema.fields if f.name in names}
    ok = F.col(key).isNotNull() & F.col(left_ts).isNotNull()
    lft = left.select(
        F.when(ok, F.col(key)).alias("_k"), F.when(ok, F.col(left_ts)).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*lcols).alias("_l"), *[F.lit(None).cast(pick_types[n]).alias(n) for n in names],
    )
    ev = r.unionByName(lft)
    ev = ev.withColumn(
        "_day", F.when(F.col("_k").isNotNull(), epoch_day(F.col("_t")))
        .otherwise(-1 - F.pmod(F.xxhash64("_l"), F.lit(null_salts)).cast("int"))
    ).withColumn("_us", F.coalesce(epoch_micros(F.col("_t")), F.lit(0).cast("long")))

    # Latest first, so each minimum extends the one before it and a day costs linear time.
    same_day = Window.partitionBy("_k", "_day").orderBy(-F.col("_us")).rangeBetween(Window.unboundedPreceding,
                                                                                -1 if strict else 0)
    in_day = ev.select("_k", "_day", "_side", "_l", *names,
                       *[F.min(n).over(same_day).alias(f"_in_{n}") for n in names])
    per_day = in_day.where(F.col("_k").isNotNull()).groupBy("_k", "_day").agg(
        *[F.min(n).alias(f"_dmin_{n}") for n in names])
    later = Window.partitionBy("_k").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_k", "_day", *[F.min(f"_dmin_{n}").over(later).alias(f"_c_{n}") for n in names])
    got = in_day.where(F.col("_side") == 1).join(carry, ["_k", "_day"], "left")
    return got.select("_l.*", *[F.least(F.col(f"_in_{n}"), F.col(f"_c_{n}")).alias(n) for n in names])


def day_bucket_pairs(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                     span_days: int, cond: Column, left_alias: str = "a", right_alias: str = "b") -> DataFrame:
    """Bounded-window pairs: rows of ``left`` and ``right`` with the same key whose
    right time falls on the left row's day or up to ``span_days`` days later and
    satisfy ``cond`` (written over ``a.``/``b.`` columns).

    Each left row is copied to the ``span_days + 1`` day buckets it can reach, so
    the join key is (key, day) and a hot key is split over its days."""
    a = left.withColumn("_bd", F.explode(F.sequence(epoch_day(F.col(left_ts)),
                                                    epoch_day(F.col(left_ts)) + span_days))).alias(left_alias)
    b = right.withColumn("_bd", epoch_day(F.col(right_ts))).alias(right_alias)
    on = (F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}")) & (
        F.col(f"{left_alias}._bd") == F.col(f"{right_alias}._bd"))
    return a.join(b, on & cond, "inner")
