"""Dated URL lists applied to captures as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """(list, target, valid_from, valid_until) of listings, ``valid_until`` null while they last.

    ``entries`` has ``list``, ``target``, ``listed`` (true: put on, false: taken off)
    and ``dated_at``.  Each entry holds until the next one of its list and target;
    at one moment, taking off wins.  Entries with a null are ignored.
    """
    dated = entries.select("list", F.lower("target").alias("target"), "listed", "dated_at").na.drop()
    state = dated.groupBy("list", "target", "dated_at").agg(F.min("listed").alias("listed"))
    following = F.lead("dated_at").over(Window.partitionBy("list", "target").orderBy("dated_at"))
    return state.withColumn("valid_until", following).where("listed").select("list", "target", F.col("dated_at").alias("valid_from"), "valid_until")


def targets(url: Column) -> Column:
    """What can list a URL: its host, every parent domain, and the page without query and fragment.

    Null where there is no host name; these have at most 253 characters.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = F.concat(host, F.regexp_extract(F.lower(url), r"^[^:]*://[^/?#]*(/[^?#]*)", 1))
    return F.when(F.length(host).between(1, 253), F.array_distinct(F.array_append(parents, page)))


def apply_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``lists`` (names of the lists with an entry in force at fetch time, sorted) and ``blocked``.

    ``captures`` has ``url`` and ``fetched_at``; a capture without either, or
    without a host name, is on no list.  Repeated captures are looked up once, so a
    page fetched very often costs no more than one.  Columns of ``captures`` with
    the new names are replaced.
    """
    captures = captures.drop("lists", "blocked")
    seen = captures.select("url", "fetched_at").na.drop().distinct()
    asked = seen.select("url", "fetched_at", F.explode(targets(F.col("url"))).alias("target"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    hits = asked.join(validity(entries), "target").where(in_force)
    found = hits.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    judged = captures.join(found, ["url", "fetched_at"], "left").select(*(captures[c] for c in captures.columns), found["lists"])
    return judged.withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).withColumn("blocked", F.size("lists") > 0)
