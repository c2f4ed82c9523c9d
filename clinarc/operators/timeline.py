"""Each patient's events of all feeds in one table, tied to the stays they fell into."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import blank_to_null
from clinarc.operators.temporal import blocks_of_day, day_blocks, epoch_day, epoch_micros


def events(rows: DataFrame, event_type: str, source: Column, ts: Column, code: str = "code", description: str = "description") -> DataFrame:
    """Rows with an ``mpi_id`` as events of one type; those without patient or time are left out."""
    return rows.select(
        "mpi_id", ts.cast("timestamp_ntz").alias("event_ts"), F.lit(event_type).alias("event_type"), source.alias("source_system"),
        blank_to_null(F.trim(code)).alias("code"), blank_to_null(F.trim(description)).alias("description"),
    ).where("mpi_id is not null and mpi_id != 'Unknown' and event_ts is not null")


def stays_at(times: DataFrame, encounters: DataFrame) -> DataFrame:
    """(mpi_id, event_ts, encounter_id): the stay each time fell into, the latest-starting if several.

    A stay lasts from ``admit_ts`` to ``discharge_ts``, or to ``admit_ts`` without one, both
    included; of equal starts the smallest ``encounter_id`` counts.  Times outside all stays
    have no row.

    A stay's first and last day are matched by patient and day.  The days between are covered
    by aligned blocks of 1, 2, 4 ... days; any stay there holds the whole block, so only the
    best one a block is kept.  Long overlapping stays of one patient thus cost a few dozen
    candidates a time, not one each.
    """
    rank = F.struct((-epoch_micros(F.col("admit_ts"))).alias("start"), F.col("encounter_id").isNull().alias("unnamed"), "encounter_id")
    stays = encounters.where("mpi_id is not null and admit_ts is not null").select(
        "mpi_id", "admit_ts", F.coalesce("discharge_ts", "admit_ts").alias("end_ts"), rank.alias("stay")
    ).where("end_ts >= admit_ts").distinct()
    first, last = epoch_day(F.col("admit_ts")), epoch_day(F.col("end_ts"))
    wanted = times.select("mpi_id", "event_ts").distinct()

    edges = stays.withColumn("day", F.explode(F.array_distinct(F.array(first, last)))).alias("s")
    on_day = wanted.withColumn("day", epoch_day(F.col("event_ts"))).alias("w").join(
        edges, F.expr("w.mpi_id = s.mpi_id and w.day = s.day and w.event_ts between s.admit_ts and s.end_ts")
    ).select("w.mpi_id", "w.event_ts", "s.stay")

    inner = stays.where(last - first >= 2).select("mpi_id", "stay", F.explode(day_blocks(first + 1, last - 1)).alias("block"))
    inner = inner.groupBy("mpi_id", "block").agg(F.min("stay").alias("stay"))
    between = wanted.withColumn("block", F.explode(blocks_of_day(epoch_day(F.col("event_ts"))))).join(inner, ["mpi_id", "block"]).drop("block")

    found = on_day.unionByName(between).groupBy("mpi_id", "event_ts").agg(F.min("stay").alias("stay"))
    return found.select("mpi_id", "event_ts", "stay.encounter_id")


def patient_timeline(parts: list[DataFrame], encounters: DataFrame) -> DataFrame:
    """All distinct events (see :func:`events`) with the stay each fell into; an encounter has its own ID."""
    happened = reduce(DataFrame.unionByName, parts).distinct()
    own = encounters.where("mpi_id is not null and mpi_id != 'Unknown' and admit_ts is not null").select(
        "mpi_id", F.col("admit_ts").alias("event_ts"), F.lit("ENCOUNTER").alias("event_type"), "source_system",
        *[F.lit(None).cast("string").alias(c) for c in ("code", "description")], "encounter_id").distinct()
    return happened.join(stays_at(happened, encounters), ["mpi_id", "event_ts"], "left").select(own.columns).unionByName(own)
