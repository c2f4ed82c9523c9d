"""Patient events for research, without what identifies a person."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OLDEST = 90


def keyed_id(value: Column, key: str) -> Column:
    """HMAC-SHA256 of a text in hex: without the key it can't be found by trying known values."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def known_people(crosswalk: DataFrame, patients: DataFrame) -> DataFrame:
    """(mpi_id, birth_year, sex, state) of the master patient index and the patient dimension."""
    return crosswalk.select("mpi_id", F.year("dob").alias("birth_year"), "sex").join(patients.select("mpi_id", "state"), "mpi_id", "left")


def without_identity(events: DataFrame, people: DataFrame, key: str) -> DataFrame:
    """Events with a keyed person ID and days since the person's first event; every event stays.

    Names, source and encounter IDs, free text and exact dates are left out, and the birth year
    of people who turn 90 or more in the year of their last event."""
    day = F.col("event_ts").cast("date")
    spans = events.groupBy("mpi_id").agg(F.min(day).alias("_first"), F.year(F.max(day)).alias("_last"))
    known = spans.join(people, "mpi_id", "left").withColumn("birth_year", F.when(F.col("_last") - F.col("birth_year") < OLDEST, F.col("birth_year")))
    return events.join(known, "mpi_id").select(
        keyed_id(F.col("mpi_id"), key).alias("person_id"), "birth_year", "sex", "state", "event_type", "source_system", "code",
        F.year("event_ts").alias("event_year"), F.datediff(day, "_first").cast("long").alias("day_no"))
