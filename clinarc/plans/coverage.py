"""Immunization coverage kept current by the patients that a delivery touches.

Each figure of the coverage mart is a sum over patients: of those with an event in the
month, and of those whose first event falls into it.  So when some patients change, the
mart takes back what they added before and adds what they add now, and months that none
of it concerns stay as stored.  Cumulative figures are running sums, made when the mart
is read, as a late event would otherwise rewrite every later month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import unknown_if_blank
from clinarc.operators.immunization import SLICE, coverage_columns
from clinarc.plans.feeds import Feeds, materialize
from clinarc.plans.queries import _imm_enriched
from clinarc.sources.parts import Parts

BUCKETS = 64
_KEYS = (*SLICE, "clinical_group")
_TEXTS = ", ".join(f"{c} string" for c in _KEYS)
_PATIENTS = f"patient_id string, {_TEXTS}, month date, events long"
_MONTHS = f"{_TEXTS}, month date, patients long, new_patients long, events long"


def added_by_patients(events: DataFrame) -> DataFrame:
    """What patients add to each month and slice, by vaccine group and, with a NULL group, in all.

    ``events`` holds the number of events of each patient by month, slice and group."""
    every = events.groupBy("patient_id", *SLICE, "month").agg(F.sum("events").alias("events"))
    rows = events.select("patient_id", *_KEYS, "month", "events").unionByName(every.withColumn("clinical_group", F.lit(None).cast("string")))
    # One row a month at most, however many events the patient has.
    first = F.min("month").over(Window.partitionBy("patient_id", *_KEYS))
    return rows.withColumn("new", (F.col("month") == first).cast("long")).groupBy(*_KEYS, "month").agg(
        F.count("*").alias("patients"), F.sum("new").alias("new_patients"), F.sum("events").alias("events"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS, "month").agg(*[F.sum(c).alias(c) for c in ("patients", "new_patients", "events")])


def refresh_coverage(feeds: Feeds, base: str, patients: DataFrame | None = None) -> DataFrame:
    """Bring the stored coverage below ``base`` up to ``feeds`` for some patients (``patient_id``), or for all.

    Rewrites the hash buckets of these patients' events and the months whose figures
    change.  Returns the coverage mart."""
    spark, store = feeds.spark, Parts(feeds.spark, base)
    enriched, bucket = _imm_enriched(feeds), F.pmod(F.xxhash64("patient_id"), F.lit(BUCKETS)).cast("string")
    if patients is None:
        buckets, kept, before = [str(b) for b in range(BUCKETS)], None, store.read("patients", _PATIENTS)
    else:
        patients = materialize(patients.select("patient_id").distinct(), "touched_patients")
        enriched = enriched.join(patients, "patient_id", "left_semi")
        buckets = [r[0] for r in patients.select(bucket).distinct().collect()]
        stored = store.read("patients", _PATIENTS, buckets)
        kept, before = (stored.join(patients, "patient_id", how) for how in ("left_anti", "left_semi"))
    now = enriched.groupBy("patient_id", *_KEYS, F.trunc("imm_date", "month").alias("month")).agg(F.count("*").alias("events"))
    now = now.withColumn("part", bucket)
    after = store.write("patients", now if kept is None else now.unionByName(kept))
    if patients is not None:
        after = after.join(patients, "patient_id", "left_semi")

    taken_back = added_by_patients(before).withColumns({c: -F.col(c) for c in ("patients", "new_patients", "events")})
    changes = _summed(added_by_patients(after).unionByName(taken_back)).where("patients != 0 or new_patients != 0 or events != 0")
    changes = materialize(changes, "coverage_changes")
    part = F.date_format("month", "yyyy-MM")
    months = [r[0] for r in changes.select(part).distinct().collect()]
    figures = _summed(store.read("months", _MONTHS, months).drop("part").unionByName(changes)).where("patients > 0")
    store.write("months", figures.withColumn("part", part))
    store.commit({"patients": buckets, "months": months})
    return read_coverage(spark, base)


def read_coverage(spark: SparkSession, base: str) -> DataFrame:
    """The coverage mart from the stored months, with the columns of ``immunization_coverage``."""
    so_far = Window.partitionBy(*_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = Parts(spark, base).read("months", _MONTHS).withColumn("ever", F.sum("new_patients").over(so_far))
    groups = rows.where("clinical_group is not null").select(
        *_KEYS, F.col("month").alias("ym"), F.col("patients").alias("patients_vaccinated_in_month"), F.col("events").alias("events_count"),
        F.col("ever").alias("patients_vaccinated_ever_to_date"))
    slices = rows.where("clinical_group is null").select(
        *SLICE, F.col("month").alias("ym"), F.col("patients").alias("patients_in_month"), F.col("ever").alias("patients_ever_to_date"))
    return coverage_columns(groups.join(slices, [*SLICE, "ym"]))


def touched_patients(earlier: Feeds, arrived: Feeds, whole: Feeds) -> DataFrame:
    """(patient_id) whose immunizations or slices may differ between ``earlier`` and ``whole``.

    ``arrived`` holds only the new rows.  They touch the patients they name, those vaccinated
    at an encounter they describe, and those named by an earlier version of a document."""
    encounters = arrived.bronze("encounters").select(F.col("id").alias("encounter"))
    files = arrived.raw("ccda_documents").select("file_name").distinct()
    replaced = Feeds(earlier.spark, earlier.root, {"ccda_documents": earlier.raw("ccda_documents").join(files, "file_name", "left_semi")})
    ids = [
        arrived.bronze("patients").select("id"),
        arrived.bronze("immunizations").select("patient"),
        whole.bronze("immunizations").join(encounters, "encounter", "left_semi").select("patient"),
        arrived.ccda_domain("immunizations").select("patient_id"),
        replaced.ccda_domain("immunizations").select("patient_id"),
    ]
    return reduce(DataFrame.union, ids).select(unknown_if_blank(F.col("id")).alias("patient_id")).distinct()


def take_in(earlier: Feeds, arrived: dict[str, DataFrame], base: str) -> DataFrame:
    """Add newly landed rows (``csv_lines``, ``ccda_documents``) to the coverage stored for ``earlier``."""
    names = ("csv_lines", "ccda_documents")
    new = {n: arrived.get(n, earlier.raw(n).where("false")) for n in names}
    whole = Feeds(earlier.spark, earlier.root, {n: earlier.raw(n).unionByName(new[n]) for n in names})
    return refresh_coverage(whole, base, touched_patients(earlier, Feeds(earlier.spark, earlier.root, new), whole))
