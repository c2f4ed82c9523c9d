"""Demographic history: which values of a patient held from which delivery until which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import is_missing

HISTORY_TYPES = {"birth_date": "timestamp_ntz", "death_date": "timestamp_ntz", "healthcare_coverage": "decimal(9,4)"}
_LINEAGE = ("patient_id", "source_system", "record_source_id", "created_at", "updated_at")


def delivered_patients(patients: DataFrame, sequence: int) -> DataFrame:
    """Silver patients of CSV files as records of deliveries, one a file.

    Deliveries are ordered by ``sequence``, then by file name; of several records of a
    patient in one file the last row counts.  Records without a patient ID are left out."""
    values = [F.col(c).cast(HISTORY_TYPES.get(c, patients.schema[c].dataType)).alias(c) for c in patients.columns if c not in _LINEAGE]
    rows = patients.where(~is_missing(F.col("patient_id"))).select(
        "patient_id", F.regexp_replace("record_source_id", ":[0-9]+$", "").alias("valid_from"), "record_source_id", F.struct(*values).alias("_v"))
    last = rows.groupBy("patient_id", "valid_from").agg(F.max_by("_v", "record_source_id").alias("_v"))
    return last.select("patient_id", F.lit(sequence).alias("sequence"), "valid_from", "_v.*")


def extend_history(history: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Add later deliveries to a history and return the whole of it.

    A delivery's missing values (NULL, blank or 'Unknown') keep the earlier ones.  It opens
    a new version only if it alters a value; ``changed_columns`` names the altered ones.
    Windows run over one patient's deliveries, of which there are few."""
    names = [c for c in deliveries.columns if c not in ("patient_id", "sequence", "valid_from")]
    rows = deliveries.withColumns({"version": F.lit(None).cast("int"), "changed_columns": F.lit(None).cast("array<string>")})
    if history is not None:
        # The open version stands for all that came before.
        current = history.where("valid_to is null").drop("valid_to").withColumn("sequence", F.lit(-1))
        rows = rows.unionByName(current)
    order = Window.partitionBy("patient_id").orderBy("sequence", "valid_from")
    held = {c: F.coalesce(F.last(F.when(~is_missing(F.col(c)), F.col(c)), ignorenulls=True).over(order), F.col(c)) for c in names}
    merged = rows.withColumns(held).withColumn("_new", F.row_number().over(order) == 1)
    altered = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in sorted(names)]))
    merged = merged.withColumn("_altered", F.when(F.col("_new"), F.coalesce("changed_columns", F.array().cast("array<string>"))).otherwise(altered))
    kept = merged.where(F.col("_new") | (F.size("_altered") > 0))
    first = F.coalesce(F.first("version").over(order), F.lit(1))
    found = kept.select(
        "patient_id", (first + F.row_number().over(order) - 1).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), F.col("_altered").alias("changed_columns"), *names)
    return found if history is None else found.unionByName(history.where("valid_to is not null"))

