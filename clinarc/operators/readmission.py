"""Gold: 30-day readmission fact and its patient dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import date_iso10, minute_boundaries
from clinarc.operators.temporal import next_event

KNOWN_CLASSES = ("INPATIENT", "OUTPATIENT", "EMERGENCY", "OBSERVATION")

# Source class codes and the normalized class each maps to; anything else is UNKNOWN.
CLASS_CODES = {
    "INPATIENT": ("I", "IP", "INPATIENT"),
    "OUTPATIENT": ("O", "OP", "OUTPATIENT"),
    "EMERGENCY": ("E", "ED", "EMERGENCY"),
    "OBSERVATION": ("OBS", "OBSERVATION"),
}


def normalize_class(c: Column) -> Column:
    up = F.upper(F.trim(c))
    expr = None
    for norm, codes in CLASS_CODES.items():
        expr = (F.when(up.isin(*codes), F.lit(norm)) if expr is None else expr.when(up.isin(*codes), F.lit(norm)))
    return expr.otherwise(F.lit("UNKNOWN"))


def encounter_classes(enc: DataFrame) -> DataFrame:
    """Encounters with the class normalized to five values and length of stay in
    days (whole minutes between minute-truncated admit and discharge / 1440)."""
    return enc.select(
        "encounter_id", "patient_id", "source_system", "admit_ts", "discharge_ts",
        normalize_class(F.col("encounter_class")).alias("encounter_class_norm"),
        (minute_boundaries(F.col("admit_ts"), F.col("discharge_ts")) / F.lit(1440.0)).alias("los_days"),
    )


def fact_readmission(enc: DataFrame, days: int = 30, classes: tuple[str, ...] = KNOWN_CLASSES) -> DataFrame:
    """For every discharged encounter of known class, the same patient's first
    admission in ``(discharge, discharge + days]``, overall and per destination
    class, with readmission flags for every origin -> destination pair.

    ``enc`` is Silver encounters; identical rows count once.  The search for the
    next admission is a forward as-of join bucketed by day, so a patient with a
    huge history is still processed in parallel."""
    e = enc.distinct().withColumn("cls", normalize_class(F.col("encounter_class")))
    known = F.col("cls").isin(*classes)
    idx = (
        e.where(F.col("discharge_ts").isNotNull() & known)
        .groupBy("source_system", "patient_id", "encounter_id", F.col("discharge_ts").alias("discharge_date"))
        .agg(F.min("cls").alias("origin_class"))
    )
    fol = e.where(F.col("admit_ts").isNotNull() & known).select("patient_id", "admit_ts", "cls")
    picks = {"_any": F.col("admit_ts")}
    picks.update({f"_to_{c.lower()}": F.when(F.col("cls") == c, F.col("admit_ts")) for c in classes})
    nxt = next_event(idx, fol, "patient_id", "discharge_date", "admit_ts", picks, strict=True)
    horizon = F.col("discharge_date") + F.expr(f"INTERVAL {int(days)} DAYS")

    def within(c: str) -> Column:
        return F.when(F.col(c) <= horizon, F.col(c))

    out = nxt.select(
        "source_system", "patient_id", "encounter_id", "discharge_date", "origin_class",
        within("_any").alias("next_admit_ts_any"),
        *[within(f"_to_{c.lower()}").alias(f"next_admit_ts_to_{c.lower()}") for c in classes],
    )

    def flag(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), 1).otherwise(0)

    pair_flags = [
        F.when((F.col("origin_class") == o) & F.col(f"next_admit_ts_to_{d.lower()}").isNotNull(), 1).otherwise(0)
        .alias(f"{o.lower()}_to_{d.lower()}_readmission_flag")
        for o in classes for d in classes
    ]
    return out.select(
        "source_system", "patient_id", "encounter_id", "discharge_date", "origin_class",
        flag("next_admit_ts_any").alias("readmitted_in_30days_flag"),
        *[flag(f"next_admit_ts_to_{c.lower()}").alias(f"readmit_30d_to_{c.lower()}") for c in classes],
        *pair_flags,
        "next_admit_ts_any",
        *[f"next_admit_ts_to_{c.lower()}" for c in classes],
    )


def latest_by_id(bronze: DataFrame, id_col: str = "id") -> DataFrame:
    """One Bronze row per ``id_col``: the one with the greatest (src_filename, src_row_number)."""
    cols = [c for c in bronze.columns if c != id_col]
    return bronze.groupBy(id_col).agg(
        F.max(F.struct("src_filename", "src_row_number", *[c for c in cols if c not in ("src_filename", "src_row_number")]))
        .alias("_r")
    ).select(id_col, "_r.*")


def dim_patient_readmission(csv_patients: DataFrame, fact: DataFrame) -> DataFrame:
    """Patients present in the readmission fact, with full name, normalized gender
    and birth-date parts."""
    p = latest_by_id(csv_patients).join(
        fact.select(F.col("patient_id").alias("id")).distinct(), "id", "left_semi")
    g = F.upper(F.trim(F.col("gender")))
    gender = (F.when(g.isin("M", "MALE"), "MALE").when(g.isin("F", "FEMALE"), "FEMALE")
              .when(g.isin("O", "OTHER"), "OTHER").when(g.isNull() | (g == ""), "UNKNOWN").otherwise(g))
    bd = date_iso10(F.col("birthdate"))
    return p.select(
        F.col("id").alias("patient_id"),
        F.concat_ws(" ", F.col("first"), F.col("last")).alias("full_name"),
        gender.alias("gender"),
        bd.alias("birth_date"),
        F.year(bd).alias("birth_year"), F.month(bd).alias("birth_month"), F.dayofmonth(bd).alias("birth_day"),
        F.date_format(bd, "yyyyMMdd").alias("birth_date_key"),
    )
