"""Gold: medication-error incidents and monthly rates.

Three incident kinds — a drug whose text contains the patient's allergen, a
cancelled HL7 order, and a drug given despite a contraindicating diagnosis —
are unified, linked to the encounter around the incident, and counted per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import csv_ts, month_start
from clinarc.operators.allergy import strip_semantic_tags
from clinarc.operators.silver import resolve_mpi
from clinarc.operators.temporal import blocks_of_day, day_blocks, epoch_day, epoch_micros

ERROR_COLUMNS = ("error_id", "error_type", "patient_key", "incident_ts", "drug", "allergen", "reaction", "severity",
                 "provider_id", "rule_id")
LINK_HOURS = 48
# Copies of the (small, distinct) allergen side per patient, so one patient with
# a huge medication history is spread over this many join tasks.
DEFAULT_SALTS = 16


def _hash_text(*cols: Column) -> Column:
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def _latest_per_error(df: DataFrame, tie: list[Column] | None = None) -> DataFrame:
    """One row per error_id: the latest incident_ts (NULLs last), then ``tie``."""
    order = F.struct(F.col("incident_ts").isNull(), -epoch_micros(F.col("incident_ts")), *(tie or []),
                     *[F.col(c) for c in ERROR_COLUMNS if c not in ("error_id", "incident_ts")])
    return df.groupBy("error_id").agg(
        F.min_by(F.struct(*[c for c in ERROR_COLUMNS if c != "error_id"]), order).alias("_r")
    ).select("error_id", "_r.*").select(*ERROR_COLUMNS)


def medication_error_inputs(csv_meds: DataFrame, csv_allergies: DataFrame, csv_conditions: DataFrame,
                            enc_union: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Unified medications, allergies, diagnoses and encounters keyed by patient_key
    (the master patient ID of the source patient, else the source ID)."""
    meds = resolve_mpi(csv_meds, lookup, "CSV", "patient", out="patient_key").select(
        "patient_key", F.col("code").alias("med_code"), F.col("description").alias("med_code_or_text"),
        csv_ts(F.col("start")).alias("start_dt"))
    alls = resolve_mpi(csv_allergies, lookup, "CSV", "patient", out="patient_key").select(
        "patient_key", F.col("description").alias("allergen_term"), F.col("description1").alias("reaction"),
        F.col("severity1").alias("severity"), csv_ts(F.col("start")).alias("start_dt"))
    dx = resolve_mpi(csv_conditions, lookup, "CSV", "patient", out="patient_key").select("patient_key", "code")
    enc = enc_union.select(F.col("encounter_id").alias("encounter_key"), F.col("mpi_id").alias("patient_key"),
                           F.col("admit_ts").alias("admit_datetime"), F.col("discharge_ts").alias("discharge_datetime"))
    return {"medications": meds, "allergies": alls, "diagnoses": dx, "encounters": enc}


def medication_error_inputs_long(inputs: dict[str, DataFrame]) -> DataFrame:
    """The four unified inputs as one long table tagged by ``input_type``."""
    s = F.lit(None).cast("string")
    t = F.lit(None).cast("timestamp_ntz")
    m = inputs["medications"].select(F.lit("medication").alias("input_type"), "patient_key",
                                     F.coalesce("med_code_or_text", "med_code").alias("code_or_text"),
                                     s.alias("reaction"), s.alias("severity"), F.col("start_dt").alias("start_ts"),
                                     t.alias("end_ts"), s.alias("encounter_key"))
    a = inputs["allergies"].select(F.lit("allergy").alias("input_type"), "patient_key",
                                   F.col("allergen_term").alias("code_or_text"), "reaction", "severity",
                                   F.col("start_dt").alias("start_ts"), t.alias("end_ts"), s.alias("encounter_key"))
    d = inputs["diagnoses"].select(F.lit("diagnosis").alias("input_type"), "patient_key",
                                   F.col("code").alias("code_or_text"), s.alias("reaction"), s.alias("severity"),
                                   t.alias("start_ts"), t.alias("end_ts"), s.alias("encounter_key"))
    e = inputs["encounters"].select(F.lit("encounter").alias("input_type"), "patient_key", s.alias("code_or_text"),
                                    s.alias("reaction"), s.alias("severity"), F.col("admit_datetime").alias("start_ts"),
                                    F.col("discharge_datetime").alias("end_ts"), "encounter_key")
    return m.unionByName(a).unionByName(d).unionByName(e)


def drug_allergy_conflicts(inputs: dict[str, DataFrame], salts: int = DEFAULT_SALTS) -> DataFrame:
    """Medications whose lower-cased text contains one of the same patient's
    allergens (semantic tags removed; empty allergens never match).

    The join key is the patient; the allergen side is first reduced to distinct
    (patient, allergen row values) and copied ``salts`` times while each
    medication row picks one copy by hash, so a very hot patient is split over
    ``salts`` tasks and the contains test runs against that patient's allergens only."""
    meds = inputs["medications"].where(F.col("patient_key").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("med_code_or_text", "start_dt", "med_code"), F.lit(salts)))
    alls = (inputs["allergies"].where(F.col("patient_key").isNotNull())
            .withColumn("_term", strip_semantic_tags(F.col("allergen_term")))
            .where(F.col("_term").isNotNull() & (F.col("_term") != ""))
            .select("patient_key", "_term", "allergen_term", "reaction", "severity").distinct()
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    m, a = meds.alias("m"), alls.alias("a")
    j = m.join(a, (F.col("m.patient_key") == F.col("a.patient_key")) & (F.col("m._salt") == F.col("a._salt"))
               & F.lower(F.col("m.med_code_or_text")).contains(F.col("a._term")), "inner")
    rows = j.select(
        F.col("m.patient_key").alias("patient_key"), F.col("m.med_code_or_text").alias("drug"),
        F.col("a.allergen_term").alias("allergen"), F.col("a.reaction").alias("reaction"),
        F.col("a.severity").alias("severity"), F.col("m.start_dt").alias("incident_ts"),
    ).select(
        _hash_text(F.col("patient_key"), F.col("drug"), F.col("allergen"), F.col("reaction"), F.col("severity"))
        .alias("error_id"),
        F.lit("DRUG_ALLERGY_CONFLICT").alias("error_type"), "patient_key", "incident_ts", "drug", "allergen",
        "reaction", "severity", F.lit(None).cast("string").alias("provider_id"),
        F.lit(None).cast("long").alias("rule_id"),
    )
    return _latest_per_error(rows)


def cancelled_orders(obr: DataFrame, orc: DataFrame, lookup: DataFrame) -> DataFrame:
    """HL7 orders with result status X; time from OBR, else the latest ORC
    transaction of the same placer number, whose ordering provider is also taken."""
    o = orc.where(F.col("placer_order_number").isNotNull()).groupBy("placer_order_number").agg(
        F.max_by(F.struct("transaction_ts", "ordering_provider_id"),
                 F.struct(F.col("transaction_ts").isNotNull(), F.col("transaction_ts"), F.col("ordering_provider_id")))
        .alias("_o")
    ).select(F.col("placer_order_number").alias("_placer"), F.col("_o.transaction_ts").alias("_orc_ts"),
             F.col("_o.ordering_provider_id").alias("provider_id"))
    x = obr.where(F.col("result_status") == "X")
    x = x.join(o, x["placer_order_number"] == o["_placer"], "left")
    x = resolve_mpi(x, lookup, "HL7", "patient_id", out="patient_key")
    rows = x.select(
        F.md5(F.col("placer_order_number")).alias("error_id"), F.lit("CANCELLED_ORDER").alias("error_type"),
        "patient_key", F.coalesce(F.col("observation_ts"), F.col("_orc_ts")).alias("incident_ts"),
        F.col("service_text").alias("drug"), F.lit(None).cast("string").alias("allergen"),
        F.lit(None).cast("string").alias("reaction"), F.lit(None).cast("string").alias("severity"),
        "provider_id", F.lit(None).cast("long").alias("rule_id"),
    )
    return _latest_per_error(rows)


def contraindications(inputs: dict[str, DataFrame], rules: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Medications matching a rule's drug (equal code, or contained in the text)
    for a patient who has the rule's diagnosis.

    Only equi-joins: the patient's distinct diagnoses join the rules on the
    diagnosis code, giving the (patient, rule) pairs that can apply; medications
    then join those on the patient (salted, so one patient with a huge history is
    split) and keep the rows whose code or text matches the rule's drug."""
    r = rules.select("rule_id", F.col("drug_text_or_code").alias("_drug"), F.col("contra_dx_code").alias("_dx"))
    dx = inputs["diagnoses"].where(F.col("patient_key").isNotNull()).select(
        "patient_key", F.col("code").alias("_dx")).distinct()
    applicable = (dx.join(r, "_dx").select("patient_key", "rule_id", "_drug").distinct()
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    meds = inputs["medications"].where(F.col("patient_key").isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64("med_code_or_text", "start_dt", "med_code"), F.lit(salts)))
    m, a = meds.alias("m"), applicable.alias("a")
    drug_match = (F.col("m.med_code") == F.col("a._drug")) | F.lower(F.col("m.med_code_or_text")).contains(
        F.lower(F.col("a._drug")))
    hit = m.join(a, (F.col("m.patient_key") == F.col("a.patient_key")) & (F.col("m._salt") == F.col("a._salt"))
                 & drug_match, "inner")
    rows = hit.select(
        _hash_text(F.col("m.patient_key"), F.col("a.rule_id"), F.col("m.med_code_or_text")).alias("error_id"),
        F.lit("CONTRAINDICATION").alias("error_type"), F.col("m.patient_key").alias("patient_key"),
        F.col("m.start_dt").alias("incident_ts"), F.col("m.med_code_or_text").alias("drug"),
        F.lit(None).cast("string").alias("allergen"), F.lit(None).cast("string").alias("reaction"),
        F.lit(None).cast("string").alias("severity"), F.lit(None).cast("string").alias("provider_id"),
        F.col("a.rule_id").cast("long").alias("rule_id"),
    )
    return _latest_per_error(rows)


def medication_errors(*parts: DataFrame) -> DataFrame:
    """Union of the incident kinds; one row per error_id, the latest incident
    (NULLs last; then by error_type)."""
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return _latest_per_error(u, tie=[F.col("error_type")])


def errors_with_encounter(errors: DataFrame, enc_union: DataFrame, hours: int = LINK_HOURS) -> DataFrame:
    """Each error with the patient's encounter whose window
    ``[admit - hours, coalesce(discharge, admit) + hours]`` holds the incident,
    choosing the admit nearest the incident (ties: earlier admit, smaller ID).

    Windows are covered by aligned blocks of 1, 2, 4 ... days, and errors join on
    (patient, block) once per block size.  A hot patient is split over time, and
    even a window of thousands of years makes a few dozen rows."""
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    e = enc_union.where(F.col("admit_ts").isNotNull() & F.col("mpi_id").isNotNull()).select(
        F.col("mpi_id").alias("_pk"), F.col("encounter_id").alias("_eid"), F.col("admit_ts").alias("_admit"),
        (F.col("admit_ts") - span).alias("_lo"),
        (F.coalesce(F.col("discharge_ts"), F.col("admit_ts")) + span).alias("_hi"),
    ).where(F.col("_hi") >= F.col("_lo"))
    # Few patients have an error; only their encounters need blocks.
    e = e.join(errors.select(F.col("patient_key").alias("_pk")).distinct(), "_pk", "left_semi").distinct()
    e = e.withColumn("_block", F.explode(day_blocks(epoch_day(F.col("_lo")), epoch_day(F.col("_hi")))))
    err = errors.withColumn("_block", F.explode_outer(blocks_of_day(epoch_day(F.col("incident_ts")))))
    j = err.join(e, (err["patient_key"] == e["_pk"]) & (err["_block"] == e["_block"])
                 & (err["incident_ts"] >= e["_lo"]) & (err["incident_ts"] <= e["_hi"]), "left")
    dist = F.abs(epoch_micros(F.col("_admit")) - epoch_micros(F.col("incident_ts")))
    order = F.struct(F.col("_admit").isNull(), dist, epoch_micros(F.col("_admit")), F.col("_eid"))
    best = j.groupBy(*ERROR_COLUMNS).agg(
        F.min_by(F.struct(F.col("_eid").alias("encounter_id"), F.col("_admit").alias("admit_ts")), order).alias("_b"))
    return best.select(*ERROR_COLUMNS, "_b.encounter_id", "_b.admit_ts")


def errors_in_horizon(linked: DataFrame, as_of: Column, start: str = "2008-01-01 00:00:00") -> DataFrame:
    """Errors from ``start`` to ``as_of`` inclusive."""
    lo = F.lit(start).cast("timestamp_ntz")
    return linked.where((F.col("incident_ts") >= lo) & (F.col("incident_ts") <= as_of))


def errors_enriched(linked: DataFrame) -> DataFrame:
    """NULL severity, reaction and provider spelled out as UNKNOWN."""
    return linked.fillna("UNKNOWN", subset=["severity", "reaction", "provider_id"])


def errors_monthly(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("incident_ts").isNotNull()).groupBy(
        month_start(F.col("incident_ts")).alias("month")).agg(F.count(F.lit(1)).alias("error_count"))


def monthly_denominators(enc_union: DataFrame) -> DataFrame:
    """Distinct patients and distinct encounters admitted per month."""
    return enc_union.where(F.col("admit_ts").isNotNull()).groupBy(month_start(F.col("admit_ts")).alias("month")).agg(
        F.count_distinct("mpi_id").alias("members"), F.count_distinct("encounter_id").alias("encounters"))


def _per_1000(num: Column, den: Column) -> Column:
    return F.when(den > 0, num * 1000.0 / den).otherwise(F.lit(0.0)).cast("double")


def errors_per_1000_members(monthly: DataFrame, denominators: DataFrame) -> DataFrame:
    j = monthly.join(denominators, "month", "left")
    m = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    return j.select("month", "error_count", m.alias("members"),
                    _per_1000(F.col("error_count"), m).alias("errors_per_1000_members"))


def errors_per_1000_encounters(monthly: DataFrame, denominators: DataFrame) -> DataFrame:
    j = monthly.join(denominators, "month", "left")
    n = F.coalesce(F.col("encounters"), F.lit(0)).cast("long")
    return j.select("month", "error_count", n.alias("encounters"),
                    _per_1000(F.col("error_count"), n).alias("errors_per_1000_encounters"))
