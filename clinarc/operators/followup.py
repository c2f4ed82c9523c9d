"""Gold: 48-hour post-discharge follow-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import hour_boundaries, month_start
from clinarc.operators.temporal import day_bucket_pairs, next_event

FOLLOW_UP_HOURS = 48


def followup_first_contact(notifs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each notification with the same patient's earliest contact at or after it
    (ties at that time: FOLLOW_UP first), its type and the hour boundaries elapsed."""
    first = F.struct(
        F.col("contact_ts").alias("ts"),
        F.when(F.col("contact_type") == "FOLLOW_UP", 0).otherwise(1).alias("rank"),
        F.col("contact_type").alias("type"),
    )
    n = notifs.select("mpi_id", "encounter_id", "notif_ts", "source_system")
    got = next_event(n, contacts, "mpi_id", "notif_ts", "contact_ts", {"_first": first}, strict=False)
    return got.select(
        "mpi_id", "encounter_id", "notif_ts", "source_system",
        F.col("_first.ts").alias("first_contact_ts"),
        F.col("_first.type").alias("first_contact_type"),
        hour_boundaries(F.col("notif_ts"), F.col("_first.ts")).alias("hours_to_contact"),
    )


def readmit_48h(enc: DataFrame, hours: int = FOLLOW_UP_HOURS) -> DataFrame:
    """Same-patient encounter pairs (a, b): b admitted after a's discharge within
    ``hours`` hour boundaries.  Identical encounter rows count once, and a pair
    is one row however many encounter rows share its identifying columns."""
    e = enc.distinct()
    a = e.where(F.col("discharge_ts").isNotNull())
    b = e.where(F.col("admit_ts").isNotNull())
    span = hours // 24 + 1
    cond = (F.col("b.admit_ts") > F.col("a.discharge_ts")) & (
        hour_boundaries(F.col("a.discharge_ts"), F.col("b.admit_ts")) <= hours)
    pairs = day_bucket_pairs(a, b, "mpi_id", "discharge_ts", "admit_ts", span, cond)
    return pairs.select(
        F.col("a.mpi_id").alias("mpi_id"), F.col("a.encounter_id").alias("encounter_id"),
        F.col("a.discharge_ts").alias("discharge_ts"), F.col("b.encounter_id").alias("readmit_encounter_id"),
        F.col("b.admit_ts").alias("readmit_admit_ts"),
    ).distinct()


def followup_kpi_encounter(first: DataFrame, readmits: DataFrame, hours: int = FOLLOW_UP_HOURS) -> DataFrame:
    """Per notification: contact within ``hours`` and readmission within ``hours`` flags."""
    keys = readmits.select(F.col("mpi_id").alias("_m"), F.col("encounter_id").alias("_e")).distinct()
    j = first.join(keys, (first["mpi_id"] == keys["_m"]) & (first["encounter_id"] == keys["_e"]), "left")
    return j.select(
        "mpi_id", "encounter_id", "notif_ts", "source_system", "first_contact_ts", "hours_to_contact",
        F.when(F.col("hours_to_contact").isNotNull() & (F.col("hours_to_contact") <= hours), 1).otherwise(0)
        .alias("followup_48h_flag"),
        F.when(F.col("_m").isNotNull(), 1).otherwise(0).alias("readmit_48h_flag"),
    )


def followup_recent(kpi: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """KPI rows with notif_ts in ``(as_of - days, as_of]``, newest first."""
    return kpi.where((F.col("notif_ts") > as_of - F.expr(f"INTERVAL {int(days)} DAYS"))
                     & (F.col("notif_ts") <= as_of)).orderBy(F.col("notif_ts").desc())


def _source_rank() -> Column:
    return F.when(F.col("source_system") == "CSV", 1).when(F.col("source_system") == "HL7", 2).otherwise(3)


def followup_kpi_monthly(kpi: DataFrame, enc_union: DataFrame) -> DataFrame:
    """Per month, provider, facility and payer: notifications, eligible ones (not
    readmitted), those followed up within 48 hours, and the percentage.

    An encounter known to several feeds takes its IDs from the first source that has
    it, and there from the row with the fewest IDs missing."""
    parties = ("provider_id", "facility_id", "payer_id")
    unknown = sum(F.col(c).isNull().cast("int") for c in parties)  # within a source, the most complete row
    enc = enc_union.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.min(F.struct(_source_rank().alias("r"), unknown.alias("u"), *parties)).alias("_e")
    ).select(F.col("encounter_id").alias("_eid"), "_e.provider_id", "_e.facility_id", "_e.payer_id")
    j = kpi.join(enc, kpi["encounter_id"] == enc["_eid"], "left")
    eligible = F.col("readmit_48h_flag") == 0
    agg = j.groupBy(month_start(F.col("notif_ts")).alias("kpi_month"), "provider_id", "facility_id", "payer_id").agg(
        F.count(F.lit(1)).alias("disch_notif_cnt"),
        F.count_if(eligible).alias("eligible_cnt"),
        F.count_if(eligible & (F.col("followup_48h_flag") == 1)).alias("followup_48h_cnt"),
    )
    return agg.withColumn(
        "followup_48h_pct",
        F.when(F.col("eligible_cnt") > 0, F.col("followup_48h_cnt") * 100.0 / F.col("eligible_cnt")).cast("double"),
    )
