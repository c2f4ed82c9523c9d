"""One table of the five KPI families by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import month_start


def patients_so_far(events: DataFrame) -> DataFrame:
    """Per segment and month with an event: distinct patients up to that month's end.

    Each patient counts in the month first seen, so a running sum over months is enough."""
    first = events.groupBy("segment", "patient_id").agg(F.min("month").alias("month"))
    new = first.groupBy("segment", "month").agg(F.count("patient_id").alias("new"))
    so_far = Window.partitionBy("segment").orderBy("month")
    months = events.select("segment", "month").distinct().join(new, ["segment", "month"], "left")
    return months.select("segment", "month", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("patients"))


def kpi_scorecard(readmissions: DataFrame, followup_monthly: DataFrame, ade_monthly: DataFrame,
                  errors_monthly: DataFrame, immunizations: DataFrame) -> DataFrame:
    """One row per KPI, month and segment with its rate.

    Rates are per 100, medication errors per 1,000 patients.  Immunization has one
    segment per vaccine group; the others have the empty segment."""

    def family(rows: DataFrame, kpi: str, month: Column, numerator: Column, denominator: Column) -> DataFrame:
        totals = rows.where(month.isNotNull()).groupBy(month.cast("date").alias("month")).agg(
            F.sum(numerator).alias("numerator"), F.sum(denominator).alias("denominator"))
        return totals.select(F.lit(kpi).alias("kpi"), "month", F.lit("").alias("segment"), "numerator", "denominator")

    events = immunizations.where(F.col("imm_date").isNotNull()).select(
        "patient_id", month_start("imm_date").alias("month"), F.col("clinical_group").alias("segment"))
    everyone = patients_so_far(events.withColumn("segment", F.lit(""))).select("month", F.col("patients").alias("denominator"))
    immunized = patients_so_far(events).withColumnRenamed("patients", "numerator").join(everyone, "month").select(
        F.lit("IMMUNIZATION").alias("kpi"), "month", "segment", "numerator", "denominator")
    rows = (
        family(readmissions, "READMISSION_30D", month_start("discharge_date"),
               (F.col("readmitted_in_30days_flag") == 1).cast("long"), F.lit(1))
        .unionByName(family(followup_monthly, "FOLLOWUP_48H", F.col("kpi_month"), F.col("followup_48h_cnt"), F.col("eligible_cnt")))
        .unionByName(family(ade_monthly, "ADE", F.col("period_month"), F.col("ade_events_drug"), F.col("members_obs")))
        .unionByName(family(errors_monthly, "MEDICATION_ERROR", F.col("month"), F.col("error_count"), F.col("members")))
        .unionByName(immunized)
    )
    numerator, denominator = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("numerator", "denominator"))
    per = F.when(F.col("kpi") == "MEDICATION_ERROR", 1000.0).otherwise(100.0)
    return rows.select("kpi", "month", "segment", numerator.alias("numerator"), denominator.alias("denominator"),
                       F.when(denominator != 0, numerator / denominator * per).alias("rate"))
