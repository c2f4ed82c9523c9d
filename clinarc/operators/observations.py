"""Silver observations: laboratory results and vital signs of the three feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import blank_to_null, csv_ts
from clinarc.operators.silver import resolve_mpi

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def observation_times(obx: DataFrame, obr: DataFrame) -> DataFrame:
    """``obx`` with missing times taken from the nearest request line above in the same message.

    A line outside any message keeps its missing time."""
    request = F.struct("file_row_number", "observation_ts")
    results = obx.withColumn("_request", F.lit(None).cast("struct<file_row_number:bigint,observation_ts:timestamp_ntz>"))
    requests = obr.where(F.col("message_id").isNotNull()).select("filename", "message_id", "file_row_number", request.alias("_request"))
    above = Window.partitionBy("filename", "message_id").orderBy("file_row_number").rangeBetween(Window.unboundedPreceding, -1)
    both = results.where("message_id is not null").unionByName(requests, allowMissingColumns=True)
    timed = both.withColumn("_above", F.max("_request").over(above)).where(F.col("_request").isNull())
    timed = timed.withColumn("observation_ts", F.coalesce("observation_ts", "_above.observation_ts")).select(obx.columns)
    return timed.unionByName(obx.where("message_id is null"))


def silver_observations(csv_observations: DataFrame, obx: DataFrame, obr: DataFrame, ccda_results: DataFrame,
                        ccda_vitals: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per distinct observation by master patient ID.

    ``value`` keeps the text as sent; ``value_num`` is set only when all of it is a
    plain number, so "<5" or "1e3" never turn into a wrong figure."""

    def shape(rows: DataFrame, feed: str, ts: Column, code: str, text: str, value: str, unit: str) -> DataFrame:
        def clean(name: str) -> Column:
            return blank_to_null(F.trim(F.col(name)))

        return rows.select(
            "mpi_id", F.lit(feed).alias("source_system"), ts.alias("observed_ts"), clean(code).alias("code"),
            clean(text).alias("description"), clean(value).alias("value"),
            F.when(clean(value).rlike(PLAIN_NUMBER), clean(value).try_cast("double")).alias("value_num"),
            clean(unit).alias("unit"))

    csv = shape(resolve_mpi(csv_observations, lookup, "CSV", "patient"), "CSV", csv_ts("date"),
                "code", "description", "value", "units")
    hl7 = shape(resolve_mpi(observation_times(obx, obr), lookup, "HL7", "patient_id"), "HL7", F.col("observation_ts"),
                "observation_code", "observation_text", "observation_value", "units_code")
    documents = ccda_results.unionByName(ccda_vitals, allowMissingColumns=True)
    cda = shape(resolve_mpi(documents, lookup, "CCDA", "patient_id"), "CCDA", F.col("start_iso"),
                "code", "description", "value", "unit")
    return csv.unionByName(hl7).unionByName(cda).distinct()
