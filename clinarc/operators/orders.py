"""Laboratory orders followed from request to result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import blank_to_null
from clinarc.operators.silver import resolve_mpi
from clinarc.operators.temporal import epoch_micros

_FINDING = ("observation_code", "observation_ts", "observation_value", "abnormal_flags")


def order_findings(obr: DataFrame, obx: DataFrame) -> DataFrame:
    """Distinct findings by ``placer_order_number``: each belongs to the nearest request line above in its message."""
    place = ("filename", "message_id", "file_row_number")
    requests = obr.select(*place, F.struct("file_row_number", F.trim("placer_order_number").alias("number")).alias("_request"))
    above = Window.partitionBy("filename", "message_id").orderBy("file_row_number").rangeBetween(Window.unboundedPreceding, -1)
    lines = obx.select(*place, *_FINDING, F.lit(True).alias("_finding")).unionByName(requests, allowMissingColumns=True)
    return lines.where("message_id is not null").withColumn("_above", F.max("_request").over(above)).where("_finding").select(
        F.col("_above.number").alias("placer_order_number"), *_FINDING).where("placer_order_number != ''").distinct()


def order_turnaround(orc: DataFrame, obr: DataFrame, obx: DataFrame, messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per order number of the order and request segments.

    Request lines of ORU messages are its results.  Messages sent again change nothing: times
    are the earliest, and equal findings of an order count once."""
    oru = messages.where(F.col("message_type").startswith("ORU")).select("filename", "message_id")
    results = obr.join(oru, ["filename", "message_id"], "left_semi")
    findings = order_findings(results, obx.join(oru, ["filename", "message_id"], "left_semi")).groupBy("placer_order_number").agg(
        F.min("observation_ts").alias("first_result_ts"), F.count("*").alias("findings"),
        F.count_if(~F.coalesce(F.trim("abnormal_flags"), F.lit("")).isin("", "N")).alias("abnormal"))

    number, none = F.trim("placer_order_number").alias("placer_order_number"), F.lit(None)
    requested = orc.select(
        number, "patient_id", none.cast("string").alias("service_code"), F.when(F.col("order_control") == "NW", F.col("transaction_ts")).alias("ordered_ts"),
        (F.col("order_control") == "CA").alias("cancelled"), F.lit(False).alias("resulted"))
    served = obr.join(oru.withColumn("_oru", F.lit(True)), ["filename", "message_id"], "left").select(
        number, "patient_id", blank_to_null(F.trim("service_code")).alias("service_code"), none.cast("timestamp_ntz").alias("ordered_ts"),
        (F.col("result_status") == "X").alias("cancelled"), F.col("_oru").isNotNull().alias("resulted"))
    lines = resolve_mpi(requested.unionByName(served).where("placer_order_number != ''"), lookup, "HL7", "patient_id")
    orders = lines.groupBy("placer_order_number").agg(
        *[F.min(c).alias(c) for c in ("mpi_id", "service_code", "ordered_ts")], F.max("cancelled").alias("_cancelled"), F.max("resulted").alias("_resulted"))
    hours = (epoch_micros(F.col("first_result_ts")) - epoch_micros(F.col("ordered_ts"))) / 3_600_000_000
    return orders.join(findings, "placer_order_number", "left").select(
        "placer_order_number", "mpi_id", "service_code", "ordered_ts", "first_result_ts", hours.alias("hours_to_result"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("findings", "abnormal")],
        F.when(F.col("_cancelled"), "CANCELLED").when(F.col("_resulted"), "RESULTED").otherwise("OPEN").alias("status"))
