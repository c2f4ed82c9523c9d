"""One refresh of the whole warehouse, from the landing zone to the Gold marts.

Each layer is built from the stored tables of the layer below, so raw text is parsed
once and a lost executor re-reads tables instead of repeating earlier layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import ccda, csv_bronze, hl7, quality
from clinarc.operators import medication_errors as me
from clinarc.plans import jobs
from clinarc.plans import queries as q
from clinarc.plans.feeds import Feeds, materialize
from clinarc.sources.sinks import write_table

# Where the jobs of a refresh store the tables that it reports.
SILVER = {
    "silver_patients": "silver/silver_patients",
    "silver_observations": "silver/silver_observations",
    "encounter_union": "silver/encounter_union",
    "medication_error_inputs": "silver/medication_error_inputs",
    "silver_encounters": "gold/readmission/silver_encounters",
    "discharge_notifications": "gold/followup/discharge_notifications",
    "post_discharge_contacts": "gold/followup/post_discharge_contacts",
    "silver_allergy": "gold/ade/silver_allergy",
    "immunization_union": "gold/immunization/immunization_union",
}
GOLD = {
    "readmission_batch": "gold/readmission/fact_readmission",
    "followup_batch": "gold/followup/followup_kpi_monthly",
    "ade_batch": "gold/ade/ade_rate_monthly",
    "immunization_batch": "gold/immunization/immunization_coverage",
    "medication_error_batch": "gold/medication_error/errors_per_1000_members",
    "kpi_scorecard": "gold/kpi_scorecard",
}


class StoredFeeds(Feeds):
    """The views of :class:`Feeds` over the Bronze tables that the batch jobs stored below ``bronze``."""

    def __init__(self, spark: SparkSession, root: str, bronze: str):
        super().__init__(spark, root)
        self._bronze = bronze

    def hl7_segment(self, segment: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._bronze}/hl7/segments/{segment.lower()}")

    def bronze(self, entity: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._bronze}/csv/bronze/{entity}")

    @cached_property
    def ccda_parsed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self._bronze}/ccda/_parsed")

    def ccda_domain(self, domain: str) -> DataFrame:
        stored = self.spark.read.parquet(f"{self._bronze}/ccda/domains/{domain}")
        return stored.select("file_name", "patient_id", "document_id", *ccda.DOMAIN_COLUMNS[domain])

    @cached_property
    def patient_lookup(self) -> DataFrame:
        # Nearly every Silver table joins it.
        return materialize(super().patient_lookup, "patient_lookup")


def warehouse_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store every Bronze, Silver and Gold table below ``out`` and report what each holds.

    A rerun replaces the tables; the crosswalks keep their ``created_at``.  Returns
    ``layer``, ``table_name`` and the counts of :func:`quality.stored_rows`, taken from
    the tables as stored; tables without rows have zeros."""
    bronze = f"{out}/bronze"
    jobs.hl7_batch_ingest(spark, root, f"{bronze}/hl7")
    jobs.ccda_batch_ingest(spark, root, f"{bronze}/ccda")
    jobs.csv_batch_ingest(spark, root, f"{bronze}/csv")

    f = StoredFeeds(spark, root, bronze)
    crosswalks = jobs.refresh_crosswalks(spark, root, f"{out}/silver", feeds=f)
    del crosswalks["patient_dim"]
    for name, path in crosswalks.items():
        setattr(f, name, spark.read.parquet(path).drop("created_at", "updated_at"))
    write_table(f.encounter_union, f"{out}/{SILVER['encounter_union']}")
    f.encounter_union = spark.read.parquet(f"{out}/{SILVER['encounter_union']}")
    write_table(f.silver_patients(q.latest_load_time(f)), f"{out}/{SILVER['silver_patients']}")
    write_table(q.observations_of(f), f"{out}/{SILVER['silver_observations']}")
    write_table(me.medication_error_inputs_long(q._med_inputs(f)), f"{out}/{SILVER['medication_error_inputs']}")
    jobs.kpi_scorecard(spark, root, f"{out}/gold", feeds=f)

    tables = {("BRONZE", f"hl7_{s.lower()}_segments"): f.hl7_segment(s) for s in hl7.SEGMENT_TYPES}
    tables |= {("BRONZE", f"ccda_{d}"): f.ccda_domain(d) for d in ccda.DOMAINS}
    tables |= {("BRONZE", f"csv_{e}"): f.bronze(e) for e in csv_bronze.ENTITY_COLUMNS}
    tables |= {("SILVER", name): getattr(f, name) for name in crosswalks}
    for layer, stored in (("SILVER", SILVER), ("GOLD", GOLD)):
        tables |= {(layer, name): spark.read.parquet(f"{out}/{path}") for name, path in stored.items()}
    counts = quality.stored_rows({name: rows.drop("created_at", "updated_at") for (_, name), rows in tables.items()})
    report = spark.createDataFrame(list(tables), "layer string, table_name string").join(F.broadcast(counts), "table_name", "left")
    write_table(report.select("layer", "table_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:])), f"{out}/report")
    return spark.read.parquet(f"{out}/report")
