"""Lazy, shared building blocks over one landing zone.

:class:`Feeds` turns the landing tables below a root folder into the Bronze and
Silver DataFrames that the marts read.  Every property is a lazy DataFrame
built once per object, so a query that needs the same input twice gets one
logical subtree and Spark can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import ccda, csv_bronze, hl7, silver
from clinarc.session import remove_at_exit, scratch_path
from clinarc.sources.landing import load_raw


def materialize(df: DataFrame, name: str = "stage", sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder below the shared checkpoint
    folder and read it from there.

    Used for the shared Bronze intermediates (HL7 message lines and segments,
    the C-CDA parse) that many downstream branches read: the expensive work runs
    once, a lost executor later re-reads the stored table instead of recomputing
    from raw text, and downstream plans start from a plain scan.  Without
    ``spark.checkpoint.dir`` the plan stays lazy.  The folder goes when the
    session's JVM ends."""
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None):
        return df
    path = scratch_path(spark, name)
    (df.sortWithinPartitions(*sort_within) if sort_within else df).write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


class Feeds:
    """Bronze and Silver views of the landing tables at ``root``.

    ``root`` holds ``hl7_lines``, ``ccda_documents``, ``csv_lines``,
    ``csv_master_lines``, ``allergen_lookup`` and ``contra_rules``.  Any of the
    raw inputs can be replaced with an already-loaded DataFrame (for instance a
    streaming micro-batch) through ``overrides``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        # Segment tables project dozens of aliased columns from one split line;
        # constraint propagation would re-derive predicates through every alias
        # of every join above them, which costs seconds of planning per query
        # and infers nothing useful here.
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._segments: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return load_raw(self.spark, self.root, name)

    # ------------------------------------------------------------ HL7
    @cached_property
    def hl7_message_lines(self) -> DataFrame:
        # Sorted by segment type inside each file, so every segment table's scan
        # skips the row groups of other segment types via Parquet statistics.
        return materialize(hl7.hl7_message_lines(self.raw("hl7_lines")), "hl7_message_lines",
                           sort_within=["segment_type", "filename", "file_row_number"])

    @cached_property
    def hl7_patients(self) -> DataFrame:
        return hl7.hl7_message_patients(self.hl7_message_lines)

    def hl7_segment(self, segment: str) -> DataFrame:
        """One segment table over the stored message lines (built once per object)."""
        if segment not in self._segments:
            self._segments[segment] = hl7.hl7_segments(self.hl7_message_lines, segment, self.hl7_patients)
        return self._segments[segment]

    @cached_property
    def pid(self) -> DataFrame:
        return self.hl7_segment("PID")

    @cached_property
    def pv1(self) -> DataFrame:
        return self.hl7_segment("PV1")

    @cached_property
    def evn(self) -> DataFrame:
        return self.hl7_segment("EVN")

    @cached_property
    def in1(self) -> DataFrame:
        return self.hl7_segment("IN1")

    @cached_property
    def al1(self) -> DataFrame:
        return self.hl7_segment("AL1")

    # ------------------------------------------------------------ CSV
    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.raw("csv_lines").unionByName(self.raw("csv_master_lines"))

    def bronze(self, entity: str) -> DataFrame:
        """Bronze rows of one CSV entity (master entities come from the master extract)."""
        src = self.raw("csv_master_lines") if entity in ("organizations", "providers", "payers") else self.raw("csv_lines")
        return csv_bronze.csv_to_bronze(src, entity)

    # ------------------------------------------------------------ C-CDA
    @cached_property
    def ccda_parsed(self) -> DataFrame:
        return materialize(ccda.ccda_parse_documents(self.raw("ccda_documents")), "ccda_parsed")

    def ccda_domain(self, domain: str) -> DataFrame:
        return ccda.ccda_domain(self.ccda_parsed, domain)

    @cached_property
    def ccda_people(self) -> DataFrame:
        return ccda.ccda_demographics(self.ccda_parsed, with_patient_id=True)

    # ------------------------------------------------------------ identity
    @cached_property
    def patient_crosswalk(self) -> DataFrame:
        recs = silver.patient_records(self.bronze("patients"), self.pid, self.ccda_people)
        return silver.patient_crosswalk(recs)

    @cached_property
    def patient_lookup(self) -> DataFrame:
        return silver.patient_lookup(self.patient_crosswalk)

    @cached_property
    def provider_crosswalk(self) -> DataFrame:
        return silver.provider_crosswalk(self.pv1, self.bronze("providers"))

    @cached_property
    def facility_crosswalk(self) -> DataFrame:
        return silver.facility_crosswalk(self.pv1, self.bronze("organizations"))

    @cached_property
    def payer_crosswalk(self) -> DataFrame:
        return silver.payer_crosswalk(self.in1, self.bronze("payers"))

    # ------------------------------------------------------------ Silver
    @cached_property
    def silver_encounters(self) -> DataFrame:
        return silver.silver_encounters(self.bronze("encounters"), self.pv1, self.ccda_domain("encounters"))

    @cached_property
    def encounter_union(self) -> DataFrame:
        return silver.encounter_union(
            self.bronze("encounters"), self.pv1, self.in1, self.ccda_domain("encounters"), self.patient_lookup,
            self.provider_crosswalk, self.facility_crosswalk, self.payer_crosswalk,
        )

    @cached_property
    def discharge_notifications(self) -> DataFrame:
        return silver.discharge_notifications(self.evn, self.pv1, self.ccda_domain("plan_of_care"),
                                              self.patient_lookup)

    @cached_property
    def post_discharge_contacts(self) -> DataFrame:
        return silver.post_discharge_contacts(self.bronze("careplans"), self.patient_lookup)

    def silver_patients(self, now) -> DataFrame:
        return silver.silver_patients(self.bronze("patients"), self.pid, self.ccda_people, F.lit(now))


def _stored(name: str) -> cached_property:
    return cached_property(lambda feeds: materialize(getattr(super(SharedFeeds, feeds), name), name))


class SharedFeeds(Feeds):
    """:class:`Feeds` for a job that builds many tables: what several of them read is stored at
    first use, so each input is computed once and not again for every table."""

    hl7_patients = _stored("hl7_patients")
    patient_lookup = _stored("patient_lookup")
    provider_crosswalk = _stored("provider_crosswalk")
    facility_crosswalk = _stored("facility_crosswalk")
    payer_crosswalk = _stored("payer_crosswalk")
    encounter_union = _stored("encounter_union")

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        super().__init__(spark, root, overrides)
        self._entities: dict[str, DataFrame] = {}

    def hl7_segment(self, segment: str) -> DataFrame:
        if segment not in self._segments:
            self._segments[segment] = materialize(super().hl7_segment(segment), f"hl7_{segment.lower()}")
        return self._segments[segment]

    def bronze(self, entity: str) -> DataFrame:
        if entity not in self._entities:
            self._entities[entity] = materialize(super().bronze(entity), f"csv_{entity}")
        return self._entities[entity]
