"""Published tables, one function per table: ``f(spark, root) -> DataFrame``.

``root`` is the landing zone (see :class:`clinarc.plans.feeds.Feeds`).  Each
function builds its lazy plan from the raw landing tables; nothing is
collected.  Functions that take a reference time (``as_of``) default to the
latest load time found in the landing data, so results follow the data and
never the wall clock.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import allergy, ccda, csv_bronze, followup, hl7, observations, orders, readmission, silver
from clinarc.operators import medication_errors as me
from clinarc.plans.feeds import Feeds, materialize
from clinarc.sources.landing import stream_source


def latest_load_time(feeds: Feeds) -> dt.datetime:
    """The latest load_ts of the HL7 and C-CDA landing tables (one scalar)."""
    h = feeds.raw("hl7_lines").agg(F.max("load_ts").alias("t"))
    c = feeds.raw("ccda_documents").agg(F.max("load_ts").alias("t"))
    return h.unionByName(c).agg(F.max("t")).first()[0]


def _as_of(feeds: Feeds, as_of):
    return F.lit(as_of if as_of is not None else latest_load_time(feeds)).cast("timestamp_ntz")


# ------------------------------------------------------------------ HL7


def hl7_message_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw HL7 line with its segment type and message control ID."""
    return Feeds(spark, root).hl7_message_lines


def hl7_message_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per (file, message): type, time, segment count, patient, load time."""
    return hl7.hl7_message_index(Feeds(spark, root).hl7_message_lines)


def _segment(name: str):
    def q(spark: SparkSession, root: str) -> DataFrame:
        return Feeds(spark, root).hl7_segment(name)

    q.__name__ = f"hl7_{name.lower()}_segments"
    q.__doc__ = f"{name} segments as a table, with the message's patient ID."
    return q


hl7_pid_segments = _segment("PID")
hl7_evn_segments = _segment("EVN")
hl7_al1_segments = _segment("AL1")
hl7_pv1_segments = _segment("PV1")
hl7_in1_segments = _segment("IN1")
hl7_gt1_segments = _segment("GT1")
hl7_dg1_segments = _segment("DG1")
hl7_orc_segments = _segment("ORC")
hl7_obr_segments = _segment("OBR")
hl7_obx_segments = _segment("OBX")
hl7_nte_segments = _segment("NTE")


# ------------------------------------------------------------------ C-CDA


def ccda_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed C-CDA file: status, reason, domain counts, IDs."""
    return ccda.ccda_manifest(Feeds(spark, root).ccda_parsed)


def ccda_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed document's patient and document identifiers, with the rule that chose the patient ID."""
    return ccda.ccda_identifiers(Feeds(spark, root).ccda_parsed)


def ccda_sections(spark: SparkSession, root: str) -> DataFrame:
    """Every structuredBody section of every parsed document, numbered in document order."""
    return ccda.ccda_sections(Feeds(spark, root).ccda_parsed)


def ccda_demographics(spark: SparkSession, root: str) -> DataFrame:
    """One patientRole demographics row per parsed document."""
    return ccda.ccda_demographics(Feeds(spark, root).ccda_parsed)


def ccda_narrative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of each section's first narrative table, with its headers."""
    return ccda.ccda_narrative_rows(Feeds(spark, root).ccda_parsed)


def _domain(name: str):
    def q(spark: SparkSession, root: str) -> DataFrame:
        return Feeds(spark, root).ccda_domain(name)

    q.__name__ = f"ccda_{name}"
    q.__doc__ = f"C-CDA {name.replace('_', ' ')} rows stamped with file, patient and document IDs."
    return q


ccda_medications = _domain("medications")
ccda_results = _domain("results")
ccda_problems = _domain("problems")
ccda_procedures = _domain("procedures")
ccda_encounters = _domain("encounters")
ccda_vitals = _domain("vitals")
ccda_immunizations = _domain("immunizations")
ccda_functional_status = _domain("functional_status")
ccda_allergies = _domain("allergies")
ccda_plan_of_care = _domain("plan_of_care")
ccda_social_history = _domain("social_history")


# ------------------------------------------------------------------ CSV


def csv_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV file: entity, header width, data rows, short and long rows."""
    return csv_bronze.csv_file_report(Feeds(spark, root).csv_lines)


def declared_format_read(spark: SparkSession, root: str) -> DataFrame:
    """Typed care plans read through the declared-format CSV reader.

    The care-plan lines of the CSV extract are the file content; the reader
    applies the header, quoting and trimming rules and a fixed typed schema."""
    from clinarc.sources.formats import read_lines_as_format

    return read_lines_as_format(Feeds(spark, root).raw("csv_lines"), "careplans")


# ------------------------------------------------------------------ Silver


def patient_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Master patient index over CSV, HL7 and C-CDA by name, birth date and sex."""
    return Feeds(spark, root).patient_crosswalk


def patient_dim(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension keyed by master patient ID, with CSV gender, city and state."""
    f = Feeds(spark, root)
    return silver.patient_dim(f.patient_crosswalk, f.bronze("patients"))


def provider_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """One master provider ID per upper-cased name across CSV and HL7."""
    return Feeds(spark, root).provider_crosswalk


def facility_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """One master facility ID per upper-cased name across CSV and HL7."""
    return Feeds(spark, root).facility_crosswalk


def payer_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """One master payer ID per upper-cased name across CSV and HL7."""
    return Feeds(spark, root).payer_crosswalk


def silver_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters of the three feeds in one shape, tagged by source."""
    return Feeds(spark, root).silver_encounters


def silver_observations(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory results and vital signs of the three feeds by master patient ID."""
    return observations_of(Feeds(spark, root))


def observations_of(f: Feeds) -> DataFrame:
    """Laboratory results and vital signs over already opened feeds."""
    return observations.silver_observations(f.bronze("observations"), f.hl7_segment("OBX"), f.hl7_segment("OBR"),
                                            f.ccda_domain("results"), f.ccda_domain("vitals"), f.patient_lookup)


def order_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Every laboratory order with its status, hours to the first result and abnormal findings."""
    f = Feeds(spark, root)
    return orders.order_turnaround(f.hl7_segment("ORC"), f.hl7_segment("OBR"), f.hl7_segment("OBX"),
                                   hl7.hl7_message_index(f.hl7_message_lines), f.patient_lookup)


def encounter_classes(spark: SparkSession, root: str) -> DataFrame:
    """Silver encounters with normalized class and length of stay in days."""
    return readmission.encounter_classes(Feeds(spark, root).silver_encounters)


def encounter_union(spark: SparkSession, root: str) -> DataFrame:
    """Encounters keyed by master patient ID with facility, provider and payer IDs."""
    return Feeds(spark, root).encounter_union


def discharge_notifications(spark: SparkSession, root: str) -> DataFrame:
    """HL7 discharge events and C-CDA plan-of-care starts by master patient ID."""
    return Feeds(spark, root).discharge_notifications


def post_discharge_contacts(spark: SparkSession, root: str) -> DataFrame:
    """CSV care-plan starts as contacts, classified follow-up or other."""
    return Feeds(spark, root).post_discharge_contacts


def silver_patients(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Patients of the three feeds in the 31-column Silver shape, stamped ``now``."""
    f = Feeds(spark, root)
    return f.silver_patients(now if now is not None else latest_load_time(f))


def medication_error_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Unified medications, allergies, diagnoses and encounters keyed by patient."""
    f = Feeds(spark, root)
    return me.medication_error_inputs_long(_med_inputs(f))


def _med_inputs(f: Feeds) -> dict[str, DataFrame]:
    return me.medication_error_inputs(f.bronze("medications"), f.bronze("allergies"), f.bronze("conditions"),
                                      f.encounter_union, f.patient_lookup)


# ------------------------------------------------------------------ readmission


def readmission_fact(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission fact for every discharged encounter of known class."""
    return readmission.fact_readmission(Feeds(spark, root).silver_encounters)


def dim_patient_readmission(spark: SparkSession, root: str) -> DataFrame:
    """CSV patients present in the readmission fact, with normalized gender and birth parts."""
    f = Feeds(spark, root)
    return readmission.dim_patient_readmission(f.bronze("patients"), readmission.fact_readmission(f.silver_encounters))


# ------------------------------------------------------------------ follow-up


def _first_contact(f: Feeds) -> DataFrame:
    return followup.followup_first_contact(f.discharge_notifications, f.post_discharge_contacts)


def _kpi(f: Feeds) -> DataFrame:
    return followup.followup_kpi_encounter(_first_contact(f), followup.readmit_48h(f.encounter_union))


def followup_first_contact(spark: SparkSession, root: str) -> DataFrame:
    """Each discharge notification with the patient's first contact at or after it."""
    return _first_contact(Feeds(spark, root))


def readmit_48h(spark: SparkSession, root: str) -> DataFrame:
    """Same-patient encounter pairs readmitted within 48 hour boundaries."""
    return followup.readmit_48h(Feeds(spark, root).encounter_union)


def followup_kpi_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Per notification: followed up within 48 hours, readmitted within 48 hours."""
    return _kpi(Feeds(spark, root))


def followup_recent(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """KPI rows of the 30 days up to ``as_of``; by default up to the newest
    notification, so the view always shows the latest month of data."""
    f = Feeds(spark, root)
    kpi = _kpi(f)
    if as_of is None:
        as_of = kpi.agg(F.max("notif_ts")).first()[0]
    return followup.followup_recent(kpi, F.lit(as_of).cast("timestamp_ntz"))


def followup_kpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 48-hour follow-up share by provider, facility and payer."""
    f = Feeds(spark, root)
    return followup.followup_kpi_monthly(_kpi(f), f.encounter_union)


# ------------------------------------------------------------------ allergy / ADE


def _canonical(f: Feeds) -> DataFrame:
    return allergy.allergy_canonical(f.al1, f.bronze("allergies"), f.ccda_domain("allergies"), f.patient_lookup)


def _silver_allergy(f: Feeds) -> DataFrame:
    c = _canonical(f)
    return allergy.silver_allergy(allergy.allergy_normalize(c), c)


def _ade_events(f: Feeds) -> DataFrame:
    return allergy.ade_events(_silver_allergy(f))


def allergy_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Allergy records of the three feeds in one shape with master patient ID."""
    return _canonical(Feeds(spark, root))


def allergy_normalize(spark: SparkSession, root: str) -> DataFrame:
    """HL7 and CSV allergies with standard display, group, category and severity buckets."""
    return allergy.allergy_normalize(_canonical(Feeds(spark, root)))


def silver_allergy(spark: SparkSession, root: str) -> DataFrame:
    """Silver allergy: one row per patient, code, time and source."""
    return _silver_allergy(Feeds(spark, root))


def silver_adr_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Dated Silver allergy rows that look like adverse drug reactions."""
    return allergy.silver_adr_proxy(_silver_allergy(Feeds(spark, root)))


def allergen_standardize(spark: SparkSession, root: str) -> DataFrame:
    """HL7 allergen text mapped through the lookup, then prefix rules, then a default."""
    f = Feeds(spark, root)
    return allergy.allergen_standardize(f.al1, f.raw("allergen_lookup"))


def ade_events(spark: SparkSession, root: str) -> DataFrame:
    """Dated allergy rows with severity bucket, agent and drug flag, one per patient, day and agent."""
    return _ade_events(Feeds(spark, root))


def ade_drug_events(spark: SparkSession, root: str) -> DataFrame:
    """Adverse drug events only."""
    return allergy.ade_drug_events(_ade_events(Feeds(spark, root)))


def ade_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct agents (drug, all) and distinct observed patients."""
    f = Feeds(spark, root)
    sa = _silver_allergy(f)
    return allergy.ade_monthly(allergy.ade_events(sa), sa)


def ade_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ADE rates per 100 observed patients."""
    return allergy.ade_rate_monthly(ade_monthly(spark, root))


def ade_patient_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per patient: drug-event dates, totals by severity, agents, days since last."""
    f = Feeds(spark, root)
    return allergy.ade_patient_history(allergy.ade_drug_events(_ade_events(f)), _as_of(f, as_of))


def ade_patient_month(spark: SparkSession, root: str) -> DataFrame:
    """Per patient and month: drug, all and per-severity event counts."""
    return allergy.ade_patient_month(_ade_events(Feeds(spark, root)))


def ade_top_agents(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent drug-event agents, ranked."""
    return allergy.ade_top_agents(allergy.ade_drug_events(_ade_events(Feeds(spark, root))))


def ade_patient_top_agents(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's five most frequent drug-event agents, ranked."""
    return allergy.ade_patient_top_agents(allergy.ade_drug_events(_ade_events(Feeds(spark, root))))


def ade_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Adverse events per month and source feed."""
    return allergy.ade_source_mix(_ade_events(Feeds(spark, root)))


def ade_severity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Adverse events per month and severity bucket."""
    return allergy.ade_severity_mix(_ade_events(Feeds(spark, root)))


def ade_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Patient ADE history with the last month's rates and top agents."""
    f = Feeds(spark, root)
    sa = _silver_allergy(f)
    ev = allergy.ade_events(sa)
    drug = allergy.ade_drug_events(ev)
    history = allergy.ade_patient_history(drug, _as_of(f, as_of))
    rates = allergy.ade_rate_monthly(allergy.ade_monthly(ev, sa))
    return allergy.ade_summary(history, rates, allergy.ade_patient_top_agents(drug))


# ------------------------------------------------------------------ immunization


# ------------------------------------------------------------------ medication errors


def _errors(f: Feeds) -> DataFrame:
    inputs = _med_inputs(f)
    return me.medication_errors(
        me.drug_allergy_conflicts(inputs),
        me.cancelled_orders(f.hl7_segment("OBR"), f.hl7_segment("ORC"), f.patient_lookup),
        me.contraindications(inputs, f.raw("contra_rules")),
    )


def _linked(f: Feeds) -> DataFrame:
    return me.errors_with_encounter(materialize(_errors(f), "medication_errors"), f.encounter_union)


def drug_allergy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Medications whose text contains an allergen of the same patient."""
    return me.drug_allergy_conflicts(_med_inputs(Feeds(spark, root)))


def cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled HL7 orders as medication-error incidents."""
    f = Feeds(spark, root)
    return me.cancelled_orders(f.hl7_segment("OBR"), f.hl7_segment("ORC"), f.patient_lookup)


def contraindications(spark: SparkSession, root: str) -> DataFrame:
    """Medications given despite a contraindicating diagnosis."""
    f = Feeds(spark, root)
    return me.contraindications(_med_inputs(f), f.raw("contra_rules"))


def medication_errors(spark: SparkSession, root: str) -> DataFrame:
    """All medication-error incidents, one per error ID."""
    return _errors(Feeds(spark, root))


def errors_with_encounter(spark: SparkSession, root: str) -> DataFrame:
    """Each error with the patient's encounter around the incident time."""
    return _linked(Feeds(spark, root))


def errors_in_horizon(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Errors from 2008-01-01 up to ``as_of``."""
    f = Feeds(spark, root)
    return me.errors_in_horizon(_linked(f), _as_of(f, as_of))


def errors_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Errors with unknown severity, reaction and provider spelled out."""
    return me.errors_enriched(_linked(Feeds(spark, root)))


def errors_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Medication errors per month."""
    return me.errors_monthly(me.errors_enriched(_linked(Feeds(spark, root))))


def monthly_denominators(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients and encounters admitted per month."""
    return me.monthly_denominators(Feeds(spark, root).encounter_union)


def errors_per_1000_members(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors per 1,000 admitted patients."""
    f = Feeds(spark, root)
    return me.errors_per_1000_members(me.errors_monthly(me.errors_enriched(_linked(f))),
                                      me.monthly_denominators(f.encounter_union))


def errors_per_1000_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors per 1,000 admitted encounters."""
    f = Feeds(spark, root)
    return me.errors_per_1000_encounters(me.errors_monthly(me.errors_enriched(_linked(f))),
                                         me.monthly_denominators(f.encounter_union))


# ------------------------------------------------------------------ data quality


# ------------------------------------------------------------------ jobs and streams
# These run a job or a stream end to end in a fresh folder below the session's
# spark.checkpoint.dir and return the job's headline table read back.


def _run_dir(spark: SparkSession, name: str) -> str:
    from clinarc.session import scratch_path

    return scratch_path(spark, name)


def hl7_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land HL7 lines: message index (returned), segment tables, quarantine."""
    from clinarc.plans import jobs

    return jobs.hl7_batch_ingest(spark, root, _run_dir(spark, "hl7_batch_ingest"))


def ccda_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land C-CDA documents: eleven domain tables, then the manifest (returned)."""
    from clinarc.plans import jobs

    return jobs.ccda_batch_ingest(spark, root, _run_dir(spark, "ccda_batch_ingest"))


def csv_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land CSV extracts: one Bronze table per entity, plus the file report (returned)."""
    from clinarc.plans import jobs

    return jobs.csv_batch_ingest(spark, root, _run_dir(spark, "csv_batch_ingest"))


def csv_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed tables of all CSV entities; returns filled and failed cells per column."""
    from clinarc.plans import jobs

    return jobs.csv_typed_tables(spark, root, _run_dir(spark, "csv_typed_tables"))


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The five KPI families by month in one table."""
    from clinarc.plans import jobs

    return jobs.kpi_scorecard(spark, root, _run_dir(spark, "kpi_scorecard"))


def readmission_batch(spark: SparkSession, root: str) -> DataFrame:
    """Readmission fact (returned) and patient dimension."""
    from clinarc.plans import jobs

    return jobs.readmission_batch(spark, root, _run_dir(spark, "readmission_batch"))


def followup_batch(spark: SparkSession, root: str) -> DataFrame:
    """Follow-up marts; returns the monthly mart."""
    from clinarc.plans import jobs

    return jobs.followup_batch(spark, root, _run_dir(spark, "followup_batch"))


def ade_batch(spark: SparkSession, root: str) -> DataFrame:
    """ADE marts; returns the monthly rates."""
    from clinarc.plans import jobs

    return jobs.ade_batch(spark, root, _run_dir(spark, "ade_batch"))


def immunization_batch(spark: SparkSession, root: str) -> DataFrame:
    """Immunization marts; returns the coverage mart."""
    from clinarc.plans import jobs

    return jobs.immunization_batch(spark, root, _run_dir(spark, "immunization_batch"))


def medication_error_batch(spark: SparkSession, root: str) -> DataFrame:
    """Medication-error marts; returns errors per 1,000 members."""
    from clinarc.plans import jobs

    return jobs.medication_error_batch(spark, root, _run_dir(spark, "medication_error_batch"))


def allergy_clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Silver allergy written clustered by patient and event time, read back."""
    from clinarc.plans import jobs

    return jobs.allergy_clustered_write(spark, root, _run_dir(spark, "allergy_clustered_write"))


def patient_silver_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver patients stored, then merged field by field with a later extract of changed ones."""
    from clinarc.plans import jobs

    out = _run_dir(spark, "patient_silver_merge")
    jobs.patient_silver_merge(spark, root, out)
    f = Feeds(spark, root)
    later = {"csv_lines": f.raw("csv_patient_changes"), **{n: f.raw(n).where("false") for n in ("hl7_lines", "ccda_documents")}}
    return jobs.patient_silver_merge(spark, root, out, latest_load_time(f) + dt.timedelta(seconds=1), Feeds(spark, root, later))


def coverage_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Immunization coverage stored once, then brought up to a later patients extract.

    Patients who moved change their slice; only their months are written again."""
    from clinarc.plans import coverage

    f, base = Feeds(spark, root), _run_dir(spark, "coverage_refresh")
    coverage.refresh_coverage(f, base)
    return coverage.take_in(f, {"csv_lines": f.raw("csv_patient_changes")}, base)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows and NULL cells of every table after one refresh of the whole warehouse."""
    from clinarc.plans import warehouse

    return warehouse.warehouse_refresh(spark, root, _run_dir(spark, "warehouse_refresh"))


def crosswalk_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Master IDs of all stored crosswalks after another feed has arrived, with when each was created."""
    from clinarc.plans import jobs

    return jobs.crosswalk_refresh(spark, root, _run_dir(spark, "crosswalk_refresh"))


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's history over all feeds, every event tied to the stay it fell into."""
    from clinarc.plans import jobs

    return jobs.patient_timeline(spark, root, _run_dir(spark, "patient_timeline"))


def research_extract(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The patient timeline without identifying data.  ``key`` keeps person IDs the same
    from run to run; without one, a random key is used once and forgotten."""
    from clinarc.plans import jobs

    return jobs.research_extract(spark, root, _run_dir(spark, "research_extract"), key or secrets.token_hex(32))


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Demographic versions of every CSV patient over successive deliveries."""
    from clinarc.plans import jobs

    return jobs.patient_history(spark, root, _run_dir(spark, "patient_history"))


def hl7_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the HL7 landing table through the incremental ingest; returns the message index."""
    from clinarc.streaming import ingest

    out = _run_dir(spark, "hl7_stream_ingest")
    source = stream_source(root, "hl7_lines")
    ingest.hl7_stream_ingest(spark, source, out, f"{out}/_checkpoint", glob="*").awaitTermination()
    return ingest.read_table(spark, out, "message_index")


def ccda_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the C-CDA landing table through the incremental ingest; returns the manifest."""
    from clinarc.streaming import ingest

    out = _run_dir(spark, "ccda_stream_ingest")
    source = stream_source(root, "ccda_documents")
    ingest.ccda_stream_ingest(spark, source, out, f"{out}/_checkpoint", glob="*").awaitTermination()
    return ingest.read_table(spark, out, "manifest")


def silver_followup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw feeds into Silver follow-up tables; returns the notifications."""
    from clinarc.streaming import refresh

    names = ("hl7_lines", "ccda_documents", "csv_lines")
    return refresh.silver_followup_stream(spark, {n: (stream_source(root, n), "*") for n in names}, root,
                                          _run_dir(spark, "silver_followup_stream"))


def gold_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the Gold marts as rows of any feed arrive; returns the log of builds."""
    from clinarc.streaming import refresh

    names = ("hl7_lines", "ccda_documents", "csv_lines", "csv_master_lines")
    return refresh.gold_refresh_stream(spark, root, {n: (stream_source(root, n), "*") for n in names},
                                       _run_dir(spark, "gold_refresh_stream"))
