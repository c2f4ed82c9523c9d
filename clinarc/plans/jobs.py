"""Batch jobs: each lands or refreshes a family of tables under an output folder.

Every job recomputes from the landing zone and overwrites its tables, so a
rerun on the same input leaves them unchanged.  Shared intermediates are
written once and read back, which both cuts lineage (a lost executor never
forces a recompute from raw text) and keeps each published table's plan small.
The return value is the job's headline table, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import csv_ts
from clinarc.operators import allergy, ccda, csv_bronze, followup, hl7, immunization, readmission, scorecard, silver
from clinarc.operators import medication_errors as me
from clinarc.operators import research, timeline
from clinarc.operators.patient_history import delivered_patients, extend_history
from clinarc.plans import queries as q
from clinarc.plans.feeds import Feeds, SharedFeeds, materialize
from clinarc.sources import formats
from clinarc.sources.sinks import upsert, write_clustered, write_table


def _save(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    write_table(df, path, "overwrite", partition_by)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ landing


def hl7_batch_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Message index, eleven segment tables and a quarantine of lines before a
    file's first MSH.  Returns the message index."""
    f = Feeds(spark, root)
    # Sorted by segment type inside each file so each segment table's scan skips
    # the row groups of the other types.
    lines = _save(spark, hl7.hl7_message_lines(f.raw("hl7_lines")).sortWithinPartitions(
        "segment_type", "filename", "file_row_number"), f"{out}/message_lines")
    pats = _save(spark, hl7.hl7_message_patients(lines), f"{out}/message_patients")
    for seg in hl7.SEGMENT_TYPES:
        write_table(hl7.hl7_segments(lines, seg, pats), f"{out}/segments/{seg.lower()}")
    write_table(hl7.hl7_orphan_lines(lines), f"{out}/quarantine")
    return _save(spark, hl7.hl7_message_index(lines, pats), f"{out}/message_index")


def ccda_batch_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Parse every counted document once, write the eleven domain tables (with
    all IDs, source and record type), then the manifest.  Returns the manifest."""
    f = Feeds(spark, root)
    parsed = _save(spark, ccda.ccda_parse_documents(f.raw("ccda_documents")), f"{out}/_parsed")
    for d in ccda.DOMAINS:
        write_table(ccda.ccda_domain(parsed, d, lineage=True), f"{out}/domains/{d}")
    write_table(ccda.ccda_sections(parsed), f"{out}/sections")
    write_table(ccda.ccda_demographics(parsed), f"{out}/demographics")
    return _save(spark, ccda.ccda_manifest(parsed), f"{out}/manifest")


def _csv_cells(f: Feeds, out: str) -> DataFrame:
    """Every line split once; the cells are stored partitioned by entity so each
    entity's table reads only its own partition."""
    return _save(f.spark, csv_bronze.csv_data_rows(f.csv_lines), f"{out}/_cells", partition_by=["entity"])


def csv_batch_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """One all-string Bronze table per CSV entity, then a per-file delivery report."""
    f = Feeds(spark, root)
    cells = _csv_cells(f, out)
    for entity in csv_bronze.ENTITY_COLUMNS:
        write_table(csv_bronze.bronze_from_cells(cells, entity), f"{out}/bronze/{entity}")
    return _save(spark, csv_bronze.csv_file_report(f.csv_lines), f"{out}/file_report")


def csv_typed_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """One typed table per CSV entity, and a quarantine of the cells that don't fit
    their column's type, which are NULL in the typed tables.  Returns the filled and
    failed cells of every column."""
    cells = _csv_cells(Feeds(spark, root), out)
    readable, failed = [], []
    for entity in csv_bronze.ENTITY_COLUMNS:
        bronze = csv_bronze.bronze_from_cells(cells, entity)
        typed = _save(spark, formats.apply_types(bronze, entity), f"{out}/typed/{entity}")
        readable.append(formats.filled_cells(typed, entity))
        failed.append(formats.unreadable_cells(bronze, entity))
    quarantine = _save(spark, reduce(DataFrame.unionByName, failed), f"{out}/quarantine")
    lost = quarantine.groupBy("entity", "column_name").agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0))
    report = reduce(DataFrame.unionByName, readable).join(lost, ["entity", "column_name"], "left").select(
        "entity", "column_name", "data_type", (F.col("readable") + n).alias("filled"), n.alias("failed"))
    return _save(spark, report, f"{out}/column_report")


# ------------------------------------------------------------------ Silver


def refresh_crosswalks(spark: SparkSession, root: str, out: str, now: dt.datetime | None = None,
                       feeds: Feeds | None = None) -> dict[str, str]:
    """Upsert the patient, provider, facility and payer crosswalks and the patient
    dimension into their stored snapshots (created_at kept, updated_at set)."""
    f = feeds or Feeds(spark, root)
    ts = F.lit(now or q.latest_load_time(f)).cast("timestamp_ntz")
    targets = {
        "patient_crosswalk": (f.patient_crosswalk, ["mpi_id"]),
        "provider_crosswalk": (f.provider_crosswalk, ["name_key"]),
        "facility_crosswalk": (f.facility_crosswalk, ["name_key"]),
        "payer_crosswalk": (f.payer_crosswalk, ["name_key"]),
        "patient_dim": (silver.patient_dim(f.patient_crosswalk, f.bronze("patients")), ["mpi_id"]),
    }
    paths = {}
    for name, (df, keys) in targets.items():
        paths[name] = upsert_snapshot(spark, df, f"{out}/{name}", keys, ts)
    return paths


def crosswalk_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Refresh the stored crosswalks twice, from the CSV extracts and then from all feeds.

    Returns the four stored crosswalks as one table of master IDs; those known from
    the first run keep their ``created_at``."""
    waiting = {n: Feeds(spark, root).raw(n).where("false") for n in ("hl7_lines", "ccda_documents")}
    for overrides in (waiting, None):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        refresh_crosswalks(spark, root, out, now, Feeds(spark, root, overrides))
    kinds = {"patient": ("mpi_id", "csv_patient_id", "hl7_patient_id")}
    kinds |= {k: (f"{k}_id", "csv_id", "hl7_id") for k in ("provider", "facility", "payer")}
    return reduce(DataFrame.unionByName, [
        read_snapshot(spark, f"{out}/{k}_crosswalk").select(
            F.lit(k).alias("crosswalk"), F.col(master).alias("master_id"), F.col(csv).alias("csv_id"), F.col(hl7_id).alias("hl7_id"),
            "source_priority", "created_at", "updated_at")
        for k, (master, csv, hl7_id) in kinds.items()])


def timeline_of(f: Feeds, encounters: DataFrame) -> DataFrame:
    """Every patient's events of all feeds, each with the stay in ``encounters`` it fell into."""
    csv = F.lit("CSV")
    parts = [
        timeline.events(silver.resolve_mpi(f.bronze(entity), f.patient_lookup, "CSV", "patient"), kind, csv, csv_ts("start"))
        for entity, kind in (("medications", "MEDICATION"), ("allergies", "ALLERGY"), ("conditions", "DIAGNOSIS"), ("procedures", "PROCEDURE"))
    ]
    done = silver.resolve_mpi(f.ccda_domain("procedures"), f.patient_lookup, "CCDA", "patient_id")
    parts.append(timeline.events(done, "PROCEDURE", F.lit("CCDA"), F.col("start_iso")))
    parts.append(timeline.events(q.observations_of(f), "OBSERVATION", F.col("source_system"), F.col("observed_ts")))
    shots = q._imm_union(f)
    for feed in ("CSV", "CCDA"):
        given = silver.resolve_mpi(shots.where(F.col("source_system") == feed), f.patient_lookup, feed, "patient_id")
        parts.append(timeline.events(given, "IMMUNIZATION", F.col("source_system"), F.col("imm_date")))
    return timeline.patient_timeline(parts, encounters)


def patient_timeline(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Every patient's events of all feeds, stored by patient and time, so that one
    patient's are read without the others'.  Returns the stored table."""
    f = Feeds(spark, root)
    encounters = _save(spark, f.encounter_union, f"{out}/encounter_union")
    write_clustered(timeline_of(f, encounters), f"{out}/patient_timeline", ["mpi_id", "event_ts"])
    return spark.read.parquet(f"{out}/patient_timeline")


def research_extract(spark: SparkSession, root: str, out: str, key: str) -> DataFrame:
    """The patient timeline without identifying data, stored at ``out`` (see :func:`research.without_identity`).

    Intermediate tables with patients' data lie in scratch folders, never below ``out``."""
    f = Feeds(spark, root)
    events = materialize(timeline_of(f, materialize(f.encounter_union, "encounter_union")), "patient_timeline")
    people = research.known_people(f.patient_crosswalk, silver.patient_dim(f.patient_crosswalk, f.bronze("patients")))
    # Sorted by the new IDs, so the order of rows tells nothing about the old ones.
    write_clustered(research.without_identity(events, people, key), out, ["person_id", "day_no"])
    return spark.read.parquet(out)


def patient_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the demographic history of the CSV patients, then add the later extracts to it."""
    f, base, history = Feeds(spark, root), f"{out}/patient_history", None
    for sequence, name in enumerate(("csv_lines", "csv_patient_changes")):
        people = silver.csv_silver_patients(csv_bronze.csv_to_bronze(f.raw(name), "patients"))
        history = _save(spark, extend_history(history, delivered_patients(people, sequence)), f"{base}/v={sequence}")
    return history


def _versions(spark: SparkSession, base: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest committed version of a snapshot table, or None."""
    v = _versions(spark, base)
    return spark.read.parquet(f"{base}/v={v[-1]}") if v else None


def upsert_snapshot(spark: SparkSession, df: DataFrame, base: str, keys: list[str], now) -> str:
    """Merge ``df`` into the latest version under ``base`` and commit the result as
    the next version; the version being read is never overwritten."""
    v = _versions(spark, base)
    target = spark.read.parquet(f"{base}/v={v[-1]}") if v else None
    merged = upsert(target, df, keys, now)
    path = f"{base}/v={(v[-1] + 1) if v else 0}"
    write_table(merged, path)
    return path


def patient_silver_merge(spark: SparkSession, root: str, out: str, now: dt.datetime | None = None, feeds: Feeds | None = None) -> DataFrame:
    """Merge the three feeds' patient records into the stored Silver patient table,
    field by field, as the next snapshot version.  Returns the merged table."""
    f = feeds or Feeds(spark, root)
    t = now or q.latest_load_time(f)
    incoming = f.silver_patients(t)
    base = f"{out}/silver_patients"
    v = _versions(spark, base)
    if v:
        target = spark.read.parquet(f"{base}/v={v[-1]}")
    else:
        target = spark.createDataFrame([], incoming.schema)
    merged = silver.merge_patients(target, incoming, F.lit(t).cast("timestamp_ntz"))
    path = f"{base}/v={(v[-1] + 1) if v else 0}"
    return _save(spark, merged, path)


# ------------------------------------------------------------------ Gold
# Jobs that run together can share their inputs by passing one ``feeds``.


def readmission_batch(spark: SparkSession, root: str, out: str, feeds: Feeds | None = None) -> DataFrame:
    """The 30-day readmission fact and its patient dimension.  Returns the fact."""
    f = feeds or Feeds(spark, root)
    enc = _save(spark, f.silver_encounters, f"{out}/silver_encounters")
    fact = _save(spark, readmission.fact_readmission(enc), f"{out}/fact_readmission")
    write_table(readmission.dim_patient_readmission(f.bronze("patients"), fact), f"{out}/dim_patient_readmission")
    return fact


def followup_batch(spark: SparkSession, root: str, out: str, as_of: dt.datetime | None = None,
                   feeds: Feeds | None = None) -> DataFrame:
    """Encounter-level and monthly follow-up marts plus the last-30-days view.
    Returns the monthly mart."""
    f = feeds or Feeds(spark, root)
    enc = _save(spark, f.encounter_union, f"{out}/encounter_union")
    notif = _save(spark, f.discharge_notifications, f"{out}/discharge_notifications")
    contacts = _save(spark, f.post_discharge_contacts, f"{out}/post_discharge_contacts")
    first = followup.followup_first_contact(notif, contacts)
    kpi = _save(spark, followup.followup_kpi_encounter(first, followup.readmit_48h(enc)), f"{out}/followup_kpi_encounter")
    t = F.lit(as_of or kpi.agg(F.max("notif_ts")).first()[0]).cast("timestamp_ntz")
    write_table(followup.followup_recent(kpi, t), f"{out}/followup_recent")
    return _save(spark, followup.followup_kpi_monthly(kpi, enc), f"{out}/followup_kpi_monthly")


def ade_batch(spark: SparkSession, root: str, out: str, as_of: dt.datetime | None = None,
              feeds: Feeds | None = None) -> DataFrame:
    """Silver allergy (clustered by patient and time) and every ADE mart.
    Returns the monthly rate mart."""
    f = feeds or Feeds(spark, root)
    write_clustered(q._silver_allergy(f), f"{out}/silver_allergy", ["mpi_id", "event_dt"])
    sa = spark.read.parquet(f"{out}/silver_allergy")
    ev = _save(spark, allergy.ade_events(sa), f"{out}/ade_events")
    drug = allergy.ade_drug_events(ev)
    monthly = _save(spark, allergy.ade_monthly(ev, sa), f"{out}/ade_monthly")
    rates = _save(spark, allergy.ade_rate_monthly(monthly), f"{out}/ade_rate_monthly")
    t = F.lit(as_of or q.latest_load_time(f)).cast("timestamp_ntz")
    history = _save(spark, allergy.ade_patient_history(drug, t), f"{out}/ade_patient_history")
    write_table(allergy.ade_patient_month(ev), f"{out}/ade_patient_month")
    write_table(allergy.ade_top_agents(drug), f"{out}/ade_top_agents")
    top = _save(spark, allergy.ade_patient_top_agents(drug), f"{out}/ade_patient_top_agents")
    write_table(allergy.ade_source_mix(ev), f"{out}/ade_source_mix")
    write_table(allergy.ade_severity_mix(ev), f"{out}/ade_severity_mix")
    write_table(allergy.ade_summary(history, rates, top), f"{out}/ade_summary")
    return rates


def allergy_clustered_write(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Silver allergy stored range-partitioned by patient and sorted by patient and
    event time within each file.  Returns the table read back."""
    write_clustered(q._silver_allergy(Feeds(spark, root)), f"{out}/silver_allergy", ["mpi_id", "event_dt"])
    return spark.read.parquet(f"{out}/silver_allergy")


def immunization_batch(spark: SparkSession, root: str, out: str, feeds: Feeds | None = None) -> DataFrame:
    """Vaccine, date and location dimensions, enriched events and the coverage
    mart.  Returns the coverage mart."""
    f = feeds or Feeds(spark, root)
    u = _save(spark, q._imm_union(f), f"{out}/immunization_union")
    vac = _save(spark, immunization.dim_vaccine(u), f"{out}/dim_vaccine")
    write_table(immunization.dim_date(u), f"{out}/dim_date")
    write_table(immunization.dim_location(u), f"{out}/dim_location")
    enriched = _save(spark, immunization.immunization_enriched(u, vac), f"{out}/immunization_enriched")
    return _save(spark, immunization.immunization_coverage(enriched), f"{out}/immunization_coverage")


def medication_error_batch(spark: SparkSession, root: str, out: str, feeds: Feeds | None = None) -> DataFrame:
    """Unified errors (one per error_id), encounter links, monthly counts and the
    per-1,000 rates.  Returns the per-1,000-members mart."""
    f = feeds or Feeds(spark, root)
    enc = _save(spark, f.encounter_union, f"{out}/encounter_union")
    errors = _save(spark, q._errors(f), f"{out}/medication_errors")
    linked = _save(spark, me.errors_with_encounter(errors, enc), f"{out}/errors_with_encounter")
    monthly = _save(spark, me.errors_monthly(me.errors_enriched(linked)), f"{out}/errors_monthly")
    denom = _save(spark, me.monthly_denominators(enc), f"{out}/monthly_denominators")
    write_table(me.errors_per_1000_encounters(monthly, denom), f"{out}/errors_per_1000_encounters")
    return _save(spark, me.errors_per_1000_members(monthly, denom), f"{out}/errors_per_1000_members")


def kpi_scorecard(spark: SparkSession, root: str, out: str, feeds: Feeds | None = None) -> DataFrame:
    """All five KPI marts from shared inputs, then the scorecard over them (returned)."""
    f = feeds or SharedFeeds(spark, root)
    immunization_batch(spark, root, f"{out}/immunization", feeds=f)
    rows = scorecard.kpi_scorecard(
        readmission_batch(spark, root, f"{out}/readmission", feeds=f),
        followup_batch(spark, root, f"{out}/followup", feeds=f),
        ade_batch(spark, root, f"{out}/ade", feeds=f),
        medication_error_batch(spark, root, f"{out}/medication_error", feeds=f),
        spark.read.parquet(f"{out}/immunization/immunization_enriched"),
    )
    return _save(spark, rows, f"{out}/kpi_scorecard")
