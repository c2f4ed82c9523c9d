"""Silver: conformed patients and encounters, identity crosswalks, discharge
notifications and post-discharge contacts.

Crosswalk lookups are equi-joins on a source identifier (or on an upper-cased
name key), so every join shuffles on a well-spread key; nothing is broadcast
unless its size is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinarc.functions.columns import blank_to_null, csv_ts, date_iso10, is_missing, unknown_if_blank

FEEDS = ("CSV", "HL7", "CCDA")


def _ntz_text(ts: Column) -> Column:
    """yyyy-MM-dd'T'HH:mm:ss text of a wall-clock timestamp (zone independent)."""
    return F.regexp_replace(ts.cast("string"), " ", "T")


# ---------------------------------------------------------------- patient MPI


def patient_records(csv_patients: DataFrame, pid: DataFrame, ccda_people: DataFrame) -> DataFrame:
    """Demographic records of the three feeds: (feed, source_id, first, last, dob, sex),
    each part trimmed and upper-cased, blanks NULL.  ``ccda_people`` is C-CDA
    demographics with the document's patient_id."""

    def norm(c: Column) -> Column:
        return blank_to_null(F.upper(F.trim(c)))

    csv = csv_patients.select(
        F.lit("CSV").alias("feed"), F.col("id").alias("source_id"), norm(F.col("first")).alias("first"),
        norm(F.col("last")).alias("last"), date_iso10(F.col("birthdate")).alias("dob"),
        norm(F.col("gender")).alias("sex"),
    )
    hl7 = pid.where(F.col("patient_id").isNotNull()).select(
        F.lit("HL7").alias("feed"), F.col("patient_id").alias("source_id"), norm(F.col("first_name")).alias("first"),
        norm(F.col("last_name")).alias("last"), F.col("dob_date").alias("dob"), norm(F.col("sex")).alias("sex"),
    )
    cda = ccda_people.select(
        F.lit("CCDA").alias("feed"), F.col("patient_id").alias("source_id"), norm(F.col("given_name")).alias("first"),
        norm(F.col("family_name")).alias("last"), F.col("date_of_birth").alias("dob"),
        norm(F.col("gender_code")).alias("sex"),
    )
    return csv.unionByName(hl7).unionByName(cda)


def patient_crosswalk(records: DataFrame) -> DataFrame:
    """Master patient index: a deterministic match on upper-cased first name, last
    name, birth date and sex.  Incomplete records stay unmatched under
    ``MPI-<feed>-<source id>``.  One row per mpi_id with the smallest source ID per feed."""
    complete = (F.col("first").isNotNull() & F.col("last").isNotNull() & F.col("dob").isNotNull()
                & F.col("sex").isNotNull())
    key = F.concat_ws("|", "first", "last", F.date_format("dob", "yyyy-MM-dd"), "sex")
    keyed = records.withColumn(
        "mpi_id", F.when(complete, F.md5(key)).otherwise(F.concat(F.lit("MPI-"), F.col("feed"), F.lit("-"),
                                                                    F.col("source_id")))
    ).where(F.col("mpi_id").isNotNull())
    rank = F.when(F.col("feed") == "CSV", 1).when(F.col("feed") == "HL7", 2).otherwise(3)
    grouped = keyed.groupBy("mpi_id").agg(
        F.min("first").alias("first_name"),
        F.min("last").alias("last_name"),
        F.min("dob").alias("dob"),
        F.min("sex").alias("sex"),
        *[F.min(F.when(F.col("feed") == f, F.col("source_id"))).alias(f"{f.lower()}_patient_id") for f in FEEDS],
        F.min(rank).alias("_rank"),
    )
    return grouped.select(
        "mpi_id", "first_name", "last_name", "dob", "sex", "csv_patient_id", "hl7_patient_id", "ccda_patient_id",
        F.element_at(F.array(*[F.lit(f) for f in FEEDS]), F.col("_rank")).alias("source_priority"),
    )


def patient_lookup(xwalk: DataFrame) -> DataFrame:
    """(feed, source_id) -> mpi_id for every source ID the crosswalk holds
    (the smallest mpi_id if an ID sits in two rows)."""
    ids = F.array(*[F.struct(F.lit(f).alias("feed"), F.col(f"{f.lower()}_patient_id").alias("source_id")) for f in FEEDS])
    u = xwalk.select(F.inline(ids), "mpi_id").where(F.col("source_id").isNotNull())
    return u.groupBy("feed", "source_id").agg(F.min("mpi_id").alias("mpi_id"))


def resolve_mpi(df: DataFrame, lookup: DataFrame, feed: str, id_col: str, out: str = "mpi_id",
                fallback: Column | None = None) -> DataFrame:
    """Add the master patient ID of ``id_col``; without a crosswalk row use
    ``fallback`` (default: the source ID itself)."""
    lk = lookup.where(F.col("feed") == feed).select(F.col("source_id").alias("_sid"), F.col("mpi_id").alias("_mpi"))
    joined = df.join(lk, df[id_col] == lk["_sid"], "left")
    fb = fallback if fallback is not None else F.col(id_col)
    return joined.withColumn(out, F.coalesce(F.col("_mpi"), fb)).drop("_sid", "_mpi")


# ---------------------------------------------------------------- provider / facility / payer


def _name_key(c: Column) -> Column:
    return blank_to_null(F.upper(F.trim(c)))


def _xwalk(csv_rows: DataFrame, hl7_rows: DataFrame, prefix: str, id_name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shared crosswalk build: rows (feed, name_key, source_id, extras) -> one row per name_key."""
    rows = csv_rows.unionByName(hl7_rows, allowMissingColumns=True).where(F.col("name_key").isNotNull())
    agg = rows.groupBy("name_key").agg(
        F.max(F.when(F.col("feed") == "CSV", F.col("source_id"))).alias("csv_id"),
        F.max(F.when(F.col("feed") == "HL7", F.col("source_id"))).alias("hl7_id"),
        F.max(F.when(F.col("feed") == "CSV", 1)).alias("_c"),
        F.max(F.when(F.col("feed") == "HL7", 1)).alias("_h"),
        *[F.max(F.when(F.col("feed") == "CSV", F.col(e))).alias(e) for e in extra],
    )
    prio = F.when(F.col("_c").isNotNull() & F.col("_h").isNotNull(), "CSV>HL7").when(
        F.col("_c").isNotNull(), "CSV").otherwise("HL7")
    return agg.select(
        F.md5(F.concat(F.lit(prefix), F.md5(F.col("name_key")))).alias(id_name),
        "name_key", "csv_id", "hl7_id", prio.alias("source_priority"), *extra,
    )


def hl7_provider_name(pv1: DataFrame) -> DataFrame:
    """The first of attending, referring, consulting, admitting with a non-empty ID:
    adds ``provider_src_id`` and ``provider_name`` (first + ' ' + last)."""
    roles = ("attending", "referring", "consulting", "admitting")
    pick_id = F.coalesce(*[F.when(F.col(f"{r}_id") != "", F.col(f"{r}_id")) for r in roles])
    pick_name = F.coalesce(
        *[F.when(F.col(f"{r}_id") != "", F.concat_ws(" ", F.col(f"{r}_first_name"), F.col(f"{r}_last_name")))
          for r in roles]
    )
    return pv1.withColumn("provider_src_id", pick_id).withColumn("provider_name", pick_name)


def provider_crosswalk(pv1: DataFrame, providers: DataFrame) -> DataFrame:
    """One master provider ID per distinct upper-cased name across CSV providers and HL7 PV1 clinicians."""
    csv = providers.select(F.lit("CSV").alias("feed"), _name_key(F.col("name")).alias("name_key"),
                           F.col("id").alias("source_id"))
    h = hl7_provider_name(pv1)
    hl7 = h.where(F.col("provider_src_id").isNotNull()).select(
        F.lit("HL7").alias("feed"), _name_key(F.col("provider_name")).alias("name_key"),
        F.col("provider_src_id").alias("source_id"))
    return _xwalk(csv, hl7, "PROV:", "provider_id")


def facility_crosswalk(pv1: DataFrame, orgs: DataFrame) -> DataFrame:
    """One master facility ID per distinct upper-cased name across CSV organizations and HL7 PV1 facilities."""
    csv = orgs.select(F.lit("CSV").alias("feed"), _name_key(F.col("name")).alias("name_key"),
                      F.col("id").alias("source_id"), "city", "state")
    hl7 = pv1.select(F.lit("HL7").alias("feed"), _name_key(F.col("loc_facility")).alias("name_key"),
                     F.col("loc_facility").alias("source_id"))
    return _xwalk(csv, hl7, "FAC:", "facility_id", extra=("city", "state"))


def hl7_payer_name(in1: DataFrame) -> Column:
    return F.when(F.coalesce(F.col("plan_id_desc"), F.lit("")) != "", F.col("plan_id_desc")).otherwise(
        F.col("company_name"))


def payer_crosswalk(in1: DataFrame, payers: DataFrame) -> DataFrame:
    """One master payer ID per distinct upper-cased name across CSV payers and HL7 IN1 plans."""
    csv = payers.select(F.lit("CSV").alias("feed"), _name_key(F.col("name")).alias("name_key"),
                        F.col("id").alias("source_id"))
    hl7 = in1.select(F.lit("HL7").alias("feed"), _name_key(hl7_payer_name(in1)).alias("name_key"),
                     F.col("company_id_code").alias("source_id"))
    return _xwalk(csv, hl7, "PAY:", "payer_id")


# ---------------------------------------------------------------- encounters


def silver_encounters(csv_enc: DataFrame, pv1: DataFrame, ccda_enc: DataFrame) -> DataFrame:
    """Encounters of the three feeds in one shape, tagged by source; repeats kept."""
    csv = csv_enc.select(
        F.col("id").alias("encounter_id"), F.col("patient").alias("patient_id"),
        csv_ts(F.col("start")).alias("admit_ts"), csv_ts(F.col("stop")).alias("discharge_ts"),
        F.upper(F.trim(F.col("encounterclass"))).alias("encounter_class"),
        F.lit(None).cast("string").alias("preadmit_number"), F.lit(None).cast("string").alias("facility_id"),
        F.lit("CSV").alias("source_system"),
    )
    hl7 = pv1.select(
        F.col("visit_number").alias("encounter_id"), "patient_id", "admit_ts", "discharge_ts",
        F.upper(F.trim(F.col("patient_class"))).alias("encounter_class"),
        blank_to_null(F.trim(F.col("preadmit_number"))).alias("preadmit_number"),
        blank_to_null(F.trim(F.col("loc_facility"))).alias("facility_id"),
        F.lit("HL7").alias("source_system"),
    )
    cda = ccda_enc.select(
        F.md5(F.concat(F.col("document_id"), F.lit("|"), F.coalesce(_ntz_text(F.col("start_iso")), F.lit(""))))
        .alias("encounter_id"),
        "patient_id", F.col("start_iso").alias("admit_ts"), F.col("stop_iso").alias("discharge_ts"),
        F.lit("OUTPATIENT").alias("encounter_class"), F.lit(None).cast("string").alias("preadmit_number"),
        F.lit(None).cast("string").alias("facility_id"), F.lit("CCDA").alias("source_system"),
    )
    return csv.unionByName(hl7).unionByName(cda)


def by_csv_id(xwalk: DataFrame, id_name: str, key: str) -> DataFrame:
    """(``key``, ``id_name``): one master ID per CSV ID, the smallest if it was delivered under several names."""
    return xwalk.where(F.col("csv_id").isNotNull()).groupBy(F.col("csv_id").alias(key)).agg(F.min(id_name).alias(id_name))


def encounter_union(csv_enc: DataFrame, pv1: DataFrame, in1: DataFrame, ccda_enc: DataFrame, lookup: DataFrame,
                    providers_x: DataFrame, facilities_x: DataFrame, payers_x: DataFrame) -> DataFrame:
    """Encounters of all feeds keyed by master patient ID, with master facility,
    provider and payer IDs (NULL when unmatched).  One row per source row."""
    fac_csv, prov_csv, pay_csv = (
        by_csv_id(x, name, key) for x, name, key in ((facilities_x, "facility_id", "_fc"), (providers_x, "provider_id", "_pc"), (payers_x, "payer_id", "_yc"))
    )
    csv = resolve_mpi(csv_enc, lookup, "CSV", "patient")
    csv = (
        csv.join(fac_csv, csv["organization"] == fac_csv["_fc"], "left")
        .join(prov_csv, csv["provider"] == prov_csv["_pc"], "left")
        .join(pay_csv, csv["payer"] == pay_csv["_yc"], "left")
        .select("mpi_id", F.col("id").alias("encounter_id"), F.lit("CSV").alias("source_system"),
                F.col("encounterclass").alias("encounter_class"), csv_ts(F.col("start")).alias("admit_ts"),
                csv_ts(F.col("stop")).alias("discharge_ts"), "facility_id", "provider_id", "payer_id")
    )

    first_in1 = in1.groupBy("filename", "message_id").agg(
        F.min(F.struct("file_row_number", _name_key(hl7_payer_name(in1)).alias("k"))).alias("_in1")
    ).select("filename", "message_id", F.col("_in1.k").alias("_payer_key"))
    h = hl7_provider_name(pv1)
    h = resolve_mpi(h, lookup, "HL7", "patient_id")
    fac_k = facilities_x.select(F.col("name_key").alias("_fk"), "facility_id")
    prov_k = providers_x.select(F.col("name_key").alias("_pk"), "provider_id")
    pay_k = payers_x.select(F.col("name_key").alias("_yk"), "payer_id")
    h = (
        h.withColumn("_fac_key", _name_key(F.col("loc_facility")))
        .withColumn("_prov_key", F.when(F.col("provider_src_id").isNotNull(), _name_key(F.col("provider_name"))))
        .join(first_in1, ["filename", "message_id"], "left")
    )
    hl7 = (
        h.join(fac_k, h["_fac_key"] == fac_k["_fk"], "left")
        .join(prov_k, h["_prov_key"] == prov_k["_pk"], "left")
        .join(pay_k, h["_payer_key"] == pay_k["_yk"], "left")
        .select("mpi_id", F.col("visit_number").alias("encounter_id"), F.lit("HL7").alias("source_system"),
                F.col("patient_class").alias("encounter_class"), "admit_ts", "discharge_ts", "facility_id",
                "provider_id", "payer_id")
    )

    c = resolve_mpi(ccda_enc, lookup, "CCDA", "patient_id")
    cda = c.select(
        "mpi_id", F.concat(F.col("code"), F.lit(":"), _ntz_text(F.col("start_iso"))).alias("encounter_id"),
        F.lit("CCDA").alias("source_system"), F.lit("OUTPATIENT").alias("encounter_class"),
        F.col("start_iso").alias("admit_ts"), F.col("stop_iso").alias("discharge_ts"),
        F.lit(None).cast("string").alias("facility_id"), F.lit(None).cast("string").alias("provider_id"),
        F.lit(None).cast("string").alias("payer_id"),
    )
    return csv.unionByName(hl7).unionByName(cda)


def discharge_notifications(evn: DataFrame, pv1: DataFrame, plans: DataFrame, lookup: DataFrame) -> DataFrame:
    """HL7 A03 discharge events at their occurred time, plus every C-CDA plan-of-care start."""
    first_pv1 = pv1.groupBy("filename", "message_id").agg(
        F.min(F.struct("file_row_number", "visit_number")).alias("_v")
    ).select("filename", "message_id", F.col("_v.visit_number").alias("encounter_id"))
    e = evn.where(F.col("event_type_code").endswith("A03") & F.col("event_occurred_ts").isNotNull())
    e = e.join(first_pv1, ["filename", "message_id"], "left")
    hl7 = resolve_mpi(e, lookup, "HL7", "patient_id").select(
        "mpi_id", "encounter_id", F.col("event_occurred_ts").alias("notif_ts"), F.lit("HL7").alias("source_system"),
        F.lit("DISCHARGE").alias("notif_type"))
    p = plans.where(F.col("start_iso").isNotNull())
    cda = resolve_mpi(p, lookup, "CCDA", "patient_id").select(
        "mpi_id", F.lit(None).cast("string").alias("encounter_id"), F.col("start_iso").alias("notif_ts"),
        F.lit("CCDA").alias("source_system"), F.lit("PLAN_OF_CARE").alias("notif_type"))
    return hl7.unionByName(cda)


# Free-text markers of a follow-up contact in a care plan's reason or description.
FOLLOW_UP_PATTERN = r"PHONE|CALL|OUTREACH|FOLLOW-UP|FOLLOW UP|FOLLOWUP|APPT"


def post_discharge_contacts(careplans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Care-plan starts as patient contacts, classified FOLLOW_UP or OTHER."""
    text = F.upper(F.coalesce(blank_to_null(F.col("reasondescription")), F.col("description")))
    c = careplans.withColumn("contact_ts", csv_ts(F.col("start"))).where(F.col("contact_ts").isNotNull())
    return resolve_mpi(c, lookup, "CSV", "patient").select(
        "mpi_id", F.col("encounter").alias("encounter_id"), "contact_ts",
        F.when(F.coalesce(text.rlike(FOLLOW_UP_PATTERN), F.lit(False)), "FOLLOW_UP").otherwise("OTHER")
        .alias("contact_type"),
        F.lit("CSV").alias("source_system"),
    )


# ---------------------------------------------------------------- patients

SILVER_PATIENT_COLUMNS = (
    "patient_id", "first_name", "last_name", "middle", "prefix", "suffix", "maiden", "birth_date", "death_date",
    "gender", "marital_status", "ethnicity", "ssn", "drivers_license", "passport", "birthplace", "address", "city",
    "state", "zip", "county", "fips", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income",
    "source_system", "record_source_id", "created_at", "updated_at",
)
_TEXT_PATIENT_COLUMNS = (
    "first_name", "last_name", "middle", "prefix", "suffix", "maiden", "gender", "marital_status", "ethnicity",
    "ssn", "drivers_license", "passport", "birthplace", "address", "city", "state", "zip", "county", "fips",
)


def _source_row(file_col: str, row_col: str) -> Column:
    return F.concat_ws(":", F.col(file_col), F.lpad(F.col(row_col).cast("string"), 19, "0"))


def _with_sentinels(rows: DataFrame) -> DataFrame:
    return rows.select(*[unknown_if_blank(F.col(c)).alias(c) if c in _TEXT_PATIENT_COLUMNS or c == "patient_id"
                         else F.col(c) for c in rows.columns])


def csv_silver_patients(csv_patients: DataFrame) -> DataFrame:
    """Patients of CSV extracts in the shape of :func:`silver_patients`, without its times."""
    cov = F.col("healthcare_coverage").try_cast("decimal(18,4)")
    return _with_sentinels(csv_patients.select(
        F.col("id").alias("patient_id"), F.col("first").alias("first_name"), F.col("last").alias("last_name"),
        F.lit(None).cast("string").alias("middle"), "prefix", "suffix", "maiden",
        date_iso10(F.col("birthdate")).alias("birth_date"), date_iso10(F.col("deathdate")).alias("death_date"),
        "gender", F.col("marital").alias("marital_status"), "ethnicity", "ssn",
        F.col("drivers").alias("drivers_license"), "passport", "birthplace", "address", "city", "state", "zip",
        "county", "fips", F.col("lat").try_cast("decimal(9,6)").alias("lat"),
        F.col("lon").try_cast("decimal(9,6)").alias("lon"),
        F.col("healthcare_expenses").try_cast("decimal(18,2)").alias("healthcare_expenses"),
        F.when(cov > 1, (cov / 100).cast("decimal(18,4)")).otherwise(cov).alias("healthcare_coverage"),
        F.col("income").try_cast("decimal(18,2)").alias("income"),
        F.lit("CSV").alias("source_system"),
        _source_row("src_filename", "src_row_number").alias("record_source_id"),
    ))


def silver_patients(csv_patients: DataFrame, pid: DataFrame, ccda_people: DataFrame, now: Column) -> DataFrame:
    """Patients of the three feeds in one 31-column shape.

    Blank text becomes ``'Unknown'``; numbers are parsed at their declared scale
    with safe casts (bad values NULL); a coverage given as a fraction (at most 1)
    is kept, a larger one is read as a percentage and divided by 100.
    ``record_source_id`` names the source file and row; later rows of a file, and
    files with later names, sort higher."""
    csv = csv_silver_patients(csv_patients)
    hl7 = pid.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "first_name", "last_name", F.col("middle_name").alias("middle"),
        *[F.lit(None).cast("string").alias(c) for c in ("prefix", "suffix", "maiden")],
        F.col("dob_date").alias("birth_date"), F.lit(None).cast("date").alias("death_date"),
        F.col("sex").alias("gender"),
        *[F.lit(None).cast("string").alias(c) for c in ("marital_status", "ethnicity", "ssn", "drivers_license",
                                                        "passport", "birthplace")],
        F.concat_ws(" ", blank_to_null(F.col("street_1")), blank_to_null(F.col("street_2"))).alias("address"),
        "city", "state", F.col("postal_code").alias("zip"),
        F.lit(None).cast("string").alias("county"), F.lit(None).cast("string").alias("fips"),
        *[F.lit(None).cast("decimal(9,6)").alias(c) for c in ("lat", "lon")],
        *[F.lit(None).cast("decimal(18,2)").alias(c) for c in ("healthcare_expenses", "income")],
        F.lit(None).cast("decimal(18,4)").alias("healthcare_coverage"),
        F.lit("HL7").alias("source_system"),
        _source_row("filename", "file_row_number").alias("record_source_id"),
    )
    cda = ccda_people.select(
        "patient_id", F.col("given_name").alias("first_name"), F.col("family_name").alias("last_name"),
        *[F.lit(None).cast("string").alias(c) for c in ("middle", "prefix", "suffix", "maiden")],
        F.col("date_of_birth").alias("birth_date"), F.lit(None).cast("date").alias("death_date"),
        F.col("gender_code").alias("gender"), F.lit(None).cast("string").alias("marital_status"),
        F.col("ethnicity_code").alias("ethnicity"),
        *[F.lit(None).cast("string").alias(c) for c in ("ssn", "drivers_license", "passport", "birthplace")],
        F.col("street_address_line").alias("address"), "city", "state", F.col("postal_code").alias("zip"),
        F.lit(None).cast("string").alias("county"), F.lit(None).cast("string").alias("fips"),
        *[F.lit(None).cast("decimal(9,6)").alias(c) for c in ("lat", "lon")],
        *[F.lit(None).cast("decimal(18,2)").alias(c) for c in ("healthcare_expenses", "income")],
        F.lit(None).cast("decimal(18,4)").alias("healthcare_coverage"),
        F.lit("CCDA").alias("source_system"),
        F.col("doc_id").alias("record_source_id"),
    )
    u = csv.unionByName(hl7).unionByName(cda)
    return _with_sentinels(u).withColumn("created_at", now).withColumn("updated_at", now).select(*SILVER_PATIENT_COLUMNS)


def merge_patients(target: DataFrame, incoming: DataFrame, now: Column) -> DataFrame:
    """Upsert incoming Silver patients into the stored table, field by field.

    Incoming rows are first reduced to one per (source_system, patient_id): the
    highest ``record_source_id``, so the last row of the last file.  Rows without
    a patient ID belong to nobody in particular and are left out.  For a stored key, each field takes the incoming
    value unless it is missing (NULL, blank or the ``'Unknown'`` sentinel), so a
    sentinel never overwrites a real value; ``created_at`` is kept and
    ``updated_at`` set to ``now``.  New keys are inserted; untouched keys stay."""
    keys = ["source_system", "patient_id"]
    latest = incoming.where(~is_missing(F.col("patient_id"))).groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in incoming.columns if c not in keys]), F.col("record_source_id")).alias("_r")
    ).select(*keys, "_r.*")
    t = target.alias("t")
    s = latest.alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    matched = F.col("t.patient_id").isNotNull() & F.col("s.patient_id").isNotNull()
    cols = []
    for c in SILVER_PATIENT_COLUMNS:
        if c in keys:
            cols.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col("t.created_at"), now).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("s.patient_id").isNotNull(), now).otherwise(F.col("t.updated_at")).alias(c))
        else:
            sv, tv = F.col(f"s.{c}"), F.col(f"t.{c}")
            cols.append(
                F.when(matched, F.when(is_missing(sv) & ~is_missing(tv), tv).otherwise(sv))
                .when(F.col("t.patient_id").isNotNull(), tv)
                .otherwise(sv)
                .alias(c)
            )
    return j.select(*cols)


def patient_dim(xwalk: DataFrame, csv_patients: DataFrame) -> DataFrame:
    """Patient dimension keyed by mpi_id, with CSV gender, city and state."""
    latest = csv_patients.groupBy("id").agg(
        F.max(F.struct("src_filename", "src_row_number", "gender", "city", "state")).alias("_p")
    ).select(F.col("id").alias("_id"), F.col("_p.gender").alias("gender"), F.col("_p.city").alias("city"),
             F.col("_p.state").alias("state"))
    return xwalk.join(latest, xwalk["csv_patient_id"] == latest["_id"], "left").select(
        "mpi_id", "csv_patient_id", "first_name", "last_name", F.col("dob").alias("birth_date"), "gender", "city",
        "state")
