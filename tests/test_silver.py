import datetime as dt

from pyspark.sql import functions as F

from clinarc.operators import silver

D = dt.datetime

PAT_COLS = "id string, first string, last string, birthdate string, gender string, src_filename string, " \
           "src_row_number long"
PID_COLS = "patient_id string, first_name string, last_name string, dob_date date, sex string"
CDA_COLS = "patient_id string, given_name string, family_name string, date_of_birth date, gender_code string"


def _people(spark):
    # Made-up demographics for the test; every name and identifier is invented.
    csv = spark.createDataFrame([
        ("c1", "Zoë", "O'Neil", "1980-02-29", "F", "f", 2),
        ("c0", "zoë ", "o'neil", "1980-02-29T00:00:00Z", "f", "f", 3),
        ("c2", "Max", None, "1970-01-01", "M", "f", 4),
    ], PAT_COLS)
    pid = spark.createDataFrame([("h1", "ZOË", "O'NEIL", dt.date(1980, 2, 29), "F"),
                                 ("h2", "Ann", "Lee", None, "F")], PID_COLS)
    cda = spark.createDataFrame([("d1", "Zoë", "O'Neil", dt.date(1980, 2, 29), "F")], CDA_COLS)
    return csv, pid, cda


def test_patient_crosswalk_matches_across_feeds(spark):
    x = {r.mpi_id: r for r in silver.patient_crosswalk(silver.patient_records(*_people(spark))).collect()}
    matched = [r for r in x.values() if not r.mpi_id.startswith("MPI-")]
    assert len(matched) == 1
    m = matched[0]
    assert (m.csv_patient_id, m.hl7_patient_id, m.ccda_patient_id, m.source_priority) == ("c0", "h1", "d1", "CSV")
    assert (m.first_name, m.last_name, m.sex) == ("ZOË", "O'NEIL", "F")
    assert x["MPI-CSV-c2"].last_name is None and x["MPI-CSV-c2"].source_priority == "CSV"
    assert x["MPI-HL7-h2"].hl7_patient_id == "h2"
    lk = {(r.feed, r.source_id): r.mpi_id for r in silver.patient_lookup(
        silver.patient_crosswalk(silver.patient_records(*_people(spark)))).collect()}
    assert ("CSV", "c1") not in lk and lk[("CSV", "c0")] == m.mpi_id


def test_name_crosswalks(spark):
    pv1 = spark.createDataFrame([
        ("", "", "", "7", "Kim", "Li", "", "", "", "", "", "", "gen hospital "),
        ("9", "Ray", "Bo", "", "", "", "", "", "", "", "", "", "FAC9"),
    ], "attending_id string, attending_last_name string, attending_first_name string, referring_id string, "
       "referring_last_name string, referring_first_name string, consulting_id string, consulting_last_name string, "
       "consulting_first_name string, admitting_id string, admitting_last_name string, admitting_first_name string, "
       "loc_facility string")
    providers = spark.createDataFrame([("p1", "LI KIM"), ("p2", "Li Kim"), ("p3", "  ")], "id string, name string")
    prov = {r.name_key: r for r in silver.provider_crosswalk(pv1, providers).collect()}
    assert set(prov) == {"LI KIM", "BO RAY"}
    assert (prov["LI KIM"].csv_id, prov["LI KIM"].hl7_id, prov["LI KIM"].source_priority) == ("p2", "7", "CSV>HL7")
    assert prov["BO RAY"].source_priority == "HL7"
    orgs = spark.createDataFrame([("o1", "Gen Hospital", "X", "S"), ("o2", "", "Y", "T")],
                                 "id string, name string, city string, state string")
    fac = {r.name_key: r for r in silver.facility_crosswalk(pv1, orgs).collect()}
    assert set(fac) == {"GEN HOSPITAL", "FAC9"} and fac["GEN HOSPITAL"].city == "X"
    assert fac["GEN HOSPITAL"].facility_id == spark.range(1).select(
        F.md5(F.concat(F.lit("FAC:"), F.md5(F.lit("GEN HOSPITAL"))))).first()[0]


def test_contacts_and_merge(spark):
    lookup = spark.createDataFrame([("CSV", "c1", "M1")], "feed string, source_id string, mpi_id string")
    plans = spark.createDataFrame([
        ("c1", "e1", "2024-01-01T10:00:00Z", "Follow-up call", None),
        ("c2", "e2", "2024-01-02", "Diet", "  "),
        ("c3", "e3", "bad", "Call", None),
        ("c4", "e4", "2024-01-03", "x", "Appt booked"),
    ], "patient string, encounter string, start string, description string, reasondescription string")
    got = {r.encounter_id: r for r in silver.post_discharge_contacts(plans, lookup).collect()}
    assert got["e1"].contact_type == "FOLLOW_UP" and got["e1"].mpi_id == "M1"
    assert got["e2"].contact_type == "OTHER" and got["e2"].mpi_id == "c2"
    assert "e3" not in got and got["e4"].contact_type == "FOLLOW_UP"

    cols = silver.SILVER_PATIENT_COLUMNS
    schema = ", ".join(f"{c} {'timestamp_ntz' if c in ('created_at', 'updated_at') else 'string'}" for c in cols)

    def row(**kw):
        base = {c: None for c in cols}
        base.update(kw)
        return tuple(base[c] for c in cols)

    t0, t1 = D(2024, 1, 1), D(2024, 2, 1)
    stored = spark.createDataFrame([row(patient_id="p", source_system="CSV", city="Springfield", state="MA",
                                        record_source_id="1", created_at=t0, updated_at=t0)], schema)
    incoming = spark.createDataFrame([row(patient_id="p", source_system="CSV", city="Unknown", state="NY",
                                          record_source_id="2"),
                                      row(patient_id="q", source_system="HL7", city="X", record_source_id="3")],
                                     schema)
    merged = {r.patient_id: r for r in silver.merge_patients(stored, incoming, F.lit(t1)).collect()}
    assert (merged["p"].city, merged["p"].state) == ("Springfield", "NY")
    assert (merged["p"].created_at, merged["p"].updated_at) == (t0, t1)
    assert merged["q"].created_at == t1


def test_patient_merge_takes_the_last_row_and_no_blank_ids(spark):
    from clinarc.operators.csv_bronze import csv_to_bronze

    header = ",".join(["Id", "BIRTHDATE"])
    lines = spark.createDataFrame(
        [("csv/a/patients.csv", 1, header), ("csv/a/patients.csv", 9, "p,1990-01-01"),
         ("csv/a/patients.csv", 10, "p,1991-01-01"), ("csv/a/patients.csv", 11, ",1992-01-01")],
        "filename string, row_number long, line string")
    pid = spark.createDataFrame([], "patient_id string, first_name string, last_name string, middle_name string, "
                                "dob_date date, sex string, street_1 string, street_2 string, city string, "
                                "state string, postal_code string, filename string, file_row_number long")
    people = spark.createDataFrame([], "patient_id string, given_name string, family_name string, date_of_birth date, "
                                   "gender_code string, ethnicity_code string, street_address_line string, "
                                   "city string, state string, postal_code string, doc_id string")
    now = F.lit("2024-01-01").cast("timestamp_ntz")
    incoming = silver.silver_patients(csv_to_bronze(lines, "patients"), pid, people, now)
    merged = silver.merge_patients(spark.createDataFrame([], incoming.schema), incoming, now).collect()
    assert [(r.patient_id, str(r.birth_date)) for r in merged] == [("p", "1991-01-01")]
