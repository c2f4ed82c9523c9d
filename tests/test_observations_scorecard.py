"""Observations, typed extracts and the KPI scorecard against hand-written rows."""

import datetime as dt

from clinarc.operators.observations import observation_times, silver_observations
from clinarc.operators.scorecard import kpi_scorecard, patients_so_far
from clinarc.sources import formats

AT = dt.datetime(2020, 1, 2, 3, 4, 5)
LATER = dt.datetime(2020, 1, 2, 4, 0, 0)
LINE = "filename string, file_row_number long, message_id string, observation_ts timestamp_ntz"
OBX = LINE + ", patient_id string, observation_code string, observation_text string, observation_value string, units_code string"
ENTRY = "patient_id string, start_iso timestamp_ntz, code string, description string, value string, unit string"


def test_missing_times_come_from_the_request_above(spark):
    obr = spark.createDataFrame([("f", 2, "m", AT), ("f", 5, "m", LATER), ("f", 8, "m", None), ("f", 1, None, AT)], LINE)
    obx = spark.createDataFrame(
        [("f", 1, "m", None), ("f", 3, "m", None), ("f", 4, "m", LATER), ("f", 6, "m", None), ("f", 9, "m", None),
         ("f", 10, None, None), ("g", 3, "m", None)], LINE)
    found = {(r["filename"], r["file_row_number"]): r["observation_ts"] for r in observation_times(obx, obr).collect()}
    assert found == {("f", 1): None, ("f", 3): AT, ("f", 4): LATER, ("f", 6): LATER, ("f", 9): None, ("f", 10): None, ("g", 3): None}


def test_observations_of_three_feeds(spark):
    csv = spark.createDataFrame([("2020-01-02T03:04:05Z", "p", "c", " Pulse ", "1e3", " ")] * 2,
                                "date string, patient string, code string, description string, value string, units string")
    obx = spark.createDataFrame([("f", 1, "m", AT, "h", "c", "Pulse", "-7.50", "/min")], OBX)
    results = spark.createDataFrame([("d", None, "c", None, None, "kg")], ENTRY)
    vitals = spark.createDataFrame([("d", AT, "c", "Weight", "<5", "kg")], ENTRY)
    lookup = spark.createDataFrame([("HL7", "h", "master"), ("CSV", "h", "other")], "feed string, source_id string, mpi_id string")
    rows = silver_observations(csv, obx, obx.select("filename", "file_row_number", "message_id", "observation_ts").limit(0),
                               results, vitals, lookup).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("p", "CSV", AT, "c", "Pulse", "1e3", None, None), ("master", "HL7", AT, "c", "Pulse", "-7.50", -7.5, "/min"),
        ("d", "CCDA", None, "c", None, None, None, "kg"), ("d", "CCDA", AT, "c", "Weight", "<5", None, "kg")], key=str)


def test_cells_that_do_not_fit_their_type(spark):
    assert [formats.column_type(c) for c in ("START", "LastBilledDate1", "ZIP", "LAT", "TOTALCOST", "CODE", "UNCOVERED_ENCOUNTERS")] == [
        "timestamp", "timestamp", "string", "decimal", "decimal", "string", "decimal"]
    bronze = spark.createDataFrame(
        [("2020-02-30", "p", "e", "08", "Flu", "12.50", "f", 2), ("2020-02-28", "p", "e", "08", None, "1,5", "f", 3)],
        "date string, patient string, encounter string, code string, description string, base_cost string, src_filename string, src_row_number long")
    typed = formats.apply_types(bronze, "immunizations")
    assert [(r["date"], r["code"], r["base_cost"] and float(r["base_cost"])) for r in typed.orderBy("src_row_number").collect()] == [
        (None, "08", 12.5), (dt.datetime(2020, 2, 28), "08", None)]
    bad = formats.unreadable_cells(bronze, "immunizations").orderBy("src_row_number").collect()
    assert [tuple(r) for r in bad] == [("f", 2, "immunizations", "DATE", "2020-02-30"), ("f", 3, "immunizations", "BASE_COST", "1,5")]
    filled = {r["column_name"]: r["readable"] for r in formats.filled_cells(typed, "immunizations").collect()}
    assert filled == {"DATE": 1, "PATIENT": 2, "ENCOUNTER": 2, "CODE": 2, "DESCRIPTION": 1, "BASE_COST": 1}


def test_patients_so_far_counts_each_patient_once(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3)]
    events = [(s, p, months[(i * 7 + len(p)) % 3]) for i, (s, p) in enumerate([("flu", "a"), ("flu", "bb"), ("flu", "a"), ("td", "a"), ("flu", "ccc"), ("flu", "bb")])]
    found = {(r["segment"], r["month"]): r["patients"] for r in
             patients_so_far(spark.createDataFrame(events, "segment string, patient_id string, month date")).collect()}
    assert found == {(s, m): len({p for s2, p, m2 in events if s2 == s and m2 <= m}) for s, _, m in events}


def test_scorecard_rates(spark):
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    rows = kpi_scorecard(
        spark.createDataFrame([(AT, 1), (AT, 0), (None, 1)], "discharge_date timestamp_ntz, readmitted_in_30days_flag int"),
        spark.createDataFrame([(jan, 1, 2), (jan, 0, 2), (feb, 0, 0)], "kpi_month date, followup_48h_cnt long, eligible_cnt long"),
        spark.createDataFrame([(jan, 3, 4)], "period_month date, ade_events_drug long, members_obs long"),
        spark.createDataFrame([(jan, 1, 8)], "month date, error_count long, members long"),
        spark.createDataFrame([("a", jan, "flu"), ("b", jan, "td"), ("a", feb, "td")], "patient_id string, imm_date date, clinical_group string"),
    ).collect()
    assert {tuple(r) for r in rows} == {
        ("READMISSION_30D", jan, "", 1, 2, 50.0), ("FOLLOWUP_48H", jan, "", 1, 4, 25.0), ("FOLLOWUP_48H", feb, "", 0, 0, None),
        ("ADE", jan, "", 3, 4, 75.0), ("MEDICATION_ERROR", jan, "", 1, 8, 125.0), ("IMMUNIZATION", jan, "flu", 1, 2, 50.0),
        ("IMMUNIZATION", jan, "td", 1, 2, 50.0), ("IMMUNIZATION", feb, "td", 2, 2, 100.0)}
