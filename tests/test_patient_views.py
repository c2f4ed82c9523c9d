"""Timeline, demographic history and raw-file landing on small made-up rows."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from clinarc.operators import patient_history, silver, timeline

START = dt.datetime(2020, 1, 1)


def test_events_fall_into_the_latest_starting_stay(spark):
    rng = random.Random(3)
    hours = lambda n: START + dt.timedelta(hours=n)
    stays = []
    for k in range(300):
        admit = rng.randrange(2000)
        end = rng.choice([None, admit, admit + rng.randrange(60), admit + rng.randrange(1500), admit - 5])
        stays.append((rng.choice("ab"), None if k % 50 == 0 else f"e{k:03}", "CSV", hours(admit), None if end is None else hours(end)))
    encounters = spark.createDataFrame(stays, "mpi_id string, encounter_id string, source_system string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz")
    seen = [(rng.choice("abc"), hours(rng.randrange(-10, 3600)), " x ", " ") for _ in range(400)] + [("a", None, "x", ""), (None, START, "x", "")]
    raw = spark.createDataFrame([*seen, seen[0]], "mpi_id string, at timestamp_ntz, code string, description string")
    found = timeline.patient_timeline([timeline.events(raw, "LAB", F.lit("HL7"), F.col("at"))], encounters).collect()

    def stay(patient, at):
        inside = [(-(a - START).total_seconds(), e is None, e or "") for p, e, _, a, d in stays if p == patient and a <= at <= (d or a)]
        return (min(inside)[2] or None) if inside else None

    wanted = Counter((p, t, "LAB", "HL7", "x", None, stay(p, t)) for p, t in {(p, t) for p, t, *_ in seen if p and t})
    wanted += Counter({(p, a, "ENCOUNTER", s, None, None, e) for p, e, s, a, _ in stays})
    assert Counter(map(tuple, found)) == wanted


def _delivery(spark, sequence, rows):
    """Made-up patients: file, row, ID, last name, city, income."""
    data = spark.createDataFrame(rows, "src_filename string, src_row_number long, id string, last string, city string, income string")
    for name in ("birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "suffix", "maiden", "marital", "ethnicity", "gender",
                 "birthplace", "address", "state", "county", "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage"):
        data = data.withColumn(name, F.lit(None).cast("string"))
    return patient_history.delivered_patients(silver.csv_silver_patients(data), sequence)


def test_history_grows_by_deliveries(spark):
    first = _delivery(spark, 0, [("b", 2, "p1", "Ode", "Rom", "5"), ("b", 3, "p1", "Ode", "Ulm", "5"), ("b", 4, "p2", "Ray", None, None), ("b", 5, None, "X", "Y", "1")])
    later = _delivery(spark, 1, [("a", 2, "p1", "Unknown", " ", "7"), ("a", 3, "p2", "Ray", None, None), ("a", 4, "p3", "New", "Bari", None)])
    last = _delivery(spark, 2, [("c", 2, "p1", "Ode", "Rom", None), ("c", 3, "p2", "Ray", "Ulm", "2")])
    wanted = {
        ("p1", 1, "b", "a", (), "Ode", "Ulm", 5), ("p1", 2, "a", "c", ("income",), "Ode", "Ulm", 7), ("p1", 3, "c", None, ("city",), "Ode", "Rom", 7),
        ("p2", 1, "b", "c", (), "Ray", "Unknown", None), ("p2", 2, "c", None, ("city", "income"), "Ray", "Ulm", 2), ("p3", 1, "a", None, (), "New", "Bari", None),
    }
    grown = patient_history.extend_history(patient_history.extend_history(patient_history.extend_history(None, first), later), last)
    for history in (grown, patient_history.extend_history(None, first.unionByName(later).unionByName(last))):
        rows = history.select("patient_id", "version", "valid_from", "valid_to", "changed_columns", "last_name", "city", "income").collect()
        assert {(*r[:4], tuple(r[4]), *r[5:]) for r in rows} == wanted and len(rows) == len(wanted)


def _put(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
