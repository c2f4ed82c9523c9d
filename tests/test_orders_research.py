"""Orders followed to their results, and the extract without identifying data, on made-up rows."""

import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from clinarc.operators.orders import order_turnaround
from clinarc.operators.research import keyed_id, without_identity

T0 = dt.datetime(2024, 1, 1, 8)
PLACE = "filename string, file_row_number long, message_id string"


def test_orders_from_request_to_result(spark):
    def after(hours):
        return T0 + dt.timedelta(hours=hours)

    orc = spark.createDataFrame([
        ("o", 2, "m1", "NW", " A1 ", T0, "p1"), ("o_resend", 2, "m1", "NW", "A1", after(1), "p1"),
        ("o", 5, "m2", "NW", "B2", T0, "p2"), ("o", 7, "m3", "CA", "C3", T0, "p3"), ("o", 9, "m4", "NW", " ", T0, "p4"),
    ], f"{PLACE}, order_control string, placer_order_number string, transaction_ts timestamp_ntz, patient_id string")
    obr = spark.createDataFrame([
        ("o", 3, "m1", "A1", "glu", None, "p1"), ("r", 2, "r1", "A1", "", "F", "p1"), ("r", 6, "r1", "", "na", "F", "p1"), ("r", 8, "r1", "D4", "k", "F", None),
        ("r_resend", 2, "r1", "A1", "", "F", "p1"),
    ], f"{PLACE}, placer_order_number string, service_code string, result_status string, patient_id string")
    findings = [(3, "glu", after(5), "9", "H"), (4, "glu", after(5), "9", "H"), (5, "hba", after(2.5), "5", "N"), (7, "na", after(0), "1", "L")]
    obx = spark.createDataFrame(
        [(f, n, "r1", *rest) for f in ("r", "r_resend") for n, *rest in findings if f == "r" or n < 6] + [("o", 4, "m1", "x", T0, "1", "H")],
        f"{PLACE}, observation_code string, observation_ts timestamp_ntz, observation_value string, abnormal_flags string")
    messages = spark.createDataFrame([(f, m, "ORU^R01" if m == "r1" else "ORM^O01") for f, m in (("r", "r1"), ("r_resend", "r1"), ("o", "m1"), ("o", "m2"))],
                                     "filename string, message_id string, message_type string")
    lookup = spark.createDataFrame([("HL7", "p1", "master1"), ("CSV", "p2", "other")], "feed string, source_id string, mpi_id string")
    got = {r[0]: tuple(r)[1:] for r in order_turnaround(orc, obr, obx, messages, lookup).collect()}
    assert got == {
        "A1": ("master1", "glu", T0, after(2.5), 2.5, 2, 1, "RESULTED"),
        "B2": ("p2", None, T0, None, None, 0, 0, "OPEN"),
        "C3": ("p3", None, None, None, None, 0, 0, "CANCELLED"),
        "D4": (None, "k", None, None, None, 0, 0, "RESULTED"),
    }


def test_extract_hides_who_and_when(spark):
    day = dt.datetime(2020, 12, 31, 23)
    events = spark.createDataFrame([
        ("a", day, "DIAGNOSIS", "CSV", "1", "free text", "e1"), ("a", day + dt.timedelta(hours=2), "DIAGNOSIS", "CSV", "1", None, None),
        ("a", day + dt.timedelta(hours=2), "DIAGNOSIS", "CSV", "1", None, None), ("b", day, "ENCOUNTER", "HL7", None, None, "e2"), ("c", day, "ALLERGY", "HL7", "2", None, None),
    ], "mpi_id string, event_ts timestamp_ntz, event_type string, source_system string, code string, description string, encounter_id string")
    people = spark.createDataFrame([("a", 1931, "F", "MA"), ("b", 1931, "M", None)], "mpi_id string, birth_year int, sex string, state string")
    key = "k" * 70
    ids = {m: hmac.new(key.encode(), m.encode(), hashlib.sha256).hexdigest() for m in "abc"}
    rows = sorted(map(tuple, without_identity(events, people, key).collect()), key=repr)
    assert rows == sorted([
        (ids["a"], None, "F", "MA", "DIAGNOSIS", "CSV", "1", 2020, 0), *[(ids["a"], None, "F", "MA", "DIAGNOSIS", "CSV", "1", 2021, 1)] * 2,
        (ids["b"], 1931, "M", None, "ENCOUNTER", "HL7", None, 2020, 0), (ids["c"], None, None, None, "ALLERGY", "HL7", "2", 2020, 0)], key=repr)
    short = spark.createDataFrame([("é",)], "m string").select(keyed_id(F.col("m"), "s")).first()[0]
    assert short == hmac.new(b"s", "é".encode(), hashlib.sha256).hexdigest()
