"""Round trips: render text from known values, run the real operator, compare."""

import csv
import datetime as dt
import io
import random

from clinarc.operators import csv_bronze, hl7

ALPHABET = "abcXYZ ,\"'-é|^~"


def _word(rnd, n=8):
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, n)))


def test_csv_round_trip(spark):
    # Made-up cell values with commas, quotes and blanks.
    rnd = random.Random(11)
    cols = csv_bronze.ENTITY_COLUMNS["conditions"]
    rows = [[_word(rnd) for _ in cols] for _ in range(200)]
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows([[c.upper() for c in cols], *rows])
    lines = [("x/conditions.csv", i + 1, line) for i, line in enumerate(buf.getvalue().split("\n")) if line]
    df = spark.createDataFrame(lines, "filename string, row_number long, line string")
    got = {r.src_row_number: [r[c] for c in cols] for r in csv_bronze.csv_to_bronze(df, "conditions").collect()}
    for i, row in enumerate(rows):
        assert got[i + 2] == [v.strip() or None for v in row], (i, row)


def test_hl7_round_trip(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)

    def safe(n=6):
        return "".join(rnd.choice("abcXYZ é'-") for _ in range(rnd.randint(0, n)))

    lines, expected = [], {}
    for m in range(40):
        ids = [(f"{rnd.randint(1, 999)}", rnd.choice(["A", "B", "ZZ", ""]), rnd.choice(["MR", "PI", "DL", "SS", ""]))
               for _ in range(rnd.randint(1, 3))]
        ranked = sorted(enumerate(ids), key=lambda x: (0 if x[1][2] in ("MR", "PI", "RI") else 1,
                                                       tuple(-ord(ch) for ch in x[1][1]) + (1,), x[0]))
        first, last = safe(), safe()
        birth = t0 - dt.timedelta(days=rnd.randint(0, 30000))
        pid = "PID|1||" + "~".join(f"{i}^^^{a}^{t}" for i, a, t in ids) + f"||{last}^{first}||{birth:%Y%m%d}|F"
        admit = t0 + dt.timedelta(minutes=rnd.randint(0, 10 ** 6))
        pv1 = "PV1|1|I|W^1^1^" + safe() + "|" * 40 + f"|{admit:%Y%m%d%H%M%S}|"
        base = m * 3
        lines += [(f"f{m % 4}.hl7", base + 1, f"MSH|^~\\&|A|B|||x||ADT^A01|C{m}|P|2.5", t0),
                  (f"f{m % 4}.hl7", base + 2, pid, t0), (f"f{m % 4}.hl7", base + 3, pv1, t0)]
        expected[(f"f{m % 4}.hl7", f"C{m}")] = (ranked[0][1][0], first, last, birth.date(), admit)
    df = spark.createDataFrame(lines, "filename string, file_row_number long, line string, load_ts timestamp_ntz")
    ml = hl7.hl7_message_lines(df)
    pids = {(r.filename, r.message_id): r for r in hl7.hl7_segments(ml, "PID").collect()}
    pv1s = {(r.filename, r.message_id): r for r in hl7.hl7_segments(ml, "PV1").collect()}
    assert len(pids) == len(expected) == len(pv1s)
    for k, (pat, first, last, dob, admit) in expected.items():
        assert (pids[k].patient_id, pids[k].first_name, pids[k].last_name, pids[k].dob_date) == (pat, first, last, dob)
        assert pv1s[k].admit_ts == admit and pv1s[k].patient_id == pat
