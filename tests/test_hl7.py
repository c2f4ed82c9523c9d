import datetime as dt

from clinarc.operators import hl7

T0 = dt.datetime(2024, 1, 5, 9, 0, 0)

# Made-up HL7 lines for the test; names and identifiers are invented.
FILE_A = [
    "FHS|^~\\&|BATCH",
    "MSH|^~\\&|APP|FAC|||20240105083000||ADT^A03|MSG1|P|2.5\r",
    "EVN|A03|20240105083000-0500||||20240105081500+0100|FAC",
    "PID|1||900^^^STATE^DL~123^^^HOSP^MR^MAIN~777^^^ZZZ^PI||Doe^Sam^Q||19800229|U|||1 Elm St^^Springfield^MA^01101^US",
    "PID|1||555^^^A^MR||Other^Pat||19700101|F",
    "AL1|1|DA^Drug allergy|7980^Penicillin^RXNORM|SV^Severe|Rash~~Hives~Angioedema~Hives|20240102",
    "AL1|2|FA^Food allergy|F1^Peanut^LOCAL|MI^Mild||202401021230",
    "PV1|1|I|WARD^ -12^1^Gen Hospital^^^B1^2^east wing||||9^Smith^Ann|||MED^internal medicine|||||VIP|7^Ray^Bo||I|V1^^^NVH"
    + "|" * 24 + "|20240101080000|20240132080000",
    "MSH|^~\\&|APP|FAC|||2024010600000||ORM^O01|MSG2|P|2.5",
    "ORC|NW|PL1|FL1||SC||||20240106000000|||55^Jones^Kim",
    "OBR|1|PL1|FL1|2951-2^Sodium^LN|R||20240106000000" + "|" * 17 + "|X",
]
FILE_B = [
    "MSH|^~\\&|APP|FAC|||20240105083000||ADT^A03|MSG1|P|2.5",
    "NTE|1|L|" + "long comment " * 200,
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "filename string, file_row_number long, line string, load_ts timestamp_ntz")


def _raw(spark):
    rows = [("a.hl7", i + 1, line, T0) for i, line in enumerate(FILE_A)]
    rows += [("a.hl7", 2, FILE_A[1], T0)]  # exact duplicate row
    rows += [("b_resend.hl7", i + 1, line, T0) for i, line in enumerate(FILE_B)]
    return _lines(spark, rows)


def test_message_lines_forward_fill_and_cleanup(spark):
    ml = hl7.hl7_message_lines(_raw(spark)).orderBy("filename", "file_row_number").collect()
    assert len(ml) == len(FILE_A) + len(FILE_B)
    a = [r for r in ml if r.filename == "a.hl7"]
    assert a[0].message_id is None and a[0].segment_type == "FHS"
    assert [r.message_id for r in a[1:8]] == ["MSG1"] * 7
    assert a[8].message_id == "MSG2"
    assert not a[1].line.endswith("\r")
    b = [r for r in ml if r.filename == "b_resend.hl7"]
    assert [r.message_id for r in b] == ["MSG1", "MSG1"]


def test_forward_fill_across_blocks(spark):
    rows = [("big.hl7", 1, "MSH|x|x|x|x|x|x|x|x|M1", T0), ("big.hl7", 5, "PID|1", T0),
            ("big.hl7", 9, "EVN|A01", T0), ("big.hl7", 10, "MSH|x|x|x|x|x|x|x|x|M2", T0),
            ("big.hl7", 31, "AL1|1", T0)]
    ml = hl7.hl7_message_lines(_lines(spark, rows), block_rows=4).orderBy("file_row_number").collect()
    assert [r.message_id for r in ml] == ["M1", "M1", "M1", "M2", "M2"]


def test_message_index_patient_choice(spark):
    ml = hl7.hl7_message_lines(_raw(spark))
    idx = {(r.filename, r.message_id): r for r in hl7.hl7_message_index(ml).collect()}
    m1 = idx[("a.hl7", "MSG1")]
    # First PID by row wins; MR/PI/RI beat DL, then authority descending: ZZZ (PI) before HOSP (MR).
    assert (m1.patient_id, m1.patient_id_type, m1.patient_id_auth) == ("777", "PI", "ZZZ")
    assert m1.segment_count == 7 and m1.message_type == "ADT^A03"
    assert m1.message_ts == dt.datetime(2024, 1, 5, 8, 30)
    m2 = idx[("a.hl7", "MSG2")]
    assert m2.patient_id is None and m2.message_ts is None  # 13-digit time, no PID
    assert idx[("b_resend.hl7", "MSG1")].segment_count == 2
    orphans = hl7.hl7_orphan_lines(ml).collect()
    assert [(o.filename, o.file_row_number) for o in orphans] == [("a.hl7", 1)]


def test_segments(spark):
    ml = hl7.hl7_message_lines(_raw(spark))
    al1 = {r.set_id: r for r in hl7.hl7_segments(ml, "AL1").collect()}
    assert al1["1"].reaction_first == "Angioedema"
    assert al1["1"].reaction_list == "Angioedema, Hives, Hives, Rash"
    assert al1["1"].id_dt_ts == dt.datetime(2024, 1, 2)
    assert al1["2"].reaction_first is None and al1["2"].reaction_list is None
    assert al1["2"].id_dt_ts is None  # 12 digits
    assert al1["1"].patient_id == "777"  # two PIDs still give one row per AL1
    evn = hl7.hl7_segments(ml, "EVN").first()
    assert evn.recorded_ts == dt.datetime(2024, 1, 5, 8, 30)
    assert evn.event_occurred_ts == dt.datetime(2024, 1, 5, 8, 15)
    pv1 = hl7.hl7_segments(ml, "PV1").first()
    assert pv1.loc_room == "12" and pv1.loc_room_numeric == 12.0
    assert pv1.hospital_service_desc == "Internal Medicine"
    assert pv1.vip_indicator == "VIP" and pv1.admitting_id == "7"
    assert pv1.visit_number == "V1" and pv1.visit_assigning_authority == "NVH"
    assert pv1.admit_ts == dt.datetime(2024, 1, 1, 8) and pv1.discharge_ts is None  # day 32
    pid = hl7.hl7_segments(ml, "PID").orderBy("file_row_number").first()
    assert pid.dob_date == dt.date(1980, 2, 29) and pid.city == "Springfield"
    obr = hl7.hl7_segments(ml, "OBR").first()
    assert obr.result_status == "X" and obr.service_text == "Sodium" and obr.placer_order_number == "PL1"
    orc = hl7.hl7_segments(ml, "ORC").first()
    assert orc.order_control == "NW" and orc.ordering_provider_last == "Jones"
    nte = hl7.hl7_segments(ml, "NTE").first()
    assert len(nte.comment) == len("long comment " * 200)
