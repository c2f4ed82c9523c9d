import csv

import pytest
from pyspark.sql import functions as F

from clinarc.operators import ccda, csv_bronze

HEADER = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"


def _csv(spark, rows):
    return spark.createDataFrame(rows, "filename string, row_number long, line string")


def test_csv_cells_match_python_csv(spark):
    lines = [
        'a,"b, with comma",c',
        '"say ""hi""",x,"",y',
        ',,lead,',
        'pad , "q,r" ,z',
        '"open,quote',
    ]
    df = _csv(spark, [("x/conditions.csv", i + 2, line) for i, line in enumerate(lines)])
    got = [list(r.cells) for r in csv_bronze.csv_data_rows(df).orderBy("row_number").collect()]
    assert got == [next(csv.reader([line])) for line in lines[:4]] + [got[4]]


def test_bronze_and_file_report(spark):
    rows = [
        ("e/conditions.csv", 1, HEADER),
        ("e/conditions.csv", 2, "2020-01-01,, p1 ,e1,C1,Flu"),
        ("e/conditions.csv", 3, "2020-01-01,,p1,e1,C1,Flu"),
        ("e/conditions.csv", 4, "2020-01-01,,p2"),
        ("e/conditions.csv", 5, "   "),
        ("e/conditions.csv", 6, '2020-01-01,,p3,e3,C3,"a, b",extra'),
        ("f/conditions.csv", 1, HEADER),
    ]
    df = _csv(spark, rows)
    b = csv_bronze.csv_to_bronze(df, "conditions").orderBy("src_row_number").collect()
    assert [r.src_row_number for r in b] == [2, 3, 4, 6]
    assert b[0].patient == "p1" and b[0].stop is None
    assert b[2].encounter is None and b[2].description is None
    assert b[3].description == "a, b"
    rep = {r.filename: r for r in csv_bronze.csv_file_report(df).collect()}
    e = rep["e/conditions.csv"]
    assert (e.entity, e.expected_columns, e.data_rows, e.short_rows, e.long_rows) == ("conditions", 6, 4, 1, 1)
    f = rep["f/conditions.csv"]
    assert (f.data_rows, f.short_rows, f.long_rows) == (0, 0, 0)


# Made-up C-CDA documents for the test; every identifier is invented.
DOC = """<?xml version="1.0"?>
<ClinicalDocument xmlns="urn:hl7-org:v3">
  <id root="1.2.3" extension="DOC1"/>
  <recordTarget><patientRole>
    <id root="9.9"/>
    <id root="1.2.4" extension="123"/>
    <id root="1.2.5" extension="456" assigningAuthorityName="HOSP"/>
    <addr><streetAddressLine>1 Elm</streetAddressLine><city>Springfield</city></addr>
    <telecom value="mailto:a@b.c"/><telecom value="tel:555"/>
    <patient><name><given>Sam</given><family>Doe</family></name>
      <administrativeGenderCode code="F"/><birthTime value="19800229120000"/></patient>
  </patientRole></recordTarget>
  <component><structuredBody>
    <component><section><title> Encounters </title>
      <entry><encounter><code code="E1" displayName="Visit" codeSystemName="SNOMED-CT"/>
        <effectiveTime value="20240101"><low value="20240105080000"/><high value="20240105090000-0500"/></effectiveTime>
      </encounter></entry>
      <entry><encounter><code code="E2"/><effectiveTime value="20240106"/></encounter></entry>
    </section></component>
    <component><section><code code="48765-2"/><title>Adverse reactions</title>
      <text><table><thead><tr><th>Substance</th><th>Start</th><th>Code</th></tr></thead>
        <tbody><tr><td>Peanut</td><td>2020-01-01T10:00:00+02:00</td><td>http://snomed.info/sct 762952008</td></tr>
        <tr><td> </td><td></td><td></td></tr></tbody></table></text>
    </section></component>
    <component><section><title>PLAN</title>
      <entry><act><code code="P1"><originalText>Call patient</originalText></code>
        <effectiveTime value="2024-01-07T09:30:00Z"/></act></entry>
    </section></component>
    <component><section><title>Plan of Treatment</title>
      <entry><act><code code="P2" displayName="Ignored"/></act></entry>
    </section></component>
    <component><section><title>Immunizations</title>
      <entry><substanceAdministration><effectiveTime value="20230101"/><consumable><manufacturedProduct>
        <manufacturedMaterial><code code="08" displayName="Hep B"/></manufacturedMaterial>
      </manufacturedProduct></consumable></substanceAdministration></entry>
    </section></component>
  </structuredBody></component>
</ClinicalDocument>"""


def test_ccda_tables(spark):
    docs = spark.createDataFrame(
        [("d1.xml", DOC, None), ("d2.xml", "<ClinicalDocument xmlns='urn:hl7-org:v3'/>", None),
         ("d3.xml", "", None)],
        "file_name string, doc string, load_ts timestamp_ntz")
    p = ccda.ccda_parse_documents(docs)
    ids = {r.file_name: r for r in ccda.ccda_identifiers(p).collect()}
    assert (ids["d1.xml"].patient_id, ids["d1.xml"].patient_id_rule) == ("456", "authority")
    assert ids["d1.xml"].document_id == "DOC1"
    assert ids["d1.xml"].ids_all == ["9.9|", "1.2.4|123", "1.2.5|456"]
    assert ids["d2.xml"].patient_id_rule == "hash" and len(ids["d2.xml"].patient_id) == 32
    enc = ccda.ccda_domain(p, "encounters").orderBy("code").collect()
    assert [(e.code, e.start_raw, e.stop_raw) for e in enc] == [
        ("E1", "20240105080000", "20240105090000-0500"), ("E2", "", "")]
    assert str(enc[0].stop_iso) == "2024-01-05 09:00:00"
    alg = ccda.ccda_domain(p, "allergies").collect()
    assert [(a.substance_desc, a.substance_code_system, a.substance_code) for a in alg] == [
        ("Peanut", "http://snomed.info/sct", "762952008")]
    assert str(alg[0].start_iso) == "2020-01-01 10:00:00"
    plan = ccda.ccda_domain(p, "plan_of_care").collect()
    assert [(r.code, r.description, str(r.start_iso)) for r in plan] == [("P1", "Call patient", "2024-01-07 09:30:00")]
    imm = ccda.ccda_domain(p, "immunizations").collect()
    assert imm[0].code == "08"
    demo = ccda.ccda_demographics(p).where("doc_id = 'd1.xml'").first()
    assert (demo.phone_raw, demo.email_raw, str(demo.date_of_birth)) == ("555", "a@b.c", "1980-02-29")
    assert demo.patient_id_root == "9.9" and demo.patient_id_extension is None
    man = {r.file_name: r for r in ccda.ccda_manifest(p).collect()}
    assert man["d1.xml"].count_encounters == 2 and man["d1.xml"].count_allergies == 1
    assert man["d3.xml"].status == "rejected" and man["d3.xml"].count_encounters == 0
    secs = ccda.ccda_sections(p).where("file_name = 'd1.xml'").orderBy("section_no").collect()
    assert [s.title for s in secs][:2] == ["Encounters", "Adverse reactions"]


def test_narrative_rows_stand_in_for_missing_entries(spark):
    # Made-up document: two sections without coded entries, one with.
    table = ("<text><table><tr><th>Start</th><th>Item</th><th>Code</th><th>Answer</th></tr>"
             "<tr><td>20240102</td><td>Smoking</td><td>http://x.org/s 77</td><td>never</td></tr>"
             "<tr><td> </td><td/><td/><td/></tr><tr><td/><td>Diet</td><td>D5</td></tr></table></text>")
    coded = "<entry><observation><code code='C1'/></observation></entry>"
    doc = "<ClinicalDocument xmlns='urn:hl7-org:v3'><component><structuredBody>" + "".join(
        f"<component><section><title>{title}</title>{table}{entries}</section></component>"
        for title, entries in (("Social History", ""), ("Social again", coded), ("Plan", ""))
    ) + "</structuredBody></component></ClinicalDocument>"
    p = ccda.ccda_parse_documents(spark.createDataFrame([("n.xml", doc, None)], "file_name string, doc string, load_ts timestamp_ntz"))
    social = {(r.start_raw, r.description, r.code_system, r.code, r.value) for r in ccda.ccda_domain(p, "social_history").collect()}
    assert social == {("20240102", "Smoking", "http://x.org/s", "77", "never"), ("", "Diet", "", "D5", ""), ("", "", "", "C1", "")}
    assert ccda.ccda_domain(p, "plan_of_care").count() == 2
    rows = ccda.ccda_narrative_rows(p).where("section_no = 1").orderBy("row_no").collect()
    assert [r.cells[1] for r in rows] == ["Smoking", "Diet"] and rows[0].headers == ["start", "item", "code", "answer"]


@pytest.mark.parametrize("line", [
    'a,"' + 'x""y, ' * 20_000 + '",b', 'a,"open quote, b', '"q",,"",z', 'plain,cells', '"a"tail,b'])
def test_cells_of_any_length(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(csv_bronze.csv_cells(F.col("line")).alias("c")).first().c
    expected = ['"open quote', " b"] if "open" in line else next(csv.reader([line]))
    assert got[-len(expected):] == expected
