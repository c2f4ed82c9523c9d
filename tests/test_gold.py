import datetime as dt
import random

from pyspark.sql import functions as F

from clinarc.operators import allergy, followup, readmission
from clinarc.operators import medication_errors as me
from clinarc.operators.temporal import blocks_of_day, day_blocks, next_event
from clinarc.sources.sinks import replace_by_file, upsert

D = dt.datetime
ENC = "encounter_id string, patient_id string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, " \
      "encounter_class string, preadmit_number string, facility_id string, source_system string"


def _enc(spark, rows):
    return spark.createDataFrame([(*r, None, None, "CSV") for r in rows], ENC)


def test_readmission_window_edges(spark):
    dis = D(2024, 1, 1, 12)
    rows = [
        ("idx", "p", D(2024, 1, 1, 8), dis, "inpatient"),
        ("same", "p", dis, D(2024, 1, 1, 13), "E"),                        # admit at discharge: out
        ("d30", "p", dis + dt.timedelta(days=30), None, "OBS"),            # exactly 30 days: in
        ("late", "p", dis + dt.timedelta(days=30, seconds=1), None, "I"),  # one second later: out
        ("nod", "q", D(2024, 1, 1), None, "I"),                            # no discharge: no index
        ("unk", "p", dis + dt.timedelta(days=2), None, "home"),            # unknown class: not a follower
        ("unk", "p", dis + dt.timedelta(days=2), None, "home"),
    ]
    fact = {r.encounter_id: r for r in readmission.fact_readmission(_enc(spark, rows)).collect()}
    idx = fact["idx"]
    assert idx.origin_class == "INPATIENT"
    assert idx.next_admit_ts_any == dis + dt.timedelta(days=30)
    assert idx.readmit_30d_to_observation == 1 and idx.readmit_30d_to_emergency == 0
    assert idx.inpatient_to_observation_readmission_flag == 1
    assert idx.readmitted_in_30days_flag == 1
    # "same" never follows itself (its admit precedes its discharge) but d30 is 29 days 23 h after it.
    assert fact["same"].next_admit_ts_any == dis + dt.timedelta(days=30)
    assert "nod" not in fact and "unk" not in fact
    cls = {r.encounter_id: r for r in readmission.encounter_classes(_enc(spark, rows)).collect()}
    assert cls["unk"].encounter_class_norm == "UNKNOWN"
    assert cls["idx"].los_days == 240 / 1440


def test_next_event_matches_brute_force(spark):
    rnd = random.Random(7)
    base = D(2024, 1, 1)
    left = [(f"k{rnd.randint(0, 3)}", base + dt.timedelta(hours=rnd.randint(0, 200)), i) for i in range(60)]
    right = [(f"k{rnd.randint(0, 3)}", base + dt.timedelta(hours=rnd.randint(0, 200)), rnd.randint(0, 9))
             for _ in range(80)]
    left += [(None, base, 999), ("k1", None, 998)]
    ldf = spark.createDataFrame(left, "k string, t timestamp_ntz, id int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, v int")
    for strict in (True, False):
        got = {r.id: (r.first, r.small) for r in next_event(
            ldf, rdf, "k", "t", "rt", {"first": F.col("rt"), "small": F.struct("rt", "v")}, strict).collect()}
        for k, t, i in left:
            cands = [(rt, v) for rk, rt, v in right if k is not None and t is not None and rk == k
                     and (rt > t if strict else rt >= t)]
            exp = min(cands) if cands else None
            assert got[i][0] == (exp[0] if exp else None)
            assert (tuple(got[i][1]) if got[i][1] else None) == exp


def test_followup_rules(spark):
    n0 = D(2024, 1, 10, 10, 59)
    notifs = spark.createDataFrame([
        ("m1", "v1", n0, "HL7", "DISCHARGE"),
        ("m2", "v2", n0, "HL7", "DISCHARGE"),
        ("m3", None, n0, "CCDA", "PLAN_OF_CARE"),
    ], "mpi_id string, encounter_id string, notif_ts timestamp_ntz, source_system string, notif_type string")
    contacts = spark.createDataFrame([
        ("m1", "e", n0, "OTHER", "CSV"), ("m1", "e", n0, "FOLLOW_UP", "CSV"),
        ("m2", "e", D(2024, 1, 12, 10, 0), "FOLLOW_UP", "CSV"),   # 48 hour boundaries
        ("m3", "e", D(2024, 1, 12, 11, 0), "FOLLOW_UP", "CSV"),   # 49 hour boundaries
        ("zz", "e", n0, "FOLLOW_UP", "CSV"),
    ], "mpi_id string, encounter_id string, contact_ts timestamp_ntz, contact_type string, source_system string")
    first = {r.mpi_id: r for r in followup.followup_first_contact(notifs, contacts).collect()}
    assert first["m1"].first_contact_type == "FOLLOW_UP" and first["m1"].hours_to_contact == 0
    assert first["m2"].hours_to_contact == 48 and first["m3"].hours_to_contact == 49
    enc = spark.createDataFrame([
        ("m2", "v2", "HL7", "I", D(2024, 1, 1), D(2024, 1, 10, 9, 0), None, None, None),
        ("m2", "r1", "HL7", "I", D(2024, 1, 11), None, None, None, None),
        ("m2", "r2", "HL7", "I", D(2024, 1, 12, 9, 0), None, None, None, None),
        ("m2", "r3", "HL7", "I", D(2024, 1, 12, 10, 0), None, None, None, None),
    ], "mpi_id string, encounter_id string, source_system string, encounter_class string, admit_ts timestamp_ntz, "
       "discharge_ts timestamp_ntz, facility_id string, provider_id string, payer_id string")
    pairs = followup.readmit_48h(enc).collect()
    assert sorted(p.readmit_encounter_id for p in pairs) == ["r1", "r2"]
    kpi = {r.mpi_id: r for r in followup.followup_kpi_encounter(
        followup.followup_first_contact(notifs, contacts), followup.readmit_48h(enc)).collect()}
    assert kpi["m2"].readmit_48h_flag == 1 and kpi["m2"].followup_48h_flag == 1
    assert kpi["m3"].followup_48h_flag == 0 and kpi["m3"].readmit_48h_flag == 0
    monthly = followup.followup_kpi_monthly(followup.followup_kpi_encounter(
        followup.followup_first_contact(notifs, contacts), followup.readmit_48h(enc)), enc).collect()
    assert sum(r.disch_notif_cnt for r in monthly) == 3


def test_ade_dedupe_and_top_agents(spark):
    sa = spark.createDataFrame([
        ("p1", "s1", D(2024, 1, 1, 8), "c1", "Penicillin", "MEDICATION", "SEVERE", None, "HL7", "penicillin", "penicillin"),
        ("p1", "s1", D(2024, 1, 1, 9), "c1", "Penicillin", "MEDICATION", "MILD", None, "CSV", "penicillin", "penicillin"),
        ("p1", "s1", D(2024, 1, 2, 9), "c2", "Aspirin", "MEDICATION", None, None, "CSV", "aspirin", "aspirin"),
        ("p2", "s2", D(2024, 1, 3, 9), "c3", "Peanut", "FOOD", "MODERATE", None, "CSV", "peanut (substance)", None),
        ("p2", "s2", None, "c3", "Peanut", "FOOD", None, None, "CSV", "peanut", "peanut"),
    ], ", ".join(f"{c} {'timestamp_ntz' if c == 'event_dt' else 'string'}" for c in allergy.SILVER_ALLERGY_COLUMNS))
    ev = allergy.ade_events(sa).collect()
    assert len(ev) == 3
    pen = [e for e in ev if e.agent_norm == "PENICILLIN"][0]
    assert pen.event_dt == D(2024, 1, 1, 9) and pen.severity_bkt == "MILD" and pen.is_drug_event == 1
    assert [e.agent_norm for e in ev if e.mpi_id == "p2"] == ["PEANUT"]
    top = allergy.ade_top_agents(allergy.ade_drug_events(allergy.ade_events(sa))).collect()
    assert [(t.agent_norm, t.agent_rank) for t in top] == [("ASPIRIN", 1), ("PENICILLIN", 2)]
    proxy = allergy.silver_adr_proxy(sa).collect()
    assert sorted(r.code for r in proxy) == ["c1", "c1", "c2"]
    rates = allergy.ade_rate_monthly(allergy.ade_monthly(allergy.ade_events(sa), sa)).first()
    assert (rates.ade_events_drug, rates.ade_events_all, rates.members_obs) == (2, 3, 2)
    assert rates.ade_per_100_drug == 100.0 and rates.ade_per_100_all == 150.0


def test_medication_error_rules(spark):
    meds = spark.createDataFrame([
        ("k1", "m1", "Penicillin V 250 MG", D(2024, 1, 1)),
        ("k1", "m2", "Ibuprofen 200 MG", D(2024, 1, 2)),
        ("k2", "314076", "lisinopril 10 MG", D(2024, 1, 3)),
    ], "patient_key string, med_code string, med_code_or_text string, start_dt timestamp_ntz")
    alls = spark.createDataFrame([
        ("k1", "Penicillin (substance)", "Rash", "MILD", None),
        ("k1", "", "x", None, None),
        ("k2", "Penicillin", None, None, None),
    ], "patient_key string, allergen_term string, reaction string, severity string, start_dt timestamp_ntz")
    dx = spark.createDataFrame([("k2", "314529007")], "patient_key string, code string")
    inputs = {"medications": meds, "allergies": alls, "diagnoses": dx}
    dac = me.drug_allergy_conflicts(inputs, salts=3).collect()
    assert [(r.patient_key, r.drug, r.allergen) for r in dac] == [("k1", "Penicillin V 250 MG", "Penicillin (substance)")]
    rules = spark.createDataFrame([("314076", "314529007", 1, None), ("LISINOPRIL", "X", 2, None)],
                                  "drug_text_or_code string, contra_dx_code string, rule_id long, rule_desc string")
    ci = me.contraindications(inputs, rules).collect()
    assert [(r.patient_key, r.rule_id) for r in ci] == [("k2", 1)]
    errs = me.medication_errors(me.drug_allergy_conflicts(inputs, salts=3), me.contraindications(inputs, rules))
    enc = spark.createDataFrame([
        ("k1", "near", D(2023, 12, 30, 0, 0), D(2023, 12, 30, 0, 0)),   # ends exactly 48 h before
        ("k1", "far", D(2024, 1, 3, 1, 0), None),                        # 49 h after
        ("k2", "a", D(2024, 1, 2, 0, 0), D(2024, 1, 10)),
        ("k2", "b", D(2024, 1, 4, 0, 0), None),
    ], "mpi_id string, encounter_id string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz")
    linked = {r.patient_key: r.encounter_id for r in me.errors_with_encounter(errs, enc).collect()}
    assert linked == {"k1": "near", "k2": "a"}


def test_upsert_and_replace(spark):
    now1, now2 = F.lit(D(2024, 1, 1)), F.lit(D(2024, 2, 1))
    s1 = spark.createDataFrame([("a", "x1"), ("b", "y1")], "k string, v string")
    t1 = upsert(None, s1, ["k"], now1)
    s2 = spark.createDataFrame([("a", "x2"), ("c", "z2")], "k string, v string")
    t2 = {r.k: r for r in upsert(t1, s2, ["k"], now2).collect()}
    assert (t2["a"].v, t2["a"].created_at, t2["a"].updated_at) == ("x2", D(2024, 1, 1), D(2024, 2, 1))
    assert (t2["b"].v, t2["b"].updated_at) == ("y1", D(2024, 1, 1))
    assert t2["c"].created_at == D(2024, 2, 1)
    again = upsert(upsert(t1, s2, ["k"], now2), s2, ["k"], now2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upsert(t1, s2, ["k"], now2).collect()))
    tgt = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 3)], "file_name string, v int")
    batch = spark.createDataFrame([("f1", 9)], "file_name string, v int")
    once = replace_by_file(tgt, batch, batch)
    twice = replace_by_file(once, batch, batch)
    assert sorted(map(tuple, once.collect())) == [("f1", 9), ("f2", 3)]
    assert sorted(map(tuple, twice.collect())) == [("f1", 9), ("f2", 3)]


def test_day_blocks_cover_each_day_once(spark):
    spans = spark.createDataFrame([(0, 0), (-3, 9), (5, 300), (17_000, 2_932_896)], "a int, b int")
    for row in spans.select("a", "b", day_blocks(F.col("a"), F.col("b")).alias("blocks")).collect():
        assert len(row.blocks) < 50
        days = {row.a - 1, row.a, (row.a + row.b) // 2, row.b, row.b + 1}
        found = spark.createDataFrame([(d,) for d in days], "d int").select("d", blocks_of_day(F.col("d")).alias("own")).collect()
        assert all(len(set(f.own) & set(row.blocks)) == (row.a <= f.d <= row.b) for f in found)


def test_next_event_of_one_busy_patient_is_linear(spark):
    times = spark.range(200_000).selectExpr("'p' as k", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id / 4) as t")
    found = next_event(times, times, "k", "t", "t", {"next": F.col("t")}, strict=True)
    assert found.where("next is null").count() == 1
    assert found.where("next <= t").count() == 0
