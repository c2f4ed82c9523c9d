"""Gold operators against plain-Python brute force on the real sample's Silver inputs."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from clinarc.operators import followup, readmission
from clinarc.plans.feeds import Feeds

CLASSES = readmission.KNOWN_CLASSES


def _norm(c):
    up = (c or "").strip().upper()
    for norm, codes in readmission.CLASS_CODES.items():
        if up in codes:
            return norm
    return "UNKNOWN"


def test_readmission_fact_matches_brute_force(spark, data_root):
    enc = Feeds(spark, f"{data_root}/sf0.001").silver_encounters
    rows = {tuple(r) for r in enc.collect()}  # identical rows count once
    cols = enc.columns
    recs = [dict(zip(cols, r)) for r in rows]
    for r in recs:
        r["cls"] = _norm(r["encounter_class"])
    expected = {}
    for a in recs:
        if a["discharge_ts"] is None or a["cls"] == "UNKNOWN":
            continue
        key = (a["source_system"], a["patient_id"], a["encounter_id"], a["discharge_ts"])
        horizon = a["discharge_ts"] + dt.timedelta(days=30)
        fol = [b for b in recs if b["patient_id"] == a["patient_id"] and b["cls"] != "UNKNOWN"
               and b["admit_ts"] is not None and a["discharge_ts"] < b["admit_ts"] <= horizon]
        nxt = {c: min((b["admit_ts"] for b in fol if b["cls"] == c), default=None) for c in CLASSES}
        expected[key] = (min(a["cls"], expected.get(key, (a["cls"],))[0]),
                         min((b["admit_ts"] for b in fol), default=None), nxt)
    got = {(r.source_system, r.patient_id, r.encounter_id, r.discharge_date): r
           for r in readmission.fact_readmission(enc).collect()}
    assert set(got) == set(expected)
    for k, (origin, any_ts, nxt) in expected.items():
        g = got[k]
        assert g.origin_class == origin
        assert g.next_admit_ts_any == any_ts
        for c in CLASSES:
            assert g[f"next_admit_ts_to_{c.lower()}"] == nxt[c]
            assert g[f"readmit_30d_to_{c.lower()}"] == (1 if nxt[c] else 0)


def test_first_contact_matches_brute_force(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    notifs = [r.asDict() for r in f.discharge_notifications.collect()]
    contacts = [r.asDict() for r in f.post_discharge_contacts.collect()]
    got = sorted((tuple(r) for r in followup.followup_first_contact(
        f.discharge_notifications, f.post_discharge_contacts).collect()), key=repr)
    expected = []
    for n in notifs:
        cands = [c for c in contacts if n["mpi_id"] is not None and c["mpi_id"] == n["mpi_id"]
                 and n["notif_ts"] is not None and c["contact_ts"] >= n["notif_ts"]]
        best = min(cands, key=lambda c: (c["contact_ts"], c["contact_type"] != "FOLLOW_UP"), default=None)
        hours = None
        if best:
            a = n["notif_ts"].replace(minute=0, second=0, microsecond=0)
            b = best["contact_ts"].replace(minute=0, second=0, microsecond=0)
            hours = int((b - a).total_seconds() // 3600)
        expected.append((n["mpi_id"], n["encounter_id"], n["notif_ts"], n["source_system"],
                         best["contact_ts"] if best else None, best["contact_type"] if best else None, hours))
    assert got == sorted(expected, key=repr)


def test_readmit_48h_matches_brute_force(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    enc = f.encounter_union
    recs = [r.asDict() for r in enc.distinct().collect()]

    def hours(a, b):
        a0 = a.replace(minute=0, second=0, microsecond=0)
        b0 = b.replace(minute=0, second=0, microsecond=0)
        return (b0 - a0).total_seconds() // 3600

    expected = {(a["mpi_id"], a["encounter_id"], a["discharge_ts"], b["encounter_id"], b["admit_ts"])
                for a in recs for b in recs
                if a["mpi_id"] is not None and a["mpi_id"] == b["mpi_id"] and a["discharge_ts"] is not None
                and b["admit_ts"] is not None and b["admit_ts"] > a["discharge_ts"]
                and hours(a["discharge_ts"], b["admit_ts"]) <= 48}
    got = [tuple(r) for r in followup.readmit_48h(enc).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_error_encounter_link_matches_brute_force(spark, data_root):
    from clinarc.operators import medication_errors as me
    from clinarc.plans import queries

    f = Feeds(spark, f"{data_root}/sf0.01")
    errors = queries._errors(f)
    enc = [r.asDict() for r in f.encounter_union.collect()]
    span = dt.timedelta(hours=48)
    expected = {}
    for e in (r.asDict() for r in errors.collect()):
        cands = [c for c in enc if c["mpi_id"] is not None and c["mpi_id"] == e["patient_key"]
                 and c["admit_ts"] is not None and e["incident_ts"] is not None
                 and c["admit_ts"] - span <= e["incident_ts"] <= (c["discharge_ts"] or c["admit_ts"]) + span]
        best = min(cands, key=lambda c: (abs((c["admit_ts"] - e["incident_ts"]).total_seconds()), c["admit_ts"],
                                         c["encounter_id"] or ""), default=None)
        expected[e["error_id"]] = (best["encounter_id"], best["admit_ts"]) if best else (None, None)
    got = {r.error_id: (r.encounter_id, r.admit_ts)
           for r in me.errors_with_encounter(errors, f.encounter_union).collect()}
    assert got == expected


def test_ade_events_match_brute_force(spark, data_root):
    from clinarc.operators import allergy
    from clinarc.plans import queries

    sa = queries._silver_allergy(Feeds(spark, f"{data_root}/sf0.01"))
    rows = [r.asDict() for r in sa.where("event_dt is not null").collect()]

    def agent(r):
        v = next((x for x in (r["standard_display"], r["display_group"], r["code"]) if x is not None), "UNKNOWN")
        return re.sub(r"\s*\((SUBSTANCE|ORGANISM|FINDING)\)\s*", "", v.upper())

    def nl(v):
        return (v is None, v or "")

    best = {}
    for r in rows:
        k = (r["mpi_id"], r["event_dt"].date(), agent(r))
        rank = (-r["event_dt"].timestamp(), nl(r["source_system"]), nl(r["code"]), nl(r["standard_display"]))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    got = {(r.mpi_id, r.event_dt.date(), r.agent_norm): (r.event_dt, r.source_system, r.code)
           for r in allergy.ade_events(sa).collect()}
    assert set(got) == set(best)
    for k, (_, r) in best.items():
        assert got[k][0] == r["event_dt"]


def test_patient_crosswalk_matches_brute_force(spark, data_root):
    from clinarc.operators import silver

    f = Feeds(spark, f"{data_root}/sf0.01")
    recs = silver.patient_records(f.bronze("patients"), f.pid, f.ccda_people).collect()
    groups = {}
    for r in recs:
        parts = [r.first, r.last, r.dob, r.sex]
        if all(p is not None for p in parts):
            key = "|".join([r.first, r.last, r.dob.isoformat(), r.sex])
            mpi = hashlib.md5(key.encode("utf-8")).hexdigest()
        elif r.source_id is not None:
            mpi = f"MPI-{r.feed}-{r.source_id}"
        else:
            continue
        groups.setdefault(mpi, []).append(r)
    got = {r.mpi_id: r for r in f.patient_crosswalk.collect()}
    assert set(got) == set(groups)
    order = ("CSV", "HL7", "CCDA")
    for mpi, rs in groups.items():
        for feed in order:
            ids = [r.source_id for r in rs if r.feed == feed and r.source_id is not None]
            assert got[mpi][f"{feed.lower()}_patient_id"] == (min(ids) if ids else None)
        assert got[mpi].source_priority == next(fd for fd in order if any(r.feed == fd for r in rs))


def test_upper_case_mapping_agrees_with_python(spark, data_root):
    # The match key upper-cases names in Spark; check it agrees with Python's mapping on the sample's names.
    pid = Feeds(spark, f"{data_root}/sf0.01").pid
    rows = pid.select("last_name", F.upper("last_name").alias("up")).distinct().collect()
    assert all(r.up == r.last_name.upper() for r in rows)


def test_silver_allergy_matches_brute_force(spark, data_root):
    from clinarc.operators import allergy
    from clinarc.plans import queries

    f = Feeds(spark, f"{data_root}/sf0.01")
    canonical = queries._canonical(f)
    normalized = allergy.allergy_normalize(canonical)
    rows = [r.asDict() for r in normalized.collect()]
    rows += [dict(r.asDict(), standard_display=r.display, display_group=None)
             for r in canonical.where("source_system = 'CCDA'").collect()]

    def nl(v):
        return (v is None, v or "")

    best = {}
    for r in rows:
        k = (r["mpi_id"], r["code"], r["event_dt"], r["source_system"])
        rank = tuple(nl(r[c]) for c in ("standard_display", "category", "severity", "reaction_text",
                                         "patient_source_id"))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    got = {(r.mpi_id, r.code, r.event_dt, r.source_system): r
           for r in allergy.silver_allergy(normalized, canonical).collect()}
    assert set(got) == set(best)
    for k, (_, r) in best.items():
        for c in ("standard_display", "category", "severity", "reaction_text", "patient_source_id"):
            assert got[k][c] == r[c]


def test_ade_monthly_matches_brute_force(spark, data_root):
    from clinarc.operators import allergy
    from clinarc.plans import queries

    sa = queries._silver_allergy(Feeds(spark, f"{data_root}/sf0.01"))
    ev = [r.asDict() for r in allergy.ade_events(sa).collect()]
    members = {}
    for r in sa.where("event_dt is not null").collect():
        members.setdefault(r.event_dt.date().replace(day=1), set()).add(r.mpi_id)
    expected = {}
    for month in {e["event_dt"].date().replace(day=1) for e in ev}:
        rows = [e for e in ev if e["event_dt"].date().replace(day=1) == month]
        expected[month] = (len({e["agent_norm"] for e in rows if e["is_drug_event"] == 1}),
                           len({e["agent_norm"] for e in rows}), len(members.get(month, set())))
    got = {r.period_month: (r.ade_events_drug, r.ade_events_all, r.members_obs)
           for r in allergy.ade_monthly(allergy.ade_events(sa), sa).collect()}
    assert got == {m: v for m, v in expected.items() if v[2] > 0}


def test_followup_monthly_matches_brute_force(spark, data_root):
    from clinarc.plans import queries

    f = Feeds(spark, f"{data_root}/sf0.01")
    kpi = [r.asDict() for r in queries._kpi(f).collect()]
    rank = {"CSV": 1, "HL7": 2}
    enc = {}
    for r in f.encounter_union.where("encounter_id is not null").collect():
        ids = (r.provider_id, r.facility_id, r.payer_id)
        # First by source priority, then the row with most IDs known, then the smallest IDs with NULL first.
        key = (rank.get(r.source_system, 3), sum(v is None for v in ids), tuple((v is not None, v or "") for v in ids))
        if r.encounter_id not in enc or key < enc[r.encounter_id][0]:
            enc[r.encounter_id] = (key, ids)
    expected = {}
    for k in kpi:
        ids = enc.get(k["encounter_id"], (None, (None, None, None)))[1]
        g = (k["notif_ts"].date().replace(day=1), *ids)
        n, e, fu = expected.get(g, (0, 0, 0))
        elig = k["readmit_48h_flag"] == 0
        expected[g] = (n + 1, e + elig, fu + (elig and k["followup_48h_flag"] == 1))
    got = {(r.kpi_month, r.provider_id, r.facility_id, r.payer_id): (r.disch_notif_cnt, r.eligible_cnt,
                                                                     r.followup_48h_cnt)
           for r in queries.followup_kpi_monthly(spark, f"{data_root}/sf0.01").collect()}
    assert got == expected
