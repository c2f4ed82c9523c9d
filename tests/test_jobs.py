"""Batch jobs: reruns leave written tables unchanged; crosswalk snapshots upsert."""

import datetime as dt
import os

from clinarc.plans import jobs
from clinarc.plans.feeds import Feeds, SharedFeeds


def _rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_rerun_changes_nothing(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "csv")
    jobs.csv_batch_ingest(spark, root, out)
    first = {e: _rows(spark, f"{out}/bronze/{e}") for e in ("patients", "encounters", "allergies")}
    report = _rows(spark, f"{out}/file_report")
    jobs.csv_batch_ingest(spark, root, out)
    assert {e: _rows(spark, f"{out}/bronze/{e}") for e in first} == first
    assert _rows(spark, f"{out}/file_report") == report


def test_crosswalk_snapshots_keep_created_at(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "xw")
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    p0 = jobs.refresh_crosswalks(spark, root, out, now=t0)
    p1 = jobs.refresh_crosswalks(spark, root, out, now=t1)
    assert p0["facility_crosswalk"].endswith("v=0") and p1["facility_crosswalk"].endswith("v=1")
    v1 = spark.read.parquet(p1["facility_crosswalk"]).collect()
    assert v1 and all(r.created_at == t0 and r.updated_at == t1 for r in v1)
    assert jobs.read_snapshot(spark, f"{out}/facility_crosswalk").count() == len(v1)


def test_shared_inputs_are_stored_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    shared, plain = SharedFeeds(spark, root), Feeds(spark, root)
    found = {n: getattr(shared, n) for n in ("encounter_union", "patient_lookup")}
    found |= {"hl7_pv1": shared.pv1, "csv_encounters": shared.bronze("encounters")}
    for name, rows in found.items():
        assert all(f"/{name}-" in path for path in rows.inputFiles()), name
    assert shared.bronze("encounters") is found["csv_encounters"]
    assert sorted(map(str, found["encounter_union"].collect())) == sorted(map(str, plain.encounter_union.collect()))
