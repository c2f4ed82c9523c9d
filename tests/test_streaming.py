"""Streams equal batch after several micro-batches and a restart on one checkpoint."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from clinarc.operators import ccda, hl7
from clinarc.plans import queries
from clinarc.sources.landing import CCDA_DOCUMENTS_SCHEMA, CSV_LINES_SCHEMA, HL7_LINES_SCHEMA
from clinarc.streaming import ingest, refresh


def _land_in_parts(df, order_col, folder, parts):
    """Write ``df`` to ``folder`` as ``parts`` Parquet files in ``order_col`` order."""
    order = [order_col, *[c for c in df.columns if c != order_col]]
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.select(*cols).collect()), key=repr) == sorted(
        map(tuple, b.select(*cols).collect()), key=repr)


def test_hl7_stream_equals_batch(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/hl7_lines.parquet")
    staged = os.path.join(scratch, "staged")
    _land_in_parts(raw, "load_ts", staged, 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in range(1, 4):
        # One more landed file per run; each run resumes from the checkpoint.
        src = os.path.join(staged, f"part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"p{i}-{f}"))
        ingest.hl7_stream_ingest(spark, landing, out, ck, buckets=8).awaitTermination()
    ml = hl7.hl7_message_lines(raw)
    _same(ingest.read_table(spark, out, "message_index"), hl7.hl7_message_index(ml))
    _same(ingest.read_table(spark, out, "segments/pid"), hl7.hl7_segments(ml, "PID"))
    # A replay with nothing new leaves the tables unchanged.
    ingest.hl7_stream_ingest(spark, landing, out, ck, buckets=8).awaitTermination()
    _same(ingest.read_table(spark, out, "message_index"), hl7.hl7_message_index(ml))


def test_ccda_stream_equals_batch(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/ccda_documents.parquet")
    staged = os.path.join(scratch, "staged")
    _land_in_parts(raw, "load_ts", staged, 2)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in (1, 2):
        src = os.path.join(staged, f"part{i}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"p{i}-{f}"))
        ingest.ccda_stream_ingest(spark, landing, out, ck, buckets=8).awaitTermination()
    parsed = ccda.ccda_parse_documents(raw)
    _same(ingest.read_table(spark, out, "manifest"), ccda.ccda_manifest(parsed))
    _same(ingest.read_table(spark, out, "domains/encounters").drop("patient_ids_all", "source_system", "record_type"),
          ccda.ccda_domain(parsed, "encounters"))


def test_silver_followup_stream_equals_batch(spark, data_root, scratch):
    from clinarc.plans.feeds import Feeds

    root = f"{data_root}/sf0.001"
    sources = {}
    for name, order in (("hl7_lines", "load_ts"), ("ccda_documents", "load_ts"), ("csv_lines", "row_number")):
        staged, landing = os.path.join(scratch, f"staged_{name}"), os.path.join(scratch, name)
        _land_in_parts(spark.read.parquet(f"{root}/{name}.parquet"), order, staged, 2)
        os.makedirs(landing)
        for i in (1, 2):
            for f in os.listdir(os.path.join(staged, f"part{i}")):
                if f.endswith(".parquet"):
                    os.link(os.path.join(staged, f"part{i}", f), os.path.join(landing, f"p{i}-{f}"))
        sources[name] = (landing, "*.parquet")
    out = os.path.join(scratch, "out")
    got = refresh.silver_followup_stream(spark, sources, root, out)
    _same(got, Feeds(spark, root).discharge_notifications)
    again = refresh.silver_followup_stream(spark, sources, root, out)
    _same(again, Feeds(spark, root).discharge_notifications)


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


DAY = dt.datetime(2024, 1, 1)


def test_late_header_empties_the_quarantine(spark, scratch):
    """Made-up lines: the header of a message arrives after its patient line."""
    landing, out = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, [("a.hl7", 2, "PID|1||77^^^X^MR||DOE^ANN", DAY)], HL7_LINES_SCHEMA, landing)
    ingest.hl7_stream_ingest(spark, landing, out, f"{scratch}/ck").awaitTermination()
    assert ingest.read_table(spark, out, "quarantine").count() == 1
    header = "MSH|^~\\&|APP|FAC|||20240101||ADT^A01|M1|P|2.3"
    _arrive(spark, [("a.hl7", 1, header, DAY + dt.timedelta(days=1))], HL7_LINES_SCHEMA, landing)
    ingest.hl7_stream_ingest(spark, landing, out, f"{scratch}/ck").awaitTermination()
    assert ingest.read_table(spark, out, "quarantine").count() == 0
    assert [r["segment_count"] for r in ingest.read_table(spark, out, "message_index").collect()] == [2]


def test_reload_that_empties_a_domain(spark, data_root, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    raw = spark.read.parquet(f"{data_root}/sf0.001/ccda_documents.parquet")
    name = ccda.ccda_domain(ccda.ccda_parse_documents(raw), "encounters", lineage=True).first()["file_name"]
    first = raw.where(F.col("file_name") == name).orderBy(F.desc("load_ts")).first()
    _arrive(spark, [tuple(first)], CCDA_DOCUMENTS_SCHEMA, landing)
    ingest.ccda_stream_ingest(spark, landing, out, f"{scratch}/ck").awaitTermination()
    assert ingest.read_table(spark, out, "domains/encounters").count() > 0
    _arrive(spark, [(name, "", first["load_ts"] + dt.timedelta(days=1))], CCDA_DOCUMENTS_SCHEMA, landing)
    ingest.ccda_stream_ingest(spark, landing, out, f"{scratch}/ck").awaitTermination()
    assert ingest.read_table(spark, out, "domains/encounters").count() == 0


def test_gold_marts_follow_their_own_feeds(spark, scratch):
    built = []
    marts = {
        "shots": (lambda *_: built.append("shots"), dt.timedelta(minutes=10), ("csv_lines",)),
        "visits": (lambda *_: built.append("visits"), dt.timedelta(minutes=10), ("hl7_lines",)),
    }
    sources = {n: (f"{scratch}/{n}", "*.parquet") for n in ("csv_lines", "hl7_lines")}
    _arrive(spark, [("a.csv", 1, "x")], CSV_LINES_SCHEMA, sources["csv_lines"][0])
    _arrive(spark, [("a.hl7", 1, "MSH", DAY)], HL7_LINES_SCHEMA, sources["hl7_lines"][0])

    def run(minute):
        built.clear()
        refresh.gold_refresh_stream(spark, scratch, sources, f"{scratch}/out", marts, DAY + dt.timedelta(minutes=minute))
        return list(built)

    assert run(0) == ["shots", "visits"]
    _arrive(spark, [("b.csv", 1, "x")], CSV_LINES_SCHEMA, sources["csv_lines"][0])
    assert run(1) == []
    assert run(12) == ["shots"]  # nothing new arrived; the held-back lines are due
    assert run(30) == []


def _as_folders(spark, root, folder, names):
    """Copies of landed tables, each a folder of two Parquet files."""
    for name in names:
        spark.read.parquet(f"{root}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")


def test_ccda_table_stored_as_a_folder(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    _as_folders(spark, root, scratch, ["ccda_documents"])
    _same(queries.ccda_stream_ingest(spark, scratch), queries.ccda_manifest(spark, root))


def test_hl7_table_stored_as_a_folder(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    _as_folders(spark, root, scratch, ["hl7_lines"])
    _same(queries.hl7_stream_ingest(spark, scratch), queries.hl7_message_index(spark, root))


def test_followup_tables_stored_as_folders(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    _as_folders(spark, root, scratch, ["hl7_lines", "ccda_documents", "csv_lines", "csv_master_lines"])
    _same(queries.silver_followup_stream(spark, scratch), queries.discharge_notifications(spark, root))


def test_gold_marts_are_built_from_tables_stored_as_folders(spark, data_root, scratch, monkeypatch):
    marts = {"visits": (lambda *_: None, dt.timedelta(minutes=10), ("hl7_lines",))}
    monkeypatch.setattr(refresh, "GOLD_MARTS", marts)
    _as_folders(spark, f"{data_root}/sf0.001", scratch, ["hl7_lines", "ccda_documents", "csv_lines", "csv_master_lines"])
    assert [r["mart"] for r in queries.gold_refresh_stream(spark, scratch).collect()] == ["visits"]
