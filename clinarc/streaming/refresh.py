"""Silver follow-up appends and Gold refresh driven by arriving source rows.

``silver_followup_stream`` lands the raw feeds as they arrive and appends to
Silver what each micro-batch changed.  ``gold_refresh_stream`` notes which feeds
changed and rebuilds the marts whose freshness target has come.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import silver
from clinarc.plans import jobs
from clinarc.plans.feeds import Feeds, materialize
from clinarc.sources.landing import CCDA_DOCUMENTS_SCHEMA, CSV_LINES_SCHEMA, HL7_LINES_SCHEMA

_SCHEMAS = {"hl7_lines": HL7_LINES_SCHEMA, "ccda_documents": CCDA_DOCUMENTS_SCHEMA, "csv_lines": CSV_LINES_SCHEMA,
            "csv_master_lines": CSV_LINES_SCHEMA}

# The column naming the unit that a derived row depends on (a whole HL7 or C-CDA
# file, a single CSV line), and the Silver tables that a feed adds to.
_UNITS = {"hl7_lines": "filename", "ccda_documents": "file_name", "csv_lines": None}
_TABLES = {
    "hl7_lines": ("encounter_union", "discharge_notifications"),
    "ccda_documents": ("encounter_union", "discharge_notifications"),
    "csv_lines": ("encounter_union", "post_discharge_contacts"),
}


def read_appended(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of a Silver table appended so far, without those that a reloaded file took back."""
    changes = spark.read.parquet(f"{out}/silver/{table}").drop("feed", "batch_id")
    added, withdrawn = (changes.where(F.col("withdrawn") == w).drop("withdrawn") for w in (False, True))
    return added.exceptAll(withdrawn)


def silver_followup_stream(spark: SparkSession, sources: dict[str, tuple[str, str]], static_root: str, out: str,
                           available_now: bool = True) -> DataFrame:
    """Stream the raw feeds in ``sources`` (hl7_lines, ccda_documents, csv_lines
    -> (landing folder, file-name glob)) and append to Silver the encounters,
    discharge notifications and post-discharge contacts they produce, joined to
    static crosswalks built once from the whole landing zone at ``static_root``.

    A derived row depends only on its own file (HL7, C-CDA) or line (CSV) plus the
    crosswalks.  Each micro-batch therefore derives the rows of the files it
    touched with and without its own lines and appends the difference: equal rows
    of different files all count, and stored rows are never changed.  Returns the
    notifications."""
    static = Feeds(spark, static_root)
    names = ("patient_lookup", "provider_crosswalk", "facility_crosswalk", "payer_crosswalk")
    lookup, *xwalks = (materialize(getattr(static, n), n) for n in names)

    def derive(feed: str, rows: DataFrame) -> dict[str, DataFrame]:
        inputs = {n: spark.createDataFrame([], _SCHEMAS[n]) for n in _UNITS}
        f = Feeds(spark, out, overrides={**inputs, feed: rows})
        build = {
            "encounter_union": lambda: silver.encounter_union(
                f.bronze("encounters"), f.pv1, f.in1, f.ccda_domain("encounters"), lookup, *xwalks),
            "discharge_notifications": lambda: silver.discharge_notifications(
                f.evn, f.pv1, f.ccda_domain("plan_of_care"), lookup),
            "post_discharge_contacts": lambda: silver.post_discharge_contacts(f.bronze("careplans"), lookup),
        }
        return {t: build[t]() for t in _TABLES[feed]}

    def process(feed: str, batch: DataFrame, batch_id: int) -> None:
        bronze, unit = f"{out}/bronze/{feed}", _UNITS[feed]
        batch.write.mode("overwrite").parquet(f"{bronze}/batch_id={int(batch_id)}")
        landed = spark.read.schema(f"{_ddl(feed)}, batch_id long").parquet(bronze)
        new = landed.where(F.col("batch_id") == int(batch_id))
        earlier = landed.where(F.col("batch_id") < int(batch_id))
        earlier = earlier.join(new.select(unit).distinct(), unit, "left_semi") if unit else earlier.limit(0)
        after = derive(feed, earlier.unionByName(new).drop("batch_id"))
        before = {} if earlier.isEmpty() else derive(feed, earlier.drop("batch_id"))
        for table, rows in after.items():
            changes = rows.withColumn("withdrawn", F.lit(False))
            if before:
                gone = before[table].exceptAll(rows).withColumn("withdrawn", F.lit(True))
                changes = rows.exceptAll(before[table]).withColumn("withdrawn", F.lit(False)).unionByName(gone)
            changes.write.mode("overwrite").parquet(f"{out}/silver/{table}/feed={feed}/batch_id={int(batch_id)}")

    for feed, (folder, glob) in sources.items():
        w = (spark.readStream.schema(_SCHEMAS[feed]).option("pathGlobFilter", glob).parquet(folder).writeStream
             .foreachBatch(lambda batch, batch_id, feed=feed: process(feed, batch, batch_id))
             .option("checkpointLocation", f"{out}/_checkpoints/{feed}"))
        q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
        if available_now:
            q.awaitTermination()
    return read_appended(spark, out, "discharge_notifications")


def _ddl(feed: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _SCHEMAS[feed])


# Mart families: the job that rebuilds them, their freshness target and their feeds.
_CLINICAL = ("hl7_lines", "ccda_documents", "csv_lines")
GOLD_MARTS: dict[str, tuple[Callable, dt.timedelta, tuple[str, ...]]] = {
    "immunization": (jobs.immunization_batch, dt.timedelta(minutes=10),
                     ("ccda_documents", "csv_lines", "csv_master_lines")),
    "ade": (jobs.ade_batch, dt.timedelta(minutes=5), _CLINICAL),
    "readmission": (jobs.readmission_batch, dt.timedelta(minutes=15), _CLINICAL),
    "followup": (jobs.followup_batch, dt.timedelta(days=30), (*_CLINICAL, "csv_master_lines")),
    "medication_errors": (jobs.medication_error_batch, dt.timedelta(days=30), (*_CLINICAL, "csv_master_lines")),
}

_CHANGES = "feed string, arrived_at timestamp_ntz"
_LOG = "mart string, built_at timestamp_ntz"


def gold_refresh_stream(spark: SparkSession, root: str, sources: dict[str, tuple[str, str]], out: str,
                        marts: dict[str, tuple[Callable, dt.timedelta, tuple[str, ...]]] | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Take in what arrived on ``sources`` (feed -> (folder, glob)) and rebuild the marts that are due.

    A mart is due when it was never built, or when the oldest change of its feeds
    that it lacks has waited for the mart's target.  Run this on a schedule: a run
    without arrivals still builds what an earlier one held back.  ``now`` defaults
    to the current UTC time.  Returns the log of builds (mart, built_at)."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    changes, log = f"{out}/_changes", f"{out}/_refresh_log"

    def note(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.distinct().withColumn("arrived_at", F.lit(now))
        arrived.write.mode("overwrite").parquet(f"{changes}/batch_id={int(batch_id)}")

    arriving = [
        spark.readStream.schema(_SCHEMAS[feed]).option("pathGlobFilter", glob).parquet(folder)
        .select(F.lit(feed).alias("feed"))
        for feed, (folder, glob) in sources.items()
    ]
    (reduce(DataFrame.union, arriving).writeStream.foreachBatch(note).option("checkpointLocation", f"{out}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())

    spark.createDataFrame([], _LOG).write.mode("append").parquet(log)
    spark.createDataFrame([], _CHANGES).write.mode("overwrite").parquet(f"{changes}/batch_id=-1")
    builds = dict(spark.read.schema(_LOG).parquet(log).groupBy("mart").agg(F.max("built_at")).collect())
    for mart, (job, target, feeds) in (marts or GOLD_MARTS).items():
        lacking = spark.read.schema(_CHANGES).parquet(changes).where(F.col("feed").isin(*feeds))
        if mart in builds:
            lacking = lacking.where(F.col("arrived_at") > F.lit(builds[mart]))
        oldest = lacking.agg(F.min("arrived_at")).first()[0]
        if oldest is not None and (mart not in builds or now - oldest >= target):
            job(spark, root, f"{out}/{mart}")
            spark.createDataFrame([(mart, now)], _LOG).write.mode("append").parquet(log)
    return spark.read.schema(_LOG).parquet(log)
