"""Incremental landing of HL7 lines and C-CDA documents into tables that only grow.

A file's derived rows depend on that file alone, so each micro-batch recomputes
the files it touched, from all their landed rows, and writes the result below its
own ``batch_id``; the list of those files comes last.  A file's current rows are
those of the latest batch that lists it.  So a reload replaces everything the file
produced before, also where it now produces nothing; a batch that fails half-way
stays invisible, and its replay overwrites nothing but its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators import ccda, hl7
from clinarc.sources.landing import CCDA_DOCUMENTS_SCHEMA, HL7_LINES_SCHEMA

DEFAULT_BUCKETS = 64


class _Batch:
    """The tables of one micro-batch below ``out``; ``key`` names the column of the source file."""

    def __init__(self, rows: DataFrame, batch_id: int, out: str, key: str, buckets: int):
        self._spark, self._out, self._id = rows.sparkSession, out, int(batch_id)
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        landed = rows.withColumns({"bucket": bucket, "batch_id": F.lit(self._id)})
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(f"{out}/bronze"))
        self._files = rows.select(F.col(key).alias("source_file")).distinct()
        # At most ``buckets`` small numbers; they prune the scan of what landed before.
        touched = [r[0] for r in landed.select("bucket").distinct().collect()]
        self.empty = not touched
        if touched:
            self.rows = (self._spark.read.parquet(f"{out}/bronze").where(F.col("bucket").isin(touched))
                         .join(self._files, F.col(key) == F.col("source_file"), "left_semi").select(rows.columns))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._out}/{name}/batch_id={self._id}"
        df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Make this batch's rows the current ones of its files."""
        self.write(self._files, "_files")


def _start(spark: SparkSession, schema, source: str, glob: str, max_files: int | None, process, checkpoint: str,
           available_now: bool):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    w = reader.parquet(source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def hl7_stream_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str = "*.parquet",
                      buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Land newly arrived HL7 lines (Parquet files of ``hl7_lines`` rows in the
    folder ``source`` whose names match ``glob``) and keep the message index, the
    eleven segment tables and the quarantine current; read them with
    :func:`read_table`.

    Returns the started streaming query; with ``available_now`` it stops by
    itself once every file present at start has been processed."""

    def process(rows: DataFrame, batch_id: int) -> None:
        batch = _Batch(rows, batch_id, out, "filename", buckets)
        if batch.empty:
            return
        lines = batch.write(hl7.hl7_message_lines(batch.rows), "message_lines")
        patients = hl7.hl7_message_patients(lines)
        for segment in hl7.SEGMENT_TYPES:
            batch.write(hl7.hl7_segments(lines, segment, patients), f"segments/{segment.lower()}")
        batch.write(hl7.hl7_orphan_lines(lines), "quarantine")
        batch.write(hl7.hl7_message_index(lines), "message_index")
        batch.publish()

    return _start(spark, HL7_LINES_SCHEMA, source, glob, max_files_per_trigger, process, checkpoint, available_now)


def ccda_stream_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str = "*.parquet",
                       buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Process newly appended C-CDA documents: a file seen again with a later load
    replaces everything it produced before, in all eleven domains, and its
    manifest row is written after the domain rows."""

    def process(rows: DataFrame, batch_id: int) -> None:
        batch = _Batch(rows, batch_id, out, "file_name", buckets)
        if batch.empty:
            return
        parsed = batch.write(ccda.ccda_parse_documents(batch.rows), "_parsed")
        for domain in ccda.DOMAINS:
            batch.write(ccda.ccda_domain(parsed, domain, lineage=True), f"domains/{domain}")
        batch.write(ccda.ccda_manifest(parsed), "manifest")
        batch.publish()

    return _start(spark, CCDA_DOCUMENTS_SCHEMA, source, glob, max_files_per_trigger, process, checkpoint,
                  available_now)


def read_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current rows of table ``name`` that a streaming ingest keeps below ``out``."""
    rows = spark.read.parquet(f"{out}/{name}")
    current = spark.read.parquet(f"{out}/_files").groupBy("source_file").agg(F.max("batch_id").alias("_current"))
    key = "filename" if "filename" in rows.columns else "file_name"
    latest = (rows[key] == current["source_file"]) & (rows["batch_id"] == current["_current"])
    return rows.join(current, latest, "left_semi").drop("batch_id")
