"""Readers for the raw landing feeds.

The landing zone holds one table per feed (HL7 lines, C-CDA documents, CSV
extract lines, reference lookups).  Files that arrive as text are turned into
the same shapes by :func:`read_lines` and :func:`read_xml_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "hl7_lines",
    "ccda_documents",
    "csv_lines",
    "csv_master_lines",
    "csv_patient_changes",
    "allergen_lookup",
    "contra_rules",
)

HL7_LINES_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("file_row_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

CCDA_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def load_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, stored as Parquet at ``{root}/{name}.parquet``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown landing table {name!r}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_source(root: str, name: str) -> str:
    """Where a stream finds the files of a landed table, be it stored as one Parquet file or as a folder of them.

    File streams refuse the plain path of a single file, but take a pattern that matches it."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_lines(spark: SparkSession, path: str, glob: str = "*", line_col: str = "line",
               row_col: str = "file_row_number") -> DataFrame:
    """One row per non-blank line of every matching text file.

    Returns ``(filename, <row_col>, <line_col>)`` with 1-based line numbers.  Each
    file is read whole (``wholetext``) so its line numbers are exact; lines end
    in CR, LF or CRLF.  Blank lines are skipped but keep their numbering gap.
    One file must fit in a task; very large ones belong in :func:`land_lines`.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("filename"), "value")
    )
    exploded = raw.select("filename", F.posexplode(F.split("value", "\r\n|\r|\n")).alias("pos", line_col))
    return exploded.where(F.trim(F.col(line_col)) != "").select(
        "filename", (F.col("pos") + 1).cast("long").alias(row_col), line_col
    )


def land_lines(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Store the lines of text files below ``out``, each file read by as many tasks as its size calls for.

    Returns ``(filename, row_number, line)`` and the partition columns of ``path``.  Line
    numbers are exact and count blank lines: a task knows a line's place in its range of
    bytes, and a running sum over the ranges of a file, a row each, gives what comes before."""
    files = spark.read.text(path)
    folders = [c for c in files.columns if c != "value"]
    ranges = files.select(
        *folders, F.col("_metadata.file_path").alias("filename"), F.col("_metadata.file_block_start").alias("_range"),
        # Rises by one from line to line of a range.
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    writer = ranges.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*folders) if folders else writer).parquet(out)
    stored = spark.read.schema(ranges.schema).parquet(out)
    before = F.sum("_lines").over(Window.partitionBy("filename").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored.groupBy("filename", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    starts = starts.select("filename", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # Stored, so that reading a part of the lines later doesn't count all of them again.
    starts.write.parquet(f"{out}/_ranges")
    starts = spark.read.schema(starts.schema).parquet(f"{out}/_ranges")
    return stored.join(starts, ["filename", "_range"]).select(*folders, "filename", (F.col("_at") + F.col("_shift")).alias("row_number"), "line")


def read_xml_documents(spark: SparkSession, path: str, glob: str = "*.xml") -> DataFrame:
    """One row per XML file: ``(file_name, doc, load_ts)``; the text stays unparsed.

    ``load_ts`` is the file's modification time, so reruns see the same value.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("doc"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("load_ts"),
    )


def read_table_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
                     glob: str | None = None) -> DataFrame:
    """Read extract files of a declared format into a typed table by a fixed schema.

    ``fmt`` is ``csv`` (header row, optional double quotes, cells trimmed, empty
    and ``NULL`` cells as NULL), ``pipe`` (the same with ``|`` separators),
    ``json`` (one object per line) or ``parquet``.  Nothing is inferred; rows that
    do not fit the schema get NULLs in the offending cells.
    """
    reader = spark.read.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt in ("csv", "pipe"):
        return (
            reader.option("header", "true")
            .option("sep", "|" if fmt == "pipe" else ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true")
            .option("nullValue", "NULL")
            .option("emptyValue", None)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")
