"""Intake of extracts delivered as CSV, pipe-delimited text, JSON or Parquet.

A delivery folder holds ``text/format=<csv, pipe or json>/entity=<entity>/`` and
``parquet/entity=<entity>/``.  CSV and pipe files start with a header; JSON files have one
object a line, named like the header.  JSON and Parquet put cells beyond the header into a
list ``extra``.  All four end up in the same typed tables, and rows that don't fit in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.operators.csv_bronze import ENTITY_COLUMNS, csv_cells
from clinarc.sources.formats import column_type, typed_cell
from clinarc.sources.landing import land_lines

FORMATS = ("csv", "pipe", "json", "parquet")
_SOURCE = ("format", "src_filename", "src_row_number", "content")


def _object_cells(found: Column, names: Column, entity: str) -> Column:
    """The cells of a JSON object in column order, then its ``extra`` ones; NULL for anything else.

    ``found`` is the object as a map and ``names`` holds its keys in lower case."""

    def value(name: str) -> Column:
        return F.get(F.map_values(found), F.array_position(names, name).cast("int") - 1)

    extra = F.coalesce(F.from_json(value("extra"), "array<string>"), F.array().cast("array<string>"))
    return F.when(found.isNotNull(), F.concat(F.array(*[value(c) for c in ENTITY_COLUMNS[entity]]), extra))


def text_rows(lines: DataFrame, entity: str) -> DataFrame:
    """Data rows of an entity's text files as cells; ``lines`` as :func:`land_lines` returns them."""
    rows = lines.where((F.col("entity") == entity) & (F.trim("line") != "") & ((F.col("format") == "json") | (F.col("row_number") > 1)))
    kind, line = F.col("format"), F.col("line")
    # Columns of their own, so that an object is parsed once and not for each of its cells.
    rows = rows.withColumn("_object", F.when(kind == "json", F.from_json(line, "map<string,string>")))
    rows = rows.withColumn("_names", F.transform(F.map_keys("_object"), F.lower))
    cells = F.when(kind == "csv", csv_cells(line)).when(kind == "pipe", csv_cells(line, "|")).when(
        kind == "json", _object_cells(F.col("_object"), F.col("_names"), entity))
    return rows.select("format", F.col("filename").alias("src_filename"), F.col("row_number").alias("src_row_number"), line.alias("content"), cells.alias("cells"))


def parquet_rows(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Rows of an entity's Parquet files as cells."""
    names = ENTITY_COLUMNS[entity]
    rows = spark.read.schema(", ".join(f"`{c}` string" for c in names) + ", extra array<string>").parquet(path)
    return rows.select(
        F.lit("parquet").alias("format"), F.col("_metadata.file_path").alias("src_filename"), (F.col("_metadata.row_index") + 1).alias("src_row_number"),
        F.to_json(F.struct(*names, "extra")).alias("content"), F.concat(F.array(*names), F.coalesce("extra", F.array().cast("array<string>"))).alias("cells"))


def checked(rows: DataFrame, entity: str) -> DataFrame:
    """Typed columns of each row; ``loaded`` tells if it fits, else ``reason`` says why not and ``content`` holds it whole.

    Cells are trimmed; empty ones and the text NULL are NULL.  Cells that a short row lacks are NULL too."""
    names = ENTITY_COLUMNS[entity]
    cells = [F.trim(F.get("cells", F.lit(i))) for i in range(len(names))]
    table = rows.select(*_SOURCE, F.size("cells").alias("_width"), F.col("cells").isNull().alias("_unread"),
                        *[F.when(~cell.isin("", "NULL"), cell).alias(c) for c, cell in zip(names, cells, strict=True)])
    faults = [F.when(F.col("_unread"), "not an object"), F.when(F.col("_width") > len(names), "more cells than columns")]
    faults += [F.when(F.col(c).isNotNull() & typed_cell(c).isNull(), f"{c.upper()} is no {column_type(c)}") for c in names if column_type(c) != "string"]
    reason = F.concat_ws("; ", *faults)
    found = table.select(*[typed_cell(c).alias(c) for c in names], *_SOURCE, reason.alias("reason")).withColumn("loaded", F.col("reason") == "")
    return found.withColumns({c: F.when(~F.col("loaded"), F.col(c)) for c in ("content", "reason")})


def take_in(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load a delivery folder into one table per entity below ``out``, split by ``loaded`` and ``format``.

    Returns delivered, loaded and quarantined rows for every entity and format; repeated rows each count."""
    lines = land_lines(spark, f"{folder}/text", f"{out}/lines")
    for entity in ENTITY_COLUMNS:
        rows = text_rows(lines, entity).unionByName(parquet_rows(spark, f"{folder}/parquet/entity={entity}", entity))
        checked(rows, entity).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("loaded", "format").parquet(
            f"{out}/tables/entity={entity}")
    stored = spark.read.schema("src_filename string, entity string, loaded boolean, format string").parquet(f"{out}/tables")
    counts = stored.groupBy("entity", "format").agg(F.count_if("loaded").alias("loaded_rows"), F.count_if(~F.col("loaded")).alias("quarantined_rows"))
    expected = spark.createDataFrame([(e, f) for e in ENTITY_COLUMNS for f in FORMATS], "entity string, format string")
    loaded, faulty = (F.coalesce(c, F.lit(0)).cast("long") for c in ("loaded_rows", "quarantined_rows"))
    return expected.join(counts, ["entity", "format"], "left").select(
        "entity", "format", (loaded + faulty).alias("delivered_rows"), loaded.alias("loaded_rows"), faulty.alias("quarantined_rows"))


def loaded_rows(spark: SparkSession, out: str, entity: str) -> DataFrame:
    """The typed table of an entity."""
    return spark.read.parquet(f"{out}/tables/entity={entity}").where("loaded").drop("loaded", "reason", "content")


def quarantined_rows(spark: SparkSession, out: str, entity: str) -> DataFrame:
    """Rows of an entity that don't fit: where they come from, why, and their whole text."""
    return spark.read.parquet(f"{out}/tables/entity={entity}").where("not loaded").select(*_SOURCE, "reason")
