"""Declared-format reads: extract content into typed tables by a fixed schema.

Files on storage go through :func:`clinarc.sources.landing.read_table_files`
(CSV with header, pipe-delimited, JSON, Parquet).  Lines already landed in a
table go through :func:`read_lines_as_format`, which applies the same CSV
rules with ``from_csv`` and then the entity's typed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.functions.columns import csv_ts
from clinarc.operators.csv_bronze import ENTITY_COLUMNS, entity_of
from clinarc.operators.observations import PLAIN_NUMBER

# Columns holding numbers: these names, and all names with one of the parts below.
NUMBER_NAMES = ("lat", "lon", "quantity", "dispenses", "utilization", "encounters", "procedures", "qols_avg",
                "member_months", "unique_customers", "income", "revenue", "payments", "adjustments", "transfers")
NUMBER_PARTS = ("cost", "amount", "coverage", "covered", "expenses", "outstanding")
# Wide enough for money and for coordinates with all their decimals.
NUMBER_TYPE = "decimal(38,18)"

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
               "nullValue": "NULL", "mode": "PERMISSIVE"}


def entity_schema(entity: str) -> T.StructType:
    """All-string schema of an entity's columns, in file order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in ENTITY_COLUMNS[entity]])


def column_type(name: str) -> str:
    """What a column of an extract holds by its name: ``timestamp``, ``decimal`` or ``string``.

    Codes and ZIPs are strings, so they keep leading zeros."""
    low = name.lower()
    if low in ("start", "stop") or "date" in low:
        return "timestamp"
    return "decimal" if low in NUMBER_NAMES or any(part in low for part in NUMBER_PARTS) else "string"


def typed_cell(name: str) -> Column:
    """A text column read as the type its name calls for; NULL where it can't be."""
    kind, cell = column_type(name), F.col(name)
    if kind == "timestamp":
        return csv_ts(cell)
    return F.when(cell.rlike(PLAIN_NUMBER), cell.try_cast(NUMBER_TYPE)) if kind == "decimal" else cell


def apply_types(df: DataFrame, entity: str) -> DataFrame:
    """Read an entity's columns as their types; other columns stay as they are."""
    return df.select(*[typed_cell(c).alias(c) if c in ENTITY_COLUMNS[entity] else F.col(c) for c in df.columns])


def unreadable_cells(bronze: DataFrame, entity: str) -> DataFrame:
    """Filled cells that don't fit their column's type: file, row number, entity, column and text."""
    failed = [F.when(F.col(c).isNotNull() & typed_cell(c).isNull(),
                     F.struct(F.lit(c.upper()).alias("column_name"), F.col(c).alias("text")))
              for c in ENTITY_COLUMNS[entity] if column_type(c) != "string"]
    if not failed:
        failed = [F.lit(None).cast("struct<column_name:string,text:string>")]
    return bronze.select("src_filename", "src_row_number", F.lit(entity).alias("entity"),
                         F.inline(F.array_compact(F.array(*failed))))


def filled_cells(typed: DataFrame, entity: str) -> DataFrame:
    """Cells with a value per column of a typed table."""
    names = ENTITY_COLUMNS[entity]
    counts = typed.agg(*[F.count(c).alias(c) for c in names])
    return counts.select(F.lit(entity).alias("entity"), F.inline(F.array(*[
        F.struct(F.lit(c.upper()).alias("column_name"), F.lit(column_type(c)).alias("data_type"), F.col(c).alias("readable"))
        for c in names])))


def read_lines_as_format(lines: DataFrame, entity: str) -> DataFrame:
    """Typed table of one entity from landed CSV lines (header rows skipped)."""
    schema = entity_schema(entity)
    rows = lines.where((entity_of(F.col("filename")) == entity) & (F.col("row_number") > 1)
                       & (F.trim(F.col("line")) != ""))
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    parsed = rows.select(F.from_csv(F.col("line"), F.lit(ddl), CSV_OPTIONS).alias("r"), "filename", "row_number")
    flat = parsed.select("r.*", F.col("filename").alias("src_filename"), F.col("row_number").alias("src_row_number"))
    return apply_types(flat, entity)
