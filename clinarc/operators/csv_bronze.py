"""CSV extracts: raw lines -> one all-string Bronze table per entity.

Lines are parsed with a JVM-side regular expression (no Python): ``,``
separates cells, a ``"`` at the start of a cell quotes it, and a doubled quote
inside quotes is one quote.  A quote that is not at a cell's start is literal,
so padding before a quoted cell splits it, as plain CSV readers do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column layout of each CSV entity, in file order (cells map by position).
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "allergies": ("start", "stop", "patient", "encounter", "code", "system", "description", "type", "category",
                  "reaction1", "description1", "severity1", "reaction2", "description2", "severity2"),
    "careplans": ("id", "start", "stop", "patient", "encounter", "code", "description", "reasoncode",
                  "reasondescription"),
    "claims": ("id", "patientid", "providerid", "primarypatientinsuranceid", "secondarypatientinsuranceid",
               "departmentid", "patientdepartmentid", "diagnosis1", "diagnosis2", "diagnosis3", "diagnosis4",
               "diagnosis5", "diagnosis6", "diagnosis7", "diagnosis8", "referringproviderid", "appointmentid",
               "currentillnessdate", "servicedate", "supervisingproviderid", "status1", "status2", "statusp",
               "outstanding1", "outstanding2", "outstandingp", "lastbilleddate1", "lastbilleddate2",
               "lastbilleddatep", "healthcareclaimtypeid1", "healthcareclaimtypeid2"),
    "claims_transactions": ("id", "claimid", "chargeid", "patientid", "type", "amount", "method", "fromdate",
                            "todate", "placeofservice", "procedurecode", "modifier1", "modifier2", "diagnosisref1",
                            "diagnosisref2", "diagnosisref3", "diagnosisref4", "units", "departmentid", "notes",
                            "unitamount", "transferoutid", "transfertype", "payments", "adjustments", "transfers",
                            "outstanding", "appointmentid", "linenote", "patientinsuranceid", "feescheduleid",
                            "providerid", "supervisingproviderid"),
    "conditions": ("start", "stop", "patient", "encounter", "code", "description"),
    "devices": ("start", "stop", "patient", "encounter", "code", "description", "udi"),
    "encounters": ("id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
                   "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
                   "reasondescription"),
    "imaging_studies": ("id", "date", "patient", "encounter", "series_uid", "bodysite_code", "bodysite_description",
                        "modality_code", "modality_description", "instance_uid", "sop_code", "sop_description",
                        "procedure_code"),
    "immunizations": ("date", "patient", "encounter", "code", "description", "base_cost"),
    "medications": ("start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
                    "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription"),
    "observations": ("date", "patient", "encounter", "category", "code", "description", "value", "units", "type"),
    "organizations": ("id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue",
                      "utilization"),
    "patients": ("id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last", "suffix",
                 "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address", "city", "state",
                 "county", "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income"),
    "payers": ("id", "name", "ownership", "address", "city", "state_headquartered", "zip", "phone", "amount_covered",
               "amount_uncovered", "revenue", "covered_encounters", "uncovered_encounters", "covered_medications",
               "uncovered_medications", "covered_procedures", "uncovered_procedures", "covered_immunizations",
               "uncovered_immunizations", "unique_customers", "qols_avg", "member_months"),
    "payer_transitions": ("patient", "memberid", "start_date", "end_date", "payer", "secondary_payer",
                          "plan_ownership", "owner_name"),
    "procedures": ("start", "stop", "patient", "encounter", "code", "description", "base_cost", "reasoncode",
                   "reasondescription"),
    "providers": ("id", "organization", "name", "gender", "speciality", "address", "city", "state", "zip", "lat",
                  "lon", "encounters", "procedures"),
    "supplies": ("date", "patient", "encounter", "code", "description", "quantity"),
}

# One cell: a quoted cell (with anything up to the next separator after its closing
# quote) or a run of other characters.  The line gets a leading separator so every
# cell follows exactly one separator and no match is empty.  Possessive repeats keep
# the matcher's stack flat however long a cell is.
_CELL = r'[SEP]("(?:[^"]++|"")*+"[^SEP]*|[^SEP]*)'
_QUOTED = r'^"((?:[^"]++|"")*+)"(.*)$'


def entity_of(filename: Column) -> Column:
    """The entity a CSV file holds: its last path segment without ``.csv``."""
    return F.regexp_replace(F.substring_index(filename, "/", -1), r"(?i)\.csv$", "")


def csv_cells(line: Column, separator: str = ",") -> Column:
    """Split one line at ``,`` or ``|`` into its cells (unquoted, not yet trimmed)."""
    raw = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(_CELL.replace("SEP", separator)), 1)

    def unquote(c: Column) -> Column:
        return F.when(
            c.rlike(_QUOTED),
            F.concat(
                F.regexp_replace(F.regexp_extract(c, _QUOTED, 1), '""', '"'),
                F.regexp_extract(c, _QUOTED, 2),
            ),
        ).otherwise(c)

    return F.transform(raw, unquote)


def csv_data_rows(lines: DataFrame) -> DataFrame:
    """Every non-header, non-blank line with its entity and parsed cells."""
    return (
        lines.where((F.col("row_number") > 1) & (F.trim(F.col("line")) != ""))
        .select(
            "filename",
            "row_number",
            entity_of(F.col("filename")).alias("entity"),
            csv_cells(F.col("line")).alias("cells"),
        )
    )


def csv_to_bronze(lines: DataFrame, entity: str) -> DataFrame:
    """The Bronze table of one entity: cells trimmed and mapped by position, all
    strings, empty or missing cells NULL, plus ``src_filename`` and ``src_row_number``."""
    return bronze_from_cells(csv_data_rows(lines.where(entity_of(F.col("filename")) == entity)), entity)


def bronze_from_cells(rows: DataFrame, entity: str) -> DataFrame:
    """Map already-split rows (``csv_data_rows`` output, possibly stored
    partitioned by entity) of one entity to its Bronze columns."""
    cols = ENTITY_COLUMNS[entity]
    rows = rows.where(F.col("entity") == entity)

    def cell(i: int) -> Column:
        v = F.trim(F.get(F.col("cells"), i))
        return F.when(v != "", v)

    return rows.select(
        *[cell(i).alias(c) for i, c in enumerate(cols)],
        F.col("filename").alias("src_filename"),
        F.col("row_number").alias("src_row_number"),
    )


def csv_file_report(lines: DataFrame) -> DataFrame:
    """Per file: entity, header width, data rows, and rows shorter or longer than the header.

    Rows are counted per (file, cell count) first, a partial aggregate that stays
    small however large one file is, then compared with the file's header."""
    headers = lines.where(F.col("row_number") == 1).select(
        "filename", F.size(F.split(F.col("line"), ",", -1)).cast("int").alias("expected_columns")
    ).groupBy("filename").agg(F.max("expected_columns").alias("expected_columns"))
    widths = (
        csv_data_rows(lines)
        .groupBy("filename", F.size("cells").alias("n"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    files = lines.select("filename").distinct()
    joined = files.join(headers, "filename", "left").join(widths, "filename", "left")
    return joined.groupBy("filename", "expected_columns").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("data_rows"),
        F.coalesce(F.sum(F.when(F.col("n") < F.col("expected_columns"), F.col("rows"))), F.lit(0))
        .cast("long").alias("short_rows"),
        F.coalesce(F.sum(F.when(F.col("n") > F.col("expected_columns"), F.col("rows"))), F.lit(0))
        .cast("long").alias("long_rows"),
    ).select("filename", entity_of(F.col("filename")).alias("entity"), "expected_columns", "data_rows",
             "short_rows", "long_rows")


# Reference statement of the per-file CSV report for an SQL engine with the two
# extract tables registered as ``csv_lines`` and ``csv_master_lines``.
CSV_FILE_REPORT_SQL = r"""
WITH l AS (SELECT * FROM csv_lines UNION ALL SELECT * FROM csv_master_lines),
h AS (
  SELECT filename, max(len(string_split(line, ','))) AS expected_columns FROM l WHERE row_number = 1 GROUP BY filename
),
d AS (
  SELECT filename, len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)) AS n
  FROM l WHERE row_number > 1 AND trim(line) <> ''
),
f AS (SELECT DISTINCT filename FROM l)
SELECT f.filename,
       regexp_replace(regexp_extract(f.filename, '[^/]*$'), '(?i)\.csv$', '') AS entity,
       CAST(h.expected_columns AS INTEGER) AS expected_columns,
       CAST(count(d.n) AS BIGINT) AS data_rows,
       CAST(count(*) FILTER (WHERE d.n < h.expected_columns) AS BIGINT) AS short_rows,
       CAST(count(*) FILTER (WHERE d.n > h.expected_columns) AS BIGINT) AS long_rows
FROM f LEFT JOIN h USING (filename) LEFT JOIN d USING (filename)
GROUP BY f.filename, h.expected_columns
"""
