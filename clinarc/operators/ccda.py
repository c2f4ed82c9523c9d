"""C-CDA documents -> validation, identifiers, sections, eleven domain tables,
demographics and a per-file manifest.

Each document is parsed exactly once, on the executors, by
:func:`clinarc.operators.ccda_parse.parse_batches` inside ``mapInArrow``; the
result is one row per file holding arrays per domain.  Everything after that
(choosing identifiers, reading times, exploding rows, counting) is Spark SQL.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.functions.columns import ccda_ts, date_yyyymmdd
from clinarc.operators import ccda_parse

DOMAINS = ccda_parse.DOMAINS
SOURCE_SYSTEM = "CCDA"

_S = T.StringType()


def _spark_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n, _ in fields])


def parsed_schema() -> T.StructType:
    """Spark schema of the parse output (mirrors ``ccda_parse.OUTPUT_SCHEMA``)."""
    id_t = T.StructType([T.StructField(n, _S) for n in ("root", "extension", "authority")])
    sec_t = T.StructType([T.StructField("section_no", T.IntegerType()), T.StructField("title", _S),
                          T.StructField("code", _S), T.StructField("code_system", _S)])
    nar_t = T.StructType([T.StructField("section_no", T.IntegerType()), T.StructField("title", _S),
                          T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.ArrayType(_S))])
    unc_t = T.StructType([T.StructField("section_no", T.IntegerType()), T.StructField("domain", _S)])
    demo_t = T.StructType([T.StructField(n, _S) for n in ccda_parse.DEMOGRAPHIC_FIELDS])
    return T.StructType(
        [T.StructField("file_name", _S), T.StructField("load_ts", T.TimestampNTZType())]
        + [T.StructField(n, _S) for n in ("status", "reason", "header_md5", "document_id_ext", "document_id_root")]
        + [T.StructField("patient_ids", T.ArrayType(id_t)), T.StructField("sections", T.ArrayType(sec_t))]
        + [T.StructField(d, T.ArrayType(_spark_struct(f))) for d, f in ccda_parse.DOMAIN_FIELDS.items()]
        + [T.StructField("narrative", T.ArrayType(nar_t)), T.StructField("uncoded", T.ArrayType(unc_t))]
        + [T.StructField("demographics", demo_t)]
    )


def ccda_latest(docs: DataFrame) -> DataFrame:
    """One row per file_name: the latest load (ties: the greatest document text).

    A partial aggregate, so a file reloaded many times never gathers its copies
    in one task before reduction."""
    return docs.groupBy("file_name").agg(F.max(F.struct("load_ts", "doc")).alias("_d")).select(
        "file_name", F.col("_d.doc").alias("doc"), F.col("_d.load_ts").alias("load_ts")
    )


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# Where narrative tables keep the fields of entries that a section does not code:
# header texts by field, the preferred one first.
_TIMES = {"start_raw": ("start", "start date", "start time"), "stop_raw": ("stop", "stop date", "stop time", "end")}
_CODES = ("code", "code / system", "code system")
NARRATIVE_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "allergies": {**_TIMES, "substance_desc": ("description", "substance", "allergen")},
    "plan_of_care": {**_TIMES, "description": ("description", "plan", "care plan", "activity")},
    "social_history": {**_TIMES, "description": ("description", "item", "topic"),
                       "value": ("value", "result", "answer"), "unit": ("unit",)},
}


def narrative_body() -> Column:
    """The table rows below the header row, each with the lower-cased headers; blank rows go."""
    rows = F.col("narrative")

    def body(row: Column) -> Column:
        head = F.filter(rows, lambda h: (h["section_no"] == row["section_no"]) & (h["row_no"] == 0))
        headers = F.transform(F.get(head, 0)["cells"], F.lower)
        return F.struct(row["section_no"], row["title"], row["row_no"], headers.alias("headers"), row["cells"])

    return F.transform(F.filter(rows, lambda r: (r["row_no"] > 0) & F.exists(r["cells"], lambda c: c != "")), body)


def _with_narrative(domain: str) -> Column:
    """A domain's coded entries, and the narrative rows of its sections that have none."""
    uncoded = F.transform(F.filter("uncoded", lambda u: u["domain"] == domain), lambda u: u["section_no"])
    fields = [name for name, _ in ccda_parse.DOMAIN_FIELDS[domain]]

    def entry(row: Column) -> Column:
        def cell(names: tuple[str, ...]) -> Column:
            return F.coalesce(*(F.get(row["cells"], F.array_position(row["headers"], n).cast("int") - 1) for n in names), F.lit(""))

        code = cell(_CODES)  # a bare code, or the URL of its system before it
        system = F.regexp_extract(code, r"^(http\S*)\s", 1)
        found = {k: cell(names) for k, names in NARRATIVE_COLUMNS[domain].items()}
        for name in fields:
            if name.endswith("code_system") and "reaction" not in name:
                found[name] = system
            elif name.endswith("code") and "reaction" not in name:
                found[name] = F.when(system != "", F.regexp_extract(code, r"(\S+)$", 1)).otherwise(code)
        return F.struct(*(found.get(name, F.lit("")).alias(name) for name in fields))

    rows = F.filter(narrative_body(), lambda r: F.array_contains(uncoded, r["section_no"]))
    return F.concat(F.col(domain), F.transform(rows, entry))


def ccda_parse_documents(docs: DataFrame) -> DataFrame:
    """Validate and parse the counted version of every file.

    Returns one row per file_name with ``status`` (parsed / rejected / failed),
    ``reason``, ``load_ts``, the chosen identifiers and one array per domain."""
    latest = ccda_latest(docs)
    # Ship the parser by value, so executors need no copy of this package on
    # their Python path (only the standard library and pyarrow).
    cloudpickle.register_pickle_by_value(ccda_parse)
    parsed = latest.select("file_name", "doc", "load_ts").mapInArrow(ccda_parse.parse_batches, parsed_schema())
    ids = F.col("patient_ids")
    with_auth = F.filter(ids, lambda x: _nonempty(x["extension"]) & _nonempty(x["authority"]))
    with_ext = F.filter(ids, lambda x: _nonempty(x["extension"]))
    first_root = F.get(ids, 0)["root"]
    patient_id = (
        F.when(F.size(with_auth) > 0, F.get(with_auth, 0)["extension"])
        .when(F.size(with_ext) > 0, F.get(with_ext, 0)["extension"])
        .when(_nonempty(first_root), first_root)
        .otherwise(F.col("header_md5"))
    )
    rule = (
        F.when(F.size(with_auth) > 0, F.lit("authority"))
        .when(F.size(with_ext) > 0, F.lit("extension"))
        .when(_nonempty(first_root), F.lit("root"))
        .otherwise(F.lit("hash"))
    )
    document_id = (
        F.when(_nonempty(F.col("document_id_ext")), F.col("document_id_ext"))
        .when(_nonempty(F.col("document_id_root")), F.col("document_id_root"))
        .otherwise(F.col("header_md5"))
    )
    ids_all = F.transform(
        ids, lambda x: F.concat(F.coalesce(x["root"], F.lit("")), F.lit("|"), F.coalesce(x["extension"], F.lit("")))
    )
    is_parsed = F.col("status") == "parsed"
    out = parsed.select(
        "file_name",
        "status",
        "reason",
        F.when(is_parsed, patient_id).alias("patient_id"),
        F.when(is_parsed, rule).alias("patient_id_rule"),
        F.when(is_parsed, document_id).alias("document_id"),
        F.when(is_parsed, ids_all).alias("ids_all"),
        "sections",
        *[_with_narrative(d).alias(d) if d in NARRATIVE_COLUMNS else F.col(d) for d in DOMAINS],
        narrative_body().alias("narrative"),
        "demographics",
        "load_ts",
    )
    return out


def parsed_only(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "parsed")


def ccda_identifiers(parsed: DataFrame) -> DataFrame:
    """Per parsed file: patient identifier (with the rule that chose it), document
    identifier and every patient ID as ``root|extension``."""
    return parsed_only(parsed).select("file_name", "patient_id", "patient_id_rule", "document_id", "ids_all")


def ccda_sections(parsed: DataFrame) -> DataFrame:
    """One row per structuredBody section, numbered in document order."""
    return parsed_only(parsed).select("file_name", F.inline("sections")).select(
        "file_name", "section_no", "title", "code", "code_system"
    )


_TIMED_COLS = ("start_raw", "start_iso", "stop_raw", "stop_iso", "description", "code_system", "code")
_OBS_COLS = ("start_raw", "start_iso", "description", "code_system", "code", "value", "unit")
DOMAIN_COLUMNS: dict[str, tuple[str, ...]] = {
    "medications": _TIMED_COLS,
    "results": _OBS_COLS,
    "problems": _TIMED_COLS,
    "procedures": _TIMED_COLS,
    "encounters": _TIMED_COLS,
    "vitals": _OBS_COLS,
    "immunizations": ("start_raw", "start_iso", "description", "code_system", "code"),
    "functional_status": _OBS_COLS,
    "allergies": ("start_raw", "start_iso", "stop_raw", "stop_iso", "substance_desc", "substance_code_system",
                  "substance_code", "reaction_desc", "reaction_code_system", "reaction_code", "severity"),
    "plan_of_care": _TIMED_COLS,
    "social_history": _TIMED_COLS + ("value", "unit"),
}


def ccda_domain(parsed: DataFrame, domain: str, lineage: bool = False) -> DataFrame:
    """Rows of one clinical domain, stamped with file, patient and document IDs.

    With ``lineage`` the rows also carry all patient IDs, source ``CCDA`` and the
    record type, as the stored domain tables do."""
    rows = parsed_only(parsed).select("file_name", "patient_id", "document_id", "ids_all", F.inline(domain))
    cols = []
    for c in DOMAIN_COLUMNS[domain]:
        if c == "start_iso":
            cols.append(ccda_ts(F.col("start_raw")).alias(c))
        elif c == "stop_iso":
            cols.append(ccda_ts(F.col("stop_raw")).alias(c))
        else:
            cols.append(F.col(c))
    extra = []
    if lineage:
        extra = [F.col("ids_all").alias("patient_ids_all"), F.lit(SOURCE_SYSTEM).alias("source_system"),
                 F.lit(domain).alias("record_type")]
    return rows.select("file_name", "patient_id", "document_id", *cols, *extra)


def ccda_narrative_rows(parsed: DataFrame) -> DataFrame:
    """Every body row of each section's first narrative table, with the table's
    lower-cased headers, so coded-entry gaps can be filled from the narrative."""
    return parsed_only(parsed).select("file_name", "patient_id", "document_id", F.inline("narrative")).select(
        "file_name", "patient_id", "document_id", "section_no", "title", "row_no", "headers", "cells"
    )


def ccda_demographics(parsed: DataFrame, with_patient_id: bool = False) -> DataFrame:
    """One demographics row per parsed document, from its patientRole header.

    ``with_patient_id`` adds the document's chosen patient identifier, so callers
    need no join back to :func:`ccda_identifiers`."""
    d = "demographics"
    extra = [F.col("patient_id")] if with_patient_id else []
    return parsed_only(parsed).select(
        F.col("file_name").alias("doc_id"),
        F.col(f"{d}.street_address_line").alias("street_address_line"),
        F.col(f"{d}.city").alias("city"),
        F.col(f"{d}.state").alias("state"),
        F.col(f"{d}.postal_code").alias("postal_code"),
        F.col(f"{d}.country").alias("country"),
        F.col(f"{d}.phone_raw").alias("phone_raw"),
        F.col(f"{d}.email_raw").alias("email_raw"),
        date_yyyymmdd(F.col(f"{d}.birth_time")).alias("date_of_birth"),
        F.col(f"{d}.gender_code").alias("gender_code"),
        F.col(f"{d}.race_code").alias("race_code"),
        F.col(f"{d}.ethnicity_code").alias("ethnicity_code"),
        F.col(f"{d}.patient_id_root").alias("patient_id_root"),
        F.col(f"{d}.patient_id_extension").alias("patient_id_extension"),
        F.col(f"{d}.language_code").alias("language_code"),
        F.col(f"{d}.given_name").alias("given_name"),
        F.col(f"{d}.family_name").alias("family_name"),
        *extra,
    )


def ccda_manifest(parsed: DataFrame) -> DataFrame:
    """One row per file: status, reason, rows contributed to each domain, IDs, load time."""
    return parsed.select(
        "file_name",
        "status",
        "reason",
        *[F.coalesce(F.size(F.when(F.col("status") == "parsed", F.col(d))), F.lit(0)).cast("long")
          .alias(f"count_{d}") for d in DOMAINS],
        "patient_id",
        "document_id",
        "load_ts",
    )
