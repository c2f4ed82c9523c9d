"""HL7 v2: raw lines -> messages -> segment tables.

A line's parts are its ``|``-separated fields; ``p(n)`` is the n-th part (p1 is
the segment name, so standard field k is p(k+1)) and ``p(n, m)`` its m-th ``^``
component.  Absent parts are ``''``.  Segment layouts are data
(:func:`segment_layouts`), so a feed with a different layout can override them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinarc.functions.columns import date_yyyymmdd, hl7_ts, hl7_ts14

# Rows of one file are split into blocks of this many line numbers, so the
# message forward-fill never needs a whole (possibly huge) file in one task.
DEFAULT_BLOCK_ROWS = 1 << 16

PATIENT_COLUMNS = ("patient_id", "patient_id_auth", "patient_id_type", "patient_id_facility")

# Identifier types preferred when choosing a message's patient.
PREFERRED_ID_TYPES = ("MR", "PI", "RI")


def _fields(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def p(n: int, m: int | None = None, src: str = "_f") -> Column:
    """Part ``n`` (1-based) of the split line, or its ``m``-th ``^`` component; ``''`` if absent."""
    part = F.coalesce(F.get(F.col(src), n - 1), F.lit(""))
    if m is None:
        return part
    return F.coalesce(F.get(F.split(part, r"\^", -1), m - 1), F.lit(""))


# ---------------------------------------------------------------- messages


def hl7_message_lines(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Give every raw line its segment type and the control ID of its message.

    Exact duplicate rows count once and a trailing CR is dropped.  Within a file,
    ordered by line number, ``message_id`` is MSH-10 of the latest MSH at or before
    the line (NULL before the first MSH); messages never cross files.

    The forward fill is a two-level scan so a single huge file is still spread
    over many tasks: a running max inside blocks of ``block_rows`` line numbers,
    plus a carry-in per block from a small table of each block's last MSH.
    """
    numbered = (
        lines.select("filename", F.col("file_row_number").cast("long").alias("file_row_number"), "line", "load_ts")
        .withColumn("_block", F.floor(F.col("file_row_number") / F.lit(block_rows)))
    )

    def typed(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("line", F.regexp_replace("line", "\r$", ""))
            .withColumn("segment_type", F.substring_index("line", "|", 1))
            .withColumn(
                "_msh",
                F.when(
                    F.col("segment_type") == "MSH",
                    F.struct(
                        F.col("file_row_number").alias("row"),
                        F.coalesce(F.get(_fields(F.col("line")), 9), F.lit("")).alias("id"),
                    ),
                ),
            )
        )

    # One shuffle on (file, block) serves both the exact-duplicate removal (its
    # keys include file and block) and the in-block window below.
    base = typed(numbered.repartition("filename", "_block").distinct())
    in_block = Window.partitionBy("filename", "_block").orderBy("file_row_number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = base.withColumn("_own", F.max("_msh").over(in_block))

    # Carry-in per block: the latest MSH of any earlier block of the same file.
    # It is read from the MSH lines alone, has one row per block, and is the only
    # thing shuffled by file.
    earlier = Window.partitionBy("filename").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    msh = typed(numbered.where(F.col("line").startswith("MSH")))
    last = msh.groupBy("filename", "_block").agg(F.max("_msh").alias("_last"))
    carry_all = (
        numbered.select("filename", "_block").distinct().join(last, ["filename", "_block"], "left")
        .select("filename", "_block", F.max("_last").over(earlier).alias("_carry"))
    )
    out = filled.join(carry_all, ["filename", "_block"], "left")
    msg = F.coalesce(F.col("_own"), F.col("_carry"))
    return out.select(
        "filename",
        "file_row_number",
        "segment_type",
        msg.getField("id").alias("message_id"),
        "line",
        "load_ts",
    )


def _choose_patient(pid_line: Column) -> Column:
    """The preferred repeat of PID-3 (p4): type MR/PI/RI first, then assigning
    authority descending, then list order.  Returns a struct of the four parts."""
    reps = F.split(F.coalesce(F.get(_fields(pid_line), 3), F.lit("")), "~", -1)
    ranked = F.transform(
        reps,
        lambda r, i: F.struct(
            F.when(F.coalesce(F.get(F.split(r, r"\^", -1), 4), F.lit("")).isin(*PREFERRED_ID_TYPES), 0)
            .otherwise(1)
            .alias("pri"),
            F.coalesce(F.get(F.split(r, r"\^", -1), 3), F.lit("")).alias("auth"),
            i.alias("idx"),
            F.split(r, r"\^", -1).alias("comps"),
        ),
    )
    ordered = F.array_sort(
        ranked,
        lambda a, b: F.when(a["pri"] != b["pri"], a["pri"] - b["pri"])
        .when(a["auth"] > b["auth"], F.lit(-1))
        .when(a["auth"] < b["auth"], F.lit(1))
        .otherwise(a["idx"] - b["idx"]),
    )
    best = F.get(ordered, 0)["comps"]

    def comp(k: int) -> Column:
        return F.coalesce(F.get(best, k - 1), F.lit(""))

    return F.struct(
        comp(1).alias("patient_id"),
        comp(4).alias("patient_id_auth"),
        comp(5).alias("patient_id_type"),
        comp(6).alias("patient_id_facility"),
    )


def hl7_message_patients(msg_lines: DataFrame) -> DataFrame:
    """One row per (filename, message_id) that has a PID: the patient chosen from
    the message's first PID line by row number."""
    first_pid = (
        msg_lines.where((F.col("segment_type") == "PID") & F.col("message_id").isNotNull())
        .groupBy("filename", "message_id")
        .agg(F.min(F.struct("file_row_number", "line")).alias("_pid"))
    )
    return first_pid.select("filename", "message_id", _choose_patient(F.col("_pid.line")).alias("_p")).select(
        "filename", "message_id", *[F.col(f"_p.{c}").alias(c) for c in PATIENT_COLUMNS]
    )


def hl7_message_index(msg_lines: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """One row per (filename, message_id): type, time, segment count, patient and
    latest load time.  Lines before a file's first MSH belong to no message.

    ``patients`` is :func:`hl7_message_patients` of the same lines, if it is stored."""
    in_msg = msg_lines.where(F.col("message_id").isNotNull())
    msh = in_msg.where(F.col("segment_type") == "MSH").withColumn("_f", _fields(F.col("line")))
    first_msh = msh.groupBy("filename", "message_id").agg(
        F.min(F.struct("file_row_number", p(9).alias("mtype"), p(7).alias("mts"))).alias("_m")
    )
    stats = in_msg.groupBy("filename", "message_id").agg(
        F.count(F.lit(1)).alias("segment_count"), F.max("load_ts").alias("load_ts")
    )
    pats = hl7_message_patients(msg_lines) if patients is None else patients
    return (
        stats.join(first_msh, ["filename", "message_id"], "left")
        .join(pats, ["filename", "message_id"], "left")
        .select(
            "filename",
            "message_id",
            F.col("_m.mtype").alias("message_type"),
            hl7_ts14(F.col("_m.mts")).alias("message_ts"),
            "segment_count",
            *PATIENT_COLUMNS,
            "load_ts",
        )
    )


def hl7_orphan_lines(msg_lines: DataFrame) -> DataFrame:
    """Quarantine: lines that precede their file's first MSH (batch headers etc.)."""
    return msg_lines.where(F.col("message_id").isNull()).select(
        "filename", "file_row_number", "segment_type", "line", "load_ts"
    )


# ---------------------------------------------------------------- segments


def segment_layouts() -> dict[str, list[tuple[str, Column]]]:
    """Segment layouts: output column -> expression over the split line ``_f``.

    Built per call because Column objects belong to the active session."""
    room = F.regexp_replace(p(4, 2), r"^[-\s]+", "")
    return {
            "PID": [
                ("patient_id_list", p(4)),
                ("last_name", p(6, 1)),
                ("first_name", p(6, 2)),
                ("middle_name", p(6, 3)),
                ("dob_raw", p(8)),
                ("dob_date", date_yyyymmdd(p(8))),
                ("sex", p(9)),
                ("street_1", p(12, 1)),
                ("street_2", p(12, 2)),
                ("city", p(12, 3)),
                ("state", p(12, 4)),
                ("postal_code", p(12, 5)),
                ("country", p(12, 6)),
            ],
            "EVN": [
                ("event_type_code", p(2)),
                ("recorded_dt_raw", p(3)),
                ("recorded_ts", hl7_ts(p(3))),
                ("planned_dt_raw", p(4)),
                ("planned_ts", hl7_ts(p(4))),
                ("event_reason_code", p(5)),
                ("operator_id_raw", p(6)),
                ("event_occurred_raw", p(7)),
                ("event_occurred_ts", hl7_ts(p(7))),
                ("event_facility", p(8)),
            ],
            "AL1": [
                ("set_id", p(2)),
                ("allergy_type_code", p(3, 1)),
                ("allergy_type_desc", p(3, 2)),
                ("allergen_code", p(4, 1)),
                ("allergen_text", p(4, 2)),
                ("allergen_code_system", p(4, 3)),
                ("severity_code", p(5, 1)),
                ("severity_desc", p(5, 2)),
                ("reaction_raw", p(6)),
                ("reaction_first", F.array_min(F.filter(F.split(p(6), "~", -1), lambda x: x != ""))),
                (
                    "reaction_list",
                    F.when(
                        F.size(F.filter(F.split(p(6), "~", -1), lambda x: x != "")) > 0,
                        F.array_join(F.array_sort(F.filter(F.split(p(6), "~", -1), lambda x: x != "")), ", "),
                    ),
                ),
                ("id_dt_raw", p(7)),
                ("id_dt_ts", hl7_ts(p(7))),
            ],
            "PV1": [
                ("set_id", p(2)),
                ("patient_class", p(3)),
                ("loc_point_of_care", p(4, 1)),
                ("loc_room", room),
                ("loc_room_numeric", F.when(room.rlike(r"^\d+(\.\d+)?$"), room.try_cast("double"))),
                ("loc_facility", p(4, 4)),
                ("loc_building", p(4, 7)),
                ("loc_floor", p(4, 8)),
                ("loc_description", p(4, 9)),
                ("admission_type", p(5)),
                ("preadmit_number", p(6)),
                ("prior_point_of_care", p(7, 1)),
                ("prior_room", p(7, 2)),
                ("prior_facility", p(7, 4)),
                ("attending_id", p(8, 1)),
                ("attending_last_name", p(8, 2)),
                ("attending_first_name", p(8, 3)),
                ("referring_id", p(9, 1)),
                ("referring_last_name", p(9, 2)),
                ("referring_first_name", p(9, 3)),
                ("consulting_id", p(10, 1)),
                ("consulting_last_name", p(10, 2)),
                ("consulting_first_name", p(10, 3)),
                ("hospital_service_code", p(11, 1)),
                ("hospital_service_desc", F.initcap(p(11, 2))),
                ("vip_indicator", p(16)),
                ("admitting_id", p(17, 1)),
                ("admitting_last_name", p(17, 2)),
                ("admitting_first_name", p(17, 3)),
                ("patient_type", p(19)),
                ("visit_number", p(20, 1)),
                ("visit_assigning_authority", p(20, 4)),
                ("admit_dt_raw", p(45)),
                ("admit_ts", hl7_ts(p(45))),
                ("discharge_dt_raw", p(46)),
                ("discharge_ts", hl7_ts(p(46))),
            ],
            "IN1": [
                ("set_id", p(2)),
                ("plan_id_code", p(3, 1)),
                ("plan_id_desc", p(3, 2)),
                ("company_id_code", p(4, 1)),
                ("company_id_desc", p(4, 2)),
                ("company_name", p(5)),
                ("company_street_1", p(6, 1)),
                ("company_city", p(6, 3)),
                ("company_state", p(6, 4)),
                ("company_postal", p(6, 5)),
                ("company_contact_person", p(7)),
                ("company_phone", p(8)),
                ("group_name", p(11)),
                ("plan_type_code", p(16, 1)),
                ("insured_last_name", p(17, 1)),
                ("insured_first_name", p(17, 2)),
                ("insured_relationship", p(18)),
                ("insured_dob_raw", p(19)),
                ("insured_dob_ts", hl7_ts(p(19))),
                ("insured_address_raw", p(20)),
                ("assign_benefits", p(21)),
                ("coordination_of_benefits", p(22)),
                ("notice_admission_dt_raw", p(25)),
                ("notice_admission_ts", hl7_ts(p(25))),
            ],
            "GT1": [
                ("set_id", p(2)),
                ("guarantor_last_name", p(4, 1)),
                ("guarantor_first_name", p(4, 2)),
                ("guarantor_address_raw", p(6)),
                ("guarantor_street_1", p(6, 1)),
                ("guarantor_city", p(6, 3)),
                ("guarantor_phone_home", p(7)),
                ("guarantor_phone_business", p(8)),
                ("guarantor_dob_raw", p(9)),
                ("guarantor_dob_ts", hl7_ts(p(9))),
                ("guarantor_sex", p(10)),
                ("guarantor_relationship", p(12)),
                ("guarantor_ssn", p(15)),
            ],
            "DG1": [
                ("set_id", p(2)),
                ("coding_method", p(3)),
                ("diagnosis_code", p(4, 1)),
                ("diagnosis_text", p(4, 2)),
                ("diagnosis_system", p(4, 3)),
                ("diagnosis_desc", p(5)),
                ("diagnosis_dt_raw", p(7)),
                ("diagnosis_ts", hl7_ts(p(7))),
                ("diagnosis_type", p(8)),
            ],
            # ORC, OBR, OBX and NTE at standard positions: field k is part k+1.
            "ORC": [
                ("order_control", p(2)),
                ("placer_order_number", p(3)),
                ("filler_order_number", p(4)),
                ("order_status", p(6)),
                ("transaction_dt_raw", p(10)),
                ("transaction_ts", hl7_ts(p(10))),
                ("ordering_provider_id", p(13, 1)),
                ("ordering_provider_last", p(13, 2)),
                ("ordering_provider_first", p(13, 3)),
            ],
            "OBR": [
                ("set_id", p(2)),
                ("placer_order_number", p(3)),
                ("filler_order_number", p(4)),
                ("service_code", p(5, 1)),
                ("service_text", p(5, 2)),
                ("service_system", p(5, 3)),
                ("priority", p(6)),
                ("observation_dt_raw", p(8)),
                ("observation_ts", hl7_ts(p(8))),
                ("result_status", p(26)),
            ],
            "OBX": [
                ("set_id", p(2)),
                ("value_type", p(3)),
                ("observation_code", p(4, 1)),
                ("observation_text", p(4, 2)),
                ("observation_system", p(4, 3)),
                ("observation_value", p(6)),
                ("units_code", p(7, 1)),
                ("units_text", p(7, 2)),
                ("reference_range", p(8)),
                ("abnormal_flags", p(9)),
                ("result_status", p(12)),
                ("observation_dt_raw", p(15)),
                ("observation_ts", hl7_ts(p(15))),
            ],
            "NTE": [
                ("set_id", p(2)),
                ("source", p(3)),
                ("comment", p(4)),
            ],
    }


SEGMENT_TYPES = ("PID", "EVN", "AL1", "PV1", "IN1", "GT1", "DG1", "ORC", "OBR", "OBX", "NTE")


def hl7_segments(msg_lines: DataFrame, segment: str, patients: DataFrame | None = None) -> DataFrame:
    """One row per ``segment`` line: its layout's columns plus the message's patient ID.

    ``patients`` is :func:`hl7_message_patients` output; pass it when building
    several segment tables from the same lines so the plan can share it.
    """
    layout = segment_layouts()[segment]
    pats = patients if patients is not None else hl7_message_patients(msg_lines)
    seg = msg_lines.where(F.col("segment_type") == segment).withColumn("_f", _fields(F.col("line")))
    projected = seg.select(
        "filename", "file_row_number", "message_id", *[expr.alias(name) for name, expr in layout]
    )
    return projected.join(
        pats.select("filename", "message_id", "patient_id"), ["filename", "message_id"], "left"
    ).select("filename", "file_row_number", "message_id", *[name for name, _ in layout], "patient_id")


# Reference statement of hl7_message_lines for an SQL engine with the raw table
# registered as ``hl7_lines`` (used by the tests to check the Spark operator).
HL7_MESSAGE_LINES_SQL = r"""
WITH d AS (
  SELECT DISTINCT filename, CAST(file_row_number AS BIGINT) AS file_row_number, line, load_ts FROM hl7_lines
), s AS (
  SELECT filename, file_row_number, regexp_replace(line, '\r$', '') AS line, load_ts FROM d
), t AS (
  SELECT *, split_part(line, '|', 1) AS segment_type,
         CASE WHEN split_part(line, '|', 1) = 'MSH' THEN split_part(line, '|', 10) END AS msh_id
  FROM s
)
SELECT filename, file_row_number, segment_type,
       last_value(msh_id IGNORE NULLS) OVER (
         PARTITION BY filename ORDER BY file_row_number
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS message_id,
       line, load_ts
FROM t
"""

# Message patients for the reference statements below: the patient is chosen
# from the message's first PID line by row; repeats of PID-3 rank MR/PI/RI
# first, then assigning authority descending, then list order.
_MESSAGE_PATIENT_CTES = r"""
WITH ml AS (""" + HL7_MESSAGE_LINES_SQL + r"""),
pid1 AS (
  SELECT filename, message_id, arg_min(line, (file_row_number, line)) AS line
  FROM ml WHERE segment_type = 'PID' AND message_id IS NOT NULL GROUP BY filename, message_id
), reps AS (
  SELECT filename, message_id,
         unnest(string_split(split_part(line, '|', 4), '~')) AS rep,
         generate_subscripts(string_split(split_part(line, '|', 4), '~'), 1) AS idx
  FROM pid1
), best AS (
  SELECT filename, message_id, split_part(rep, '^', 1) AS patient_id, split_part(rep, '^', 4) AS patient_id_auth,
         split_part(rep, '^', 5) AS patient_id_type, split_part(rep, '^', 6) AS patient_id_facility FROM (
    SELECT *, row_number() OVER (
      PARTITION BY filename, message_id
      ORDER BY CASE WHEN split_part(rep, '^', 5) IN ('MR', 'PI', 'RI') THEN 0 ELSE 1 END,
               split_part(rep, '^', 4) DESC, idx) AS rk
    FROM reps) WHERE rk = 1
)
"""

# Reference statement of hl7_pid_segments (tables registered as above).
HL7_PID_SEGMENTS_SQL = _MESSAGE_PATIENT_CTES + r"""
SELECT s.filename, s.file_row_number, s.message_id,
       split_part(s.line, '|', 4) AS patient_id_list,
       split_part(split_part(s.line, '|', 6), '^', 1) AS last_name,
       split_part(split_part(s.line, '|', 6), '^', 2) AS first_name,
       split_part(split_part(s.line, '|', 6), '^', 3) AS middle_name,
       split_part(s.line, '|', 8) AS dob_raw,
       CASE WHEN regexp_full_match(left(split_part(s.line, '|', 8), 8), '[0-9]{8}')
            THEN CAST(try_strptime(left(split_part(s.line, '|', 8), 8), '%Y%m%d') AS DATE) END AS dob_date,
       split_part(s.line, '|', 9) AS sex,
       split_part(split_part(s.line, '|', 12), '^', 1) AS street_1,
       split_part(split_part(s.line, '|', 12), '^', 2) AS street_2,
       split_part(split_part(s.line, '|', 12), '^', 3) AS city,
       split_part(split_part(s.line, '|', 12), '^', 4) AS state,
       split_part(split_part(s.line, '|', 12), '^', 5) AS postal_code,
       split_part(split_part(s.line, '|', 12), '^', 6) AS country,
       b.patient_id
FROM ml s LEFT JOIN best b ON s.filename = b.filename AND s.message_id = b.message_id
WHERE s.segment_type = 'PID'
"""

# Reference statement of hl7_al1_segments (tables registered as above).
HL7_AL1_SEGMENTS_SQL = _MESSAGE_PATIENT_CTES + r""", al1 AS (
  SELECT s.*, b.patient_id,
         list_sort(list_filter(string_split(split_part(s.line, '|', 6), '~'), lambda x: x <> '')) AS reactions,
         split_part(s.line, '|', 7) AS raw_dt
  FROM ml s LEFT JOIN best b ON s.filename = b.filename AND s.message_id = b.message_id
  WHERE s.segment_type = 'AL1'
)
SELECT filename, file_row_number, message_id,
       split_part(line, '|', 2) AS set_id,
       split_part(split_part(line, '|', 3), '^', 1) AS allergy_type_code,
       split_part(split_part(line, '|', 3), '^', 2) AS allergy_type_desc,
       split_part(split_part(line, '|', 4), '^', 1) AS allergen_code,
       split_part(split_part(line, '|', 4), '^', 2) AS allergen_text,
       split_part(split_part(line, '|', 4), '^', 3) AS allergen_code_system,
       split_part(split_part(line, '|', 5), '^', 1) AS severity_code,
       split_part(split_part(line, '|', 5), '^', 2) AS severity_desc,
       split_part(line, '|', 6) AS reaction_raw,
       CASE WHEN len(reactions) > 0 THEN reactions[1] END AS reaction_first,
       CASE WHEN len(reactions) > 0 THEN array_to_string(reactions, ', ') END AS reaction_list,
       raw_dt AS id_dt_raw,
       CASE WHEN regexp_full_match(left(raw_dt, 14), '[0-9]{14}')
              THEN try_strptime(left(raw_dt, 14), '%Y%m%d%H%M%S')
            WHEN regexp_full_match(raw_dt, '[0-9]{8}') THEN try_strptime(raw_dt, '%Y%m%d') END AS id_dt_ts,
       patient_id
FROM al1
"""


def _segment_sql(segment: str, columns: str) -> str:
    """Reference statement of one segment table: ``columns`` are SQL expressions
    over the line ``s.line``, followed by the message's patient ID."""
    return _MESSAGE_PATIENT_CTES + f"""
SELECT s.filename, s.file_row_number, s.message_id, {columns}, b.patient_id
FROM ml s LEFT JOIN best b ON s.filename = b.filename AND s.message_id = b.message_id
WHERE s.segment_type = '{segment}'
"""


def _p(n: int, m: int | None = None) -> str:
    part = f"split_part(s.line, '|', {n})"
    return part if m is None else f"split_part({part}, '^', {m})"


def _ts_sql(raw: str) -> str:
    return (f"CASE WHEN regexp_full_match(left({raw}, 14), '[0-9]{{14}}') "
            f"THEN try_strptime(left({raw}, 14), '%Y%m%d%H%M%S') "
            f"WHEN regexp_full_match({raw}, '[0-9]{{8}}') THEN try_strptime({raw}, '%Y%m%d') END")


# Reference statements of further segment tables (tables registered as above).
HL7_EVN_SEGMENTS_SQL = _segment_sql("EVN", ", ".join([
    f"{_p(2)} AS event_type_code", f"{_p(3)} AS recorded_dt_raw", f"{_ts_sql(_p(3))} AS recorded_ts",
    f"{_p(4)} AS planned_dt_raw", f"{_ts_sql(_p(4))} AS planned_ts", f"{_p(5)} AS event_reason_code",
    f"{_p(6)} AS operator_id_raw", f"{_p(7)} AS event_occurred_raw", f"{_ts_sql(_p(7))} AS event_occurred_ts",
    f"{_p(8)} AS event_facility"]))
HL7_DG1_SEGMENTS_SQL = _segment_sql("DG1", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(3)} AS coding_method", f"{_p(4, 1)} AS diagnosis_code",
    f"{_p(4, 2)} AS diagnosis_text", f"{_p(4, 3)} AS diagnosis_system", f"{_p(5)} AS diagnosis_desc",
    f"{_p(7)} AS diagnosis_dt_raw", f"{_ts_sql(_p(7))} AS diagnosis_ts", f"{_p(8)} AS diagnosis_type"]))
HL7_ORC_SEGMENTS_SQL = _segment_sql("ORC", ", ".join([
    f"{_p(2)} AS order_control", f"{_p(3)} AS placer_order_number", f"{_p(4)} AS filler_order_number",
    f"{_p(6)} AS order_status", f"{_p(10)} AS transaction_dt_raw", f"{_ts_sql(_p(10))} AS transaction_ts",
    f"{_p(13, 1)} AS ordering_provider_id", f"{_p(13, 2)} AS ordering_provider_last",
    f"{_p(13, 3)} AS ordering_provider_first"]))
HL7_OBR_SEGMENTS_SQL = _segment_sql("OBR", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(3)} AS placer_order_number", f"{_p(4)} AS filler_order_number",
    f"{_p(5, 1)} AS service_code", f"{_p(5, 2)} AS service_text", f"{_p(5, 3)} AS service_system",
    f"{_p(6)} AS priority", f"{_p(8)} AS observation_dt_raw", f"{_ts_sql(_p(8))} AS observation_ts",
    f"{_p(26)} AS result_status"]))
HL7_NTE_SEGMENTS_SQL = _segment_sql("NTE", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(3)} AS source", f"{_p(4)} AS comment"]))
HL7_GT1_SEGMENTS_SQL = _segment_sql("GT1", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(4, 1)} AS guarantor_last_name", f"{_p(4, 2)} AS guarantor_first_name",
    f"{_p(6)} AS guarantor_address_raw", f"{_p(6, 1)} AS guarantor_street_1", f"{_p(6, 3)} AS guarantor_city",
    f"{_p(7)} AS guarantor_phone_home", f"{_p(8)} AS guarantor_phone_business", f"{_p(9)} AS guarantor_dob_raw",
    f"{_ts_sql(_p(9))} AS guarantor_dob_ts", f"{_p(10)} AS guarantor_sex", f"{_p(12)} AS guarantor_relationship",
    f"{_p(15)} AS guarantor_ssn"]))
HL7_IN1_SEGMENTS_SQL = _segment_sql("IN1", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(3, 1)} AS plan_id_code", f"{_p(3, 2)} AS plan_id_desc",
    f"{_p(4, 1)} AS company_id_code", f"{_p(4, 2)} AS company_id_desc", f"{_p(5)} AS company_name",
    f"{_p(6, 1)} AS company_street_1", f"{_p(6, 3)} AS company_city", f"{_p(6, 4)} AS company_state",
    f"{_p(6, 5)} AS company_postal", f"{_p(7)} AS company_contact_person", f"{_p(8)} AS company_phone",
    f"{_p(11)} AS group_name", f"{_p(16, 1)} AS plan_type_code", f"{_p(17, 1)} AS insured_last_name",
    f"{_p(17, 2)} AS insured_first_name", f"{_p(18)} AS insured_relationship", f"{_p(19)} AS insured_dob_raw",
    f"{_ts_sql(_p(19))} AS insured_dob_ts", f"{_p(20)} AS insured_address_raw", f"{_p(21)} AS assign_benefits",
    f"{_p(22)} AS coordination_of_benefits", f"{_p(25)} AS notice_admission_dt_raw",
    f"{_ts_sql(_p(25))} AS notice_admission_ts"]))
HL7_OBX_SEGMENTS_SQL = _segment_sql("OBX", ", ".join([
    f"{_p(2)} AS set_id", f"{_p(3)} AS value_type", f"{_p(4, 1)} AS observation_code",
    f"{_p(4, 2)} AS observation_text", f"{_p(4, 3)} AS observation_system", f"{_p(6)} AS observation_value",
    f"{_p(7, 1)} AS units_code", f"{_p(7, 2)} AS units_text", f"{_p(8)} AS reference_range",
    f"{_p(9)} AS abnormal_flags", f"{_p(12)} AS result_status", f"{_p(15)} AS observation_dt_raw",
    f"{_ts_sql(_p(15))} AS observation_ts"]))

HL7_MESSAGE_INDEX_SQL = _MESSAGE_PATIENT_CTES + r""", msg AS (
  SELECT filename, message_id, count(*) AS segment_count, max(load_ts) AS load_ts,
         arg_min(CASE WHEN segment_type = 'MSH' THEN line END, (segment_type <> 'MSH', file_row_number, line)) AS msh
  FROM ml WHERE message_id IS NOT NULL GROUP BY filename, message_id
)
SELECT m.filename, m.message_id, split_part(m.msh, '|', 9) AS message_type,
       CASE WHEN regexp_full_match(left(split_part(m.msh, '|', 7), 14), '[0-9]{14}')
            THEN try_strptime(left(split_part(m.msh, '|', 7), 14), '%Y%m%d%H%M%S') END AS message_ts,
       m.segment_count, b.patient_id, b.patient_id_auth, b.patient_id_type, b.patient_id_facility, m.load_ts
FROM msg m LEFT JOIN best b ON m.filename = b.filename AND m.message_id = b.message_id
"""
