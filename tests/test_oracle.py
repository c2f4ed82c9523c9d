"""The Spark operators against their reference SQL, run by DuckDB on the same tables."""

import duckdb
import pytest

from clinarc.operators import allergy, csv_bronze, hl7
from clinarc.plans import queries as q

TABLES = ("hl7_lines", "csv_lines", "csv_master_lines", "allergen_lookup")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


CASES = [
    ("hl7_message_lines", hl7.HL7_MESSAGE_LINES_SQL, q.hl7_message_lines),
    ("hl7_message_index", hl7.HL7_MESSAGE_INDEX_SQL, q.hl7_message_index),
    ("hl7_pid_segments", hl7.HL7_PID_SEGMENTS_SQL, q.hl7_pid_segments),
    ("hl7_al1_segments", hl7.HL7_AL1_SEGMENTS_SQL, q.hl7_al1_segments),
    ("hl7_evn_segments", hl7.HL7_EVN_SEGMENTS_SQL, q.hl7_evn_segments),
    ("hl7_dg1_segments", hl7.HL7_DG1_SEGMENTS_SQL, q.hl7_dg1_segments),
    ("hl7_orc_segments", hl7.HL7_ORC_SEGMENTS_SQL, q.hl7_orc_segments),
    ("hl7_obr_segments", hl7.HL7_OBR_SEGMENTS_SQL, q.hl7_obr_segments),
    ("hl7_nte_segments", hl7.HL7_NTE_SEGMENTS_SQL, q.hl7_nte_segments),
    ("hl7_gt1_segments", hl7.HL7_GT1_SEGMENTS_SQL, q.hl7_gt1_segments),
    ("hl7_in1_segments", hl7.HL7_IN1_SEGMENTS_SQL, q.hl7_in1_segments),
    ("hl7_obx_segments", hl7.HL7_OBX_SEGMENTS_SQL, q.hl7_obx_segments),
    ("csv_file_report", csv_bronze.CSV_FILE_REPORT_SQL, q.csv_file_report),
    ("allergen_standardize", allergy.ALLERGEN_STANDARDIZE_SQL, q.allergen_standardize),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, sample, name, sql, fn):
    folder = f"{data_root}/{sample}"
    df = fn(spark, folder)
    expected = _duck(folder).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
