import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinarc.sources.formats import read_lines_as_format
from clinarc.sources.landing import read_lines, read_table_files, read_xml_documents
from clinarc.sources.sinks import conform_schema, write_clustered


def test_read_lines_numbers_lines_and_skips_blanks(spark, scratch):
    with open(os.path.join(scratch, "a.hl7"), "w", newline="") as fh:
        fh.write("MSH|1\r\nPID|1\r\n\r\nEVN|A03\rNTE|x\n")
    with open(os.path.join(scratch, "skip.csv"), "w") as fh:
        fh.write("not,hl7\n")
    rows = read_lines(spark, scratch, "*.hl7").orderBy("file_row_number").collect()
    assert [(r.file_row_number, r.line) for r in rows] == [(1, "MSH|1"), (2, "PID|1"), (4, "EVN|A03"), (5, "NTE|x")]
    assert rows[0].filename.endswith("a.hl7")


def test_read_xml_documents(spark, scratch):
    with open(os.path.join(scratch, "d.xml"), "w") as fh:
        fh.write("<ClinicalDocument xmlns='urn:hl7-org:v3'/>")
    docs = read_xml_documents(spark, scratch).collect()
    assert len(docs) == 1 and docs[0].doc.startswith("<ClinicalDocument") and docs[0].load_ts is not None


def test_declared_formats(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("name", T.StringType())])
    with open(os.path.join(scratch, "t.csv"), "w") as fh:
        fh.write('id,n,name\n a , 1 ,"x, y"\nb,NULL,\nc,bad,z\n')
    with open(os.path.join(scratch, "t.psv"), "w") as fh:
        fh.write("id|n|name\na|2|p q\n")
    with open(os.path.join(scratch, "t.json"), "w") as fh:
        fh.write('{"id": "a", "n": 3, "name": "j"}\n')
    spark.createDataFrame([("a", 4, "pq")], schema).write.parquet(os.path.join(scratch, "pq"))
    csv_rows = read_table_files(spark, scratch, "csv", schema, glob="*.csv").orderBy("id").collect()
    assert [tuple(r) for r in csv_rows] == [("a", 1, "x, y"), ("b", None, None), ("c", None, "z")]
    assert [tuple(r) for r in read_table_files(spark, scratch, "pipe", schema, glob="*.psv").collect()] == [
        ("a", 2, "p q")]
    assert [tuple(r) for r in read_table_files(spark, scratch, "json", schema, glob="*.json").collect()] == [
        ("a", 3, "j")]
    assert [tuple(r) for r in read_table_files(spark, os.path.join(scratch, "pq"), "parquet", schema).collect()] == [
        ("a", 4, "pq")]


def test_lines_as_typed_careplans(spark):
    lines = spark.createDataFrame([
        ("x/careplans.csv", 1, "Id,START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION,REASONCODE,REASONDESCRIPTION"),
        ("x/careplans.csv", 2, 'c1,2024-01-01T10:00:00Z,,p1,e1,K,"Call, then visit",,'),
    ], "filename string, row_number long, line string")
    r = read_lines_as_format(lines, "careplans").first()
    assert str(r.start) == "2024-01-01 10:00:00" and r.stop is None and r.description == "Call, then visit"


def test_conform_and_clustered_write(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("a", 3)], "mpi_id string, v int")
    c = conform_schema(df, [("mpi_id", "mpi_id", T.StringType()), ("missing", "nope", T.DateType())])
    assert c.columns == ["mpi_id", "missing"] and c.where(F.col("missing").isNotNull()).count() == 0
    path = write_clustered(df, os.path.join(scratch, "cl"), ["mpi_id", "v"], num_files=2)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
