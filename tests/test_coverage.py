"""Coverage kept current by deliveries equals a full rebuild, and leaves other months alone."""

import os

import pytest
from pyspark.sql import functions as F
from clinarc.plans import queries
from clinarc.plans.feeds import Feeds
from clinarc.sources.landing import CCDA_DOCUMENTS_SCHEMA, CSV_LINES_SCHEMA
from clinarc.sources.parts import Parts


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _feeds(spark, lines):
    empty = spark.createDataFrame([], CCDA_DOCUMENTS_SCHEMA)
    return Feeds(spark, "unused", {"csv_lines": lines, "ccda_documents": empty})


def _lines(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA)


def _patient(key, city):
    return ",".join([key, *[""] * 13, "F", "", "", city, "MA", *[""] * 8])


def _versions(folder):
    return {(v, p) for v in os.listdir(folder) if v.startswith("version=") for p in os.listdir(f"{folder}/{v}") if p.startswith("part=")}


def test_unfinished_version_stays_invisible(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    store = Parts(spark, scratch)
    store.write("t", rows)
    assert Parts(spark, scratch).read("t", "n int").count() == 0
    store.commit({"t": ["a", "b"]})
    Parts(spark, scratch).write("t", rows.where("part = 'b'"))
    again = Parts(spark, scratch)
    again.write("t", rows.where("part = 'a'").withColumn("n", F.lit(5)))
    again.commit({"t": ["a", "b"]})
    assert [tuple(r) for r in Parts(spark, scratch).read("t", "n int").collect()] == [(5, "a")]
