"""A refresh of the whole warehouse reports what it stored."""

from collections import Counter

from pyspark.sql import functions as F

from clinarc.operators import ccda
from clinarc.plans import warehouse


def _counts(df):
    rows = df.collect()
    return len(rows), len(rows) - len(Counter(map(str, rows))), sum(v is None for r in rows for v in r)


def test_stored_domains_are_read_not_derived_again(spark, scratch):
    columns = ["file_name", "patient_id", "document_id", *ccda.DOMAIN_COLUMNS["procedures"]]
    row = spark.range(1).select(*[F.lit(c).alias(c) for c in columns], F.lit("CCDA").alias("source_system"))
    row.write.parquet(f"{scratch}/ccda/domains/procedures")  # no parsed documents beside it
    stored = warehouse.StoredFeeds(spark, "unused", scratch).ccda_domain("procedures")
    assert [tuple(r) for r in stored.collect()] == [tuple(columns)]
