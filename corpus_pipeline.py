"""Turn a raw document collection into packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that is
stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinarc.llm import host_rules, mixing, near_dedup, packing, quality_classifier
from clinarc.llm.queries import default_tokenizer, quality_model
from clinarc.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from labelled ones rates as bad."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.score(docs, model).where("predicted = 1").select(docs.columns)


def keep_good_hosts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, and all those of hosts that do so by habit."""
    return host_rules.drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80 %)."""
    return near_dedup.drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources, at most twice each, while every document stays."""
    return mixing.take_mixture(docs, max_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 1024."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_good_hosts),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
