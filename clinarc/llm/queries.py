"""The training-data operators over a folder of tables.

Each function takes (spark, folder) and applies one operator with its production
settings to a whole table.  Classifiers learn from part of the labelled rows; the
``held_out`` column marks the others, so accuracy can be measured on them.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.llm import alignment, ann, host_rules, language, mixing, near_dedup, packing, quality_classifier, sharding, token_matrices, vector_codes, word_bpe
from clinarc.llm.tables import stored
from clinarc.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and the verdict of its rules and its host."""
    return host_rules.judge(_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens."""
    return packing.pack(_table(spark, root, "documents"), default_tokenizer())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def token_matrices_written(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed id matrices, written once and read back."""
    return token_matrices.write_matrices(_table(spark, root, "documents"), default_tokenizer(), scratch_path(spark, "token-matrices"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels."""
    docs = _table(spark, root, "documents")
    model = language.fit(docs, docs.where(_fold(4) != 2).select("doc_id", F.col("lang").alias("label")))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "reliable")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near equal bytes."""
    dealt = sharding.split_evenly(_table(spark, root, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """A classifier learned from four fifths of the quality labels."""
    return quality_classifier.fit(docs, labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    docs = _table(spark, root, "documents")
    model = quality_model(docs, _table(spark, root, "labels"))
    return quality_classifier.score(docs.select("doc_id", "text"), model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Draws that even out the sources, none used more than twice."""
    return mixing.mix(_table(spark, root, "documents"), max_repeats=2)


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's word-end BPE ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = word_bpe.decode(word_bpe.encode(_table(spark, root, "documents"), tokenizer), tokenizer)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, root, "documents"), default_tokenizer(), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def vector_codes_learned(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as 16 bytes, with its error and that of its label."""
    coded, books = vector_codes.compress(_table(spark, root, "embeddings"), keep=("label",))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = vector_codes.label_errors(stored(coded, "coded"))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
