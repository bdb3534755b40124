"""From raw documents to token ids: quality, exact and near copies, mixing, encoding.

Each stage works on all that the one before it kept.  ``run`` writes every
stage's rows as Parquet to the session's shared folder and reads them again,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.llm import byte_bpe, exact_dedup, ngram_join, quality_classifier, source_mixing
from rakbuku.llm.common import read
from rakbuku.sources.workspace import new_run_dir


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on the folder's labels, rejects."""
    model = quality_classifier.train(docs, read(spark, sf_dir, "labels"))
    scored = quality_classifier.score(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= quality_classifier.THRESHOLD).drop("_quality")


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays documents out in the order of the mixture; those of smaller sources occur up to twice."""
    return source_mixing.in_reading_order(source_mixing.mix(docs)).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the byte-level BPE ids, and whether they decode to the very text."""
    tokens = byte_bpe.load_ranks(byte_bpe.default_ranks())
    coded = byte_bpe.encode_and_decode(docs, tokens)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumn("n_tokens", F.size("ids")).withColumn("decodes", same).drop("decoded")


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", unique_texts),
    ("n-gram Jaccard join", distinct_texts),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder."""
    folder, docs = new_run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
