"""Prepare a corpus for training: filter, deduplicate, mix and encode documents.

Each stage is a function of (spark, docs, folder); its result is stored as Parquet
and read again as the next stage's ``docs``.  ``folder`` holds the labels that the
quality stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsweave.llm import language_profiles, mixing, quality_rules, weighted_minhash, word_bpe
from newsweave.llm.storage import written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rule ensemble, fitted to labelled ones, scores as poor."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality_rules.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality_rules.score(docs, model).where("predicted = 1").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language that the corpus is labelled with.

    Documents without a language get the predicted one.
    """
    profiles = language_profiles.learn_profiles(docs)
    found = language_profiles.identify(docs, profiles, farthest=language_profiles.farthest_known(docs, profiles))
    found = found.where(F.col("lang_pred") != language_profiles.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    spare = weighted_minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their shares of words."""
    return mixing.repeated(mixing.mix(docs)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    docs = docs.select("doc_id", "source", "text")
    found = word_bpe.encode(docs, word_bpe.default_definition(), decoded="decoded").drop("text")
    return found.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
