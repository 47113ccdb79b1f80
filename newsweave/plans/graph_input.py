"""Jobs that build the weekly knowledge graph's edges from stored replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsweave.operators import triples as ops
from newsweave.sources.tables import read_table


def reply_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Raw triples parsed from the latest extraction reply of each chunk."""
    return ops.reply_triples(read_table(spark, folder, "extraction_replies"))


def clean_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Usable, lower-cased triples dated by their article's week."""
    return ops.clean_triples(reply_triples(spark, folder), read_table(spark, folder, "articles"))


def proximity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly co-mention edges between nodes of the same chunk."""
    return ops.proximity_edges(clean_triples(spark, folder))


def merged_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted and co-mention edges merged per week and directed pair."""
    triples = clean_triples(spark, folder)
    return ops.merged_edges(triples, ops.proximity_edges(triples))


def weekly_graph_edges(spark: SparkSession, folder: str, merge: str = "last") -> DataFrame:
    """The weekly knowledge graph's undirected weighted edges."""
    return ops.weekly_graph_edges(merged_edges(spark, folder), merge)
