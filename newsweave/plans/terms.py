"""Text jobs over the stored articles: chunks, term counts, central terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsweave.operators import text as X
from newsweave.sources.tables import read_table


def text_chunks(spark: SparkSession, folder: str, size: int = 1000, overlap: int = 200) -> DataFrame:
    """Overlapping content chunks for relation extraction."""
    return X.text_chunks(read_table(spark, folder, "articles"), size, overlap)


def pending_extraction_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks still lacking a usable stored extraction reply."""
    return X.pending_extraction_chunks(read_table(spark, folder, "articles"),
                                       read_table(spark, folder, "extraction_replies"))


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-article term counts with the article's week."""
    return X.doc_term_counts(read_table(spark, folder, "articles"))


def weekly_central_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The five most central frequent terms per week, without any model."""
    return X.weekly_central_terms(read_table(spark, folder, "articles"))
