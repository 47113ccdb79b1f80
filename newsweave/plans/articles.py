"""Jobs over the stored article table: the feed, paging, lookup and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsweave.operators import articles as ops
from newsweave.operators import categories, key_sentences, phrases, stories
from newsweave.sources.tables import read_table


def latest_articles(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The newest articles as the news feed serves them."""
    return ops.latest_articles(read_table(spark, folder, "articles"), n)


def article_page(spark: SparkSession, folder: str, category: str | None = None,
                 source: str | None = None, order: str = "newest", page: int = 1,
                 page_size: int = 5) -> DataFrame:
    """One page of the filtered article list with its page count."""
    return ops.article_page(read_table(spark, folder, "articles"), category, source,
                            order, page, page_size)


def article_by_id(spark: SparkSession, folder: str, article_id: int = 1) -> DataFrame:
    """One stored article by id."""
    return ops.article_by_id(read_table(spark, folder, "articles"), article_id)


def keyword_search(spark: SparkSession, folder: str, query: str = "Zinkavo Bank") -> DataFrame:
    """Articles matching most of the query's words in title or content."""
    return ops.keyword_search(read_table(spark, folder, "articles"), query)


def article_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated article's publication week."""
    return ops.article_weeks(read_table(spark, folder, "articles"))


def pending_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count of articles awaiting a category."""
    return ops.pending_count(read_table(spark, folder, "articles"))


def article_clean_text(spark: SparkSession, folder: str, publisher: str = "") -> DataFrame:
    """Article text with markup, links and line breaks removed."""
    return ops.article_clean_text(read_table(spark, folder, "articles"), publisher)


def week_corpus_packs(spark: SparkSession, folder: str, max_chars: int = 50000) -> DataFrame:
    """Each week's article bodies in length-bounded packs."""
    return ops.week_corpus_packs(read_table(spark, folder, "articles"), max_chars)


def story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The story that each article belongs to, by matching headlines."""
    return stories.story_groups(read_table(spark, folder, "articles"))


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Categories learned from labelled articles, for pending and withheld ones."""
    return categories.category_classifier(read_table(spark, folder, "articles"))


def weekly_key_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Ten sentences per week that cover its most widely used words."""
    return key_sentences.key_sentences(read_table(spark, folder, "articles"))


def name_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed names of two or more words, learned from the articles alone."""
    return phrases.name_phrases(read_table(spark, folder, "articles"))
