"""Text operators: chunks for extraction, term counts, frequent-term graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.chunking import chunk_column
from newsweave.functions.dates import week_start
from newsweave.functions.text import strip_markup, word_terms
from newsweave.session import ship_package

W = "week_start"


def text_chunks(articles: DataFrame, size: int = 1000, overlap: int = 200) -> DataFrame:
    """Overlapping chunks of each article's content, numbered from 0."""
    ship_package(articles.sparkSession)
    rows = articles.select(F.col("id").alias("article_id"), "content").filter(
        F.col("content").isNotNull() & (F.col("content") != ""))
    return rows.select("article_id", F.posexplode(chunk_column(F.col("content"), size, overlap))
                       .alias("chunk_no", "text")).select(
        "article_id", F.col("chunk_no").cast("int"), "text")


def pending_extraction_chunks(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Chunks of dated articles without any stored non-NULL extraction reply."""
    dated = articles.filter(F.col("published_date").isNotNull())
    answered = replies.filter(F.col("reply").isNotNull()).select("article_id", "chunk_no")
    return text_chunks(dated).join(answered, ["article_id", "chunk_no"], "left_anti")


def doc_term_counts(articles: DataFrame) -> DataFrame:
    """Occurrences of each term per dated article, with the article's week.

    The text is the cleaned description and content joined by a space; terms
    are lower-cased runs of two or more letters, digits or underscores.
    """
    dated = articles.filter(F.col("published_date").isNotNull())
    text = F.concat_ws(" ", F.coalesce(strip_markup(F.col("description")), F.lit("")),
                       F.coalesce(strip_markup(F.col("content")), F.lit("")))
    terms = dated.select(F.col("id").alias("article_id"), week_start(F.col("published_date")).alias(W),
                         F.explode(word_terms(text)).alias("term"))
    return (terms.groupBy("article_id", W, "term").agg(F.count(F.lit(1)).alias("n"))
            .select("article_id", W, "term", F.col("n").cast("long")))


def letter_runs(text) -> F.Column:
    """Maximal runs of Unicode letters, each lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))


def frequent_terms(words: DataFrame, n: int = 200, min_letters: int = 6) -> DataFrame:
    """The ``n`` words of at least ``min_letters`` letters with the highest
    document frequency, ties by word; a table of at most ``n`` rows."""
    docs = (words.filter(F.length("word") >= min_letters).select("id", "word").distinct()
            .groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    return docs.orderBy(F.col("df").desc(), F.col("word")).limit(n).select(F.col("word").alias("term"))


def weekly_central_terms(articles: DataFrame, n_terms: int = 200, top: int = 5) -> DataFrame:
    """The most central frequent terms of each week's co-occurrence graph.

    Neighbouring occurrences of two different frequent terms in an article
    form an undirected edge in the article's week; a term's score is its
    number of distinct neighbours over (n - 1).
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ("title", "description", "content")])
    words = articles.select("id", "published_date", F.posexplode(letter_runs(text)).alias("pos", "word"))
    terms = frequent_terms(words, n_terms)
    occ = (words.filter(F.col("published_date").isNotNull())
           .join(F.broadcast(terms), words["word"] == terms["term"])
           .select("id", week_start(F.col("published_date")).alias(W), "pos", "term"))
    nxt = occ.withColumn("next", F.lead("term").over(Window.partitionBy("id").orderBy("pos")))
    edges = (nxt.filter(F.col("next").isNotNull() & (F.col("next") != F.col("term")))
             .select(W, F.least("term", "next").alias("a"), F.greatest("term", "next").alias("b"))
             .distinct())
    ends = edges.select(W, F.explode(F.array("a", "b")).alias("term"))
    deg = ends.groupBy(W, "term").agg(F.count(F.lit(1)).alias("deg"))
    n = deg.groupBy(W).agg(F.count(F.lit(1)).alias("n"))
    scored = deg.join(n, W).select(W, "term", F.when(F.col("n") == 1, F.lit(1.0))
                                   .otherwise(F.col("deg") / (F.col("n") - 1)).alias("score"))
    w = Window.partitionBy(W).orderBy(F.col("score").desc(), F.col("term"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select(W, F.col("rank").cast("int"), "term", "score"))
