"""Find fixed names in texts by how strongly their words attract each other.

A word sequence is taken for a name if its neighbouring words meet far more often than
by chance: the normalized pointwise mutual information of every pair stays above a
bound.  Sequences that mostly occur inside a longer name are left out.  Letter case
plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.sources.sinks import materialize

LONGEST, LEAST_ARTICLES, COHESION, INSIDE = 4, 5, 0.7, 0.8


def word_sequences(text: Column) -> Column:
    """Arrays of lower-cased words that only white space separates."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\p{L}+(?:\s+\p{L}+)*"), 0)
    return F.transform(runs, lambda r: F.split(F.lower(r), r"(?U)\s+"))


def _grams(words: Column) -> Column:
    """All sequences of up to LONGEST words, joined by spaces."""
    def of_length(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))

    return F.concat(*(of_length(n) for n in range(1, LONGEST + 1)))


def name_phrases(articles: DataFrame, least_articles: int = LEAST_ARTICLES, cohesion: float = COHESION) -> DataFrame:
    """Names of two or more words that at least ``least_articles`` articles contain, with their number."""
    runs = articles.select("id", F.explode(word_sequences(F.col("content"))).alias("words"))
    used = runs.select("id", F.explode(_grams(F.col("words"))).alias("phrase")).groupBy("phrase", "id").agg(F.count("*").alias("times"))
    grams = materialize(used.groupBy("phrase").agg(F.sum("times").alias("times"), F.count("*").alias("n_articles"))
                        .where(F.col("n_articles") >= least_articles).withColumn("words", F.split("phrase", " ")), "phrases")
    total = runs.agg(F.sum(F.size("words")).alias("total"))
    longer = grams.where(F.size("words") > 1)

    part = lambda side, n: grams.where(F.size("words") == n).select(F.col("phrase").alias(side), F.col("times").alias(f"{side}_times"))
    pairs = longer.select("phrase", "n_articles", "times", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        F.element_at("words", k).alias("first"), F.element_at("words", k + 1).alias("second")))).alias("pair"))
    pairs = (pairs.select("phrase", "n_articles", "times", "pair.*").withColumn("both", F.concat_ws(" ", "first", "second"))
             .join(part("first", 1), "first").join(part("second", 1), "second").join(part("both", 2), "both").crossJoin(F.broadcast(total)))
    together = (F.log(F.col("both_times") * F.col("total") / (F.col("first_times") * F.col("second_times")))
                / F.log(F.col("total") / F.col("both_times")))
    names = materialize(pairs.groupBy("phrase", "n_articles", "times").agg(F.min(together).alias("cohesion")).where(F.col("cohesion") >= cohesion), "names")

    words = F.split("phrase", " ")
    inner = F.explode(F.filter(_grams(words), lambda g: (g != F.col("phrase")) & g.contains(" "))).alias("phrase")
    within = names.select(inner, F.col("times").alias("inside")).groupBy("phrase").agg(F.max("inside").alias("inside"))
    return names.join(within, "phrase", "left").where(F.coalesce("inside", F.lit(0)) < INSIDE * F.col("times")).select("phrase", "n_articles")
