"""Sum up each week in the sentences that together cover its most widely used words.

Sentences are chosen greedily: each next one adds the most worth in words that no
chosen sentence has.  Every round scans the sentences once, for all weeks together;
only each week's covered words are joined to them, and only its best sentence leaves
the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.functions.dates import week_start
from newsweave.operators.text import letter_runs
from newsweave.sources.sinks import materialize

W = "week_start"
LONGEST, LEAST_LETTERS, SENTENCES = 200, 6, 10


def sentences(text: Column) -> Column:
    """Trimmed sentences of at most LONGEST characters; tags and line breaks end a sentence too."""
    pieces = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*>", "\n"), r"[\r\n]|(?<=[.!?])[ \t\r\n]+")
    trimmed = F.transform(pieces, lambda s: F.regexp_replace(s, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return F.filter(trimmed, lambda s: (s != "") & (F.length(s) <= LONGEST))


def key_sentences(articles: DataFrame, n: int = SENTENCES) -> DataFrame:
    """At most ``n`` sentences per week, each with its gain: the worth of the words that it adds.

    A word is worth the number of the week's articles that use it; words under
    LEAST_LETTERS letters are worth nothing.  Ties go to the smaller article id, then
    to the earlier sentence.
    """
    dated = articles.where(F.col("published_date").isNotNull())
    rows = dated.select(week_start(F.col("published_date")).alias(W), F.col("id").alias("article_id"),
                        F.posexplode(sentences(F.col("content"))).alias("place", "sentence"))
    words = F.array_distinct(F.filter(letter_runs(F.col("sentence")), lambda w: F.length(w) >= LEAST_LETTERS))
    rows = materialize(rows.withColumn("words", words).where(F.size("words") > 0), "sentences")
    used = rows.select(W, "article_id", "place", F.explode("words").alias("word"))
    worth = used.groupBy(W, "word").agg(F.countDistinct("article_id").alias("worth"))
    valued = used.join(worth, [W, "word"]).groupBy(W, "article_id", "place").agg(F.collect_list(F.struct("word", "worth")).alias("words"))
    rows = materialize(rows.drop("words").join(valued, [W, "article_id", "place"]), "sentences")

    chosen = None
    for rank in range(1, n + 1):
        if chosen is None:
            left, new = rows, F.col("words")
        else:  # one row for each week, of at most n short sentences' words
            covered = chosen.groupBy(F.col(W).alias("week")).agg(F.flatten(F.collect_list("covers")).alias("covered"))
            left = rows.join(F.broadcast(covered), F.col(W) == F.col("week"))
            new = F.filter("words", lambda w: ~F.array_contains("covered", w["word"]))
        gain = F.aggregate(new, F.lit(0).cast("long"), lambda total, w: total + w["worth"])
        best = left.select(W, "article_id", "sentence", gain.alias("gain"), F.transform("words", lambda w: w["word"]).alias("covers"),
                           F.struct(gain.alias("g"), -F.col("article_id"), -F.col("place")).alias("order")).where("gain > 0")
        best = best.groupBy(W).agg(F.max_by(F.struct("article_id", "sentence", "gain", "covers"), "order").alias("b")).select(W, F.lit(rank).alias("rank"), "b.*")
        best = materialize(best, "chosen")
        if best.isEmpty():
            break
        chosen = best if chosen is None else chosen.unionByName(best)
    if chosen is None:
        chosen = best
    return chosen.select(W, "rank", "article_id", "sentence", "gain")
