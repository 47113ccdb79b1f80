"""Group articles whose headlines carry (nearly) the same words.

Headlines match when the words they share are four fifths of all their words.  Two
such word sets always share one of their rarest words, so only those are joined
(prefix filtering), together with the set size; matching headlines then chain to
stories as connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.functions.text import source_or_host
from newsweave.operators.graph import connected_components
from newsweave.sources.sinks import materialize

#: Shared words out of all words of two headlines: at least 4 of 5.
SHARED, OUT_OF = 4, 5


def headline_words(title: Column) -> Column:
    """The distinct runs of letters and digits in lower case, sorted."""
    runs = F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.array_distinct(F.transform(runs, lambda w: F.lower(w))))


def _least_shared(n: Column) -> Column:
    """How many words a set of ``n`` shares at least with any set that it matches."""
    return F.ceil(n * SHARED / OUT_OF).cast("int")


def matching_sets(sets: DataFrame) -> DataFrame:
    """Pairs (node_a, node_b) of matching rows of ``sets`` (head, words), whose word sets all differ."""
    spread = sets.select("head", F.explode("words").alias("word"))
    counts = spread.groupBy("word").agg(F.count("*").alias("n"))
    rare_first = (spread.join(counts, "word").groupBy("head")
                  .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda s: s["word"]).alias("words"))
                  .withColumn("size", F.size("words")))
    # Of two sets that share s of their words, the s-th last words and all before them hold a common one.
    first = F.explode(F.slice("words", 1, F.col("size") - _least_shared(F.col("size")) + 1)).alias("word")
    larger = rare_first.select(F.col("head").alias("node_a"), F.col("words").alias("words_a"), F.col("size").alias("size_a"), first).select(
        "*", F.explode(F.sequence(_least_shared(F.col("size_a")), "size_a")).alias("size"))
    smaller = rare_first.select(F.col("head").alias("node_b"), F.col("words").alias("words_b"), "size", first)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return (larger.join(smaller, ["word", "size"])
            .where((F.col("size_a") > F.col("size")) | (F.col("node_a") < F.col("node_b")))
            .where(shared * OUT_OF >= (F.col("size_a") + F.col("size") - shared) * SHARED)
            .select("node_a", "node_b").distinct())


def story_groups(articles: DataFrame) -> DataFrame:
    """Each article's story: the smallest article id in it, its size, publishers and first date.

    Articles without title words are stories of their own.  Equal headlines are
    compared with others once, however many articles carry them.
    """
    rows = articles.select("id", headline_words(F.col("title")).alias("words"), "published_date",
                           source_or_host(F.col("source"), F.col("link")).alias("publisher"))
    sets = materialize(rows.where(F.size("words") > 0).groupBy("words").agg(F.min("id").alias("head")), "headlines")
    pairs = matching_sets(sets).select(F.lit("all").alias("week_start"), "node_a", "node_b")
    chained = connected_components(pairs).select(F.col("node").alias("head"), "component")
    stories = sets.join(chained, "head", "left").select("words", F.coalesce("component", "head").alias("story_id"))
    found = rows.join(stories, "words", "left").withColumn("story_id", F.coalesce("story_id", "id")).drop("words")
    sizes = found.groupBy("story_id").agg(
        F.count("*").alias("n_articles"), F.countDistinct("publisher").alias("n_publishers"), F.min("published_date").alias("first_published"))
    return found.select("id", "story_id").join(sizes, "story_id").select("id", "story_id", "n_articles", "n_publishers", "first_published")
