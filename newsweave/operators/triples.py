"""From relation-extraction replies to the weekly knowledge graph's edges.

The chain is: ``reply_triples`` (parse the latest reply per chunk) ->
``clean_triples`` (drop unusable rows, lower-case, date by week) ->
``proximity_edges`` (co-mentions within a chunk) -> ``merged_edges``
(extracted plus proximity per directed pair) -> ``weekly_graph_edges``
(undirected, weighted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.dates import week_start
from newsweave.functions.replies import is_object, parse_json_list, string_field

PROXIMITY = "contextual proximity"
TRIPLE_COUNT = 4


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per ``keys`` under ``order`` (a bounded top-1 per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def reply_triples(replies: DataFrame) -> DataFrame:
    """One raw row per object item of the latest reply of each chunk."""
    latest = latest_per_key(
        replies.select("reply_id", "article_id", "chunk_no", "requested_at", "reply"),
        ["article_id", "chunk_no"], [F.col("requested_at").desc(), F.col("reply_id").desc()])
    items = latest.select("reply_id", "article_id", "chunk_no",
                          F.posexplode(parse_json_list(F.col("reply"))).alias("item_no", "item"))
    return (items.filter(is_object(F.col("item")))
            .select("reply_id", "article_id", "chunk_no", F.col("item_no").cast("int"),
                    string_field(F.col("item"), "node_1").alias("node_1"),
                    string_field(F.col("item"), "node_2").alias("node_2"),
                    string_field(F.col("item"), "edge").alias("edge")))


def _usable(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != " ")


def dated_weeks(articles: DataFrame) -> DataFrame:
    """``(article_id, week_start)`` of every dated article."""
    return (articles.filter(F.col("published_date").isNotNull())
            .select(F.col("id").alias("article_id"), week_start(F.col("published_date")).alias("week_start")))


def clean_triples(raw: DataFrame, articles: DataFrame) -> DataFrame:
    """Usable relations with lower-cased nodes, dated by their article's week."""
    kept = raw.filter(_usable("node_1") & _usable("node_2") & _usable("edge"))
    return (kept.join(dated_weeks(articles), "article_id")
            .select("article_id", "chunk_no", "item_no", "week_start",
                    F.lower("node_1").alias("node_1"), F.lower("node_2").alias("node_2"),
                    "edge", F.lit(TRIPLE_COUNT).alias("count")))


def chunk_mentions(triples: DataFrame) -> DataFrame:
    """``m(c, x)``: how often node x is an endpoint in chunk c, per week."""
    ends = triples.select("week_start", "article_id", "chunk_no",
                          F.explode(F.array("node_1", "node_2")).alias("node"))
    return ends.groupBy("week_start", "article_id", "chunk_no", "node").agg(
        F.count(F.lit(1)).alias("m"))


def proximity_edges(triples: DataFrame) -> DataFrame:
    """Co-mention weights ``sum_c m(c, a) * m(c, b)`` per week and ordered pair.

    Mentions are counted per chunk before the self-join, so the join fans out
    only over the distinct nodes of one chunk (a bounded text window).
    """
    m = chunk_mentions(triples)
    a = m.select("week_start", "article_id", "chunk_no", F.col("node").alias("node_1"),
                 F.col("m").alias("m1"))
    b = m.select("week_start", "article_id", "chunk_no", F.col("node").alias("node_2"),
                 F.col("m").alias("m2"))
    pairs = (a.join(b, ["week_start", "article_id", "chunk_no"])
             .filter(F.col("node_1") != F.col("node_2")))
    return (pairs.groupBy("week_start", "node_1", "node_2")
            .agg(F.sum(F.col("m1") * F.col("m2")).alias("count"))
            .filter(F.col("count") != 1)
            .select("week_start", "node_1", "node_2", F.lit(PROXIMITY).alias("edge"),
                    F.col("count").cast("long")))


def merged_edges(triples: DataFrame, proximity: DataFrame) -> DataFrame:
    """Extracted relations plus co-mentions, one row per week and directed pair."""
    extracted = (triples.groupBy("week_start", "node_1", "node_2")
                 .agg((F.count(F.lit(1)) * TRIPLE_COUNT).alias("t_count"),
                      F.sort_array(F.collect_list(F.struct("article_id", "chunk_no", "item_no", "edge")))
                      .alias("rels")))
    prox = proximity.select("week_start", "node_1", "node_2", F.col("count").alias("p_count"))
    joined = extracted.join(prox, ["week_start", "node_1", "node_2"], "full_outer")
    rel_list = F.coalesce(F.transform("rels", lambda r: r["edge"]), F.array().cast("array<string>"))
    rel_list = F.when(F.col("p_count").isNotNull(), F.concat(rel_list, F.array(F.lit(PROXIMITY)))) \
        .otherwise(rel_list)
    return joined.select(
        "week_start", "node_1", "node_2",
        (F.coalesce("t_count", F.lit(0)) + F.coalesce("p_count", F.lit(0))).cast("long").alias("count"),
        F.array_join(rel_list, ",").alias("relations"))


def weekly_graph_edges(merged: DataFrame, merge: str = "last") -> DataFrame:
    """Undirected weighted edges: one row per week and unordered node pair.

    ``merge='last'`` keeps the direction whose ``node_1`` is larger;
    ``merge='max'`` keeps the larger count, ties as 'last'.
    """
    if merge == "last":
        key = F.col("node_1")
    elif merge == "max":
        key = F.struct("count", "node_1")
    else:
        raise ValueError("merge must be 'last' or 'max'")
    keyed = merged.select(
        "week_start",
        F.least("node_1", "node_2").alias("node_a"), F.greatest("node_1", "node_2").alias("node_b"),
        key.alias("_key"), F.struct("count", "relations").alias("_row"))
    picked = keyed.groupBy("week_start", "node_a", "node_b").agg(F.max_by("_row", "_key").alias("r"))
    return picked.select("week_start", "node_a", "node_b",
                         (F.col("r.count") / F.lit(TRIPLE_COUNT)).cast("double").alias("weight"),
                         F.col("r.relations").alias("title"))
