"""Which articles stand behind each link of the weekly knowledge graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.operators.triples import chunk_mentions

W = "week_start"
LINK = [W, "node_a", "node_b"]


def edge_evidence(edges: DataFrame, triples: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per edge and article that supports it.

    An article supports an edge with every chunk that names both nodes, and a
    self-loop with every chunk that relates the node to itself.  ``relations`` are the
    distinct relations stated between the two nodes, in either direction.  Nodes are
    paired within a chunk only, so a common node does not multiply.
    """
    named = chunk_mentions(triples).drop("m")
    chunk = [W, "article_id", "chunk_no"]
    together = (named.withColumnRenamed("node", "node_a").join(named.withColumnRenamed("node", "node_b"), chunk)
                .where("node_a < node_b").select(*LINK, "article_id", "chunk_no"))
    direct = triples.select(W, F.least("node_1", "node_2").alias("node_a"), F.greatest("node_1", "node_2").alias("node_b"), "article_id", "chunk_no", "edge")
    loops = direct.where("node_a = node_b").select(*LINK, "article_id", "chunk_no").distinct()
    support = together.unionByName(loops).join(edges.select(*LINK), LINK, "left_semi").groupBy(*LINK, "article_id").agg(F.count("*").alias("n_chunks"))
    stated = direct.groupBy(*LINK, "article_id").agg(F.array_sort(F.collect_set("edge")).alias("relations"))
    found = support.join(stated, [*LINK, "article_id"], "left").join(articles.select(F.col("id").alias("article_id"), "title", "link"), "article_id")
    return found.select(*LINK, "article_id", "n_chunks", F.coalesce("relations", F.array().cast("array<string>")).alias("relations"), "title", "link")
