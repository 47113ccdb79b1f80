"""Weekly knowledge graph jobs: measures, communities, stored metrics, exports.

Every job reads ``articles`` and ``extraction_replies`` from a folder, builds
the weekly edge table once (checkpointed, so the many passes of the iterative
measures reuse it), and returns one DataFrame covering all weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators import evidence
from newsweave.operators import graph as G
from newsweave.operators import graph_report as R
from newsweave.operators import triples as T
from newsweave.plans.extraction import extract_pending
from newsweave.session import new_run_dir, work_dir
from newsweave.sources import sinks
from newsweave.sources.tables import read_stored, read_table


def cumulative_triples(triples: DataFrame) -> DataFrame:
    """Re-date triples so that each week's graph holds every earlier week too.

    Each triple is copied to its own week and to every later week of the
    data, as older runs built each weekly graph from all history.
    """
    last = triples.agg(F.max("week_start")).scalar()
    weeks = F.sequence(F.col("week_start"), last, F.expr("INTERVAL 7 DAYS"))
    return triples.withColumn("week_start", F.explode(weeks))


def weekly_edges(spark: SparkSession, folder: str, merge: str = "last",
                 cumulative: bool = False, new_replies: DataFrame | None = None) -> DataFrame:
    """The checkpointed weekly edge table built from the stored replies.

    ``new_replies`` (same columns as ``extraction_replies``) are added to the
    stored ones, e.g. the replies of a run that extracted pending chunks.
    """
    replies = read_table(spark, folder, "extraction_replies").select(
        "reply_id", "article_id", "chunk_no", "requested_at", "reply")
    if new_replies is not None:
        replies = replies.unionByName(new_replies.select(*replies.columns))
    return edges_between(read_table(spark, folder, "articles"), replies, merge, cumulative)


def edges_between(articles: DataFrame, replies: DataFrame, merge: str = "last", cumulative: bool = False) -> DataFrame:
    """The checkpointed weekly edges that ``replies`` state about ``articles``."""
    work_dir(articles.sparkSession)
    triples = T.clean_triples(T.reply_triples(replies), articles)
    if cumulative:
        triples = cumulative_triples(triples)
    triples = triples.checkpoint()
    merged = T.merged_edges(triples, T.proximity_edges(triples))
    return T.weekly_graph_edges(merged, merge).checkpoint()


def edge_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The articles behind each edge of the weekly graphs, and the relations that they state."""
    work_dir(spark)
    articles = read_table(spark, folder, "articles")
    triples = T.clean_triples(T.reply_triples(read_table(spark, folder, "extraction_replies")), articles).checkpoint()
    edges = T.weekly_graph_edges(T.merged_edges(triples, T.proximity_edges(triples)))
    return evidence.edge_evidence(edges, triples, articles)


def graph_size_density(spark: SparkSession, folder: str) -> DataFrame:
    """Node count, edge count and density per week."""
    return G.size_density(weekly_edges(spark, folder))


def degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Degree and degree centrality per week and node."""
    return G.degree_centrality(weekly_edges(spark, folder))


def transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Global clustering coefficient per week."""
    return G.transitivity(weekly_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component label (smallest member) per week and node."""
    return G.connected_components(weekly_edges(spark, folder))


def avg_path_length(spark: SparkSession, folder: str) -> DataFrame:
    """Average shortest-path length per week."""
    return G.avg_path_length(weekly_edges(spark, folder))


def closeness_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Closeness scaled by reach, per week and node."""
    return G.closeness_centrality(weekly_edges(spark, folder))


def betweenness_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized node betweenness per week and node."""
    return G.betweenness_centrality(weekly_edges(spark, folder))


def edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized edge betweenness per week and edge."""
    return G.edge_betweenness(weekly_edges(spark, folder))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank per week and node."""
    return G.pagerank(weekly_edges(spark, folder))


def betweenness_sampled(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Betweenness estimated from the k smallest-hash source nodes per week."""
    edges = weekly_edges(spark, folder)
    return G.betweenness_centrality(edges, G.sample_sources(edges, k))


def closeness_sampled(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Closeness estimated from distances to sampled source nodes."""
    edges = weekly_edges(spark, folder)
    return G.closeness_centrality(edges, G.sample_sources(edges, k))


def path_length_sampled(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Average path length estimated from sampled source nodes."""
    edges = weekly_edges(spark, folder)
    return G.avg_path_length(edges, G.sample_sources(edges, k))


def communities(spark: SparkSession, folder: str, level: int = 1) -> DataFrame:
    """Girvan-Newman communities per week and node."""
    return G.communities(weekly_edges(spark, folder), level)


def node_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Community number, colour and size of every node, per week."""
    return R.node_attributes(weekly_edges(spark, folder))


def centrality_scores(edges: DataFrame, shared: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four stored centralities; ``shared`` reuses one all-pairs BFS."""
    shared = shared if shared is not None else G.all_pairs(edges)
    return {
        "degree_centrality": G.degree_centrality(edges).select("week_start", "node", "score"),
        "betweenness_centrality": G.betweenness_centrality(edges, shared=shared),
        "closeness_centrality": G.closeness_centrality(edges, shared=shared),
        "page_rank": G.pagerank(edges),
    }


def weekly_top_nodes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Top five nodes per week for four centralities; stores the JSON per week."""
    top = R.top_nodes(centrality_scores(weekly_edges(spark, folder))).checkpoint()
    target = out_dir or new_run_dir(spark, "node-metrics")
    stored = R.metrics_json(top).withColumn("created_at", F.current_timestamp())
    sinks.replace_weeks(stored, target)
    return top


def weekly_network_metrics_build(spark: SparkSession, folder: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Graph statistics per week, stored with one row per week."""
    metrics = R.network_metrics(weekly_edges(spark, folder)).checkpoint()
    sinks.replace_weeks(metrics, out_dir or new_run_dir(spark, "network-metrics"))
    return metrics


def graph_node_link_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One node-link JSON document per week, also written as one file per week."""
    edges = weekly_edges(spark, folder)
    docs = R.node_link_documents(edges, R.node_attributes(edges)).checkpoint()
    sinks.replace_weeks(docs.select("week_start", "graph"), out_dir or new_run_dir(spark, "graph-json"),
                        fmt="text")
    return docs


def weekly_knowledge_graph_build(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 cumulative: bool = False, merge: str = "last",
                                 client_factory=None) -> DataFrame:
    """The weekly graph job: edges, metrics, top nodes, exports and snapshots.

    With ``client_factory`` it first asks the model for triples of the chunks
    that lack a reply and stores the answers under ``replies/``.  The graph is
    built from the recorded replies and all that ``replies/`` holds, also from
    earlier runs.
    Writes under ``out_dir`` (a fresh folder in the work folder by default):
    ``edges/``, ``network_metrics/``, ``node_metrics/``, ``graph_json/``, and
    a dated snapshot of nodes and edges, each partitioned by week so a rerun
    replaces a week's outputs.  Returns the node attributes.
    """
    target = (out_dir or new_run_dir(spark, "knowledge-graph")).rstrip("/")
    if client_factory is not None:
        extract_pending(spark, folder, target, client_factory)
    new_replies = read_stored(spark, f"{target}/replies")
    edges = weekly_edges(spark, folder, merge=merge, cumulative=cumulative, new_replies=new_replies)
    sinks.replace_weeks(edges, f"{target}/edges")
    groups = G.communities(edges, 1).checkpoint()
    attrs = R.node_attributes(edges, groups).checkpoint()
    comps = G.connected_components(edges)
    shared = G.all_pairs(edges)
    sinks.replace_weeks(R.network_metrics(edges, comps, shared), f"{target}/network_metrics")
    top = R.top_nodes(centrality_scores(edges, shared)).checkpoint()
    sinks.replace_weeks(R.metrics_json(top).withColumn("created_at", F.current_timestamp()),
                        f"{target}/node_metrics")
    sinks.replace_weeks(R.node_link_documents(edges, attrs), f"{target}/graph_json", fmt="text")
    snapshot_day = F.current_date()
    sinks.replace_weeks(attrs.withColumn("snapshot_date", snapshot_day), f"{target}/snapshot/nodes")
    sinks.replace_weeks(edges.withColumn("snapshot_date", snapshot_day), f"{target}/snapshot/edges")
    return attrs


def label_propagation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly communities by label propagation, the large-graph alternative."""
    return G.label_propagation(weekly_edges(spark, folder))
