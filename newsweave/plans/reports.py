"""Report jobs over the stored weekly digests, graph statistics and top nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsweave.operators import reports as R
from newsweave.sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def latest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The newest digest with its topics decoded."""
    return R.latest_summary(_t(spark, folder, "weekly_digests"))


def latest_network_metrics(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Graph statistics of the newest one or two weeks."""
    return R.latest_network_metrics(_t(spark, folder, "weekly_network_stats"), n)


def latest_node_metrics(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Decoded top-node lists of the newest one or two weeks."""
    return R.latest_node_metrics(_t(spark, folder, "weekly_node_stats"), n)


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's digest joined with its graph statistics and top nodes."""
    return R.weekly_report(_t(spark, folder, "weekly_digests"), _t(spark, folder, "weekly_network_stats"),
                           _t(spark, folder, "weekly_node_stats"))


def centrality_table(spark: SparkSession, folder: str, sort_by: str = "page_rank") -> DataFrame:
    """The newest week's PageRank and betweenness side by side."""
    return R.centrality_table(_t(spark, folder, "weekly_node_stats"), sort_by)


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Change of graph size and clustering against the previous stored week."""
    return R.week_over_week(_t(spark, folder, "weekly_network_stats"))


def top_node_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Movement of each week's top PageRank nodes against the previous week."""
    return R.top_node_shift(_t(spark, folder, "weekly_node_stats"))


def report_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Display strings of the weekly report."""
    return R.report_text_fields(weekly_report(spark, folder), week_over_week(spark, folder))
