"""The jobs over the small copy of the tables with nulls and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from newsweave.plans import articles, feeds, graph_input, labels, reports, terms, text_models

JOBS = [
    articles.latest_articles, articles.article_page, articles.keyword_search, articles.article_weeks,
    articles.pending_count, articles.article_clean_text, articles.week_corpus_packs,
    graph_input.merged_edges, graph_input.weekly_graph_edges, labels.label_prompt_batches,
    labels.label_reply_parse, reports.latest_summary, reports.latest_node_metrics, reports.weekly_report,
    reports.week_over_week, reports.top_node_shift, reports.report_text_fields, reports.centrality_table,
    terms.text_chunks, terms.doc_term_counts, terms.weekly_central_terms, feeds.feed_status_report,
    feeds.feed_health_by_source, feeds.message_decode, feeds.message_rejects, text_models.language_detect,
]


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_tables(spark, odd, job):
    job(spark, odd).collect()


def test_keys_stay_unique_on_odd_tables(spark, odd):
    weeks = articles.article_weeks(spark, odd)
    assert weeks.count() == weeks.select("id").distinct().count()
    edges = graph_input.weekly_graph_edges(spark, odd)
    assert edges.count() == edges.select("week_start", "node_a", "node_b").distinct().count()
    assert edges.filter(F.col("node_a") > F.col("node_b")).count() == 0
    wow = reports.week_over_week(spark, odd)
    assert wow.count() == wow.select("week_start").distinct().count()
