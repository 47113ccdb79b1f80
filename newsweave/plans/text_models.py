"""Jobs for language, topics, digests and model-written text.

Model steps take a client factory; by default they use ``OfflineClient``, a
deterministic stand-in, so the jobs run end to end without network access.
Pass a factory for a hosted model's client to use a real one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators import articles as A
from newsweave.operators import language as LG
from newsweave.operators import models as M
from newsweave.operators import reports as R
from newsweave.operators import text as X
from newsweave.operators import topics as TP
from newsweave.plans.extraction import extract_pending
from newsweave.session import new_run_dir
from newsweave.sources import sinks
from newsweave.sources.tables import read_table


def language_detect(spark: SparkSession, folder: str) -> DataFrame:
    """One ISO 639-1 language code per article ('und' without letters)."""
    return LG.language_detect(read_table(spark, folder, "articles"))


def text_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Per article: language and normalized tokens for topic modelling."""
    return LG.text_normalize(read_table(spark, folder, "articles"))


def weekly_topics(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """A k-topic LDA per week: each topic's ten heaviest terms."""
    return TP.weekly_topics(TP.topic_inputs(read_table(spark, folder, "articles")), k=k)


def topic_term_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency, saliency and relevance of each topic's terms per week."""
    counts = TP.topic_inputs(read_table(spark, folder, "articles")).checkpoint()
    return TP.term_relevance(TP.weekly_topics(counts, top_n=None), counts)


def weekly_summary(spark: SparkSession, folder: str, client_factory=M.OfflineClient) -> DataFrame:
    """Bullet-point summary per week from bounded packs reduced in rounds."""
    packs = A.week_corpus_packs(read_table(spark, folder, "articles"))
    return M.summarize_rounds(packs, client_factory)


def weekly_digest_build(spark: SparkSession, folder: str, out_dir: str | None = None,
                        client_factory=M.OfflineClient) -> DataFrame:
    """One digest per week: summary and five-topic model, stored per week."""
    digest = weekly_digests(read_table(spark, folder, "articles"), client_factory)
    sinks.replace_weeks(digest.withColumn("topic_model", F.to_json("topic_model")), out_dir or new_run_dir(spark, "weekly-digests"))
    return digest


def weekly_digests(articles: DataFrame, client_factory=M.OfflineClient) -> DataFrame:
    """The checkpointed digest of every week that ``articles`` fall into."""
    summaries = M.summarize_rounds(A.week_corpus_packs(articles), client_factory)
    models = TP.topic_models(TP.weekly_topics(TP.topic_inputs(articles)))
    weeks = A.article_weeks(articles).select("week_start").distinct()
    return (weeks.join(summaries, "week_start", "left").join(models, "week_start", "left")
            .select("week_start", F.date_add("week_start", 6).alias("week_end"),
                    F.coalesce("summary_text", F.lit("")).alias("summary_text"), "topic_model",
                    F.current_timestamp().alias("created_at"))).checkpoint()


def weekly_topics_stored(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the weekly digests and read each week's topics back from the stored table."""
    target = out_dir or new_run_dir(spark, "weekly-digests")
    weekly_digest_build(spark, folder, target)
    kind = "array<struct<topic: string, terms: array<string>, weights: array<double>>>"
    topic = F.explode(F.from_json("topic_model", kind)).alias("t")
    terms = spark.read.parquet(target).select("week_start", topic).select(
        "week_start", "t.topic", F.posexplode(F.arrays_zip("t.terms", "t.weights")).alias("place", "w"))
    return terms.select("week_start", "topic", (F.col("place") + 1).alias("rank"), F.col("w.terms").alias("term"), F.col("w.weights").alias("weight"))


def prompt_complete(spark: SparkSession, folder: str, client_factory=M.OfflineClient) -> DataFrame:
    """Labelling prompts of the recorded batches sent through a model client."""
    replies = read_table(spark, folder, "label_replies")
    articles = read_table(spark, folder, "articles")
    lines = (replies.select("batch_id", F.posexplode("article_ids").alias("pos", "id"))
             .join(articles.select("id", "description"), "id", "left"))
    prompts = lines.groupBy("batch_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("pos", F.coalesce("description", F.lit("")).alias("d")))),
        lambda x: F.concat((x["pos"] + 1).cast("string"), F.lit(". "), x["d"])), "\n").alias("prompt"))
    return M.complete_prompts(prompts, client_factory, M.LABEL_SYSTEM)


def extract_triples(spark: SparkSession, folder: str, out_dir: str | None = None,
                    client_factory=M.OfflineClient) -> DataFrame:
    """Ask for relation triples of each chunk still lacking a reply; store the replies."""
    return extract_pending(spark, folder, (out_dir or new_run_dir(spark, "extraction")).rstrip("/"), client_factory)


def extract_concepts(spark: SparkSession, folder: str, client_factory=M.OfflineClient) -> DataFrame:
    """Concepts with importance and kind for every chunk of every article."""
    chunks = X.text_chunks(read_table(spark, folder, "articles"))
    replies = M.complete_prompts(M.chunk_prompts(chunks), client_factory, M.CONCEPT_SYSTEM).checkpoint()
    return M.concepts_from_replies(replies)


def weekly_narrative(spark: SparkSession, folder: str, client_factory=M.OfflineClient) -> DataFrame:
    """A readable report per stored week from its summary, topics and graph metrics."""
    report = R.weekly_report(read_table(spark, folder, "weekly_digests"),
                             read_table(spark, folder, "weekly_network_stats"),
                             read_table(spark, folder, "weekly_node_stats"))
    prompt = F.format_string(
        "Week of %s.\nSummary:\n%s\nTopics: %s\nThe knowledge graph has %d nodes and %d edges, clustering %s, "
        "average path length %s and %d communities.\nTop nodes: %s",
        F.col("week_start").cast("string"), F.coalesce("summary_text", F.lit("")),
        F.coalesce("topic_model", F.lit("[]")), "num_nodes", "num_edges",
        F.coalesce(F.col("clustering_coefficient").cast("string"), F.lit("n/a")),
        F.coalesce(F.col("avg_path_length").cast("string"), F.lit("n/a")), "num_communities",
        F.coalesce("metrics", F.lit("{}")))
    out = M.complete_prompts(report.select("week_start", prompt.alias("prompt")), client_factory, M.REPORT_SYSTEM)
    return out.select("week_start", F.col("reply").alias("narrative"), "error")


def comparison_narrative(spark: SparkSession, folder: str, client_factory=M.OfflineClient) -> DataFrame:
    """Prose comparison of the latest two stored weeks' graphs."""
    changes = R.week_over_week(read_table(spark, folder, "weekly_network_stats"))
    latest = changes.orderBy(F.col("week_start").desc()).limit(1)
    shift = R.top_node_shift(read_table(spark, folder, "weekly_node_stats"))
    moves = shift.groupBy("week_start").agg(F.array_join(F.sort_array(F.collect_list(F.format_string(
        "%s: rank %s (was %s)", "node", F.coalesce(F.col("rank").cast("string"), F.lit("-")),
        F.coalesce(F.col("prev_rank").cast("string"), F.lit("-"))))), "; ").alias("moves"))
    prompt = F.format_string(
        "Compare the week of %s with the week of %s. Nodes went from %d to %d (%.1f%%); clustering from %s to %s "
        "(%.1f%%). PageRank leaders: %s",
        F.col("week_start").cast("string"), F.col("prev_week_start").cast("string"), "prev_num_nodes", "num_nodes",
        F.coalesce(F.col("node_change"), F.lit(0.0)) * 100, F.col("prev_clustering").cast("string"),
        F.col("clustering").cast("string"), F.coalesce(F.col("clustering_change"), F.lit(0.0)) * 100,
        F.coalesce("moves", F.lit("none")))
    rows = latest.join(moves, "week_start", "left").select("week_start", "prev_week_start", prompt.alias("prompt"))
    out = M.complete_prompts(rows, client_factory, M.REPORT_SYSTEM)
    return out.select("week_start", "prev_week_start", F.col("reply").alias("narrative"), "error")


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """C_v coherence of each stored week's topics against that week's texts."""
    topics = TP.stored_topic_terms(read_table(spark, folder, "weekly_digests"))
    return TP.cv_coherence(topics, TP.term_positions(read_table(spark, folder, "articles")))


def topic_map(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Topic shares, distances and 2-D positions per week."""
    return TP.topic_map(TP.topic_inputs(read_table(spark, folder, "articles")), k=k)


def topic_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Coherence of corpus-wide topic models for 2 to 20 topics."""
    articles = read_table(spark, folder, "articles")
    return TP.topic_count_sweep(TP.topic_inputs(articles), TP.term_positions(articles))
