"""Feed and topic jobs: polling archived fetches, health, decoding, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.operators import feeds as FD
from newsweave.operators.ordering import ordinal
from newsweave.session import new_run_dir
from newsweave.sources import sinks
from newsweave.sources.feeds import feed_entries, poll_feeds, replaying_fetcher
from newsweave.sources.tables import read_stored, read_table, table_path
from newsweave.streaming import ingest as S


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return feed_entries(read_table(spark, folder, "feed_fetches")).checkpoint()


def feed_fetch(spark: SparkSession, folder: str, out_dir: str | None = None, fetcher=None) -> DataFrame:
    """Poll every listed feed and store the responses as a table like ``feed_fetches``.

    ``fetcher`` takes a table of URLs and returns each one's answer (see
    ``live_fetcher``); by default the recorded fetches are replayed.  Ids continue
    after the recorded and stored ones, so the stored responses can be published next.
    """
    recorded, target = read_table(spark, folder, "feed_fetches"), (out_dir or new_run_dir(spark, "feed-fetch")).rstrip("/")
    answers = sinks.materialize(poll_feeds(read_table(spark, folder, "feed_sources"), fetcher or replaying_fetcher(recorded)), "answers")
    before = read_stored(spark, f"{target}/feed_fetches.parquet")
    known = recorded.select("fetch_id") if before is None else recorded.select("fetch_id").unionByName(before.select("fetch_id"))
    last = known.agg(F.coalesce(F.max("fetch_id"), F.lit(0)).alias("last")).first()["last"]
    numbered = ordinal(answers, [F.col("feed_id")]).withColumn("fetch_id", F.col("ordinal") + last + 1)
    sinks.append(numbered.select("fetch_id", "feed_id", "url", F.current_timestamp().alias("fetched_at"), "http_status", "content_type", "body", "error"),
                 f"{target}/feed_fetches.parquet")
    return answers


def feed_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: whether the feed yielded entries and how many."""
    return FD.feed_status(_entries(spark, folder))


def feed_poll_publish(spark: SparkSession, folder: str, out_dir: str | None = None,
                      servers: str | None = None, topic: str = "articles") -> DataFrame:
    """Normalized entries of the archived fetches, published as topic messages.

    With ``servers`` the messages go to the Kafka ``topic``; otherwise they are
    written as ``messages/`` (key, value) under ``out_dir``.  The per-fetch
    status goes to ``feed_status/``.
    """
    entries = _entries(spark, folder)
    published = FD.published_entries(entries).checkpoint()
    target = (out_dir or new_run_dir(spark, "feed-poll")).rstrip("/")
    messages = FD.to_messages(published)
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        sinks.append(messages, f"{target}/messages")
    sinks.append(FD.feed_status(entries), f"{target}/feed_status")
    return published.select("fetch_id", "entry_no", "feed_id", "message_key", "title", "link", "author",
                            "description", "pub_date_text", "tags", "content")


def feed_health_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch volume, failures, entries and distinct links per listed feed."""
    return FD.feed_health(read_table(spark, folder, "feed_sources"), _entries(spark, folder))


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into typed article fields."""
    d = FD.decode_messages(read_table(spark, folder, "feed_messages"))
    return d.select("partition", "offset", "message_key", "title", "link", "author", "description",
                    "published_date", "content", "tags")


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become articles, with the first failing rule."""
    c = FD.classify_messages(read_table(spark, folder, "feed_messages"))
    return c.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def article_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                          escape_quotes: bool = False) -> DataFrame:
    """Consume the topic as a stream and return the rows appended to the articles."""
    target = (out_dir or new_run_dir(spark, "stream-ingest")).rstrip("/")
    messages = S.read_topic(spark, table_path(folder, "feed_messages"))
    query = S.ingest_stream(spark, messages, read_table(spark, folder, "articles"), target, escape_quotes)
    query.awaitTermination()
    return spark.read.schema(S.ARTICLE_SCHEMA).parquet(f"{target}/articles")


def feed_archive_backfill(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Backfill the article table from archived fetches; a rerun adds nothing."""
    target = (out_dir or new_run_dir(spark, "backfill")).rstrip("/")
    appended_path = f"{target}/articles"
    S.ensure_table(spark, appended_path, S.ARTICLE_SCHEMA)
    before = spark.read.schema(S.ARTICLE_SCHEMA).parquet(appended_path).checkpoint()
    stored = read_table(spark, folder, "articles").select("title", "published_date").unionByName(
        before.select("title", "published_date"))
    entries = FD.valid_entries(FD.published_entries(_entries(spark, folder)))
    order = [F.col("fetched_at"), F.col("fetch_id"), F.col("entry_no")]
    fresh = FD.new_articles(entries, stored, order).checkpoint()
    sinks.append(fresh, appended_path)
    return fresh
