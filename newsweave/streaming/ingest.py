"""Stream the article topic into the article table, exactly once per key.

``readStream`` over the topic (Kafka, or a Parquet folder of messages with
the same columns) -> ``foreachBatch``: decode, quarantine rejects with their
reason, deduplicate within the batch and against stored keys, append.  The
target table is the deduplication state, so late articles are accepted and
nothing expires; a replay after a restart finds its keys stored and adds
nothing.  A batch is compared only with stored articles of the weeks that it writes
about.  Progress is kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweave.functions.dates import week_start
from newsweave.operators import feeds as FD
from newsweave.sources.tables import exists
from newsweave.sources.weekly_tables import of_weeks

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                  "timestamp timestamp, timestampType int")
ARTICLE_SCHEMA = ("id long, title string, link string, description string, published_date timestamp, "
                  "content string, tags array<string>, category string, author string, source string")
REJECT_SCHEMA = "topic string, partition int, offset long, reason string"


def read_topic(spark: SparkSession, source: str, servers: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The article topic as a streaming DataFrame of messages.

    With ``servers`` it subscribes to the Kafka topic ``source`` and tolerates
    lost offsets; otherwise ``source`` is a folder or file pattern of Parquet
    message files with the message schema.
    """
    if servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", source).option("failOnDataLoss", "false")
                .option("startingOffsets", "earliest").load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.rstrip("/").endswith(".parquet"):
        # A single Parquet file: the file source wants a folder or a pattern.
        source = source.rstrip("/")[:-1] + "[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table at ``path`` if none exists."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def process_batch(batch: DataFrame, stored: DataFrame, articles_path: str, rejects_path: str,
                  quote_escape: bool = False) -> None:
    """One micro-batch: quarantine rejects, append new valid articles."""
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    classified = FD.classify_messages(batch).checkpoint()
    seen_rejects = spark.read.schema(REJECT_SCHEMA).parquet(rejects_path)
    rejects = (classified.filter(F.col("reason").isNotNull())
               .select("topic", "partition", "offset", "reason")
               .join(seen_rejects, ["topic", "partition", "offset"], "left_anti"))
    rejects.write.mode("append").parquet(rejects_path)
    appended = spark.read.schema(ARTICLE_SCHEMA).parquet(articles_path)
    valid = classified.filter(F.col("reason").isNull())
    # Equal keys have equal dates, so only the weeks that the batch writes about can hold them.
    weeks = [r[0] for r in valid.select(week_start(F.col("published_date"))).distinct().collect()]
    existing = of_weeks(stored.select("title", "published_date"), weeks).unionByName(of_weeks(appended.select("title", "published_date"), weeks))
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    fresh = FD.new_articles(valid, existing, order, quote_escape)
    fresh.write.mode("append").parquet(articles_path)


def ingest_stream(spark: SparkSession, messages: DataFrame, stored: DataFrame, out_dir: str,
                  quote_escape: bool = False, available_now: bool = True):
    """Start the ingest query; returns the ``StreamingQuery``.

    Writes ``articles/`` (appended rows), ``rejects/`` and ``checkpoint/``
    under ``out_dir``.  ``stored`` is the article table already in place.
    """
    out = out_dir.rstrip("/")
    articles_path, rejects_path = f"{out}/articles", f"{out}/rejects"
    ensure_table(spark, articles_path, ARTICLE_SCHEMA)
    ensure_table(spark, rejects_path, REJECT_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, stored, articles_path, rejects_path, quote_escape)

    writer = (messages.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
