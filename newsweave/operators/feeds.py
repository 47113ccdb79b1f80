"""Feed and message operators: status, entries, topic messages, validation.

Both ingest paths, the topic stream and the archive backfill, validate and
deduplicate articles with the same expressions defined here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.dates import with_pub_date
from newsweave.functions.replies import single_json, string_field
from newsweave.functions.text import link_host

ARTICLE_COLUMNS = ("id", "title", "link", "description", "published_date", "content",
                   "tags", "category", "author", "source")
MAX_TITLE = 255
MAX_LINK = 255
MAX_AUTHOR = 100


def feed_status(entries: DataFrame) -> DataFrame:
    """Per fetch: 'ok' with the entry count, or 'failure' and 0."""
    first = entries.filter(F.col("entry_no").isNull() | (F.col("entry_no") == 1))
    return first.select("fetch_id", "feed_id", "url",
                        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("failure")).alias("status"),
                        F.when(F.col("ok"), F.col("n_entries")).otherwise(F.lit(0)).cast("int").alias("count"))


def trimmed(text: Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def message_key(title: Column, pub_date_text: Column) -> Column:
    """Message id, equal exactly for equal (title, date text)."""
    return F.sha2(F.concat_ws("\u0000", F.coalesce(title, F.lit("")), F.coalesce(pub_date_text, F.lit(""))), 256)


def published_entries(entries: DataFrame) -> DataFrame:
    """Entries that carry a title and a link, normalized for the article topic."""
    title, link = trimmed(F.col("title")), trimmed(F.col("link"))
    kept = entries.filter(F.col("entry_no").isNotNull()).select(
        "fetch_id", "entry_no", "feed_id", "fetched_at", title.alias("title"), link.alias("link"),
        "author", "description", "pub_date_text", "tags", "content")
    kept = kept.filter(F.col("title").isNotNull() & (F.col("title") != "")
                       & F.col("link").isNotNull() & (F.col("link") != ""))
    return kept.withColumn("message_key", message_key(F.col("title"), F.col("pub_date_text")))


def to_messages(entries: DataFrame) -> DataFrame:
    """``(key, value)`` topic messages: the entry as JSON, non-ASCII unescaped."""
    value = F.to_json(F.struct("title", "link", "author", "description",
                               F.col("pub_date_text").alias("pubDate"), "tags", "content"))
    return entries.select(F.col("message_key").cast("binary").alias("key"), value.cast("binary").alias("value"))


def feed_health(sources: DataFrame, entries: DataFrame) -> DataFrame:
    """Fetch volume, failures, entries and distinct links per listed feed."""
    status = feed_status(entries)
    fetched = entries.filter(F.col("entry_no").isNull() | (F.col("entry_no") == 1)).select("fetch_id", "fetched_at")
    per_feed = (status.join(fetched, "fetch_id").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("status") == "failure").alias("n_failures"),
        F.sum("count").alias("n_entries"),
        F.max(F.when(F.col("status") == "ok", F.col("fetched_at"))).alias("last_ok_at")))
    link = trimmed(F.col("link"))
    links = (entries.filter(F.col("ok") & F.col("entry_no").isNotNull() & link.isNotNull() & (link != ""))
             .select("feed_id", link.alias("l")).distinct()
             .groupBy("feed_id").agg(F.count(F.lit(1)).alias("distinct_links")))
    out = sources.select("feed_id", "url").join(per_feed, "feed_id", "left").join(links, "feed_id", "left")
    return out.select("feed_id", "url",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("n_fetches", "n_failures", "n_entries", "distinct_links")],
                      "last_ok_at")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed article fields of each topic message, NULL where absent or mistyped."""
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text), single_json(text))
    obj = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    staged = messages.select("partition", "offset", "timestamp", "topic", "key", obj.alias("obj"))
    obj = F.col("obj")
    tags_v = F.try_variant_get(obj, "$.tags", "variant")
    items = F.when(F.schema_of_variant(tags_v).startswith("ARRAY"), F.try_variant_get(obj, "$.tags", "array<variant>"))
    tags = F.when(F.forall(items, lambda t: F.schema_of_variant(t) == "STRING"),
                  F.try_variant_get(obj, "$.tags", "array<string>"))
    return staged.select(
        "partition", "offset", "timestamp", "topic",
        F.col("key").cast("string").alias("message_key"),
        obj.isNotNull().alias("is_object"),
        string_field(obj, "title").alias("title"), string_field(obj, "link").alias("link"),
        string_field(obj, "author").alias("author"), string_field(obj, "description").alias("description"),
        string_field(obj, "pubDate").alias("pub_date"), string_field(obj, "content").alias("content"),
        tags.alias("tags"),
    ).transform(lambda d: with_pub_date(d, "pub_date"))


def reject_reason(decoded: DataFrame) -> Column:
    """The first failing validation rule of a decoded message, else NULL."""
    def empty(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return (F.when(~F.col("is_object"), F.lit("bad_json"))
            .when(empty("title") | empty("link"), F.lit("missing_field"))
            .when(F.col("published_date").isNull(), F.lit("bad_date"))
            .when((F.length("title") > MAX_TITLE) | (F.length("link") > MAX_LINK)
                  | (F.coalesce(F.length("author"), F.lit(0)) > MAX_AUTHOR), F.lit("too_long")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with their first failing rule (``reason``, NULL when valid).

    The decoded fields are checkpointed first: inlining the JSON decoding into
    every rule would produce more generated code than one JVM method can hold.
    """
    decoded = decode_messages(messages).checkpoint()
    return decoded.withColumn("reason", reject_reason(decoded))


def escape_quotes(df: DataFrame) -> DataFrame:
    """Double every '"' in the top-level string columns; arrays are untouched."""
    cols = [F.replace(F.col(f.name), F.lit('"'), F.lit('""')).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def article_id(title: Column, published: Column) -> Column:
    """A positive 63-bit id from the article key, stable across reruns."""
    return F.xxhash64(title, published).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def new_articles(candidates: DataFrame, existing: DataFrame, order: list[Column],
                 quote_escape: bool = False) -> DataFrame:
    """Valid candidates whose (title, published_date) is not stored yet.

    Repeated keys keep the first row under ``order``; the key compares the
    title exactly.  Output has the article table's columns.
    """
    w = Window.partitionBy("title", "published_date").orderBy(*order)
    first = candidates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    fresh = first.join(existing.select("title", "published_date"), ["title", "published_date"], "left_anti")
    out = fresh.select(
        article_id(F.col("title"), F.col("published_date")).alias("id"), "title", "link",
        F.coalesce("description", F.lit("")).alias("description"), "published_date",
        F.coalesce("content", F.lit("")).alias("content"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.lit(None).cast("string").alias("category"),
        F.coalesce("author", F.lit("")).alias("author"), link_host(F.col("link")).alias("source"))
    return escape_quotes(out) if quote_escape else out


def valid_entries(entries: DataFrame) -> DataFrame:
    """Published feed entries that pass the article table's rules."""
    dated = with_pub_date(entries, "pub_date_text")
    return dated.filter(F.col("published_date").isNotNull()
                        & (F.length("title") <= MAX_TITLE) & (F.length("link") <= MAX_LINK)
                        & (F.length("author") <= MAX_AUTHOR))
