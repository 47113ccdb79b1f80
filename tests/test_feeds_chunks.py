import datetime as dt

from pyspark.sql import functions as F
from newsweave.operators import feeds as FD
from newsweave.plans import feeds
from newsweave.sources.feeds import feed_entries, live_fetcher, parse_feed, poll_feeds, replaying_fetcher

FEED = """<rss xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:content="http://purl.org/rss/1.0/modules/content/"><channel>
  <item><title>A &amp; B</title><link>l</link><dc:creator>z</dc:creator>
    <pubDate>Mon, 01 Jan 2024 10:00:00 GMT</pubDate>
    <category>x</category><category domain="u">y</category>
    <content:encoded><![CDATA[<p>é</p>]]></content:encoded></item>
  <item><title>C</title></item>
</channel></rss>"""


def test_parse_worked_feed():
    ok, entries = parse_feed(FEED)
    assert ok and len(entries) == 2
    first = entries[0]
    assert (first["title"], first["author"], first["tags"], first["content"], first["description"]) == \
        ("A & B", "z", ["x", "y"], "<p>é</p>", "")
    assert parse_feed("<rss><chan") == (False, [])


def test_feed_status_and_publish(spark):
    rows = [(1, 7, "u", dt.datetime(2024, 1, 1), FEED), (2, 7, "u", dt.datetime(2024, 1, 2), "<rss><chan"),
            (3, 7, "u", dt.datetime(2024, 1, 3), None), (4, 7, "u", dt.datetime(2024, 1, 4), "<html><body/></html>")]
    fetches = spark.createDataFrame(rows, "fetch_id long, feed_id int, url string, fetched_at timestamp, body string")
    entries = feed_entries(fetches)
    status = {r.fetch_id: (r.status, r["count"]) for r in FD.feed_status(entries).collect()}
    assert status == {1: ("ok", 2), 2: ("failure", 0), 3: ("failure", 0), 4: ("failure", 0)}
    pub = FD.published_entries(entries).collect()
    assert [(r.entry_no, r.title, r.link) for r in pub] == [(1, "A & B", "l")]
    msg = FD.to_messages(FD.published_entries(entries)).select(F.col("value").cast("string")).first()[0]
    assert '"pubDate":"Mon, 01 Jan 2024 10:00:00 GMT"' in msg and "é" in msg


class _Archive:
    """A made-up fetcher serving one feed and failing on another."""

    def get(self, url):
        if "broken" in url:
            raise ConnectionError("unreachable")
        return 200, "application/rss+xml", FEED


def test_fetch_keeps_going_after_a_failure(spark):
    sources = spark.createDataFrame([(1, "https://a.example/feed"), (2, "https://broken.example/feed"), (3, "https://a.example/feed")], "feed_id int, url string")
    got = {r.feed_id: (r.http_status, r.content_type, r.body, r.error) for r in poll_feeds(sources, live_fetcher(_Archive)).collect()}
    assert got[1] == got[3] == (200, "application/rss+xml", FEED, None)
    assert got[2][:3] == (None, None, None) and "unreachable" in got[2][3]


def test_replay_takes_the_latest_record(spark):
    day = dt.datetime(2024, 1, 1)
    records = [(1, "u", day, 200, "old", None), (2, "u", day + dt.timedelta(1), 503, "page", None), (3, "u", day + dt.timedelta(1), 200, None, None),
               (4, "U", day, None, None, "made-up timeout"), (5, "U", day - dt.timedelta(1), 200, "x", None)]
    fetches = spark.createDataFrame(records, "fetch_id long, url string, fetched_at timestamp, http_status int, body string, error string").withColumn("content_type", F.lit("t"))
    sources = spark.createDataFrame([(1, "u"), (2, "U"), (3, "other")], "feed_id int, url string")
    got = {r.feed_id: (r.http_status, r.content_type, r.body, r.error) for r in poll_feeds(sources, replaying_fetcher(fetches)).collect()}
    assert got == {1: (200, "t", None, None), 2: (None, None, None, "made-up timeout"), 3: (None, None, None, "not recorded")}


def test_stored_responses_can_be_published(spark, sf001, tmp_path):
    answers = feeds.feed_fetch(spark, sf001, str(tmp_path))
    feeds.feed_fetch(spark, sf001, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "feed_fetches.parquet"))
    known = spark.read.parquet(f"{sf001}/feed_fetches.parquet").select("fetch_id")
    assert stored.count() == 2 * answers.count() == stored.select("fetch_id").union(known).distinct().count() - known.count()
    assert feeds.feed_poll_publish(spark, str(tmp_path), str(tmp_path / "published")).count() > 0
