import datetime as dt
import json
import os
import tempfile

from newsweave.streaming import ingest as S


def message(key, offset, **fields):
    return (key.encode(), json.dumps(fields).encode(), "articles", 0, offset, dt.datetime(2024, 1, 1, 0, 0, offset), 0)


def test_replay_adds_nothing_and_rejects_are_quarantined(spark):
    # Made-up topic messages: duplicates, a bad date, a malformed value.
    base = dict(title="A", link="https://x.example/a", pubDate="Mon, 01 Jan 2024 10:00:00 GMT")
    rows = [message("k1", 1, **base), message("k2", 2, **base),
            message("k3", 3, title="B", link="https://x.example/b", pubDate="2024-01-02T10:00:00Z", tags=["t"]),
            message("k4", 4, title="C", link="https://x.example/c", pubDate=""),
            (b"k5", b"{not json", "articles", 0, 5, dt.datetime(2024, 1, 1), 0),
            message("k6", 6, title="Old", link="https://x.example/o", pubDate="2023-01-02T10:00:00Z")]
    stored = spark.createDataFrame(
        [(1, "Old", "https://x.example/o", "", dt.datetime(2023, 1, 2, 10), "", [], None, "", "x.example")],
        S.ARTICLE_SCHEMA)
    src = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    out = tempfile.mkdtemp(prefix="ingest-")
    S.ingest_stream(spark, S.read_topic(spark, src), stored, out).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "articles")).collect()
    assert sorted(r.title for r in got) == ["A", "B"]
    assert {r.title: r.source for r in got} == {"A": "x.example", "B": "x.example"}
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out, "rejects")).collect())
    assert reasons == ["bad_date", "bad_json"]
    # Replaying the same messages from a fresh checkpoint adds no article.
    again = tempfile.mkdtemp(prefix="ingest-")
    os.rmdir(again)
    S.ingest_stream(spark, S.read_topic(spark, src), stored.unionByName(spark.read.parquet(os.path.join(out, "articles"))),
                    again).awaitTermination()
    assert spark.read.parquet(os.path.join(again, "articles")).count() == 0
