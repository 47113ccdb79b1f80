import datetime as dt

from pyspark.sql import functions as F

from newsweave.functions.dates import in_legacy_week, parse_pub_date, week_start
from newsweave.functions.text import link_host, search_tokens, strip_markup


def test_pub_dates(spark):
    cases = {
        "Mon, 01 Jan 2024 10:00:00 GMT": dt.datetime(2024, 1, 1, 10),
        "Mon, 01 Jan 2024 10:00:00 +0200": dt.datetime(2024, 1, 1, 8),
        "Mon, 1 Jan 2024 10:00:00 +0000": dt.datetime(2024, 1, 1, 10),
        "Mon, 01 Jan 2024 10:00:00 EST": dt.datetime(2024, 1, 1, 15),
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10),
        "2024-01-01T12:30:00+02:00": dt.datetime(2024, 1, 1, 10, 30),
        "01 Jan 2024 10:00 UT": dt.datetime(2024, 1, 1, 10),
        "": None,
        "31 Feb 2024 10:00:00 GMT": None,
        "yesterday": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_pub_date(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_week_edges(spark):
    rows = [(dt.datetime(2024, 1, 7, 0, 0, 0),), (dt.datetime(2024, 1, 7, 0, 0, 1),), (dt.datetime(2024, 1, 8),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = df.select(week_start(F.col("ts")).alias("w"), in_legacy_week(F.col("ts")).alias("legacy")).collect()
    assert [(r.w, r.legacy) for r in out] == [
        (dt.date(2024, 1, 1), True), (dt.date(2024, 1, 1), False), (dt.date(2024, 1, 8), True)]


def test_search_tokens(spark):
    df = spark.createDataFrame([("Économie du Cameroun",), ("cœur",), ("!!",), (None,)], "s string")
    got = [r.t for r in df.select(search_tokens(F.col("s")).alias("t")).collect()]
    assert got == [["economie", "du", "cameroun"], ["c", "ur"], [], []]


def test_markup_and_host(spark):
    df = spark.createDataFrame([('<P>Voir <a href="https://x.com/a">lien</a>\nfin</P>', "https://Sub.Example.org/x")],
                               "t string, link string")
    r = df.select(strip_markup(F.col("t")).alias("c"), link_host(F.col("link")).alias("h")).first()
    assert r.c == "voir lienfin"
    assert r.h == "sub.example.org"
