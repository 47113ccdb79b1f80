"""Feed documents (RSS 2.0 and Atom) to one row per entry.

The XML of each fetched body is parsed inside ``mapInPandas`` with the
standard library's ElementTree, one Arrow batch of fetches at a time; Spark
distributes the fetches.  Each fetch yields one row per entry, or a single
row with ``entry_no`` NULL when it has no entry or is not a well-formed RSS
2.0 or Atom document, so one broken feed never stops the others.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweave.session import ship_package

ATOM = "{http://www.w3.org/2005/Atom}"
DC_CREATOR = "{http://purl.org/dc/elements/1.1/}creator"
CONTENT_ENCODED = "{http://purl.org/rss/1.0/modules/content/}encoded"

ENTRY_SCHEMA = ("fetch_id long, feed_id int, url string, fetched_at timestamp, ok boolean, "
                "n_entries int, entry_no int, title string, link string, author string, "
                "description string, pub_date_text string, tags array<string>, content string")


def _text(el) -> str | None:
    return None if el is None else "".join(el.itertext())


def _rss_entry(item) -> dict:
    title = _text(item.find("title"))
    link = _text(item.find("link"))
    author = _text(item.find(DC_CREATOR))
    if author is None:
        author = _text(item.find("author"))
    content = item.find(CONTENT_ENCODED)
    return {
        "title": title, "link": link, "author": author if author is not None else "",
        "description": _text(item.find("description")) or "",
        "pub_date_text": (_text(item.find("pubDate")) or "").strip(),
        "tags": [_text(c) or "" for c in item.findall("category")],
        "content": _text(content) if content is not None else "",
    }


def _atom_entry(entry) -> dict:
    link = None
    for el in entry.findall(ATOM + "link"):
        if el.get("rel") in (None, "alternate"):
            link = el.get("href")
            break
    names = [_text(a.find(ATOM + "name")) for a in entry.findall(ATOM + "author")]
    names = [x for x in names if x is not None]
    content = entry.find(ATOM + "content")
    return {
        "title": _text(entry.find(ATOM + "title")), "link": link,
        "author": names[0] if names else "",
        "description": _text(entry.find(ATOM + "summary")) or "",
        "pub_date_text": (_text(entry.find(ATOM + "published")) or "").strip(),
        "tags": [c.get("term") or "" for c in entry.findall(ATOM + "category")],
        "content": _text(content) if content is not None else "",
    }


def parse_feed(body: str | None) -> tuple[bool, list[dict]]:
    """``(well_formed_feed, entries)`` of one feed document."""
    if not isinstance(body, str) or not body.strip():
        return False, []
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, []
    if root.tag == "rss":
        channel = root.find("channel")
        items = channel.findall("item") if channel is not None else []
        return True, [_rss_entry(i) for i in items]
    if root.tag == ATOM + "feed":
        return True, [_atom_entry(e) for e in root.findall(ATOM + "entry")]
    return False, []


def _parse_batches(batches):
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            ok, entries = parse_feed(rec.body)
            base = {"fetch_id": rec.fetch_id, "feed_id": rec.feed_id, "url": rec.url,
                    "fetched_at": rec.fetched_at, "ok": ok and bool(entries), "n_entries": len(entries)}
            if not entries:
                rows.append({**base, "entry_no": None, "title": None, "link": None, "author": None,
                             "description": None, "pub_date_text": None, "tags": None, "content": None})
            for i, e in enumerate(entries, start=1):
                rows.append({**base, "entry_no": i, **e})
        out = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in ENTRY_SCHEMA.split(", ")])
        out["entry_no"] = out["entry_no"].astype("Int32")
        out["n_entries"] = out["n_entries"].astype("int32")
        out["feed_id"] = out["feed_id"].astype("Int32")
        yield out


def feed_entries(fetches: DataFrame) -> DataFrame:
    """Parse every fetch's body; see the module docstring for the row shape."""
    ship_package(fetches.sparkSession)
    cols = fetches.select("fetch_id", "feed_id", "url", "fetched_at", "body")
    return cols.mapInPandas(_parse_batches, ENTRY_SCHEMA)


ANSWER_SCHEMA = "url string, http_status int, content_type string, body string, error string"


def live_fetcher(client_factory: Callable[[], object]) -> Callable[[DataFrame], DataFrame]:
    """A fetcher that asks a client, made once per task, for each URL.

    ``client_factory()`` returns an object with ``get(url) -> (status, content_type,
    body)``.  A failing URL yields its error; the others go on.
    """

    def run(batches):
        client = client_factory()
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                try:
                    rows.append((url, *client.get(url), None))
                except Exception as exc:
                    rows.append((url, None, None, None, f"{type(exc).__name__}: {exc}"))
            out = pd.DataFrame(rows, columns=["url", "http_status", "content_type", "body", "error"])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    def fetch(urls: DataFrame) -> DataFrame:
        ship_package(urls.sparkSession)
        return urls.select("url").mapInPandas(run, ANSWER_SCHEMA)

    return fetch


def replaying_fetcher(fetches: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A fetcher that answers with the latest recorded response of exactly the same URL.

    A recorded error counts as a failure, and so does a URL without any record.  Only
    (url, time, id) are compared for all records; bodies are read for the latest ones.
    """

    def fetch(urls: DataFrame) -> DataFrame:
        latest = (fetches.join(urls.select("url").distinct(), "url", "left_semi").groupBy("url")
                  .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last")).select("last.fetch_id"))
        found = fetches.join(latest, "fetch_id", "left_semi").select(
            "url", *(F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("http_status", "content_type", "body")), "error", F.lit(True).alias("recorded"))
        error = F.when(F.col("recorded").isNull(), F.lit("not recorded")).otherwise(F.col("error"))
        return urls.select("url").join(found, "url", "left").withColumn("error", error).drop("recorded")

    return fetch


def poll_feeds(sources: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The response or error of every feed of ``sources`` (feed_id, url); each URL is fetched once."""
    answers = fetch(sources.select("url").distinct())
    return sources.select("feed_id", "url").join(answers, "url", "left").select(
        "feed_id", "url", "http_status", "content_type", "body", "error")
