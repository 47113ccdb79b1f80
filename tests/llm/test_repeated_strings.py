"""Repeated byte strings against a search through all strings of small made-up texts."""

import random

import numpy as np
import pytest

from newsweave.llm import repeated_strings


def expected(rows, width):
    """Removed runs and remaining bytes of each document, by looking up every string."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for p in range(len(t) - width + 1):
            first[t[p:p + width]] = min(i, first.get(t[p:p + width], i))
    for i, t in texts:
        gone = [False] * (len(t) + 1)
        for p in range(len(t) - width + 1):
            if first[t[p:p + width]] < i:
                gone[p:p + width] = [True] * width
        spans = [(p, next(q for q in range(p, len(t) + 1) if not gone[q])) for p in range(len(t)) if gone[p] and (p == 0 or not gone[p - 1])]
        yield i, len(t), spans, bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 600, "bucket_entries": 100}])
def test_spans_match_brute_force(spark, sizes):
    r = random.Random(1)
    text = lambda n: "".join(r.choices("abcdefgh é漢", k=n))
    shared = [text(n) for n in (44, 48, 49, 50, 51, 60, 90, 300)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 120, "x" * 60, *(text(r.randint(0, 200)) for _ in range(20))]
    texts += [text(r.randint(0, 80)) + r.choice(shared) + r.choice([text(9), ""]) + r.choice(shared) + text(r.randint(0, 40)) for _ in range(60)]
    texts += texts[-5:]
    ids = r.sample(range(1000), len(texts))
    df = spark.createDataFrame([(t, i, "clash") for t, i in zip(texts, ids)], "text string, doc_id long, spans string").repartition(3)
    found = {x.doc_id: (x.n_bytes, [tuple(s) for s in x.spans], bytes(x.kept)) for x in repeated_strings.without_repeats(df, **sizes).collect()}
    assert found == {i: tuple(rest) for i, *rest in expected(list(zip(ids, texts)), 50)}


def test_rows_of_one_document_do_not_remove_each_other(spark):
    rows = [(1, "a" * 70), (1, "a" * 70), (2, "a" * 50), (None, "a" * 51), (None, "b" * 60), (None, "b" * 60)]
    found = repeated_strings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 9, len(x.kept)) for x in found) == [(1, 70), (1, 70), (2, 0), (9, 0), (9, 60), (9, 60)]


def test_a_text_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "SLICE", 64)
    data = np.frombuffer(bytes(random.Random(2).choices(range(256), k=500)) * 2, np.uint8)
    found = repeated_strings.digests(data, np.arange(951), 50)
    assert (found[:451] == found[500:951]).all() and len(set(found.tolist())) == 500


def test_no_documents(spark):
    assert repeated_strings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
