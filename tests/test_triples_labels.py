import datetime as dt

import pytest
from newsweave.operators import triples as T

WEEK = dt.date(2024, 1, 1)


def test_merged_edges_worked_example(spark):
    rows = [(1, 0, 0, WEEK, "A", "B", "r1"), (1, 0, 1, WEEK, "a", "C", "r2"),
            (2, 0, 0, WEEK, "b", "a", "r3"), (2, 0, 1, WEEK, " ", "a", "r4")]
    raw = spark.createDataFrame(rows, "article_id long, chunk_no int, item_no int, week_start date, "
                                      "node_1 string, node_2 string, edge string")
    arts = spark.createDataFrame([(1, dt.datetime(2024, 1, 2)), (2, dt.datetime(2024, 1, 3))],
                                 "id long, published_date timestamp")
    triples = T.clean_triples(raw.drop("week_start"), arts)
    assert triples.count() == 3
    prox = T.proximity_edges(triples)
    merged = {(r.node_1, r.node_2): (r["count"], r.relations) for r in T.merged_edges(triples, prox).collect()}
    assert merged == {("a", "b"): (7, "r1,contextual proximity"), ("a", "c"): (6, "r2,contextual proximity"),
                      ("b", "a"): (7, "r3,contextual proximity"), ("c", "a"): (2, "contextual proximity")}
    merged_df = T.merged_edges(triples, prox)
    last = {(r.node_a, r.node_b): r.weight for r in T.weekly_graph_edges(merged_df, "last").collect()}
    assert last == {("a", "b"): 1.75, ("a", "c"): 0.5}
    most = {(r.node_a, r.node_b): r.weight for r in T.weekly_graph_edges(merged_df, "max").collect()}
    assert most[("a", "c")] == 1.5


def test_reply_triples_tolerates_fences_and_rejects_bad_json(spark):
    # Replies below are made up for the test.
    replies = [
        (1, 10, 0, dt.datetime(2024, 1, 1), 'Here:\n```json\n[{"node_1": "X", "node_2": "Y", "edge": "e", "confidence": 1}]\n```'),
        (2, 11, 0, dt.datetime(2024, 1, 1), '[{"node_1": "X", "node_2": 5, "edge": "e"}, 3, {"node_1": "P"}]'),
        (3, 12, 0, dt.datetime(2024, 1, 1), '[{"node_1": "X", "node_2": "Y"'),
        (4, 13, 0, dt.datetime(2024, 1, 1), '{"node_1": "X", "node_2": "Y", "edge": "e"}'),
        (5, 14, 0, dt.datetime(2024, 1, 1), None),
        (6, 10, 0, dt.datetime(2023, 1, 1), '[{"node_1": "old", "node_2": "old", "edge": "e"}]'),
    ]
    df = spark.createDataFrame(replies, "reply_id long, article_id long, chunk_no int, requested_at timestamp, reply string")
    got = sorted((r.reply_id, r.item_no, r.node_1, r.node_2, r.edge) for r in T.reply_triples(df).collect())
    assert got == [(1, 0, "X", "Y", "e"), (2, 0, "X", None, "e"), (2, 2, "P", None, None)]
