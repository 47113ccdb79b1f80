"""Evidence of graph edges against a plain search of made-up relations."""

import datetime as dt
import random

from newsweave.operators import triples as T
from newsweave.operators.evidence import edge_evidence


def test_evidence_matches_a_plain_search(spark):
    r = random.Random(5)
    week = dt.date(2024, 1, 1)
    rows = [(r.randint(1, 6), r.randint(0, 2), i, week, r.choice("abcde"), r.choice("abcde"), r.choice(["r1", "R1", "r2"]), 4) for i in range(60)]
    triples = spark.createDataFrame(rows, "article_id long, chunk_no int, item_no int, week_start date, node_1 string, node_2 string, edge string, count int")
    edges = T.weekly_graph_edges(T.merged_edges(triples, T.proximity_edges(triples)))
    articles = spark.createDataFrame([(i, f"t{i}", None) for i in range(9)], "id long, title string, link string")
    found = {(x.node_a, x.node_b, x.article_id): (x.n_chunks, x.relations, x.title) for x in edge_evidence(edges, triples, articles).collect()}
    expected = {}
    for a, b in {(e.node_a, e.node_b) for e in edges.collect()}:
        for article in {x[0] for x in rows}:
            own = [x for x in rows if x[0] == article]
            direct = [x for x in own if {x[4], x[5]} == {a, b}]
            named = {c: {n for x in own if x[1] == c for n in x[4:6]} for c in range(3)}
            chunks = {x[1] for x in direct} if a == b else {c for c in named if {a, b} <= named[c]}
            if chunks:
                expected[(a, b, article)] = (len(chunks), sorted({x[6] for x in direct}), f"t{article}")
    assert found == expected and any(a == b for a, b, _ in found)
