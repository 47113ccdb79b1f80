import datetime as dt
import random

import numpy as np
import pytest

from newsweave.operators import graph as G
from tests import brute_force as R

W1 = dt.date(2024, 1, 1)
W2 = dt.date(2024, 1, 8)
TRIANGLES = [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "d", 1.0), ("d", "e", 1.0),
             ("d", "f", 1.0), ("e", "f", 1.0)]
LOOPED = [("a", "b", 1.0), ("b", "c", 3.0), ("x", "y", 1.0), ("y", "y", 1.0)]


def edges_df(spark, weeks):
    rows = [(w, min(a, b), max(a, b), x, "t") for w, es in weeks.items() for a, b, x in es]
    return spark.createDataFrame(rows, "week_start date, node_a string, node_b string, weight double, title string")


@pytest.fixture(scope="module")
def worked(spark):
    return edges_df(spark, {W1: TRIANGLES, W2: LOOPED}).checkpoint()


def by_node(df, week):
    return {r.node: r.score for r in df.collect() if r.week_start == week}


def test_worked_measures(worked):
    size = {r.week_start: (r.num_nodes, r.num_edges, r.density) for r in G.size_density(worked).collect()}
    assert size[W1] == (6, 7, pytest.approx(7 / 15)) and size[W2] == (5, 4, pytest.approx(0.4))
    trans = {r.week_start: r.transitivity for r in G.transitivity(worked).collect()}
    assert trans[W1] == pytest.approx(0.6) and trans[W2] == 0.0
    apl = {r.week_start: r.avg_path_length for r in G.avg_path_length(worked).collect()}
    assert apl[W1] == pytest.approx(1.8) and apl[W2] is None
    bt = G.betweenness_centrality(worked)
    assert by_node(bt, W1) == pytest.approx({"a": 0, "b": 0, "c": 0.6, "d": 0.6, "e": 0, "f": 0})
    assert by_node(bt, W2) == pytest.approx({"a": 0, "b": 1 / 6, "c": 0, "x": 0, "y": 0})
    cl = G.closeness_centrality(worked)
    assert by_node(cl, W2) == pytest.approx({"a": 1 / 3, "b": 0.5, "c": 1 / 3, "x": 0.25, "y": 0.25})
    pr = G.pagerank(worked)
    assert by_node(pr, W1)["c"] == pytest.approx(0.208029, abs=1e-6)
    assert by_node(pr, W2) == pytest.approx(
        {"a": 0.092027, "b": 0.291892, "c": 0.216081, "x": 0.140351, "y": 0.259649}, abs=1e-6)
    eb = {(r.node_a, r.node_b): r.score for r in G.edge_betweenness(worked).collect() if r.week_start == W1}
    assert eb[("c", "d")] == pytest.approx(18 / 30)
    deg = {r.node: (r.degree, r.score) for r in G.degree_centrality(worked).collect() if r.week_start == W2}
    assert deg["y"] == (3, pytest.approx(0.75))


def test_worked_communities(worked):
    groups = {(r.week_start, r.node): r.group for r in G.communities(worked).collect()}
    assert [groups[(W1, v)] for v in "abcdef"] == [1, 1, 1, 2, 2, 2]
    assert [groups[(W2, v)] for v in "abcxy"] == [1, 2, 2, 3, 3]


def random_graph(rng, n, p):
    nodes = [f"n{i}" for i in range(n)]
    es = [(a, b, 1.0) for i, a in enumerate(nodes) for b in nodes[i + 1:] if rng.random() < p]
    if rng.random() < 0.5:
        es.append((nodes[0], nodes[0], 1.0))
    return es or [(nodes[0], nodes[1], 1.0)]


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    weeks = {dt.date(2024, 1, 1) + dt.timedelta(days=7 * i): random_graph(rng, rng.randint(3, 9), 0.35)
             for i in range(4)}
    edges = edges_df(spark, weeks).checkpoint()
    bt, cl = G.betweenness_centrality(edges).collect(), G.closeness_centrality(edges).collect()
    comps = G.connected_components(edges).collect()
    pr = G.pagerank(edges).collect()
    for w, es in weeks.items():
        plain = [(a, b) for a, b, _ in es]
        nb, _ = R.betweenness(plain)
        assert {r.node: r.score for r in bt if r.week_start == w} == pytest.approx(nb)
        assert {r.node: r.score for r in cl if r.week_start == w} == pytest.approx(R.closeness(plain))
        assert {r.node: r.component for r in comps if r.week_start == w} == R.components(plain)
        assert {r.node: r.score for r in pr if r.week_start == w} == pytest.approx(R.pagerank(es), abs=1e-8)


def test_communities_match_brute_force(spark):
    rng = random.Random(11)
    weeks = {dt.date(2024, 1, 1) + dt.timedelta(days=7 * i): random_graph(rng, rng.randint(4, 10), 0.3)
             for i in range(4)}
    edges = edges_df(spark, weeks).checkpoint()
    found = G.communities(edges).collect()
    assert set(G.communities(edges, 2).collect()) == set(G.communities(edges, 2, task_cells=0).collect())
    for w, es in weeks.items():
        smallest = R.girvan_newman_level([(a, b) for a, b, _ in es])
        number = {first: i for i, first in enumerate(sorted(set(smallest.values())), 1)}
        assert {r.node: r.group for r in found if r.week_start == w} == {v: number[first] for v, first in smallest.items()}


def test_communities_of_a_long_split_take_few_jobs(spark):
    """Two cliques of 12 joined by 30 edges lose many edges before they part."""
    rng = random.Random(5)
    left, right = [f"l{i:02}" for i in range(12)], [f"r{i:02}" for i in range(12)]
    inner = [(a, b, 1.0) for side in (left, right) for i, a in enumerate(side) for b in side[i + 1:]]
    plain = inner + [(a, b, 1.0) for a, b in rng.sample([(a, b) for a in left for b in right], 30)]
    edges = edges_df(spark, {W1: plain}).checkpoint()
    spark.sparkContext.setJobGroup("split", "communities")
    found = {r.node: r.group for r in G.communities(edges).collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("split"))
    spark.sparkContext.setJobGroup("other", "other tests")
    assert jobs < 60
    smallest = R.girvan_newman_level([(a, b) for a, b, _ in plain])
    number = {first: i for i, first in enumerate(sorted(set(smallest.values())), 1)}
    assert found == {v: number[first] for v, first in smallest.items()}


def test_sampled_with_all_sources_is_exact(spark):
    rng = random.Random(3)
    weeks = {W1: random_graph(rng, 8, 0.4)}
    edges = edges_df(spark, weeks).checkpoint()
    exact = {r.node: r.score for r in G.betweenness_centrality(edges).collect()}
    sampled = {r.node: r.score for r in G.betweenness_centrality(edges, G.sample_sources(edges, 100)).collect()}
    assert sampled == pytest.approx(exact)
    e_cl = {r.node: r.score for r in G.closeness_centrality(edges).collect()}
    s_cl = {r.node: r.score for r in G.closeness_centrality(edges, G.sample_sources(edges, 100)).collect()}
    assert s_cl == pytest.approx(e_cl)


def test_label_propagation_on_worked_graphs(worked):
    groups = {(r.week_start, r.node): r.group for r in G.label_propagation(worked).collect()}
    assert [groups[(W1, v)] for v in "abcdef"] == [1, 1, 1, 2, 2, 2]
    week2 = [groups[(W2, v)] for v in "abcxy"]
    assert week2[3] == week2[4] and week2[3] not in week2[:3]
