"""Weekly graph analytics as iterative DataFrame jobs.

Every operator takes the weekly edge table ``(week_start, node_a, node_b,
weight)`` (an undirected graph per week, self-loops allowed) and handles all
weeks in the same job: the week is part of every join and grouping key.

Iterative algorithms (breadth-first search, label propagation, PageRank,
Girvan-Newman) loop on the driver over DataFrames and cut lineage with
reliable ``checkpoint()`` into the session's checkpoint folder, so a lost
executor costs a recomputation of one step, never the whole loop.  Only
scalars (convergence flags) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.operators.paths import shortest_path_sums
from newsweave.operators.splits import split_weeks
from newsweave.session import work_dir
from newsweave.sources.sinks import materialize

W = "week_start"
# Nodes times edges up to which one task splits a week's graph.
SPLIT_CELLS = 10_000_000


def _ready(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df


def graph_nodes(edges: DataFrame) -> DataFrame:
    """``(week_start, node)``: every endpoint of the week's edges."""
    return edges.select(W, F.explode(F.array("node_a", "node_b")).alias("node")).distinct()


def node_counts(edges: DataFrame) -> DataFrame:
    """``(week_start, n)``: the number of nodes of each week's graph."""
    return graph_nodes(edges).groupBy(W).agg(F.count(F.lit(1)).alias("n"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges without self-loops, ``node_a < node_b``."""
    return (edges.filter(F.col("node_a") != F.col("node_b"))
            .select(W, F.least("node_a", "node_b").alias("node_a"),
                    F.greatest("node_a", "node_b").alias("node_b"))
            .distinct())


def adjacency(edges: DataFrame) -> DataFrame:
    """``(week_start, u, v)``: both directions of every non-loop edge."""
    s = simple_edges(edges)
    return (s.select(W, F.col("node_a").alias("u"), F.col("node_b").alias("v"))
            .unionByName(s.select(W, F.col("node_b").alias("u"), F.col("node_a").alias("v"))))


# ---------------------------------------------------------------- size, degree


def size_density(edges: DataFrame) -> DataFrame:
    """Node count, edge count (self-loops included) and density per week."""
    m = edges.groupBy(W).agg(F.count(F.lit(1)).alias("num_edges"))
    out = node_counts(edges).join(m, W)
    density = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        2.0 * F.col("num_edges") / (F.col("n") * (F.col("n") - 1)))
    return out.select(W, F.col("n").cast("long").alias("num_nodes"),
                      F.col("num_edges").cast("long"), density.alias("density"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(week_start, node, degree)``; a self-loop counts twice."""
    ends = edges.select(W, F.explode(F.array("node_a", "node_b")).alias("node"))
    return ends.groupBy(W, "node").agg(F.count(F.lit(1)).alias("degree"))


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Degree and degree / (n - 1) per week and node (1 when n = 1)."""
    d = degrees(edges).join(node_counts(edges), W)
    score = F.when(F.col("n") == 1, F.lit(1.0)).otherwise(F.col("degree") / (F.col("n") - 1))
    return d.select(W, "node", F.col("degree").cast("long"), score.alias("score"))


def transitivity(edges: DataFrame) -> DataFrame:
    """3 * triangles / connected triples per week; 0 without a triangle.

    Triangles are counted by orienting each edge from the lower to the higher
    ``(degree, name)`` endpoint and closing the wedges of out-neighbours, which
    bounds every node's out-degree by about sqrt(2m) even around hubs.
    """
    s = simple_edges(edges)
    ends = s.select(W, F.explode(F.array("node_a", "node_b")).alias("node"))
    deg = ends.groupBy(W, "node").agg(F.count(F.lit(1)).alias("d"))
    triples = deg.groupBy(W).agg(F.sum(F.col("d") * (F.col("d") - 1) / 2).alias("triples"))
    da = deg.select(W, F.col("node").alias("node_a"), F.col("d").alias("da"))
    db = deg.select(W, F.col("node").alias("node_b"), F.col("d").alias("db"))
    keyed = s.join(da, [W, "node_a"]).join(db, [W, "node_b"])
    a_low = F.struct("da", "node_a") < F.struct("db", "node_b")
    oriented = keyed.select(W, F.when(a_low, F.col("node_a")).otherwise(F.col("node_b")).alias("x"),
                            F.when(a_low, F.col("node_b")).otherwise(F.col("node_a")).alias("y"))
    o2 = oriented.select(W, "x", F.col("y").alias("z"))
    wedges = oriented.join(o2, [W, "x"]).filter(F.col("y") < F.col("z"))
    # y < z, and simple edges are stored smaller end first.
    closing = wedges.select(W, F.col("y").alias("node_a"), F.col("z").alias("node_b")) \
        .join(s, [W, "node_a", "node_b"], "left_semi")
    tri = closing.groupBy(W).agg(F.count(F.lit(1)).alias("tri"))
    weeks = edges.select(W).distinct()
    out = weeks.join(triples, W, "left").join(tri, W, "left")
    value = F.when(F.coalesce("tri", F.lit(0)) == 0, F.lit(0.0)).otherwise(
        3.0 * F.col("tri") / F.col("triples"))
    return out.select(W, value.alias("transitivity"))


# ---------------------------------------------------------- connected parts


def connected_components(edges: DataFrame) -> DataFrame:
    """``(week_start, node, component)``: the smallest node name reachable.

    Minimum-label propagation with pointer jumping (each node also adopts its
    label's label), checkpointed every round; rounds grow with the log of the
    component diameter rather than the diameter itself.
    """
    _ready(edges)
    adj = adjacency(edges).checkpoint()
    labels = graph_nodes(edges).withColumn("component", F.col("node")).checkpoint()
    while True:
        msgs = (adj.join(labels.withColumnRenamed("node", "u"), [W, "u"])
                .select(W, F.col("v").alias("node"), "component"))
        merged = labels.unionByName(msgs).groupBy(W, "node").agg(F.min("component").alias("component"))
        hop = merged.select(W, F.col("node").alias("component"),
                            F.col("component").alias("jump"))
        jumped = (merged.join(hop, [W, "component"], "left")
                  .select(W, "node", F.least("component", F.coalesce("jump", "component"))
                          .alias("component")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("component", "old"), [W, "node"])
                   .filter(F.col("old") != F.col("component")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


# ---------------------------------------------------- breadth-first search


def sample_sources(edges: DataFrame, k: int | None = None) -> DataFrame:
    """``(week_start, src)``: the ``k`` nodes with the smallest name hash per week.

    ``k=None`` takes ``min(n, 200)``.  The hash is fixed (xxhash64 of the
    name, ties by name), so the sample is reproducible.
    """
    limit = 200 if k is None else k
    nodes = graph_nodes(edges).withColumn("_h", F.xxhash64("node"))
    w = Window.partitionBy(W).orderBy("_h", "node")
    return (nodes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
            .select(W, F.col("node").alias("src")))


def all_nodes(edges: DataFrame) -> DataFrame:
    """``(week_start, src)``: every node as a source."""
    return graph_nodes(edges).select(W, F.col("node").alias("src"))


def all_pairs(edges: DataFrame) -> DataFrame:
    """The sums over shortest paths from every node, to share between the
    path-length, closeness and betweenness measures of the same graph."""
    _ready(edges)
    return shortest_path_sums(simple_edges(edges), all_nodes(edges)).checkpoint()


def _sums(edges: DataFrame, sources: DataFrame | None, shared: DataFrame | None, kind: str) -> DataFrame:
    if shared is None:
        shared = shortest_path_sums(simple_edges(edges), sources if sources is not None else all_nodes(edges))
    return shared.where(F.col("kind") == kind).drop("kind")


def _source_counts(sources: DataFrame) -> DataFrame:
    return sources.groupBy(W).agg(F.count(F.lit(1)).alias("k"))


def betweenness_centrality(edges: DataFrame, sources: DataFrame | None = None,
                           shared: DataFrame | None = None) -> DataFrame:
    """Normalized node betweenness; from all nodes, or estimated from ``sources``.

    With a source sample of size k the dependency sums are scaled by n / k.
    ``shared`` takes the result of ``all_pairs`` to reuse its searches.
    """
    src = sources if sources is not None else all_nodes(edges)
    sums = _sums(edges, sources, shared, "between").select(W, "node", "value")
    out = (graph_nodes(edges).join(node_counts(edges), W).join(_source_counts(src), W, "left")
           .join(sums, [W, "node"], "left"))
    score = F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(
        F.coalesce(F.col("value") * F.col("n") / F.col("k"), F.lit(0.0)) / ((F.col("n") - 1) * (F.col("n") - 2)))
    return out.select(W, "node", score.alias("score"))


def edge_betweenness(edges: DataFrame) -> DataFrame:
    """Normalized shortest-path load of every non-loop edge, per week."""
    loads = _sums(edges, None, None, "edge").select(W, F.col("node").alias("node_a"), F.col("other").alias("node_b"), "value")
    out = simple_edges(edges).join(node_counts(edges), W).join(loads, [W, "node_a", "node_b"], "left")
    return out.select(W, "node_a", "node_b",
                      (F.coalesce("value", F.lit(0.0)) / (F.col("n") * (F.col("n") - 1))).alias("score"))


def closeness_centrality(edges: DataFrame, sources: DataFrame | None = None,
                         shared: DataFrame | None = None) -> DataFrame:
    """``(r / D) * (r / (n - 1))`` per node; estimated when ``sources`` is given.

    ``r`` nodes reach a node over distances that sum to ``D``.  In a sample the
    reached sources other than the node itself stand in for all nodes.
    """
    src = sources if sources is not None else all_nodes(edges)
    is_source = src.select(W, F.col("src").alias("node"), F.lit(1).alias("is_source"))
    out = (graph_nodes(edges).join(_source_counts(src), W).join(is_source, [W, "node"], "left")
           .join(_sums(edges, sources, shared, "reached").drop("other"), [W, "node"], "left"))
    others, r = F.col("k") - F.coalesce("is_source", F.lit(0)), F.coalesce("value", F.lit(0.0))
    score = F.when((r == 0) | (others == 0), F.lit(0.0)).otherwise((r / F.col("distance")) * (r / others))
    return out.select(W, "node", score.alias("score"))


def avg_path_length(edges: DataFrame, sources: DataFrame | None = None,
                    shared: DataFrame | None = None) -> DataFrame:
    """Mean hop distance over ordered pairs; NULL when disconnected, 0 when n = 1.

    With ``sources`` it is the mean distance from the sampled sources to every
    other node, which equals the exact value when every node is a source.
    """
    src = sources if sources is not None else all_nodes(edges)
    sums = _sums(edges, sources, shared, "source").groupBy(W).agg(F.sum("value").alias("pairs"), F.sum("distance").alias("total"))
    out = node_counts(edges).join(_source_counts(src), W).join(sums, W, "left")
    pairs = F.col("k") * (F.col("n") - 1)
    value = (F.when(F.col("n") == 1, F.lit(0.0)).when(F.col("pairs") < pairs, F.lit(None).cast("double"))
             .otherwise(F.col("total") / pairs))
    return out.select(W, value.alias("avg_path_length"))


# ----------------------------------------------------------------- PageRank


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             block: int = 10) -> DataFrame:
    """Weighted PageRank per week; each edge runs both ways, a loop is one arc.

    Every node is an endpoint of an edge of positive weight, so no node lacks
    out-arcs and every node receives an arc.  Each arc row carries its
    week's teleport term, so one iteration is one join and one
    aggregation.  Iterations run in checkpointed blocks of ``block`` steps;
    the loop stops when a block moves no week's scores by more than ``tol``
    in L1 norm, which leaves each score within about tol / 4 of the fixed
    point (a block contracts the error by at least 0.85^10).
    """
    _ready(edges)
    arcs = (edges.select(W, F.col("node_a").alias("u"), F.col("node_b").alias("v"), "weight")
            .unionByName(edges.filter(F.col("node_a") != F.col("node_b"))
                         .select(W, F.col("node_b").alias("u"), F.col("node_a").alias("v"), "weight")))
    out_w = arcs.groupBy(W, "u").agg(F.sum("weight").alias("wsum"))
    n = node_counts(edges)
    arcs = (arcs.join(out_w, [W, "u"]).join(n, W)
            .select(W, "u", "v", (F.col("weight") / F.col("wsum")).alias("p"),
                    ((1.0 - damping) / F.col("n")).alias("base"))
            .checkpoint())
    pr = graph_nodes(edges).join(n, W).select(W, "node", (1.0 / F.col("n")).alias("pr")).checkpoint()
    while True:
        nxt = pr
        for _ in range(block):
            nxt = (arcs.join(nxt.withColumnRenamed("node", "u"), [W, "u"])
                   .groupBy(W, F.col("v").alias("node"))
                   .agg((F.max("base") + damping * F.sum(F.col("pr") * F.col("p"))).alias("pr")))
        nxt = nxt.checkpoint()
        moved = (nxt.join(pr.withColumnRenamed("pr", "old"), [W, "node"])
                 .groupBy(W).agg(F.sum(F.abs(F.col("pr") - F.col("old"))).alias("err"))
                 .agg(F.max("err")).first()[0])
        pr = nxt
        if moved is None or moved < tol:
            return pr.select(W, "node", F.col("pr").alias("score"))


# ------------------------------------------------------------- communities


def round9(x: Column) -> Column:
    """``x`` to 9 significant digits."""
    return F.format_string("%.8e", x).cast("double")


def communities(edges: DataFrame, level: int = 1, task_cells: int = SPLIT_CELLS) -> DataFrame:
    """Girvan-Newman communities after ``level`` splits, per week.

    Each split removes the edge of highest edge betweenness (recomputed after
    every removal, scores rounded to 9 significant digits, ties to the
    smallest ``(node_a, node_b)``) until the removed edge disconnects its
    endpoints.  Weeks progress independently; a week leaves the loop once it
    has split ``level`` times or has no edge left.  Self-loops are ignored;
    isolated nodes are their own communities.  ``group`` numbers a week's
    communities from 1 by their smallest member.

    A week of up to ``task_cells`` nodes times edges is split within one task;
    the searches of a larger one are spread over the cluster for every removal.
    """
    _ready(edges)
    simple, sources = simple_edges(edges).checkpoint(), all_nodes(edges).checkpoint()
    n = node_counts(edges)
    sizes = simple.groupBy(W).agg(F.count(F.lit(1)).alias("m")).join(n, W).collect()
    left = {r[W]: level for r in sizes if r["n"] * r["m"] > task_cells}
    small = [r[W] for r in sizes if r[W] not in left]
    removed: dict = {week: set() for week in left}
    joined: dict = {}
    score = round9(F.col("value") / (F.col("n") * (F.col("n") - 1)))
    load = F.when(F.col("kind") == "edge", F.struct((-score).alias("s"), "node", "other"))
    while left:
        # One job per removal: each week's heaviest edge, and how many ordered pairs are still joined.
        live = F.col(W).isin(list(left))
        sums = shortest_path_sums(simple.where(live), sources.where(live), removed).join(n, W)
        rows = sums.groupBy(W).agg(F.min(load).alias("best"), F.sum(F.when(F.col("kind") == "source", F.col("value"))).alias("pairs")).collect()
        for week, best, pairs in rows:
            if pairs < joined.get(week, 0):
                left[week] -= 1
            joined[week] = pairs
            if not left[week] or best is None:
                del left[week]
            else:
                removed[week].add((best["node"], best["other"]))
    comp = sources.select(W, F.col("src").alias("node"))
    if small:
        found = split_weeks(simple.where(F.col(W).isin(small)).join(n, W), level, len(small))
        comp = comp.join(found, [W, "node"], "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    else:
        comp = comp.withColumn("component", F.col("node"))
    if removed:
        large = F.col(W).isin(list(removed))
        gone = edges.sparkSession.createDataFrame([(w, *e) for w, es in removed.items() for e in es], f"{W} date, node_a string, node_b string")
        alone = sources.where(large).select(W, F.col("src").alias("node_a"), F.col("src").alias("node_b"))
        kept = simple.where(large).join(gone, [W, "node_a", "node_b"], "left_anti").unionByName(alone)
        comp = comp.where(~large).unionByName(connected_components(kept))
    firsts = comp.groupBy(W, "component").agg(F.min("node").alias("first"))
    numbered = firsts.withColumn("group", F.row_number().over(
        Window.partitionBy(W).orderBy("first")).cast("int"))
    return comp.join(numbered, [W, "component"]).select(W, "node", "group")


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by label propagation (Raghavan et al. 2007), per week.

    A bounded-cost alternative to Girvan-Newman for large weekly graphs, with
    different results.  A node wants the most frequent label among its
    neighbours (ties to the smallest label) if that is more frequent than its
    own.  Of neighbours that want to change, only the one with the largest hash
    does so in a round; every change then joins more neighbours of equal label,
    so the rounds come to an end by themselves.  ``group`` numbers a week's
    communities from 1 by smallest member.
    """
    _ready(edges)
    adj = materialize(adjacency(edges), "arcs")
    labels = materialize(graph_nodes(edges).withColumn("label", F.col("node")), "labels")
    turn = 0
    while True:
        votes = (adj.join(labels.withColumnRenamed("node", "v"), [W, "v"])
                 .groupBy(W, F.col("u").alias("node"), "label").agg(F.count(F.lit(1)).alias("c")))
        own = labels.withColumnRenamed("label", "own")
        wanted = materialize(votes.join(own, [W, "node"]).groupBy(W, "node")
                  .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("label"))).alias("best"),
                       F.coalesce(F.max(F.when(F.col("label") == F.col("own"), F.col("c"))), F.lit(0)).alias("now"))
                  .where(-F.col("best.neg") > F.col("now"))
                  .select(W, "node", F.col("best.label").alias("wanted"), F.struct(F.xxhash64("node", F.lit(turn)), "node").alias("h")), "wanted")
        if wanted.isEmpty():
            break
        rivals = (adj.join(wanted.select(W, F.col("node").alias("v"), "h"), [W, "v"])
                  .groupBy(W, F.col("u").alias("node")).agg(F.max("h").alias("rival")))
        changed = (wanted.join(rivals, [W, "node"], "left")
                   .where(F.col("rival").isNull() | (F.col("h") > F.col("rival"))).select(W, "node", "wanted"))
        labels = materialize(labels.join(changed, [W, "node"], "left")
                             .select(W, "node", F.coalesce("wanted", "label").alias("label")), "labels")
        turn += 1
    firsts = labels.groupBy(W, "label").agg(F.min("node").alias("first"))
    numbered = firsts.withColumn("group", F.row_number().over(
        Window.partitionBy(W).orderBy("first")).cast("int"))
    return labels.join(numbered, [W, "label"]).select(W, "node", "group")
