"""Connected components of a large set of links, without gathering them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from newsweave.llm.storage import written
from newsweave.session import ship_package


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by links from each node to the smallest it reaches there."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = [n for n in root if find(n) != n]
    yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.int64()), "other": pa.array([find(n) for n in nodes], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of ids) but each component's smallest.

    A component is named by its smallest node.  Each step first hangs a node's
    larger neighbours on its smallest one, then does the same among its smaller
    neighbours; when a step changes nothing, every node hangs on its component.
    Links with a null end and from a node to itself are left out.
    """
    ship_package(links.sparkSession)
    a, b = links.columns[:2]
    links = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("other"))
    edges = written(links.where("node <> other").mapInArrow(_forest, "node long, other long").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "other") % (1 << 40)).alias("s")).first()
        if found == state or not found["n"]:
            return edges.withColumnRenamed("other", "component")
        state = found
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = (larger.join(least, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("other").alias("node"), "least"))).alias("e"))
                   .select("e.node", F.col("e.least").alias("other")).where("node <> other").distinct())
        edges = written(smaller, "links")
