"""Extract the main text of web pages with boosted trees over their block nodes.

The trees judge every node from its text density, tag, attribute names, depth and
siblings.  They learn from pages composed with common layouts, whose main text is
known.  A page is then decoded as a whole: a subtree is taken, left, or divided
among its children, whichever the judgements make likeliest, so a node is never
taken inside one that is left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from newsweave.llm.page_nodes import Node, Page, blocks, composed_page, features
from newsweave.llm.storage import written
from newsweave.llm.trees import Tree, read_trees
from newsweave.llm.word_bpe import _put, _with, small_batches
from newsweave.session import ship_package

TRAINING_PAGES, DIVIDING = 1500, 0.7


@dataclass
class PageModel:
    odds: dict[str, float]
    trees: list[Tree]

    def main(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each node belongs to the main text."""
        margin = sum(t.weight * t.values(rows) for t in self.trees)
        return 1 / (1 + np.exp(-2 * margin))


def name_odds(n_pages: int) -> dict[str, float]:
    """How much likelier each attribute name is on main nodes than on others, as a logarithm."""
    seen = [Counter(), Counter()]
    for seed in range(n_pages):
        for node in Page(composed_page(seed)).nodes:
            if node.label is not None and (node.parent is None or node.label != node.parent.label):
                seen[node.label].update(set(node.tokens))
    sums = [sum(c.values()) + 1 for c in seen]
    return {t: float(np.clip(np.log((seen[1][t] + 0.5) / sums[1] * sums[0] / (seen[0][t] + 0.5)), -3, 3)) for t in seen[0] | seen[1]}


def fit(spark: SparkSession, n_pages: int = TRAINING_PAGES, n_trees: int = 20, depth: int = 5) -> PageModel:
    """Train on ``n_pages`` composed pages."""
    ship_package(spark)
    odds = name_odds(n_pages // 3)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = [], []
            for seed in batch.column(0).to_pylist():
                page = Page(composed_page(seed + 1_000_000))
                for node, row in zip(page.nodes[1:], features(page, odds)):
                    if node.label is not None:
                        labels.append(float(node.label))
                        found.append(row)
            yield pa.RecordBatch.from_pydict({"label": labels, "row": pa.array(found, pa.list_(pa.float64()))})

    nodes = written(spark.range(0, n_pages, numPartitions=4).mapInArrow(rows, "label double, row array<double>"), "nodes")
    model = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=3).fit(nodes.select("label", array_to_vector("row").alias("features")))
    return PageModel(odds, read_trees(model.toDebugString))


def decoded(nodes: list[Node], main: np.ndarray) -> set[int]:
    """Ids of the nodes whose own text is taken.

    ``main`` has a probability for every node but the first, which holds the page.
    """
    chance = dict(zip(map(id, nodes[1:]), np.clip(main, 1e-4, 1 - 1e-4).tolist())) | {id(nodes[0]): 0.5}
    taken, left, best = {}, {}, {}
    for node in reversed(nodes):
        children, p = [c for c in node.parts if isinstance(c, Node)], chance[id(node)]
        taken[id(node)] = np.log(p) + sum(taken[id(c)] for c in children)
        left[id(node)] = np.log(1 - p) + sum(left[id(c)] for c in children)
        own = max(np.log(p), np.log(1 - p))
        best[id(node)] = max(taken[id(node)], left[id(node)], own + sum(best[id(c)] for c in children) - DIVIDING if children else -np.inf)
    out, state = set(), {}
    for node in nodes:
        above = state.get(id(node.parent)) if node.parent else None
        if above is None and best[id(node)] == taken[id(node)]:
            above = True
        elif above is None and best[id(node)] == left[id(node)]:
            above = False
        state[id(node)] = above
        if above or above is None and chance[id(node)] > 0.5:
            out.add(id(node))
    return out


def extract(df: DataFrame, model: PageModel, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of ``html`` as ``text`` to every row.

    Character references are decoded; white space within a block becomes one space,
    and blocks follow in page order, joined by one space.  Null and empty pages, and
    pages without main text, give an empty text.  A column already named ``text`` is
    replaced.
    """
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            pages = [Page(h or "") for h in batch.column(html).to_pylist()]
            rows = [features(p, held.value.odds) for p in pages]
            edges = np.cumsum([0, *map(len, rows)])
            every = [r for page in rows for r in page]
            main = held.value.main(np.array(every)) if every else np.empty(0)
            found = []
            for page, start, end in zip(pages, edges[:-1], edges[1:]):
                taken = decoded(page.nodes, main[start:end])
                found.append(" ".join(blocks([page.nodes[0]], lambda n: id(n) in taken)))
            yield _put(batch, text, pa.array(found, pa.string()))

    return df.mapInArrow(run, _with(df.schema, text, StringType()))


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, fit(spark)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
