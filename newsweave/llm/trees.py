"""Read fitted tree ensembles from their printed form, as arrays and as rules."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

LINE = re.compile(r"^( *)(?:(If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+))")


@dataclass
class Tree:
    """Nodes of one binary tree in arrays; a leaf has feature -1 and its value in ``threshold``."""

    weight: float
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int] = field(default_factory=list)

    def _node(self, feature: int, threshold: float) -> int:
        for column, value in ((self.feature, feature), (self.threshold, threshold), (self.low, -1), (self.high, -1)):
            column.append(value)
        return len(self.feature) - 1

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The leaf value of every row, all rows going down one level at a time."""
        feature, threshold, low, high = map(np.array, (self.feature, self.threshold, self.low, self.high))
        at, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while (inner := feature[at] >= 0).any():
            left = rows[every, np.maximum(feature[at], 0)] <= threshold[at]
            at = np.where(inner, np.where(left, low[at], high[at]), at)
        return threshold[at]


def read_trees(printed: str) -> list[Tree]:
    """The trees in the ``toDebugString`` of an ensemble over continuous features."""
    trees: list[Tree] = []
    for line in printed.splitlines():
        if head := re.match(r"\s*Tree \d+ \(weight (\S+)\)", line):
            trees.append(Tree(float(head[1])))
            open_nodes: list[tuple[int, str]] = []
        elif found := LINE.match(line):
            _, kind, feature, _, threshold, leaf = found.groups()
            tree = trees[-1]
            if kind == "Else":  # the second branch of the innermost node whose first is done
                while open_nodes[-1][1] == "high":
                    open_nodes.pop()
                open_nodes[-1] = (open_nodes[-1][0], "high")
                continue
            node = tree._node(-1, float(leaf)) if leaf else tree._node(int(feature), float(threshold))
            if open_nodes:
                parent, side = open_nodes[-1]
                getattr(tree, side)[parent] = node
            if not leaf:
                open_nodes.append((node, "low"))
            elif open_nodes and open_nodes[-1][1] == "high":
                while open_nodes and open_nodes[-1][1] == "high":
                    open_nodes.pop()
    return trees


def paths(tree: Tree) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path from the root to a node below it, as conditions (feature, "<=" or ">", threshold)."""
    found, stack = [], [(0, ())]
    while stack:
        node, path = stack.pop()
        if path:
            found.append(path)
        if tree.feature[node] >= 0:
            split = tree.feature[node], tree.threshold[node]
            stack += [(tree.low[node], path + ((split[0], "<=", split[1]),)), (tree.high[node], path + ((split[0], ">", split[1]),))]
    return found
