"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

#: Edges that one task folds at a time; more edges take more tasks.
TASK_LINKS = 100_000


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hang every node of one task's edges (node, root) onto the smallest node that they connect it with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (parent := above.get(node, node)) != node:
            above[node] = above.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = [node for node, parent in above.items() if node != parent]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], names=["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b): node and component, its smallest node.

    In every round each task first folds its own share of the edges. If there are several
    shares, each node's larger neighbours, then its smaller ones, are hung onto its smallest
    neighbour, so that long chains fold up in a logarithmic number of rounds.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root"), "links")
    while True:
        shares = max(1, math.ceil(links.count() / TASK_LINKS))
        links = stored(links.coalesce(shares).mapInArrow(_fold, "node long, root long"), "links")
        # done once one task has seen all edges, or no node has two roots and no root hangs on another
        if shares == 1 or not _open_ends(links).take(1):
            links = links.distinct()
            roots = links.select(F.col("root").alias("node")).distinct()
            return links.select("node", F.col("root").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        upper = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        upper = stored(upper.distinct(), "links")
        lowest = upper.groupBy("node").agg(F.min("root").alias("low"))
        lower = upper.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(lower.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct(), "links")


def _open_ends(links: DataFrame) -> DataFrame:
    """Nodes with two roots, and roots that hang on another node."""
    several = links.distinct().groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    return several.unionByName(links.select("node").join(links.select(F.col("root").alias("node")), "node", "left_semi"))
