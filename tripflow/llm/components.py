"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from tripflow.llm.workers import add_package_to_worker_path
from tripflow.sources.scratch import materialize

LINK_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorized union-find over one task's ``nodes``, which are sorted ascending and addressed by index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._parent = np.arange(len(nodes))

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parent[indices]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[indices] = roots = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        pairs = np.stack([left, right])
        while pairs.size:
            pairs = self._roots(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(self._parent, pairs.max(axis=0), pairs.min(axis=0))

    def links(self) -> pa.Table:
        """Return an edge from each non-root node to the smallest node in its set, giving fewer edges than nodes."""
        roots = self._nodes[self._roots(np.arange(len(self._nodes)))]
        is_child = roots != self._nodes
        return pa.table({"node": self._nodes[is_child], "parent": roots[is_child]})


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        union_find = UnionFind(nodes)
        union_find.join(*indices.reshape(2, -1))
        yield from union_find.links().to_batches()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form star graphs: no node has two parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    role_count = count_if(col("is_parent") == 0) + F.max("is_parent")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(col("roles") > 1)
        .count()
        == 0
    )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its root, the smallest node in its component. Roots have no output row.

    ``edges`` point from a ``node`` to a smaller ``parent``. Each iteration redirects every edge to its
    parent's smallest parent (pointer jumping), repartitions by node, and contracts each partition into
    star graphs. A path converges in a logarithmic number of iterations. Edges are partitioned by child,
    so the root of a huge component is never a grouping key, only a skewed join key that Spark splits.
    """
    add_package_to_worker_path(edges.sparkSession)
    edges = materialize(edges)
    num_partitions = math.ceil(edges.count() / links_per_task)
    while not _has_converged(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        redirected = edges.join(materialize(grandparents), "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        edges = materialize(
            redirected.repartition(num_partitions, "node").mapInArrow(
                _contract_links, LINK_SCHEMA
            )
        )
    return edges
