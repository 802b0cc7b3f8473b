"""Distributed connected components, each represented as a star rooted at its minimum node id."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from formtrace import settings
from formtrace.functions import aggregate, stack
from formtrace.llm.batches import map_partition_rows
from formtrace.llm.checkpoints import store

EDGE_SCHEMA = "node long, parent long"


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``node, parent`` edges, map each non-root node to its component's minimum node.

    Each iteration contracts task-sized batches of edges into stars, then merges those stars across
    tasks. No task has to hold all edges of a node or component.
    """
    rows_per_task = settings.task_rows(edges.sparkSession)

    def contract_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for batch in batched(rows, rows_per_task):
            yield dict(zip(("node", "parent"), compute_star_edges(*np.array(batch).T)))

    while True:
        edges = store(edges.select("node", "parent"))
        edges = store(
            map_partition_rows(
                edges.coalesce(edges.count() // rows_per_task + 1),
                contract_partition,
                EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_shortcut(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = stack(
        edges, [], [{"id": "node", "up": "1"}, {"id": "parent", "up": "0"}]
    )
    node_stats = aggregate(
        endpoints, ["id"], parents="sum(up)", has_child="min(up) = 0"
    )
    return node_stats.filter("parents > IF(has_child, 0, 1)").count() == 0


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    """Attach each node's other parents to its minimum parent, then do one pointer-jumping step."""
    min_parents = store(aggregate(edges, ["node"], best="min(parent)"))
    hooked = edges.join(min_parents, "node").selectExpr(
        "IF(parent = best, node, parent) AS node", "best AS parent"
    )
    grandparents = min_parents.withColumnRenamed("node", "parent")
    with_grandparent = hooked.join(grandparents, "parent", "left")
    return with_grandparent.selectExpr(
        "node", "coalesce(best, parent) AS parent"
    ).distinct()
