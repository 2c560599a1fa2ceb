"""Compute connected components by iterative graph contraction.

In each iteration, every task runs union-find on bounded chunks of its edges and emits a candidate leader for
each node. Each node takes its lowest-ranked candidate, edges are relabelled to connect leaders, and self-loops
are dropped. Ranks come from a hash that is reseeded per iteration, so each iteration is expected to eliminate
a constant fraction of the nodes, even on a path graph (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). No task needs to hold an entire component or all of a node's edges in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.keyed import lookup
from pagetide.session import checkpoint, register_module_by_value

register_module_by_value(__name__)


def connected_components(edges: DataFrame, chunk_edges: int = 500_000) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    ``edges`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        leaders = checkpoint(_elect_leaders(edges, len(levels), chunk_edges))
        levels.append(leaders)
        edges = checkpoint(_contract_edges(edges, leaders))

    labels = levels.pop()
    while levels:
        parent_labels = labels.selectExpr("node AS leader", "leader AS top")
        labels = lookup(levels.pop(), parent_labels, ["leader"]).selectExpr(
            "node", "coalesce(top, leader) AS leader"
        )
    return labels.withColumnRenamed("leader", "component")


def _elect_leaders(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked.mapInPandas(
        partial(_propose_leaders, chunk_edges=chunk_edges),
        f"node {node_type}, leader {node_type}, rank bigint",
    )
    return candidates.groupBy("node").agg(
        F.expr("min(struct(rank, leader)).leader AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for node_col in ("a", "b"):
        edges = edges.join(
            leaders.selectExpr(f"node AS {node_col}", f"leader AS leader_{node_col}"),
            node_col,
        )
    remaining_edges = edges.where("leader_a != leader_b")
    return remaining_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def _propose_leaders(
    batches: Iterator[pd.DataFrame], chunk_edges: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), chunk_edges):
            buffer.append(batch.iloc[start : start + chunk_edges])
            if sum(map(len, buffer)) >= chunk_edges:
                yield _chunk_leaders(pd.concat(buffer))
                buffer = []
    if buffer:
        yield _chunk_leaders(pd.concat(buffer))


def _chunk_leaders(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk to the lowest-ranked node reachable within that chunk."""
    codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    ranks = np.empty(len(nodes), dtype=np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    root = lowest_reachable(*np.argsort(rank_order)[codes].reshape(2, -1), len(nodes))
    return pd.DataFrame({"node": nodes, "leader": nodes[root], "rank": ranks[root]})


def lowest_reachable(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest zero-based node index reachable from each node over the in-memory edges ``(a, b)``."""
    root = np.arange(node_count)
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
