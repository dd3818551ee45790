"""Connected components for distributed edge tables and for in-memory edges within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.llm.frames import checkpoint
from halfspace.plans.joins import join_lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``node, parent`` for each non-root node; the parent is its component's smallest ID.

    ``raw_edges`` has two integer columns, in either order; self-loops and nulls are ignored. Each
    iteration shortcuts nodes to their grandparents and links a node's other parents to its smallest
    parent, until every component is a star (Liu and Tarjan, 2019). The number of iterations is
    roughly logarithmic. Neighbours are only ever aggregated, so the work for a high-degree node is
    distributed across all tasks.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        endpoints = edges.unionByName(
            edges.selectExpr("parent AS node", "NULL AS parent")
        )
        active_nodes = checkpoint(
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("smallest"), F.count("*").alias("degree"))
            .where("smallest IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if active_nodes.isEmpty():
            return edges
        grandparents = active_nodes.toDF("parent", "grandparent")
        edges = join_lookup(edges, active_nodes, ["node"], "left", spread_by=["parent"])
        edges = join_lookup(edges, grandparents, ["parent"], "left", spread_by=["node"])
        edges = _canonicalize_edges(
            edges.selectExpr(
                "IF(smallest < parent, smallest, node)", "nvl(grandparent, parent)"
            )
        )


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` from the result of ``connected_components``."""
    parents = components.toDF(id_column, "parent")
    return join_lookup(
        df, parents, [id_column], "left", spread_by=df.columns
    ).selectExpr(
        *df.columns,
        f"nvl(parent, {id_column}) AS component_id",
        "parent IS NULL AS kept",
    )


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    return checkpoint(edges.where("parent < node").distinct())


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place; ``roots`` maps each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
