"""Connected components by randomised contraction.

Each iteration maps every node up to two hops along its lowest-hash neighbours and rebuilds the edges
between the remaining nodes, until no edges are left. A star contracts in one iteration, and even a long
chain shrinks by a constant factor, so the number of iterations is logarithmic in its length (see Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tidemark.operators import joins
from tidemark.workspace import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (columns ``a`` and ``b``) by component and materialize the result.

    Returns ``node`` and ``root``, the representative node shared by all nodes of a component.
    Nodes that only have self-loops are excluded.
    """
    with ScratchSpace() as scratch:
        iterations: list[tuple[DataFrame, bool]] = []
        remaining = scratch.store(_canonicalize_edges(edges), "edges")
        while edge_count := remaining.count():
            may_be_skewed = edge_count >= joins.HOT_KEY_ROWS
            endpoints = remaining.select(explode(array("a", "b")).alias("node"))
            hot_keys = joins.find_hot_keys(endpoints, "node") if may_be_skewed else []
            root_map = scratch.store(
                _compute_contraction_map(remaining, hot_keys, seed=len(iterations)),
                "moves",
            )
            iterations.append((root_map, may_be_skewed))
            contracted = scratch.store(
                _canonicalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(remaining, "a", root_map, hot_keys),
                        "b",
                        root_map,
                        hot_keys,
                    )
                ),
                "edges",
            )
            scratch.release(remaining)
            remaining = contracted

        labels = iterations.pop()[0] if iterations else remaining.toDF("node", "root")
        for root_map, may_be_skewed in reversed(iterations):
            labels = _relabel_nodes(
                root_map, "root", labels, None if may_be_skewed else []
            )
        return materialize(labels, "components")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_contraction_map(
    edges: DataFrame, hot_keys: list[object], seed: int
) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("node")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy("a").agg(
        F.min(sort_key("b"))["node"].alias("b")
    )
    two_hops = joins.salted_lookup_join(
        min_neighbours, min_neighbours.toDF("b", "c"), "b", hot=hot_keys
    )
    return two_hops.select(
        col("a").alias("node"),
        least(sort_key("b"), sort_key("c"))["node"].alias("root"),
    )


def _relabel_nodes(
    df: DataFrame, column: str, root_map: DataFrame, hot_keys: list[object] | None
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from ``root_map``, leaving unmapped nodes unchanged."""
    joined = joins.salted_lookup_join(
        df, root_map.toDF(column, "_root"), column, "left", hot_keys
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
