"""Connected components by iterative graph contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each pass merges every node into its lowest-ranked neighbour under a new pseudo-random order, which
shrinks the graph by a constant factor on average. The number of passes is therefore logarithmic in the
graph size regardless of diameter, and a high-degree node costs no more than a grouped minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from hirelake.operators.keys import join_aggregated
from hirelake.scratch import staged

# Maximum number of edges that a single task holds in memory.
UNION_FIND_LIMIT = 200_000


def connected_components(
    edges: DataFrame, union_find_limit: int = UNION_FIND_LIMIT
) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of undirected edges ``(a, b)``, ignoring self-loops.

    ``component`` is the smallest node id in the component.
    """
    edges = staged(_normalize_edges(edges))
    contractions = []
    while edges.count() > union_find_limit:
        contraction = staged(_merge_into_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = staged(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, contraction, "a"), contraction, "b"
                )
            )
        )

    labels = _run_union_find(edges)
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = staged(_relabel_nodes(contraction, labels, "component"))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_aggregated(labels, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("best")
    )
    return candidates.groupBy("node").agg(
        min_by("best.node", "best.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(node_col), col("component").alias("label"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("label", node_col))
        .drop("label")
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find over a bounded number of edges in a single task."""

    def union_find(batches):
        import pyarrow as pa

        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        nodes = list(parent)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array([find_root(node) for node in nodes], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["node", "component"])

    return staged(
        edges.repartition(1).mapInArrow(union_find, "node long, component long")
    )
