"""Approximate nearest neighbour search by cosine similarity, using a sharded index of robust-pruned graphs.

Rows are hash-partitioned by id, so shards stay balanced however the vectors are distributed. A task builds or
searches one shard at a time with ``pruned_graph``. Queries run in blocks against every shard, and the candidates
are rescored exactly on the original vectors.

Rows are excluded if the id is null, or if the vector is null, empty, zero or has a null or non-finite component.
Only vectors of the same dimension are compared. Duplicate rows count once. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from hirelake.llm import pruned_graph
from hirelake.llm.arrays import (
    changes,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from hirelake.scratch import settled

SHARD_SIZE = 8192
DEGREE = 32
BUILD_BEAM = 48
ALPHA = 1.2
SEARCH_BEAM = 128
QUERY_BLOCK = 16_384

# Extra candidates to rescore beyond the top k, since the graph search ranks them in single precision.
_SPARE_NODES = 16


@dataclass(frozen=True)
class GraphIndex:
    """Index of ``(dimensions, shard, node, vec_ids, vector, neighbours)``. Equal vectors in a shard share a node."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_size: int = SHARD_SIZE,
        degree: int = DEGREE,
        beam_width: int = BUILD_BEAM,
        alpha: float = ALPHA,
    ) -> GraphIndex:
        """Build an index of all valid ``(vec_id, embedding)`` rows."""
        n_shards = embeddings.count() // shard_size + 1

        def build_shard(shard: pa.Table) -> pa.Table:
            vec_ids = shard["vec_id"].to_numpy()
            vectors, node_ids = np.unique(
                _to_matrix(shard), axis=0, return_inverse=True
            )
            order = np.lexsort((vec_ids, node_ids.ravel()))
            vec_ids = vec_ids[order]
            node_ids = node_ids.ravel()[order]
            is_first = changes(vec_ids) | changes(node_ids)
            n_nodes, dimensions = vectors.shape
            graph = pruned_graph.build(
                _normalize(vectors),
                degree,
                beam_width,
                alpha,
                seed=shard["shard"][0].as_py(),
            )
            is_edge = graph != np.arange(n_nodes)[:, None]
            return pa.table(
                {
                    "dimensions": shard["dimensions"][:n_nodes],
                    "shard": shard["shard"][:n_nodes],
                    "node": np.arange(n_nodes, dtype=np.int32),
                    "vec_ids": to_list_array(
                        np.bincount(node_ids[is_first]), vec_ids[is_first]
                    ),
                    "vector": to_list_array(
                        np.full(n_nodes, dimensions), vectors.ravel()
                    ),
                    "neighbours": to_list_array(is_edge.sum(axis=1), graph[is_edge]),
                }
            )

        by_shard = (
            _filter_valid_vectors(embeddings)
            .withColumn("shard", _hash_partition_id(n_shards))
            .groupBy("dimensions", "shard")
        )
        schema = "dimensions int, shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
        return cls(settled(by_shard.applyInArrow(build_shard, schema)), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = SEARCH_BEAM,
        block_size: int = QUERY_BLOCK,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)``: the approximate top ``k`` per valid ``(vec_id, embedding)``.

        ``score`` is the double-precision cosine similarity. Ties go to the smaller id. A query's own id is excluded.
        """
        n_blocks = queries.count() // block_size + 1
        replicated_queries = (
            _filter_valid_vectors(queries)
            .withColumn("block", _hash_partition_id(n_blocks))
            .withColumn("shard", _explode_partition_ids(self.shards))
        )
        replicated_nodes = self.nodes.withColumn(
            "block", _explode_partition_ids(n_blocks)
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            query_ids, vec_ids, scores = (
                _search_shard(shard, block, k, beam_width)
                if len(shard) and len(block)
                else ([], [], [])
            )
            columns = [
                pa.array(query_ids, pa.int64()),
                pa.array(vec_ids, pa.int64()),
                pa.array(scores, pa.float64()),
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        group_keys = ["dimensions", "shard", "block"]
        cogrouped = replicated_nodes.groupBy(*group_keys).cogroup(
            replicated_queries.groupBy(*group_keys)
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity.
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("dimensions", size("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return from_list_array(table["vector"])[1].reshape(len(table), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top ``k`` results in one shard."""
    shard = shard.sort_by("node")
    vectors = _rescale(_to_matrix(shard))
    edge_counts, edges = from_list_array(shard["neighbours"])
    graph = np.repeat(
        np.arange(len(shard), dtype=np.int32)[:, None],
        max(1, edge_counts.max()),
        axis=1,
    )
    graph[np.arange(graph.shape[1]) < edge_counts[:, None]] = edges

    query_ids, queries = block["vec_id"].to_numpy(), _rescale(_to_matrix(block))
    _, unique_idx = np.unique(
        np.column_stack([query_ids, queries.view(np.int64)]), axis=0, return_index=True
    )
    query_ids, queries = query_ids[unique_idx], queries[unique_idx]
    n_candidates = k + _SPARE_NODES
    candidates = pruned_graph.search(
        graph, _normalize(vectors), _normalize(queries), max(beam_width, n_candidates)
    )[:, :n_candidates]
    dot_products = np.column_stack(
        [(vectors[nodes] * queries).sum(axis=1) for nodes in candidates.T]
    )
    scores = dot_products / (_norms(vectors)[candidates] * _norms(queries)[:, None])

    # Only the k + 1 smallest ids per node are needed: ties go to the smaller id, and one may be the query's own.
    id_counts, vec_ids = from_list_array(shard["vec_ids"])
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    nodes = candidates[query_idx, candidate_idx]
    capped_counts = np.minimum(id_counts[nodes], k + 1)
    vec_ids = vec_ids[
        concat_ranges(lengths_to_offsets(id_counts)[nodes], capped_counts)
    ]
    query_ids = np.repeat(query_ids[query_idx], capped_counts)
    scores = np.repeat(scores[query_idx, candidate_idx], capped_counts)
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]
