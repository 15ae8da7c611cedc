"""Test that the graph index has high recall against brute-force search and returns exact scores."""

import numpy as np
import pytest

from hirelake.llm import pruned_graph
from hirelake.llm.neighbours import GraphIndex
from hirelake.llm.queries import nearest_neighbours
from tests.llm.corpus import run_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_stride, k=5):
    """Return the mean recall@k of ``results``, asserting that their ranking and cosine scores are correct."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_id in range(0, len(vectors), query_stride):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -2
        ranks, ids, scores = zip(
            *sorted(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12)
        recalls.append(np.mean(cosines[list(ids)] >= np.sort(cosines)[-k] - 1e-12))
    return np.mean(recalls)


def test_recall_with_dense_cluster_and_many_duplicates(spark):
    rng = np.random.default_rng(8)
    random_vectors = rng.normal(size=(2000, 48))
    dense_cluster = random_vectors[0] + 0.05 * rng.normal(size=(1000, 48))
    vectors = rng.permutation(
        np.vstack(
            [random_vectors, dense_cluster, np.tile(random_vectors[1], (1000, 1))]
        )
    )
    vectors_df = make_dataframe(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = GraphIndex.build(vectors_df, shard_size=2100)
    assert sorted(
        n for (ids,) in collect_tuples(index.nodes.select("vec_ids")) for n in ids
    ) == list(range(len(vectors)))
    assert (
        compute_recall(
            collect_tuples(
                index.search(vectors_df.filter("vec_id % 20 = 0"), 5, block_size=80)
            ),
            vectors,
            20,
        )
        >= 0.95
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    location = str(data_dir / "sf0.1")
    vectors = np.array(
        [
            embedding
            for (embedding,) in run_corpus_sql(
                location, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )[1]
        ]
    )
    assert (
        compute_recall(collect_tuples(nearest_neighbours(spark, location)), vectors, 50)
        >= 0.95
    )


def test_pruning_keeps_diverse_neighbours_and_higher_alpha_keeps_more():
    angles = np.radians([0, 10, 12, -40, 50])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_neighbours(alpha):
        candidates = np.array([[4, 3, 2, 1, 1, -1]])
        return set(
            pruned_graph.robust_prune(vectors, np.array([0]), candidates, 4, alpha)[0]
        ) - {0}

    assert prune_neighbours(1.0) == {1, 3}
    assert prune_neighbours(1.3) == {1, 3, 4}


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (4, [1.0, 0.0]),
        (2, [0.0, 1e-300]),
        (1, [1.0] * 3),
    ]
    vectors_df = make_dataframe(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
        VECTOR_SCHEMA,
    )
    vectors_df = with_clashing_columns(vectors_df, "shard", "vector", "score")
    neighbours_df = GraphIndex.build(vectors_df, shard_size=4).search(
        vectors_df.filter("vec_id IN (1, 5, 12, 14)"), 5
    )
    assert_same_rows(
        collect_tuples(neighbours_df), [(5, 1, 3, 1.0), (5, 2, 4, 1.0), (5, 3, 2, 0.0)]
    )


def test_empty_index_returns_no_neighbours(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    assert (
        collect_tuples(
            GraphIndex.build(empty_df).search(
                make_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA), 5
            )
        )
        == []
    )
