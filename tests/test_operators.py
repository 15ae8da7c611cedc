"""Test distributed operators against brute-force references, with thresholds low enough to cover every code path."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from hirelake.operators import claims as claims_module
from hirelake.operators import kmeans
from hirelake.operators.claims import SWEEP_LIMIT, find_first_rejections
from hirelake.operators.components import UNION_FIND_LIMIT, connected_components
from hirelake.operators.id_filter import IdFilter
from hirelake.operators.keys import taken_ids
from hirelake.operators.one_edit import one_edit_pairs, swap_pairs
from hirelake.operators.running import OrderedRows, with_row_number
from tests.support import (
    assert_same_rows,
    make_dataframe,
    many_partitions,
    collect_tuples,
)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_aggregates_span_range_partitions(spark, group):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaaaabcd"),
            position,
            rng.choice([None] * 9 + [rng.randrange(-99, 99)]),
        )
        for position in range(400)
    ]
    with many_partitions(spark):
        ordered = OrderedRows.of(
            make_dataframe(spark, rows, "team string, place long, value long"),
            ["place"],
            group,
        )
        value = col("value")
        running = (
            ordered.count_before("n")
            .sum_before("s", value)
            .max_before("hi", value)
            .min_after("lo", value)
        )
        actual = collect_tuples(running.rows)

    expected = []
    for team, position, value in rows:
        peers = [row for row in rows if not group or row[0] == team]
        before, after = [row[2] for row in peers if row[1] < position], [
            row[2] for row in peers if row[1] > position
        ]
        non_null_before, non_null_after = (
            [value for value in side if value is not None] for side in (before, after)
        )
        extremes = max(non_null_before, default=None), min(non_null_after, default=None)
        expected.append(
            (team, position, value, len(before), sum(non_null_before), *extremes)
        )
    assert_same_rows(actual, expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000, numPartitions=7).withColumn("score", col("id") % 3)
    with many_partitions(spark):
        actual = collect_tuples(
            with_row_number(df, [desc("score"), "id"], "place").select("place", "id")
        )
    assert_same_rows(
        actual, enumerate(sorted(range(1000), key=lambda id: (-(id % 3), id)), 1)
    )


def test_taken_ids_is_exact_at_word_and_int64_boundaries(spark):
    rng = random.Random(8)
    ids = [None, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, *range(-130, 130)]
    stored, incoming = (
        [(rng.choice("ab"), rng.choice(ids)) for _ in range(500)] for _ in range(2)
    )
    shared_keys = [("a", -(2**63)), ("b", 2**63 - 1), ("a", None)]
    dfs = [
        make_dataframe(spark, rows + shared_keys, "target string, id long")
        for rows in (stored, incoming)
    ]
    expected = {
        key
        for key in set(stored) & set(incoming) | set(shared_keys)
        if key[1] is not None
    }
    assert_same_rows(collect_tuples(taken_ids(*dfs, ["target", "id"])), expected)


def find_rejections_sequentially(claims, stored_keys=()):
    unavailable_keys = {None, *stored_keys}
    rejections = {}
    for (unit, position), claim_group in itertools.groupby(
        sorted(claims), key=lambda claim: claim[:2]
    ):
        keys = {key for _, _, key in claim_group}
        if unit not in rejections and keys & unavailable_keys:
            rejections[unit] = position
        if unit not in rejections:
            unavailable_keys |= keys
    return rejections.items()


_rng = random.Random(3)
CLAIMS = {
    "files": [
        (unit, position, _rng.randrange(150))
        for unit in range(40)
        for position in range(1, 6)
    ],
    "batches": [
        (unit, 1, key) for unit in range(50) for key in _rng.sample(range(200), 3)
    ],
    "chain": [(unit, 1, key) for unit in range(45) for key in (unit, unit + 1)],
    "hot key": [
        (unit, position, key)
        for unit in range(100)
        for position, key in enumerate([unit + 1, 0, unit + 2])
    ],
}


@pytest.mark.parametrize("sweep_limit", [25, SWEEP_LIMIT])
@pytest.mark.parametrize("shape", CLAIMS)
def test_rejections_match_sequential_processing(spark, shape, sweep_limit):
    claims_df = make_dataframe(
        spark, CLAIMS[shape], "unit long, position long, key long"
    )
    assert_same_rows(
        collect_tuples(find_first_rejections(claims_df, ["key"], None, sweep_limit)),
        find_rejections_sequentially(CLAIMS[shape]),
    )


@pytest.mark.parametrize("sweep_limit", [40, SWEEP_LIMIT])
def test_existing_or_null_id_rejects_unit_and_releases_its_later_claims(
    spark, sweep_limit
):
    claims = [
        (unit, position, key if key % 17 else None)
        for unit, position, key in CLAIMS["files"]
    ]
    claims_df = make_dataframe(spark, claims, "unit long, position long, id long")
    rejections_df = find_first_rejections(
        claims_df, ["id"], spark.range(0, 150, 11), sweep_limit
    )
    assert_same_rows(
        collect_tuples(rejections_df),
        find_rejections_sequentially(claims, range(0, 150, 11)),
    )


def make_overlapping_files(chains, length):
    """Build claims where each file starts with the previous file's last id, so every second file is rejected."""
    indices = itertools.product(range(chains), range(length), (0, 1))
    return [
        (i * chains + chain, position, (i + position) * chains + chain)
        for chain, i, position in indices
    ]


def test_chains_are_resolved_in_parallel_without_revisiting_claims(spark, monkeypatch):
    original_walk = claims_module._walk
    row_counts = []
    monkeypatch.setattr(
        claims_module,
        "_walk",
        lambda df: row_counts.append(df.count()) or original_walk(df),
    )
    claims = make_overlapping_files(chains=20, length=60)
    with many_partitions(spark):
        rejections_df = find_first_rejections(
            make_dataframe(spark, claims, "unit long, position long, key long"),
            ["key"],
            None,
            31,
        )
    assert_same_rows(
        collect_tuples(rejections_df), find_rejections_sequentially(claims)
    )
    assert len(row_counts) == 4 and sum(row_counts) <= len(claims)


def test_swap_pairs_finds_adjacent_transpositions_at_every_position(spark):
    texts = ["abcd", "bacd", "acbd", "abdc", "dbca", "é🙂", "🙂é", "aa", "a", ""]
    rows = [(id, text, 1) for id, text in enumerate(texts)] + [(99, "bacd", 2)]
    pairs_df = swap_pairs(
        make_dataframe(spark, rows, "id long, text string, team int"), ["team"]
    )
    assert_same_rows(collect_tuples(pairs_df), [(0, 1), (0, 2), (0, 3), (5, 6)])


@pytest.mark.parametrize("finish_limit", [0, 40, UNION_FIND_LIMIT])
def test_connected_components_of_chains_stars_and_rings(spark, finish_limit):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:328]
    pair = nodes[328:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring),
        pair,
        pair[::-1],
    ]
    actual = collect_tuples(
        connected_components(
            make_dataframe(spark, edges, "a long, b long"), finish_limit
        )
    )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in (chain, star, ring, pair)
            for node in component
        ],
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def test_one_edit_pairs_matches_brute_force_across_positions_and_lengths(spark):
    rng, texts = random.Random(5), set()
    for length in (0, 1, 2, 4, 7, 8, 9, 16, 17, 80, 81, 3000):
        base = "".join(rng.choices("ab é🙂", k=length))
        for i in (
            range(length + 1)
            if length < 20
            else [0, length - 1, length, *rng.sample(range(length), 8)]
        ):
            edits = [
                base[:i] + char + base[i + skip :]
                for char, skip in (("", 1), ("ж", 1), ("a", 0))
            ]
            swapped = base[:i] + base[i : i + 2][::-1] + base[i + 2 :]
            texts |= {
                (rng.choice([1, 1, 1, None]), text) for text in (base, swapped, *edits)
            }
    rows = [(id, *text) for id, text in enumerate(sorted(texts, key=repr))]
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    assert len(expected) > 200
    texts = make_dataframe(spark, rows, "id long, team long, text string")
    assert_same_rows(collect_tuples(one_edit_pairs(texts, ["team"])), expected)
    filtered_pairs_df = one_edit_pairs(texts, ["team"], wanted=col("id") % 5 == 0)
    assert_same_rows(
        collect_tuples(filtered_pairs_df),
        [(a, b) for a, b in expected if a % 5 == 0 or b % 5 == 0],
    )


@pytest.mark.parametrize(("step", "is_exact"), [(2, True), (1_000_002, False)])
def test_id_filter_is_compact_and_has_no_false_negatives(spark, step, is_exact):
    members_df = spark.range(-10_000 * step, 10_000 * step, step)
    id_filter = IdFilter.fitted_to(members_df)
    summary_df = id_filter.summarise(members_df)
    non_members_df = id_filter.probe(
        members_df.select((col("id") + 1).alias("id")), summary_df, "maybe"
    )

    assert (id_filter.bloom_words is None) == is_exact
    assert summary_df.count() * 64 <= 20_000 * 20
    assert (
        id_filter.probe(members_df, summary_df, "maybe").filter("maybe").count()
        == 20_000
    )
    assert non_members_df.filter("maybe").count() <= (0 if is_exact else 100)


def assert_is_fixed_point(vectors, assignments, num_clusters):
    labels = np.array([cluster for _, cluster, _ in sorted(assignments)])
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert [distance for _, _, distance in sorted(assignments)] == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )


def make_vectors_at_angles(spark, degrees):
    vectors = np.array(
        [[np.cos(angle), np.sin(angle)] for angle in np.radians(degrees)]
    )
    rows = [
        (id, [{"value": x, "dim": 0}, {"value": y, "dim": 1}], 1, 0)
        for id, (x, y) in enumerate(vectors)
    ]
    schema = "point long, entries array<struct<value: double, dim: long>>, copies long, priority long"
    return vectors, make_dataframe(spark, rows, schema)


def test_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    # With these seeds, the middle cluster starts with the points at 10 and 29 degrees, then loses one to each side.
    vectors, points_df = make_vectors_at_angles(spark, [8, 10, 29, 31, 32, 33, 50])
    monkeypatch.setattr(kmeans, "_seeds", lambda *_: [0, 1, 6])
    assert_is_fixed_point(vectors, collect_tuples(kmeans.kmeans(points_df, 3)), 3)


def test_kmeans_with_fewer_points_than_clusters(spark):
    vectors, points_df = make_vectors_at_angles(spark, [0, 45])
    assert_is_fixed_point(vectors, collect_tuples(kmeans.kmeans(points_df, 12)), 2)
