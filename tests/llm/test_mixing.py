"""Test weighted token budgets, sibling-first redistribution of shortfalls, and seeded sampling per leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from hirelake.llm.mixing import WILDCARD, UNKNOWN, Recipe, apply_mix, plan_mix
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    many_partitions,
    collect_tuples,
)

SIZED_DOCUMENT_SCHEMA = (
    "doc_id long, domain string, lang string, source string, n long, text string"
)


def build_mix_plan(spark, rows, recipe):
    docs = make_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA)
    return docs, plan_mix(docs, col("n"), recipe)


def compute_budgets(spark, token_counts, recipe):
    _, plan = build_mix_plan(
        spark,
        [
            (n, *path, num_tokens, "")
            for n, (path, num_tokens) in enumerate(token_counts.items())
        ],
        recipe,
    )
    return dict(collect_tuples(plan.select("path", "budget")))


def allocate_reference_budgets(budget, capacities, weights, parent=()):
    """Allocate the budget recursively by weight, redistributing any excess until no child exceeds its capacity."""
    if parent in capacities:
        return {parent: budget}
    child_capacities = Counter()
    for path, capacity in capacities.items():
        if path[: len(parent)] == parent:
            child_capacities[path[: len(parent) + 1]] += capacity
    allocations = {}
    while child_capacities:
        quotas = {
            child: budget * weights[child] / sum(map(weights.get, child_capacities))
            for child in child_capacities
        }
        finalized = {
            child: child_capacities[child]
            for child in child_capacities
            if child_capacities[child] < quotas[child]
        } or quotas
        allocations |= finalized
        budget -= sum(finalized.values())
        child_capacities = {
            child: child_capacities[child]
            for child in child_capacities
            if child not in finalized
        }
    return {
        leaf: leaf_budget
        for child in allocations
        for leaf, leaf_budget in allocate_reference_budgets(
            allocations[child], capacities, weights, child
        ).items()
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    token_counts = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 1000,
        ("web", "de", "only"): 20,
        ("web", "fr", "only"): 1000,
        ("books", "en", "only"): 1000,
        ("books", "en", "banned"): 1000,
    }
    weights = {
        ("web",): 3,
        (WILDCARD, "en"): 9,
        ("web", "en"): 2,
        (WILDCARD, WILDCARD, "banned"): 0,
    }
    budgets = compute_budgets(
        spark, token_counts, Recipe(weights=weights, total_tokens=800, max_epochs=3)
    )
    assert budgets == dict(zip(token_counts, [30, 330, 60, 180, 200, 0]))


@pytest.mark.parametrize("share", [0.3, 1.7, 5])
def test_budgets_match_reference_allocation(spark, share):
    rng = random.Random(6)
    token_counts = {
        tuple(rng.choices("abcd", k=3)): int(rng.paretovariate(0.7) * 50)
        for _ in range(40)
    }
    weights = {
        path[:depth]: rng.uniform(0.1, 3)
        for path in token_counts
        for depth in (1, 2, 3)
    }
    budgets = compute_budgets(
        spark, token_counts, Recipe(weights=weights, share=share, max_epochs=2)
    )
    total = int(sum(token_counts.values()) * min(share, 2))
    assert sum(budgets.values()) == total
    assert budgets == pytest.approx(
        allocate_reference_budgets(
            total, {path: 2 * n for path, n in token_counts.items()}, weights
        ),
        abs=3,
    )


def test_each_leaf_selects_shortest_prefix_that_meets_its_budget(spark):
    rng = random.Random(7)
    rows = [
        (n, "web", "en", rng.choice(["hot"] * 8 + ["a", "b"]), rng.randint(1, 99), "")
        for n in range(600)
    ]
    recipe = Recipe(weights={("web", "en", "b"): 0.1}, max_epochs=5, share=0.7, seed=11)
    with many_partitions(spark):
        docs, plan = build_mix_plan(spark, rows, recipe)
    epochs_df = docs.withColumn("epoch", explode(sequence(lit(0).cast("long"), lit(4))))
    ordered_df = epochs_df.orderBy(
        "epoch", recipe.place(xxhash64("doc_id"), col("epoch"))
    )
    remaining_budgets = {
        path[2]: budget
        for path, budget in collect_tuples(plan.select("path", "budget"))
    }
    expected = []
    for doc_id, source, num_tokens, epoch in collect_tuples(
        ordered_df.select("doc_id", "source", "n", "epoch")
    ):
        if remaining_budgets[source] > 0:
            remaining_budgets[source] -= num_tokens
            expected.append((doc_id, epoch))
    assert max(epoch for _, epoch in expected) >= 2
    assert_same_rows(
        collect_tuples(
            apply_mix(docs.repartition(5), plan, recipe).select("doc_id", "epoch")
        ),
        expected,
    )

    reseeded_recipe = replace(recipe, seed=12)
    reseeded_df = apply_mix(
        *build_mix_plan(spark, rows, reseeded_recipe), reseeded_recipe
    )
    assert set(collect_tuples(reseeded_df.select("doc_id", "epoch"))) != set(expected)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, None, None, 5, "a"),
        *[(1, "web", None, "s", 5, None)] * 2,
        (2, "web", None, "s", None, ""),
    ]
    docs = with_clashing_columns(
        make_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA),
        "path",
        "budget",
        "row",
        "tokens",
        "epoch",
        "a.b",
    )
    recipe = Recipe(share=2, max_epochs=2)
    plan = plan_mix(docs, col("n"), recipe)
    assert dict(collect_tuples(plan.select("path", "budget"))) == {
        (UNKNOWN,) * 3: 10,
        ("web", UNKNOWN, "s"): 20,
    }
    assert_same_rows(
        collect_tuples(apply_mix(docs, plan, recipe, epoch_column=None)),
        collect_tuples(docs) * 2,
    )
    epochs_by_doc = defaultdict(list)
    for doc_id, epoch in collect_tuples(
        apply_mix(docs, plan, recipe).select("doc_id", "epoch").orderBy("epoch")
    ):
        epochs_by_doc[doc_id].append(epoch)
    assert epochs_by_doc == {None: [0, 1], 1: [0, 0, 1, 1], 2: [0, 1]}


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert (
        collect_tuples(apply_mix(*build_mix_plan(spark, [], Recipe()), Recipe())) == []
    )
    with pytest.raises(ValueError):
        Recipe(weights={("web",): -1})
