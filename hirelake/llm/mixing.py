"""Mix a corpus to target weights by allocating token budgets over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is redistributed to
its siblings, and goes to the parent's siblings only once they are all at capacity. Each leaf then samples its documents
by epoch, with a separate seeded order for each epoch, and takes the shortest prefix that meets its budget.

The hierarchy is stored as a DataFrame, so it can have millions of leaves. Sampling never sorts the texts: a leaf's plan
is a number of full epochs plus a sort-key cutoff for the partial epoch, which each document is checked against.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hirelake.operators.running import OrderedRows
from hirelake.scratch import settled

WILDCARD = "*"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a corpus mix.

    ``levels`` are columns or SQL expressions that define a document's path, from the top down; null is ``UNKNOWN``.
    ``weights`` maps a path, in which ``WILDCARD`` matches any name, to that node's weight among its siblings. The path
    with the fewest wildcards takes precedence, the default weight is 1, and a weight of 0 excludes a branch. The budget
    is ``total_tokens`` if set, otherwise ``share`` of the corpus. No document is used more than ``max_epochs`` times.
    """

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1:
            raise ValueError("A recipe needs at least one level and one epoch")
        if min(*self.weights.values(), self.total_tokens or 0, self.share) < 0:
            raise ValueError("Weights and budgets cannot be negative")

    def path(self) -> Column:
        """Return the path of a document's leaf node."""
        return array(
            *(
                coalesce(expr(level).cast("string"), lit(UNKNOWN))
                for level in self.levels
            )
        )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of a node ``depth`` levels below the root."""
        rules = sorted(
            (rule for rule in self.weights if len(rule) == depth),
            key=lambda rule: rule.count(WILDCARD),
        )
        rule_weights = [
            when(_matches_rule(path, rule), float(self.weights[rule])) for rule in rules
        ]
        return coalesce(*rule_weights, lit(1.0))

    def place(self, sampling_hash: Column, epoch: Column) -> Column:
        """Return a document's seeded sort key for the given epoch."""
        return xxhash64(lit(self.seed), epoch, sampling_hash)


def plan_mix(docs: DataFrame, n_tokens: Column, recipe: Recipe) -> DataFrame:
    """Return ``(path, supply, budget, full_epochs, last_place)`` for every leaf, given each document's ``n_tokens``.

    Leaf budgets sum to the recipe's budget, capped at the corpus capacity. Null or negative counts are treated as 0.
    """
    tokens = greatest(n_tokens.cast("long"), lit(0)).alias("tokens")
    doc_sizes = settled(
        docs.select(
            recipe.path().alias("path"), _sampling_hash().alias("ticket"), tokens
        )
    )
    leaves = _with_budgets(
        settled(doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply"))), recipe
    )
    leaves = settled(
        leaves.withColumn("full_epochs", expr("budget div greatest(supply, 1)"))
    )

    remaining_budget = (col("budget") - col("full_epochs") * col("supply")).alias(
        "wanted"
    )
    partial_epoch = doc_sizes.join(
        leaves.select("path", "full_epochs", remaining_budget).filter("wanted > 0"),
        "path",
    )
    sort_key = recipe.place(col("ticket"), col("full_epochs")).alias("place")
    ordered = OrderedRows.of(
        partial_epoch.select("path", sort_key, "tokens", "wanted"), ["place"], ["path"]
    )
    sampled = ordered.sum_before("before", col("tokens")).rows.filter(
        col("before") < col("wanted")
    )
    return settled(
        leaves.join(
            sampled.groupBy("path").agg(F.max("place").alias("last_place")),
            "path",
            "left",
        )
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, recipe: Recipe, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Return each row once per epoch that samples it, with the 0-based epoch in ``epoch_column`` unless that is None.

    Documents are never split, so a leaf can exceed its budget by less than one document. Rows with the same id share a
    sort key and are sampled together; rows without an id are keyed by text. An existing ``epoch_column`` is replaced.
    """
    rows = docs.select(
        struct("*").alias("row"),
        recipe.path().alias("path"),
        _sampling_hash().alias("ticket"),
    )
    in_partial_epoch = recipe.place(col("ticket"), col("full_epochs")) <= col(
        "last_place"
    )
    n_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    epochs = explode(
        when(n_epochs > 0, sequence(lit(0), n_epochs.cast("int") - 1))
    ).alias("epoch")
    sampled = rows.join(plan, "path").select("row", epochs)
    if epoch_column:
        sampled = sampled.select(
            col("row").withField(f"`{epoch_column}`", col("epoch")).alias("row")
        )
    return sampled.select("row.*")


def _sampling_hash() -> Column:
    return when(col("doc_id").isNull(), xxhash64("text")).otherwise(xxhash64("doc_id"))


def _matches_rule(path: Column, rule: tuple[str, ...]) -> Column:
    return (
        array(
            *(
                path[level] if name == WILDCARD else lit(name)
                for level, name in enumerate(rule)
            )
        )
        == path
    )


def _with_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate the budget top-down, capping each node at the capacity of the included leaves below it."""
    depths = range(1, len(recipe.levels) + 1)
    is_included = (
        least(
            lit(1.0),
            *(recipe.weight(F.slice("path", 1, depth), depth) for depth in depths),
        )
        > 0
    )
    capacity = F.sum(
        when(is_included, col("supply") * recipe.max_epochs).otherwise(0)
    ).alias("capacity")
    corpus_tokens, max_tokens = (
        total or 0 for total in leaves.agg(F.sum("supply"), capacity).first()
    )
    target_tokens = (
        int(corpus_tokens * recipe.share)
        if recipe.total_tokens is None
        else recipe.total_tokens
    )

    parents = None
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            capacity, F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": recipe.weight(nodes.path, depth),
            }
        )
        nodes = (
            nodes.withColumn("pool", lit(min(target_tokens, max_tokens)))
            if parents is None
            else nodes.join(parents, "parent")
        )
        nodes = _allocate_sibling_budgets(nodes)
        parents = nodes.select(col("path").alias("parent"), col("budget").alias("pool"))
    return nodes.select("path", "supply", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, level * weight)`` per node, at the water-filling level that uses the parent's budget.

    Nodes saturate in order of capacity per unit of weight. Assuming that exactly the nodes before a given one saturate
    gives a lower bound on the level. The bound is exact for one of the nodes, so the level is the maximum.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = sibling_window.orderBy(
        try_divide("capacity", "weight").desc(), desc("path")
    )

    remaining_budget = col("pool") - coalesce(
        F.sum("capacity").over(preceding_window), lit(0)
    )
    nodes = nodes.withColumn(
        "level", try_divide(remaining_budget, F.sum("weight").over(desc_window))
    )
    nodes = nodes.withColumn(
        "fair", least("capacity", F.max("level").over(sibling_window) * col("weight"))
    )
    # Rounding the running total instead of each share keeps the sum exact.
    running_total = F.sum("fair").over(asc_window)
    prev_total = coalesce(F.sum("fair").over(preceding_window), lit(0))
    return nodes.withColumn(
        "budget",
        least("capacity", (F.round(running_total) - F.round(prev_total)).cast("long")),
    )
