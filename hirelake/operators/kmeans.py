"""k-means for sparse unit vectors, implemented with joins and aggregations.

Spark ML's k-means may return fewer clusters than requested, and its result depends on how the input is
partitioned. This implementation leaves no cluster empty, runs until no assignment changes, and is
deterministic. Centroids and points are both DataFrames, so neither has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    when,
    zip_with,
)

from hirelake.scratch import staged

# A point is reassigned only if its squared distance falls by more than this, so rounding cannot cause a cycle.
_MIN_IMPROVEMENT = 1e-12


def kmeans(points: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the points and return ``(point, cluster, distance)``, with the Euclidean distance to the centroid.

    ``points`` holds distinct vectors: a ``point`` id, its ``entries`` as an array of ``(value, dim)``, its
    number of ``copies``, and a ``priority`` for seed selection. With fewer points than
    ``num_clusters``, each point is its own cluster.
    """
    points = staged(points)
    entries = points.select("point", "copies", inline("entries"))
    seeds = _seeds(points, num_clusters)
    if not seeds:
        return points.select(
            "point", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    seed_cluster = coalesce(
        *[when(col("point") == seed, i) for i, seed in enumerate(seeds)]
    )
    assignments = points.select(
        "point", "copies", seed_cluster.alias("cluster"), lit(True).alias("moved")
    )
    while True:
        aggregates = [
            F.sum("copies").alias("size"),
            count("*").alias("points"),
            bool_or("moved").alias("moved"),
        ]
        summary = (
            assignments.dropna(subset="cluster").groupBy("cluster").agg(*aggregates)
        )
        stats = {row.cluster: row for row in summary.collect()}
        if empty_ids := [i for i in range(len(seeds)) if i not in stats]:
            assignments = _fill_empty_cluster(
                assignments,
                empty_ids[0],
                [i for i, row in stats.items() if row.points > 1],
            )
        elif any(row.moved for row in stats.values()):
            assignments = staged(
                _reassign_points(
                    entries, assignments, [stats[i].size for i in range(len(seeds))]
                )
            )
        else:
            return assignments.select("point", "cluster", "distance")


def _exact_sum(term: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return coalesce(F.sum(term.cast("decimal(28, 17)")).cast("double"), lit(0.0))


def _reassign_points(
    entries: DataFrame, assignments: DataFrame, sizes: list[int]
) -> DataFrame:
    """Recompute the centroids and assign each point to the nearest one."""

    def sum_per_cluster(term: Column) -> Column:
        return array(
            *[_exact_sum(when(col("cluster") == i, term)) for i in range(len(sizes))]
        )

    members = entries.join(
        assignments.dropna(subset="cluster").select("point", "cluster"), "point"
    )
    mean = _exact_sum(col("value") * col("copies")) / get(lit(sizes), "cluster")
    centroids = members.groupBy("dim", "cluster").agg(mean.alias("mean"))
    sq_norms = centroids.agg(sum_per_cluster(col("mean") * col("mean"))).scalar()
    dot_products = entries.join(centroids, "dim", "left").groupBy("point")
    dot_products = dot_products.agg(
        sum_per_cluster(col("value") * col("mean")).alias("products")
    )

    sq_dists = zip_with(
        "products",
        "lengths",
        lambda dot, sq_norm: greatest(1 - 2 * dot + sq_norm, lit(0.0)),
    )
    distances = (
        assignments.join(dot_products, "point")
        .withColumn("lengths", sq_norms)
        .withColumn("squared", sq_dists)
    )
    moved = col("cluster").isNull() | (
        array_min("squared") < get("squared", "cluster") - _MIN_IMPROVEMENT
    )
    nearest = (array_position("squared", array_min("squared")) - 1).cast("int")
    cluster = when(moved, nearest).otherwise(col("cluster"))
    distance = sqrt(get("squared", cluster)).alias("distance")
    return distances.select(
        "point", "copies", cluster.alias("cluster"), moved.alias("moved"), distance
    )


def _fill_empty_cluster(
    assignments: DataFrame, empty_id: int, donor_ids: list[int]
) -> DataFrame:
    """Assign to an empty cluster the point in the donor clusters that is farthest from its centroid."""
    farthest = (
        assignments.filter(col("cluster").isin(donor_ids))
        .orderBy(desc("distance"), "point")
        .first()
        .point
    )
    is_farthest = col("point") == farthest
    return assignments.withColumns(
        {
            "cluster": when(is_farthest, empty_id).otherwise(col("cluster")),
            "moved": lit(True),
        }
    )


def _seeds(points: DataFrame, num_clusters: int) -> list[int]:
    """Select seeds farthest-first: each maximises ``priority`` times squared distance to the nearest earlier seed."""
    seeds = []
    candidates = points.select("point", "priority", lit(2.0).alias("squared"))
    entries = points.select("point", inline("entries"))
    while farthest := candidates.orderBy(
        desc(col("priority") * col("squared")), "point"
    ).first():
        seeds.append(farthest.point)
        if len(seeds) == num_clusters:
            break
        seed = entries.filter(col("point") == farthest.point).select(
            "dim", col("value").alias("seed_value")
        )
        dots = (
            entries.join(seed, "dim")
            .groupBy("point")
            .agg(_exact_sum(expr("value * seed_value")).alias("dot"))
        )
        remaining = candidates.filter(col("point") != farthest.point).join(
            dots, "point", "left"
        )
        candidates = staged(
            remaining.withColumn("squared", least("squared", 2 - 2 * col("dot"))).drop(
                "dot"
            )
        )
    return seeds
