"""Cluster departments into peer groups by the job mix of their hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from hirelake.functions.evaluation import evaluate_once
from hirelake.operators.keys import join_aggregated
from hirelake.operators.kmeans import kmeans
from hirelake.plans.reports.job_mix import count_hires_by_stored_pair
from hirelake.schemas import DEPARTMENTS, HIRES, JOBS
from hirelake.scratch import staged
from hirelake.sources.warehouse import read_tables


def cluster_departments_by_job_mix(
    spark: SparkSession, location: str, clusters: int = 12
) -> DataFrame:
    """Cluster departments by their hire counts per stored job, L2-normalised so that department size has no effect.

    ``cluster_id`` is the cluster's smallest department id, and ``distance`` is the distance to its centroid.
    """
    vectors = staged(
        _build_feature_vectors(
            count_hires_by_stored_pair(
                *read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
            )
        )
    )
    points = vectors.groupBy("entries").agg(
        F.min("department_id").alias("point"),
        count("*").alias("copies"),
        F.sum("hires").alias("priority"),
    )
    assignments = kmeans(points, clusters)
    cluster_ids = assignments.groupBy("cluster").agg(F.min("point").alias("cluster_id"))
    members = join_aggregated(
        join_aggregated(vectors, points, ["entries"]).join(assignments, "point"),
        cluster_ids,
        ["cluster"],
    )
    return members.select("department_id", "hires", "cluster_id", "distance")


def _build_feature_vectors(pair_counts: DataFrame) -> DataFrame:
    """Build one sparse vector per department, with at most one entry per stored job.

    Counts are converted to shares before normalisation, so departments with proportional counts get identical vectors.
    """
    counts = sort_array(collect_list(struct("job_id", "hires")))
    l2_norm = sqrt(
        aggregate(
            "counts", lit(0.0), lambda acc, job: acc + (job.hires / col("hires")) ** 2
        )
    )
    entries = transform(
        "counts",
        lambda job: struct(
            (job.hires / col("hires") / col("length")).alias("value"),
            job.job_id.alias("dim"),
        ),
    )
    departments = pair_counts.groupBy("department_id").agg(
        F.sum("hires").alias("hires"), counts.alias("counts")
    )
    departments_with_norm = departments.withColumn("length", evaluate_once(l2_norm))
    return departments_with_norm.select(
        "department_id", "hires", entries.alias("entries")
    )
