"""Reports on the relationship between jobs and departments.

Hires are first aggregated by department and job id, so later steps process at most one row per pair
regardless of hire volume. Ids missing from the dimension tables are included unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    log2,
    min_by,
    row_number,
    struct,
    when,
)

from hirelake.functions import dates
from hirelake.operators.components import connected_components
from hirelake.operators.hire_counts import (
    ID_COLUMNS,
    count_hires,
    filter_by_hire_year,
    filter_known_departments,
    filter_known_jobs,
    with_department_name,
    with_job_name,
)
from hirelake.operators.keys import join_aggregated
from hirelake.schemas import DEPARTMENTS, HIRES, JOBS, REPORT_YEAR
from hirelake.scratch import staged
from hirelake.sources.warehouse import read_table, read_tables


def count_hires_by_pair(hires: DataFrame) -> DataFrame:
    """``(department_id, job_id, hires)`` over the hires that have both ids."""
    return count_hires(hires.dropna(subset=list(ID_COLUMNS)), *ID_COLUMNS)


def count_hires_by_stored_pair(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Like :func:`count_hires_by_pair`, but only for pairs whose ids both exist in the dimension tables."""
    return filter_known_jobs(
        filter_known_departments(count_hires_by_pair(hires), departments), jobs
    )


def job_department_pairs(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct job and department pairs among the hires, including pairs with nulls."""
    return (
        read_table(spark, location, HIRES).select("job_id", "department_id").distinct()
    )


def departments_per_job(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact distinct department count per job. Hires with a null job form their own group."""
    hires = read_table(spark, location, HIRES)
    return hires.groupBy("job_id").agg(
        count_distinct("department_id").alias("department_count")
    )


def jobs_in_many_departments(spark: SparkSession, location: str) -> DataFrame:
    """List jobs with hires in multiple departments, to test whether job functionally determines department."""
    return departments_per_job(spark, location).filter(col("department_count") > 1)


def shared_pair_hires(spark: SparkSession, location: str) -> DataFrame:
    """Count hires per department for each job that spans multiple departments."""
    pair_counts = count_hires_by_pair(read_table(spark, location, HIRES))
    with_counts = pair_counts.withColumn(
        "department_count", count("*").over(Window.partitionBy("job_id"))
    )
    return with_counts.filter(col("department_count") > 1).select(
        "job_id", "department_id", "hires", "department_count"
    )


def shared_job_department_pairs(spark: SparkSession, location: str) -> DataFrame:
    """List the job and department pairs of all jobs that span multiple departments."""
    return shared_pair_hires(spark, location).select("job_id", "department_id")


def job_department_dependency(spark: SparkSession, location: str) -> DataFrame:
    """Measure how strongly each job determines the department, using top department share and entropy in bits."""
    hire_count = col("hires")
    total = F.sum("hires")
    department_count = count("*")
    entropy = log2(total) - F.sum(hire_count * log2(hire_count)) / total
    return (
        count_hires_by_pair(read_table(spark, location, HIRES))
        .groupBy("job_id")
        .agg(
            total.alias("hires"),
            department_count.alias("department_count"),
            min_by("department_id", struct(-hire_count, "department_id")).alias(
                "main_department_id"
            ),
            (F.max(hire_count) / total).alias("main_share"),
            when(department_count > 1, entropy).otherwise(0.0).alias("entropy"),
        )
    )


def top_jobs_per_department(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, top: int = 3
) -> DataFrame:
    """List each known department's top known jobs by hire count in ``year``, with their ``share`` of its hires."""
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    pair_counts = with_job_name(
        count_hires_by_pair(filter_by_hire_year(hires, year)), jobs
    )
    department_window = Window.partitionBy("department_id")
    ranked = pair_counts.withColumns(
        {
            "share": col("hires") / F.sum("hires").over(department_window),
            "job_rank": row_number().over(
                department_window.orderBy(desc("hires"), "job_id")
            ),
        }
    )
    top_jobs = with_department_name(
        ranked.filter(col("job_rank") <= top), departments, "inner"
    )
    return top_jobs.select(
        "department_id", "department", "job_rank", "job_id", "job", "hires", "share"
    )


def new_and_dropped_jobs(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the jobs each department started or stopped hiring for, compared with the previous year."""
    hires = filter_by_hire_year(
        read_table(spark, location, HIRES).dropna(subset=list(ID_COLUMNS)),
        year - 1,
        year,
    )
    count_in_year = count_if(dates.utc_year(col("datetime")) == year)
    pair_counts = hires.groupBy(*ID_COLUMNS).agg(
        count_in_year.alias("this_year"), count("*").alias("hires")
    )
    status = when(col("this_year") == col("hires"), "new").when(
        col("this_year") == 0, "dropped"
    )
    return pair_counts.select(*ID_COLUMNS, status.alias("status"), "hires").filter(
        col("status").isNotNull()
    )


def department_job_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of known departments linked by shared jobs.

    Each department is linked to the lowest department id for each of its jobs. This yields the same
    components as linking a job's departments pairwise, with a linear rather than quadratic number of edges.
    """
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    pair_counts = staged(count_hires_by_stored_pair(hires, departments, jobs))
    anchors = pair_counts.groupBy("job_id").agg(F.min("department_id").alias("anchor"))
    edges = (
        join_aggregated(pair_counts, anchors, ["job_id"])
        .select("department_id", "anchor")
        .toDF("a", "b")
    )

    anchor_job_counts = anchors.groupBy(col("anchor").alias("node")).agg(
        count("*").alias("jobs")
    )
    members = (
        departments.select(col("id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(anchor_job_counts, "node", "left")
        .select(
            col("node").alias("department_id"),
            coalesce("component", "node").alias("component_id"),
            "jobs",
        )
    )
    component_sizes = members.groupBy("component_id").agg(
        count("*").alias("department_count"),
        coalesce(F.sum("jobs"), lit(0)).alias("job_count"),
    )
    members_with_sizes = join_aggregated(members, component_sizes, ["component_id"])
    return members_with_sizes.select(
        "department_id", "component_id", "department_count", "job_count"
    )
