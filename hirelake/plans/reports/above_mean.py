"""Reports that compare department hire counts with the mean.

These reports group by id, so departments that share a name remain separate. Only hires with a matching
row in the departments table are counted, regardless of their job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hirelake.operators import hire_counts
from hirelake.operators.hire_counts import (
    above_mean,
    count_hires,
    filter_by_hire_year,
    sort_by_total,
)
from hirelake.schemas import DEPARTMENTS, HIRES, REPORT_YEAR
from hirelake.sources.warehouse import read_tables


def _read_department_totals(spark: SparkSession, location: str, year: int) -> DataFrame:
    return hire_counts.department_totals(
        *read_tables(spark, location, HIRES, DEPARTMENTS), year
    )


def departments_above_mean(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List departments above the mean of those with hires in ``year``, sorted by hire count descending."""
    return sort_by_total(
        above_mean(_read_department_totals(spark, location, year)).drop("mean_hired")
    )


def margins_above_mean(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List departments above the mean hire count, with the ``margin`` by which they exceed it."""
    return above_mean(_read_department_totals(spark, location, year)).withColumn(
        "margin", col("total_hired") - col("mean_hired")
    )


def mean_department_hires(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the mean hire count of departments with hires in ``year``, or null if there are none."""
    return hire_counts.mean_hired(_read_department_totals(spark, location, year))


def departments_by_hires(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List all departments with hires in ``year``, sorted by hire count descending."""
    return sort_by_total(_read_department_totals(spark, location, year))


def departments_hiring_more_than(
    spark: SparkSession, location: str, year: int = REPORT_YEAR, hires: int = 1
) -> DataFrame:
    """List departments whose hire count exceeds a fixed threshold, as an alternative to the mean."""
    return _read_department_totals(spark, location, year).filter(
        col("total_hired") > hires
    )


def departments_above_mean_by_year(spark: SparkSession, location: str) -> DataFrame:
    """List departments above the mean for each year, with their ``streak`` of consecutive years above it."""
    hires, departments = read_tables(spark, location, HIRES, DEPARTMENTS)
    dated_hires = hire_counts.with_report_period(hires).filter(
        col("hire_year").isNotNull()
    )
    counts = count_hires(
        dated_hires, "hire_year", col("department_id").alias("id"), name="total_hired"
    )
    totals = counts.join(departments, "id")
    means = totals.groupBy("hire_year").agg(avg("total_hired").alias("mean_hired"))
    above_mean_totals = totals.join(means, "hire_year").filter(
        col("total_hired") > col("mean_hired")
    )

    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("hire_year"))
    runs = above_mean_totals.withColumn("run", col("hire_year") - row_number)
    streak = F.row_number().over(Window.partitionBy("id", "run").orderBy("hire_year"))
    return runs.select(
        "hire_year",
        "id",
        "department",
        "total_hired",
        "mean_hired",
        streak.alias("streak"),
    )


def departments_against_overall_mean(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank every department and compare it with the overall mean, including departments with no hires."""
    hires, departments = read_tables(spark, location, HIRES, DEPARTMENTS)
    counts = count_hires(
        filter_by_hire_year(hires, year),
        col("department_id").alias("id"),
        name="total_hired",
    )
    totals = departments.join(counts, "id", "left").fillna({"total_hired": 0})

    # Compute rank and mean over distinct totals, which limits the window to sqrt(2n) + 1 rows for n hires.
    total = col("total_hired")
    frequency = col("count")
    rank_window = Window.orderBy(total.desc())
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = F.sum(total * frequency).over(global_window) / F.sum(frequency).over(
        global_window
    )
    rank = F.sum(frequency).over(rank_window) - frequency + 1
    ranking_columns = [
        mean.alias("mean_hired"),
        (total > mean).alias("above_mean"),
        rank.alias("hiring_rank"),
    ]
    rankings = totals.groupBy(total).count().select(total, *ranking_columns)
    return totals.join(rankings, "total_hired").select(
        *departments.columns, *rankings.columns
    )
