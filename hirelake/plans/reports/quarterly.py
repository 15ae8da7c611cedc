"""Hire counts by department, job and quarter, and their intermediate datasets.

These reports group by name, so ids that share a name are merged. Hires with no match in the jobs table
are excluded. Hires with no match in the departments table are counted under a null department name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelake.functions import dates
from hirelake.operators import hire_counts
from hirelake.operators.hire_counts import (
    NAME_COLUMNS,
    ID_COLUMNS,
    sum_counts,
    count_hires,
    filter_by_hire_year,
    with_names,
)
from hirelake.schemas import DEPARTMENTS, HIRE_COLUMNS, HIRES, JOBS, REPORT_YEAR
from hirelake.sources.warehouse import read_table, read_tables


def build_quarterly_report(
    counts: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Aggregate per-id quarterly counts into unsorted ``(department, job, q1, q2, q3, q4)`` rows."""
    return sum_counts(with_names(counts, departments, jobs), NAME_COLUMNS)


def hires_by_quarter(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report a year's hires per department and job, pivoted by quarter and sorted by department and job name."""
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    return hire_counts.sort_by_names(
        build_quarterly_report(
            hire_counts.quarter_counts(hires, year), departments, jobs
        )
    )


def hires_by_quarter_long(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report a year's hires with one row per department, job and quarter, for charts and downstream joins."""
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    named_counts = with_names(_counts_by_id_and_quarter(hires, year), departments, jobs)
    return named_counts.groupBy(
        *NAME_COLUMNS, col("hire_quarter").cast("string").alias("q")
    ).agg(F.sum("hires").alias("employees"))


def yearly_hires_by_name(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report the annual total for each row of the quarterly report, in the same order."""
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    named_counts = with_names(
        count_hires(filter_by_hire_year(hires, year), *ID_COLUMNS), departments, jobs
    )
    return hire_counts.sort_by_names(sum_counts(named_counts, NAME_COLUMNS, ["hires"]))


def hire_roster(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the individual hires counted in the quarterly report, with department and job names."""
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    quarter = dates.written_quarter(col("datetime")).alias("hire_quarter")
    return with_names(filter_by_hire_year(hires, year), departments, jobs).select(
        "id", "name", "datetime", *NAME_COLUMNS, quarter
    )


def hires_of_year(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List all raw hire records for ``year``, including those with an unknown department or job."""
    return filter_by_hire_year(read_table(spark, location, HIRES), year)


def hires_with_department(spark: SparkSession, location: str) -> DataFrame:
    """List every hire with its department name, or null if there is no matching department."""
    hires, departments = read_tables(spark, location, HIRES, DEPARTMENTS)
    return hire_counts.with_department_name(hires, departments).select(
        *HIRE_COLUMNS, "department"
    )


def hires_with_job(spark: SparkSession, location: str) -> DataFrame:
    """List hires with their job name, excluding those with no matching job."""
    hires, jobs = read_tables(spark, location, HIRES, JOBS)
    return hire_counts.with_job_name(hires, jobs).select(*HIRE_COLUMNS, "job")


def _counts_by_id_and_quarter(hires: DataFrame, year: int) -> DataFrame:
    return count_hires(
        filter_by_hire_year(hires, year),
        *ID_COLUMNS,
        dates.written_quarter(col("datetime")).alias("hire_quarter"),
    )


def counts_by_id_and_quarter(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count a year's hires per department id, job id and quarter, including null and unknown ids."""
    return _counts_by_id_and_quarter(read_table(spark, location, HIRES), year)


def quarter_columns_by_id(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the quarterly counts before the dimension joins, so no ids are merged and no hires are dropped."""
    return hire_counts.quarter_counts(read_table(spark, location, HIRES), year)
