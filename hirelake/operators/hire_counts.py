"""Transformations used to build the hiring reports.

Reports aggregate by id first and join names afterwards. The fact table is therefore never joined, and only
a few partial counts per task are shuffled, even if hires are skewed towards one department. No join here
forces a broadcast: Spark broadcasts a dimension when its measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from hirelake.functions import dates
from hirelake.functions.evaluation import evaluate_once

ID_COLUMNS = ("department_id", "job_id")
NAME_COLUMNS = ("department", "job")
QUARTER_COLUMNS = tuple(f"q{quarter}" for quarter in dates.QUARTERS)


def filter_by_hire_year(
    hires: DataFrame, year: int, last_year: int | None = None
) -> DataFrame:
    """Keep hires with a valid date in the UTC year ``year``, or from ``year`` through ``last_year`` if given."""
    return hires.filter(dates.in_utc_years(col("datetime"), year, last_year or year))


def with_report_period(hires: DataFrame) -> DataFrame:
    """Add ``hire_year`` (UTC) and ``hire_quarter`` (no time zone conversion), both null without a valid date."""
    raw_datetime = col("datetime")
    with_year = hires.withColumn(
        "hire_year", evaluate_once(dates.utc_year(raw_datetime))
    )
    return with_year.withColumn(
        "hire_quarter",
        when(col("hire_year").isNotNull(), dates.written_quarter(raw_datetime)),
    )


def count_hires(
    hires: DataFrame, *keys: str | Column, name: str = "hires"
) -> DataFrame:
    """Count hires grouped by ``keys``, including groups with null keys."""
    return hires.groupBy(*keys).agg(count("*").alias(name))


def count_by_quarter(
    hires: DataFrame, keys: Sequence[str], quarter: Column
) -> DataFrame:
    """Count hires grouped by ``keys``, pivoted into ``q1`` to ``q4`` in a single aggregation."""
    counts = [
        count_if(quarter == quarter_no).alias(f"q{quarter_no}")
        for quarter_no in dates.QUARTERS
    ]
    return hires.groupBy(*keys).agg(*counts)


def quarter_counts(hires: DataFrame, year: int) -> DataFrame:
    """Count hires in ``year`` per department id and job id, pivoted into ``q1`` to ``q4``."""
    return count_by_quarter(
        filter_by_hire_year(hires, year),
        ID_COLUMNS,
        dates.written_quarter(col("datetime")),
    )


def quarter_counts_by_year(hires: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count hires with a valid date per ``hire_year`` and ``keys``, pivoted into ``q1`` to ``q4``."""
    dated_hires = with_report_period(hires).filter(col("hire_year").isNotNull())
    return count_by_quarter(dated_hires, ["hire_year", *keys], col("hire_quarter"))


def year_total() -> Column:
    """Return the sum of ``q1`` to ``q4``."""
    return sum(map(col, QUARTER_COLUMNS))


def sum_hires_where(condition: Column) -> Column:
    """Return an aggregate that sums ``hires`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(when(condition, col("hires")).otherwise(0))


def sum_counts(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str] = QUARTER_COLUMNS
) -> DataFrame:
    """Sum ``measures`` grouped by ``keys``."""
    return counts.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )


def with_department_name(
    df: DataFrame, departments: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``department``. By default, rows with an unknown department are kept with a null name."""
    return df.join(
        departments.withColumnRenamed("id", "department_id"), "department_id", how
    )


def with_job_name(df: DataFrame, jobs: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``job``. By default, rows with an unknown job are dropped."""
    return df.join(jobs.withColumnRenamed("id", "job_id"), "job_id", how)


def with_names(df: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add both names as the quarterly report requires: an inner join to jobs and a left join to departments."""
    return with_department_name(with_job_name(df, jobs), departments)


def filter_known_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Keep the rows whose ``department_id`` exists in ``departments``."""
    return with_department_name(df, departments, "inner").drop("department")


def filter_known_jobs(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Keep the rows whose ``job_id`` exists in ``jobs``."""
    return with_job_name(df, jobs).drop("job")


def with_known_flag(
    df: DataFrame, dimension: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the id in ``join_key`` exists in ``dimension``. Null ids yield false."""
    known_ids = dimension.select(col("id").alias(join_key), lit(True).alias(flag_col))
    return df.join(known_ids, join_key, "left").fillna({flag_col: False})


def sort_by_names(df: DataFrame) -> DataFrame:
    """Sort by department, then job, in code point order with nulls first."""
    return df.orderBy(*map(asc_nulls_first, NAME_COLUMNS))


def department_totals(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Return ``(id, department, total_hired)`` for the known departments with hires in ``year``."""
    return build_department_report(
        count_hires(
            filter_by_hire_year(hires, year), "department_id", name="total_hired"
        ),
        departments,
    )


def build_department_report(totals: DataFrame, departments: DataFrame) -> DataFrame:
    """Convert ``(department_id, total_hired)`` into report rows, dropping unknown departments."""
    joined = with_department_name(totals, departments, "inner")
    return joined.select(col("department_id").alias("id"), "department", "total_hired")


def mean_hired(totals: DataFrame) -> DataFrame:
    """Return one row with ``mean_hired``, the unrounded mean of ``total_hired``, which is null for empty input."""
    return totals.agg(avg("total_hired").alias("mean_hired"))


def above_mean(totals: DataFrame) -> DataFrame:
    """Keep the totals strictly above their mean, and add that mean as ``mean_hired``."""
    with_mean = totals.withColumn("mean_hired", mean_hired(totals).scalar())
    return with_mean.filter(col("total_hired") > col("mean_hired"))


def sort_by_total(totals: DataFrame) -> DataFrame:
    """Sort by ``total_hired`` descending, breaking ties by id."""
    return totals.orderBy(desc("total_hired"), "id")
