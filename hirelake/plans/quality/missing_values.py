"""Missing value checks. Nulls and empty strings are distinguished, and whitespace counts as neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from hirelake.functions import dates
from hirelake.functions.text import is_missing
from hirelake.operators import missing
from hirelake.operators.hire_counts import (
    ID_COLUMNS,
    count_hires,
    sum_hires_where,
    with_known_flag,
)
from hirelake.schemas import HIRES, JOBS
from hirelake.sources.keyed import read_stored_records, summarise_tables
from hirelake.sources.warehouse import Warehouse, read_table, read_tables


def profile_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the data type, null count and empty string count for each column of the three tables."""
    return summarise_tables(Warehouse(spark, location), missing.missing_value_profile)


def null_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the nulls in each column of the three tables."""
    return profile_missing_values(spark, location).select(
        "table_name", "column_name", "data_type", "null_count"
    )


def empty_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the empty strings in each column of the three tables."""
    return profile_missing_values(spark, location).select(
        "table_name", "column_name", "empty_count"
    )


def rows_with_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Return rows that contain nulls, with the names of the affected columns."""
    return read_stored_records(
        Warehouse(spark, location), label="table_name", step=missing.holding_nulls
    )


def rows_with_empties(spark: SparkSession, location: str) -> DataFrame:
    """Return rows that contain empty strings, with the names of the affected columns."""
    return read_stored_records(
        Warehouse(spark, location), label="table_name", step=missing.holding_empties
    )


def empty_to_null(spark: SparkSession, location: str) -> DataFrame:
    """Read the three tables with empty strings normalized to null."""
    return read_stored_records(
        Warehouse(spark, location), label="table_name", step=missing.nullify_empties
    )


def select_complete(spark: SparkSession, location: str) -> DataFrame:
    """Select hires that have a date, department and job, omitting the name column."""
    return missing.select_complete_rows(
        read_table(spark, location, HIRES), ["id", "datetime", *ID_COLUMNS]
    )


def missing_values_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Count hires with missing or invalid values per department."""
    hires, jobs = read_tables(spark, location, HIRES, JOBS)
    is_name_missing = is_missing(col("name")).alias("no_name")
    counts = count_hires(
        hires,
        *ID_COLUMNS,
        is_name_missing,
        dates.date_status(col("datetime")).alias("date"),
    )
    failure_conditions = {
        "missing_names": col("no_name"),
        "missing_dates": col("date") == "missing",
        "invalid_dates": col("date") == "invalid",
        "missing_jobs": col("job_id").isNull(),
        "unknown_jobs": col("job_id").isNotNull() & ~col("job_known"),
    }
    return (
        with_known_flag(counts, jobs, "job_id", "job_known")
        .groupBy("department_id")
        .agg(
            F.sum("hires").alias("hires"),
            *[
                sum_hires_where(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
            sum_hires_where(~greatest(*failure_conditions.values())).alias(
                "clean_hires"
            ),
        )
    )
