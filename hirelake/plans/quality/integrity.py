"""Primary key and referential integrity checks for hires and the two dimensions. Parquet enforces neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from hirelake.functions import dates
from hirelake.functions.text import folded
from hirelake.operators.hire_counts import (
    ID_COLUMNS,
    sum_counts,
    count_hires,
    sum_hires_where,
    with_known_flag,
)
from hirelake.operators.keys import join_aggregated
from hirelake.schemas import (
    DEPARTMENTS,
    DIMENSIONS,
    FOREIGN_KEY,
    HIRES,
    JOBS,
    REPORT_YEAR,
)
from hirelake.sources.keyed import read_stored_records, summarise_tables
from hirelake.sources.warehouse import Warehouse, read_tables

_MEMBER_KEY = ["table_name", "id"]


def _aggregate_by_dimension_id(
    pair_counts: DataFrame, measures: list[str]
) -> DataFrame:
    """Sum department-job pair counts by dimension id, covering both dimensions in a single scan."""
    key_structs = [
        struct(
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).alias("id"),
        )
        for table, key in FOREIGN_KEY.items()
    ]
    unpivoted = pair_counts.select(inline(array(*key_structs)), *measures).filter(
        col("id").isNotNull()
    )
    return sum_counts(unpivoted, ["column_name", *_MEMBER_KEY], measures)


def primary_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows with a null id and the duplicated ids in each table.

    The loaders prevent both, but files written to the plain tables by other tools bypass the loaders.
    """

    def count_key_violations(table: DataFrame) -> DataFrame:
        row_count = col("count")
        has_id = col("id").isNotNull()
        id_counts = table.groupBy("id").count()
        return id_counts.agg(
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(~has_id, row_count))).alias("missing_ids"),
            count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        )

    return summarise_tables(Warehouse(spark, location), count_key_violations)


def orphan_keys(
    spark: SparkSession, location: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find foreign keys with no matching dimension row, and count the affected hires overall and in ``year``."""
    warehouse = Warehouse(spark, location)
    measures = ["hires", f"hires_{year}"]
    count_in_year = count_if(dates.in_utc_years(col("datetime"), year, year))
    pair_counts = (
        warehouse.read(HIRES)
        .groupBy(*ID_COLUMNS)
        .agg(count("*"), count_in_year)
        .toDF(*ID_COLUMNS, *measures)
    )
    dimensions = read_stored_records(warehouse, DIMENSIONS, label="table_name")
    orphans = _aggregate_by_dimension_id(pair_counts, measures).join(
        dimensions, _MEMBER_KEY, "left_anti"
    )
    return orphans.select("column_name", col("id").alias("orphan_id"), *measures)


def report_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the totals of the two main reports by counting each year's hires by the dimensions they match.

    Only the quarterly report includes ``job_only``, and only the above-mean report includes ``department_only``.
    """
    hires, departments, jobs = read_tables(spark, location, HIRES, DEPARTMENTS, JOBS)
    counts = count_hires(
        hires, dates.utc_year(col("datetime")).alias("hire_year"), *ID_COLUMNS
    )
    counts = with_known_flag(counts, departments, "department_id", "department_known")
    counts = with_known_flag(counts, jobs, "job_id", "job_known")
    department_known = col("department_known")
    job_known = col("job_known")
    return counts.groupBy("hire_year").agg(
        F.sum("hires").alias("hires"),
        sum_hires_where(department_known & job_known).alias("both_known"),
        sum_hires_where(~department_known & job_known).alias("job_only"),
        sum_hires_where(department_known & ~job_known).alias("department_only"),
        sum_hires_where(~department_known & ~job_known).alias("neither_known"),
    )


def duplicate_dimension_names(spark: SparkSession, location: str) -> DataFrame:
    """Find department and job names that appear under multiple ids, ignoring case and whitespace.

    The quarterly report merges exact matches (``same_spelling``) and keeps the other variants separate.
    """
    warehouse = Warehouse(spark, location)
    hire_counts = _aggregate_by_dimension_id(
        count_hires(warehouse.read(HIRES), *ID_COLUMNS), ["hires"]
    )
    members = (
        read_stored_records(warehouse, DIMENSIONS, label="table_name")
        .select(*_MEMBER_KEY, "name", folded(col("name")).alias("folded"))
        .filter(col("folded") != "")
    )
    exact_match_counts = members.groupBy("table_name", "name").agg(
        (count("*") - 1).alias("same_spelling")
    )
    members = members.join(hire_counts, _MEMBER_KEY, "left").fillna({"hires": 0})
    name_groups = members.groupBy("table_name", "folded").agg(
        count("*").alias("ids"),
        F.min("id").alias("first_id"),
        F.sum("hires").alias("group_hires"),
    )
    duplicates = join_aggregated(
        members, name_groups.filter(col("ids") > 1), ["table_name", "folded"]
    )
    with_match_counts = join_aggregated(
        duplicates, exact_match_counts, ["table_name", "name"]
    )
    return with_match_counts.select(
        *_MEMBER_KEY, "name", "first_id", "same_spelling", "hires", "group_hires"
    )
