"""Silver layer: hires with missing values imputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.functions import dates
from hirelake.operators.hire_counts import (
    with_department_name,
    with_job_name,
    with_report_period,
)
from hirelake.operators.missing import fill_missing, is_any_missing
from hirelake.schemas import DEPARTMENTS, HIRE_VALUES, HIRES, JOBS
from hirelake.sources.warehouse import Warehouse, open_for_writing

SILVER_HIRES = "silver_hires"
SILVER_HIRES_BY_YEAR = "silver_hires_by_year"


def refresh_silver(warehouse: Warehouse) -> DataFrame:
    """Refresh ``silver_hires`` from the raw hires and return it.

    Imputation is row-wise, so only new loads are read as long as changes to the raw table are append-only.
    """
    changes = warehouse.changes(HIRES, seen_by=SILVER_HIRES)
    if changes is not None:
        updates = {SILVER_HIRES: fill_missing(changes.rows)}
        if changes.only_added:
            warehouse.commit(append=updates, notes=changes.seen)
        else:
            warehouse.commit(replace=updates, notes=changes.seen)
    return warehouse.read(SILVER_HIRES)


def silver_hires_by_year(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Write imputed, typed hires with department and job names, partitioned by year, or overwrite only ``year``.

    No hire is dropped. ``imputed`` flags rows in which any value was filled with a default.
    """
    warehouse = open_for_writing(spark, location, output)
    raw_hires = warehouse.read(HIRES)
    hires = with_report_period(
        fill_missing(
            raw_hires.withColumn("imputed", is_any_missing(raw_hires, HIRE_VALUES))
        )
    )
    enriched_hires = with_job_name(
        with_department_name(hires, warehouse.read(DEPARTMENTS)),
        warehouse.read(JOBS),
        "left",
    )
    silver_hires = enriched_hires.select(
        "id",
        "name",
        dates.parse_timestamp(col("datetime")).alias("hired_at"),
        "hire_year",
        "hire_quarter",
        "department_id",
        "department",
        "job_id",
        "job",
        "imputed",
    )
    return warehouse.replace_partitions(
        SILVER_HIRES_BY_YEAR, silver_hires, "hire_year", only=year
    )
