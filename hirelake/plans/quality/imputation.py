"""Impute missing hire values using fixed defaults or values inferred from other hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from hirelake.functions import dates
from hirelake.operators.keys import join_aggregated
from hirelake.operators.missing import HIRE_DEFAULTS, require_no_missing_values
from hirelake.operators.running import OrderedRows
from hirelake.plans.layers.silver import refresh_silver
from hirelake.plans.reports.job_mix import count_hires_by_pair
from hirelake.schemas import HIRES
from hirelake.scratch import staged
from hirelake.sources.warehouse import open_for_writing, read_table

# Ids are unique, so a block of ids that differ only in this many low bits holds at most 4,096 hires.
_BLOCK_BITS = 12


def impute_defaults(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write hires to the silver layer with defaults filled in, and validate that no missing values remain."""
    cleaned = refresh_silver(open_for_writing(spark, location, output))
    require_no_missing_values(cleaned)
    return cleaned


def impute_department_from_job(spark: SparkSession, location: str) -> DataFrame:
    """Impute a missing department from the job, if that job appears in exactly one department.

    ``candidates`` is the number of departments with hires for the job. Unless it is 1, the default applies.
    """
    hires = read_table(spark, location, HIRES)
    pair_counts = count_hires_by_pair(hires)
    job_candidates = pair_counts.groupBy("job_id").agg(
        count("*").alias("candidates"), F.min("department_id").alias("only")
    )
    to_impute = hires.filter(col("department_id").isNull())
    to_impute = join_aggregated(to_impute, job_candidates, ["job_id"], "left").fillna(
        {"candidates": 0}
    )
    department = when(col("candidates") == 1, col("only")).otherwise(
        HIRE_DEFAULTS["department_id"]
    )
    return to_impute.select(
        "id", "job_id", "candidates", department.alias("department_id")
    )


def impute_date_from_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing and invalid dates from the nearest id with a valid date, preferring the lower id on ties.

    Hires with neighbouring ids were usually entered together. If no hire has a valid date, the default applies.
    """
    hires = read_table(spark, location, HIRES).select(
        "id", dates.utc_day(col("datetime")).alias("day")
    )
    donor = when(col("day").isNotNull(), struct("id", "day"))
    gaps_and_boundaries = staged(_select_gaps_and_boundaries(hires))
    with_donors = (
        OrderedRows.of(gaps_and_boundaries, ["id"])
        .max_before("below", donor)
        .min_after("above", donor)
    )

    # Cast to decimal because the difference between two 64-bit ids can overflow a long.
    decimal_id = col("id").cast("decimal(20, 0)")
    is_next_closer = col("above.id") - decimal_id < decimal_id - col("below.id")
    nearest_donor = when(is_next_closer, col("above")).otherwise(
        coalesce("below", "above")
    )
    hire_date = coalesce(
        nearest_donor["day"], lit(HIRE_DEFAULTS["datetime"]).cast("date")
    )
    to_impute = with_donors.rows.filter(col("day").isNull())
    return to_impute.select(
        "id", nearest_donor["id"].alias("donor_id"), hire_date.alias("hire_date")
    )


def _select_gaps_and_boundaries(hires: DataFrame) -> DataFrame:
    """Drop dated hires whose neighbours both have dates. These make up most rows and can never be donors."""
    block_window = Window.partitionBy(shiftright("id", _BLOCK_BITS)).orderBy("id")
    is_gap_or_boundary = (
        col("day").isNull()
        | lag("day").over(block_window).isNull()
        | lead("day").over(block_window).isNull()
    )
    return (
        hires.withColumn("needed", is_gap_or_boundary).filter("needed").drop("needed")
    )
