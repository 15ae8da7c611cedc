"""Approximate distinct counts from HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from hirelake.functions import dates
from hirelake.functions.text import folded
from hirelake.schemas import HIRES
from hirelake.sources.keyed import summarise_tables
from hirelake.sources.warehouse import Warehouse, open_for_writing

PEOPLE_SKETCHES = "people_sketches"

# A sketch has 2**14 registers: at most 16 KB, for a standard error of 0.8%.
_LOG_REGISTERS = 14


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, _LOG_REGISTERS)


def column_cardinalities(rows: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``filled_count`` and its ``distinct_estimate``, in a single scan."""

    def summarise_column(column: str) -> Column:
        # Hash the values first: HLL sketches ignore empty strings, which count as a value here.
        distinct = hll_sketch_estimate(
            _hll_sketch(when(col(column).isNotNull(), xxhash64(column)))
        )
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("filled_count"),
            distinct.alias("distinct_estimate"),
        )

    return rows.agg(
        array(*map(summarise_column, rows.columns)).alias("columns")
    ).select(inline("columns"))


def approx_column_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the three keyed tables."""
    return summarise_tables(Warehouse(spark, location), column_cardinalities)


def approx_people_per_department(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate how many distinct people, by normalised name, each department hired per year and overall.

    One sketch per department and year is written to ``people_sketches``. The overall rows, which have a
    null ``hire_year``, merge those sketches. Any other range of years can be computed the same way.
    """
    warehouse = open_for_writing(spark, location, output)
    named_hires = warehouse.read(HIRES).filter(col("name").rlike(r"\S"))
    hires_with_year = named_hires.withColumn(
        "hire_year", dates.utc_year(col("datetime"))
    )
    sketches = hires_with_year.groupBy("department_id", "hire_year").agg(
        count("hire_year").alias("hires"),
        _hll_sketch(folded(col("name"))).alias("people"),
    )
    yearly = warehouse.commit(
        replace={PEOPLE_SKETCHES: sketches.filter(col("hires") > 0)}
    )[PEOPLE_SKETCHES]

    overall = yearly.groupBy("department_id").agg(
        F.sum("hires").alias("hires"), hll_union_agg("people").alias("people")
    )
    rollup = yearly.unionByName(overall, allowMissingColumns=True)
    return rollup.select(
        "department_id",
        "hire_year",
        "hires",
        hll_sketch_estimate("people").alias("people_estimate"),
    )
