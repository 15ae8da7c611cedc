"""Sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

from hirelake.operators.hire_counts import count_hires
from hirelake.schemas import HIRE_COLUMNS, HIRES
from hirelake.sources.warehouse import read_table


def audit_sample(
    spark: SparkSession, location: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of up to ``size`` hires per department id, with its ``group_size``.

    Hires are ranked by a seeded hash of their id, so the sample does not depend on row order or
    partitioning. Spark applies the rank limit in every task before the shuffle, so even the
    largest department shuffles only ``size`` rows per task.
    """
    hires = read_table(spark, location, HIRES)
    sample_window = Window.partitionBy("department_id").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    sampled = hires.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    group_sizes = count_hires(
        hires, col("department_id").alias("group"), name="group_size"
    )
    return sampled.join(
        group_sizes, col("department_id").eqNullSafe(col("group"))
    ).select(*HIRE_COLUMNS, "group_size")
