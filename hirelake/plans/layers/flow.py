"""End-to-end pipeline from uploaded CSV files to the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.operators.hire_counts import NAME_COLUMNS, QUARTER_COLUMNS, year_total
from hirelake.operators.upload_rules import MAX_LINES
from hirelake.plans.ingest.uploads import load_uploads, read_pending_upload_lines
from hirelake.plans.layers.gold import refresh_gold
from hirelake.plans.layers.silver import SILVER_HIRES, refresh_silver
from hirelake.schemas import REPORT_YEAR
from hirelake.scratch import short_lived_stages
from hirelake.sources.warehouse import open_for_writing


@short_lived_stages()
def bronze_silver_gold(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    inbox: str | None = None,
    year: int = REPORT_YEAR,
    max_lines: int | None = MAX_LINES,
) -> DataFrame:
    """Load uploads into bronze, write cleaned hires to silver, and write both reports for ``year`` to gold.

    Uploads are read from ``inbox`` if given, otherwise from the ``uploads`` table. Each layer tracks
    the upstream data it has processed, so a restart resumes where the previous run stopped.

    Returns the union of the two gold tables, with ``report`` set to ``by_quarter`` or ``above_mean``.
    """
    warehouse = open_for_writing(spark, location, output)
    load_uploads(warehouse, read_pending_upload_lines(warehouse, inbox), max_lines)
    refresh_silver(warehouse)
    gold = refresh_gold(warehouse, year, source=SILVER_HIRES)

    by_quarter = warehouse.read(gold.by_quarter)
    above_mean = warehouse.read(gold.above_mean)
    by_quarter = by_quarter.withColumns(
        {"report": lit("by_quarter"), "total_hired": year_total()}
    )
    above_mean = above_mean.withColumns(
        {"report": lit("above_mean"), "department_id": col("id")}
    )
    reports = by_quarter.unionByName(above_mean, allowMissingColumns=True)
    return reports.select(
        "report", "department_id", *NAME_COLUMNS, *QUARTER_COLUMNS, "total_hired"
    )
