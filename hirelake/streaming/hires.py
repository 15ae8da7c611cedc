"""Streaming jobs over the hires table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.hire_counts import (
    above_mean,
    sum_counts,
    count_hires,
    filter_by_hire_year,
    build_department_report,
)
from hirelake.operators.keys import union_all
from hirelake.schemas import DEPARTMENTS, HIRES, REPORT_YEAR
from hirelake.scratch import staged
from hirelake.sources.warehouse import open_for_writing
from hirelake.streaming.runner import (
    CATCH_UP,
    Pace,
    read_table_stream,
    read_commit_stream,
    run,
)


def stream_departments_above_mean(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally maintain the report of departments whose hire count exceeds the mean for ``year``.

    Both new files in the landing path and loader commits trigger a micro-batch. The state is one count per
    department, committed with a checkpoint of the processed files and loads. Each batch counts only new hires,
    or does a full recount if stored hires were updated. The report is rebuilt from the counts, so departments
    that are no longer above the mean are removed.
    """
    warehouse = open_for_writing(spark, location, output)
    counts_table = f"live_department_hires_{year}"
    report_table = f"live_departments_above_mean_{year}"

    def refresh_report(_: DataFrame) -> None:
        hire_changes = warehouse.changes(HIRES, seen_by=counts_table)
        department_changes = warehouse.changes(DEPARTMENTS, seen_by=report_table)
        if not (hire_changes or department_changes):
            return
        partial_counts = (
            [
                count_hires(
                    filter_by_hire_year(hire_changes.rows, year),
                    "department_id",
                    name="total_hired",
                )
            ]
            if hire_changes
            else []
        )
        if not hire_changes or hire_changes.only_added:
            partial_counts.append(warehouse.read(counts_table))
        totals = staged(
            sum_counts(union_all(partial_counts), ["department_id"], ["total_hired"])
        )
        report_df = above_mean(
            build_department_report(totals, warehouse.read(DEPARTMENTS))
        )
        checkpoints = {
            name: checkpoint
            for changes in (hire_changes, department_changes)
            if changes
            for name, checkpoint in changes.seen.items()
        }
        warehouse.commit(
            replace={counts_table: totals, report_table: report_df}, notes=checkpoints
        )

    landing_stream = filter_by_hire_year(
        read_table_stream(warehouse, HIRES, pace), year
    ).select("department_id")
    run(
        warehouse,
        report_table,
        landing_stream.unionByName(
            read_commit_stream(warehouse), allowMissingColumns=True
        ),
        refresh_report,
        pace,
    )
    return warehouse.read(report_table)
