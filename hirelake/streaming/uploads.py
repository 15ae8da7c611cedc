"""Streaming jobs that ingest uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.inserts import LINE_ORDER
from hirelake.operators.upload_rules import MAX_LINES
from hirelake.plans.ingest.uploads import (
    UPLOAD_STATUS,
    load_hire_uploads,
    read_uploaded_hires,
)
from hirelake.plans.layers.gold import GoldTables, refresh_gold
from hirelake.schemas import HIRE_COLUMNS, HIRES, REPORT_YEAR, UPLOADS
from hirelake.sources.routing import is_routed_to
from hirelake.sources.warehouse import open_for_writing
from hirelake.streaming.runner import CATCH_UP, Pace, read_table_stream, run


def stream_upload_ingest(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest hire uploads as they arrive, validating each in full and writing it exactly once with new IDs.

    Rejected files are recorded in ``upload_status`` with the rejection reason. Returns the stored hires that
    came from uploads, each with its source line.
    """
    warehouse = open_for_writing(spark, location, output)
    uploads = read_table_stream(warehouse, UPLOADS, pace).filter(is_routed_to(HIRES))
    run(
        warehouse,
        UPLOAD_STATUS,
        uploads,
        lambda batch_df: load_hire_uploads(warehouse, batch_df, max_lines),
        pace,
    )
    return read_uploaded_hires(warehouse).select(*LINE_ORDER, *HIRE_COLUMNS)


def stream_hires_by_quarter(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
    max_lines: int | None = MAX_LINES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest hire uploads as they arrive and refresh the stored quarterly report for ``year`` after each batch."""
    warehouse = open_for_writing(spark, location, output)
    report_table = GoldTables.of(year).by_quarter

    def load_and_refresh(batch_df: DataFrame) -> None:
        load_hire_uploads(warehouse, batch_df, max_lines)
        refresh_gold(warehouse, year)

    run(
        warehouse,
        report_table,
        read_table_stream(warehouse, UPLOADS, pace).filter(is_routed_to(HIRES)),
        load_and_refresh,
        pace,
    )
    return warehouse.read(report_table)
