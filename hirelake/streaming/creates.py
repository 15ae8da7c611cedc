"""Streaming jobs over the create request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from hirelake.functions import dates
from hirelake.functions.text import is_missing
from hirelake.operators.hire_counts import ID_COLUMNS
from hirelake.operators.keys import first_per_key, exclude_stored, filter_to_id_range
from hirelake.operators.missing import is_any_missing
from hirelake.schemas import CREATE_REQUESTS, HIRE_COLUMNS, HIRES
from hirelake.scratch import staged
from hirelake.sources.requests import (
    REQUEST_ORDER,
    is_create_request_for,
    filter_complete_hire_requests,
)
from hirelake.sources.warehouse import open_for_writing
from hirelake.streaming.runner import CATCH_UP, Pace, read_table_stream, run

CREATED_HIRES = "created_hires"
MISSING_VALUE_WINDOWS = "missing_value_windows"


def stream_create_hires(
    spark: SparkSession, location: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain a table of hires from create requests, deduplicated by id and excluding ids in the hires table.

    The streaming state holds the earliest request for each id. If an earlier request arrives late, it
    replaces that row, so the result does not depend on arrival order.
    """
    warehouse = open_for_writing(spark, location, output)

    def upsert_batch(batch_df: DataFrame) -> None:
        new_hires = exclude_stored(
            batch_df, filter_to_id_range(warehouse.read(HIRES), batch_df)
        )
        warehouse.upsert(
            CREATED_HIRES, staged(new_hires.select(*HIRE_COLUMNS, "request_id"))
        )

    requests = filter_complete_hire_requests(
        read_table_stream(warehouse, CREATE_REQUESTS, pace)
    )
    run(
        warehouse,
        CREATED_HIRES,
        first_per_key(requests, ["id"], REQUEST_ORDER),
        upsert_batch,
        pace,
        output_mode="update",
    )
    return warehouse.read(CREATED_HIRES)


def stream_missing_value_monitor(
    spark: SparkSession, location: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Count missing and invalid values in hire create requests over 7-day windows starting at each UTC midnight."""
    warehouse = open_for_writing(spark, location, output)
    requests = read_table_stream(warehouse, CREATE_REQUESTS, pace).filter(
        is_create_request_for(HIRES)
    )
    quality_checks = {
        "missing_names": is_missing(col("name")),
        "missing_dates": is_missing(col("datetime")),
        "invalid_dates": dates.date_status(col("datetime")) == "invalid",
        "missing_keys": is_any_missing(requests, ["employee_id", *ID_COLUMNS]),
    }
    windowed_counts = (
        requests.select(
            "request_id",
            "received_at",
            *[check.alias(name) for name, check in quality_checks.items()],
        )
        .dropDuplicates(["request_id"])
        .groupBy(window("received_at", "7 days", "1 day"))
        .agg(
            count("*").alias("requests"),
            *[count_if(name).alias(name) for name in quality_checks],
        )
        .select(col("window.start").alias("window_start"), "requests", *quality_checks)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(MISSING_VALUE_WINDOWS, batch_df, ["window_start"])

    run(
        warehouse,
        MISSING_VALUE_WINDOWS,
        windowed_counts,
        upsert_batch,
        pace,
        output_mode="update",
    )
    return warehouse.read(MISSING_VALUE_WINDOWS)
