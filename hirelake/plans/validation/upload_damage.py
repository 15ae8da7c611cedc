"""Measure the data quality impact of the upload rules. One invalid line rejects a whole file, lines are split
at every comma, and resent files are reloaded, so hires can be silently lost, truncated or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, count, count_if, trunc, when

from hirelake.functions import csv_text, dates
from hirelake.operators import upload_rules
from hirelake.operators.inserts import LINE_ORDER
from hirelake.operators.keys import first_per_key, join_aggregated
from hirelake.operators.missing import is_any_missing
from hirelake.operators.upload_rules import (
    MAX_LINES,
    RULES,
    TYPED_COLUMNS,
    parse_lines,
    validate_uploads,
)
from hirelake.schemas import HIRE_VALUES, HIRES, KEYED_TABLES, UPLOADS
from hirelake.scratch import staged
from hirelake.sources.routing import is_routed_to
from hirelake.sources.uploads import parse_archived_lines
from hirelake.sources.warehouse import read_table, read_tables


def upload_rejection_rates(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """Count the uploads rejected by each rule and the total rejected lines, per UTC month received and table."""
    uploads = read_table(spark, location, UPLOADS)
    month = trunc(dates.timestamp_utc_day(col("received_at")), "month").alias(
        "received_month"
    )
    upload_statuses = validate_uploads(
        parse_lines(parse_archived_lines(uploads)), max_lines
    )
    is_rejected = col("status") == "rejected"
    return (
        upload_statuses.join(uploads.select("upload_id", month), "upload_id")
        .groupBy("received_month", "target")
        .agg(
            count("*").alias("uploads"),
            *[count_if(col("rule") == rule).alias(rule) for rule in RULES],
            avg(is_rejected.cast("int")).alias("rejected_share"),
            F.sum(when(is_rejected, col("line_count")).otherwise(0)).alias(
                "rejected_lines"
            ),
        )
    )


def lost_upload_hires(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """List valid hires from rejected uploads that are neither stored nor present in an accepted upload.

    Hires are matched by value because the loader discards their ids. Only the first occurrence of each is returned.
    """
    uploads, stored_hires = read_tables(spark, location, UPLOADS, HIRES)
    lines = staged(
        parse_lines(parse_archived_lines(uploads.filter(is_routed_to(HIRES)))).select(
            *TYPED_COLUMNS
        )
    )
    rejected_ids = staged(
        validate_uploads(lines, max_lines)
        .filter(col("status") == "rejected")
        .select("upload_id")
    )

    is_valid = (
        ~upload_rules.is_header()
        & ~upload_rules.has_too_few_fields()
        & ~upload_rules.has_invalid_key()
    )
    rejected_hires = (
        lines.filter(is_valid)
        .join(rejected_ids, "upload_id", "left_semi")
        .select(*LINE_ORDER, *HIRE_VALUES)
    )
    accepted_hires = lines.join(rejected_ids, "upload_id", "left_anti").unionByName(
        stored_hires, allowMissingColumns=True
    )
    deduplicated = first_per_key(rejected_hires, HIRE_VALUES, LINE_ORDER)
    return deduplicated.join(
        accepted_hires.select(*HIRE_VALUES).distinct(), list(HIRE_VALUES), "left_anti"
    ).select(*rejected_hires.columns)


def overlapping_uploads(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """Find accepted uploads that duplicate hires from an earlier upload, such as an edited and resent file.

    ``first_upload_id`` is the earliest upload they overlap with. Hires missing a name or a date cannot be
    matched reliably and are not counted as duplicates.
    """
    lines = upload_rules.get_valid_lines(
        read_table(spark, location, UPLOADS), HIRES, max_lines=max_lines
    )
    hire_counts = staged(lines.groupBy("upload_id", *HIRE_VALUES).count())
    hires = hire_counts.filter(
        ~is_any_missing(hire_counts, ["name", "datetime"])
    ).groupBy(*HIRE_VALUES)
    hires = hires.agg(
        F.min("upload_id").alias("first_upload_id"), count("*").alias("uploads")
    )
    is_duplicate = col("upload_id") > col("first_upload_id")
    return (
        join_aggregated(
            hire_counts, hires.filter(col("uploads") > 1), HIRE_VALUES, "left"
        )
        .groupBy("upload_id")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(when(is_duplicate, col("count"))).alias("repeated_lines"),
            F.min("first_upload_id").alias("first_upload_id"),
        )
        .filter(col("repeated_lines") > 0)
    )


def misread_upload_names(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """List the quoted names in accepted uploads, which the loader stores with their quotes or truncates at a comma.

    ``intended_name`` is the value a quote-aware CSV parser reads from the same line.
    """
    lines = parse_lines(
        parse_archived_lines(
            read_table(spark, location, UPLOADS).filter(is_routed_to(*KEYED_TABLES))
        )
    )
    text_after_id = array_join(F.slice("fields", 2, col("field_count")), ",")
    intended_name = when(
        col("name").startswith('"'), csv_text.parse_quoted_fields(text_after_id)[0]
    )
    lines = staged(
        lines.select(*TYPED_COLUMNS, intended_name.alias("intended_name")).drop(
            "datetime"
        )
    )
    accepted_ids = (
        validate_uploads(lines, max_lines)
        .filter(col("status") == "loaded")
        .select("upload_id")
    )
    quoted_lines = join_aggregated(
        lines.dropna(subset="intended_name"), accepted_ids, ["upload_id"], "left_semi"
    )
    return quoted_lines.select(
        *LINE_ORDER, "target", col("name").alias("loaded_name"), "intended_name"
    )
