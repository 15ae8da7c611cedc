"""Validation rules for the numbered records of a drop-folder file. Loading stops at the first violation.

In order of precedence: ``field_count`` (a hire needs exactly five fields, other records at least two),
``not_integer`` (the id) and ``duplicate_id``. Hires are parsed leniently: ``7.0`` is read as 7, and a
non-numeric department or job id becomes null without stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, when

from hirelake.functions.text import integer, loose_integer
from hirelake.operators.claims import find_first_rejections
from hirelake.operators.keys import join_aggregated, with_stored_flag
from hirelake.schemas import HIRE_COLUMNS, HIRES, RECORD_KEY
from hirelake.scratch import staged
from hirelake.sources.routing import field, expected_field_count

TYPED_COLUMNS = ("file", "target", "record_no", "fault", *HIRE_COLUMNS)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the fields into typed columns and set ``fault`` to the record-level rule violated, if any.

    ``id`` is non-null exactly for the records without a ``fault``.
    """
    is_hire = col("target") == HIRES
    field_count = array_size("fields")
    expected_count = expected_field_count(col("target"))
    has_valid_count = when(is_hire, field_count == expected_count).otherwise(
        field_count >= expected_count
    )
    parsed = records.withColumns(
        {
            "id": when(
                has_valid_count,
                when(is_hire, loose_integer(field(1))).otherwise(integer(field(1))),
            ),
            "name": field(2),
            "datetime": when(is_hire, field(3)),
            "department_id": when(is_hire, loose_integer(field(4))),
            "job_id": when(is_hire, loose_integer(field(5))),
        }
    )
    return parsed.withColumn(
        "fault",
        when(~has_valid_count, "field_count").when(
            has_valid_count & col("id").isNull(), "not_integer"
        ),
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Keep the records that pass record-level validation. Duplicate ids are not checked."""
    return parsed.filter(col("id").isNotNull())


def find_first_errors(parsed: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return ``(file, stopped_at)`` with the number of the first invalid record, for each file that has one.

    Files are treated as loaded sequentially, so an id is a duplicate if it is already stored or an earlier
    record would have written it. ``parsed`` is read several times, so pass a staged DataFrame.
    """
    claims = parsed.select(
        col("file").alias("unit"), col("record_no").alias("position"), *RECORD_KEY
    )
    return find_first_rejections(
        claims.dropna(subset="position"), RECORD_KEY, stored_keys
    ).toDF("file", "stopped_at")


def records_before_first_error(parsed: DataFrame, first_errors: DataFrame) -> DataFrame:
    """Return the records before each file's first error. They are not shuffled as long as few files have errors."""
    joined = filter_valid_records(parsed).join(first_errors, "file", "left")
    return joined.filter(
        col("stopped_at").isNull() | (col("record_no") < col("stopped_at"))
    ).drop("stopped_at")


def summarize_file_outcomes(parsed: DataFrame, first_errors: DataFrame) -> DataFrame:
    """Return one row per file: ``status``, the ``rule`` and ``record_no`` of its first error, and ``rows_written``."""
    record_rules = ("field_count", "not_integer")
    stopped_at = col("stopped_at")
    file_stats = parsed.groupBy("file", "target").agg(
        count("record_no").alias("records"),
        *[
            F.min(when(col("fault") == rule, col("record_no"))).alias(rule)
            for rule in record_rules
        ],
    )
    rule_matches = [when(col(rule) == stopped_at, rule) for rule in record_rules]
    status = (
        when(col("target").isNull(), "skipped")
        .when(stopped_at.isNull(), "loaded")
        .otherwise("stopped")
    )
    return file_stats.join(first_errors, "file", "left").select(
        "file",
        "target",
        status.alias("status"),
        coalesce(*rule_matches, when(stopped_at.isNotNull(), "duplicate_id")).alias(
            "rule"
        ),
        stopped_at.alias("record_no"),
        coalesce(stopped_at - 1, "records").alias("rows_written"),
    )


def find_violations(records: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return ``(file, record_no, rule, detail)`` for every violation, validating each file independently.

    Covers the rules that stop a load, with duplicates split into ``stored_id`` and ``repeated_id``,
    as well as the department and job ids that a load would coerce to null.
    """

    def malformed_foreign_key(column: str, field_no: int) -> Column:
        is_malformed = (
            (col("target") == HIRES) & col(column).isNull() & (field(field_no) != "")
        )
        return when(
            is_malformed & ~col("fault").eqNullSafe("field_count"), field(field_no)
        )

    validated = staged(
        parse_records(records.filter(col("record_no").isNotNull())).select(
            "file",
            "record_no",
            *RECORD_KEY,
            field(1).alias("id_text"),
            when(
                col("fault") == "field_count", array_size("fields").cast("string")
            ).alias("field_count"),
            when(col("fault") == "not_integer", field(1)).alias("not_integer"),
            malformed_foreign_key("department_id", 4).alias("bad_department_id"),
            malformed_foreign_key("job_id", 5).alias("bad_job_id"),
        )
    )
    id_counts = (
        filter_valid_records(validated)
        .groupBy("file", "id")
        .agg(F.min("record_no").alias("first_use"), count("*").alias("uses"))
    )
    flagged = with_stored_flag(validated, stored_keys, RECORD_KEY)
    flagged = join_aggregated(
        flagged, id_counts.filter(col("uses") > 1), ["file", "id"], "left"
    )
    details = flagged.withColumns(
        {
            "stored_id": when(col("stored"), col("id_text")),
            "repeated_id": when(col("record_no") > col("first_use"), col("id_text")),
        }
    )
    rules = [
        "field_count",
        "not_integer",
        "stored_id",
        "repeated_id",
        "bad_department_id",
        "bad_job_id",
    ]
    return details.unpivot(["file", "record_no"], rules, "rule", "detail").filter(
        col("detail").isNotNull()
    )
