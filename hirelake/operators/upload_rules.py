"""Validation rules for uploaded files, applied to their numbered lines.

In order of precedence: ``empty_file``, ``line_limit``, ``header`` (line 1 does not start with an
integer), and for files with a target table, ``field_count`` (too few fields; extra fields are
ignored) and ``not_integer`` (a non-integer key). The key of a department or job is its id. The keys
of a hire are its department and job ids, as its own id is normally discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from hirelake.functions.text import integer
from hirelake.operators.keys import join_aggregated
from hirelake.schemas import HIRE_COLUMNS, HIRES
from hirelake.scratch import staged
from hirelake.sources.routing import (
    field,
    is_routed_to,
    expected_field_count,
    resolve_target_table,
)
from hirelake.sources.uploads import parse_archived_lines

# Default maximum number of lines per upload. Jobs accept a different limit, or None for no limit.
MAX_LINES = 1_000

RULES = ("empty_file", "line_limit", "header", "field_count", "not_integer")
TYPED_COLUMNS = ("upload_id", "target", "line_no", "field_count", *HIRE_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``target``, ``field_count`` and a named column per field. Non-integer keys become null."""
    is_hire = col("target") == HIRES
    return lines.withColumn(
        "target", resolve_target_table(col("file_name"))
    ).withColumns(
        {
            "field_count": array_size("fields"),
            "id": integer(field(1)),
            "name": field(2),
            "datetime": when(is_hire, field(3)),
            "department_id": when(is_hire, integer(field(4))),
            "job_id": when(is_hire, integer(field(5))),
        }
    )


def is_header() -> Column:
    """Return whether a parsed line is treated as a header."""
    return (col("line_no") == 1) & col("id").isNull()


def has_too_few_fields() -> Column:
    """Return whether a parsed line has fewer fields than its target table has columns."""
    return col("field_count") < expected_field_count(col("target"))


def _invalid_key_conditions(keep_ids: bool) -> dict[int, Column]:
    """Map each key's field number to a condition that flags non-integer values on lines with enough fields."""
    is_hire = col("target") == HIRES
    conditions = {
        1: (~is_hire | lit(keep_ids)) & col("id").isNull(),
        4: is_hire & col("department_id").isNull(),
        5: is_hire & col("job_id").isNull(),
    }
    has_enough_fields = ~has_too_few_fields()
    return {
        field_no: has_enough_fields & condition
        for field_no, condition in conditions.items()
    }


def has_invalid_key(keep_ids: bool = False) -> Column:
    """Return whether a parsed line has a non-integer key. With ``keep_ids``, a hire's own id is also checked."""
    return greatest(*_invalid_key_conditions(keep_ids).values())


def _size_rule(line_count: Column, max_lines: int | None) -> Column:
    rule = when(line_count == 0, "empty_file")
    return (
        rule if max_lines is None else rule.when(line_count > max_lines, "line_limit")
    )


def prune_rejected_lines(
    lines: DataFrame, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """Reduce files that are too long or have no target table to their first and last line, which validation needs."""
    line_no = col("line_no")
    line_count = col("line_count")
    can_load = (
        resolve_target_table(col("file_name")).isNotNull()
        & _size_rule(line_count, max_lines).isNull()
    )
    return lines.filter(can_load | coalesce(line_no.isin(1, line_count), lit(True)))


def validate_uploads(
    parsed_lines: DataFrame, max_lines: int | None = MAX_LINES, keep_ids: bool = False
) -> DataFrame:
    """Validate the parsed lines and return one row per upload.

    Each row has ``target``, ``line_count``, ``status``, and the first violated ``rule`` with its ``line_no``.
    The status is ``rejected`` if a rule is violated, ``skipped`` if there is no target, and otherwise ``loaded``.
    """
    conditions = {
        "header": is_header(),
        "field_count": has_too_few_fields(),
        "not_integer": has_invalid_key(keep_ids),
    }
    upload_stats = parsed_lines.groupBy("upload_id", "target").agg(
        coalesce(F.max("line_no"), lit(0)).alias("line_count"),
        *[
            F.min(when(condition, col("line_no"))).alias(rule)
            for rule, condition in conditions.items()
        ],
    )
    size_rule = _size_rule(col("line_count"), max_lines)
    rule = coalesce(
        size_rule, *[when(col(name).isNotNull(), name) for name in conditions]
    )
    status = (
        when(rule.isNotNull(), "rejected")
        .when(col("target").isNull(), "skipped")
        .otherwise("loaded")
    )
    line_no = when(size_rule.isNull(), coalesce(*conditions))
    return upload_stats.select(
        "upload_id",
        "target",
        "line_count",
        status.alias("status"),
        rule.alias("rule"),
        line_no.alias("line_no"),
    )


def get_valid_lines(
    uploads: DataFrame, *tables: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """Return the parsed lines of archived uploads that target one of ``tables`` and pass validation."""
    lines = prune_rejected_lines(
        parse_archived_lines(uploads.filter(is_routed_to(*tables))), max_lines
    )
    parsed_lines = staged(parse_lines(lines).select(*TYPED_COLUMNS))
    valid_uploads = (
        validate_uploads(parsed_lines, max_lines)
        .filter(col("status") == "loaded")
        .select("upload_id")
    )
    return join_aggregated(parsed_lines, valid_uploads, ["upload_id"], "left_semi")


def find_violations(lines: DataFrame, max_lines: int | None = MAX_LINES) -> DataFrame:
    """Return every rule violation in the archived lines, with the offending value or count as ``detail``.

    An empty or oversized upload is reported once, as line 0. No shuffle is required.
    """

    def build_check(
        failed: Column, field_no: int, rule: str | Column, detail: Column
    ) -> Column:
        return struct(
            failed.alias("broken"),
            lit(field_no).alias("field_no"),
            lit(rule).alias("rule"),
            detail.alias("detail"),
        )

    size_rule = _size_rule(col("line_count"), max_lines)
    is_first_row = coalesce("line_no", lit(1)) == 1
    checks = [
        build_check(
            is_first_row & size_rule.isNotNull(),
            0,
            size_rule,
            col("line_count").cast("string"),
        ),
        build_check(is_header(), 1, "header", field(1)),
        build_check(
            has_too_few_fields(), 0, "field_count", col("field_count").cast("string")
        ),
        *[
            build_check(failed, field_no, "not_integer", field(field_no))
            for field_no, failed in _invalid_key_conditions(keep_ids=False).items()
        ],
    ]
    results = parse_lines(lines).select(
        "upload_id", "line_no", posexplode(array(*checks)).alias("check", "found")
    )
    line_no = when(col("check") == 0, 0).otherwise(col("line_no")).alias("line_no")
    return (
        results.filter("found.broken")
        .select("upload_id", line_no, "found.*")
        .drop("broken")
    )
