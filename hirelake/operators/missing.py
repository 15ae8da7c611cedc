"""Find, count and fill missing values in any table. Both nulls and empty strings count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from hirelake.functions.text import is_missing

# Default values for missing fields in a hire record.
HIRE_DEFAULTS = {
    "name": "Unknown",
    "datetime": "2020-12-31",
    "department_id": 0,
    "job_id": 0,
}


def _text_columns(rows: DataFrame) -> list[str]:
    return [column for column, dtype in rows.dtypes if dtype == "string"]


def _rows_matching(
    rows: DataFrame, conditions: Mapping[str, Column], output_column: str
) -> DataFrame:
    matched = array_compact(
        array(*[when(condition, column) for column, condition in conditions.items()])
    )
    return rows.filter(reduce(or_, conditions.values(), lit(False))).withColumn(
        output_column, matched.cast("array<string>")
    )


def holding_nulls(rows: DataFrame) -> DataFrame:
    """Return rows that contain a null, listing the affected columns in ``null_columns``."""
    return _rows_matching(
        rows, {column: col(column).isNull() for column in rows.columns}, "null_columns"
    )


def holding_empties(rows: DataFrame) -> DataFrame:
    """Return rows that contain an empty string, listing the affected columns in ``empty_columns``.

    Whitespace-only strings do not count as empty.
    """
    return _rows_matching(
        rows,
        {column: col(column) == "" for column in _text_columns(rows)},
        "empty_columns",
    )


def nullify_empties(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return rows.withColumns(
        {column: nullif(column, lit("")) for column in _text_columns(rows)}
    )


def is_any_missing(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` is null or an empty string."""
    string_columns = _text_columns(rows)
    return reduce(
        or_,
        [
            is_missing(col(name)) if name in string_columns else col(name).isNull()
            for name in columns
        ],
    )


def select_complete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, dropping rows where any of them is missing."""
    return rows.filter(~is_any_missing(rows, columns)).select(*columns)


def fill_missing(
    rows: DataFrame, defaults: Mapping[str, str | int] = HIRE_DEFAULTS
) -> DataFrame:
    """Replace nulls and empty strings with each column's default. Columns without a default are unchanged."""
    filled = {
        name: when(is_any_missing(rows, [name]), value).otherwise(col(name))
        for name, value in defaults.items()
    }
    return rows.withColumns(filled)


def missing_value_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its row, null and empty-string counts, in a single scan."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_count"),
            (
                count_if(col(column) == "")
                if dtype == "string"
                else lit(0).cast("long")
            ).alias("empty_count"),
        )
        for column, dtype in rows.dtypes
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def require_no_missing_values(rows: DataFrame) -> None:
    """Raise a ValueError naming the affected columns if any value is null or an empty string."""
    incomplete_columns = (
        missing_value_profile(rows)
        .filter(col("null_count") + col("empty_count") > 0)
        .collect()
    )
    if incomplete_columns:
        raise ValueError(
            "Values are still missing in "
            + ", ".join(row.column_name for row in incomplete_columns)
        )
