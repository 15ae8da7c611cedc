"""Compute the result of ordered inserts into a table with a unique id, without running them sequentially."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from hirelake.operators.claims import find_first_rejections
from hirelake.operators.keys import first_per_key, taken_ids, with_stored_flag
from hirelake.operators.running import OrderedRows, with_row_number
from hirelake.scratch import staged

BATCH_ORDER = ("batch_id", "row_no")
LINE_ORDER = ("upload_id", "line_no")


def deduplicate_new_rows(
    df: DataFrame,
    stored: DataFrame,
    order_by: Sequence[str],
    key: Sequence[str] = ("id",),
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order, skipping keys that already exist in ``stored``."""
    new_rows = first_per_key(df, key, order_by).join(
        taken_ids(stored, df, key), list(key), "left_anti"
    )
    return new_rows.select(*df.columns)


def with_consecutive_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int
) -> DataFrame:
    """Assign consecutive ids starting at ``last_id + 1``, ordered by ``order_by``, which must be unique."""
    return (
        with_row_number(df, order_by, "_place")
        .withColumn("id", col("_place") + last_id)
        .drop("_place")
    )


def allocate_id_ranges(uploads: DataFrame, last_id: int) -> DataFrame:
    """Return ``(upload_id, line_count, first_id)``, allocating one id per line starting at ``last_id + 1``.

    Lines are already numbered within their file, so only a running sum of the uploads' ``line_count`` is needed.
    """
    line_counts = OrderedRows.of(
        uploads.select("upload_id", "line_count"), ["upload_id"]
    )
    offsets = line_counts.sum_before("earlier_lines", col("line_count")).rows
    return offsets.select(
        "upload_id",
        "line_count",
        (col("earlier_lines") + 1 + last_id).alias("first_id"),
    )


def with_line_ids(lines: DataFrame, id_ranges: DataFrame) -> DataFrame:
    """Return the lines of the uploads in ``id_ranges``, with consecutive ids starting at each upload's ``first_id``."""
    joined = lines.join(id_ranges.select("upload_id", "first_id"), "upload_id")
    return joined.withColumn("id", col("line_no") - 1 + col("first_id")).drop(
        "first_id"
    )


def with_missing_ids_generated(
    df: DataFrame, max_id: int | None, order_by: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Fill null ids by auto-increment (the table's maximum id at insert time plus 1) and flag them as ``generated``.

    ``max_id`` is the largest stored id, or None for an empty table. Each generated id increments the maximum, and an
    explicit id may raise it further. Subtracting the number of ids generated so far reduces this to a running maximum.
    """
    if max_id is None:
        max_id = df.agg(min_by("id", struct(*order_by))).first()[0] or 0
    df = (
        OrderedRows.of(df.withColumn("generated", col("id").isNull()), order_by)
        .sum_before("generated_before", col("generated").cast("int"))
        .max_before("lifted_to", try_subtract("id", "generated_before"))
        .rows
    )
    next_id = greatest("lifted_to", lit(max_id)) + col("generated_before") + 1
    return df.withColumn("id", coalesce("id", next_id)).drop(
        "generated_before", "lifted_to"
    )


def validate_strict_batches(batch_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per batch with its counts of null, duplicate and already existing ids, and its ``status``.

    Batches are applied in ``batch_id`` order. A batch is ``appended`` if all three counts are 0, and ``refused``
    otherwise. Only ids from appended batches can conflict with later batches.
    """
    id_counts = batch_rows.groupBy("batch_id", "id").agg(count("*").alias("rows"))
    id_counts = staged(with_stored_flag(id_counts, stored))

    is_missing = col("id").isNull()
    is_duplicate = ~is_missing & (col("rows") > 1)
    available_id = when(~is_duplicate & ~col("stored"), col("id"))
    claims = id_counts.select(
        col("batch_id").alias("unit"),
        lit(1).alias("position"),
        available_id.alias("id"),
    )
    accepted = claims.join(find_first_rejections(claims, ["id"]), "unit", "left_anti")
    id_owners = accepted.select("id", col("unit").alias("owner"))

    batch_stats = (
        id_counts.join(id_owners, "id", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_missing, col("rows")).otherwise(0)).alias("missing_ids"),
            count_if(is_duplicate).alias("repeated_ids"),
            count_if(col("stored") | (col("owner") < col("batch_id"))).alias(
                "taken_ids"
            ),
        )
    )
    violation_count = col("missing_ids") + col("repeated_ids") + col("taken_ids")
    return batch_stats.withColumn(
        "status", when(violation_count == 0, "appended").otherwise("refused")
    )
