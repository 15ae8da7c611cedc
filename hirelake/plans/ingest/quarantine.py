"""Load hire uploads line by line, for sources whose files exceed the line limit or often contain invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, count, count_if, lit, when

from hirelake.operators.inserts import LINE_ORDER, allocate_id_ranges, with_line_ids
from hirelake.operators.upload_rules import (
    has_invalid_key,
    is_header,
    has_too_few_fields,
    parse_lines,
)
from hirelake.plans.ingest.uploads import QUARANTINE_STATUS, UPLOAD_STATUS
from hirelake.schemas import HIRE_COLUMNS, HIRE_VALUES, HIRES
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.keyed import filter_not_in_ledger
from hirelake.sources.routing import is_routed_to
from hirelake.sources.uploads import Inbox
from hirelake.sources.warehouse import Warehouse, open_for_writing

QUARANTINED_LINES = "quarantined_lines"

_LINE_KINDS = ("blank", "header", "short", "bad_key", "loaded")
_QUARANTINED_KINDS = ("short", "bad_key")


@short_lived_stages()
def load_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the valid lines of hire uploads, quarantine the invalid ones, and count each upload's lines by kind.

    Blank lines and headers are dropped. Lines with too few fields or an invalid key go to ``quarantined_lines``
    with their text. Ids are generated from line numbers, so skipped lines leave gaps. Uploads already loaded
    by the whole-file loader are excluded, so this can be used to retry the ones it rejected.
    """
    classified_lines = staged(
        _classify_lines(_filter_pending_uploads(warehouse, lines))
    )
    line_counts = staged(
        classified_lines.groupBy("upload_id").agg(
            count("line_no").alias("line_count"),
            *[
                count_if(col("kind") == kind).alias(f"{kind}_lines")
                for kind in _LINE_KINDS
            ],
        )
    )
    id_ranges = allocate_id_ranges(line_counts, warehouse.largest_id(HIRES) or 0)
    hires = with_line_ids(classified_lines.filter(col("kind") == "loaded"), id_ranges)
    quarantined = classified_lines.filter(col("kind").isin(*_QUARANTINED_KINDS))
    warehouse.commit(
        append={
            HIRES: hires.select(*HIRE_COLUMNS),
            QUARANTINED_LINES: quarantined.select(
                *LINE_ORDER, "text", col("kind").alias("reason")
            ),
            QUARANTINE_STATUS: line_counts.drop("line_count"),
        }
    )
    return warehouse.read(QUARANTINE_STATUS)


def _filter_pending_uploads(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    pending = filter_not_in_ledger(
        rows.filter(is_routed_to(HIRES)), warehouse, QUARANTINE_STATUS, "upload_id"
    )
    if not warehouse.has(UPLOAD_STATUS):
        return pending
    return pending.join(
        warehouse.read(UPLOAD_STATUS).filter(col("status") == "loaded"),
        "upload_id",
        "left_anti",
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    kind = (
        when(col("fields") == array(lit("")), "blank")
        .when(is_header(), "header")
        .when(has_too_few_fields(), "short")
        .when(has_invalid_key(), "bad_key")
        .when(col("line_no").isNotNull(), "loaded")
    )
    text = when(col("kind").isin(*_QUARANTINED_KINDS), array_join("fields", ","))
    return (
        parse_lines(lines)
        .withColumn("kind", kind)
        .select(*LINE_ORDER, "kind", text.alias("text"), *HIRE_VALUES)
    )


def quarantine_inbox(
    spark: SparkSession, location: str, inbox: str, output: str | None = None
) -> DataFrame:
    """Load an inbox's hire files line by line with no line limit, quarantining invalid lines."""
    inbox_files = Inbox(spark, inbox)
    warehouse = open_for_writing(spark, location, output)
    return load_with_quarantine(
        warehouse,
        inbox_files.lines(lambda uploads: _filter_pending_uploads(warehouse, uploads)),
    )
