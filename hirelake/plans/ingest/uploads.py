"""Load uploaded CSV files, accepting or rejecting each file as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from hirelake.operators.inserts import (
    LINE_ORDER,
    allocate_id_ranges,
    deduplicate_new_rows,
    with_line_ids,
)
from hirelake.operators.keys import union_all
from hirelake.operators.upload_rules import (
    MAX_LINES,
    TYPED_COLUMNS,
    prune_rejected_lines,
    parse_lines,
    validate_uploads,
)
from hirelake.schemas import (
    HIRE_COLUMNS,
    HIRE_VALUES,
    HIRES,
    KEYED_TABLES,
    RECORD_KEY,
    UPLOADS,
)
from hirelake.scratch import short_lived_stages, staged
from hirelake.session import run_concurrently
from hirelake.sources.keyed import (
    LoadResult,
    split_by_table,
    filter_not_in_ledger,
    read_stored_keys,
)
from hirelake.sources.routing import is_routed_to
from hirelake.sources.uploads import Inbox, parse_archived_lines, read_file_lines
from hirelake.sources.warehouse import Warehouse, open_for_writing

# One row per upload. For hires with generated ids, ``first_id`` traces them back to their source lines.
UPLOAD_STATUS = "upload_status"

# One row per upload processed by the line-by-line quarantine loader.
QUARANTINE_STATUS = "quarantine_status"


def read_pending_upload_lines(
    warehouse: Warehouse, inbox: str | None = None
) -> DataFrame:
    """Read the lines of uploads that may still be pending, from ``inbox`` if given or else the ``uploads`` table.

    Reads are incremental, so a daily load does not reread all earlier files: inbox files with a status are not
    opened, and the table scan starts at the first upload without one.
    """
    if inbox:
        return Inbox(warehouse.spark, inbox).lines(
            partial(_filter_unprocessed, warehouse)
        )
    uploads = warehouse.read(UPLOADS)
    if warehouse.has(UPLOAD_STATUS):
        min_pending_id = (
            _filter_unprocessed(warehouse, uploads.select("upload_id"))
            .agg(F.min("upload_id"))
            .first()[0]
        )
        uploads = uploads.filter(col("upload_id") >= lit(min_pending_id))
    return parse_archived_lines(uploads)


def _filter_unprocessed(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    for ledger_table in (UPLOAD_STATUS, QUARANTINE_STATUS):
        rows = filter_not_in_ledger(rows, warehouse, ledger_table, "upload_id")
    return rows


def load_uploads(
    warehouse: Warehouse,
    lines: DataFrame,
    max_lines: int | None = MAX_LINES,
    keep_ids: bool = False,
    tables: Sequence[str] = KEYED_TABLES,
) -> LoadResult:
    """Validate uploads in full, and commit the valid ones together with a status row for every upload.

    Uploads are logically applied in ``upload_id`` order. A department or job is written only if its id is new.
    Hires get new consecutive ids, so re-uploading a file duplicates its rows; with ``keep_ids`` they keep their
    source ids and are deduplicated like the dimensions. Uploads that already have a status are skipped.

    Pass ``tables`` if ``lines`` target only a subset of the tables.
    """
    pending = _filter_unprocessed(warehouse, prune_rejected_lines(lines, max_lines))
    parsed = staged(parse_lines(pending).select(*TYPED_COLUMNS))
    validation_results = staged(validate_uploads(parsed, max_lines, keep_ids))
    accepted = validation_results.filter(col("status") == "loaded")
    rows = parsed.filter(col("line_no").isNotNull()).drop("field_count")

    steps = []
    if source_id_tables := [table for table in tables if keep_ids or table != HIRES]:
        steps.append(
            partial(
                _prepare_rows_with_source_ids,
                warehouse,
                rows,
                accepted,
                source_id_tables,
            )
        )
    if HIRES in tables and not keep_ids:
        steps.append(
            partial(_prepare_hires_with_generated_ids, warehouse, rows, accepted)
        )
    records, write_stats = map(
        union_all, zip(*run_concurrently(warehouse.spark, *steps))
    )

    status = (
        validation_results.drop("line_count")
        .join(write_stats, "upload_id", "left")
        .fillna({"rows_written": 0})
    )
    warehouse.commit(append={**split_by_table(records, tables), UPLOAD_STATUS: status})
    return LoadResult(warehouse.read(UPLOAD_STATUS).drop("first_id"), records)


def _prepare_rows_with_source_ids(
    warehouse: Warehouse, rows: DataFrame, accepted: DataFrame, tables: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated accepted rows for ``tables`` whose id is new, and their count per upload."""
    candidates = rows.filter(col("target").isin(*tables)).join(
        accepted, "upload_id", "left_semi"
    )
    new_rows = staged(
        deduplicate_new_rows(
            candidates, read_stored_keys(warehouse, tables), LINE_ORDER, RECORD_KEY
        )
    )
    counts = new_rows.groupBy("upload_id").agg(count("*").alias("rows_written"))
    return new_rows, counts.withColumn("first_id", lit(None).cast("long"))


def _prepare_hires_with_generated_ids(
    warehouse: Warehouse, rows: DataFrame, accepted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted hire rows with new consecutive ids, and each upload's row count and first id."""
    is_hire = col("target") == HIRES
    id_ranges = allocate_id_ranges(
        accepted.filter(is_hire), warehouse.largest_id(HIRES) or 0
    )
    return with_line_ids(rows.filter(is_hire), id_ranges), id_ranges.withColumnRenamed(
        "line_count", "rows_written"
    )


def load_hire_uploads(
    warehouse: Warehouse, uploads: DataFrame, max_lines: int | None = MAX_LINES
) -> LoadResult:
    """Load only the hire files from archived uploads, generating new ids."""
    return load_uploads(
        warehouse,
        parse_archived_lines(uploads.filter(is_routed_to(HIRES))),
        max_lines,
        tables=[HIRES],
    )


def read_uploaded_hires(warehouse: Warehouse) -> DataFrame:
    """Read the stored hires whose ids were generated for an upload, with their source upload and line number."""
    id_ranges = warehouse.read(UPLOAD_STATUS).dropna(subset="first_id")
    # Explode in two steps, so that no single row holds all the line numbers of a large file.
    chunks = id_ranges.withColumn(
        "first", explode(sequence(lit(1), "rows_written", lit(MAX_LINES)))
    )
    line_no = explode(
        sequence("first", least(col("first") + MAX_LINES - 1, "rows_written"))
    )
    lines = chunks.hint("rebalance").withColumn("line_no", line_no)
    ids = lines.select(*LINE_ORDER, (col("first_id") + col("line_no") - 1).alias("id"))
    return warehouse.read(HIRES).join(ids, "id")


@short_lived_stages()
def ingest_file(
    spark: SparkSession,
    location: str,
    file: str,
    upload_id: int,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
    keep_ids: bool = False,
) -> DataFrame:
    """Atomically load one CSV file, such as ``jobs.csv``, and return its status.

    Each ``upload_id`` is loaded only once, so the call is idempotent. Use a new ``upload_id`` for each new file.
    """
    lines = read_file_lines(spark, file, upload_id)
    result = load_uploads(
        open_for_writing(spark, location, output), lines, max_lines, keep_ids
    )
    return result.status.filter(col("upload_id") == upload_id)


@short_lived_stages()
def ingest_inbox(
    spark: SparkSession,
    location: str,
    inbox: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
    keep_ids: bool = False,
) -> DataFrame:
    """Atomically load each CSV file in an inbox folder, and return every file's status.

    The files are named ``<upload id>_<file name>``, such as ``17_jobs.csv``.
    """
    warehouse = open_for_writing(spark, location, output)
    return load_uploads(
        warehouse, read_pending_upload_lines(warehouse, inbox), max_lines, keep_ids
    ).status


@short_lived_stages()
def ingest_upload_archive(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
) -> DataFrame:
    """Load the files archived in the ``uploads`` table and return every file's status.

    For many small files this is much cheaper than an inbox, as there is nothing to list or open.
    """
    warehouse = open_for_writing(spark, location, output)
    return load_uploads(
        warehouse, read_pending_upload_lines(warehouse), max_lines
    ).status


@short_lived_stages()
def append_generated_ids(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
) -> DataFrame:
    """Append uploaded hires with new consecutive ids, and return them with their source upload and line number.

    The hires are read back using the ledger, so a rerun returns the same result.
    """
    warehouse = open_for_writing(spark, location, output)
    load_hire_uploads(warehouse, warehouse.read(UPLOADS), max_lines)
    return read_uploaded_hires(warehouse).select("id", *LINE_ORDER, *HIRE_VALUES)


def append_skip_existing(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
) -> DataFrame:
    """Load uploads with their source ids, so that a re-upload adds no duplicates, and return the new records."""
    warehouse = open_for_writing(spark, location, output)
    result = load_uploads(
        warehouse, read_pending_upload_lines(warehouse), max_lines, keep_ids=True
    )
    return result.records.select("target", *HIRE_COLUMNS, *LINE_ORDER)
