"""Load each drop folder file up to its first invalid record, preserving source ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hirelake.operators.folder_rules import (
    TYPED_COLUMNS,
    summarize_file_outcomes,
    find_first_errors,
    parse_records,
    filter_valid_records,
    records_before_first_error,
)
from hirelake.operators.inserts import deduplicate_new_rows
from hirelake.operators.keys import last_per_key
from hirelake.schemas import FOLDER_FILES, HIRE_COLUMNS, HIRES, KEYED_TABLES, RECORD_KEY
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.csv_files import CsvFiles
from hirelake.sources.drop_folders import (
    FileFilter,
    parse_archived_records,
    every_file,
    read_folder_records,
)
from hirelake.sources.keyed import (
    split_by_table,
    filter_not_in_ledger,
    read_stored_keys,
)
from hirelake.sources.listing import list_folders
from hirelake.sources.routing import is_routed_to
from hirelake.sources.warehouse import Warehouse, open_for_writing

# One row per loaded file version; the highest ``load_no`` marks the latest.
FOLDER_STATUS = "folder_status"

# Returns the records of the files selected by a filter, without reading any other files.
Reader = Callable[[FileFilter], DataFrame]

_OUTCOME_COLUMNS = ("target", "status", "rule", "record_no", "rows_written")
_HIRE_LINEAGE_COLUMNS = (*HIRE_COLUMNS, "file.file_id", "record_no")


def _parse_and_stage(records: DataFrame) -> DataFrame:
    """Parse and stage raw records, so that validation and the write use identical input."""
    return staged(parse_records(records).select(*TYPED_COLUMNS))


def make_archive_reader(
    warehouse: Warehouse, tables: Sequence[str] | None = None
) -> Reader:
    """Create a reader for the ``folder_files`` table, optionally limited to files routed to ``tables``."""
    files = warehouse.read(FOLDER_FILES)
    return lambda file_filter: parse_archived_records(
        files.filter(is_routed_to(*tables)) if tables else files, pick=file_filter
    )


def make_folder_reader(spark: SparkSession, folders: Sequence[str]) -> Reader:
    """Create a reader for the files in ``folders`` (paths or globs). Listing is eager and non-recursive."""
    files = CsvFiles(list_folders(spark, folders))
    return lambda file_filter: read_folder_records(files, file_filter)


@short_lived_stages()
def load_folder_files(
    warehouse: Warehouse, read: Reader, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Commit each file's records up to its first error, plus a status row, and return every file's latest status.

    Files are logically applied in order of folder and name. A file that already has a status is reread only if it has
    changed. Pass ``tables`` if the files target only a subset of the tables.
    """
    is_first_load = not warehouse.has(FOLDER_STATUS)
    parsed = _parse_and_stage(
        read(
            lambda files: filter_not_in_ledger(files, warehouse, FOLDER_STATUS, "file")
        )
    )
    first_errors = find_first_errors(parsed, read_stored_keys(warehouse, tables))
    status = summarize_file_outcomes(parsed, first_errors).withColumn(
        "load_no", lit(warehouse.version + 1)
    )
    warehouse.commit(
        append={
            **split_by_table(records_before_first_error(parsed, first_errors), tables),
            FOLDER_STATUS: status,
        }
    )
    ledger = warehouse.read(FOLDER_STATUS).withColumn(
        "path", col("file").dropFields("stamp")
    )
    return (
        ledger if is_first_load else last_per_key(ledger, ["path"], ["load_no"])
    ).drop("path")


def resume_folder_files(
    warehouse: Warehouse, read: Reader, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Reprocess ``stopped`` files, appending the first valid record for each id that is not yet stored.

    Pending files go through the regular load first. Returns the recovered records.
    """
    stopped_files = (
        load_folder_files(warehouse, read, tables)
        .filter(col("status") == "stopped")
        .select("file")
    )
    valid_records = filter_valid_records(
        _parse_and_stage(
            read(lambda files: files.join(stopped_files, "file", "left_semi"))
        )
    )
    recovered = staged(
        deduplicate_new_rows(
            valid_records,
            read_stored_keys(warehouse, tables),
            ("file", "record_no"),
            RECORD_KEY,
        )
    )
    warehouse.commit(append=split_by_table(recovered, tables))
    return recovered


def ingest_drop_folders(
    spark: SparkSession,
    location: str,
    folders: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Load each CSV file in the drop folders up to its first error, and report where each load stopped.

    ``folders`` are paths or globs. A missing folder is an error, but a folder without CSV files is not. Later runs open
    only new files and those whose size or modification time changed, so a stopped file can be fixed in place. Remove
    the already loaded records when fixing it, as their ids are now stored. ``load_no`` increases with each run.
    """
    read = make_folder_reader(spark, folders)
    status = load_folder_files(open_for_writing(spark, location, output), read)
    return status.select("file.folder", "file.file_name", *_OUTCOME_COLUMNS, "load_no")


def resume_drop_folders(
    spark: SparkSession,
    location: str,
    folders: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Recover valid drop folder records that follow an error and were not loaded from another file."""
    read = make_folder_reader(spark, folders)
    recovered = resume_folder_files(open_for_writing(spark, location, output), read)
    return recovered.select("target", *HIRE_COLUMNS, "file.folder", "record_no")


def ingest_folder_archive(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the files archived in the ``folder_files`` table and report where each load stopped."""
    warehouse = open_for_writing(spark, location, output)
    return load_folder_files(warehouse, make_archive_reader(warehouse)).select(
        "file.file_id", *_OUTCOME_COLUMNS
    )


def keep_until_first_error(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the hire files in ``folder_files`` and return the loaded hires, including incomplete ones.

    The loaded hires are identified from the ledger, so a rerun returns the same result.
    """
    warehouse = open_for_writing(spark, location, output)
    read = make_archive_reader(warehouse, [HIRES])
    status = load_folder_files(warehouse, read, [HIRES])
    first_errors = status.filter(col("status") == "stopped").select(
        "file", col("record_no").alias("stopped_at")
    )
    return records_before_first_error(
        parse_records(read(every_file)), first_errors
    ).select(*_HIRE_LINEAGE_COLUMNS)


def folder_resume(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Recover valid hires in ``folder_files`` that follow an error and were not loaded from another file."""
    warehouse = open_for_writing(spark, location, output)
    return resume_folder_files(
        warehouse, make_archive_reader(warehouse, [HIRES]), [HIRES]
    ).select(*_HIRE_LINEAGE_COLUMNS)
