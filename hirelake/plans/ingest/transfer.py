"""Transfer the keyed tables to another installation as drop folders, and reconcile the result with the source.

The CSV round trip does not distinguish null from empty strings or preserve line endings. Null strings become empty and
carriage returns become line feeds; all other values are preserved, and a second round trip changes nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from hirelake.functions.csv_text import format_record
from hirelake.operators.keys import union_all
from hirelake.plans.ingest.folders import ingest_drop_folders
from hirelake.plans.lookups.tables import table_scan
from hirelake.schemas import HIRE_VALUES, KEYED_TABLES
from hirelake.scratch import staged, create_temp_folder
from hirelake.session import run_concurrently
from hirelake.sources.storage import Folder, create_empty_folder, escape_glob
from hirelake.sources.task_files import TaskFileSystems
from hirelake.sources.warehouse import Warehouse

# Holds the row count and is written last, so that a restore can detect a partial export.
_ROW_COUNT_FILE = "_ROWS"


class TransferError(RuntimeError):
    """The transfer has missing or extra rows."""


def export_tables(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Export the three tables as headerless CSV files in drop folders under an empty folder, and list the files.

    Each task writes its partition to a separate drop folder, which avoids a shuffle.
    """
    warehouse, folder = Warehouse(spark, location), create_empty_folder(spark, folder)
    exports = [
        partial(_export_csv, warehouse.read(table), folder, f"{table}.csv")
        for table in KEYED_TABLES
    ]
    files = union_all(run_concurrently(spark, *exports))
    Folder(spark, folder).publish_text(
        _ROW_COUNT_FILE, str(files.agg(F.sum("records")).first()[0] or 0)
    )
    return files


def restore_tables(
    spark: SparkSession, location: str, folder: str, output: str | None = None
) -> DataFrame:
    """Load an export with its source ids into tables that do not yet contain them, and return each file's status.

    Raises ``TransferError`` if the export is incomplete or the restored and exported row counts differ.
    """
    export = Folder(spark, folder)
    if not export.exists(_ROW_COUNT_FILE):
        raise TransferError(f"{export.path} holds no finished export")
    exported_count = int(export.read_text(_ROW_COUNT_FILE))
    status = ingest_drop_folders(
        spark,
        location,
        [escape_glob(export.path) + "/*" * bool(exported_count)],
        output,
    )
    status = status.filter(col("folder").startswith(f"{export.path}/"))
    if (
        restored_count := status.agg(F.sum("rows_written")).first()[0] or 0
    ) != exported_count:
        raise TransferError(
            f"{restored_count} of {exported_count} rows were restored; the table folder_status tells why"
        )
    return status


def compare_tables(spark: SparkSession, location: str, restored: str) -> DataFrame:
    """Return the rows at ``restored`` with a ``changed`` flag, or raise ``TransferError`` on a missing or extra id."""
    join_keys = ["table_name", "id"]
    values = struct(*HIRE_VALUES)
    source = table_scan(spark, location).select(*join_keys, values.alias("before"))
    joined = (
        table_scan(spark, restored)
        .select(*join_keys, values.alias("after"))
        .join(source, join_keys, "full")
    )
    compared = staged(
        joined.select(
            *join_keys, "after.*", (col("before") != col("after")).alias("changed")
        )
    )
    if unmatched := compared.filter(col("changed").isNull()).first():
        raise TransferError(
            f"Only one side has the id {unmatched.id} in {unmatched.table_name}"
        )
    return compared


def export_and_restore(
    spark: SparkSession,
    location: str,
    folder: str | None = None,
    restored: str | None = None,
) -> DataFrame:
    """Export the tables to ``folder``, restore them at ``restored``, and compare every row.

    Each path defaults to a temporary folder that is deleted when Spark exits, which allows a dry run.
    """
    folder = folder or create_temp_folder(spark, "export")
    restored = restored or create_temp_folder(spark, "restored")
    export_tables(spark, location, folder)
    restore_tables(spark, restored, folder, output=restored)
    return compare_tables(spark, location, restored)


def _export_csv(rows: DataFrame, folder: str, file_name: str) -> DataFrame:
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/{TaskContext.get().partitionId():07d}/{file_name}"
        record_count = 0
        with TaskFileSystems().publish(path) as file:
            for batch in itertools.chain([first_batch], batches):
                file.write(b"".join(batch["line"].to_pylist()))
                record_count += len(batch)
        yield pa.record_batch({"path": [path], "records": [record_count]})

    line = concat(format_record(*map(col, rows.columns)), lit("\n")).cast("binary")
    return staged(
        rows.select(line.alias("line")).mapInArrow(
            write_partition, "path string, records long"
        )
    )
