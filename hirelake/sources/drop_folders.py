"""Read drop folder files as numbered CSV records, from either the folders or the archive table.

Both readers return ``(file, target, record_no, fields)``. ``file`` is a struct of ``folder``, ``file_name``,
``file_id`` and ``stamp``; it identifies one version of a file and sorts in load order. Only archived files have a
``file_id``. ``stamp`` is a hash of the content for archived files, and of the size and modification time otherwise.

Every file has at least one row: rows with a null ``record_no`` are placeholders, so that files that are empty or
have no target table can be reported. ``pick`` filters rows with a ``file`` column down to the files to read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from hirelake.functions import csv_text
from hirelake.functions.evaluation import evaluate_once
from hirelake.sources.csv_files import WHOLE_FILE_LIMIT, CsvFiles
from hirelake.sources.listing import list_folders
from hirelake.sources.routing import expected_file_names, resolve_target_table

FILE_FIELDS = ("folder", "file_name", "file_id", "stamp")

FileFilter = Callable[[DataFrame], DataFrame]

# Archived files larger than this are parsed across multiple tasks.
REPARTITION_THRESHOLD_BYTES = 2 * 1024 * 1024


def every_file(files: DataFrame) -> DataFrame:
    """Return all files unchanged. This is the default ``pick`` filter."""
    return files


def _with_file_struct(df: DataFrame) -> DataFrame:
    df = (
        df
        if "file_id" in df.columns
        else df.withColumn("file_id", lit(None).cast("long"))
    )
    return df.withColumn("file", struct(*FILE_FIELDS))


def _parse_records(raw_records: DataFrame) -> DataFrame:
    return (
        _with_file_struct(raw_records)
        .withColumn("fields", evaluate_once(csv_text.parse_quoted_fields(col("text"))))
        .select(
            "file",
            resolve_target_table(col("file_name")).alias("target"),
            col("number").alias("record_no"),
            "fields",
        )
    )


def parse_archived_records(
    folder_files: DataFrame,
    repartition_threshold: int = REPARTITION_THRESHOLD_BYTES,
    pick: FileFilter = every_file,
) -> DataFrame:
    """Parse the records of archived files, each stored as one row with its full ``content``.

    The task that reads a file splits it into records. Parsing their fields is far more expensive, so the
    records of large files are repartitioned first. Small files need no shuffle.
    """
    files = pick(
        _with_file_struct(folder_files.withColumn("stamp", xxhash64("content")))
    )
    record_texts = when(
        resolve_target_table(col("file_name")).isNotNull(),
        csv_text.records(col("content")),
    )
    records = posexplode_outer(record_texts).alias("index", "text")
    is_large = octet_length("content") > repartition_threshold
    small_file_records, large_file_records = (
        files.filter(size_filter).select(*FILE_FIELDS, records)
        for size_filter in (~is_large, is_large)
    )
    raw_records = small_file_records.unionByName(large_file_records.hint("rebalance"))
    return _parse_records(
        raw_records.withColumn("number", col("index").cast("long") + 1)
    )


def read_folder_records(files: CsvFiles, pick: FileFilter = every_file) -> DataFrame:
    """Read the records of the listed files. Files with no target table are not opened."""
    selected_files = files.narrowed(lambda listing: pick(_with_file_struct(listing)))
    return _parse_records(
        selected_files.records(col("file_name").isin(*expected_file_names()))
    )


def scan_drop_folders(
    spark: SparkSession,
    folders: Sequence[str],
    whole_file_limit: int = WHOLE_FILE_LIMIT,
) -> DataFrame:
    """Read drop folders into raw numbered records with their target table, using quote-aware parsing."""
    records = read_folder_records(
        CsvFiles(list_folders(spark, folders), whole_file_limit)
    )
    return records.filter(col("record_no").isNotNull()).select(
        "file.folder", "target", "record_no", "fields"
    )
