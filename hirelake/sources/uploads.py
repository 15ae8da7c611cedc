"""Read CSV uploads as numbered lines from a single file, an inbox folder or the archive table.

The output schema is ``(upload_id, file_name, line_no, fields, line_count)``. ``line_count`` is null for files split
across tasks. Every upload produces at least one row: rows with a null ``line_no`` are file-level placeholders that
allow empty files to be reported.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    lit,
    posexplode_outer,
    regexp_extract,
)

from hirelake.functions import csv_text
from hirelake.functions.evaluation import evaluate_once
from hirelake.sources.csv_files import WHOLE_FILE_LIMIT, CsvFiles
from hirelake.sources.listing import FileListing, list_folders
from hirelake.sources.storage import Folder

_INBOX_NAME = r"(?s)\A(-?[0-9]+)_(.*)"


def _split_line_fields(lines_df: DataFrame) -> DataFrame:
    parsed_df = lines_df.withColumn(
        "fields", evaluate_once(csv_text.split_plain_fields(col("text")))
    )
    return parsed_df.selectExpr(
        "upload_id", "file_name", "number AS line_no", "fields", "total AS line_count"
    )


def parse_archived_lines(uploads: DataFrame) -> DataFrame:
    """Parse the ``content`` column of each archived upload into numbered lines, without a shuffle."""
    files = uploads.select(
        "upload_id",
        "file_name",
        evaluate_once(csv_text.lines(col("content"))).alias("lines"),
    )
    files_with_counts = files.withColumn("total", array_size("lines").cast("long"))
    lines_df = files_with_counts.select(
        "*", posexplode_outer("lines").alias("index", "text")
    )
    return _split_line_fields(
        lines_df.withColumn("number", col("index").cast("long") + 1)
    )


def count_archived_lines(uploads: DataFrame) -> DataFrame:
    """Return ``(upload_id, file_name, line_count)`` for archived uploads without parsing their fields."""
    line_count = array_size(csv_text.lines(col("content"))).cast("long")
    return uploads.select("upload_id", "file_name", line_count.alias("line_count"))


def read_file_lines(
    spark: SparkSession,
    path: str,
    upload_id: int,
    whole_file_limit: int = WHOLE_FILE_LIMIT,
) -> DataFrame:
    """Read a single file of any size as numbered lines tagged with ``upload_id``."""
    file = Folder(spark, path)
    if not file.is_file():
        raise (
            IsADirectoryError(f"An upload is one file, unlike {path}")
            if file.exists()
            else FileNotFoundError(path)
        )
    size, (folder, name) = file.size(), posixpath.split(file.path)
    columns = {
        "folder": lit(folder),
        "file_name": lit(name),
        "size": lit(size).cast("long"),
        "changed": lit(0),
    }
    listing = FileListing(
        spark.range(1, numPartitions=1).withColumns(columns), 1, size, size
    )
    lines_df = CsvFiles(listing, whole_file_limit).lines()
    return _split_line_fields(
        lines_df.withColumn("upload_id", lit(upload_id).cast("long"))
    )


def _parse_inbox_file_name() -> dict[str, Column]:
    """Extract the upload id and original file name from an inbox file name."""
    upload_id, name = (
        regexp_extract("file_name", _INBOX_NAME, group) for group in (1, 2)
    )
    return {"upload_id": upload_id.try_cast("long"), "file_name": name}


class Inbox:
    """A folder of files named ``<upload id>_<file name>``, for example ``17_jobs.csv``.

    The id defines the load order and lets a restarted job identify uploads that are already loaded. A missing or
    duplicate id raises ``ValueError``, so files are never silently skipped or confused with one another.
    """

    def __init__(
        self, spark: SparkSession, path: str, whole_file_limit: int = WHOLE_FILE_LIMIT
    ):
        self._files = CsvFiles(list_folders(spark, [path]), whole_file_limit)
        files_by_id = self._files.listing.files.groupBy(
            _parse_inbox_file_name()["upload_id"].alias("upload_id")
        )
        files_by_id = files_by_id.agg(
            count("*").alias("files"), F.min("file_name").alias("example")
        )
        if invalid_row := files_by_id.filter(
            col("upload_id").isNull() | (col("files") > 1)
        ).first():
            raise ValueError(
                f"Inbox files must be named <unique upload id>_<file name>, unlike {invalid_row.example}"
            )

    def lines(
        self, filter_uploads: Callable[[DataFrame], DataFrame] = lambda uploads: uploads
    ) -> DataFrame:
        """Read the lines of the uploads that ``filter_uploads`` selects by ``upload_id`` and ``file_name``.

        Excluded files are not opened.
        """

        def filter_files(files: DataFrame) -> DataFrame:
            uploads = files.withColumns(
                {"stored_name": col("file_name"), **_parse_inbox_file_name()}
            )
            return filter_uploads(uploads).withColumn("file_name", col("stored_name"))

        return _split_line_fields(
            self._files.narrowed(filter_files)
            .lines()
            .withColumns(_parse_inbox_file_name())
        )


def scan_inbox(
    spark: SparkSession, inbox_path: str, whole_file_limit: int = WHOLE_FILE_LIMIT
) -> DataFrame:
    """Read all inbox files as raw numbered lines and fields, regardless of original file name or length."""
    return (
        Inbox(spark, inbox_path, whole_file_limit)
        .lines()
        .filter(col("line_no").isNotNull())
        .drop("line_count")
    )
