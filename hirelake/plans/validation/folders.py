"""Validate archived drop folders and preview how they would be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.operators import folder_rules
from hirelake.schemas import FOLDER_FILES, HIRE_COLUMNS, HIRES, KEYED_TABLES
from hirelake.sources.drop_folders import parse_archived_records
from hirelake.sources.keyed import read_stored_keys
from hirelake.sources.routing import is_routed_to, resolve_target_table
from hirelake.sources.warehouse import Warehouse, read_table


def folder_violations(spark: SparkSession, location: str) -> DataFrame:
    """List every record that could abort a file's load, and every department or job key that would be lost."""
    warehouse = Warehouse(spark, location)
    records = parse_archived_records(
        warehouse.read(FOLDER_FILES).filter(is_routed_to(*KEYED_TABLES))
    )
    violations = folder_rules.find_violations(records, read_stored_keys(warehouse))
    return violations.select("file.file_id", "record_no", "rule", "detail")


def folder_routes(spark: SparkSession, location: str) -> DataFrame:
    """List each folder's top-level ``.csv`` files with their target table, or null if the name matches none.

    This reveals misnamed files, which a load skips, without reading any content.
    """
    file_name = col("file_name")
    files = read_table(spark, location, FOLDER_FILES).filter(
        file_name.endswith(".csv") & ~file_name.contains("/")
    )
    return files.select(
        "file_id",
        "folder",
        "file_name",
        resolve_target_table(file_name).alias("target"),
    )


def parse_usable_folder_hires(folder_files: DataFrame) -> DataFrame:
    """Return every hire record with five fields and a numeric id, regardless of its position in the file."""
    parsed_records = folder_rules.parse_records(
        parse_archived_records(folder_files.filter(is_routed_to(HIRES)))
    )
    return folder_rules.filter_valid_records(parsed_records).select(
        "file.file_id", "record_no", *HIRE_COLUMNS
    )


def typed_folder_hires(spark: SparkSession, location: str) -> DataFrame:
    """Preview hire files as the loader parses them: non-numeric department and job ids become null."""
    return parse_usable_folder_hires(read_table(spark, location, FOLDER_FILES))
