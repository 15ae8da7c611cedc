"""Schemas for the three keyed tables and the feeds that populate and query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEPARTMENTS = "departments"
JOBS = "jobs"
HIRES = "hired_employees"

UPLOADS = "uploads"
FOLDER_FILES = "folder_files"
CREATE_REQUESTS = "create_requests"
HIRE_BATCHES = "hire_batches"
LOOKUP_REQUESTS = "lookup_requests"

DIMENSIONS = (DEPARTMENTS, JOBS)
KEYED_TABLES = (*DIMENSIONS, HIRES)

NAME_COLUMN = {DEPARTMENTS: "department", JOBS: "job", HIRES: "name"}
FOREIGN_KEY = {DEPARTMENTS: "department_id", JOBS: "job_id"}
HIRE_VALUES = ("name", "datetime", "department_id", "job_id")
HIRE_COLUMNS = ("id", *HIRE_VALUES)
RECORD_KEY = ("target", "id")

# Default year for reports.
REPORT_YEAR = 2021

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_HIRE_FIELD_TYPES = {
    "name": _TEXT,
    "datetime": _TEXT,
    "department_id": _LONG,
    "job_id": _LONG,
}

SCHEMAS = {
    DEPARTMENTS: _schema(id=_LONG, department=_TEXT),
    JOBS: _schema(id=_LONG, job=_TEXT),
    HIRES: _schema(id=_LONG, **_HIRE_FIELD_TYPES),
    UPLOADS: _schema(
        upload_id=_LONG, received_at=_TIME, file_name=_TEXT, content=_TEXT
    ),
    FOLDER_FILES: _schema(file_id=_LONG, folder=_TEXT, file_name=_TEXT, content=_TEXT),
    CREATE_REQUESTS: _schema(
        request_id=_LONG,
        received_at=_TIME,
        entity=_TEXT,
        employee_id=_LONG,
        **_HIRE_FIELD_TYPES,
    ),
    HIRE_BATCHES: _schema(batch_id=_LONG, row_no=_LONG, id=_LONG, **_HIRE_FIELD_TYPES),
    LOOKUP_REQUESTS: _schema(
        request_id=_LONG,
        received_at=_TIME,
        employee_id=_LONG,
        department_id=_LONG,
        job_id=_LONG,
    ),
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def table_to_records(
    df: DataFrame, table: str, table_column: str = "target"
) -> DataFrame:
    """Convert rows of a keyed table to the record schema shared by all three tables.

    That schema is the table name in ``table_column``, followed by the hire columns. Departments and jobs
    store their name in ``name`` and leave the hire-only columns null. Extra input columns are preserved.
    """
    schema_columns = SCHEMAS[table].names
    hire_only_columns = [
        (
            field.name
            if field.name in schema_columns
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in SCHEMAS[HIRES].fields[2:]
    ]
    extra_columns = [column for column in df.columns if column not in schema_columns]
    return df.select(
        lit(table).alias(table_column),
        "id",
        col(NAME_COLUMN[table]).alias("name"),
        *hire_only_columns,
        *extra_columns,
    )


def records_to_table(records: DataFrame, table: str) -> DataFrame:
    """Select the records whose ``target`` is ``table`` and project them to that table's schema."""
    table_records = records.filter(col("target") == table).withColumnRenamed(
        "name", NAME_COLUMN[table]
    )
    return table_records.select(*SCHEMAS[table].names)
