"""Apply renames and late-arriving rows from uploads to the department and job dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from hirelake.operators.inserts import LINE_ORDER, deduplicate_new_rows
from hirelake.operators.keys import last_per_key
from hirelake.operators.running import OrderedRows
from hirelake.operators.upload_rules import get_valid_lines
from hirelake.schemas import (
    DIMENSIONS,
    FOREIGN_KEY,
    HIRES,
    NAME_COLUMN,
    RECORD_KEY,
    UPLOADS,
)
from hirelake.scratch import staged
from hirelake.sources.keyed import split_by_table, read_stored_keys, read_stored_records
from hirelake.sources.warehouse import Warehouse, open_for_writing

NAME_HISTORY = "dimension_name_history"


def _read_uploaded_names(warehouse: Warehouse) -> DataFrame:
    return get_valid_lines(warehouse.read(UPLOADS), *DIMENSIONS).select(
        *RECORD_KEY, "name", *LINE_ORDER
    )


def _read_stored_names(warehouse: Warehouse) -> DataFrame:
    return read_stored_records(warehouse, DIMENSIONS).select(*RECORD_KEY, "name")


def dimension_upsert_latest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest uploaded name of each department and job (SCD Type 1), and return the outcome for every id.

    The regular load skips existing ids, so it never applies a rename.
    """
    warehouse = open_for_writing(spark, location, output)
    existing = _read_stored_names(warehouse).select(
        *RECORD_KEY, struct("name").alias("before")
    )
    joined = last_per_key(_read_uploaded_names(warehouse), RECORD_KEY, LINE_ORDER).join(
        existing, list(RECORD_KEY), "full"
    )
    name = when(col("upload_id").isNull(), col("before.name")).otherwise(col("name"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(name.eqNullSafe(col("before.name")), "unchanged")
        .otherwise("updated")
    )
    merged = staged(
        joined.select(
            *RECORD_KEY, name.alias("name"), "upload_id", outcome.alias("outcome")
        )
    )
    warehouse.commit(replace=split_by_table(merged, DIMENSIONS))
    return merged


def dimension_name_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the name history of each department and job (SCD Type 2), with upload ids as the validity range.

    The stored name is the first version, and only the last line per id in each upload is used. Reverting
    to an earlier name creates a new version.
    """
    warehouse = open_for_writing(spark, location, output)
    uploaded = last_per_key(
        _read_uploaded_names(warehouse), (*RECORD_KEY, "upload_id"), ["line_no"]
    ).drop("line_no")
    names = uploaded.unionByName(
        _read_stored_names(warehouse), allowMissingColumns=True
    )
    is_change = col("previous").isNull() | ~col("previous.name").eqNullSafe(col("name"))
    versions = (
        OrderedRows.of(names, ["upload_id"], group=RECORD_KEY)
        .max_before("previous", struct("upload_id", "name"))
        .apply(lambda rows: staged(rows.filter(is_change).drop("previous")))
        .count_before("earlier_versions")
        .min_after("to_upload_id", col("upload_id"))
        .rows
    )
    history = versions.select(
        *RECORD_KEY,
        (col("earlier_versions") + 1).alias("version_no"),
        "name",
        col("upload_id").alias("from_upload_id"),
        "to_upload_id",
    )
    return warehouse.commit(replace={NAME_HISTORY: history})[NAME_HISTORY]


def late_dimension_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert late-arriving departments and jobs from uploads, and return the hires that reference them."""
    warehouse = open_for_writing(spark, location, output)
    stored = {table: warehouse.read(table) for table in DIMENSIONS}
    uploaded = staged(_read_uploaded_names(warehouse))
    late_rows = deduplicate_new_rows(
        uploaded, read_stored_keys(warehouse, DIMENSIONS), LINE_ORDER, RECORD_KEY
    )
    inserted = warehouse.commit(append=split_by_table(late_rows, DIMENSIONS))

    hires = warehouse.read(HIRES)
    for table in DIMENSIONS:
        flag_column = f"{NAME_COLUMN[table]}_repaired"
        join_key = FOREIGN_KEY[table]
        dimension = stored[table].unionByName(
            inserted[table].withColumn(flag_column, lit(True)), allowMissingColumns=True
        )
        hires = hires.join(
            dimension.withColumnRenamed("id", join_key), join_key, "left"
        ).fillna({flag_column: False})
    repaired = hires.filter(col("department_repaired") | col("job_repaired"))
    return repaired.select(
        "id", "department", "job", "department_repaired", "job_repaired"
    )
