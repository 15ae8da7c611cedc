"""Build a star schema in which every hire joins to exactly one department and one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    when,
)

from hirelake.functions.text import folded
from hirelake.operators.keys import join_aggregated, union_all
from hirelake.schemas import DIMENSIONS, FOREIGN_KEY, HIRE_COLUMNS, HIRES, NAME_COLUMN
from hirelake.scratch import staged
from hirelake.sources.warehouse import Warehouse, open_for_writing

CONFORMED_TABLES = {table: f"conformed_{table}" for table in (*DIMENSIONS, HIRES)}

# Placeholder id for null foreign keys, and placeholder name for inferred dimension members.
_NO_ID, _NO_NAME = 0, "Unknown"


class ReferentialIntegrityError(RuntimeError):
    """The written hires do not all join to exactly one row of a dimension."""


def conform_dimensions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate departments and jobs by name, infer missing members, and remap the hires' foreign keys.

    Rows whose names differ only in case or whitespace merge into the one with the smallest id; null and blank names are
    never merged. The three tables are written as ``conformed_<table>``, leaving the raw tables unchanged. Returns every
    written dimension row with its ``added`` flag, ``merged_ids`` and number of ``hires``.
    """
    warehouse = open_for_writing(spark, location, output)
    raw_hires = warehouse.read(HIRES).fillna(_NO_ID, list(FOREIGN_KEY.values()))
    tables, hires = {}, raw_hires
    for table, key in FOREIGN_KEY.items():
        stored = staged(
            _with_survivor_ids(
                warehouse.read(table).withColumnRenamed(NAME_COLUMN[table], "name")
            )
        )
        dimension = _merge_duplicates(stored).unionByName(
            _infer_missing_members(stored, raw_hires.select(col(key).alias("id")))
        )
        tables[CONFORMED_TABLES[table]] = dimension.withColumnRenamed(
            "name", NAME_COLUMN[table]
        )
        id_mapping = stored.filter(col("id") != col("survivor")).select(
            col("id").alias(key), "survivor"
        )
        hires = (
            hires.join(id_mapping, key, "left")
            .withColumn(key, coalesce("survivor", key))
            .select(*HIRE_COLUMNS)
        )
    warehouse.commit(replace={**tables, CONFORMED_TABLES[HIRES]: hires})
    return _validate_dimension_counts(warehouse)


def _with_survivor_ids(dimension: DataFrame) -> DataFrame:
    """Add a ``survivor`` column with the id that each row merges into."""
    normalized_name = nullif(folded(col("name")), lit(""))
    rows = dimension.withColumn(
        "group", struct(normalized_name, when(normalized_name.isNull(), col("id")))
    )
    return join_aggregated(
        rows, rows.groupBy("group").agg(F.min("id").alias("survivor")), ["group"]
    ).drop("group")


def _merge_duplicates(dimension: DataFrame) -> DataFrame:
    merged_ids = sort_array(collect_list(nullif("id", "survivor"))).alias("merged_ids")
    merged = dimension.groupBy("survivor").agg(
        min_by("name", "id").alias("name"), lit(False).alias("added"), merged_ids
    )
    return merged.withColumnRenamed("survivor", "id")


def _infer_missing_members(
    dimension: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    defaults = {
        "name": lit(_NO_NAME),
        "added": lit(True),
        "merged_ids": array().cast("array<long>"),
    }
    return (
        referenced_ids.distinct()
        .join(dimension, "id", "left_anti")
        .withColumns(defaults)
    )


def _validate_dimension_counts(warehouse: Warehouse) -> DataFrame:
    """Return the conformed dimensions with hire counts, or raise if an id does not match exactly one dimension row."""
    hires = warehouse.read(CONFORMED_TABLES[HIRES])
    dimension_reports = []
    for table, key in FOREIGN_KEY.items():
        dimension = warehouse.read(CONFORMED_TABLES[table]).withColumnRenamed(
            NAME_COLUMN[table], "name"
        )
        hire_counts = hires.groupBy(col(key).alias("id")).agg(count("*").alias("hires"))
        dimension_reports.append(
            dimension.join(hire_counts, "id", "full").select(
                lit(table).alias("table_name"), "*"
            )
        )
    report = staged(union_all(dimension_reports).fillna({"hires": 0}))
    match_counts = report.groupBy("table_name", "id").agg(count("added").alias("rows"))
    if violation := match_counts.filter(col("rows") != 1).first():
        raise ReferentialIntegrityError(
            f"{violation.rows} rows of {violation.table_name} have the id {violation.id}"
        )
    return report
