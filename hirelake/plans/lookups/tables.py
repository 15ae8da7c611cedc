"""Read the keyed tables as stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from hirelake.operators.keys import union_all
from hirelake.schemas import HIRE_VALUES, KEYED_TABLES, table_to_records
from hirelake.sources.keyed import read_stored_records
from hirelake.sources.warehouse import Warehouse, read_table

# Ids across orders of magnitude, plus two common sentinel values for a missing id.
SPOT_CHECK_IDS = (-1, 0, 1, 7, 98, 700, 3000)


def table_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read all rows of the three keyed tables in a common schema. A missing table is treated as empty."""
    return read_stored_records(Warehouse(spark, location), label="table_name")


def table_head(spark: SparkSession, location: str, rows: int = 5) -> DataFrame:
    """Preview the rows with the smallest ids in each table.

    The cutoff is computed first from the id column alone, so the full-row scan can skip nearly every row group.
    """

    def take_first_rows(df: DataFrame) -> DataFrame:
        cutoff_id = df.select("id").orderBy("id").limit(rows).agg(F.max("id")).scalar()
        return df.filter(col("id") <= cutoff_id).orderBy("id").limit(rows)

    return read_stored_records(
        Warehouse(spark, location), label="table_name", step=take_first_rows
    )


def tables_as_text(spark: SparkSession, location: str) -> DataFrame:
    """Read the three keyed tables with all columns as strings, for tools that would coerce 64-bit ids to floats."""
    records = table_scan(spark, location)
    return records.select(*[col(column).cast("string") for column in records.columns])


def get_by_id(
    spark: SparkSession, location: str, table: str, ids: Sequence[int]
) -> DataFrame:
    """Fetch a few records from one table by id. Predicate pushdown skips row groups without those ids."""
    return read_table(spark, location, table).filter(col("id").isin(list(ids)))


def spot_check(
    spark: SparkSession,
    location: str,
    tables: Sequence[str] = KEYED_TABLES,
    ids: Sequence[int] = SPOT_CHECK_IDS,
) -> DataFrame:
    """Look up the same ids in each table, returning a ``found`` flag and the record's values for each."""
    tables, ids = sorted(set(tables)), sorted(set(ids))
    records = union_all(
        table_to_records(get_by_id(spark, location, table, ids), table, "table_name")
        for table in tables
    )
    lookups = spark.range(1, numPartitions=1).select(
        explode(lit(tables)).alias("table_name")
    )
    lookups = lookups.withColumn("id", explode(lit(ids).cast("array<long>")))
    results = lookups.join(
        records.withColumn("found", lit(True)), lookups.columns, "left"
    ).fillna({"found": False})
    return results.select(*lookups.columns, "found", *HIRE_VALUES)


def show_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read any table by name, such as a loader's ledger, the quarantine table or a stored report."""
    return read_table(spark, location, table)
