"""Compact the keyed tables to keep reads fast after many small loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hirelake.schemas import KEYED_TABLES
from hirelake.sources.keyed import summarise_tables
from hirelake.sources.warehouse import open_for_writing


def compact_tables(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rewrite each keyed table as a single load sorted by id, and return its row count and id range.

    Every load adds files with overlapping id ranges. After compaction the ranges are disjoint, so a lookup
    reads one row group and, because ids correlate with time, a yearly report skips most other years' data.
    Ledgers and other tables built up by appends are compacted too.
    """
    warehouse = open_for_writing(spark, location, output)
    appended_tables = {
        table: warehouse.read(table) for table in warehouse.appended_tables()
    }
    warehouse.commit(
        replace=appended_tables
        | {table: warehouse.read(table).orderBy("id") for table in KEYED_TABLES}
    )
    summary_aggs = [
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    ]
    return summarise_tables(warehouse, lambda df: df.agg(*summary_aggs))
