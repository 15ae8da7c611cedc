"""Helpers that span the warehouse's three keyed tables, and the ledgers that make loading them restartable."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hirelake.operators.keys import union_all
from hirelake.schemas import (
    KEYED_TABLES,
    RECORD_KEY,
    table_to_records,
    records_to_table,
)
from hirelake.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """The output of a loader run."""

    status: DataFrame
    """The full ledger: one row per file processed in this run or an earlier one."""

    records: DataFrame
    """The records written by this run, with their target table and source."""


def read_stored_records(
    warehouse: Warehouse,
    tables: Sequence[str] = KEYED_TABLES,
    label: str = "target",
    step: Transform = lambda df: df,
) -> DataFrame:
    """Apply ``step`` to each table in its own schema, then union the results in the shared record schema."""
    return union_all(
        table_to_records(step(warehouse.read(table)), table, label) for table in tables
    )


def read_stored_keys(
    warehouse: Warehouse, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Return ``(target, id)`` for every stored row."""
    return read_stored_records(warehouse, tables).select(*RECORD_KEY)


def summarise_tables(warehouse: Warehouse, summarise: Transform) -> DataFrame:
    """Apply ``summarise`` to each keyed table and union the results, with ``table_name`` as the first column."""
    return union_all(
        summarise(warehouse.read(table)).select(lit(table).alias("table_name"), "*")
        for table in KEYED_TABLES
    )


def split_by_table(
    records: DataFrame, tables: Sequence[str] = KEYED_TABLES
) -> dict[str, DataFrame]:
    """Split records by target table. Partitions are sorted by id so that lookups can skip most of each file."""
    return {
        table: records_to_table(records, table).sortWithinPartitions("id")
        for table in tables
    }


def filter_not_in_ledger(
    df: DataFrame, warehouse: Warehouse, ledger: str, join_key: str
) -> DataFrame:
    """Return the input rows that a job has not processed yet.

    A job commits its ledger together with its output, so these are exactly the rows a restart must process.
    """
    if not warehouse.has(ledger):
        return df
    return df.join(
        warehouse.read(ledger).select(join_key), join_key, "left_anti"
    ).select(*df.columns)
