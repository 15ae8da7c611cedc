"""Insert a caller-supplied DataFrame into a keyed table. Each call is atomic and keeps ids unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hirelake.operators.inserts import (
    deduplicate_new_rows,
    with_consecutive_ids,
    with_missing_ids_generated,
)
from hirelake.operators.keys import taken_ids, filter_to_id_range
from hirelake.schemas import SCHEMAS
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.warehouse import Warehouse

_MAX_ERROR_EXAMPLES = 5


class IdConflictError(ValueError):
    """Rows were rejected because of null, duplicate or existing ids. Nothing was written."""


def _append(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    return warehouse.commit(
        append={table: rows.select(*SCHEMAS[table].names).sortWithinPartitions("id")}
    )[table]


def _require_ids(rows: DataFrame) -> DataFrame:
    rows = staged(rows)
    if not rows.filter(col("id").isNull()).isEmpty():
        raise IdConflictError("Every row needs an id")
    return rows


@short_lived_stages()
def insert_strict(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Append and return all rows, or raise if any id is null, duplicated or already stored."""
    rows = _require_ids(rows)
    ids = rows.select("id")
    id_counts = (
        ids.unionByName(taken_ids(filter_to_id_range(warehouse.read(table), ids), ids))
        .groupBy("id")
        .count()
    )
    if (
        conflicts := id_counts.filter(col("count") > 1)
        .orderBy("id")
        .take(_MAX_ERROR_EXAMPLES)
    ):
        raise IdConflictError(
            f"Ids are repeated or already in {table}, such as {[row.id for row in conflicts]}"
        )
    return _append(warehouse, table, rows)


@short_lived_stages()
def insert_new(
    warehouse: Warehouse, table: str, rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose id is not yet stored, keeping the first row per id by ``order``."""
    rows = _require_ids(rows)
    return _append(
        warehouse,
        table,
        deduplicate_new_rows(
            rows, filter_to_id_range(warehouse.read(table), rows), order
        ),
    )


@short_lived_stages()
def insert_in_turn(
    warehouse: Warehouse, table: str, rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Insert rows with row-by-row semantics in ``order``, whose columns must uniquely identify each row.

    A row without an id gets the running maximum id plus 1, and a row whose id exists at that point is skipped. Rows
    processed by earlier calls are ignored, so the call is idempotent. Returns the ``order`` columns, the ``id`` and
    an ``inserted`` flag for every row processed so far.
    """
    ledger_table = "_".join([table, "inserts_by", *order])
    if warehouse.has(ledger_table):
        rows = rows.join(warehouse.read(ledger_table), list(order), "left_anti")
    rows = staged(with_missing_ids_generated(rows, warehouse.largest_id(table), order))
    new_rows = staged(deduplicate_new_rows(rows, warehouse.read(table), order))
    inserted = new_rows.select(*order, lit(True).alias("inserted"))
    outcomes = (
        rows.select(*order, "id")
        .join(inserted, list(order), "left")
        .fillna({"inserted": False})
    )
    warehouse.commit(
        append={
            table: new_rows.select(*SCHEMAS[table].names).sortWithinPartitions("id"),
            ledger_table: outcomes,
        }
    )
    return warehouse.read(ledger_table)


@short_lived_stages()
def insert_numbered(
    warehouse: Warehouse, table: str, rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Append and return all rows, assigning consecutive ids in ``order`` after the largest stored id."""
    return _append(
        warehouse,
        table,
        with_consecutive_ids(rows, order, warehouse.largest_id(table) or 0),
    )
