"""Load batches of typed hires by lenient insert, strict append or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from hirelake.operators.inserts import (
    BATCH_ORDER,
    deduplicate_new_rows,
    validate_strict_batches,
    with_missing_ids_generated,
)
from hirelake.operators.keys import semi_join, last_per_key, taken_ids
from hirelake.schemas import HIRE_BATCHES, HIRE_COLUMNS, HIRE_VALUES, HIRES
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.keyed import filter_not_in_ledger
from hirelake.sources.warehouse import Warehouse, open_for_writing

APPLIED_BATCHES = "applied_batches"
BATCH_OUTCOMES = "batch_outcomes"

# Warehouse note set once a report refresh has loaded batches itself, as it assigns ids by a different rule.
REFRESHED_BATCHES = "batches taken in by a refresh"


class MixedLoadersError(RuntimeError):
    """Another loader has already applied batches, so their rows have no recorded outcome. Nothing was written."""


@short_lived_stages()
def insert_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Insert pending batches with row-by-row semantics, and return the ``outcome`` of every row processed so far.

    The outcome is ``generated`` if the row had no id and was assigned one, ``skipped`` if its id already
    exists at that point, and ``inserted`` otherwise.
    """
    if warehouse.note(REFRESHED_BATCHES):
        raise MixedLoadersError(
            f"gold_incremental_refresh loads the batches at {warehouse.location}; to use both jobs, insert first"
        )
    pending = filter_not_in_ledger(batches, warehouse, APPLIED_BATCHES, "batch_id")
    rows = staged(with_missing_ids_generated(pending, warehouse.largest_id(HIRES)))
    new_rows = staged(deduplicate_new_rows(rows, warehouse.read(HIRES), BATCH_ORDER))
    inserted = new_rows.select(
        *BATCH_ORDER,
        when(col("generated"), "generated").otherwise("inserted").alias("outcome"),
    )
    outcomes = (
        rows.select(*BATCH_ORDER, "id")
        .join(inserted, list(BATCH_ORDER), "left")
        .fillna({"outcome": "skipped"})
    )
    warehouse.commit(
        append={
            HIRES: new_rows.select(*HIRE_COLUMNS),
            BATCH_OUTCOMES: outcomes,
            APPLIED_BATCHES: rows.select("batch_id").distinct(),
        }
    )
    return warehouse.read(BATCH_OUTCOMES)


def bulk_insert_hires(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert ``hire_batches``, skipping existing ids and generating missing ones."""
    warehouse = open_for_writing(spark, location, output)
    return insert_batches(warehouse, warehouse.read(HIRE_BATCHES))


def append_strict(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append ``hire_batches`` with their source ids, rejecting any batch with a null, duplicate or existing id.

    A rerun writes no rows: appended batches now conflict with stored ids, and rejected batches are rejected again.
    """
    warehouse = open_for_writing(spark, location, output)
    batches = warehouse.read(HIRE_BATCHES)
    batch_status = staged(validate_strict_batches(batches, warehouse.read(HIRES)))
    accepted = batches.join(
        batch_status.filter(col("status") == "appended"), "batch_id", "left_semi"
    )
    warehouse.commit(append={HIRES: accepted.select(*HIRE_COLUMNS)})
    return batch_status


def hires_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert ``hire_batches``, and report whether each id was inserted, updated or unchanged.

    The latest row per id replaces the entire stored row, so nulls overwrite values too. Rows without an id are ignored.
    """
    warehouse = open_for_writing(spark, location, output)
    updates = warehouse.read(HIRE_BATCHES).filter(col("id").isNotNull())
    stored = warehouse.read(HIRES)
    values = struct(*HIRE_VALUES)
    existing = semi_join(stored, staged(taken_ids(stored, updates))).select(
        "id", values.alias("before")
    )
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    latest = last_per_key(updates, ["id"], BATCH_ORDER).join(existing, "id", "left")
    merged = staged(latest.select(*HIRE_COLUMNS, "batch_id", outcome.alias("outcome")))
    warehouse.upsert(
        HIRES, merged.filter(col("outcome") != "unchanged").select(*HIRE_COLUMNS)
    )
    return merged
