"""Gold layer: materialized reports that can be read without re-aggregating the hires.

Each year has two reports and a table of quarterly counts by id. New hires are merged into those counts, and the
reports are derived from them. Refresh cost therefore scales with the number of new hires, and renamed or
late-arriving departments and jobs are still reported correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hirelake.operators import hire_counts
from hirelake.operators.hire_counts import (
    NAME_COLUMNS,
    ID_COLUMNS,
    QUARTER_COLUMNS,
    sum_counts,
    quarter_counts,
    with_names,
    year_total,
)
from hirelake.operators.inserts import (
    BATCH_ORDER,
    deduplicate_new_rows,
    with_consecutive_ids,
)
from hirelake.operators.keys import largest_id
from hirelake.plans.ingest.batches import APPLIED_BATCHES, REFRESHED_BATCHES
from hirelake.plans.reports.quarterly import build_quarterly_report
from hirelake.schemas import (
    DEPARTMENTS,
    HIRE_BATCHES,
    HIRE_COLUMNS,
    HIRES,
    JOBS,
    REPORT_YEAR,
)
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.keyed import filter_not_in_ledger
from hirelake.sources.warehouse import Warehouse, open_for_writing

ALL_YEARS_TABLE = "hires_by_quarter_all_years"


@dataclass(frozen=True)
class GoldTables:
    """The names of one year's gold tables."""

    counts: str
    added: str
    by_quarter: str
    above_mean: str

    @classmethod
    def of(cls, year: int) -> GoldTables:
        """Return the table names for ``year``."""
        prefixes = (
            "quarter_counts",
            "added_quarter_counts",
            "hires_by_quarter",
            "departments_above_mean",
        )
        return cls(*(f"{prefix}_{year}" for prefix in prefixes))


@short_lived_stages()
def refresh_gold(warehouse: Warehouse, year: int, source: str = HIRES) -> GoldTables:
    """Refresh a year's gold tables from the hires in ``source`` and the current dimensions.

    The counts are committed with a checkpoint of the loads they cover, so no load is counted twice. The same
    commit stores the incremental counts, so they can still be reported after an interrupted run.
    """
    gold_tables = GoldTables.of(year)
    changes = warehouse.changes(source, seen_by=gold_tables.counts)
    if changes is not None:
        counts = quarter_counts(changes.rows, year)
        updates = {gold_tables.counts: counts}
        if changes.only_added:
            added_counts = staged(counts)
            updates = {
                gold_tables.counts: sum_counts(
                    added_counts.unionByName(warehouse.read(gold_tables.counts)),
                    ID_COLUMNS,
                ),
                gold_tables.added: added_counts,
            }
        elif warehouse.has(gold_tables.added):
            updates[gold_tables.added] = counts.limit(0)
        warehouse.commit(replace=updates, notes=changes.seen)

    counts, departments, jobs = map(
        warehouse.read, (gold_tables.counts, DEPARTMENTS, JOBS)
    )
    totals = counts.groupBy("department_id").agg(
        F.sum(year_total()).alias("total_hired")
    )
    above_mean = hire_counts.above_mean(
        hire_counts.build_department_report(totals, departments)
    )
    by_quarter = build_quarterly_report(counts, departments, jobs)
    warehouse.commit(
        replace={gold_tables.by_quarter: by_quarter, gold_tables.above_mean: above_mean}
    )
    return gold_tables


def gold_incremental_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Merge new hires from ``hire_batches`` into the stored quarterly report and return the changed rows.

    ``added`` is the number of hires added to a row by the latest refresh that found a new load from any loader,
    so a rerun returns the same result. Existing hires are aggregated only for the initial report.
    """
    warehouse = open_for_writing(spark, location, output)
    gold_tables = GoldTables.of(year)
    if (
        changes := warehouse.changes(HIRES, seen_by=gold_tables.counts)
    ) and not changes.only_added:
        refresh_gold(warehouse, year)
    _append_new_hires(warehouse)
    report = warehouse.read(refresh_gold(warehouse, year).by_quarter)

    added_counts = (
        warehouse.read(gold_tables.added)
        if warehouse.has(gold_tables.added)
        else warehouse.read(gold_tables.counts).limit(0)
    )
    added_report = build_quarterly_report(
        added_counts, warehouse.read(DEPARTMENTS), warehouse.read(JOBS)
    )
    # Wrap the name columns in a struct to make the join null-safe.
    added_report = added_report.select(
        struct(*NAME_COLUMNS).alias("names"), year_total().alias("added")
    )
    return report.join(added_report, struct(*NAME_COLUMNS) == col("names")).select(
        *NAME_COLUMNS, *QUARTER_COLUMNS, "added"
    )


@short_lived_stages()
def _append_new_hires(warehouse: Warehouse) -> None:
    """Append the first row per new id and all rows without an id, which get ids above the maximum to avoid collisions."""
    existing_hires = warehouse.read(HIRES)
    pending_rows = staged(
        filter_not_in_ledger(
            warehouse.read(HIRE_BATCHES), warehouse, APPLIED_BATCHES, "batch_id"
        )
    )
    if pending_rows.isEmpty():
        return
    has_id = col("id").isNotNull()
    max_id = max(warehouse.largest_id(HIRES) or 0, largest_id(pending_rows) or 0)
    generated_id_rows = with_consecutive_ids(
        pending_rows.filter(~has_id), BATCH_ORDER, max_id
    )
    new_hires = (
        deduplicate_new_rows(pending_rows.filter(has_id), existing_hires, BATCH_ORDER)
        .unionByName(generated_id_rows)
        .select(*HIRE_COLUMNS)
    )
    batch_ids = pending_rows.select("batch_id").distinct()
    warehouse.commit(
        append={HIRES: new_hires, APPLIED_BATCHES: batch_ids},
        notes={REFRESHED_BATCHES: True},
    )


def hires_by_quarter_all_years(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Write the quarterly report for all years in one pass, partitioned by year, or overwrite only ``year``."""
    warehouse = open_for_writing(spark, location, output)
    hires = (
        warehouse.read(HIRES)
        if year is None
        else hire_counts.filter_by_hire_year(warehouse.read(HIRES), year)
    )
    counts = hire_counts.quarter_counts_by_year(hires, ID_COLUMNS)
    report = sum_counts(
        with_names(counts, warehouse.read(DEPARTMENTS), warehouse.read(JOBS)),
        ["hire_year", *NAME_COLUMNS],
    )
    return warehouse.replace_partitions(ALL_YEARS_TABLE, report, "hire_year", only=year)
