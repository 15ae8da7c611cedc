"""Prefilter incoming ids against a summary of the stored ids, so that few need an exact conflict check."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.hire_counts import count_hires
from hirelake.operators.id_filter import IdFilter
from hirelake.schemas import HIRE_BATCHES, HIRES
from hirelake.sources.warehouse import Warehouse, open_for_writing

ID_SUMMARY = "hire_id_summary"


def write_id_summary(warehouse: Warehouse) -> None:
    """Write a summary of the stored hire ids to ``hire_id_summary``, with the filter parameters as its note."""
    ids = warehouse.read(HIRES).select("id")
    id_filter = IdFilter.fitted_to(ids)
    warehouse.commit(
        replace={ID_SUMMARY: id_filter.summarise(ids)},
        notes={ID_SUMMARY: asdict(id_filter)},
    )


def precheck_ids(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` flag for each row's ``id``, using only the persisted summary."""
    return IdFilter(**warehouse.note(ID_SUMMARY)).probe(
        df, warehouse.read(ID_SUMMARY), "maybe_stored"
    )


def approx_id_precheck(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Flag each id in ``hire_batches`` that may already be stored. There are no false negatives."""
    warehouse = open_for_writing(spark, location, output)
    write_id_summary(warehouse)
    return precheck_ids(
        warehouse,
        count_hires(
            warehouse.read(HIRE_BATCHES).dropna(subset="id"), "id", name="row_count"
        ),
    )
