"""Normalize the create and lookup request logs to identify each request's target table and record id.

All transformations are stateless and row-level, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from hirelake.schemas import DEPARTMENTS, HIRE_VALUES, HIRES, JOBS

REQUEST_ORDER = ("received_at", "request_id")

ENTITY = {HIRES: "hired_employee", DEPARTMENTS: "department", JOBS: "job"}
ID_COLUMN = {HIRES: "employee_id", DEPARTMENTS: "department_id", JOBS: "job_id"}
_REQUIRED_COLUMNS = {HIRES: HIRE_VALUES, DEPARTMENTS: ("name",), JOBS: ("name",)}


def is_create_request_for(table: str) -> Column:
    """Return a predicate that matches create requests targeting ``table``."""
    return col("entity") == ENTITY[table]


def _is_complete(table: str) -> Column:
    return reduce(
        and_,
        [
            col(column).isNotNull()
            for column in (ID_COLUMN[table], *_REQUIRED_COLUMNS[table])
        ],
    )


def _by_entity(expr_for_table: Callable[[str], Column]) -> Column:
    return coalesce(
        *[when(is_create_request_for(table), expr_for_table(table)) for table in ENTITY]
    )


def requested_table() -> Column:
    """Map a create request's ``entity`` to its table name, or null if the entity is unknown."""
    return _by_entity(lit)


def parse_create_requests(create_requests: DataFrame) -> DataFrame:
    """Add the ``target`` table, the new record's ``id`` and a ``complete`` flag to each request.

    All three are null for an unknown entity. Empty strings are not treated as missing.
    """
    record_id = _by_entity(lambda table: col(ID_COLUMN[table]))
    columns = {
        "target": requested_table(),
        "id": record_id,
        "complete": _by_entity(_is_complete),
    }
    return create_requests.withColumns(columns)


def filter_complete_hire_requests(create_requests: DataFrame) -> DataFrame:
    """Return hire requests whose ``id`` and required values are all non-null. Duplicate deliveries are kept."""
    complete_df = create_requests.filter(
        is_create_request_for(HIRES) & _is_complete(HIRES)
    )
    return complete_df.select(
        col(ID_COLUMN[HIRES]).alias("id"), *HIRE_VALUES, *REQUEST_ORDER
    )


def explode_lookup_requests(lookup_requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, received_at, target, record_id)`` row per non-null id in each request."""
    targets = [
        struct(lit(table).alias("target"), col(ID_COLUMN[table]).alias("record_id"))
        for table in ID_COLUMN
    ]
    lookups = lookup_requests.select(
        "request_id", "received_at", inline(array(*targets))
    )
    return lookups.filter(col("record_id").isNotNull())
