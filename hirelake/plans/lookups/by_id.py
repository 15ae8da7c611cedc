"""Resolve the full log of id lookups in bulk using joins.

The stored hires are first filtered to the requested ids. A hot id skews one side of the join, and
adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hirelake.operators.keys import semi_join, first_per_key, join_aggregated
from hirelake.schemas import (
    CREATE_REQUESTS,
    DIMENSIONS,
    HIRE_VALUES,
    HIRES,
    LOOKUP_REQUESTS,
    table_to_records,
)
from hirelake.sources.keyed import read_stored_records
from hirelake.sources.requests import (
    REQUEST_ORDER,
    filter_complete_hire_requests,
    explode_lookup_requests,
)
from hirelake.sources.warehouse import Warehouse, read_tables

LOOKUP_KEY = ("target", "record_id")


def resolve_lookups(lookups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Left-join lookups to the stored records on ``target`` and ``record_id``, adding a ``found`` flag."""
    requested_ids = lookups.filter(col("target") == HIRES).select(
        col("record_id").alias("id")
    )
    hires = table_to_records(semi_join(warehouse.read(HIRES), requested_ids), HIRES)
    records = (
        read_stored_records(warehouse, DIMENSIONS)
        .unionByName(hires)
        .withColumnRenamed("id", "record_id")
    )
    return lookups.join(
        records.withColumn("found", lit(True)), list(LOOKUP_KEY), "left"
    ).fillna({"found": False})


def lookup_by_id(spark: SparkSession, location: str) -> DataFrame:
    """Resolve every lookup in ``lookup_requests`` to its stored record, or flag it as not found."""
    warehouse = Warehouse(spark, location)
    results = resolve_lookups(
        explode_lookup_requests(warehouse.read(LOOKUP_REQUESTS)), warehouse
    )
    return results.select("request_id", *LOOKUP_KEY, "found", *HIRE_VALUES)


def lookups_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return each hire lookup's point-in-time status: ``stored``, ``created``, ``too_early`` or ``unknown``.

    An id is created only once, by its earliest complete create request. An equi-join to that request
    is therefore enough, and no as-of join is needed.
    """
    lookups, requests, hires = read_tables(
        spark, location, LOOKUP_REQUESTS, CREATE_REQUESTS, HIRES
    )
    hire_lookups = lookups.filter(col("employee_id").isNotNull()).withColumn(
        "id", col("employee_id")
    )

    # Stored hires have a null request time and nulls sort first, so they take precedence over any request.
    stored_hires = semi_join(hires, hire_lookups).select("id", "name")
    complete_requests = filter_complete_hire_requests(requests).select(
        "id", "name", *REQUEST_ORDER
    )
    earliest_records = first_per_key(
        complete_requests.unionByName(stored_hires, allowMissingColumns=True),
        ["id"],
        REQUEST_ORDER,
    )
    earliest_records = earliest_records.select(
        "id", "name", col("received_at").alias("created_at"), lit(True).alias("known")
    )

    status = (
        when(col("known").isNull(), "unknown")
        .when(col("created_at").isNull(), "stored")
        .when(col("created_at") <= col("received_at"), "created")
        .otherwise("too_early")
    )
    results = join_aggregated(
        hire_lookups, earliest_records, ["id"], "left"
    ).withColumn("status", status)
    name = when(col("status") != "too_early", col("name"))
    return results.select(
        "request_id", "employee_id", "status", name.alias("name"), "created_at"
    )
