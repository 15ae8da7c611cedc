"""Apply the log of single-record create requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from hirelake.operators.inserts import deduplicate_new_rows
from hirelake.operators.keys import union_all
from hirelake.plans.ingest.rows import insert_in_turn
from hirelake.schemas import (
    CREATE_REQUESTS,
    DIMENSIONS,
    NAME_COLUMN,
    RECORD_KEY,
    table_to_records,
)
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.keyed import (
    split_by_table,
    filter_not_in_ledger,
    read_stored_keys,
)
from hirelake.sources.requests import (
    ID_COLUMN,
    REQUEST_ORDER,
    is_create_request_for,
    parse_create_requests,
)
from hirelake.sources.warehouse import Warehouse, open_for_writing

REQUEST_STATUS = "request_status"


@short_lived_stages()
def apply_create_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Create records for pending requests, and return the ``status`` of every request processed so far.

    The earliest complete request for an unused id is ``created``. The others are rejected as
    ``unknown_entity``, ``missing_value`` or ``duplicate_id``. A rejected request does not reserve its id.
    """
    unprocessed = filter_not_in_ledger(
        requests.dropDuplicates(["request_id"]), warehouse, REQUEST_STATUS, "request_id"
    )
    pending = staged(parse_create_requests(unprocessed))
    created = staged(
        deduplicate_new_rows(
            pending.filter("complete"),
            read_stored_keys(warehouse),
            REQUEST_ORDER,
            RECORD_KEY,
        )
    )
    status = (
        when(col("target").isNull(), "unknown_entity")
        .when(~col("complete"), "missing_value")
        .when(col("created"), "created")
        .otherwise("duplicate_id")
    )
    flagged = pending.join(
        created.select("request_id", lit(True).alias("created")), "request_id", "left"
    )
    request_status = flagged.select(
        "request_id", "entity", col("id").alias("record_id"), status.alias("status")
    )
    warehouse.commit(append={**split_by_table(created), REQUEST_STATUS: request_status})
    return warehouse.read(REQUEST_STATUS)


def create_records(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply ``create_requests`` to the three tables, rejecting incomplete requests and duplicate ids."""
    warehouse = open_for_writing(spark, location, output)
    return apply_create_requests(warehouse, warehouse.read(CREATE_REQUESTS))


def bulk_insert_dimensions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert the departments and jobs in ``create_requests`` without validation.

    Existing ids are skipped and missing ids are generated. Returns both tables as stored, with each row's originating
    ``request_id`` and the number of requests ``skipped`` for its id.
    """
    warehouse = open_for_writing(spark, location, output)
    results = []
    for table in DIMENSIONS:
        requests = warehouse.read(CREATE_REQUESTS).filter(is_create_request_for(table))
        rows = requests.select(ID_COLUMN[table], "name", *REQUEST_ORDER).toDF(
            "id", NAME_COLUMN[table], *REQUEST_ORDER
        )
        outcomes_by_id = insert_in_turn(
            warehouse, table, rows.distinct(), REQUEST_ORDER
        ).groupBy("id")
        source_request_id = F.max(when(col("inserted"), col("request_id"))).alias(
            "request_id"
        )
        request_summary = outcomes_by_id.agg(
            source_request_id, count_if(~col("inserted")).alias("skipped")
        )
        results.append(
            table_to_records(
                warehouse.read(table).join(request_summary, "id", "left"), table
            )
        )
    return (
        union_all(results)
        .fillna({"skipped": 0})
        .select(*RECORD_KEY, "name", "request_id", "skipped")
    )
