"""Load all four feeds in a single run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hirelake.operators.keys import union_all
from hirelake.operators.upload_rules import MAX_LINES
from hirelake.plans.ingest.batches import insert_batches
from hirelake.plans.ingest.folders import make_archive_reader, load_folder_files
from hirelake.plans.ingest.requests import apply_create_requests
from hirelake.plans.ingest.uploads import load_uploads, read_pending_upload_lines
from hirelake.schemas import CREATE_REQUESTS, FOLDER_FILES, HIRE_BATCHES, HIRES, UPLOADS
from hirelake.scratch import short_lived_stages
from hirelake.sources.requests import requested_table
from hirelake.sources.warehouse import open_for_writing


@short_lived_stages()
def load_all_feeds(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_lines: int | None = MAX_LINES,
) -> DataFrame:
    """Load drop folders, create requests, batches and uploads into the same tables, applying each feed's rules.

    Feeds with source ids are loaded first, so that an id generated for an upload never displaces a source
    id. Each feed is committed atomically with its ledger, and a restart processes only pending work.

    Returns the number of ``items`` (files, requests or batch rows) and ``rows_written`` per ``feed``,
    ``target`` and ``outcome``. ``rows_written`` sums to the number of rows added to the tables.
    """
    warehouse = open_for_writing(spark, location, output)
    folder_status = load_folder_files(warehouse, make_archive_reader(warehouse))
    request_status = apply_create_requests(warehouse, warehouse.read(CREATE_REQUESTS))
    batch_outcomes = insert_batches(warehouse, warehouse.read(HIRE_BATCHES))
    upload_status = load_uploads(
        warehouse, read_pending_upload_lines(warehouse), max_lines
    ).status

    target = col("target")
    status = col("status")
    outcome = col("outcome")
    ledger_entries = union_all(
        [
            _normalize_ledger(
                FOLDER_FILES, folder_status, target, status, col("rows_written")
            ),
            _normalize_ledger(
                CREATE_REQUESTS,
                request_status,
                requested_table(),
                status,
                status == "created",
            ),
            _normalize_ledger(
                HIRE_BATCHES, batch_outcomes, lit(HIRES), outcome, outcome != "skipped"
            ),
            _normalize_ledger(
                UPLOADS, upload_status, target, status, col("rows_written")
            ),
        ]
    )
    return ledger_entries.groupBy("feed", "target", "outcome").agg(
        count("*").alias("items"), F.sum("rows_written").alias("rows_written")
    )


def _normalize_ledger(
    feed: str, ledger: DataFrame, target: Column, outcome: Column, rows_written: Column
) -> DataFrame:
    columns = (lit(feed), target, outcome, rows_written.cast("long"))
    return ledger.select(*columns).toDF("feed", "target", "outcome", "rows_written")
