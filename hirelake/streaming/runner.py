"""Read tables as streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hirelake.schemas import SCHEMAS, empty_dataframe
from hirelake.scratch import short_lived_stages, staged
from hirelake.sources.storage import escape_glob
from hirelake.sources.warehouse import ConcurrentWriteError, Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream."""

    every: str | None = None
    """Processing-time trigger interval, such as ``"1 minute"``. If None, process the available files and stop."""

    files_per_batch: int | None = None
    """Maximum number of files per micro-batch. Remaining files are deferred to later batches."""


CATCH_UP = Pace()


@dataclass(frozen=True)
class MicroBatchUpdate:
    """The table appends and overwrites produced by one micro-batch."""

    append: Mapping[str, DataFrame] | None = None
    replace: Mapping[str, DataFrame] | None = None


def read_table_stream(warehouse: Warehouse, table: str, pace: Pace) -> DataFrame:
    """Read a table's landing path as a streaming DataFrame."""
    reader = warehouse.spark.readStream.schema(SCHEMAS[table])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # A plain path must be a directory. A glob also allows a single file or a path that does not exist yet.
    parent, _, name = warehouse.landing_path(table).rpartition("/")
    return reader.parquet(f"{escape_glob(parent)}/{{{name}}}")


def read_commit_stream(warehouse: Warehouse) -> DataFrame:
    """Stream one row per commit from any writer, so that a loader's table changes trigger a micro-batch."""
    commits = warehouse.spark.readStream.text(
        f"{escape_glob(warehouse.location)}/commits/*.json"
    )
    return commits.select(lit(True).alias("is_commit"))


def run(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Keep ``table`` up to date by calling ``process_batch`` on every micro-batch.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent. It receives a staged
    DataFrame in the caller's session, which can be read repeatedly and has adaptive query execution enabled.
    """
    _run(
        warehouse,
        table,
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        pace,
        output_mode,
    )


def run_exactly_once(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    build_update: Callable[[DataFrame], MicroBatchUpdate],
    pace: Pace,
) -> None:
    """Like :func:`run`, but for non-idempotent updates: each is committed with its batch ID so replays are skipped."""
    last_batch_key = f"last batch of {table}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.note(last_batch_key)
        if last_batch_id is None or batch_id > last_batch_id:
            changes = build_update(batch_df)
            warehouse.commit(
                changes.append, changes.replace, notes={last_batch_key: batch_id}
            )

    _run(warehouse, table, stream_df, commit_batch, pace, "append")


def _run(
    warehouse: Warehouse,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    pace: Pace,
    output_mode: str,
) -> None:
    def process_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch against the latest commit, retrying on concurrent write conflicts."""
        with short_lived_stages():
            staged_df = staged(batch_df, warehouse.spark)
            while True:
                warehouse.reopen()
                with suppress(ConcurrentWriteError):
                    process_batch(staged_df, batch_id)
                    return

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_with_retry)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.location}/streams/{table}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.has(table):
        # No batch runs when there are no input files, so process an empty one to create the tables.
        process_batch(empty_dataframe(warehouse.spark, stream_df.schema), -1)
