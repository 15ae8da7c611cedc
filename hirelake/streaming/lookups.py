"""Streaming jobs over the by-id lookup request log.

Lookups are heavily skewed towards a few ids. A stateful streaming join would send all rows for a hot key to one
task, so these jobs join within each micro-batch, where adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from hirelake.functions import dates
from hirelake.operators.hire_counts import sum_counts
from hirelake.operators.keys import union_all
from hirelake.plans.lookups.by_id import resolve_lookups
from hirelake.schemas import CREATE_REQUESTS, LOOKUP_REQUESTS
from hirelake.scratch import staged
from hirelake.sources.keyed import filter_not_in_ledger
from hirelake.sources.requests import (
    filter_complete_hire_requests,
    explode_lookup_requests,
)
from hirelake.sources.warehouse import Warehouse, open_for_writing
from hirelake.streaming.runner import (
    CATCH_UP,
    Pace,
    MicroBatchUpdate,
    read_table_stream,
    run_exactly_once,
)

LOOKUP_MISSES = "lookup_misses"
SEEN_CREATES = "seen_hire_creates"
SEEN_LOOKUPS = "seen_hire_lookups"
READ_BACKS = "hire_read_backs"

_READ_BACK_WINDOW = 168 * dates.MICROS_PER_HOUR


def stream_lookup_misses(
    spark: SparkSession, location: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Resolve lookups as they arrive and count lookups and misses per UTC day and target table."""
    warehouse = open_for_writing(spark, location, output)
    group_columns = ["lookup_date", "target"]

    def aggregate_batch(batch_df: DataFrame) -> MicroBatchUpdate:
        daily_counts = resolve_lookups(batch_df, warehouse).groupBy(*group_columns)
        daily_counts = daily_counts.agg(
            count("*").alias("lookups"), count_if(~col("found")).alias("misses")
        )
        if warehouse.has(LOOKUP_MISSES):
            daily_counts = sum_counts(
                daily_counts.unionByName(warehouse.read(LOOKUP_MISSES)),
                group_columns,
                ["lookups", "misses"],
            )
        return MicroBatchUpdate(replace={LOOKUP_MISSES: daily_counts})

    lookups = explode_lookup_requests(
        read_table_stream(warehouse, LOOKUP_REQUESTS, pace)
    )
    dated_lookups = lookups.select(
        dates.timestamp_utc_day(col("received_at")).alias("lookup_date"),
        "target",
        "record_id",
    )
    run_exactly_once(warehouse, LOOKUP_MISSES, dated_lookups, aggregate_batch, pace)
    return warehouse.read(LOOKUP_MISSES)


def stream_lookups_after_create(
    spark: SparkSession, location: str, output: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Join the create and lookup streams to find hires looked up within a week of their create request.

    Returns all matching pairs, plus create requests with no match yet, whose lookup columns are null. Spark's
    stream-stream outer join requires a watermark, which would drop late rows and delay the most recent requests.
    Instead, both logs are persisted as tables and each micro-batch is joined with the relevant time range.
    """
    warehouse = open_for_writing(spark, location, output)
    create_requests = filter_complete_hire_requests(
        read_table_stream(warehouse, CREATE_REQUESTS, pace)
    ).withColumnRenamed("id", "employee_id")
    lookups = read_table_stream(warehouse, LOOKUP_REQUESTS, pace).dropna(
        subset="employee_id"
    )
    events = _to_events(create_requests, is_create=True).unionByName(
        _to_events(lookups, is_create=False)
    )
    run_exactly_once(
        warehouse,
        READ_BACKS,
        events,
        lambda batch_df: _match_batch(warehouse, batch_df),
        pace,
    )

    creates = warehouse.read(SEEN_CREATES).withColumnRenamed(
        "request_id", "create_request_id"
    )
    joined_df = creates.join(warehouse.read(READ_BACKS), "create_request_id", "left")
    created_at = timestamp_micros("time").alias("created_at")
    return joined_df.select(
        "create_request_id",
        "lookup_request_id",
        "employee_id",
        created_at,
        "looked_up_at",
    )


def _to_events(requests: DataFrame, is_create: bool) -> DataFrame:
    event_time = unix_micros("received_at").alias("time")
    return requests.select(
        lit(is_create).alias("is_create"), "request_id", "employee_id", event_time
    )


def _match_batch(warehouse: Warehouse, events: DataFrame) -> MicroBatchUpdate:
    """Match creates to lookups. Each pair is emitted exactly once, in the batch where its second row arrives."""
    creates = events.filter("is_create").drop("is_create").distinct()
    creates = staged(
        filter_not_in_ledger(creates, warehouse, SEEN_CREATES, "request_id")
    )
    lookups = events.filter(~col("is_create")).drop("is_create")
    pairs = [_join_read_backs(creates, lookups)]
    if warehouse.has(READ_BACKS):
        start_time, end_time = events.agg(
            F.min("time") - _READ_BACK_WINDOW, F.max("time") + _READ_BACK_WINDOW
        ).first()
        in_time_range = col("time").between(start_time, end_time)
        pairs.append(
            _join_read_backs(
                creates, warehouse.read(SEEN_LOOKUPS).filter(in_time_range)
            )
        )
        pairs.append(
            _join_read_backs(
                warehouse.read(SEEN_CREATES).filter(in_time_range), lookups
            )
        )
    return MicroBatchUpdate(
        append={
            SEEN_CREATES: creates,
            SEEN_LOOKUPS: lookups,
            READ_BACKS: union_all(pairs),
        }
    )


def _join_read_backs(creates: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join on employee id and week bucket, then filter on exact times. Each create's window spans two buckets."""
    week_bucket = dates.floor_div(col("time"), _READ_BACK_WINDOW)
    bucketed_creates = creates.withColumn(
        "week", explode(array(week_bucket, week_bucket + 1))
    ).alias("create")
    bucketed_lookups = lookups.withColumn("week", week_bucket).alias("lookup")
    in_window = (col("lookup.time") - col("create.time")).between(0, _READ_BACK_WINDOW)
    return (
        bucketed_creates.join(bucketed_lookups, ["employee_id", "week"])
        .filter(in_window)
        .select(
            col("create.request_id").alias("create_request_id"),
            col("lookup.request_id").alias("lookup_request_id"),
            timestamp_micros("lookup.time").alias("looked_up_at"),
        )
    )
