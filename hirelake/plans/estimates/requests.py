"""Approximate statistics over the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    struct,
    trunc,
    unix_micros,
    when,
)

from hirelake.functions import dates
from hirelake.schemas import CREATE_REQUESTS, KEYED_TABLES, LOOKUP_REQUESTS
from hirelake.sources.requests import (
    filter_complete_hire_requests,
    explode_lookup_requests,
)
from hirelake.sources.warehouse import read_table

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def approx_reporting_lag(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in seconds between a hire and its create request, per month received."""
    requests = filter_complete_hire_requests(
        read_table(spark, location, CREATE_REQUESTS)
    )
    lags = requests.select(
        "request_id",
        trunc(dates.timestamp_utc_day(col("received_at")), "month").alias(
            "received_month"
        ),
        (unix_micros("received_at") - dates.epoch_micros(col("datetime"))).alias("lag"),
    ).distinct()
    lag_seconds = dates.floor_div(col("lag"), dates.MICROS_PER_SECOND)
    percentiles = percentile_approx(
        lag_seconds, list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    monthly_stats = lags.groupBy("received_month").agg(
        count("lag").alias("requests"),
        *[percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )
    return monthly_stats.filter(col("requests") > 0)


def approx_frequent_lookups(
    spark: SparkSession, location: str, one_in: int = 500
) -> DataFrame:
    """Find the heavy hitters, records with at least ``1 / one_in`` of all lookups, and their counts.

    The first pass uses ``2 * one_in`` counters to find candidates, with no false negatives. The second pass
    counts those candidates and groups the rest together, so the long tail of ids is never shuffled.
    """
    lookups = explode_lookup_requests(read_table(spark, location, LOOKUP_REQUESTS))
    record = struct("target", "record_id").alias("record")
    candidates = (
        lookups.select(record)
        .freqItems(["record"], support=1 / (2 * one_in))
        .first()[0]
    )

    is_candidate = lit(False)
    for table in KEYED_TABLES:
        ids = [
            candidate.record_id for candidate in candidates if candidate.target == table
        ]
        is_candidate |= (col("target") == table) & col("record_id").isin(ids)
    counts = lookups.groupBy(
        "target", when(is_candidate, col("record_id")).alias("record_id")
    ).count()
    frequent = counts.filter(
        col("count") * one_in >= counts.agg(F.sum("count")).scalar()
    ).dropna()
    return frequent.withColumnRenamed("count", "lookups_estimate")
