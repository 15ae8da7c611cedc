"""Rank hires by anomaly score to prioritise manual review.

The score is histogram-based, following Goldstein and Dengel (2012). Each feature is a value conditioned on a
context, such as department given job. A feature's *rarity* is ``n`` if one in ``n`` hires in that context has
a value at least as rare, so naturally high-cardinality features do not inflate the score.

The score is ``log2`` of the mean rarity, which is the harmonic mean p-value of Wilson (2019) in bits. One
clear anomaly therefore outranks any number of mildly unusual features.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    length,
    lit,
    log,
    log2,
    nullif,
    shiftright,
    substring,
    trunc,
    weekday,
    when,
    xxhash64,
    year,
)

from hirelake.functions import dates
from hirelake.functions.names import name_format_mask
from hirelake.functions.text import mask_digits
from hirelake.operators.hire_counts import with_known_flag
from hirelake.operators.keys import join_aggregated
from hirelake.operators.running import with_row_number
from hirelake.schemas import DEPARTMENTS, HIRE_COLUMNS, HIRES, JOBS
from hirelake.scratch import staged
from hirelake.session import run_concurrently
from hirelake.sources.warehouse import read_tables

# Hires whose ids differ only in this many low bits were entered at about the same time.
_ENTRY_BLOCK_BITS = 9


def score_suspicious_hires(spark: SparkSession, location: str) -> DataFrame:
    """Return each hire with its anomaly ``score``, top contributing feature as ``reason`` and 1-based ``review_rank``."""
    features = _feature_definitions()
    bin_columns = {}
    for feature, (context_columns, value_columns) in features.items():
        bin_columns |= {
            f"{feature}_context": _null_safe_hash(context_columns),
            f"{feature}_bin": _null_safe_hash(context_columns + value_columns),
        }
    hires = _with_features(*read_tables(spark, location, HIRES, DEPARTMENTS, JOBS))
    hires = staged(hires.withColumns(bin_columns).select(*HIRE_COLUMNS, *bin_columns))

    # Stage each histogram separately, so one that grows with the data does not force a shuffle join for the rest.
    for histogram in run_concurrently(
        spark,
        *[
            partial(staged, _compute_rarity_scores(hires, feature))
            for feature in features
        ],
    ):
        hires = hires.join(histogram, histogram.columns[0])
    rarities = {feature: col(f"{feature}_rarity") for feature in features}
    score = log2(sum(rarities.values()) / len(features))
    max_rarity = nullif(greatest(*rarities.values()), lit(1.0))
    reason = coalesce(
        *[when(rarity == max_rarity, feature) for feature, rarity in rarities.items()]
    )
    scored_hires = hires.select(
        *HIRE_COLUMNS, score.alias("score"), reason.alias("reason")
    )
    return with_row_number(scored_hires, [desc("score"), "id"], "review_rank")


def _with_features(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    hires = with_known_flag(hires, departments, "department_id", "department_known")
    hires = with_known_flag(hires, jobs, "job_id", "job_known")
    return hires.withColumns(
        {
            "day": dates.parse_local_date(col("datetime")),
            "shape": mask_digits(col("datetime")),
        }
    )


def _feature_definitions() -> dict[str, tuple[list[Column], list[Column]]]:
    """Return the context columns and value columns for each feature."""
    name = col("name")
    day = col("day")
    datetime_format = col("shape")
    department = col("department_id")
    job = col("job_id")
    return {
        "name": ([], [name_format_mask(name), floor(log(8.0, length(name) + 8))]),
        "date_form": ([], [datetime_format, day.isNull()]),
        "time_of_week": (
            [datetime_format, day.isNull()],
            [weekday(day) >= 5, substring("datetime", 12, 2)],
        ),
        "year": ([day.isNull()], [year(day)]),
        "entry_delay": (
            [shiftright("id", _ENTRY_BLOCK_BITS), day.isNull()],
            [trunc(day, "quarter")],
        ),
        "department": ([], [col("department_known"), department.isNull()]),
        "job": ([], [col("job_known"), job.isNull()]),
        "combination": (
            [when(col("job_known"), job), col("department_known")],
            [department],
        ),
    }


def _null_safe_hash(columns: list[Column]) -> Column:
    """Hash the columns together. ``xxhash64`` skips nulls, so each is hashed separately first to preserve its position."""
    return xxhash64(lit(len(columns)), *[xxhash64(column) for column in columns])


def _compute_rarity_scores(hires: DataFrame, feature: str) -> DataFrame:
    """Compute each bin's rarity. The window runs over distinct bin sizes, at most sqrt(2n) rows for n hires."""
    context_col = f"{feature}_context"
    bin_counts = hires.groupBy(context_col, f"{feature}_bin").agg(
        count("*").alias("size")
    )
    hires_by_bin_size = bin_counts.groupBy(context_col, "size").agg(
        F.sum("size").alias("hires")
    )
    context_window = Window.partitionBy(context_col)
    rarity = F.sum("hires").over(context_window) / F.sum("hires").over(
        context_window.orderBy("size")
    )
    scored_bins = join_aggregated(
        bin_counts,
        hires_by_bin_size.withColumn(f"{feature}_rarity", rarity),
        [context_col, "size"],
    )
    return scored_bins.select(f"{feature}_bin", f"{feature}_rarity")
