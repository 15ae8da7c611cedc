"""Key-based deduplication, joins and lookups that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
)

from hirelake.functions.bitmaps import bit_mask, numbers_in_word, word_index
from hirelake.scratch import staged

# Maximum number of rows per key to process with a window function in a single task.
WINDOW_LIMIT = 200_000

_NUM_BUCKETS = 2**14


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("winner")
    )
    return deduplicated.select(*key, "winner.*").select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Partial aggregation reduces the rows before the shuffle."""
    return _deduplicate_by_key(df, key, order, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation reduces the rows before the shuffle."""
    return _deduplicate_by_key(df, key, order, max_by)


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join key.

    By default Spark runs the aggregation and the join in one stage, where adaptive query execution cannot
    split a skewed partition. Rebalancing the smaller, aggregated side forces a stage boundary.
    """
    return df.join(aggregated_df.hint("rebalance"), list(key), how)


def semi_join(
    stored_df: DataFrame, lookup_df: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key occurs in ``lookup_df``.

    If ``lookup_df`` is small enough, Spark broadcasts it and only scans the stored table. Otherwise Spark
    cannot split a hot key on the lookup side of the join, so the lookup keys are deduplicated first.
    """
    return stored_df.join(lookup_df.select(*key).distinct(), list(key), "left_semi")


def split_hot_keys(
    df: DataFrame, key_hash: Column, limit: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(regular, hot)`` rows by their 64-bit ``key_hash``.

    A key is hot if its row count, or total ``weight``, exceeds ``limit``. Hash buckets are counted first, and
    individual keys only in buckets over the limit, so the shuffle stays small regardless of key cardinality.
    ``df`` is read several times.
    """

    def find_over_limit(weighted_df: DataFrame, column: str) -> DataFrame:
        totals = weighted_df.groupBy(column).agg(F.sum("_weight").alias("total"))
        return staged(totals.filter(col("total") > limit).select(column))

    weights = df.select(
        key_hash.alias("_crowded"),
        (lit(1) if weight is None else weight).alias("_weight"),
    )
    weights = weights.withColumn("_bucket", pmod("_crowded", lit(_NUM_BUCKETS)))
    hot_buckets = find_over_limit(weights, "_bucket")
    if hot_buckets.isEmpty():
        return df, df.limit(0)
    hot_keys = find_over_limit(
        weights.join(broadcast(hot_buckets), "_bucket", "left_semi"), "_crowded"
    )
    is_hot_key = key_hash == col("_crowded")
    return df.join(hot_keys, is_hot_key, "left_anti"), df.join(
        hot_keys, is_hot_key, "left_semi"
    )


def taken_ids(
    stored_df: DataFrame, lookup_df: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the distinct keys in both DataFrames. The key is ``id`` plus any columns that scope its uniqueness.

    Every load runs this against the whole stored table, so each task packs its ids into 64-bit bitmap words
    before the shuffle. Stored ids are dense, which makes the shuffle dozens of times smaller, and any
    number of duplicates of an id collapse into a single bit.
    """
    scope = [column for column in key if column != "id"]
    word = word_index(col("id")).alias("word")
    bit = bit_mask(col("id"))
    stored = stored_df.select(*scope, word, bit.alias("held"))
    lookup = lookup_df.select(*scope, word, bit.alias("asked"))
    words = stored.unionByName(lookup, allowMissingColumns=True).groupBy(*scope, "word")
    intersection = words.agg(
        bit_or("held").bitwiseAND(bit_or("asked")).alias("bits")
    ).filter(col("bits") != 0)
    ids = intersection.withColumn("id", explode(numbers_in_word(col("word"))))
    return ids.filter(col("bits").bitwiseAND(bit) != 0).select(*key)


def filter_to_id_range(
    stored_df: DataFrame, df: DataFrame, column: str = "id"
) -> DataFrame:
    """Filter ``stored_df`` to the range between the minimum and maximum id in ``df``, inclusive.

    The predicate is pushed down to the scan, so checking a few new rows reads only a few row groups of any table.
    """
    min_id, max_id = (
        bound[0].as_py()
        for bound in df.agg(F.min(column), F.max(column)).toArrow().columns
    )
    return stored_df.filter(col(column).between(lit(min_id), lit(max_id)))


def with_stored_flag(
    df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str] = ("id",),
    name: str = "stored",
) -> DataFrame:
    """Add a boolean column ``name`` that is true if the row's id exists in ``stored_df``. ``df`` is read twice."""
    existing_ids = taken_ids(stored_df, df, key).withColumn(name, lit(True))
    return df.join(existing_ids, list(key), "left").fillna({name: False})


def exclude_stored(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``stored_df``. ``df`` is read twice."""
    return df.join(taken_ids(stored_df, df, key), list(key), "left_anti").select(
        *df.columns
    )


def largest_id(df: DataFrame) -> int | None:
    """Return the maximum ``id``, or None if ``df`` is empty."""
    return df.agg(F.max("id")).first()[0]
