"""Detect duplicate hires: exact duplicates, name typos, and re-entries with different attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    struct,
    when,
    xxhash64,
)

from hirelake.functions import dates
from hirelake.functions.text import folded
from hirelake.operators.components import connected_components
from hirelake.operators.hire_counts import ID_COLUMNS
from hirelake.operators.keys import (
    WINDOW_LIMIT,
    semi_join,
    join_aggregated,
    split_hot_keys,
)
from hirelake.operators.missing import HIRE_DEFAULTS, is_any_missing
from hirelake.operators.near_texts import find_fuzzy_candidates
from hirelake.operators.one_edit import one_edit_pairs
from hirelake.schemas import HIRE_COLUMNS, HIRE_VALUES, HIRES
from hirelake.scratch import settled, staged
from hirelake.sources.warehouse import open_for_writing, read_table


def dedupe_reloaded_hires(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate hires that differ only by id, keeping the lowest id and reporting the row count as ``copies``.

    Hires with a missing name or date cannot be reliably identified as duplicates, so they are always kept.
    """
    warehouse = open_for_writing(spark, location, output)
    hires = warehouse.read(HIRES)
    incomplete_row_id = when(is_any_missing(hires, ["name", "datetime"]), col("id"))
    deduplicated = hires.groupBy(*HIRE_VALUES, incomplete_row_id).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return warehouse.commit(
        replace={
            HIRES: deduplicated.select(*HIRE_COLUMNS, "copies").sortWithinPartitions(
                "id"
            )
        }
    )[HIRES]


def near_duplicate_hires(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of hires with the same department, job and UTC day whose normalized names are one edit apart.

    Only distinct spellings are compared. Matching pairs are then joined back to the individual hires.
    """
    blocking_keys = [*ID_COLUMNS, "day"]
    spelling_keys = [*blocking_keys, "text"]
    hires = read_table(spark, location, HIRES).dropna(subset=list(ID_COLUMNS))
    hires = hires.withColumns(
        {"day": dates.utc_day(col("datetime")), "text": folded(col("name"))}
    )
    hires = hires.filter(col("day").isNotNull() & (col("text") != ""))
    hires = settled(
        find_fuzzy_candidates(hires.select("id", "name", *spelling_keys), blocking_keys)
    )
    spellings = staged(hires.groupBy(*spelling_keys).agg(F.min("id").alias("id")))

    pairs = staged(one_edit_pairs(spellings, blocking_keys))
    matched_spellings = staged(
        semi_join(spellings, pairs.select(explode(array("a", "b")).alias("id")))
    )
    matched_hires = hires.select(
        *spelling_keys, struct("id", "name").alias("hire")
    ).join(matched_spellings, spelling_keys)
    for side in ("a", "b"):
        pairs = pairs.join(
            matched_hires.select(
                col("id").alias(side), col("hire").alias(f"{side}_hire")
            ),
            side,
        )
    first = least("a_hire", "b_hire")
    second = greatest("a_hire", "b_hire")
    return pairs.select(
        first["id"].alias("first_id"),
        second["id"].alias("second_id"),
        first["name"].alias("first_name"),
        second["name"].alias("second_name"),
    )


def same_person_clusters(
    spark: SparkSession, location: str, hours: int = 168
) -> DataFrame:
    """Cluster hires that are likely the same person, re-entered with a different date, job or department.

    Two hires match if they have the same normalized name, are at most ``hours`` apart, and share a
    department or job. Each cluster is a connected component of the match graph.
    """
    hires = read_table(spark, location, HIRES).withColumn("name", folded(col("name")))
    hires = staged(
        hires.select(
            "id", "name", *ID_COLUMNS, dates.epoch_micros(col("datetime")).alias("time")
        )
    )
    hires = hires.filter(
        col("time").isNotNull() & ~col("name").isin("", HIRE_DEFAULTS["name"].lower())
    )

    members = connected_components(
        settled(_build_edges(hires, hours * dates.MICROS_PER_HOUR))
    ).toDF("id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_aggregated(members, cluster_sizes, ["cluster_id"]).select(
        "id", "cluster_id", "cluster_size"
    )


def _build_edges(hires: DataFrame, gap: int) -> DataFrame:
    """Build at most a few edges per hire while preserving the connected components of the full match graph."""
    regular_hires, hot_key_hires = split_hot_keys(hires, xxhash64("name"), WINDOW_LIMIT)
    return _build_edges_by_name(regular_hires, gap).unionByName(
        _build_edges_by_time_bucket(hot_key_hires, gap)
    )


def _build_edges_by_name(hires: DataFrame, gap: int) -> DataFrame:
    """Link each hire to the previous same-name hire within ``gap``, per department and per job, in one shuffle."""
    previous_ids = []
    for id_column in ID_COLUMNS:
        window = Window.partitionBy("name", id_column).orderBy("time", "id")
        is_within_gap = isnotnull(id_column) & (
            col("time") - lag("time").over(window) <= gap
        )
        previous_ids.append(when(is_within_gap, lag("id").over(window)))
    linked = hires.repartition("name").select(
        array(*previous_ids).alias("earlier"), "id"
    )
    return linked.select(
        explode(array_distinct("earlier")).alias("a"), col("id").alias("b")
    ).dropna()


def _build_edges_by_time_bucket(hires: DataFrame, gap: int) -> DataFrame:
    """Build edges for skewed names with too many rows for one task, at most two per hire and one per bucket.

    Time buckets are ``gap`` wide, so all hires in a bucket match and each is linked to the bucket's lowest id.
    Consecutive buckets are linked if the last hire of one is within ``gap`` of the first hire of the next.
    """
    partition_keys = ["name", "shared_column", "shared_id"]
    bucket_keys = [*partition_keys, "cell"]
    bucketed = hires.withColumn("cell", dates.floor_div(col("time"), gap))
    bucketed = bucketed.unpivot(
        ["id", "name", "time", "cell"], list(ID_COLUMNS), "shared_column", "shared_id"
    ).dropna()
    buckets = staged(
        bucketed.groupBy(*bucket_keys).agg(
            F.min("id").alias("b"),
            F.min("time").alias("start"),
            F.max("time").alias("end"),
        )
    )
    intra_bucket_edges = bucketed.join(buckets, bucket_keys).select(
        col("id").alias("a"), "b"
    )

    window = Window.partitionBy(*partition_keys).orderBy("cell")
    is_within_gap = col("start") - lag("end").over(window) <= gap
    cross_bucket_edges = buckets.select(
        when(is_within_gap, lag("b").over(window)).alias("a"), "b"
    ).dropna()
    return intra_bucket_edges.unionByName(cross_bucket_edges)
