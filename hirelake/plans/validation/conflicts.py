"""Detect conflicts between feeds that supply their own ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, count, lit, when

from hirelake.operators.keys import semi_join, taken_ids, union_all
from hirelake.plans.validation.folders import parse_usable_folder_hires
from hirelake.schemas import (
    CREATE_REQUESTS,
    FOLDER_FILES,
    HIRE_BATCHES,
    HIRE_COLUMNS,
    HIRES,
)
from hirelake.scratch import staged
from hirelake.sources.requests import filter_complete_hire_requests
from hirelake.sources.warehouse import Warehouse


def _tag_with_source(source: str, hires: DataFrame) -> DataFrame:
    return hires.select(*HIRE_COLUMNS, lit(source).alias("source"))


def feed_id_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find hire ids with conflicting values, where a first-write-wins load would lose data.

    Returns each conflicting id with its record count (``claims``), number of distinct ``versions`` and ``sources``.
    """
    warehouse = Warehouse(spark, location)
    feeds = {
        HIRE_BATCHES: warehouse.read(HIRE_BATCHES).filter(col("id").isNotNull()),
        CREATE_REQUESTS: filter_complete_hire_requests(
            warehouse.read(CREATE_REQUESTS)
        ).distinct(),
        FOLDER_FILES: parse_usable_folder_hires(warehouse.read(FOLDER_FILES)),
    }
    incoming = staged(
        union_all(_tag_with_source(source, hires) for source, hires in feeds.items())
    )
    existing = warehouse.read(HIRES)
    records = incoming.unionByName(
        _tag_with_source(
            HIRES, semi_join(existing, staged(taken_ids(existing, incoming)))
        )
    )

    sources = sorted([*feeds, HIRES])
    versions = records.groupBy(*HIRE_COLUMNS).agg(
        count("*").alias("claims"),
        *[bool_or(col("source") == source).alias(source) for source in sources],
    )
    source_names = array_compact(
        array(*[when(bool_or(source), source) for source in sources])
    )
    id_summary = versions.groupBy("id").agg(
        F.sum("claims").alias("claims"),
        count("*").alias("versions"),
        source_names.alias("sources"),
    )
    return id_summary.filter(col("versions") > 1)
