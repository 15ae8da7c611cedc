"""Resolve key conflicts between loads that are applied in order and stop at their first duplicate id.

A *claim* is a row with a ``unit``, a ``position`` and a key: an attempt by a file or batch to insert an id.
Units are processed in order, each by position. A unit is *rejected* at the first position whose key is null
or has already been accepted; none of its claims from there on are accepted. Claims at the same position are
accepted or rejected atomically and must have distinct keys.

Whether a key is a duplicate therefore depends on where earlier units stopped, which depends on still earlier ones.
Only claims that could be rejected, and those they conflict with, matter. Parallel passes resolve the definite cases.
The rest form connected components (the ``chain`` column), each of which needs a sequential scan. Independent
components are scanned in parallel, and large ones in chunks (the ``slab`` column).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    from_json,
    isnull,
    lead,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from hirelake.operators.components import connected_components
from hirelake.operators.keys import join_aggregated, taken_ids
from hirelake.operators.running import OrderedRows
from hirelake.scratch import PartitionedStage, staged

# Maximum claims per component that a task holds in memory. Claims at one position are never split across chunks.
SWEEP_LIMIT = 200_000

_ORDER_COLUMNS = ("unit", "position")

# Partition value reserved for rejections; chunk partitions are numbered from 0.
_REJECTIONS = -1


def find_first_rejections(
    claims: DataFrame,
    key: Sequence[str],
    stored: DataFrame | None = None,
    sweep_limit: int = SWEEP_LIMIT,
) -> DataFrame:
    """Return ``(unit, position)`` for every rejected unit, exactly as a sequential scan would.

    Ids in ``stored`` count as already inserted. Each pass finds the definite rejections and drops the later
    claims of those units. Passes continue only while they halve the pending claims, and the final scan reads
    each remaining claim once, so the work is linear in the number of claims.
    """
    rejections = claims.select(*_ORDER_COLUMNS).limit(0)
    pending = staged(_find_conflicting_claims(claims, key, stored))
    sizes = []
    while (size := pending.count()) > sweep_limit and (
        len(sizes) < 2 or 2 * size <= sizes[-1]
    ):
        new_rejections = (
            _find_definite_rejections(pending, key)
            if sizes
            else pending.filter("lost").select(*_ORDER_COLUMNS)
        )
        rejections = staged(
            _first_position_per_unit(rejections.unionByName(new_rejections))
        )
        pending = staged(
            _find_conflicting_claims(
                _filter_before_cutoff(pending, rejections).drop("lost"), key
            )
        )
        sizes.append(size)
    if not size:
        return rejections

    key_text = when(~col("lost"), to_json(struct(*key)))
    serialized = pending.select(
        *_ORDER_COLUMNS,
        to_json(struct("unit")).alias("unit_text"),
        key_text.alias("key_text"),
    )
    resolved = (
        _resolve_in_chunks(serialized, sweep_limit)
        if size > sweep_limit
        else _walk(serialized.withColumn("chain", lit(0)))
    )
    unit = from_json("name", claims.select("unit").schema)["unit"].alias("unit")
    return staged(
        _first_position_per_unit(
            rejections.unionByName(resolved.select(unit, "position"))
        )
    )


def _find_conflicting_claims(
    claims: DataFrame, key: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return claims with duplicate keys, plus those with a null or stored key, which are flagged as ``lost``.

    This avoids rescanning valid claims. Staging the conflicting keys lets Spark see when there are few or none,
    and a simple null predicate lets the scan skip row groups that have no null keys.
    """
    occurrences = claims.dropna(subset=list(key)).select(*key, lit(False).alias("lost"))
    if stored is not None:
        lookup_claims = claims.limit(0) if stored.isEmpty() else claims
        occurrences = occurrences.unionByName(
            taken_ids(stored, lookup_claims, key).withColumn("lost", lit(True))
        )
    key_counts = occurrences.groupBy(*key).agg(
        count("*").alias("uses"), bool_or("lost").alias("lost")
    )
    conflicting_keys = staged(key_counts.filter(col("uses") > 1).drop("uses"))
    null_key_claims = claims.filter(reduce(or_, map(isnull, key))).withColumn(
        "lost", lit(True)
    )
    return join_aggregated(claims, conflicting_keys, key).unionByName(null_key_claims)


def _first_position_per_unit(claims: DataFrame) -> DataFrame:
    return claims.groupBy("unit").agg(F.min("position").alias("position"))


def _filter_before_cutoff(claims: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep the claims before their unit's position in ``cutoffs``. Units without a cutoff keep all claims."""
    joined = join_aggregated(
        claims, cutoffs.select("unit", col("position").alias("end")), ["unit"], "left"
    )
    return joined.filter(col("end").isNull() | (col("position") < col("end"))).drop(
        "end"
    )


def _find_definite_rejections(claims: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``(unit, position)`` for claims that conflict with a definitely accepted claim.

    A claim is definitely accepted if it and all earlier claims in its unit are the first for their keys.
    """
    sort_key = struct(*_ORDER_COLUMNS)
    first_claims = claims.groupBy(*key).agg(F.min(sort_key).alias("leader"))
    ranked = staged(
        join_aggregated(claims, first_claims, key)
        .withColumn("leads", sort_key == col("leader"))
        .drop("leader")
    )
    later_claims = ranked.filter(~col("leads"))
    accepted = _filter_before_cutoff(
        ranked.filter("leads"), _first_position_per_unit(later_claims)
    )
    return later_claims.join(accepted.select(*key), list(key), "left_semi").select(
        *_ORDER_COLUMNS
    )


def _deduplicate_conflict_keys(claims: DataFrame) -> DataFrame:
    """Keep one key per set of conflicting ``(unit, position)`` pairs, since the others give the same outcome."""
    hashes = [bit_xor(xxhash64(lit(seed), "unit_text", "position")) for seed in (1, 2)]
    fingerprints = claims.groupBy("key_text").agg(struct(*hashes).alias("rivals"))
    return join_aggregated(
        claims,
        fingerprints.groupBy("rivals").agg(F.min("key_text").alias("key_text")),
        ["key_text"],
        "semi",
    )


def _with_conflict_components(claims: DataFrame) -> DataFrame:
    """Add ``chain``, a component id shared by units that conflict directly or transitively."""
    claims = claims.withColumn("node", xxhash64("unit_text"))
    min_nodes = claims.groupBy("key_text").agg(F.min("node").alias("b"))
    edges = join_aggregated(claims, min_nodes, ["key_text"]).select(
        col("node").alias("a"), "b"
    )
    labelled = claims.join(connected_components(edges), "node", "left")
    return labelled.withColumn("chain", coalesce("component", "node")).drop(
        "component", "node"
    )


def _resolve_in_chunks(claims: DataFrame, chunk_size: int) -> DataFrame:
    """Scan all components in parallel, ``chunk_size`` claims per component at a time.

    Each chunk is written once. Accepted keys and rejected units are forwarded directly to the next chunk that has them.
    """
    claims = staged(
        _with_conflict_components(staged(_deduplicate_conflict_keys(claims)))
    )
    offsets = OrderedRows.of(
        claims.groupBy("chain", *_ORDER_COLUMNS).count(), _ORDER_COLUMNS, ["chain"]
    ).sum_before("n", col("count"))
    claims = staged(
        claims.join(
            offsets.rows.select(
                *_ORDER_COLUMNS, expr(f"n div {chunk_size}").alias("slab")
            ),
            list(_ORDER_COLUMNS),
        )
    )
    for column in ("unit_text", "key_text"):
        next_chunk = (
            lead("slab")
            .over(Window.partitionBy(column).orderBy("slab"))
            .alias(f"{column}_again")
        )
        claims = join_aggregated(
            claims,
            claims.select(column, "slab").distinct().select("*", next_chunk),
            [column, "slab"],
        )

    chunks = PartitionedStage(claims.sparkSession, "slab")
    results = PartitionedStage(claims.sparkSession, "slab")
    chunks.add(claims.hint("rebalance", "slab"))
    for chunk_id in chunks.labels():
        chunk = chunks.read(chunk_id)
        if chunk_id:
            prior_state = results.read(chunk_id).select(
                "chain", col("name").alias("key_text")
            )
            chunk = chunk.unionByName(prior_state, allowMissingColumns=True)
        results.add(_walk(chunk))
    return results.read(_REJECTIONS)


def _walk(claims: DataFrame) -> DataFrame:
    """Scan each component sequentially. Rows with a null unit carry state from earlier chunks.

    Returns ``(chain, name, position, slab)``: the rejected units and the state to forward to later chunks.
    """
    input_cols = [
        "chain",
        "unit_text",
        "position",
        "key_text",
        "unit_text_again",
        "key_text_again",
    ]
    output_schema = pa.schema(
        {
            "chain": pa.int64(),
            "name": pa.string(),
            "position": pa.int64(),
            "slab": pa.int64(),
        }
    )

    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for component, component_rows in groupby(rows, key=itemgetter(0)):
            resolved, next_chunks, output_rows = {None}, {}, []
            for (unit, position), position_rows in groupby(
                component_rows, key=itemgetter(1, 2)
            ):
                *_, keys, unit_next_chunks, key_next_chunks = zip(*position_rows)
                next_chunks.update(
                    [(unit, unit_next_chunks[0]), *zip(keys, key_next_chunks)]
                )
                if unit is None or unit not in resolved and resolved.isdisjoint(keys):
                    resolved.update(keys)
                elif unit not in resolved:
                    resolved.add(unit)
                    output_rows.append((component, unit, position, _REJECTIONS))
            output_rows += [
                (component, name, None, chunk_id)
                for name, chunk_id in next_chunks.items()
                if chunk_id and name in resolved
            ]
            if output_rows:
                yield pa.record_batch(list(map(list, zip(*output_rows))), output_schema)

    claims = claims.withColumns(
        {
            column: lit(None).cast("long")
            for column in input_cols
            if column not in claims.columns
        }
    )
    sorted_claims = (
        claims.repartition("chain")
        .sortWithinPartitions("chain", *_ORDER_COLUMNS)
        .select(*input_cols)
    )
    return sorted_claims.mapInArrow(
        resolve_partition, "chain long, name string, position long, slab long"
    )
