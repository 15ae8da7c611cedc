"""Partition documents into evenly sized blocks and compute corpus-wide frequencies of each block's keys.

Both deduplicators first check which of a document's fingerprints occur elsewhere, which rules out most of the
corpus. There are nearly as many fingerprints as words, so they are shuffled as arrays of four-byte values without
their documents. Each block requests the count of each distinct key once and gets replies only for repeated keys.

There is one counter (reducer) per block. With millions of blocks, an all-to-all shuffle would shrink the arrays to
one key each. Large corpora therefore route requests through a square grid of relays (intermediate aggregators),
which limits each sender's fan-out to the grid width. Both paths produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from hirelake.llm.arrays import from_list_array, look_up, find_runs, to_list_array

# Maximum number of counters a block sends to directly. Above this, per-row overhead costs more than a second hop.
MAX_RECEIVERS = 16_384

# Per-row overhead added to the text size, so that large numbers of empty documents still span many blocks.
_ROW_BYTES = 64
_HALF_BITS = np.uint64(32)

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


class DocumentBlocks(NamedTuple):
    """Documents with a ``block`` column, and the total number of blocks."""

    rows: DataFrame
    count: int


class _KeyCounts(NamedTuple):
    """Partial counts from a block or relay. Keys are distinct and sorted, with the counter id in the high 32 bits."""

    sender: int
    keys: np.ndarray
    counts: np.ndarray


def partition_into_blocks(
    docs: DataFrame, block_bytes: int, partition_hash: Column
) -> DocumentBlocks:
    """Assign rows by ``partition_hash`` to blocks of roughly ``block_bytes`` of ``text`` each."""
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES)
    ).first()[0]
    n_blocks = (total_bytes or 0) // block_bytes + 1
    return DocumentBlocks(
        docs.withColumn("block", pmod(partition_hash, lit(n_blocks))), n_blocks
    )


def with_key_frequencies(
    blocks: DocumentBlocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
    max_receivers: int = MAX_RECEIVERS,
) -> DataFrame:
    """Count the 64-bit hashes from ``extract_keys`` globally, then apply ``transform(block, lookup)`` to each block.

    ``lookup`` returns the global count of each of the block's keys, and counts are consistent across blocks.
    Keys with the same counter and low 32 bits collide, so a count may occasionally be overestimated but is never
    underestimated. ``max_receivers`` affects only the execution plan, not the result.
    """
    n_counters = np.uint64(blocks.count)

    def compact_keys(keys: np.ndarray) -> np.ndarray:
        return (
            (keys >> _HALF_BITS) * n_counters >> _HALF_BITS << _HALF_BITS
        ) | keys.astype(np.uint32)

    def count_keys(block: pa.Table) -> _KeyCounts:
        keys = compact_keys(extract_keys(block))
        keys.sort()
        run_starts, counts = find_runs(keys)
        return _KeyCounts(block["block"][0].as_py(), keys[run_starts], counts)

    def apply_transform(block: pa.Table, lookup: FrequencyLookup) -> pa.Table:
        return transform(block, lambda query_keys: lookup(compact_keys(query_keys)))

    by_block = blocks.rows.groupBy("block")
    if blocks.count <= max_receivers:
        return _aggregate_via_counters(by_block, count_keys, apply_transform, schema)
    return _aggregate_via_relays(
        by_block,
        count_keys,
        apply_transform,
        schema,
        width=math.isqrt(blocks.count - 1) + 1,
    )


def _aggregate_via_counters(
    groups: GroupedData,
    count_keys: Callable[[pa.Table], _KeyCounts],
    transform: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Sum key counts across groups, then apply ``transform(group, lookup)`` to each group.

    The high 32 bits of a key identify its counter, so only the low 32 bits are shuffled.
    """

    def build_requests(group: pa.Table) -> pa.Table:
        sender, keys, counts = count_keys(group)
        return _encode_messages(
            sender, (keys >> _HALF_BITS).view(np.int64), keys.astype(np.int32), counts
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        senders, keys, counts = _decode_messages(requests.sort_by("sender"))
        return _build_replies(requests, senders, keys, _sum_counts_by_key(keys, counts))

    def apply_transform(group: pa.Table, replies: pa.Table) -> pa.Table:
        senders, keys, totals = _decode_messages(replies)
        repeated_keys = senders.view(np.uint64) << _HALF_BITS | keys.view(np.uint32)
        return transform(
            group,
            lambda query_keys: look_up(query_keys, repeated_keys, totals, default=1),
        )

    msg_schema = "sender long, receiver long, keys array<int>, counts array<int>"
    replies = (
        groups.applyInArrow(build_requests, msg_schema)
        .groupBy("receiver")
        .applyInArrow(handle_requests, msg_schema)
    )
    return groups.cogroup(replies.groupBy("receiver")).applyInArrow(
        apply_transform, schema
    )


def _aggregate_via_relays(
    groups: GroupedData,
    count_keys: Callable[[pa.Table], _KeyCounts],
    transform: Callable[..., pa.Table],
    schema: str,
    width: int,
) -> DataFrame:
    """Aggregate like :func:`_aggregate_via_counters`, with an intermediate relay stage.

    Each relay pre-aggregates the counts that ``width`` groups send to ``width`` counters and requests their totals.
    """

    def build_requests(group: pa.Table) -> pa.Table:
        sender, keys, counts = count_keys(group)
        relays = sender // width * width + (keys >> _HALF_BITS).view(np.int64) // width
        return _encode_messages(sender, relays, keys.view(np.int64), counts)

    def sum_counts(requests: pa.Table) -> _KeyCounts:
        _, keys, counts = _decode_messages(requests)
        distinct_keys, key_indices = np.unique(
            keys.view(np.uint64), return_inverse=True
        )
        return _KeyCounts(
            requests["receiver"][0].as_py(),
            distinct_keys,
            np.bincount(key_indices, counts),
        )

    def handle_requests(requests: pa.Table, lookup: FrequencyLookup) -> pa.Table:
        senders, keys, _ = _decode_messages(requests.sort_by("sender"))
        return _build_replies(requests, senders, keys, lookup(keys.view(np.uint64)))

    def apply_transform(group: pa.Table, replies: pa.Table) -> pa.Table:
        _, repeated_keys, totals = _decode_messages(replies)
        return transform(
            group,
            lambda query_keys: look_up(
                query_keys, repeated_keys.view(np.uint64), totals, default=1
            ),
        )

    msg_schema = "sender long, receiver long, keys array<long>, counts array<int>"
    replies = _aggregate_via_counters(
        groups.applyInArrow(build_requests, msg_schema).groupBy("receiver"),
        sum_counts,
        handle_requests,
        msg_schema,
    )
    return groups.cogroup(replies.groupBy("receiver")).applyInArrow(
        apply_transform, schema
    )


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each input key's total count. Most keys occur once, so sort first to find the few needing a hash table."""
    sorted_keys = np.sort(keys)
    run_starts, run_lengths = find_runs(sorted_keys)
    repeated_keys = sorted_keys[run_starts[run_lengths > 1]]
    key_indices = look_up(
        keys, repeated_keys, np.arange(len(repeated_keys)), default=len(repeated_keys)
    )
    return np.where(
        key_indices < len(repeated_keys),
        np.bincount(key_indices, counts)[key_indices],
        counts,
    )


def _build_replies(
    requests: pa.Table, senders: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Build reply messages containing only the keys that occur more than once."""
    is_repeated = totals > 1
    return _encode_messages(
        requests["receiver"][0].as_py(),
        senders[is_repeated],
        keys[is_repeated],
        totals[is_repeated],
    )


def _encode_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one message row for each run of keys with the same receiver."""
    run_starts, lengths = find_runs(receivers)
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    routing_cols = {
        "sender": np.full(len(run_starts), sender),
        "receiver": receivers[run_starts],
    }
    return pa.table(
        {
            **routing_cols,
            "keys": to_list_array(lengths, keys),
            "counts": to_list_array(lengths, counts),
        }
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, keys = from_list_array(messages["keys"])
    return (
        np.repeat(messages["sender"].to_numpy(), lengths),
        keys,
        from_list_array(messages["counts"])[1],
    )
