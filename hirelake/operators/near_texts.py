"""Blocking for fuzzy matching: prefilter to rows whose text may be one edit or transposition from another.

Pair generation shuffles every text many times, although few texts have a match. This filter partitions texts into
*blocks* and uses hashes to find the candidates within each. A normal group is one block, so its rows are shuffled
once. An oversized group is blocked by prefix and again by suffix, since a single edit leaves one of the two intact.
Blocks that are still too large for a single task bypass the filter, and all their rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    xxhash64,
)

from hirelake.operators.keys import split_hot_keys

# Maximum size, in code points, of a block that a single task holds in memory.
BLOCK_LIMIT = 2_000_000


def find_fuzzy_candidates(
    df: DataFrame,
    group: Sequence[str] = (),
    any_of: Sequence[str] = (),
    side: str | None = None,
    block_limit: int = BLOCK_LIMIT,
) -> DataFrame:
    """Return every row whose ``text`` is one edit or adjacent transposition from another in its group.

    The result may include false positives. With ``any_of`` the two rows must also match on one of those columns,
    and with ``side`` they must differ in that boolean column. Duplicate rows are preserved. ``df`` is read
    several times.
    """
    text, width = col("text"), col("_width")
    weight = length(text) + 1
    texts = df.filter(text.isNotNull())
    small_groups, large_groups = split_hot_keys(
        texts, xxhash64(lit(0), *group), block_limit, weight
    )
    large_groups = large_groups.withColumn("_width", explode(_affix_widths(text)))
    block_key = xxhash64(*group, width, F.left(text, width), F.right(text, -width))
    large_groups, oversized_blocks = split_hot_keys(
        large_groups, block_key, block_limit, weight
    )

    # Recompute the block hashes after the shuffle, because they would not compress in the shuffle data.
    blocked_df = small_groups.unionByName(
        large_groups, allowMissingColumns=True
    ).repartition(block_key)
    blocked_df = blocked_df.withColumn("_block", block_key).sortWithinPartitions(
        "_block"
    )
    candidates = _filter_by_deletion_match(blocked_df, any_of, side).unionByName(
        oversized_blocks
    )

    # Duplicate rows are kept or dropped together in each block, so the maximum count is their original count.
    block_counts = candidates.groupBy(*df.columns, "_width").agg(
        count("*").alias("_copies")
    )
    row_counts = block_counts.groupBy(*df.columns).agg(
        F.max("_copies").cast("int").alias("_copies")
    )
    return row_counts.withColumn(
        "_copies", explode(array_repeat(lit(True), "_copies"))
    ).drop("_copies")


def _affix_widths(text: Column) -> Column:
    """Return the prefix widths and negated suffix widths to block on. Any match shares at least one of these affixes.

    The longer text's prefix and suffix are at least one code point apart, so even a transposition cannot change both.
    Four consecutive lengths share a width, so most texts need no extra blocks to match texts one code point longer.
    """
    widths = [
        (greatest(length(text) - offset, lit(0)) / 4).cast("int") * 2
        for offset in (1, 0)
    ]
    return array_distinct(array(*widths, *[-width for width in widths]))


def _filter_by_deletion_match(
    blocked_df: DataFrame, any_of: Sequence[str], side: str | None
) -> DataFrame:
    """Keep rows that match a different text in their block after deleting at most one code point from each.

    ``blocked_df`` must be partitioned and sorted by block.
    """
    schema = blocked_df.drop("_block").schema
    scopes = {f"_in_{column}": xxhash64("_block", column) for column in any_of} or {
        "_in_block": col("_block")
    }
    scope_names = list(scopes)

    def filter_batches(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def iter_complete_blocks():
            buffer, current_block = [], None
            for batch in filter(len, batches):
                blocks = batch["_block"].to_numpy()
                if blocks[-1] != current_block:
                    current_block = blocks[-1]
                    start = int(np.searchsorted(blocks, current_block))
                    yield pa.Table.from_batches([*buffer, batch.slice(0, start)])
                    buffer, batch = [], batch.slice(start)
                buffer.append(batch)
            if buffer:
                yield pa.Table.from_batches(buffer)

        def compute_deletion_hashes(texts):
            """Return the hashes of all single-deletion variants, their row indices, and the full-text hashes."""
            # Append a zero-valued sentinel to each text. Deleting the sentinel yields the full text.
            sizes = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
            ends = np.cumsum(sizes)
            joined = "\0".join(texts.to_numpy()) + "\0"
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32) + np.uint32(1)
            codes[ends - 1] = 0
            positions = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
            weights = np.random.default_rng(0).integers(
                2**64, size=sizes.max(), dtype=np.uint64
            )
            terms = codes * weights[positions]
            shifted_terms = codes * weights[positions - 1]
            prefix_sums = np.cumsum(terms) - terms
            shifted_sums = np.cumsum(shifted_terms)
            hashes = (
                prefix_sums
                - shifted_sums
                + np.repeat(shifted_sums[ends - 1] - prefix_sums[ends - sizes], sizes)
            )
            return hashes, np.repeat(np.arange(len(sizes)), sizes), hashes[ends - 1]

        def find_matching_rows(hashes, row_indices, attributes):
            """Group rows by hash and return the row indices of groups in which every attribute varies."""
            # Pack the row index into the hash's low bits so that a single sort orders both.
            row_mask = np.uint64(2 ** int(row_indices[-1]).bit_length() - 1)
            packed = np.sort(hashes & ~row_mask | row_indices.view(np.uint64))
            match_positions = np.flatnonzero((packed[1:] ^ packed[:-1]) <= row_mask)
            left, right = (
                (packed[match_positions + offset] & row_mask).view(np.int64)
                for offset in (0, 1)
            )
            run_ids = np.cumsum(np.diff(match_positions, prepend=-2) > 1)
            varies = np.all(
                [
                    np.bincount(run_ids, attr[left] != attr[right])[run_ids] > 0
                    for attr in attributes
                ],
                axis=0,
            )
            return np.concatenate([left[varies], right[varies]])

        for table in filter(len, iter_complete_blocks()):
            hashes, row_indices, text_hashes = compute_deletion_hashes(table["text"])
            attributes = (
                [text_hashes, table[side].to_numpy()] if side else [text_hashes]
            )
            mask = np.zeros(len(table), bool)
            for scope in scope_names:
                mask[
                    find_matching_rows(
                        hashes + table[scope].to_numpy().view(np.uint64)[row_indices],
                        row_indices,
                        attributes,
                    )
                ] = True
            yield from table.select(schema.names).filter(pa.array(mask)).to_batches()

    return blocked_df.withColumns(scopes).mapInArrow(filter_batches, schema)
