"""Exact substring deduplication: remove long spans seen earlier in the corpus, using a radix sort of its suffixes.

Suffixes are only sorted up to the minimum duplicate length. The result is exact: hashes only group suffixes, and
equality is checked on the bytes. See ``suffix_sort`` for the radix digits. The passes are distributed as follows:

1. Count the leading digit (the anchor) over the corpus. Suffixes with a unique anchor need no further work, which
   filters out nearly all non-duplicate text.
2. Shuffle the remaining suffixes by anchor, in pieces, and sort them by their bytes.
3. Handle hot anchors separately to avoid skew: sort their suffixes locally first, then shuffle only the first
   occurrence in each group, partitioned by a hash of the whole window.
4. Shuffle the later occurrences in every group back to their source blocks and remove the spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import (
    changes,
    chunk_ranges,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_binary_array,
    to_list_array,
)
from hirelake.llm.blocks import (
    FrequencyLookup,
    partition_into_blocks,
    with_key_frequencies,
)
from hirelake.llm.suffix_sort import Pieces, anchored_pieces, find_duplicate_windows
from hirelake.llm.texts import TextBuffer

MIN_BYTES = 100
BLOCK_BYTES = 4 << 20
MAX_ANCHOR_FREQUENCY = 1024

_SUFFIXES_PER_BATCH = 1 << 16

# A piece is ``windows`` consecutive windows from byte ``start`` of a block. Null ``text`` marks known duplicates.
_PIECE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "block": pa.int64(),
        "start": pa.int64(),
        "windows": pa.int64(),
        "text": pa.binary(),
    }
)
_DUPLICATES_SCHEMA = pa.schema(
    [_PIECE_SCHEMA.field(name) for name in ("block", "start", "windows")]
)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = MAX_ANCHOR_FREQUENCY,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` with the removed ``(start, end)`` byte ranges and the remaining text.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier, either in a document
    with a smaller id or in the same document. Substrings never cross documents and are matched against the original
    input. ``kept`` is binary because a span may end mid-character. ``block_bytes`` and ``crowded`` (the hot anchor
    threshold) only affect performance.

    Null text is treated as empty. Rows with the same id are ordered by text, so the second copy of a duplicate row
    has all its windows removed. Rows with a null id cannot be ordered and are dropped. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).where(
        col("doc_id").isNotNull()
    )
    blocks = partition_into_blocks(docs, block_bytes, xxhash64("doc_id"))

    def get_anchors(block: pa.Table) -> np.ndarray:
        return _all_pieces(_sort_block(block)[1], min_bytes).anchors

    def get_unresolved(block: pa.Table, get_frequency: FrequencyLookup) -> pa.Table:
        return pa.Table.from_batches(
            _unresolved_pieces(block, get_frequency, min_bytes, crowded), _PIECE_SCHEMA
        )

    def find_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicates_in_stream(batches, min_bytes)

    def remove_spans(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _remove_duplicate_windows(block, duplicates, min_bytes)

    pieces = with_key_frequencies(
        blocks, get_anchors, get_unresolved, from_arrow_schema(_PIECE_SCHEMA)
    )
    by_anchor = pieces.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    duplicates = by_anchor.mapInArrow(
        find_duplicates, from_arrow_schema(_DUPLICATES_SCHEMA)
    ).withColumnRenamed("block", "home")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        blocks.rows.groupBy("block")
        .cogroup(duplicates.groupBy("home"))
        .applyInArrow(remove_spans, schema)
    )


def _sort_block(block: pa.Table) -> tuple[np.ndarray, TextBuffer]:
    """Return a block's ids and texts in a deterministic order, regardless of the input row order."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), TextBuffer(block["text"])


def _all_pieces(texts: TextBuffer, min_bytes: int) -> Pieces:
    empty = Pieces(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Pieces(*map(np.concatenate, zip(empty, *anchored_pieces(texts, min_bytes))))


def _find_consecutive_runs(
    positions: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions in a text. Both inputs must be sorted."""
    return find_runs(positions - np.arange(len(positions)) + text_indices)


def _unresolved_pieces(
    block: pa.Table, get_frequency: FrequencyLookup, min_bytes: int, crowded: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, texts = _sort_block(block)

    def to_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(texts.offsets, positions, "right") - 1

    def build_batch(
        starts: np.ndarray,
        windows: np.ndarray,
        anchors: np.ndarray | None = None,
        is_duplicate: bool = False,
    ):
        anchors = (
            texts.hashes(starts, np.full(len(starts), min_bytes))
            if anchors is None
            else anchors
        )
        text = (
            pa.nulls(len(starts), pa.binary())
            if is_duplicate
            else texts.spans(starts, windows + min_bytes - 1)
        )
        block_ids = np.full(len(starts), block["block"][0].as_py())
        return pa.record_batch(
            [
                anchors.view(np.int64),
                doc_ids[to_doc_indices(starts)],
                block_ids,
                starts,
                windows,
                text,
            ],
            _PIECE_SCHEMA,
        )

    pieces = _all_pieces(texts, min_bytes)
    counts = get_frequency(pieces.anchors)
    shared_pieces = pieces.take((counts > 1) & (counts <= crowded))
    hot_pieces = pieces.take(counts > max(crowded, 1))
    for start, end in chunk_ranges(
        lengths_to_offsets(shared_pieces.windows + min_bytes), 4 * _SUFFIXES_PER_BATCH
    ):
        yield build_batch(*shared_pieces.take(slice(start, end)))

    hot_pieces = hot_pieces.take(np.argsort(hot_pieces.anchors))
    for start, end in chunk_ranges(
        lengths_to_offsets(hot_pieces.windows), _SUFFIXES_PER_BATCH
    ):
        chunk = hot_pieces.take(slice(start, end))
        duplicates = find_duplicate_windows(texts, chunk, min_bytes)
        run_starts, run_lengths = _find_consecutive_runs(
            duplicates, to_doc_indices(duplicates)
        )
        yield build_batch(
            duplicates[run_starts],
            run_lengths,
            anchors=doc_ids[to_doc_indices(duplicates[run_starts])],
            is_duplicate=True,
        )
        first_seen = np.setdiff1d(
            concat_ranges(chunk.starts, chunk.windows), duplicates, assume_unique=True
        )
        for positions in np.array_split(
            first_seen, len(first_seen) * min_bytes // (4 * _SUFFIXES_PER_BATCH) + 1
        ):
            yield build_batch(positions, np.ones(len(positions), np.int64))


def _find_duplicates_in_stream(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in bounded chunks. Pieces must be sorted by anchor, then by corpus position."""
    carryover = None
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).select(_DUPLICATES_SCHEMA.names)
        batch = batch.filter(batch["text"].is_valid())
        for start, end in chunk_ranges(
            lengths_to_offsets(batch["windows"].to_numpy()), _SUFFIXES_PER_BATCH
        ):
            rows = (
                batch[start:end]
                if carryover is None
                else pa.concat_batches([carryover, batch[start:end]])
            )
            texts = TextBuffer(rows["text"])
            anchors = rows["anchor"].to_numpy()
            duplicates = find_duplicate_windows(
                texts,
                Pieces(texts.offsets[:-1], rows["windows"].to_numpy(), anchors),
                min_bytes,
            )
            row_indices = np.searchsorted(texts.offsets, duplicates, "right") - 1
            run_starts, run_lengths = _find_consecutive_runs(duplicates, row_indices)
            row_indices = row_indices[run_starts]
            starts = (
                rows["start"].to_numpy()[row_indices]
                + duplicates[run_starts]
                - texts.offsets[row_indices]
            )
            yield pa.record_batch(
                [rows["block"].to_numpy()[row_indices], starts, run_lengths],
                _DUPLICATES_SCHEMA,
            )
            # The last anchor may continue in the next chunk, which only needs one row per distinct text from it.
            tail = rows[int(np.searchsorted(anchors, anchors[-1])) :]
            carryover = tail.take(
                np.unique(tail["text"].dictionary_encode().indices, return_index=True)[
                    1
                ]
            )


def _remove_duplicate_windows(
    block: pa.Table, duplicates: pa.Table, min_bytes: int
) -> pa.Table:
    doc_ids, texts = _sort_block(block)
    duplicates = duplicates.sort_by("start")
    starts = duplicates["start"].to_numpy()
    max_ends = np.maximum.accumulate(
        starts + duplicates["windows"].to_numpy() + min_bytes - 1
    )
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    is_span_start = changes(rows)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    doc_bytes = np.diff(texts.offsets)
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": doc_bytes,
            "spans": to_list_array(np.bincount(rows, minlength=len(texts)), spans),
            "kept": to_binary_array(doc_bytes - removed_bytes, texts.data[keep_mask]),
        }
    )
