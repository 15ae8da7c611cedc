"""Pack tokenised documents into fixed-length training sequences and write them as NumPy files.

Every document ends with the end-of-document token. Documents longer than one sequence are split into full sequences
plus a remainder; other documents are never split, and no tokens are dropped. Documents are assigned to shards by a
seeded hash, which also shuffles the corpus. Each shard is packed independently by ``best_fit`` into two files:

* ``<shard>.npy``: the token id matrix, one row per sequence, padded with the end-of-document token. It can be
  memory-mapped.
* ``<shard>.npz``: compressed metadata. ``position_ids`` has the same shape and resets to 0 at each segment and at the
  padding. Row ``r`` contains segments ``row_offsets[r]`` up to ``row_offsets[r + 1]``. For each segment,
  ``segment_ends`` is the cumulative length within its row, and ``doc_ids`` and ``doc_offsets`` identify its source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from hirelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    to_list_array,
)
from hirelake.llm.best_fit import best_fit_decreasing
from hirelake.llm.blocks import partition_into_blocks
from hirelake.llm.tokenizer import Tokenizer
from hirelake.scratch import settled
from hirelake.sources.storage import create_empty_folder, list_files
from hirelake.sources.task_files import TaskFileSystems

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 7 << 20

_TOKENS_PER_BATCH = 1 << 19


def write_packed(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    seq_len: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into an empty folder and return ``(shard, documents, sequences, tokens)``.

    Each task holds one shard (about ``shard_bytes`` of text) in memory at a time. The output is independent of the
    input partitioning. Null text is treated as an empty document, duplicate rows are kept, and null ids are written
    as -1. Other columns are ignored. Empty input produces no files.
    """
    if seq_len < 1:
        raise ValueError("A sequence holds at least one token")
    folder = create_empty_folder(docs.sparkSession, folder)
    doc_id = coalesce(col("doc_id").cast("long"), lit(-1)).alias("doc_id")
    docs = docs.select(doc_id, make_valid_utf8("text").alias("text"))
    shards = partition_into_blocks(
        docs, shard_bytes, xxhash64(lit(seed), "doc_id", "text")
    )

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["block"][0].as_py()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        lengths, ids = tokenizer.encode_documents(rows["text"])
        rng = np.random.default_rng([abs(seed), shard])
        matrix, metadata = _pack_shard(
            rows["doc_id"].to_numpy(),
            lengths,
            ids,
            seq_len,
            tokenizer.end_of_document,
            rng,
        )
        with TaskFileSystems().publish(f"{folder}/{shard:08d}.npz") as file:
            np.savez_compressed(file, **metadata)
        with TaskFileSystems().publish(f"{folder}/{shard:08d}.npy") as file:
            np.save(file, matrix)
        return pa.table(
            {
                "shard": [shard],
                "documents": [len(rows)],
                "sequences": [len(matrix)],
                "tokens": [len(ids)],
            }
        )

    summary_schema = "shard long, documents long, sequences long, tokens long"
    return settled(
        shards.rows.groupBy("block").applyInArrow(write_shard, summary_schema)
    )


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence: ``(shard, row, n_tokens, input_ids, cu_seqlens, doc_ids, doc_offsets)``.

    ``cu_seqlens`` starts with 0 and ends with ``n_tokens``; position ids reset at each of its entries. Segment ``i``
    contains the tokens of document ``doc_ids[i]`` starting at ``doc_offsets[i]``.
    """

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield from _read_shard_sequences(path.removesuffix(".npy"))

    sequence_fields = "shard long, row long, n_tokens int, input_ids array<int>"
    segment_fields = (
        "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
    )
    return list_files(spark, folder, "*.npy").mapInArrow(
        read_shards, f"{sequence_fields}, {segment_fields}"
    )


def _pack_shard(
    doc_ids: np.ndarray,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    seq_len: int,
    pad_id: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Build a shard's token matrix and metadata. Rows are shuffled because packing puts long segments first."""
    segment_counts = -(-lengths // seq_len)
    doc_indices = element_row_indices(segment_counts)
    doc_offsets = concat_ranges(0, segment_counts) * seq_len
    widths = np.minimum(lengths[doc_indices] - doc_offsets, seq_len)
    bins, columns = best_fit_decreasing(widths, seq_len)
    rows = rng.permutation(bins.max() + 1)[bins]

    base_positions = np.arange(seq_len, dtype=np.min_scalar_type(seq_len - 1))
    matrix = np.full((rows.max() + 1, seq_len), pad_id, token_ids.dtype)
    position_ids = (
        base_positions
        - np.bincount(rows, widths)
        .astype(np.int64)
        .astype(base_positions.dtype)[:, None]
    )
    for row, column, width, start in np.column_stack(
        [rows, columns, widths, lengths_to_offsets(widths)[:-1]]
    ).tolist():
        matrix[row, column : column + width] = token_ids[start : start + width]
        position_ids[row, column : column + width] = base_positions[:width]

    segment_order = np.lexsort((columns, rows))
    return matrix, {
        "position_ids": position_ids,
        "row_offsets": lengths_to_offsets(np.bincount(rows)),
        "segment_ends": (columns + widths)[segment_order].astype(np.int32),
        "doc_ids": doc_ids[doc_indices[segment_order]],
        "doc_offsets": doc_offsets[segment_order],
    }


def _read_shard_sequences(base_path: str) -> Iterator[pa.RecordBatch]:
    with TaskFileSystems().open(f"{base_path}.npy") as file:
        matrix = np.load(file)
    with TaskFileSystems().open(f"{base_path}.npz") as file, np.load(file) as metadata:
        row_offsets = metadata["row_offsets"]
        segment_ends = metadata["segment_ends"]
        doc_ids = metadata["doc_ids"]
        doc_offsets = metadata["doc_offsets"]
    num_rows, seq_len = matrix.shape
    batch_size = max(1, _TOKENS_PER_BATCH // seq_len)
    for start in range(0, num_rows, batch_size):
        bounds = row_offsets[start : start + batch_size + 1]
        segments = slice(bounds[0], bounds[-1])
        counts = np.diff(bounds)
        input_ids = matrix[start : start + batch_size].astype(np.int32)
        yield pa.record_batch(
            {
                "shard": np.full(len(input_ids), int(base_path.rpartition("/")[2])),
                "row": start + np.arange(len(input_ids)),
                "n_tokens": segment_ends[bounds[1:] - 1],
                "input_ids": to_list_array(
                    np.full(len(input_ids), seq_len), input_ids.ravel()
                ),
                "cu_seqlens": to_list_array(
                    counts + 1,
                    np.insert(segment_ends[segments], bounds[:-1] - bounds[0], 0),
                ),
                "doc_ids": to_list_array(counts, doc_ids[segments]),
                "doc_offsets": to_list_array(counts, doc_offsets[segments]),
            }
        )
