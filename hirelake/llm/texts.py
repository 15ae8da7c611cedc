"""Represent a text column as a contiguous UTF-8 buffer for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_ranges,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    to_binary_array,
    combine_chunks,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of words. Text ``i`` contains the words at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """Concatenated texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.offsets = offsets - offsets[0]
        size = int(self.offsets[-1])
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.data = padded[:size]
        # Strided view that reads the eight bytes at each position as a little-endian uint64.
        self.octets = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> TextBuffer:
        """Lowercase ASCII letters in place."""
        self.data |= (self.data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
        return self

    def is_white_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a letter or digit.

        Non-ASCII characters count as alphanumeric unless they are in the punctuation, symbol and emoji blocks:
        U+0080 to U+00BF, U+2000 to U+303F and U+1F000 to U+1FFFF.
        """
        data = self.data
        mask = (
            ((data | np.uint8(32)) - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        lead_positions = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
        lead = data[lead_positions]
        second = data.take(lead_positions + 1, mode="clip")
        symbol_masks = [
            lead == 0xC2,
            (lead == 0xE2) | (lead == 0xE3) & (second == 0x80),
            (lead == 0xF0) & (second == 0x9F),
        ]
        mask.put(
            concat_ranges(lead_positions, np.select(symbol_masks, [2, 3, 4])),
            False,
            mode="clip",
        )
        return mask

    def words(self, word_mask: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes set in ``word_mask``, split at text boundaries."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(word_mask & ~continues_word[1:])
        return WordSpans(
            starts, inclusive_ends - starts + 1, np.searchsorted(starts, self.offsets)
        )

    def head(
        self, positions: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return up to the first eight bytes of each span as a little-endian uint64."""
        return self.octets[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte span."""
        hashes = mix64(self.head(starts, lengths) + GOLDEN_RATIO_64) + lengths.astype(
            np.uint64
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        offsets = concat_ranges(1, tail_counts) << 3
        tail_blocks = self.head(
            np.repeat(starts[long_spans], tail_counts) + offsets,
            np.repeat(lengths[long_spans], tail_counts) - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Extract the byte spans into an Arrow binary array."""
        return to_binary_array(lengths, self.data[concat_ranges(starts, lengths)])


def text_chunk_slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text each. An oversized text gets its own slice."""
    sizes = combine_chunks(pc.binary_length(column)).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in chunk_ranges(lengths_to_offsets(sizes), max_bytes)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to ``max_bytes`` of ``text`` to bound downstream memory use."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunk_slices(batch["text"], max_bytes)
    )
