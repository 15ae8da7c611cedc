"""Task-local steps of a depth-limited suffix radix sort.

A window is the first ``depth`` bytes of a suffix. Its most significant digit is its anchor: the hash of a
minimizer, a substring selected by content alone (Roberts et al., 2004). Equal windows therefore have equal
anchors, and adjacent windows usually share one, so dozens can be shuffled as a single piece of text.
The remaining digits are the window's own bytes, five at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    concat_ranges,
    find_runs,
    mix64,
)
from hirelake.llm.texts import TextBuffer

_DIGIT_BYTES = 5
_DIGIT_BITS = np.uint64(8 * _DIGIT_BYTES)

# The group index and digit are packed into one 64-bit sort key, and every group has at least two members.
MAX_SUFFIXES = 2 << (64 - 8 * _DIGIT_BYTES)

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_NO_WINDOW = np.iinfo(np.uint64).max


class Pieces(NamedTuple):
    """Runs of consecutive windows sharing one anchor occurrence, with offsets ``starts`` and counts ``windows``."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> Pieces:
        """Select pieces by boolean mask or index array."""
        return Pieces(*(column[selection] for column in self))


def anchored_pieces(texts: TextBuffer, depth: int) -> Iterator[Pieces]:
    """Yield pieces covering every window that fits within one text, in order and in bounded batches."""
    num_candidates = 1 << max(0, (2 * depth // 3).bit_length() - 1)
    anchor_bytes = depth - num_candidates + 1
    ends = texts.offsets[1:]
    tail_lengths = np.minimum(np.diff(texts.offsets), depth - 1)
    crosses_boundary = np.zeros(len(texts.data), bool)
    crosses_boundary[concat_ranges(ends - tail_lengths, tail_lengths)] = True

    total_windows = len(texts.data) - depth + 1
    for batch_start in range(0, total_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, total_windows)
        # Pack a pseudo-random rank into the high bits and the position into the low bits, so the minimum gives both.
        minimizers = (
            texts.head(slice(batch_start, batch_end + num_candidates - 1), anchor_bytes)
            * GOLDEN_RATIO_64
        )
        minimizers &= ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        for level in range(num_candidates.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        minimizers[crosses_boundary[batch_start:batch_end]] = _NO_WINDOW
        starts, windows = find_runs(minimizers)
        is_valid = minimizers[starts] != _NO_WINDOW
        starts = starts[is_valid]
        windows = windows[is_valid]
        positions = batch_start + (minimizers[starts] & _POSITION_MASK).view(np.int64)
        yield Pieces(
            batch_start + starts,
            windows,
            mix64(texts.hashes(positions, np.full(len(positions), anchor_bytes))),
        )


def find_duplicate_windows(texts: TextBuffer, pieces: Pieces, depth: int) -> np.ndarray:
    """Return the sorted positions of windows in ``pieces`` that duplicate a window at an earlier position.

    Each pass sorts only the groups split by the current digit, then drops singletons. The groups that remain
    after ``depth`` bytes are exactly the duplicated windows.
    """
    pieces = pieces.take(np.argsort(pieces.anchors))
    suffixes, is_group_start = _drop_singletons(
        concat_ranges(pieces.starts, pieces.windows),
        changes(np.repeat(pieces.anchors, pieces.windows)),
    )
    if len(suffixes) >= MAX_SUFFIXES:
        raise ValueError(f"Cannot sort {len(suffixes)} suffixes at once")
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digits = texts.head(
            suffixes + byte_offset, min(_DIGIT_BYTES, depth - byte_offset)
        )
        splits = changes(digits) & ~is_group_start
        if not splits.any():
            continue
        boundaries = np.append(np.flatnonzero(is_group_start), len(suffixes))
        groups = np.searchsorted(boundaries, np.flatnonzero(splits), "right") - 1
        groups = groups[changes(groups)]
        sizes = boundaries[groups + 1] - boundaries[groups]
        members = concat_ranges(boundaries[groups], sizes)
        big_endian_digits = digits[members].byteswap() >> (np.uint64(64) - _DIGIT_BITS)
        keys = (
            np.repeat(groups.view(np.uint64) << _DIGIT_BITS, sizes) | big_endian_digits
        )
        order = np.argsort(keys)
        suffixes[members] = suffixes[members[order]]
        is_group_start[members] = changes(keys[order])
        suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
    group_starts = np.flatnonzero(is_group_start)
    earliest = np.repeat(
        np.minimum.reduceat(suffixes, group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    return np.sort(suffixes[suffixes != earliest])


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~is_group_start
    non_singleton[:-1] |= ~is_group_start[1:]
    return suffixes[non_singleton], is_group_start[non_singleton]
