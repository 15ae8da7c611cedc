"""Shingle sets, parity sketches and join keys for a set similarity join with no false negatives.

Each shingle is XORed into a sketch, so shared shingles cancel out and two sketches differ in no more positions than
their sets do. Sets with a Jaccard similarity of at least ``t`` differ in at most ``d = n (1 - t) / t`` shingles,
where ``n`` is the size of either set. Sketches are split into segments and each shingle affects only one, so at most
``d`` segments differ and any ``d + 1`` segments include a match. A segment's join key combines its index and bits.

The segment count must scale with set size, so sizes are bucketed into bands. Two sets are compared in the band of
the smaller one, so each set is also sketched for every lower band that could contain a similar set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    mix64,
)
from hirelake.llm.texts import TextBuffer

# Width, in 64-bit words, of the parity bitmap (one bit per shingle) used to prefilter candidates.
SCREEN_WORDS = 32

# Segments per allowed difference. The extra segments let a set skip keys dominated by common passages.
_SLACK_FACTOR = 1.75

_HALF_BITS = np.uint64(32)


class HashSets(NamedTuple):
    """Sets of 64-bit hashes, concatenated into one flat array."""

    sizes: np.ndarray
    members: np.ndarray


class Segments(NamedTuple):
    """Concatenated segment keys of all sketches, with each sketch's key count and source set index."""

    keys: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


def shingle_sets(texts: TextBuffer, shingle_size: int) -> HashSets:
    """Hash each text's distinct word shingles. Texts under ``shingle_size`` words yield one, or none without words."""
    words = texts.lower_ascii().words(~texts.is_white_space())
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross a text boundary.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = texts.hashes(
        words.starts, words.lengths
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.append(changes(shingles), True)
    is_first[offsets] = True
    return HashSets(
        np.diff(lengths_to_offsets(is_first)[offsets]), shingles[is_first[:-1]]
    )


def max_difference(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Return, for each set size, the maximum size of the symmetric difference with a similar set."""
    return sizes * (100 - min_percent) // min_percent


def _band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size. Band ``b`` covers sizes ``2 ** (b - 1)`` to ``2 ** b - 1``."""
    return np.frexp(sizes)[1].astype(np.int64)


def segment_keys(sets: HashSets, min_percent: int) -> Segments:
    """Build one sketch per set and candidate band. Each segment is a 64-bit XOR of the shingles assigned to it."""
    min_bands = _band(-(-sets.sizes * min_percent // 100))
    max_bands = _band(sets.sizes)
    band_counts = np.where(sets.sizes > 0, max_bands - min_bands + 1, 0)
    set_indices = element_row_indices(band_counts)
    bands = concat_ranges(min_bands, band_counts)
    counts = np.ceil(
        _SLACK_FACTOR * (max_difference((1 << bands) - 1, min_percent) + 1)
    ).astype(np.int64)

    sizes = sets.sizes[set_indices]
    shingles = sets.members[
        concat_ranges(lengths_to_offsets(sets.sizes)[set_indices], sizes)
    ]
    buckets = (
        (shingles >> _HALF_BITS) * np.repeat(counts.view(np.uint64), sizes)
        >> _HALF_BITS
    ).view(np.int64)
    segments = concat_ranges(bands << 40, counts).view(np.uint64) * GOLDEN_RATIO_64
    np.bitwise_xor.at(
        segments,
        buckets + np.repeat(lengths_to_offsets(counts)[:-1], sizes),
        shingles * GOLDEN_RATIO_64,
    )
    return Segments(mix64(segments), counts, set_indices)


def rarest_keys(
    segments: Segments, frequencies: np.ndarray, max_differences: np.ndarray
) -> np.ndarray:
    """Return a mask of join keys: those among each sketch's ``d + 1`` rarest that also occur in another sketch.

    This is prefix filtering. All sketches use the same key ordering, so the rarest key shared by two similar sets
    is preceded in each only by keys missing from the other, and there are at most ``d`` of those.
    """
    is_join_key = np.zeros(len(frequencies), bool)
    offsets = lengths_to_offsets(segments.counts)
    free_slots = (
        max_differences[segments.owners]
        + 1
        - np.diff(lengths_to_offsets(frequencies == 1)[offsets])
    )
    for sketch in np.flatnonzero(free_slots > 0).tolist():
        shared = offsets[sketch] + np.flatnonzero(
            frequencies[offsets[sketch] : offsets[sketch + 1]] > 1
        )
        is_join_key[
            shared[
                np.lexsort((segments.keys[shared], frequencies[shared]))[
                    : free_slots[sketch]
                ]
            ]
        ] = True
    return is_join_key


def parity_bitmaps(sets: HashSets) -> np.ndarray:
    """Build a bitmap of ``SCREEN_WORDS`` words per set, in which each shingle flips one bit."""
    bitmaps = np.zeros(len(sets.sizes) * SCREEN_WORDS, np.uint64)
    word_indices = (
        element_row_indices(sets.sizes) * SCREEN_WORDS
        + (sets.members >> np.uint64(6)).view(np.int64) % SCREEN_WORDS
    )
    np.bitwise_xor.at(
        bitmaps, word_indices, np.uint64(1) << (sets.members & np.uint64(63))
    )
    return bitmaps
