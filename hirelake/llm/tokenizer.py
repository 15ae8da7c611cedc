"""Encode text columns as byte-level BPE token ids using a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hirelake.llm.arrays import (
    chunk_ranges,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from hirelake.llm.texts import TextBuffer, text_chunk_slices

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# False for any byte that can start a whitespace character.
_STARTS_NON_WHITESPACE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# The encoder overflows its stack at about a million consecutive whitespace characters, so long runs are split.
_MAX_WHITESPACE_RUN = 100_000
_WHITESPACE_RUN = re.compile(rf"\s{{2,{_MAX_WHITESPACE_RUN}}}")

_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 18


class Tokenizer:
    """Byte-level BPE tokenizer whose end-of-document id is the highest vocabulary rank plus one.

    The vocabulary is read on the driver and serialized with the tasks. ``path`` defaults to the multilingual
    vocabulary in ``TOKENIZER_DIR``. Input text never encodes to the end-of-document id.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
        ) as lines:
            self._ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        self.end_of_document = max(self._ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_document < 1 << 16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoder for individual texts, built lazily on first use."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.end_of_document, np.int32)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes

    def encode(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and the concatenated ids. Requires valid UTF-8; nulls produce no tokens."""
        lengths = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, self.dtype)]
        for rows in text_chunk_slices(column, _BYTES_PER_BATCH):
            pieces, text_offsets = _pretokenize(TextBuffer(column[rows]))
            distinct_offsets, distinct_ids = self._encode_distinct(pieces.dictionary)
            piece_indices = pieces.indices.to_numpy()
            sizes = np.diff(distinct_offsets)[piece_indices]
            token_offsets = lengths_to_offsets(sizes)
            lengths.append(np.diff(token_offsets[text_offsets]))
            for start, end in chunk_ranges(token_offsets, _TOKENS_PER_BATCH):
                ids.append(
                    distinct_ids[
                        concat_ranges(
                            distinct_offsets[piece_indices[start:end]], sizes[start:end]
                        )
                    ]
                )
        return np.concatenate(lengths), np.concatenate(ids)

    def encode_documents(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as ``encode`` does, appending the end-of-document id to each."""
        lengths, ids = self.encode(column)
        return lengths + 1, np.insert(ids, np.cumsum(lengths), self.end_of_document)

    def _encode_distinct(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' token offsets and ids. Adjacent pieces that cannot merge share one encoder call."""
        texts = TextBuffer(pieces)
        data = texts.data.tobytes()
        starts = texts.offsets[:-1]
        is_safe_boundary = _is_safe_split(texts.data, starts) & (
            np.diff(texts.offsets) > 1
        )
        boundaries = [0, *starts[~is_safe_boundary].tolist(), len(data)]
        chunks = [
            data[start:end].decode() for start, end in zip(boundaries, boundaries[1:])
        ]
        if np.diff(texts.offsets).max(initial=0) > _MAX_WHITESPACE_RUN:
            chunks = [
                part for chunk in chunks for part in _split_long_whitespace(chunk)
            ]
        ids = np.concatenate(
            [
                np.array(self.encoding.encode_ordinary(chunk), self.dtype)
                for chunk in chunks
            ]
        )
        return (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), texts.offsets),
            ids,
        )


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Count the tokens a text occupies in training data, including the end-of-document token."""

    def count(texts: pa.Array) -> pa.Array:
        counts = [
            tokenizer.encode(texts[rows])[0] + 1
            for rows in text_chunk_slices(texts, _BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return arrow_udf(count, "long")(make_valid_utf8(text))


def _split_long_whitespace(text: str) -> list[str]:
    boundaries = [
        0,
        *(
            run.end()
            for run in _WHITESPACE_RUN.finditer(text)
            if run.end() - run.start() == _MAX_WHITESPACE_RUN
        ),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _is_safe_split(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check for a space before non-whitespace, where the pattern always splits and both sides encode independently."""
    return (data[positions] == ord(" ")) & _STARTS_NON_WHITESPACE[
        data.take(positions + 1, mode="clip")
    ]


def _pretokenize(texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable pieces and return them with each text's piece offset.

    Most pieces repeat, so they are dictionary-encoded to tokenize each distinct piece only once.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    spaces = np.flatnonzero(texts.data == ord(" "))
    is_boundary[spaces] = _is_safe_split(texts.data, spaces)
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(
        np.diff(boundaries), texts.data
    ).dictionary_encode(), np.searchsorted(boundaries, texts.offsets)
