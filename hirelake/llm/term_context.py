"""Tokenize texts and use nearby words and punctuation to score whether a term is used directly or quoted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import to_binary_array
from hirelake.llm.texts import TextBuffer

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called calls calling quoted quote word words term insult slur "
    "sagte schrieb nannte zitiert wort begriff beleidigung "
    "dit écrit traité cité mot terme insulte "
    "dijo escribió llamó citó palabra término insulto"
).split()
ADDRESSING_WORDS = (
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)

# Opening, closing and ambiguous quotation marks. An ambiguous mark opens a quote if a word directly follows it.
OPENING_MARKS = "„«"
CLOSING_MARKS = "”»"
TWO_WAY_MARKS = '"“'

# Maximum distance, in words, from a term to a cue word and to a quotation mark.
CUE_WINDOW, QUOTE_WINDOW = 4, 12

# Baseline log-odds that a term is used directly, followed by the adjustment for each context feature.
_PLAIN = 3.0
_QUOTED = -5.0
_REPORTED = -2.5
_ADDRESSED = 1.0

# Characters treated as obfuscated letters when they appear between two alphanumeric characters.
OBFUSCATION_CHARS = b"!$*@"


class TokenizedTexts:
    """Lowercased texts as dictionary-encoded words: word ``i`` is ``vocabulary[ids[i]]``. Requires valid UTF-8."""

    def __init__(self, column: pa.Array):
        self._texts = texts = TextBuffer(pc.utf8_lower(column))
        self._inside = word_mask = texts.is_alphanumeric()
        gaps = (
            np.flatnonzero(
                word_mask[:-2]
                & ~word_mask[1:-1]
                & word_mask[2:]
                & (texts.data[1:-1] != ord(" "))
            )
            + 1
        )
        gaps = gaps[np.isin(texts.data[gaps], list(OBFUSCATION_CHARS))]
        word_mask[
            gaps[~np.isin(gaps, texts.offsets) & ~np.isin(gaps + 1, texts.offsets)]
        ] = True
        self._starts, lengths, self.offsets = texts.words(word_mask)
        encoded = (
            to_binary_array(lengths, texts.data[word_mask])
            .view(pa.string())
            .dictionary_encode()
        )
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def context_scores(self, word_indices: np.ndarray) -> np.ndarray:
        """Score each word from near 0 (clearly quoted) to near 1 (clearly used directly)."""
        text_indices = self.owners(word_indices)
        starts = self.offsets[text_indices]
        ends = self.offsets[text_indices + 1]
        windows = word_indices[:, None] + np.arange(-CUE_WINDOW, CUE_WINDOW + 1)
        neighbours = self.vocabulary.take(
            self.ids[windows.clip(starts[:, None], ends[:, None] - 1)].ravel()
        )

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            return (
                pc.is_in(neighbours, pa.array(cues))
                .to_numpy(zero_copy_only=False)
                .reshape(windows.shape)
                .any(axis=1)
            )

        log_odds = _PLAIN + _QUOTED * self._is_quoted(word_indices, text_indices)
        log_odds += _REPORTED * has_nearby_cue(
            REPORTING_WORDS
        ) + _ADDRESSED * has_nearby_cue(ADDRESSING_WORDS)
        return 1 / (1 + np.exp(-log_odds))

    def _is_quoted(
        self, word_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Check whether each word's previous quotation mark opens and its next closes, both nearby and in its text."""
        positions, is_opening = self._quotation_marks()
        if not len(positions):
            return np.zeros(len(word_indices), bool)
        next_marks = np.searchsorted(positions, self._starts[word_indices])
        before = (next_marks - 1).clip(0)
        after = next_marks.clip(max=len(positions) - 1)
        next_words = np.searchsorted(self._starts, positions)
        nearby = (word_indices - next_words[before] <= QUOTE_WINDOW) & (
            next_words[after] - word_indices - 1 <= QUOTE_WINDOW
        )
        in_text = (positions[before] >= self._texts.offsets[text_indices]) & (
            positions[after] < self._texts.offsets[text_indices + 1]
        )
        return is_opening[before] & ~is_opening[after] & nearby & in_text

    def _quotation_marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte position of each quotation mark and whether it opens a quote."""
        data = self._texts.data
        positions = np.flatnonzero((data == ord('"')) | (data >= 0xC2) & ~self._inside)
        is_mark, is_opening = np.zeros((2, len(positions)), bool)
        for mark in OPENING_MARKS + CLOSING_MARKS + TWO_WAY_MARKS:
            mark_bytes = mark.encode()
            matches = self._texts.head(positions, len(mark_bytes)) == int.from_bytes(
                mark_bytes, "little"
            )
            mark_ends = positions[matches] + len(mark_bytes)
            precedes_word = self._inside.take(mark_ends, mode="clip") & ~np.isin(
                mark_ends, self._texts.offsets
            )
            is_mark[matches] = True
            is_opening[matches] = (
                precedes_word if mark in TWO_WAY_MARKS else mark in OPENING_MARKS
            )
        return positions[is_mark], is_opening[is_mark]
