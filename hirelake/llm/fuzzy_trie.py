"""Fuzzy lexicon lookup using Levenshtein automata over a trie of terms.

Each word has its own bit-parallel automaton (Wu and Manber, 1992): bit ``i`` of row ``e`` is set when the characters
consumed so far are within ``e`` edits of the word's first ``i`` characters. A trie branch is pruned as soon as the
automaton has no active state, so each word visits only a small part of the lexicon. Traversal is vectorized over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    chunk_ranges,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
)
from hirelake.llm.term_context import OBFUSCATION_CHARS
from hirelake.llm.texts import TextBuffer

# Minimum term lengths that allow one and two edits. Fuzzy matching on short terms gives too many false positives.
LETTERS_PER_EDIT = (5, 9)
MAX_EDITS = len(LETTERS_PER_EDIT)

# Shorter terms still match their obfuscated spellings, provided that at least two letters remain unchanged.
_MIN_OBFUSCATION_LETTERS = 3
_SUBSTITUTE_CHARS = OBFUSCATION_CHARS.decode() + digits
_SIMILAR_LETTERS = {"u": "v"}

_MAX_WORD_LETTERS = 63
MAX_TERM_LETTERS = _MAX_WORD_LETTERS - MAX_EDITS

_STEPS_PER_BATCH = 1 << 15
_MASKS_PER_BATCH = 1 << 19
_ONE = np.uint64(1)


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance at which a word still matches ``term``."""
    return sum(len(term) >= min_length for min_length in LETTERS_PER_EDIT)


def _disguises(term: str) -> Iterator[str]:
    """Yield obfuscated spellings with one letter doubled, or replaced by a symbol, digit or similar-looking letter."""
    for pos, letter in enumerate(term):
        if letter.isalpha():
            for replacement in (
                2 * letter,
                *_SUBSTITUTE_CHARS,
                *_SIMILAR_LETTERS.get(letter, ""),
            ):
                yield term[:pos] + replacement + term[pos + 1 :]


class FuzzyTrie:
    """Trie of terms with 1 to ``MAX_TERM_LETTERS`` letters. Node ids are breadth-first, so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        last_letters = np.array(
            [ord(prefix[-1]) if prefix else 0 for prefix in prefixes], np.uint32
        )
        self._alphabet, self._letters = np.unique(last_letters, return_inverse=True)
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._children) + 1

        # Per node: the term that ends there, plus its subtree's maximum edit distance and bitmask of word lengths.
        self._term = np.full(len(prefixes), -1)
        self._allowed = np.array([allowed_edits(term) for term in terms], np.int64)
        edits_below = [0] * len(prefixes)
        lengths_below = [0] * len(prefixes)
        for term_id, term in reversed(list(enumerate(terms))):
            self._term[node_by_prefix[term]] = term_id
            edits = allowed_edits(term)
            for node in (node_by_prefix[term[:end]] for end in range(len(term) + 1)):
                edits_below[node] = max(edits_below[node], edits)
                lengths_below[node] |= ((1 << 2 * edits + 1) - 1) << len(term) - edits
        self._edits_below = np.array(edits_below)
        self._lengths_below = np.array(lengths_below, np.uint64)

        short_ids = [
            i
            for i, term in enumerate(terms)
            if len(term) >= _MIN_OBFUSCATION_LETTERS and not allowed_edits(term)
        ]
        obfuscations = {
            word: term_id
            for term_id in reversed(short_ids)
            for word in _disguises(terms[term_id])
        }
        self._disguises = pa.array(list(obfuscations), pa.string())
        self._disguised_term = np.array([*obfuscations.values(), -1])

    def find(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``match``, but also match obfuscated spellings of terms too short to allow edits, at distance 1."""
        term_ids, distances = self.match(words)
        obfuscated_ids = self._disguised_term[
            pc.index_in(words, value_set=self._disguises).fill_null(-1).to_numpy()
        ]
        is_better = (obfuscated_ids >= 0) & (
            (term_ids < 0)
            | (distances > 1)
            | (distances == 1) & (obfuscated_ids < term_ids)
        )
        return np.where(is_better, obfuscated_ids, term_ids), np.where(
            is_better, 1, distances
        )

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the nearest matching term for each word.

        Ties go to the earlier term. Both values are -1 if no term is within its allowed edit distance.
        """
        n_terms = max(1, len(self._allowed))
        best = np.full(len(words), (MAX_EDITS + 1) * n_terms)
        lengths = pc.utf8_length(words).to_numpy().astype(np.uint64)
        candidates = np.flatnonzero(
            (lengths <= _MAX_WORD_LETTERS)
            & (self._lengths_below[0] >> lengths & _ONE == 1)
        )
        batch_size = max(1, _MASKS_PER_BATCH // len(self._alphabet))
        for batch_idx in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            for word_ids, term_ids, distances in self._descend(
                words.take(batch_idx), lengths[batch_idx]
            ):
                np.minimum.at(best, batch_idx[word_ids], distances * n_terms + term_ids)
        distances, term_ids = np.divmod(best, n_terms)
        return np.where(distances > MAX_EDITS, -1, term_ids), np.where(
            distances > MAX_EDITS, -1, distances
        )

    def _letter_masks(self, words: pa.StringArray, lengths: np.ndarray) -> np.ndarray:
        """Return a flat array of (word, letter) bitmasks, with bit ``i + 1`` set if the letter is at position ``i``."""
        code_points = np.frombuffer(
            TextBuffer(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        letters = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        bits = (self._alphabet[letters] == code_points).astype(
            np.uint64
        ) << concat_ranges(1, lengths).view(np.uint64)
        masks = np.zeros(len(words) * len(self._alphabet), np.uint64)
        np.add.at(
            masks, element_row_indices(lengths) * len(self._alphabet) + letters, bits
        )
        return masks

    def _descend(self, words: pa.StringArray, lengths: np.ndarray):
        """Traverse the trie, yielding arrays of word indices, term indices and distances for all accepted pairs."""
        masks = self._letter_masks(words, lengths.view(np.int64))
        accept_masks = _ONE << lengths
        valid_bits = accept_masks | accept_masks - _ONE
        initial_states = (
            np.array([[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint64)
            & valid_bits
        )
        stack = [
            (np.arange(len(words)), np.zeros(len(words), np.int64), initial_states)
        ]
        while stack:
            frontier_words, frontier_nodes, frontier_states = stack.pop()
            for start, end in chunk_ranges(
                lengths_to_offsets(self._children[frontier_nodes]), _STEPS_PER_BATCH
            ):
                parents = frontier_nodes[start:end]
                parent_idx = start + element_row_indices(self._children[parents])
                word_ids = frontier_words[parent_idx]
                nodes = concat_ranges(
                    self._first_child[parents], self._children[parents]
                )
                states = _read(
                    frontier_states.take(parent_idx, 1),
                    masks[word_ids * len(self._alphabet) + self._letters[nodes]],
                )
                max_edit_states = (
                    states.take(
                        self._edits_below[nodes] * len(nodes) + np.arange(len(nodes))
                    )
                    & valid_bits[word_ids]
                )
                active = np.flatnonzero(
                    (max_edit_states != 0)
                    & (self._lengths_below[nodes] & accept_masks[word_ids] != 0)
                )
                word_ids = word_ids[active]
                nodes = nodes[active]
                states = states.take(active, 1)
                if len(active):
                    stack.append((word_ids, nodes, states))
                terminals = np.flatnonzero(self._term[nodes] >= 0)
                word_ids = word_ids[terminals]
                term_ids = self._term[nodes[terminals]]
                distances = (states[:, terminals] & accept_masks[word_ids] == 0).sum(
                    axis=0
                )
                is_match = distances <= self._allowed[term_ids]
                yield word_ids[is_match], term_ids[is_match], distances[is_match]


def _read(states: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one character, applying the match, insertion, substitution and deletion transitions."""
    shifted = states << _ONE
    next_states = shifted & match_masks
    for edits in range(1, MAX_EDITS + 1):
        next_states[edits] |= (
            states[edits - 1] | shifted[edits - 1] | next_states[edits - 1] << _ONE
        )
    return next_states
