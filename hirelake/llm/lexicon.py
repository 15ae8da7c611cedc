"""Learn a lexicon of abusive terms, and an allowlist of similar benign words, from labelled documents.

Each word is modelled as either benign, occurring in toxic documents at the corpus base rate, or abusive, occurring
almost only in toxic documents. Each observation updates the word's log-odds. Toxic observations are deduplicated by
their pair of neighbouring words, so near-duplicates of one toxic document do not inflate the odds of its benign words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, when

from hirelake.llm.arrays import GOLDEN_RATIO_64, changes, element_row_indices
from hirelake.llm.fuzzy_trie import MAX_EDITS, MAX_TERM_LETTERS, FuzzyTrie
from hirelake.llm.term_context import TokenizedTexts
from hirelake.llm.texts import TextBuffer, split_batches
from hirelake.scratch import settled

# Size limit, applied separately to the learned terms and to the allowlist.
MAX_TERMS = 20_000

# Priors: the expected number of abusive words, their rate in clean documents relative to benign words, and the
# probability that a word one edit from a term is a variant of that term.
_EXPECTED_TERMS, _LEAKAGE, _TRUST = 100, 0.05, 0.9

_CERTAIN_LOG_ODDS = 30.0
_COMMON_WORD_COUNT = 300


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log-odds of being abusive (``odds``) and their fuzzy-match confidence (``trust``).

    ``innocent`` is an allowlist of words that resemble a term but occur in clean documents, like "crash" for "trash".
    ``evidence`` holds the log-likelihood ratios of one observation in a clean and in a toxic document.
    """

    terms: list[str]
    odds: np.ndarray
    trust: np.ndarray
    innocent: pa.Array
    evidence: tuple[float, float]
    trie: FuzzyTrie

    def hits(
        self, tokens: TokenizedTexts, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the tokens that match a term, and a score from 0 to 1 for each match.

        For training texts, pass ``labels`` to subtract each text's own contribution (leave-one-out).
        """
        term_ids, distances = self.trie.find(tokens.vocabulary)
        term_ids[
            pc.is_in(tokens.vocabulary, self.innocent).to_numpy(zero_copy_only=False)
        ] = -1
        positions = np.flatnonzero((term_ids >= 0)[tokens.ids])
        term_ids = term_ids[tokens.ids[positions]]
        distances = distances[tokens.ids[positions]]
        doc_idx = tokens.owners(positions)
        # Penalize long texts: the chance of containing a false-positive term grows in proportion to length.
        log_odds = self.odds[term_ids] - np.log(
            np.maximum(np.diff(tokens.offsets)[doc_idx] / _COMMON_WORD_COUNT, 1)
        )
        if labels is not None:
            log_odds -= (distances == 0) * np.take(self.evidence, labels[doc_idx])
        # tanh(log_odds / 2) equals 2 * P(abusive) - 1, so a term at even odds scores 0.
        return (
            positions,
            np.tanh(log_odds.clip(0) / 2) * self.trust[term_ids] ** distances,
        )


def learn_lexicon(
    examples: DataFrame, known_terms: Sequence[str] = (), max_terms: int = MAX_TERMS
) -> Lexicon:
    """Learn a lexicon from ``(text, toxic)`` rows. The single-word ``known_terms`` come first and need no evidence."""
    observations = examples.mapInArrow(
        _collect_word_stats, "word string, context long, clean long"
    )
    per_context = observations.groupBy("word", "context").agg(
        F.sum("clean").alias("clean")
    )
    word_stats = settled(
        per_context.groupBy("word").agg(
            count("context").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    vocab_size, n_toxic, n_clean = (
        total or 0
        for total in word_stats.agg(count("*"), F.sum("toxic"), F.sum("clean")).first()
    )

    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    clean_llr = math.log(_LEAKAGE)
    toxic_llr = math.log((1 - _LEAKAGE * (1 - base_rate)) / base_rate)
    prior = math.log(min(0.05, _EXPECTED_TERMS / max(vocab_size, 1)))
    word_stats = word_stats.withColumn(
        "odds", prior + toxic_llr * col("toxic") + clean_llr * col("clean")
    )
    # Keep words that a single clean document would exclude: leave-one-out scoring of that document needs them.
    is_candidate = col("odds") - when(col("clean") > 0, clean_llr).otherwise(0) > 0
    candidates = word_stats.filter(
        is_candidate & (length("word") <= MAX_TERM_LETTERS)
    ).orderBy(desc("odds"), "word")
    log_odds = {term.lower(): _CERTAIN_LOG_ODDS for term in known_terms}
    log_odds |= {
        word: value
        for word, value in candidates.select("word", "odds").take(max_terms)
        if word not in log_odds
    }

    trie = FuzzyTrie(list(log_odds))
    confidence, allowlist = _evaluate_fuzzy_matches(
        word_stats, trie, len(log_odds), base_rate, max_terms
    )
    return Lexicon(
        list(log_odds),
        np.array(list(log_odds.values())),
        confidence,
        allowlist,
        (clean_llr, toxic_llr),
        trie,
    )


def _collect_word_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean document count and, per toxic document, a hash of its first occurrence's neighbours."""
    for batch in split_batches(batches, 4 << 20):
        tokens = TokenizedTexts(batch["text"])
        vocabulary = tokens.vocabulary
        ids = tokens.ids
        doc_idx = element_row_indices(np.diff(tokens.offsets))
        positions = (
            np.sort(ids.astype(np.int64) << 32 | np.arange(len(ids)))
            .astype(np.uint32)
            .astype(np.int64)
        )
        positions = positions[changes(ids[positions]) | changes(doc_idx[positions])]
        positions = positions[
            pc.utf8_length(vocabulary).to_numpy()[ids[positions]]
            <= MAX_TERM_LETTERS + MAX_EDITS
        ]
        is_toxic = batch["toxic"].to_numpy()[doc_idx[positions]] == 1

        clean_counts = np.bincount(ids[positions[~is_toxic]])
        clean_ids = np.flatnonzero(clean_counts)
        null_contexts = pa.nulls(len(clean_ids), pa.int64())
        yield pa.record_batch(
            {
                "word": vocabulary.take(clean_ids),
                "context": null_contexts,
                "clean": clean_counts[clean_ids],
            }
        )

        positions = positions[is_toxic]
        vocab_buffer = TextBuffer(vocabulary)
        hashes = vocab_buffer.hashes(
            vocab_buffer.offsets[:-1], np.diff(vocab_buffer.offsets)
        )
        prev_pos = np.maximum(positions - 1, tokens.offsets[doc_idx[positions]])
        next_pos = np.minimum(positions + 1, tokens.offsets[doc_idx[positions] + 1] - 1)
        contexts = (
            hashes[ids[prev_pos]] * GOLDEN_RATIO_64 + hashes[ids[next_pos]]
        ).view(np.int64)
        zero_counts = np.zeros(len(positions), np.int64)
        yield pa.record_batch(
            {
                "word": vocabulary.take(ids[positions]),
                "context": contexts,
                "clean": zero_counts,
            }
        )


def _evaluate_fuzzy_matches(
    word_stats: DataFrame,
    trie: FuzzyTrie,
    n_terms: int,
    base_rate: float,
    max_words: int,
) -> tuple[np.ndarray, pa.Array]:
    """Return each term's fuzzy-match confidence and an allowlist of benign words that resemble a term.

    Confidence is estimated from a term's observed variants. Rare ones weigh more, as they best represent unseen words.
    """

    def find_nearest_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, distances = trie.find(batch["word"])
            yield batch.append_column("term", pa.array(term_ids)).filter(distances > 0)

    counts = word_stats.select("word", "toxic", "clean")
    fuzzy_matches = settled(
        counts.mapInArrow(
            find_nearest_terms, "word string, toxic long, clean long, term long"
        )
    )
    is_benign = col("clean") >= col("toxic")
    confidence = np.full(n_terms, _TRUST)
    weight = 1 / (col("toxic") + col("clean"))
    per_term = fuzzy_matches.groupBy("term").agg(
        F.sum(weight * is_benign.cast("int")), F.sum(weight)
    )
    for term_id, benign_weight, total_weight in per_term.collect():
        confidence[term_id] = (
            max(0, total_weight - benign_weight / (1 - base_rate)) + 3 * _TRUST
        ) / (total_weight + 3)
    allowlist = (
        fuzzy_matches.filter(is_benign)
        .orderBy(desc("clean"), "word")
        .select("word")
        .take(max_words)
    )
    return confidence.round(6), pa.array([word for (word,) in allowlist], pa.string())
