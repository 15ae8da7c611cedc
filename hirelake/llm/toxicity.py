"""Score text toxicity from abusive terms, including spelling variants, and the context they appear in.

``lexicon`` learns the terms, ``fuzzy_trie`` matches them and their misspellings, and ``term_context`` scores each
match as direct or quoted. Logistic regression combines a text's matches into a score. The text is the only input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from hirelake.llm.arrays import from_list_array, to_list_array
from hirelake.llm.lexicon import Lexicon, learn_lexicon
from hirelake.llm.term_context import TokenizedTexts
from hirelake.llm.texts import split_batches, text_chunk_slices
from hirelake.scratch import settled, short_lived_stages

THRESHOLD = 0.7

# Maximum number of labelled training documents. Their ids are broadcast, and five features each are collected.
MAX_EXAMPLES = 200_000

# Prior weights and L2 regularization strength. Feature order: intercept, strongest direct match, count of
# high-confidence direct matches, density of all direct matches, and total strength of quoted matches.
_PRIOR_WEIGHTS = np.array([-4.0, 4.5, 1.0, 3.0, -1.0])
_PRIOR_STRENGTH = 0.5

_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its match features."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no matches."""

        def score_texts(texts: pa.Array) -> pa.Array:
            feature_chunks = [
                _extract_features(texts[rows], self.lexicon)
                for rows in text_chunk_slices(texts, _BYTES_PER_BATCH)
            ]
            return pa.array(
                _predict_probabilities(
                    np.vstack([np.zeros((0, len(self.weights))), *feature_chunks]),
                    self.weights,
                )
            )

        return arrow_udf(score_texts, "double")(make_valid_utf8(text))


@short_lived_stages()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the ``(doc_id, text)`` rows whose ``toxic`` value in ``labels`` is 0 or 1.

    Above ``max_examples``, documents are sampled by id hash. Other label values are ignored, an id with both
    labels is toxic, and identical texts are deduplicated. Without labels, only ``known_terms`` are matched.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    lexicon = learn_lexicon(examples, known_terms)

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            matrix = _extract_features(
                batch["text"], lexicon, batch["toxic"].to_numpy()
            )
            features = to_list_array(
                np.full(len(matrix), matrix.shape[1]), matrix.ravel()
            )
            yield pa.record_batch({"findings": features, "toxic": batch["toxic"]})

    training_table = examples.mapInArrow(
        featurize_batches, "findings array<double>, toxic int"
    ).toArrow()
    features = from_list_array(training_table["findings"])[1].reshape(
        -1, len(_PRIOR_WEIGHTS)
    )
    return ToxicityModel(
        lexicon, _fit_logistic_regression(features, training_table["toxic"].to_numpy())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Preserves all columns and requires no shuffle."""
    return docs.filter(model.score("text") < threshold)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``(text, toxic)`` for at most ``limit`` labelled ids."""
    valid_labels = labels.select(
        "doc_id", col("toxic").try_cast("int").alias("toxic")
    ).filter(col("toxic").isin(0, 1))
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return settled(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """Build a feature matrix with one row per text and columns in the same order as the weights."""
    tokenized = TokenizedTexts(texts)
    word_indices, strengths = lexicon.hits(tokenized, labels)
    text_indices = tokenized.owners(word_indices)
    direct_scores = strengths * tokenized.context_scores(word_indices)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_indices, direct_scores)
    # Cubing stops the low-confidence matches found in any long text from adding up to a high-confidence one.
    confident_count, direct_total, quoted_total = (
        np.bincount(text_indices, scores, len(texts))
        for scores in (direct_scores**3, direct_scores, strengths - direct_scores)
    )
    per_hundred_words = 100 * direct_total / np.maximum(np.diff(tokenized.offsets), 100)
    return np.column_stack(
        [
            np.ones(len(texts)),
            max_scores,
            *np.log1p([confident_count, per_hundred_words, quoted_total]),
        ]
    )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the maximum a posteriori (MAP) weights using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return log_loss + _PRIOR_STRENGTH / 2 * ((weights - _PRIOR_WEIGHTS) ** 2).sum()

    weights = _PRIOR_WEIGHTS
    for _ in range(100):
        probs = _predict_probabilities(features, weights)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-3 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    # Round away floating-point differences caused by row order.
    return weights.round(6)
