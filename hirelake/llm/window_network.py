"""A small NumPy neural network that predicts a word from its surrounding context window.

The context embeddings pass through one hidden layer. A full softmax over the vocabulary would cost a thousand times
as much as the rest, so the output is a hierarchical softmax. Words of similar frequency form small clusters (families),
which are grouped into bands of roughly equal probability mass. The network predicts the band, the corpus counts give
the family within it, and the network predicts the word from per-word output embeddings. Both softmaxes use the counts
as priors, so the result is a normalized distribution over all words, and an untrained network is a unigram model.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from hirelake.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH_SIZE = 1024
_MAX_LOGIT = 30.0
_EPSILON = np.float32(1e-30)

# Embeddings are trained with plain SGD, at this multiple of the Adam learning rate used for the dense layers.
_EMBEDDING_LR_MULTIPLIER = 15


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: context words per side (``reach``), embedding and hidden sizes, and the softmax hierarchy."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    bands: int = 32
    families: int = 4096
    family_size: int = 8

    @property
    def vocabulary(self) -> int:
        """The vocabulary size, excluding the padding token that marks document boundaries."""
        return self.families * self.family_size

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """Shapes of the input and output embeddings, then of the hidden and output layers' weights and biases."""
        input_dim = 2 * self.reach * self.embedding
        output_dim = self.bands + self.embedding
        embedding_shapes = [
            (self.vocabulary + 1, self.embedding),
            (self.families, self.family_size * self.embedding),
        ]
        return [
            *embedding_shapes,
            (input_dim, self.hidden),
            (self.hidden,),
            (self.hidden, output_dim),
            (output_dim,),
        ]

    def split(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split the flat parameter array into one view per layer."""
        parts = np.split(
            parameters, np.cumsum([prod(layer) for layer in self.layers])[:-1]
        )
        return [part.reshape(layer) for part, layer in zip(parts, self.layers)]

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return random initial parameters, with the biases and the last factor of each logit set to zero."""
        parameters = np.zeros(sum(map(prod, self.layers)), np.float32)
        embeddings, _, hidden_weights, _, output_weights, _ = self.split(parameters)
        rng = np.random.default_rng(seed)
        for layer in (embeddings, hidden_weights, output_weights[:, self.bands :]):
            layer[:] = rng.normal(0, 0.2, layer.shape)
        return parameters


class _ForwardPass(NamedTuple):
    """Activations for one batch.

    ``odds`` holds the unnormalized probabilities of the bands, then of the words in the target's family.
    ``right`` holds the flat indices of the target band and target word in ``odds``.
    """

    inputs: np.ndarray
    hidden: np.ndarray
    query: np.ndarray
    family: np.ndarray
    odds: np.ndarray
    right: np.ndarray


class WindowNetwork:
    """A context-window model with its own copy of ``parameters``. ``counts`` is the corpus frequency of each token id."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray, counts: np.ndarray):
        # An unpickled array has its own dtype instance, which makes np.add.at several times slower.
        self.shape = shape
        self.parameters = parameters.view(parameters.dtype.type).copy()
        self._embeddings, self._vectors, *self._dense = shape.split(self.parameters)
        self._around = np.array(
            [offset for offset in range(-shape.reach, shape.reach + 1) if offset]
        )
        self._of_choice = np.repeat(
            np.eye(2, dtype=np.float32), [shape.bands, shape.family_size], axis=0
        )

        member_counts = counts.reshape(shape.families, shape.family_size)
        family_counts = member_counts.sum(axis=1)
        self._band = (
            (np.cumsum(family_counts) - family_counts)
            * shape.bands
            / (counts.sum() + 1)
        ).astype(np.int64)
        band_counts = np.bincount(self._band, family_counts, shape.bands)
        self._band_odds = (band_counts / counts.sum()).astype(np.float32)
        self._log_family_share = np.log(
            family_counts.clip(1) / band_counts[self._band].clip(1)
        )
        self._member_odds = (member_counts / family_counts.clip(1)[:, None]).astype(
            np.float32
        )

        self._steps = 0
        self._moments = np.zeros(
            (2, sum(layer.size for layer in self._dense)), np.float32
        )

    def log_probabilities(
        self, lengths: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context, for concatenated documents."""
        padded, positions = self._pad(lengths, token_ids)
        log_probs = self._log_family_share[token_ids // self.shape.family_size]
        for start in range(0, len(token_ids), _BATCH_SIZE):
            batch = positions[start : start + _BATCH_SIZE]
            *_, scores, target_indices = self._forward(
                padded[batch[:, None] + self._around], padded[batch]
            )
            log_probs[start : start + _BATCH_SIZE] += np.log(
                scores.take(target_indices) / (scores @ self._of_choice) + _EPSILON
            ) @ np.ones(2)
        return log_probs

    def learn(
        self,
        lengths: np.ndarray,
        token_ids: np.ndarray,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Train for one epoch in shuffled mini-batches, using each token as the target once."""
        padded, positions = self._pad(lengths, token_ids)
        rng.shuffle(positions)
        for start in range(0, len(token_ids), _BATCH_SIZE):
            batch = positions[start : start + _BATCH_SIZE]
            context = padded[batch[:, None] + self._around]
            targets = padded[batch]
            grad_embedding, grad_family, grad_dense = self.gradients(context, targets)
            _apply_sparse_gradients(
                self._embeddings,
                context.ravel(),
                grad_embedding,
                lr * _EMBEDDING_LR_MULTIPLIER,
            )
            _apply_sparse_gradients(
                self._vectors,
                targets // self.shape.family_size,
                grad_family,
                lr * _EMBEDDING_LR_MULTIPLIER,
            )
            self._adam_step(grad_dense / len(batch), lr)

    def gradients(
        self, context: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return gradients of the summed loss for the context embeddings, target family embeddings and dense layers."""
        hidden_weights, _, output_weights, _ = self._dense
        inputs, hidden, query, family_embeddings, grad_logits, target_indices = (
            self._forward(context, targets)
        )
        grad_logits *= (1 / (grad_logits @ self._of_choice)) @ self._of_choice.T
        grad_logits.ravel()[target_indices] -= 1
        grad_band, grad_member = np.hsplit(grad_logits, [self.shape.bands])
        grad_output = np.hstack(
            [grad_band, np.einsum("nm,nme->ne", grad_member, family_embeddings)]
        )
        grad_hidden = grad_output @ output_weights.T
        grad_hidden *= np.square(1 - np.abs(hidden))
        ones = np.ones(len(targets), np.float32)
        grad_dense = [
            inputs.T @ grad_hidden,
            ones @ grad_hidden,
            hidden.T @ grad_output,
            ones @ grad_output,
        ]
        grad_family = np.einsum("nm,ne->nme", grad_member, query)
        return (
            grad_hidden @ hidden_weights.T,
            grad_family,
            np.concatenate([grad.ravel() for grad in grad_dense]),
        )

    def _pad(
        self, lengths: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both sides of each document. Return the padded ids and the positions of the original tokens."""
        offsets = lengths_to_offsets(lengths + self.shape.reach) + self.shape.reach
        padded = np.full(offsets[-1], self.shape.vocabulary)
        positions = concat_ranges(offsets[:-1], lengths)
        padded[positions] = token_ids
        return padded, positions

    def _forward(self, context: np.ndarray, targets: np.ndarray) -> _ForwardPass:
        hidden_weights, hidden_bias, output_weights, output_bias = self._dense
        inputs = self._embeddings.take(context, axis=0).reshape(len(targets), -1)
        hidden = inputs @ hidden_weights + hidden_bias
        # Softsign is bounded and has a nonzero gradient, which avoids exploding activations and dead units in long runs.
        hidden /= 1 + np.abs(hidden)
        band_logits, query = np.hsplit(
            hidden @ output_weights + output_bias, [self.shape.bands]
        )
        family_ids, member_ids = np.divmod(targets, self.shape.family_size)
        family_embeddings = self._vectors.take(family_ids, axis=0).reshape(
            len(targets), self.shape.family_size, -1
        )

        scores = np.hstack(
            [band_logits, np.einsum("nme,ne->nm", family_embeddings, query)]
        )
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores[:, : self.shape.bands] *= self._band_odds
        scores[:, self.shape.bands :] *= self._member_odds.take(family_ids, axis=0)
        row_offsets = np.arange(0, scores.size, scores.shape[1])
        target_indices = np.column_stack(
            [
                row_offsets + self._band[family_ids],
                row_offsets + self.shape.bands + member_ids,
            ]
        )
        return _ForwardPass(
            inputs, hidden, query, family_embeddings, scores, target_indices
        )

    def _adam_step(self, gradient: np.ndarray, lr: float) -> None:
        self._steps += 1
        first_moment, second_moment = self._moments
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        bias_corrected_lr = lr * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.parameters[-len(first_moment) :] -= (
            bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-6)
        )


def _apply_sparse_gradients(
    table: np.ndarray, indices: np.ndarray, gradients: np.ndarray, lr: float
) -> None:
    """Apply an SGD step to the rows at ``indices``. Repeated rows accumulate, so updates are scaled by 1/sqrt(count)."""
    width = table.shape[1]
    updates = (
        gradients.reshape(-1, width)
        * (-lr / np.sqrt(np.bincount(indices)[indices])).astype(np.float32)[:, None]
    )
    np.add.at(
        table.ravel(),
        (indices[:, None] * width + np.arange(width)).ravel(),
        updates.ravel(),
    )
