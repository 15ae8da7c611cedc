"""Test the masked language model's probability normalization, gradients and use of bidirectional context."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.pseudo_likelihood import fit_masked_model
from hirelake.llm.queries import read_table
from hirelake.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tests.support import make_dataframe, collect_tuples

SMALL_SHAPE = NetworkShape(
    reach=2, embedding=8, hidden=32, bands=12, families=6, family_size=6
)


def generate_counting_text(rng):
    """Generate consecutively numbered words, so that each is predictable from its left or right neighbour."""
    start = rng.randrange(30)
    return " ".join(f"w{(start + step) % 30}" for step in range(rng.randint(5, 40)))


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(11)
    parameters = rng.normal(0, 0.3, len(SMALL_SHAPE.initial_parameters(0))).astype(
        np.float32
    )
    return WindowNetwork(
        SMALL_SHAPE,
        parameters,
        rng.integers(1, 50, SMALL_SHAPE.vocabulary).astype(float),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    return fit_masked_model(
        documents(spark, [generate_counting_text(rng) for _ in range(15_000)]),
        SMALL_SHAPE,
        steps=2,
        rate=0.03,
    )


def test_word_probabilities_sum_to_one(network):
    ids = np.array(
        [[3, 9, word_id, 1, 20] for word_id in range(SMALL_SHAPE.vocabulary)]
    )
    probabilities = np.exp(network.log_probabilities(np.full(len(ids), 5), ids.ravel()))
    assert probabilities.reshape(ids.shape)[:, 2].sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_predicts_unigram_distribution():
    counts = np.arange(1.0, SMALL_SHAPE.vocabulary + 1)
    untrained = WindowNetwork(SMALL_SHAPE, SMALL_SHAPE.initial_parameters(0), counts)
    probabilities = np.exp(
        untrained.log_probabilities(np.array([len(counts)]), np.arange(len(counts)))
    )
    assert probabilities == pytest.approx(counts / counts.sum(), rel=1e-4)


def test_gradients_match_finite_differences(network):
    ids = np.array([3, 9, 17, 1, 20])
    context = [3, 9, 1, 20]
    input_grads, family_grads, dense_grads = network.gradients(
        np.array([context]), ids[2:3]
    )
    embedding_indices, family_indices, *_ = SMALL_SHAPE.split(
        np.arange(len(network.parameters))
    )
    param_indices = [
        *embedding_indices[context].ravel(),
        *family_indices[17 // SMALL_SHAPE.family_size],
        *range(-len(dense_grads), 0),
    ]
    for index, gradient in zip(
        param_indices,
        [*input_grads.ravel(), *family_grads.ravel(), *dense_grads],
        strict=True,
    ):
        original_value = network.parameters[index]
        losses = []
        for delta in (2e-3, -2e-3, 0):
            network.parameters[index] = original_value + delta
            losses.append(-network.log_probabilities(np.array([5]), ids)[2])
        assert gradient == pytest.approx((losses[0] - losses[1]) / 4e-3, abs=2e-3)


def test_unseen_ordered_text_has_much_lower_perplexity_than_shuffled(spark, model):
    rng = random.Random(13)
    ordered = [generate_counting_text(rng) for _ in range(30)]
    shuffled = [" ".join(rng.sample(text.split() * 3, 15)) for text in ordered]
    scores = dict(
        collect_tuples(
            model.score(documents(spark, ordered + shuffled)).select(
                "doc_id", "pseudo_perplexity"
            )
        )
    )
    assert (
        max(scores[n] for n in range(30)) < 2
        and min(scores[n] for n in range(30, 60)) > 10
    )


def test_predicts_words_from_left_or_right_context(model):
    probabilities = np.exp(
        model.network().log_probabilities(*model.encode(pa.array(["w4 w5 w6 w7 w8"])))
    )
    assert probabilities[0] > 0.5 and probabilities[-1] > 0.5


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "w1 w2"),
        (50, "W1, w2!"),
        (50, "W1, w2!"),
    ]
    scores = collect_tuples(
        model.score(
            with_clashing_columns(
                make_dataframe(spark, rows, DOCUMENT_SCHEMA), "n_tokens"
            ).coalesce(1)
        )
    )
    assert scores[:2] == [(0, 0, 0.0, None), (1, 0, 0.0, None)]
    for (doc_id, text), (scored_id, _, log_likelihood, _) in zip(
        rows, scores, strict=True
    ):
        expected = (
            model.network()
            .log_probabilities(*model.encode(pa.array([text], pa.string())))
            .sum()
        )
        assert (
            scored_id == doc_id
            and math.isfinite(log_likelihood)
            and log_likelihood == pytest.approx(expected, rel=1e-4)
        )


def test_out_of_vocabulary_words_are_scored_by_unigram_counts(spark):
    counts = Counter({f"w{n}": n for n in range(1, 3 * SMALL_SHAPE.vocabulary)})
    trained = fit_masked_model(
        documents(spark, [f"{word} " * count for word, count in counts.items()]),
        SMALL_SHAPE,
        steps=1,
    )

    word_scores_df = trained.score(documents(spark, ["unseen", *counts])).select(
        "doc_id", "log_likelihood"
    )
    probabilities = np.exp(
        [log_likelihood for _, log_likelihood in sorted(collect_tuples(word_scores_df))]
    )
    assert probabilities[40] == pytest.approx(
        40 * probabilities[0]
    ) and probabilities.sum() == pytest.approx(1, abs=1e-5)

    rows = [
        (1, "w40 w2 w40 w100"),
        (1, "w3"),
        (1, "w3"),
        (None, "unseen w9"),
        (None, ""),
        (2, " ".join(counts)),
    ]
    total_count = sum(counts.values()) + 1
    expected = [
        sum(math.log(counts.get(word, 1) / total_count) for word in text.split())
        for _, text in rows
    ]
    untrained = replace(trained, parameters=SMALL_SHAPE.initial_parameters(0))
    ids, _, log_likelihoods, _ = zip(
        *collect_tuples(untrained.score(make_dataframe(spark, rows, DOCUMENT_SCHEMA)))
    )
    assert list(ids) == [doc_id for doc_id, _ in rows] and list(
        log_likelihoods
    ) == pytest.approx(expected, rel=1e-5)


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = fit_masked_model(documents(spark, []), SMALL_SHAPE, steps=1)
    assert collect_tuples(empty_model.score(documents(spark, []))) == []
    assert collect_tuples(empty_model.score(documents(spark, ["a b"]))) == [
        (0, 2, 0.0, 1.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.1"), "documents").repartition(3)
    trained = fit_masked_model(docs.filter("doc_id % 5 != 0"))
    baseline = replace(trained, parameters=trained.shape.initial_parameters(0))
    held_out = docs.filter("doc_id % 5 = 0")
    mean_score_expr = "sum(log_likelihood) / sum(n_tokens)"
    trained_score, baseline_score = (
        model.score(held_out).selectExpr(mean_score_expr).first()[0]
        for model in (trained, baseline)
    )
    assert trained_score > baseline_score + 0.5
