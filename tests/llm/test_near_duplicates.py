"""Test the sketch-based similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import parity_sketch
from hirelake.llm.near_duplicates import SketchedCorpus, drop_near_duplicates
from hirelake.session import settings as spark_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    )


def brute_force_similar_pairs(shingle_sets):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = words(rng, 1)[0]
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base_text = random_text(rng, 130)
    shared_prefix = random_text(rng, 70)
    chain_words = words(rng, 400)
    generated_texts = [
        *EDGE_CASE_TEXTS,
        *["a b c", "A\tB\nC", "a b", "É a", "é a", ""],
        *[base_text] * 5,
        *(apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(60)),
        *(f"{shared_prefix} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
    ]
    # Add pairs exactly at and just below the Jaccard threshold, both within one size band and across two.
    for size in (4, 28, 52, 60, 1000):
        at_threshold, below_threshold = words(rng, size * 5 // 4 + 4), words(
            rng, size * 5 // 4 + 5
        )
        generated_texts += [
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[: size + 4],
                below_threshold,
                below_threshold[: size + 4],
            )
        ]
    return rng.sample(generated_texts, len(generated_texts))


@pytest.fixture(scope="module")
def corpus(spark, texts):
    return SketchedCorpus.of(documents(spark, texts), block_bytes=40_000, cell_size=8)


@given(
    st.integers(1, 300),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_threshold_always_share_a_selected_key(
    num_shared, threshold_pct, split_ratio, seed
):
    rng = np.random.default_rng(seed)
    num_differing = num_shared * (100 - threshold_pct) // threshold_pct
    hashes = rng.integers(0, 2**64, num_shared + num_differing, np.uint64)
    num_first_only = int(num_differing * split_ratio)
    set_pair = [hashes[: num_shared + num_first_only], hashes[num_first_only:]]
    hash_sets = parity_sketch.HashSets(
        np.array(list(map(len, set_pair))), np.concatenate(set_pair)
    )
    segments = parity_sketch.segment_keys(hash_sets, threshold_pct)
    _, inverse, counts = np.unique(
        segments.keys, return_inverse=True, return_counts=True
    )
    frequencies = (counts + rng.integers(0, 2, len(counts)))[inverse]
    is_selected = parity_sketch.rarest_keys(
        segments,
        frequencies,
        parity_sketch.max_difference(hash_sets.sizes, threshold_pct),
    )
    set_ids = np.repeat(segments.owners, segments.counts)
    assert set(segments.keys[is_selected & (set_ids == 0)]) & set(
        segments.keys[is_selected & (set_ids == 1)]
    )
    first_bitmap, second_bitmap = parity_sketch.parity_bitmaps(hash_sets).reshape(2, -1)
    assert (
        sum(word.bit_count() for word in (first_bitmap ^ second_bitmap).tolist())
        <= num_differing
    )


def test_components_match_brute_force(corpus, texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    assert_same_rows(
        collect_tuples(corpus.components()),
        zip(range(len(texts)), map(len, shingle_sets), labels),
    )


def test_equivalence_classes_and_links_match_brute_force(corpus, texts):
    shingle_sets = list(map(shingles, texts))
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert_same_rows(
        collect_tuples(corpus.classes().drop("n_shingles")), enumerate(class_ids)
    )
    expected_links = [
        link
        for link in brute_force_similar_pairs(shingle_sets)
        if all(class_ids[node] == node for node in link[:2])
    ]
    assert_same_rows(collect_tuples(corpus.links()), expected_links)


def test_candidate_filter_codegen_stays_within_jit_limit(spark, corpus, capsys):
    with spark_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        corpus._candidates(
            corpus._distinct.selectExpr("*", "node AS component")
        ).explain("codegen")
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_duplicate_ids_share_a_node_and_empty_documents_are_singletons(spark):
    rng = random.Random(6)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    rows = [
        (1, text),
        (2, apply_random_edits(rng, text, 1)),
        (2, other_text),
        (3, apply_random_edits(rng, other_text, 1)),
    ]
    rows += [(4, None), (4, None), (5, ""), (None, text)]
    components_df = (
        SketchedCorpus.of(
            make_dataframe(spark, rows, DOCUMENT_SCHEMA), block_bytes=2_000
        )
        .components()
        .drop("n_shingles")
    )
    assert_same_rows(
        collect_tuples(components_df),
        [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5)],
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(5)
    text = random_text(rng, 200)
    other_text = random_text(rng, 50)
    expected_rows = [
        (3, apply_random_edits(rng, text, 1)),
        (5, other_text),
        (6, None),
        (7, None),
        (None, text),
    ]
    rows = [*expected_rows, (4, text), (4, text), (5, other_text)]
    docs = with_clashing_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA),
        "component_id",
        "row",
        "block",
        "a.b",
    )
    result = drop_near_duplicates(docs, SketchedCorpus.of(docs).components())
    assert result.columns == docs.columns
    assert_same_rows(
        collect_tuples(result), [(*row, *["mine"] * 4) for row in expected_rows]
    )


def test_empty_corpus_has_no_components(spark):
    assert collect_tuples(SketchedCorpus.of(documents(spark, [])).components()) == []
