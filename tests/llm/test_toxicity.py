"""The toxicity model learns toxic terms, matches their misspellings and does not flag quotations.

The insults and the sentences that use them are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from hirelake.llm.queries import is_held_out, read_table, toxicity_scores
from hirelake.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["glorp", "snarfwaggler", "würmling"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            collect_tuples(
                documents(spark, texts, 1).select("doc_id", model.score("text"))
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(14), [], []
    for doc_id in range(600):
        is_toxic, tokens = doc_id % 8 == 0, words(rng, 40)
        tokens.insert(rng.randrange(40), rng.choice(INSULTS) if is_toxic else "glory")
        texts.append(" ".join(tokens))
        labels.append((doc_id, int(is_toxic)))
    # Near-duplicates of one toxic document whose other words are benign.
    texts += [f"the harmless bystander is a glorp {n}" for n in range(40)]
    labels += [(doc_id, 1) for doc_id in range(600, 640)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        with_clashing_columns(documents(spark, texts), "toxic"),
        make_dataframe(spark, labels, LABEL_SCHEMA),
    )


@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=25),
    st.lists(st.text("abé漢", max_size=13)),
)
@settings(deadline=None, max_examples=300)
def test_trie_matches_brute_force_edit_distance(terms, random_words):
    typos = [
        typo
        for term in terms
        for typo in (term[1:], f"b{term}a", term[:3] + "漢" + term[4:], term[::-1])
    ]
    queries = [*terms, *typos, *random_words, "a" * 200]
    for word, *actual in zip(queries, *FuzzyTrie(terms).match(pa.array(queries))):
        candidates = [
            (edits, n)
            for n, term in enumerate(terms)
            if (edits := distance(word, term)) <= allowed_edits(term)
        ]
        assert tuple(actual) == min(candidates, default=(-1, -1))[::-1]


def test_trie_matches_max_length_terms():
    term = "ab" * 30 + "c"
    matches = FuzzyTrie([term]).match(pa.array([term + "xy", term[2:], term + "xyz"]))
    assert matches[1].tolist() == [2, 2, -1]


def test_model_learns_only_toxic_terms(model):
    assert sorted(np.array(model.lexicon.terms)[model.lexicon.odds > 2]) == sorted(
        INSULTS
    )


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    toxic_texts = [
        "what a GLORP!!!",
        "you gl0rp",
        "gl*rp",
        "such a snarfwagler",
        "znarfwaggle",
        "«ach» WURMLING",
    ]
    benign_texts = [
        "what glory",
        "gloss",
        "snarf",
        "the harmless bystander",
        *EDGE_CASE_TEXTS,
    ]
    scores = score_texts(spark, model, toxic_texts + benign_texts)
    assert (
        min(scores[: len(toxic_texts)]) >= THRESHOLD
        and 0 <= min(scores)
        and max(scores[len(toxic_texts) :]) < 0.1
    )


def test_flags_obfuscated_short_terms_but_not_similar_words(spark):
    # Synthetic insults and obfuscations. The non-toxic document establishes "zuurg" as a legitimate word.
    short_term_model = fit_toxicity_model(
        documents(spark, ["a zuurg"]),
        make_dataframe(spark, [(0, 0)], LABEL_SCHEMA),
        ["grum", "zib", "zurg"],
    )
    toxic_texts = ["gr*m", "grvm", "grumm", "6rum", "z1b", "z!b", "zurg"]
    benign_texts = ["gram", "rum", "grump", "g*2m", "zip", "zuurg"]
    scores = score_texts(spark, short_term_model, toxic_texts + benign_texts)
    assert (
        min(scores[: len(toxic_texts)]) >= THRESHOLD
        and max(scores[len(toxic_texts) :]) < 0.1
    )


def test_exact_matches_and_earlier_terms_take_precedence_over_obfuscated_matches():
    term_indices, distances = FuzzyTrie(["grump", "grum", "gr0m", "agrum"]).find(
        pa.array(["gr0m", "grumm", "ggrum", "x"])
    )
    assert (term_indices.tolist(), distances.tolist()) == ([2, 0, 1, -1], [0, 1, 1, -1])


def test_distinguishes_quotation_from_abuse(spark, model):
    quoted = [
        'He wrote "you are a glorp" and was banned.',
        "Das Wort „Würmling“ ist alt.",
        "the word glorp is rude",
    ]
    unquoted = [
        '"Hello," I say, "go away." Such a glorp. "Bye"',
        'a stray " mark',
        "glorp",
        'another" stray mark',
    ]
    scores = score_texts(spark, model, quoted + unquoted)
    assert max(scores[:3]) < THRESHOLD <= min(scores[3], scores[5])


def test_detects_toxicity_at_end_of_long_text(spark, model):
    filler = random_text(random.Random(15), 50_000)
    benign_score, toxic_score = score_texts(
        spark, model, [filler, f"{filler} you glorp, you snarfwaggler"]
    )
    assert benign_score < 0.1 and toxic_score >= THRESHOLD


def test_drop_toxic_preserves_benign_rows_and_input_columns(spark, model):
    rows = [(1, "you glorp"), (1, "fine"), (1, "fine"), (None, None)]
    docs_df = with_clashing_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), "score"
    )
    assert_same_rows(
        collect_tuples(drop_toxic(docs_df, model)), [(*row, "mine") for row in rows[1:]]
    )
    assert collect_tuples(drop_toxic(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("known_terms", [[], ["Glorp"]])
def test_flags_only_known_terms_without_labels(spark, known_terms):
    model = fit_toxicity_model(
        documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA), known_terms
    )
    assert [
        score >= THRESHOLD for score in score_texts(spark, model, ["glorrp", "fine"])
    ] == [bool(known_terms), False]


def test_held_out_precision_and_recall_meet_thresholds(spark, data_dir):
    location = str(data_dir / "sf0.1")
    labels = dict(run_corpus_sql(location, "SELECT doc_id, toxic FROM labels")[1])
    predictions = collect_tuples(
        toxicity_scores(spark, location)
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    y_true, y_pred = np.array(
        [
            (labels[doc_id], prediction)
            for doc_id, prediction in predictions
            if doc_id in labels
        ]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    labels_df = read_table(spark, sample, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample, "documents").repartition(4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        collect_tuples(toxicity_scores(spark, str(tmp_path))),
        collect_tuples(toxicity_scores(spark, sample)),
    )
