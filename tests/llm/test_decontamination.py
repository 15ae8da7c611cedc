"""Test benchmark contamination detection against a brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from hirelake.llm import decontamination
from hirelake.llm.decontamination import (
    find_hits,
    remove_documents,
    remove_spans,
    report,
)
from hirelake.scratch import settled
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    optimized_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    long_item = random_text(rng, 30)
    ngram_item = random_text(rng, 13)
    short_item = "Café au lait"
    items = [
        (10, long_item),
        (9, long_item),
        (2, ngram_item),
        (3, short_item),
        (4, None),
        (5, "?!"),
        (None, "no id here"),
        (2, ngram_item),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(rng, 20)} {long_item} {random_text(rng, 5)} {ngram_item}",
        " ".join(long_item.split()[:12]),
        ",\n".join(long_item.split()[4:17]).encode().upper().decode(),
        f"{ngram_item} {random_text(rng, 247)}",
        f"{ngram_item} {random_text(rng, 248)}",
        "CAFé_AU-LAIT, café au lait but not CAFÉ au lait, no id here",
    ]
    return items, texts


@pytest.mark.parametrize("broadcast_hashes", [1000, 20])
def test_report_matches_brute_force_with_single_or_multiple_scans(
    spark, planted, broadcast_hashes
):
    items, texts = planted
    docs = documents(spark, texts)
    report_df = report(
        docs,
        find_hits(
            docs,
            make_dataframe(spark, items, ITEM_SCHEMA),
            broadcast_hashes=broadcast_hashes,
        ),
    )
    assert_same_rows(
        collect_tuples(report_df.drop("spans")),
        [(n, *brute_force_contamination(text, items)) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("lengths", [range(1, 16), range(4, 16), [6]])
def test_matches_variable_length_items_with_shared_prefixes(spark, lengths):
    rng = random.Random(18)
    items = [(length, " ".join(rng.choices("ab", k=length))) for length in lengths]
    texts = [" ".join(rng.choices("aaabbbc", k=rng.randrange(60))) for _ in range(60)]
    texts += [text for _, item in items for text in (item, item[:-1], f"c {item}")]
    docs = documents(spark, texts)
    report_df = report(docs, find_hits(docs, make_dataframe(spark, items, ITEM_SCHEMA)))
    assert_same_rows(
        collect_tuples(report_df.drop("spans")),
        [(n, *brute_force_contamination(text, items)) for n, text in enumerate(texts)],
    )


def test_report_matches_brute_force_for_all_ascii_characters_and_edge_cases(spark):
    # Synthetic cases: letters whose Unicode lowercase form is ASCII, is longer, or depends on the following characters.
    items = [(1, "left right"), (2, "ké Iş"), (3, "ΟΔΟΣ x"), (4, "k i"), (None, None)]
    texts = [f"{char}LEFT{char}Right{char}" for char in map(chr, range(257))]
    texts += [
        "Ké iş",
        "KÉ IŞ",
        "ΟΔΟΣ.X",
        "οδος x",
        "\u212a i",
        "k İ",
        "K I",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "other"),
        (None, "left, right"),
        (None, None),
    ]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    report_df = report(docs, find_hits(docs, make_dataframe(spark, items, ITEM_SCHEMA)))
    assert_same_rows(
        collect_tuples(report_df.drop("spans")),
        [(doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows],
    )


def test_plans_avoid_expensive_string_functions_on_full_text(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        decontamination,
        "settled",
        lambda df: plans.append(optimized_plan(df)) or settled(df),
    )
    docs = documents(spark, ["a b c", None])
    report_plan = optimized_plan(
        report(docs, find_hits(docs, make_dataframe(spark, [(1, "a b")], ITEM_SCHEMA)))
    )
    search_plan = plans[-1]
    assert not [
        line
        for line in search_plan.splitlines()
        if "Filter" in line and "slice(" in line
    ]
    for plan in (search_plan, report_plan):
        assert plan.count("split(text") == 1
        assert "translate(text" not in plan and r"-\x" not in plan


def test_hash_collisions_are_not_reported_as_hits(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda max_length: xxhash64("length")
    )
    hits = find_hits(
        documents(spark, ["a b c", "a b d"]),
        make_dataframe(spark, [(1, "a b c")], ITEM_SCHEMA),
    )
    assert collect_tuples(hits.select("document.id")) == [(0,)]


def test_removing_spans_or_documents_preserves_other_columns(spark):
    contaminated_text = "- Keep This, red FOX! And this: red fox"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, "red fox"),
        (None, None),
    ]
    extra_columns = ["spans", "document", "words", "a.b"]
    docs = with_clashing_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), *extra_columns
    )
    hits = find_hits(docs, make_dataframe(spark, [(1, "red fox")], ITEM_SCHEMA))
    extra_values = ("mine",) * len(extra_columns)
    assert_same_rows(
        collect_tuples(remove_documents(docs, hits)),
        [(1, "clean", *extra_values), (None, None, *extra_values)],
    )
    cleaned_rows = [
        *[(1, "- Keep This, And this: ")] * 2,
        (1, "clean"),
        (None, ""),
        (None, None),
    ]
    assert_same_rows(
        collect_tuples(remove_spans(docs, hits)),
        [(*row, *extra_values) for row in cleaned_rows],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, ["a b"])
    empty_docs = documents(spark, [])
    assert collect_tuples(
        report(docs, find_hits(docs, make_dataframe(spark, [], ITEM_SCHEMA)))
    ) == [(0, 2, 0, (), (), False)]
    assert (
        collect_tuples(
            report(
                empty_docs,
                find_hits(empty_docs, make_dataframe(spark, [(1, "a")], ITEM_SCHEMA)),
            )
        )
        == []
    )
