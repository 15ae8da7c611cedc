"""Repeated span removal matches a brute-force sequential scan over all windows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.queries import repeated_span_removal
from hirelake.llm.repeated_spans import remove_repeated_spans
from hirelake.llm.suffix_sort import anchored_pieces, find_duplicate_windows
from hirelake.llm.texts import TextBuffer
from hirelake.session import settings as session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    many_partitions,
    collect_tuples,
)


def brute_force_remove_spans(rows, window_size):
    seen = set()
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(spark, rows, min_bytes=100, **options):
    docs_df = with_clashing_columns(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), "block", "start"
    ).repartition(3)
    result_rows = collect_tuples(remove_repeated_spans(docs_df, min_bytes, **options))
    actual = [
        (doc_id, size, tuple(tuple(span.values()) for span in spans), deduped)
        for doc_id, size, spans, deduped in result_rows
    ]
    assert_same_rows(actual, brute_force_remove_spans(rows, min_bytes))


@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 17))
@settings(deadline=None, max_examples=300)
def test_suffix_sort_finds_duplicate_windows_after_first_occurrence(texts, window_size):
    buffer = TextBuffer(pa.array(texts, pa.string()))
    windows = {
        int(offset) + start: text[start : start + window_size]
        for offset, text in zip(buffer.offsets, texts)
        for start in range(len(text) - window_size + 1)
    }
    first_positions = {
        window: position for position, window in reversed(windows.items())
    }
    expected = [
        position
        for position, window in windows.items()
        if first_positions[window] != position
    ]
    for pieces in anchored_pieces(buffer, window_size):
        assert find_duplicate_windows(buffer, pieces, window_size).tolist() == expected
        colliding_pieces = pieces._replace(anchors=np.zeros_like(pieces.anchors))
        assert (
            find_duplicate_windows(buffer, colliding_pieces, window_size).tolist()
            == expected
        )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 8000, "crowded": 3}])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, options):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    line = "0123456789" * 6
    fragment = random_text(rng, 12)
    min_length_span = "".join(rng.choices("ABCDEFGH", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(rng, n)} {passage} {random_text(rng, 9)}" for n in range(12)),
        *(f"{random_text(rng, 20)}{line}{random_text(rng, 20)}" for _ in range(12)),
        *[
            f"<{min_length_span}>",
            f"({min_length_span})",
            f"[{min_length_span[:99]}]",
            min_length_span + min_length_span,
            min_length_span,
        ],
        *[fragment, fragment, fragment + fragment],
        random_text(rng, 20_000) + passage,
    ]
    ids = rng.sample(range(-50, 50), len(texts))
    rows = [
        *zip(ids, texts),
        *[(60, random_text(rng, 40))] * 2,
        (61, "b" + passage),
        (61, "a" + passage),
        (None, passage),
    ]
    with many_partitions(spark):
        assert_equals_brute_force(spark, rows, **options)


def test_anchor_group_can_span_arrow_batches(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(40)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_equals_brute_force(
            spark, rows, min_bytes=13, block_bytes=900, crowded=40
        )


def test_empty_input(spark):
    assert_equals_brute_force(spark, [])


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = run_corpus_sql(sample, "SELECT doc_id, text FROM documents")[1]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_remove_spans(rows, 100)
    ]
    assert_same_rows(collect_tuples(repeated_span_removal(spark, sample)), expected)
