"""Test best-fit-decreasing sequence packing and that documents round-trip through the packed files."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.best_fit import best_fit_decreasing
from hirelake.llm.packing import read_packed, write_packed
from hirelake.llm.queries import packed_sequences
from hirelake.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples

SEQUENCE_LENGTH = 64


def extract_segments(sequences):
    """Yield ``(doc_id, offset, ids)`` for every segment."""
    for ids, boundaries, doc_ids, offsets in collect_tuples(
        sequences.select("input_ids", "cu_seqlens", "doc_ids", "doc_offsets")
    ):
        yield from zip(
            doc_ids,
            offsets,
            (ids[start:end] for start, end in zip(boundaries, boundaries[1:])),
            strict=True,
        )


def unpack_documents(sequences, sequence_length):
    tokenizer = Tokenizer()
    tokens_by_doc = defaultdict(list)
    for doc_id, offset, ids in sorted(extract_segments(sequences)):
        assert offset == len(tokens_by_doc[doc_id]) and offset % sequence_length == 0
        tokens_by_doc[doc_id] += ids
    assert all(ids[-1] == tokenizer.end_of_document for ids in tokens_by_doc.values())
    return {
        doc_id: tokenizer.encoding.decode(ids[:-1])
        for doc_id, ids in tokens_by_doc.items()
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    return [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *(random_text(rng, rng.randrange(30)) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("packed")
    write_packed(
        documents(spark, texts),
        str(output_dir),
        Tokenizer(),
        SEQUENCE_LENGTH,
        shard_bytes=30_000,
    )
    return output_dir


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_best_fit_matches_brute_force_bin_search(case):
    capacity, sizes = case
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    bin_loads = defaultdict(int)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_load = max(
            (load for load in bin_loads.values() if load + sizes[item] <= capacity),
            default=0,
        )
        assert offsets[item] == bin_loads[bins[item]] == best_load
        bin_loads[bins[item]] += sizes[item]


def test_all_documents_round_trip(spark, texts, folder):
    assert unpack_documents(read_packed(spark, str(folder)), SEQUENCE_LENGTH) == {
        n: text or "" for n, text in enumerate(texts)
    }


def test_position_ids_reset_for_each_segment_and_padding(folder):
    pad_token_id = Tokenizer().end_of_document
    assert len(list(folder.glob("*.npy"))) > 1
    for path in folder.glob("*.npy"):
        input_ids = np.load(path, mmap_mode="r")
        layout = dict(np.load(path.with_suffix(".npz")))
        assert (
            input_ids.dtype == np.uint16
            and input_ids.shape == layout["position_ids"].shape
        )
        for row, segment_ends in enumerate(
            np.split(layout["segment_ends"], layout["row_offsets"][1:-1])
        ):
            lengths = np.diff([0, *segment_ends, SEQUENCE_LENGTH])
            assert layout["position_ids"][row].tolist() == [
                position for length in lengths for position in range(length)
            ]
            assert (input_ids[row, segment_ends[-1] :] == pad_token_id).all()


def test_output_files_are_independent_of_partitioning(spark, texts, folder, tmp_path):
    write_packed(
        documents(spark, texts, partitions=7),
        str(tmp_path),
        Tokenizer(),
        SEQUENCE_LENGTH,
        shard_bytes=30_000,
    )
    assert all(
        (tmp_path / path.name).read_bytes() == path.read_bytes()
        for path in folder.glob("*.npy")
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    docs = with_clashing_columns(
        make_dataframe(spark, [(1, "a"), (1, "a"), (None, None)], DOCUMENT_SCHEMA),
        "block",
    )
    assert collect_tuples(write_packed(docs, str(tmp_path / "some"), Tokenizer())) == [
        (0, 3, 1, 5)
    ]
    segment_lengths = [
        (doc_id, len(ids))
        for doc_id, _, ids in extract_segments(
            read_packed(spark, str(tmp_path / "some"))
        )
    ]
    assert_same_rows(segment_lengths, [(1, 2), (1, 2), (-1, 1)])
    assert (
        collect_tuples(write_packed(docs.limit(0), str(tmp_path / "none"), Tokenizer()))
        == []
    )
    assert collect_tuples(read_packed(spark, str(tmp_path / "none"))) == []


def test_sample_corpus_packs_losslessly_with_minimal_padding(spark, sample):
    sequences = packed_sequences(spark, sample)
    assert unpack_documents(sequences, 2048) == dict(
        run_corpus_sql(sample, "SELECT doc_id, text FROM documents")[1]
    )
    assert np.mean(collect_tuples(sequences.select("n_tokens"))) > 0.99 * 2048
