"""The separator scan finds every document regardless of block boundaries."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from hirelake.llm.token_counts import count_tokens
from tests.support import assert_same_rows, many_partitions, collect_tuples

END_TOKEN_ID = 0x0101


def collect_token_counts(spark, folder, **options):
    counts_df = count_tokens(spark, str(folder), END_TOKEN_ID, **options)
    return collect_tuples(
        counts_df.withColumn("path", substring_index("path", "/", -1))
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), ("<u4", 7), ("<u2", 10_000)]
)
def test_token_counts_match_document_lengths(spark, tmp_path, dtype, block_tokens):
    rng, expected = np.random.default_rng(9), []
    for name, lengths in {
        "a b.bin": [0, 15, 0, 0, 300, 16, 1],
        "c.bin": rng.integers(0, 40, 30).tolist(),
    }.items():
        # When adjacent, these two token ids contain the separator's bytes at an unaligned offset.
        documents = [
            [*np.resize([0x0100, 0x0001], length), END_TOKEN_ID] for length in lengths
        ]
        np.concatenate(documents).astype(dtype).tofile(tmp_path / name)
        expected += [
            (name, n, sum(lengths[:n]) + n, length, True)
            for n, length in enumerate(lengths)
        ]
    with many_partitions(spark):
        assert_same_rows(
            collect_token_counts(
                spark, tmp_path, dtype=dtype, block_tokens=block_tokens
            ),
            expected,
        )


def test_handles_empty_unterminated_and_truncated_files(spark, tmp_path):
    files = {
        "empty.bin": [],
        "open.bin": [7, END_TOKEN_ID, 7, 7, 7],
        "none.bin": [7] * 4,
        "cut.bin": [7, END_TOKEN_ID],
        "other": [END_TOKEN_ID],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, "<u2").tobytes() + b"\x01" * (name == "cut.bin")
        )
    expected = [
        ("open.bin", 0, 0, 1, True),
        ("open.bin", 1, 2, 3, False),
        ("none.bin", 0, 0, 4, False),
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 0, False),
    ]
    assert_same_rows(collect_token_counts(spark, tmp_path, block_tokens=2), expected)


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert collect_token_counts(spark, tmp_path) == []
