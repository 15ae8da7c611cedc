"""Test that every block receives corpus-wide key frequencies, either directly or through relays."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm.arrays import from_list_array, look_up, mix64
from hirelake.llm.blocks import DocumentBlocks, _sum_counts_by_key, with_key_frequencies
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def compute_frequencies(spark, rows, count, max_receivers):
    def extract_keys(block):
        return mix64(from_list_array(block["numbers"])[1].astype(np.uint64))

    def attach_frequencies(block, get_frequencies):
        return pa.table(
            {
                "number": from_list_array(block["numbers"])[1],
                "count": get_frequencies(extract_keys(block)),
            }
        )

    blocks = DocumentBlocks(
        make_dataframe(spark, rows, "block long, numbers array<long>"), count
    )
    return collect_tuples(
        with_key_frequencies(
            blocks,
            extract_keys,
            attach_frequencies,
            "number long, count int",
            max_receivers,
        )
    )


@pytest.mark.parametrize(
    ("count", "max_receivers"), [(23, 23), (23, 22), (25, 2), (2, 1)]
)
def test_frequencies_match_global_counts(spark, count, max_receivers):
    rng = random.Random(17)
    # One hot key makes up a third of the values, some keys repeat a few times, and most are unique. One block is empty.
    rows = [
        (rng.randrange(1, count), [7, rng.randrange(300), rng.getrandbits(60)])
        for _ in range(500)
    ] + [(0, [])]
    numbers = [number for _, row_numbers in rows for number in row_numbers]
    totals = Counter(numbers)
    assert_same_rows(
        compute_frequencies(spark, rows, count, max_receivers),
        [(n, totals[n]) for n in numbers],
    )


@pytest.mark.parametrize(
    "keys", [[], [5], [3, 1, 2], [4] * 9, [-1, 8, 0, -1, 2**31 - 1, 0, 6, -1]]
)
def test_sums_counts_for_all_keys_but_hashes_only_duplicates(keys):
    counts = range(2, len(keys) + 2)
    with mock.patch("hirelake.llm.blocks.look_up", wraps=look_up) as look_up_spy:
        totals = _sum_counts_by_key(
            np.array(keys, np.int32), np.array(counts, np.int32)
        )
    assert totals.tolist() == [
        sum(count for other_key, count in zip(keys, counts) if other_key == key)
        for key in keys
    ]
    assert look_up_spy.call_args.args[1].tolist() == sorted(
        {key for key in keys if keys.count(key) > 1}
    )


@pytest.mark.parametrize("rows", [[], [(0, [])]])
def test_relays_handle_input_without_keys(spark, rows):
    assert compute_frequencies(spark, rows, count=9, max_receivers=2) == []
