"""Tests for near-duplicate name detection among many same-day hires. All names are synthetic."""

import random

from hirelake.plans.quality.duplicates import near_duplicate_hires
from tests.support import assert_same_rows, staged_sizes, collect_tuples, write_tables


def test_same_day_hires_with_dissimilar_names_are_not_staged(spark, tmp_path):
    rng = random.Random(9)
    names = ["Ana Lima", "ANA  LIMA", "Ana Lina", "Ana Lmia"]
    names += [
        "Alexandrina " + "".join(rng.choices("abcdefghiklmnop", k=10))
        for _ in range(2000)
    ]
    location = write_tables(
        tmp_path,
        hired_employees=[
            (id, name, "2021-03-01", 1, 1) for id, name in enumerate(names)
        ],
    )
    with staged_sizes() as sizes:
        pairs = collect_tuples(near_duplicate_hires(spark, location))
    assert_same_rows(
        pairs, [(0, 2, "Ana Lima", "Ana Lina"), (1, 2, "ANA  LIMA", "Ana Lina")]
    )
    assert 0 < sum(sizes) < 0.1 * len(names)
