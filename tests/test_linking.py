"""Record linkage stages few rows to disk, and prefiltering names drops no matches. All names are synthetic."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hirelake.operators.keys import split_hot_keys
from hirelake.operators.near_texts import BLOCK_LIMIT, find_fuzzy_candidates
from hirelake.plans.models import people
from hirelake.session import settings
from tests.support import (
    assert_same_rows,
    make_dataframe,
    many_partitions,
    staged_sizes,
    collect_tuples,
    write_tables,
)
from tests.test_operators import is_one_edit_apart


def is_one_typo_apart(left, right):
    transpositions = (
        left[:i] + left[i : i + 2][::-1] + left[i + 2 :] for i in range(len(left))
    )
    return left != right and (
        is_one_edit_apart(left, right)
        or len(left) == len(right)
        and right in transpositions
    )


def test_split_hot_keys_separates_only_keys_over_limit(spark):
    regular_rows = [(5,)] * 3 + [(5 + 2**40,)] * 2 + [(6,)]
    hot_rows = [(5 - 2**40,)] * 4
    splits = split_hot_keys(
        make_dataframe(spark, regular_rows + hot_rows, "key long"), col("key"), 3
    )
    for df, expected in zip(splits, (regular_rows, hot_rows)):
        assert_same_rows(collect_tuples(df), expected)


@pytest.mark.parametrize("block_limit", [0, 3000, BLOCK_LIMIT])
def test_fuzzy_candidates_include_typos_at_every_position_and_length(
    spark, block_limit
):
    rng, team_ids, rows = random.Random(3), itertools.count(), []
    for length in [*range(19), 200]:
        for pos in range(length + 1) if length < 19 else (0, 99, 100, 199):
            base = "".join(rng.choices("abcdefg é🙂\0", k=length))
            for replacement, num_replaced in (
                ("", 1),
                ("ж", 1),
                ("a", 0),
                (base[pos : pos + 2][::-1], 2),
            ):
                team_id = next(team_ids)
                rows += [
                    (team_id, base, True),
                    (team_id, base, True),
                    (
                        team_id,
                        base[:pos] + replacement + base[pos + num_replaced :],
                        False,
                    ),
                ]
                rows += [(team_id, "".join(rng.choices("stuvwxyz", k=12)), False)]
    expected = [
        row
        for row in rows
        if any(
            row[2] != other[2] and is_one_typo_apart(row[1], other[1])
            for other in rows[4 * row[0] : 4 * row[0] + 4]
        )
    ]
    texts_df = make_dataframe(
        spark, [*rows, (0, None, True)], "team long, text string, side boolean"
    )
    with many_partitions(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_tuples(
            find_fuzzy_candidates(
                texts_df, any_of=["team"], side="side", block_limit=block_limit
            )
        )
    assert len(expected) > 1500 and Counter(expected) <= Counter(actual) <= Counter(
        rows
    )
    if block_limit:
        assert not set(actual) & set(rows[3::4])


def test_linking_stages_each_unmatched_hire_only_once(spark, tmp_path):
    rng = random.Random(1)
    names = [
        " ".join("".join(rng.choices("abcdefghik", k=7)) for _ in range(2))
        for _ in range(3000)
    ]
    stored = [
        (id, name, "2021-03-01", id % 4, id % 5) for id, name in enumerate(names[:2000])
    ]
    incoming = [
        (1, id, None, name, "2021-03-01", id % 4, id % 5)
        for id, name in enumerate(names[2000:])
    ]
    incoming += [
        (2, id, None, name + "s" * (id % 2), *values)
        for id, name, *values in stored[:20]
    ]
    location = write_tables(tmp_path, hired_employees=stored, hire_batches=incoming)
    with staged_sizes() as sizes:
        links = collect_tuples(
            people.link_people_across_feeds(spark, location).select(
                "item_id", "position", "stored_id"
            )
        )
    assert_same_rows(links, [(2, id, id) for id in range(20)])
    assert len(names) < sum(sizes) < 2 * len(names)


def test_hot_and_regular_keys_produce_same_candidates(spark, monkeypatch):
    rng = random.Random(6)
    column_domains = ([1, 1, 1, 2, 3], range(40), [None, 1, 2], [None, 1, 2, 3])
    hires = [
        (row_id, row_id % 2 == 0, *map(rng.choice, column_domains))
        for row_id in range(300)
    ]
    hires = make_dataframe(
        spark,
        hires,
        "row long, is_stored boolean, key long, day int, department_id long, job_id long",
    )
    incoming_df = hires.filter("NOT is_stored").withColumn(
        "name_level", (col("row") % 3 == 0).cast("int")
    )
    results = []
    for limit in (0, 100, 300):
        monkeypatch.setattr(people, "WINDOW_LIMIT", limit)
        results.append(
            collect_tuples(
                people._compute_comparison_features(
                    people._match_nearest_in_time(
                        incoming_df, hires.filter("is_stored")
                    )
                )
            )
        )
    assert len(results[0]) > 300
    for pairs in results[1:]:
        assert_same_rows(pairs, results[0])
