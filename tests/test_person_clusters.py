"""Test same-person clustering when many hires share a name. All names are fictional."""

import random
from datetime import datetime, timedelta

import pytest

from hirelake.plans.quality import duplicates
from hirelake.sql_specs import load_sql_spec
from tests.support import (
    assert_same_rows,
    sql_rows,
    staged_sizes,
    collect_tuples,
    write_tables,
)

START = datetime(2021, 1, 1)


def test_same_name_hires_with_distant_dates_are_staged_once(spark, tmp_path):
    hires = [
        (id, f"Person {id % 500}", str(START + timedelta(id)), 1, 1)
        for id in range(2000)
    ]
    location = write_tables(tmp_path, hired_employees=[*hires, (2000, *hires[7][1:])])
    with staged_sizes() as sizes:
        assert_same_rows(
            collect_tuples(duplicates.same_person_clusters(spark, location)),
            [(7, 7, 2), (2000, 7, 2)],
        )
    assert 0 < sum(sizes) < 1.1 * len(hires)


@pytest.mark.parametrize("limit", [0, 150, 400])
def test_clusters_match_sql_spec_regardless_of_window_limit(
    spark, tmp_path, monkeypatch, limit
):
    rng = random.Random(8)
    times = [
        str(START + timedelta(hours=84 * step, microseconds=offset))
        for step in range(150)
        for offset in (0, 1)
    ]
    column_values = (
        ["Ana Lima", "ana  LIMA", "Bo Ek", "Cy Oh"],
        times,
        [None, 1, 2],
        [None, 1, 2, 3],
    )
    location = write_tables(
        tmp_path,
        hired_employees=[(id, *map(rng.choice, column_values)) for id in range(400)],
    )
    expected = sql_rows(location, load_sql_spec("same_person_clusters"))
    monkeypatch.setattr(duplicates, "WINDOW_LIMIT", limit)
    assert len(expected) > 100
    assert_same_rows(
        collect_tuples(duplicates.same_person_clusters(spark, location)), expected
    )
