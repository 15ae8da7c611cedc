"""Estimates and samples stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from hirelake.plans.estimates.cardinality import (
    approx_column_cardinality,
    approx_people_per_department,
)
from hirelake.plans.estimates.id_precheck import approx_id_precheck
from hirelake.plans.estimates.requests import approx_reporting_lag
from hirelake.plans.quality.sampling import audit_sample
from tests.support import assert_same_rows, sql_rows, collect_tuples, write_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def location(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_cardinality(spark, location):
    actual = collect_tuples(approx_column_cardinality(spark, location))
    assert len(actual) == 9
    for table, column, non_null_count, estimate in actual:
        ((count, distinct),) = sql_rows(
            location, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert non_null_count == count
        assert estimate == distinct if distinct < 100 else is_close(estimate, distinct)


def test_people_per_department(spark, location):
    query = """
        SELECT department_id, hire_year, count(*), count(DISTINCT @folded(name)) FROM @dated(hired_employees)
        WHERE hire_year IS NOT NULL AND @folded(name) <> '' GROUP BY department_id, ROLLUP (hire_year)"""
    exact = {row[:3]: row[3] for row in sql_rows(location, query)}
    actual = collect_tuples(approx_people_per_department(spark, location))
    assert_same_rows([row[:3] for row in actual], exact)
    assert all(is_close(row[3], exact[row[:3]]) for row in actual)


def test_reporting_lag(spark, location):
    query = """
        WITH requests AS @hire_requests
        SELECT CAST(date_trunc('month', @utc(received_at)) AS DATE), list(epoch_us(received_at) - epoch_us(instant))
        FROM @dated(requests) WHERE instant IS NOT NULL GROUP BY ALL"""
    exact = {
        month: sorted(lag // 10**6 for lag in lags)
        for month, lags in sql_rows(location, query)
    }
    actual = collect_tuples(approx_reporting_lag(spark, location))
    assert_same_rows(
        [row[:2] for row in actual],
        [(month, len(lags)) for month, lags in exact.items()],
    )
    for month, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            acceptable_lags = [
                lag
                for rank, lag in enumerate(exact[month], 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert value in acceptable_lags


def test_id_precheck_meets_error_bounds_without_scanning_hires(spark, location):
    query = """
        SELECT id, count(*), id IN (SELECT id FROM hired_employees)
        FROM hire_batches WHERE id IS NOT NULL GROUP BY id"""
    is_stored = {row[:2]: row[2] for row in sql_rows(location, query)}
    result_df = approx_id_precheck(spark, location)
    maybe_stored = {row[:2]: row[2] for row in collect_tuples(result_df)}
    assert maybe_stored.keys() == is_stored.keys()
    assert all(maybe_stored[key] for key in is_stored if is_stored[key])
    false_positive_flags = [
        maybe_stored[key] for key in is_stored if not is_stored[key]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
    assert not any("hired_employees" in path for path in result_df.inputFiles())


def test_audit_sample_fills_each_stratum_without_bias(spark, location):
    strata = defaultdict(list)
    sampled_indices = defaultdict(set)
    for hire in sql_rows(location, "FROM hired_employees ORDER BY id"):
        strata[hire[3]].append(hire)
    relative_ranks = []
    for *hire, stratum_size in collect_tuples(audit_sample(spark, location)):
        assert stratum_size == len(strata[hire[3]])
        index = strata[hire[3]].index(tuple(hire))
        sampled_indices[hire[3]].add(index)
        if stratum_size > 20:
            relative_ranks.append((index + 0.5) / stratum_size)
    expected_sizes = {key: min(len(hires), 20) for key, hires in strata.items()}
    assert {
        key: len(indices) for key, indices in sampled_indices.items()
    } == expected_sizes
    assert not relative_ranks or abs(
        sum(relative_ranks) / len(relative_ranks) - 0.5
    ) <= 1.5 / math.sqrt(len(relative_ranks))


def test_audit_sample_depends_on_seed_not_file_layout(spark, odd, odd_rows, tmp_path):
    for part in range(4):
        write_tables(
            tmp_path, hired_employees=odd_rows["hired_employees"][::-1][part::4]
        )
    sampled_rows = set(collect_tuples(audit_sample(spark, odd)))
    assert set(collect_tuples(audit_sample(spark, str(tmp_path)))) == sampled_rows
    assert set(collect_tuples(audit_sample(spark, odd, seed=1))) != sampled_rows
