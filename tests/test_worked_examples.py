"""Test jobs on small synthetic tables against results calculated by hand from each job's intended behaviour."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log2

import pytest

from hirelake.jobs import discover_jobs
from tests.support import assert_same_rows, collect_tuples, write_tables

NEW_YEAR = "2022-01-01T01:00+02:00"
JULY_30 = datetime(2021, 7, 30)
JULY_31 = datetime(2021, 7, 31)
NULL_VALUES = (None, None, None)

HIRES = [
    (1, "Ana Lima", "2021-01-15", 1, 10),
    (2, "Ana Lina", "2021-01-15T23:00Z", 1, 10),
    (3, "ana  LIMA", "2021-01-22", 1, 20),
    (4, "Bo", NEW_YEAR, 2, 10),
    (5, "", "2020-05-05", 1, 30),
    (6, None, "2021-02-30", None, 30),
    (7, "Cy", "2021-08-01", 9, None),
    (8, "Di", "", 3, 99),
    (9, "Ed", "2021-11-11", None, 10),
]
TABLES = {
    "departments": [(1, "Ops"), (2, "ops "), (3, ""), (4, None)],
    "jobs": [(10, "Clerk"), (20, "Clerk"), (30, "Cook")],
    "hired_employees": HIRES,
    "uploads": [
        (1, JULY_30, "jobs.csv", "10,Clerk\n30,Chef\n030,Baker\n40,Host"),
        (2, JULY_30, "jobs.csv", "30,Cook"),
        (3, JULY_30, "jobs.csv", "id,job\n50"),
        (4, JULY_30, "hired_employees.csv", "1,Fay,,1,10\nx,Gus,,1,10"),
        (5, JULY_30, "hired_employees.csv", "1,Fay,,1,10\nx,Gus,,1,10"),
        (6, JULY_30, "hired_employees.csv", "1,Hal,,7.0,"),
        (7, JULY_30, None, ""),
        (8, JULY_30, None, ""),
        (9, JULY_30, "notes.txt", "1\n" * 1001),
    ],
    "folder_files": [
        (
            1,
            "a",
            "hired_employees.csv",
            "1.0,Ana Lima,2021-01-15,1,10\n50,Jo,,N/A,\n050,Jo,,1,x\nx,Kim,,1,1\n51,Lu",
        ),
        (2, "a", "jobs.csv", "7.0,Pilot"),
    ],
    "hire_batches": [
        (1, 1, 5, None, "2020-05-05", 1, 30),
        (1, 2, None, "Mo", "", 1, 1),
    ],
    "create_requests": [
        *[
            (
                1,
                datetime(2021, 6, 30, 23, 59),
                "hired_employee",
                60,
                "Ned",
                "2021-06-01",
                1,
                10,
            )
        ]
        * 2,
        (2, JULY_30, "hired_employee", 61, "Oz", "2021-04-01", 1, 10),
        (3, JULY_31, "hired_employee", 62, "Pia", "2021-07-01T01:00+02:00", 1, 10),
        (4, JULY_31, "hired_employee", 60, "Nat", "2021-06-01", 1, 10),
        (5, datetime(2021, 6, 1), "hired_employee", 63, None, "2021-06-01", 1, 10),
    ],
    "lookup_requests": [
        (1, JULY_30, 6, 3, 99),
        (2, JULY_30, 61, None, None),
        (3, JULY_30, 62, None, None),
        (4, JULY_30, 63, 3, None),
        (5, JULY_30, None, None, None),
    ],
}


def make_hires(*groups):
    """Build ``count`` hire rows with empty names for each ``(count, day, department)`` group."""
    values = [
        ("", day, department, 10)
        for count, day, department in groups
        for _ in range(count)
    ]
    return [(id, *hire) for id, hire in enumerate(values)]


# Per-job overrides for the default input tables in TABLES.
TABLE_OVERRIDES = {
    "bulk_insert_dimensions": {
        "departments": [],
        "create_requests": [
            *[(2, JULY_30, "job", None, None, None, 7, None)] * 2,
            (1, JULY_31, "job", None, "Too late", None, None, 31),
            (3, JULY_31, "job", None, "Stored", None, None, 10),
            (4, JULY_31, "department", None, "First", None, None, 5),
        ],
    },
    "departments_above_mean_by_year": {
        "hired_employees": make_hires(
            *[
                (n, f"{year}-03-01", 3 - n)
                for year in (2018, 2020, 2021)
                for n in (1, 2)
            ]
        )
    },
    "empty_to_null": {
        "departments": [(0, ""), (1, " ")],
        "jobs": [(1, "NULL")],
        "hired_employees": [HIRES[7]],
    },
    "export_and_restore": {
        "departments": [(1, None)],
        "jobs": [(-1, ' "a",\\ ')],
        "hired_employees": [(1, "x\r\ny\rz", "NULL", None, 0)],
    },
    "hire_date_parts": {"hired_employees": [HIRES[3], HIRES[5], HIRES[7]]},
    "hire_months": {
        "hired_employees": make_hires(
            (1, "2018-01-02T25:29:35Z", 1), (1, "2021-13-01", 1), (1, "soon", 1)
        )
    },
    "hiring_rollup": {"hired_employees": [HIRES[2], HIRES[3], HIRES[5]]},
    "hiring_spikes": {
        "hired_employees": make_hires(
            *[(28, "2021-01-01", 1), (5, "2021-01-29", 1)],
            *[(28, "2021-01-01", 2), (5, "2021-01-30", 2)],
            (4, "2021-01-01", 3),
        )
    },
    "table_head": {
        "departments": [],
        "jobs": [(1, "Clerk")],
        "hired_employees": HIRES[::-1],
    },
}

EXPECTED = {
    "allocate_incomplete_hires": [
        (1, 10, 2, 2 + 2 / 3),
        (1, 20, 1, 1.0),
        (2, 10, 1, 1 + 1 / 3),
    ],
    "approx_frequent_lookups": [
        *[("hired_employees", id, 1) for id in (6, 61, 62, 63)],
        ("departments", 3, 2),
        ("jobs", 99, 1),
    ],
    "bulk_insert_dimensions": [
        ("departments", 1, "First", 4, 0),
        ("jobs", 10, "Clerk", None, 1),
        ("jobs", 20, "Clerk", None, 0),
        ("jobs", 30, "Cook", None, 0),
        ("jobs", 31, None, 2, 1),
    ],
    "conform_dimensions": [
        ("departments", 1, "Ops", False, (2,), 5),
        ("departments", 3, "", False, (), 1),
        ("departments", 4, None, False, (), 0),
        ("departments", 0, "Unknown", True, (), 2),
        ("departments", 9, "Unknown", True, (), 1),
        ("jobs", 10, "Clerk", False, (20,), 5),
        ("jobs", 30, "Cook", False, (), 2),
        ("jobs", 0, "Unknown", True, (), 1),
        ("jobs", 99, "Unknown", True, (), 1),
    ],
    "date_format_census": [
        ("9999-99-99", 6, 5, "2021-01-15"),
        ("9999-99-99T99:99Z", 1, 1, "2021-01-15T23:00Z"),
        ("9999-99-99T99:99+99:99", 1, 1, NEW_YEAR),
        ("", 1, 0, ""),
    ],
    "department_hiring_trend": [
        (1, 3, -3 / 26, 1.0, 3 / 13),
        (2, 1, 1 / 26, -1 / 6, 3 / 13),
    ],
    "department_job_components": [
        (1, 1, 2, 3),
        (2, 1, 2, 3),
        (3, 3, 1, 0),
        (4, 4, 1, 0),
    ],
    "department_quarter_growth": [
        (1, 2020, 1, 0, 0, 0, 0, None),
        (1, 2020, 2, 1, 0, 0, 1, None),
        (1, 2020, 3, 0, 1, 0, 1, None),
        (1, 2020, 4, 0, 0, 0, 1, None),
        (1, 2021, 1, 3, 0, 0, 3, None),
        (1, 2021, 2, 0, 3, 1, 3, -1.0),
        (1, 2021, 3, 0, 0, 0, 3, None),
        (1, 2021, 4, 0, 0, 0, 3, None),
        (2, 2021, 1, 1, 0, 0, 1, None),
        (2, 2021, 2, 0, 1, 0, 1, None),
        (2, 2021, 3, 0, 0, 0, 1, None),
        (2, 2021, 4, 0, 0, 0, 1, None),
    ],
    "departments_above_mean_by_year": [
        (2018, 1, "Ops", 2, 1.5, 1),
        (2020, 1, "Ops", 2, 1.5, 1),
        (2021, 1, "Ops", 2, 1.5, 2),
    ],
    "dimension_name_history": [
        *[
            ("departments", id, 1, name, None, None)
            for id, name in TABLES["departments"]
        ],
        ("jobs", 10, 1, "Clerk", None, None),
        ("jobs", 20, 1, "Clerk", None, None),
        ("jobs", 30, 1, "Cook", None, 1),
        ("jobs", 30, 2, "Baker", 1, 2),
        ("jobs", 30, 3, "Cook", 2, None),
        ("jobs", 40, 1, "Host", 1, None),
    ],
    "duplicate_dimension_names": [
        ("departments", 1, "Ops", 1, 0, 4, 5),
        ("departments", 2, "ops ", 1, 0, 1, 5),
        ("jobs", 10, "Clerk", 10, 1, 4, 5),
        ("jobs", 20, "Clerk", 10, 1, 1, 5),
    ],
    "empty_to_null": [
        ("departments", 0, None, *NULL_VALUES),
        ("departments", 1, " ", *NULL_VALUES),
        ("jobs", 1, "NULL", *NULL_VALUES),
        ("hired_employees", 8, "Di", None, 3, 99),
    ],
    "export_and_restore": [
        ("departments", 1, "", *NULL_VALUES, True),
        ("jobs", -1, ' "a",\\ ', *NULL_VALUES, False),
        ("hired_employees", 1, "x\ny\nz", "NULL", None, 0, True),
    ],
    "feed_id_conflicts": [
        (5, 2, 2, ("hire_batches", "hired_employees")),
        (50, 2, 2, ("folder_files",)),
        (60, 2, 2, ("create_requests",)),
    ],
    "folder_violations": [
        (1, 1, "stored_id", "1.0"),
        (1, 2, "bad_department_id", "N/A"),
        (1, 3, "repeated_id", "050"),
        (1, 3, "bad_job_id", "x"),
        (1, 4, "not_integer", "x"),
        (1, 5, "field_count", "2"),
        (2, 1, "not_integer", "7.0"),
    ],
    "hire_date_parts": [
        (4, "valid", datetime(2021, 12, 31, 23), 2021, 1, 1),
        (6, "invalid", None, *NULL_VALUES),
        (8, "missing", None, *NULL_VALUES),
    ],
    "hire_months": [
        (0, "2018-01-02T25:29:35Z", 1),
        (1, "2021-13-01", 13),
        (2, "soon", None),
    ],
    "hire_roster": [
        *[(*hire[:3], "Ops", "Clerk", 1) for hire in HIRES[:3]],
        (4, "Bo", NEW_YEAR, "ops ", "Clerk", 1),
        (9, "Ed", "2021-11-11", None, "Clerk", 4),
    ],
    "hires_by_quarter_long": [
        ("Ops", "Clerk", "1", 3),
        ("ops ", "Clerk", "1", 1),
        (None, "Clerk", "4", 1),
    ],
    "hiring_rollup": [
        ("job", 2021, 1, 20, 1, 1, 0, 0, 0),
        ("job", 2021, 2, 10, 1, 1, 0, 0, 0),
        ("job", None, None, 30, 1, 0, 0, 0, 0),
        ("department", 2021, 1, None, 1, 1, 0, 0, 0),
        ("department", 2021, 2, None, 1, 1, 0, 0, 0),
        ("department", None, None, None, 1, 0, 0, 0, 0),
        ("year", 2021, None, None, 2, 2, 0, 0, 0),
        ("year", None, None, None, 1, 0, 0, 0, 0),
        ("total", None, None, None, 3, 2, 0, 0, 0),
    ],
    "hiring_spikes": [
        (1, date(2021, 1, 1), 28, 0),
        (2, date(2021, 1, 1), 28, 0),
        (2, date(2021, 1, 30), 5, 0),
    ],
    "impute_date_from_neighbours": [(6, 5, date(2020, 5, 5)), (8, 7, date(2021, 8, 1))],
    "impute_department_from_job": [(6, 30, 1, 1), (9, 10, 2, 0)],
    "job_department_dependency": [
        (10, 3, 2, 1, 2 / 3, log2(3) - 2 / 3),
        (20, 1, 1, 1, 1.0, 0.0),
        (30, 1, 1, 1, 1.0, 0.0),
        (99, 1, 1, 3, 1.0, 0.0),
    ],
    "late_reported_hires": [(2021, 2, 3, 1, 1, 1, 31)],
    "lookup_by_id": [
        (1, "hired_employees", 6, True, None, "2021-02-30", None, 30),
        (1, "departments", 3, True, "", *NULL_VALUES),
        (1, "jobs", 99, False, None, *NULL_VALUES),
        (2, "hired_employees", 61, False, None, *NULL_VALUES),
        (3, "hired_employees", 62, False, None, *NULL_VALUES),
        (4, "hired_employees", 63, False, None, *NULL_VALUES),
        (4, "departments", 3, True, "", *NULL_VALUES),
    ],
    "lookups_as_of": [
        (1, 6, "stored", None, None),
        (2, 61, "created", "Oz", JULY_30),
        (3, 62, "too_early", None, JULY_31),
        (4, 63, "unknown", None, None),
    ],
    "missing_values_by_department": [
        (1, 4, 1, 0, 0, 0, 0, 3),
        (2, 1, 0, 0, 0, 0, 0, 1),
        (3, 1, 0, 1, 0, 0, 1, 0),
        (9, 1, 0, 0, 0, 1, 0, 0),
        (None, 2, 1, 0, 1, 0, 0, 1),
    ],
    "near_duplicate_hires": [(1, 2, "Ana Lima", "Ana Lina")],
    "new_and_dropped_jobs": [
        (1, 10, "new", 2),
        (1, 20, "new", 1),
        (2, 10, "new", 1),
        (1, 30, "dropped", 1),
    ],
    "offset_quarter_shifts": [(4, NEW_YEAR, "2022-Q1", "2021-Q4", "2021-Q1")],
    "orphan_keys": [("department_id", 9, 1, 1), ("job_id", 99, 1, 0)],
    "profile_missing_values": [
        ("departments", "id", "bigint", 4, 0, 0),
        ("departments", "department", "string", 4, 1, 1),
        ("jobs", "id", "bigint", 3, 0, 0),
        ("jobs", "job", "string", 3, 0, 0),
        ("hired_employees", "id", "bigint", 9, 0, 0),
        ("hired_employees", "name", "string", 9, 1, 1),
        ("hired_employees", "datetime", "string", 9, 0, 1),
        ("hired_employees", "department_id", "bigint", 9, 2, 0),
        ("hired_employees", "job_id", "bigint", 9, 1, 0),
    ],
    "report_reconciliation": [
        (2021, 6, 4, 1, 0, 1),
        (2020, 1, 1, 0, 0, 0),
        (None, 2, 0, 1, 1, 0),
    ],
    "resent_uploads": [(5, 4, 2, 2), (8, 7, 2, 0)],
    "same_person_clusters": [(1, 1, 2), (3, 1, 2)],
    "select_complete": [(id, *values) for id, _, *values in HIRES[:5]],
    "shared_job_department_pairs": [(10, 1), (10, 2)],
    "table_head": [
        ("jobs", 1, "Clerk", *NULL_VALUES),
        *[("hired_employees", *hire) for hire in HIRES[:5]],
    ],
    "top_jobs_per_department": [
        (1, "Ops", 1, 10, "Clerk", 2, 2 / 3),
        (1, "Ops", 2, 20, "Clerk", 1, 1 / 3),
        (2, "ops ", 1, 10, "Clerk", 1, 1.0),
    ],
    "upload_violations": [
        (3, 1, 1, "header", "id"),
        (3, 1, 1, "not_integer", "id"),
        (3, 2, 0, "field_count", "1"),
        (6, 1, 4, "not_integer", "7.0"),
        (6, 1, 5, "not_integer", ""),
        (7, 0, 0, "empty_file", "0"),
        (8, 0, 0, "empty_file", "0"),
        (9, 0, 0, "line_limit", "1001"),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs' rows by job name. Jobs on small data mostly wait, so run them concurrently."""
    jobs = discover_jobs()
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    root = tmp_path_factory.mktemp("examples")
    locations = {
        name: write_tables(root / name, **TABLES | TABLE_OVERRIDES.get(name, {}))
        for name in job_names
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            lambda name: collect_tuples(jobs[name](spark, locations[name])), name
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
