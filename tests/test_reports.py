"""Test reports against hand-checked results for a small fictional company loaded from CSV files."""

import pytest

from hirelake.plans.ingest.folders import ingest_drop_folders
from hirelake.plans.quality import imputation, missing_values
from hirelake.plans.reports import above_mean, job_mix, quarterly
from tests.support import collect_tuples, write_files

INPUT_FILES = {
    "departments.csv": "1,Engineering\n2,Marketing\n3,Sales\n4,Sales\n5,Legal\n6,accounting\n",
    "jobs.csv": "1,Developer\n2,Analyst\n3,Recruiter\n",
    "hired_employees.csv": """\
1,Al,2021-01-15T10:30:00,1,1
2,Ana,2021-03-31T23:59:59Z,1,1
3,Bo,2021-04-01,1,1
4,Cy,2021-12-31T23:59:59Z,1,2
5,,2021-07-01T00:00:00Z,1,99
6,Di,2021-08-10T09:00Z,2,2
7,Ed,2022-01-01T01:00:00+02:00,2,2
8,Flo,2021-05-05T05:05:05Z,3,2
9,Gus,2021-06-06T06:06:06Z,4,2
10,Hal,2021-10-01T00:00:00Z,99,2
11,Ivy,2021-02-02T00:00:00Z,,2
12,Jo,,2,3
13,Kim,2020-12-31,2,3
14,Lee,2021-09-30T12:00:00Z,6,1
15,Max,2021-11-11T11:11:11Z,6,
16,Noa,2021-12-31T23:00:00-05:00,3,1
17,Oz,2021-1-5,3,1
""",
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("company"))
    ingest_drop_folders(
        spark,
        location,
        [write_files(tmp_path_factory.mktemp("drop"), INPUT_FILES)],
        output=location,
    )
    return location


def test_hires_by_quarter(spark, company):
    assert collect_tuples(quarterly.hires_by_quarter(spark, company)) == [
        (None, "Analyst", 1, 0, 0, 1),
        ("Engineering", "Analyst", 0, 0, 0, 1),
        ("Engineering", "Developer", 2, 1, 0, 0),
        ("Marketing", "Analyst", 1, 0, 1, 0),
        ("Sales", "Analyst", 0, 2, 0, 0),
        ("accounting", "Developer", 0, 0, 1, 0),
    ]


def test_hires_by_quarter_uses_utc_year_and_local_quarter(spark, company):
    assert collect_tuples(quarterly.hires_by_quarter(spark, company, year=2022)) == [
        ("Sales", "Developer", 0, 0, 0, 1)
    ]


def test_mean_excludes_departments_without_hires(spark, company):
    assert collect_tuples(above_mean.mean_department_hires(spark, company)) == [(2.2,)]
    assert collect_tuples(above_mean.departments_above_mean(spark, company)) == [
        (1, "Engineering", 5)
    ]
    above_mean_df = above_mean.departments_against_overall_mean(spark, company).filter(
        "above_mean"
    )
    assert sorted(collect_tuples(above_mean_df.select("id", "hiring_rank"))) == [
        (1, 1),
        (2, 2),
        (6, 2),
    ]


@pytest.mark.parametrize("year", [2020, 1999])
def test_departments_above_mean_is_empty_for_equal_counts_or_no_hires(
    spark, company, year
):
    assert collect_tuples(above_mean.departments_above_mean(spark, company, year)) == []


def test_jobs_in_many_departments(spark, company):
    assert sorted(collect_tuples(job_mix.jobs_in_many_departments(spark, company))) == [
        (1, 3),
        (2, 5),
    ]


def test_missing_values_are_detected_and_imputed(spark, company):
    nulls_df = missing_values.rows_with_nulls(spark, company).select(
        "id", "null_columns"
    )
    empties_df = missing_values.rows_with_empties(spark, company).select(
        "id", "empty_columns"
    )
    assert sorted(collect_tuples(nulls_df)) == [
        (11, ("department_id",)),
        (15, ("job_id",)),
    ]
    assert sorted(collect_tuples(empties_df)) == [(5, ("name",)), (12, ("datetime",))]
    imputed_by_id = {
        row.id: row for row in imputation.impute_defaults(spark, company).collect()
    }
    assert (imputed_by_id[5].name, imputed_by_id[12].datetime) == (
        "Unknown",
        "2020-12-31",
    )
    assert (imputed_by_id[11].department_id, imputed_by_id[15].job_id) == (0, 0)
