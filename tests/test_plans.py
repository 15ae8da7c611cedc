"""Test the physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, when

from hirelake.operators.keys import join_aggregated, taken_ids, filter_to_id_range
from hirelake.plans.lookups.by_id import lookup_by_id
from hirelake.plans.lookups.tables import get_by_id
from hirelake.plans.quality.hire_dates import hire_date_parts
from hirelake.plans.quality.missing_values import empty_to_null, select_complete
from hirelake.plans.quality.sampling import audit_sample
from hirelake.plans.reports.above_mean import (
    departments_above_mean,
    departments_above_mean_by_year,
)
from hirelake.plans.reports.quarterly import hire_roster, hires_by_quarter
from hirelake.plans.validation.uploads import typed_upload_lines, upload_violations
from hirelake.session import settings
from hirelake.sources.warehouse import read_table

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    long_metadata_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, long_metadata_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.collect()
        df.explain()
    return re.sub(
        r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1   .*\n)*", "", stdout.getvalue()
    )


def find_hired_employees_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "hired_employees" in line
    ]


def test_quarterly_report_pushes_down_filters_and_prunes_columns(spark, sample):
    (scan,) = find_hired_employees_scans(
        get_final_plan(hires_by_quarter(spark, sample))
    )
    assert (
        "GreaterThanOrEqual(datetime,2020-12-31)" in scan
        and "LessThan(datetime,2022-01-02)" in scan
    )
    assert "struct<datetime:string,department_id:bigint,job_id:bigint>" in scan


def test_get_by_id_pushes_down_id_filter(spark, sample):
    assert "EqualTo(id,7)" in get_final_plan(
        get_by_id(spark, sample, "hired_employees", [7])
    )


@pytest.mark.parametrize(
    "report", [departments_above_mean, departments_above_mean_by_year]
)
def test_above_mean_reports_scan_hires_once(spark, sample, report):
    assert len(find_hired_employees_scans(get_final_plan(report(spark, sample)))) == 1


@pytest.mark.parametrize(
    "job",
    [
        hire_date_parts,
        empty_to_null,
        select_complete,
        typed_upload_lines,
        upload_violations,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample, job):
    assert not re.search("Exchange|Python|Arrow", get_final_plan(job(spark, sample)))


@pytest.mark.parametrize(
    "job", [hires_by_quarter, departments_above_mean, hire_roster, lookup_by_id]
)
def test_jobs_do_not_force_broadcast_or_cartesian_joins(spark, sample, job):
    with settings(spark, BROADCAST_DISABLED_CONF):
        assert not re.search("Broadcast|Cartesian", get_final_plan(job(spark, sample)))


def test_small_load_pushes_down_its_id_range(spark, sample):
    incoming_df = spark.range(700, 710)
    stored_df = filter_to_id_range(
        read_table(spark, sample, "hired_employees"), incoming_df
    )
    (scan,) = find_hired_employees_scans(
        get_final_plan(taken_ids(stored_df, incoming_df))
    )
    assert (
        "GreaterThanOrEqual(id,700)" in scan
        and "LessThanOrEqual(id,709)" in scan
        and "struct<id:bigint>" in scan
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(audit_sample(spark, sample))
    )


def test_join_aggregated_splits_skewed_partitions(spark):
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    skew_join_conf = {
        **BROADCAST_DISABLED_CONF,
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            join_aggregated(df, df.groupBy("key").count(), ["key"])
        )
