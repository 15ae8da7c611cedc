"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pytest

from hirelake.plans.ingest.batches import hires_upsert
from hirelake.plans.ingest.folders import ingest_folder_archive
from hirelake.plans.ingest.uploads import UPLOAD_STATUS, ingest_upload_archive
from hirelake.plans.reports.above_mean import departments_above_mean
from hirelake.schemas import HIRES
from hirelake.sources.warehouse import Warehouse, read_table
from hirelake.sql_specs import load_sql_spec
from hirelake.streaming.creates import stream_create_hires, stream_missing_value_monitor
from hirelake.streaming.hires import stream_departments_above_mean
from hirelake.streaming.lookups import (
    LOOKUP_MISSES,
    stream_lookup_misses,
    stream_lookups_after_create,
)
from hirelake.streaming.runner import Pace
from hirelake.streaming.uploads import stream_hires_by_quarter, stream_upload_ingest
from tests.odd_data import START
from tests.support import (
    assert_same_rows,
    sql_rows,
    stopped_at_commit,
    collect_tuples,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_with_restarts(spark, job, tables, feeds, location):
    """Deliver the out-of-order feeds in three parts, interrupting the job once before and once after a commit."""
    write_tables(
        location,
        **{
            table: rows[::3] if table in feeds else rows
            for table, rows in tables.items()
        },
    )
    job(spark, location, location)
    for part in (1, 2):
        write_tables(location, **{feed: tables[feed][part::3] for feed in feeds})
    for published in (False, True):
        with stopped_at_commit(Warehouse(spark, location).version + 1, published):
            job(spark, location, location, pace=ONE_FILE_PER_BATCH)
    return collect_tuples(job(spark, location, location, pace=ONE_FILE_PER_BATCH))


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (stream_create_hires, ["create_requests"]),
        (stream_missing_value_monitor, ["create_requests"]),
        (stream_hires_by_quarter, ["uploads"]),
        (stream_departments_above_mean, ["hired_employees"]),
        (stream_lookup_misses, ["lookup_requests"]),
        (stream_lookups_after_create, ["create_requests", "lookup_requests"]),
    ],
)
def test_final_table_is_independent_of_arrival_order_and_restarts(
    spark, odd, odd_rows, output, job, feeds
):
    assert_same_rows(
        run_with_restarts(spark, job, odd_rows, feeds, output),
        sql_rows(odd, load_sql_spec(job.__name__)),
    )


def test_upload_stream_assigns_each_new_id_exactly_once(spark, odd, odd_rows, output):
    actual = run_with_restarts(
        spark, stream_upload_ingest, odd_rows, ["uploads"], output
    )
    expected = sql_rows(odd, load_sql_spec("stream_upload_ingest"))
    assert_same_rows(
        [row[:2] + row[3:] for row in actual], [row[:2] + row[3:] for row in expected]
    )
    assert sorted(row[2] for row in actual) == sorted(row[2] for row in expected)
    assert len(
        {(upload_id, id - line_no) for upload_id, line_no, id, *_ in actual}
    ) == len({row[0] for row in actual})
    assert read_table(spark, output, HIRES).count() == len(odd_rows[HIRES]) + len(
        actual
    )

    status_df = read_table(spark, output, UPLOAD_STATUS).drop("first_id")
    assert_same_rows(
        collect_tuples(status_df),
        sql_rows(odd, "FROM @ingest_upload_archive WHERE target = 'hired_employees'"),
    )


def test_department_is_removed_when_it_drops_below_mean(spark, output):
    write_tables(output, departments=[(1, "Ops"), (2, "Sales")])
    write_tables(
        output,
        hired_employees=[(id, "", "2021-01-01", 1 + id % 2, 1) for id in range(3)],
    )
    assert collect_tuples(stream_departments_above_mean(spark, output, output)) == [
        (1, "Ops", 2, 1.5)
    ]
    write_tables(
        output, hired_employees=[(id, "", "2021-01-01", 2, 1) for id in range(3, 6)]
    )
    assert collect_tuples(stream_departments_above_mean(spark, output, output)) == [
        (2, "Sales", 4, 3.0)
    ]


def test_above_mean_stream_reflects_batch_inserts_and_upserts(spark, output):
    def make_hires_csv(*pairs):
        return "\n".join(
            f"{id},Ana,2021-01-01,{department},1" for id, department in pairs
        )

    write_tables(
        output,
        folder_files=[
            (1, "a", "departments.csv", "1,A\n2,B"),
            (2, "a", f"{HIRES}.csv", make_hires_csv((1, 1), (2, 1), (3, 2))),
        ],
        uploads=[(1, START, f"{HIRES}.csv", make_hires_csv((0, 2), (0, 2)))],
        hire_batches=[(1, id, id, "Ana", "2021-01-01", 1, 1) for id in (3, 4)],
    )
    steps = {
        ingest_folder_archive: (1, "A", 2),
        ingest_upload_archive: (2, "B", 3),
        hires_upsert: (1, "A", 4),
    }
    for load, expected_row in steps.items():
        load(spark, output, output)
        streamed_rows = collect_tuples(
            stream_departments_above_mean(spark, output, output).drop("mean_hired")
        )
        assert (
            streamed_rows
            == collect_tuples(departments_above_mean(spark, output))
            == [expected_row]
        )


@pytest.mark.parametrize(
    "job",
    [stream_upload_ingest, stream_missing_value_monitor, stream_lookups_after_create],
)
def test_missing_source_returns_empty_table(spark, tmp_path, job):
    assert collect_tuples(job(spark, str(tmp_path))) == []


def test_running_stream_processes_new_files_and_tolerates_concurrent_load(
    spark, output
):
    def count_processed_lookups():
        warehouse = Warehouse(spark, output)
        return warehouse.has(LOOKUP_MISSES) and sum(
            row.lookups for row in warehouse.read(LOOKUP_MISSES).collect()
        )

    write_tables(
        output, jobs=[(1, "Clerk")], uploads=[(1, START, "jobs.csv", "3,Cook")]
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_lookup_misses, spark, output, output, Pace(every="200 milliseconds")
        )
        try:
            for count in (1, 2, 3):
                if count == 3:
                    ingest_upload_archive(spark, output, output)
                write_tables(
                    output, lookup_requests=[(count, START, None, None, count)]
                )
                deadline = monotonic() + 120
                while count_processed_lookups() != count:
                    assert monotonic() < deadline and not stream_future.done()
                    sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(stream_future.result()) == [(START.date(), "jobs", 3, 1)]
