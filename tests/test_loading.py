"""Loaders match the row-by-row reference implementation and recover from interruptions. All files are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from hirelake.plans.ingest import batches, dimensions, folders, uploads
from hirelake.plans.ingest.all_feeds import load_all_feeds
from hirelake.plans.ingest.quarantine import QUARANTINED_LINES, quarantine_inbox
from hirelake.plans.ingest.requests import bulk_insert_dimensions, create_records
from hirelake.plans.lookups.tables import table_scan
from hirelake.plans.quality.duplicates import dedupe_reloaded_hires
from hirelake.schemas import HIRE_COLUMNS, HIRES
from hirelake.sources.uploads import Inbox
from hirelake.sources.warehouse import Warehouse, open_for_writing, read_table
from tests import row_by_row
from tests.support import (
    assert_same_rows,
    assert_tables_equal,
    many_partitions,
    stopped_at_commit,
    collect_tuples,
    write_files,
    write_tables,
)

# File name, content, and expected (status, rule, line or record number, rows written) as an upload and in a drop folder.
CASES = [
    (
        "jobs.csv",
        "id,job\n11,A",
        ("rejected", "header", 1, 0),
        ("stopped", "not_integer", 1, 0),
    ),
    (
        "jobs.csv",
        "21,A\n22\n23,C",
        ("rejected", "field_count", 2, 0),
        ("stopped", "field_count", 2, 1),
    ),
    (
        "jobs.csv",
        "31,A\n\n33,C",
        ("rejected", "field_count", 2, 0),
        ("loaded", None, None, 2),
    ),
    (
        "jobs.csv",
        "41,A\nx,B",
        ("rejected", "not_integer", 2, 0),
        ("stopped", "not_integer", 2, 1),
    ),
    ("jobs.csv", "51,A,extra", ("loaded", None, None, 1), ("loaded", None, None, 1)),
    (
        "jobs.csv",
        '61,"VP, Sales"',
        ("loaded", None, None, 1),
        ("loaded", None, None, 1),
    ),
    (
        "jobs.csv",
        "71,A\n71,B\n72,C",
        ("loaded", None, None, 2),
        ("stopped", "duplicate_id", 2, 1),
    ),
    (
        "jobs.csv",
        "1,New\n82,B",
        ("loaded", None, None, 1),
        ("stopped", "duplicate_id", 1, 0),
    ),
    ("jobs.csv", "", ("rejected", "empty_file", None, 0), ("loaded", None, None, 0)),
    (
        "hired_employees.csv",
        "70,A,2021-01-01,1,1",
        ("loaded", None, None, 1),
        ("loaded", None, None, 1),
    ),
    (
        "hired_employees.csv",
        "70,A,2021-01-01,1,1",
        ("loaded", None, None, 1),
        ("stopped", "duplicate_id", 1, 0),
    ),
    (
        "hired_employees.csv",
        "71,B,2021-01-01,,2.0",
        ("rejected", "not_integer", 1, 0),
        ("loaded", None, None, 1),
    ),
    (
        "hired_employees.csv",
        "72,,,1,1,x",
        ("loaded", None, None, 1),
        ("stopped", "field_count", 1, 0),
    ),
    ("other.csv", "1,A", ("skipped", None, None, 0), ("skipped", None, None, 0)),
]


@pytest.fixture
def location(tmp_path):
    return write_tables(tmp_path / "tables", jobs=[(1, "Old")])


def stored(spark, location, table):
    return sorted(collect_tuples(read_table(spark, location, table)))


def test_inbox_validates_and_loads_each_file_independently(spark, tmp_path, location):
    inbox = write_files(
        tmp_path / "inbox",
        {f"{i}_{name}": text for i, (name, text, *_) in enumerate(CASES)},
    )
    status_df = uploads.ingest_inbox(spark, location, inbox, output=location)
    assert collect_tuples(
        status_df.orderBy("upload_id").drop("upload_id", "target")
    ) == [case[2] for case in CASES]
    assert stored(spark, location, "jobs") == [
        (1, "Old"),
        (51, "A"),
        (61, '"VP'),
        (71, "A"),
        (72, "C"),
        (82, "B"),
    ]
    duplicate_hire = ("A", "2021-01-01", 1, 1)
    assert stored(spark, location, HIRES) == [
        (1, *duplicate_hire),
        (2, *duplicate_hire),
        (3, "", "", 1, 1),
    ]


def test_drop_folder_files_load_until_first_error(spark, tmp_path, location):
    drop_root = write_files(
        tmp_path / "drops",
        {f"{i:02d}/{name}": text for i, (name, text, *_) in enumerate(CASES)},
    )
    for _ in range(2):
        status_df = folders.ingest_drop_folders(
            spark, location, [f"{drop_root}/*"], output=location
        )
        outcomes_df = status_df.orderBy("folder").select(
            "status", "rule", "record_no", "rows_written"
        )
        assert collect_tuples(outcomes_df) == [case[3] for case in CASES]
    assert (61, "VP, Sales") in stored(spark, location, "jobs")
    assert stored(spark, location, HIRES) == [
        (70, "A", "2021-01-01", 1, 1),
        (71, "B", "2021-01-01", None, 2),
    ]


@pytest.mark.parametrize("whole_file_limit", [16, 10**6])
def test_compression_is_not_inferred_from_file_extension(
    spark, tmp_path, location, whole_file_limit
):
    file_names = ["1_jobs.csv", "2_jobs.csv.gz", "3_jobs.csv.bz2"]
    inbox = Inbox(
        spark,
        write_files(tmp_path / "inbox", dict.fromkeys(file_names, "7,Cook\r\n" * 9)),
        whole_file_limit,
    )
    status_df = uploads.load_uploads(
        open_for_writing(spark, location, None), inbox.lines()
    ).status
    expected = [(1, "loaded", 1), (2, "skipped", 0), (3, "skipped", 0)]
    assert (
        sorted(collect_tuples(status_df.select("upload_id", "status", "rows_written")))
        == expected
    )


def test_rerun_loads_corrected_file_without_reading_completed_file(
    spark, tmp_path, location
):
    drop_root = write_files(
        tmp_path / "drops", {"a/jobs.csv": "2,A", "b/jobs.csv": "x,B\n4,C"}
    )
    folders.ingest_drop_folders(spark, location, [f"{drop_root}/*"], output=location)
    write_files(drop_root, {"b/jobs.csv": "3,B\n4,C"})
    reader = folders.make_folder_reader(spark, [f"{drop_root}/*"])
    os.remove(f"{drop_root}/a/jobs.csv")
    status_df = folders.load_folder_files(Warehouse(spark, location), reader)
    assert collect_tuples(
        status_df.orderBy("file").select("status", "rows_written")
    ) == [("loaded", 1), ("loaded", 2)]
    assert stored(spark, location, "jobs") == [(1, "Old"), (2, "A"), (3, "B"), (4, "C")]


def test_stopped_drop_folders_can_be_resumed(spark, tmp_path, location):
    drop_root = write_files(
        tmp_path / "drops",
        {"a/jobs.csv": "2,A\n1,Clash\n3,B\n4,C", "b/jobs.csv": "4,D"},
    )
    recovered_df = folders.resume_drop_folders(
        spark, location, [f"{drop_root}/*"], output=location
    )
    assert collect_tuples(recovered_df.select("target", "id", "record_no")) == [
        ("jobs", 3, 3)
    ]
    assert stored(spark, location, "jobs") == [(1, "Old"), (2, "A"), (3, "B"), (4, "D")]


@pytest.mark.parametrize(
    ("max_lines", "written"), [(1000, [1000, 0]), (None, [1000, 1001])]
)
def test_line_limit_can_be_disabled(spark, tmp_path, location, max_lines, written):
    files = {
        f"{num_lines}_hired_employees.csv": "1,A,,1,1\n" * num_lines
        for num_lines in (1000, 1001)
    }
    inbox = write_files(tmp_path / "inbox", files)
    status_df = uploads.ingest_inbox(spark, location, inbox, max_lines=max_lines)
    assert [
        row.rows_written for row in status_df.orderBy("upload_id").collect()
    ] == written
    assert stored(spark, location, HIRES) == []


def test_inbox_loads_new_files_incrementally(spark, tmp_path, location):
    for new_uploads in ({5: "Ana", 7: "Bo"}, {6: "Cy", 8: "Di"}, {}):
        files = {
            f"{id}_hired_employees.csv": f"1,{name},,1,1"
            for id, name in new_uploads.items()
        }
        status_df = uploads.ingest_inbox(
            spark, location, write_files(tmp_path / "inbox", files), output=location
        )
    assert status_df.count() == 4
    assert [row[:2] for row in stored(spark, location, HIRES)] == [
        (1, "Ana"),
        (2, "Bo"),
        (3, "Cy"),
        (4, "Di"),
    ]


def test_missing_folder_raises_and_empty_folder_returns_no_rows(
    spark, tmp_path, location
):
    with pytest.raises(FileNotFoundError):
        folders.ingest_drop_folders(spark, location, [str(tmp_path / "missing")])
    assert (
        collect_tuples(
            folders.ingest_drop_folders(
                spark, location, [write_files(tmp_path / "empty", {})]
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("job", "apply", "feed"),
    [
        (uploads.ingest_upload_archive, row_by_row.apply_uploads, "uploads"),
        (folders.ingest_folder_archive, row_by_row.apply_folder_files, "folder_files"),
        (batches.bulk_insert_hires, row_by_row.apply_batches, "hire_batches"),
        (create_records, row_by_row.apply_create_requests, "create_requests"),
    ],
)
def test_interrupted_and_retried_load_matches_reference(
    spark, odd, odd_rows, output, job, apply, feed
):
    expected_tables = row_by_row.index_tables_by_id(odd_rows)
    with stopped_at_commit(2):
        job(spark, odd, output)
    assert_tables_equal(spark, output, expected_tables)

    expected_report = apply(expected_tables, odd_rows[feed])
    with many_partitions(spark):
        assert_same_rows(collect_tuples(job(spark, odd, output)), expected_report)
    assert_same_rows(collect_tuples(job(spark, odd, output)), expected_report)
    assert_tables_equal(spark, output, expected_tables)


def test_load_all_feeds_resumes_after_interruption_between_feeds(
    spark, odd, odd_rows, output
):
    expected_tables = row_by_row.index_tables_by_id(odd_rows)
    initial_row_count = sum(map(len, expected_tables.values()))
    expected_item_counts = {
        "folder_files": len(
            row_by_row.apply_folder_files(expected_tables, odd_rows["folder_files"])
        ),
        "create_requests": len(
            row_by_row.apply_create_requests(
                expected_tables, odd_rows["create_requests"]
            )
        ),
        "hire_batches": len(
            row_by_row.apply_batches(expected_tables, odd_rows["hire_batches"])
        ),
        "uploads": len(row_by_row.apply_uploads(expected_tables, odd_rows["uploads"])),
    }
    with stopped_at_commit(3, published=True):
        load_all_feeds(spark, odd, output)
    summary_df = load_all_feeds(spark, odd, output)

    assert_tables_equal(spark, output, expected_tables)
    assert (
        dict(collect_tuples(summary_df.groupBy("feed").sum("items")))
        == expected_item_counts
    )
    assert (
        summary_df.agg(F.sum("rows_written")).first()[0]
        == sum(map(len, expected_tables.values())) - initial_row_count
    )


@pytest.mark.parametrize(
    "ids",
    [
        [None, -5, None, 2, 3, None],
        [-5, None, -4, None],
        [None, -(2**63), 2**63 - 2, None],
    ],
)
def test_generated_ids_in_empty_table(spark, tmp_path, ids):
    rows = [(1, row_no, id, "A", "", 1, 1) for row_no, id in enumerate(ids)]
    outcomes_df = batches.bulk_insert_hires(
        spark, write_tables(tmp_path, hire_batches=rows)
    )
    assert_same_rows(
        collect_tuples(outcomes_df),
        row_by_row.apply_batches(row_by_row.index_tables_by_id({}), rows),
    )


@pytest.mark.parametrize(
    "job",
    [
        uploads.append_generated_ids,
        folders.keep_until_first_error,
        batches.hires_upsert,
    ],
)
def test_returned_hires_match_stored_hires(spark, odd, odd_rows, output, job):
    expected_tables = row_by_row.index_tables_by_id(odd_rows)
    expected_tables[HIRES].update(
        {
            row[0]: row
            for row in collect_tuples(job(spark, odd, output).select(*HIRE_COLUMNS))
        }
    )
    job(spark, odd, output)
    assert_tables_equal(spark, output, expected_tables)


def test_strict_append_is_atomic_per_batch(spark, odd, odd_rows, output):
    appended_batch_ids = {
        row.batch_id
        for row in batches.append_strict(spark, odd, output).collect()
        if row.status == "appended"
    }
    expected_tables = row_by_row.index_tables_by_id(odd_rows)
    expected_tables[HIRES].update(
        {
            row[2]: row[2:]
            for row in odd_rows["hire_batches"]
            if row[0] in appended_batch_ids
        }
    )
    assert appended_batch_ids and {
        row.status for row in batches.append_strict(spark, odd, output).collect()
    } == {"refused"}
    assert_tables_equal(spark, output, expected_tables)


@pytest.mark.parametrize(
    "job",
    [
        uploads.append_skip_existing,
        folders.folder_resume,
        dimensions.dimension_upsert_latest,
        dimensions.late_dimension_repair,
        dedupe_reloaded_hires,
    ],
)
def test_job_is_idempotent(spark, odd, output, job):
    job(spark, odd, output)
    first_run_rows = collect_tuples(table_scan(spark, output))
    assert set(first_run_rows) != set(collect_tuples(table_scan(spark, odd)))
    assert len({row[:2] for row in first_run_rows}) == len(first_run_rows)
    job(spark, odd, output)
    assert_same_rows(collect_tuples(table_scan(spark, output)), first_run_rows)


def test_quarantine_loads_valid_lines_from_rejected_files(spark, tmp_path, location):
    files = {
        "1_hired_employees.csv": "9,Ana,2021-01-01,1,1\n",
        "2_hired_employees.csv": "id,name\n9,Bo,,1,1\n\n9,Cy\n9,Di,,1,x\nx,Ed,,2,2,extra\n \n",
        "3_hired_employees.csv": "",
        "4_jobs.csv": "x",
    }
    inbox = write_files(tmp_path / "inbox", files)
    uploads.ingest_inbox(spark, location, inbox, output=location)
    for _ in range(2):
        counts_df = quarantine_inbox(spark, location, inbox, location)
        assert sorted(collect_tuples(counts_df)) == [
            (2, 1, 1, 2, 1, 2),
            (3, 0, 0, 0, 0, 0),
        ]
    assert [row[:2] for row in stored(spark, location, HIRES)] == [
        (1, "Ana"),
        (3, "Bo"),
        (7, "Ed"),
    ]
    expected_quarantined = [
        (2, 4, "9,Cy", "short"),
        (2, 5, "9,Di,,1,x", "bad_key"),
        (2, 7, " ", "short"),
    ]
    assert stored(spark, location, QUARANTINED_LINES) == expected_quarantined


def test_inbox_skips_file_already_loaded_by_quarantine(spark, tmp_path, location):
    inbox = write_files(
        tmp_path / "inbox", {"1_hired_employees.csv": "9,Ana,2021-01-01,1,1\n"}
    )
    quarantine_inbox(spark, location, inbox, location)
    uploads.ingest_inbox(spark, location, inbox, location)
    assert len(stored(spark, location, HIRES)) == 1
