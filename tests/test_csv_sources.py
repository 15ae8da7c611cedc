"""The CSV readers match Python's parsing for every ingestion path. The malformed files are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import substring_index

from hirelake.session import settings
from hirelake.sources.csv_files import WHOLE_FILE_LIMIT
from hirelake.sources.drop_folders import parse_archived_records, scan_drop_folders
from hirelake.sources.uploads import (
    Inbox,
    parse_archived_lines,
    read_file_lines,
    scan_inbox,
)
from tests.row_by_row import lines_of, records_of
from tests.support import (
    assert_same_rows,
    make_dataframe,
    many_partitions,
    collect_tuples,
    write_files,
)

_CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r",
    "\r\n",
    " ",
    "a",
    "7",
    "é🙂",
    "\\",
    "\x0c",
    "\u2028",
    "\x85",
]
_rng = random.Random(1)
CONTENTS = [
    *[
        "",
        "\ufeff",
        "\ufeff\ufeffa",
        "\n",
        "\n\n",
        '""',
        '"',
        '"\n',
        'a,"b\r\n\r\n',
        "a,\n,",
        " \n",
        "a\n\ufeffb",
    ],
    *[
        "".join(_rng.choices(_CSV_FRAGMENTS, k=_rng.choice([3, 10, 40, 250])))
        for _ in range(60)
    ],
]
TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "128",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def split_and_number(parse, contents=CONTENTS):
    return [
        (file_id, row_no, fields)
        for file_id, text in enumerate(contents)
        for row_no, fields in enumerate(parse(text), 1)
    ]


def make_archive_df(spark, contents):
    rows = [
        (file_id, "drop", "jobs.csv", content)
        for file_id, content in enumerate(contents)
    ]
    return make_dataframe(
        spark, rows, "file_id long, folder string, file_name string, content string"
    )


def test_archived_lines_match_reference_parser(spark):
    lines_df = parse_archived_lines(
        make_archive_df(spark, CONTENTS).withColumnRenamed("file_id", "upload_id")
    )
    assert_same_rows(
        collect_tuples(lines_df.drop("file_name", "line_count").dropna()),
        split_and_number(lines_of),
    )


@pytest.mark.parametrize("spread_above", [20, 10**6])
def test_archived_records_match_reference_parser(spark, spread_above):
    records_df = parse_archived_records(make_archive_df(spark, CONTENTS), spread_above)
    assert_same_rows(
        collect_tuples(
            records_df.select("file.file_id", "record_no", "fields").dropna()
        ),
        split_and_number(records_of),
    )


@pytest.mark.parametrize("whole_file_limit", [0, 30, WHOLE_FILE_LIMIT])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, whole_file_limit
):
    inbox = write_files(
        tmp_path,
        {
            f"{upload_id}_jobs.csv": content
            for upload_id, content in enumerate(CONTENTS)
        },
    )
    with settings(spark, TINY_SPLITS), many_partitions(spark):
        assert_same_rows(
            collect_tuples(
                scan_inbox(spark, inbox, whole_file_limit).drop("file_name")
            ),
            split_and_number(lines_of),
        )


@pytest.mark.parametrize("whole_file_limit", [0, 30, WHOLE_FILE_LIMIT])
def test_quoted_fields_are_parsed_across_file_splits(spark, tmp_path, whole_file_limit):
    root = write_files(
        tmp_path,
        {
            f"a+b 100%_{file_id}/jobs.csv": content
            for file_id, content in enumerate(CONTENTS)
        },
    )
    with settings(spark, TINY_SPLITS), many_partitions(spark):
        records_df = scan_drop_folders(spark, [f"{root}/*"], whole_file_limit)
        actual = collect_tuples(
            records_df.select(
                substring_index("folder", "_", -1).cast("long"), "record_no", "fields"
            )
        )
    assert_same_rows(actual, split_and_number(records_of))


def test_very_long_records_do_not_overflow_stack(spark):
    contents = ['"' + 'a""\n' * 30_000 + '"', '"x",' * 50_000]
    records_df = parse_archived_records(make_archive_df(spark, contents)).select(
        "file.file_id", "record_no", "fields"
    )
    assert_same_rows(collect_tuples(records_df), split_and_number(records_of, contents))


def test_reads_only_top_level_files_with_exact_names(spark, tmp_path):
    names = [
        "jobs.csv",
        "Jobs.csv",
        "jobs.csv.bak",
        "old/jobs.csv",
        "year=2021/jobs.csv",
        "notes.txt",
    ]
    folder = write_files(tmp_path, dict.fromkeys(names, "1,Clerk"))
    assert collect_tuples(scan_drop_folders(spark, [folder]).drop("folder")) == [
        ("jobs", 1, ("1", "Clerk"))
    ]


def test_ignores_partition_style_subfolders(spark, tmp_path):
    folder = write_files(tmp_path, {"year=2021/jobs.csv": "1,Clerk"})
    assert collect_tuples(scan_drop_folders(spark, [folder])) == []


def test_folder_matched_by_multiple_globs_is_read_once(spark, tmp_path):
    root = write_files(tmp_path, {"a/jobs.csv": "1,Clerk"})
    assert scan_drop_folders(spark, [f"{root}/a", f"{root}/*"]).count() == 1


@pytest.mark.parametrize(
    ("glob", "found"),
    [
        ("*/in", "134"),
        ("{a,b}1/*", "123"),
        ("[!a]?/i*", "3"),
        ("c\\[1\\]/in", "4"),
        ("a1/out", "2"),
    ],
)
def test_globs_are_expanded_per_path_segment(spark, tmp_path, glob, found):
    folders = {"a1/in": "1", "a1/out": "2", "b1/in": "3", "c[1]/in": "4", "d": "5"}
    root = write_files(
        tmp_path, {f"{folder}/jobs.csv": text for folder, text in folders.items()}
    )
    assert sorted(
        row.fields[0] for row in scan_drop_folders(spark, [f"{root}/{glob}"]).collect()
    ) == list(found)


def test_empty_folders_are_allowed_but_unmatched_globs_raise(spark, tmp_path):
    empty_folders = [write_files(tmp_path / name, {}) for name in "ab"]
    assert collect_tuples(scan_drop_folders(spark, empty_folders)) == []
    for globs in (
        [f"{tmp_path}/c*"],
        [f"{tmp_path}/c*", f"{tmp_path}/d"],
        [*empty_folders, f"{tmp_path}/*/deeper"],
    ):
        with pytest.raises(FileNotFoundError):
            scan_drop_folders(spark, globs)


def test_inbox_preserves_special_characters_in_file_names(spark, tmp_path):
    inbox = write_files(tmp_path, {"-4__a b+c%20.csv ": "1"})
    assert collect_tuples(scan_inbox(spark, inbox)) == [
        (-4, "_a b+c%20.csv ", 1, ("1",))
    ]


@pytest.mark.parametrize("names", [["jobs.csv"], ["1_jobs.csv", "01_departments.csv"]])
def test_inbox_files_require_unique_upload_ids(spark, tmp_path, names):
    with pytest.raises(ValueError, match="must be named"):
        scan_inbox(spark, write_files(tmp_path, dict.fromkeys(names, "1,Clerk")))


def test_reads_folder_and_explicitly_listed_subfolder(spark, tmp_path):
    root = write_files(
        tmp_path, {"jobs.csv": "1", "named/jobs.csv": "2", "other/jobs.csv": "3"}
    )
    assert sorted(
        collect_tuples(
            scan_drop_folders(spark, [root, f"{root}/named"]).select("fields")
        )
    ) == [(("1",),), (("2",),)]


def test_invalid_utf8_bytes_do_not_consume_delimiters(spark, tmp_path):
    (tmp_path / "1_jobs.csv").write_bytes(b"1,Caf\xe9,x\n2,Caf\xe9\n")
    lines_df = scan_inbox(spark, str(tmp_path)).select("line_no", "fields")
    assert sorted(collect_tuples(lines_df)) == [
        (1, ("1", "Caf\ufffd", "x")),
        (2, ("2", "Caf\ufffd")),
    ]


@pytest.mark.parametrize("whole_file_limit", [0, WHOLE_FILE_LIMIT])
def test_filtered_out_uploads_are_not_opened(spark, tmp_path, whole_file_limit):
    inbox = Inbox(
        spark,
        write_files(tmp_path, {"1_jobs.csv": "1,Clerk", "2_jobs.csv": "2,Cook"}),
        whole_file_limit,
    )
    (tmp_path / "1_jobs.csv").unlink()
    lines_df = inbox.lines(lambda uploads_df: uploads_df.filter("upload_id > 1")).drop(
        "line_count"
    )
    assert collect_tuples(lines_df.dropna()) == [(2, "jobs.csv", 1, ("2", "Cook"))]


def test_read_file_lines_rejects_directory_of_part_files(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        read_file_lines(
            spark,
            write_files(
                tmp_path / "jobs.csv", {"part-0": "1,Clerk", "part-1": "2,Cook"}
            ),
            upload_id=1,
        )
