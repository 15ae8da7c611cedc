"""Test that tables round-trip through CSV export and restore, and that row loss raises an error."""

import pytest

from hirelake.plans.ingest.transfer import (
    TransferError,
    compare_tables,
    export_and_restore,
    export_tables,
    restore_tables,
)
from hirelake.sources.csv_files import WHOLE_FILE_LIMIT
from tests.support import (
    assert_same_rows,
    get_rows_read_by_stage,
    collect_tuples,
    write_tables,
)


def test_round_trip_is_idempotent(spark, odd, tmp_path):
    restore_dir = str(tmp_path / "restored")
    assert (
        export_and_restore(spark, odd, str(tmp_path / "export [1]"), restore_dir)
        .filter("changed")
        .count()
        > 0
    )
    assert collect_tuples(
        export_and_restore(spark, restore_dir).select("changed").distinct()
    ) == [(False,)]


@pytest.mark.parametrize("odd_names", [[None, ""], ["VP, Sales", "two\nlines", '"']])
def test_round_trip_reads_each_row_at_most_seven_times(spark, tmp_path, odd_names):
    names = [*odd_names, *["Clerk" * 200] * (WHOLE_FILE_LIMIT // 900)]
    location = write_tables(tmp_path, jobs=list(enumerate(names)))
    prior_stages = get_rows_read_by_stage(spark)
    restored_df = export_and_restore(spark, location)
    # One read each to export, parse, validate ids, report on the files and write, plus two to compare both sides.
    assert sum(
        count
        for stage, count in get_rows_read_by_stage(spark).items()
        if stage not in prior_stages
    ) < 7.1 * len(names)
    expected = [(job_id, name or "", name is None) for job_id, name in enumerate(names)]
    assert_same_rows(
        collect_tuples(restored_df.select("id", "name", "changed")), expected
    )


@pytest.mark.parametrize("bad_id", [1, None])
def test_round_trip_fails_on_duplicate_or_null_id(spark, tmp_path, bad_id):
    with pytest.raises(TransferError, match="1 of 3 rows"):
        export_and_restore(
            spark,
            write_tables(tmp_path, jobs=[(1, "Clerk"), (bad_id, "Cook"), (3, "Nurse")]),
        )


def test_missing_rows_and_incomplete_exports_raise_transfer_error(
    spark, tmp_path, output
):
    location = write_tables(tmp_path / "tables", jobs=[(1, "Clerk"), (2, "VP, Sales")])
    export_dir = tmp_path / "export"
    with pytest.raises(TransferError, match="no finished export"):
        restore_tables(spark, output, str(export_dir), output)
    export_tables(spark, location, str(export_dir))
    (csv_file,) = export_dir.glob("*/*")
    assert (csv_file.name, csv_file.read_text()) == (
        "jobs.csv",
        '1,Clerk\n2,"VP, Sales"\n',
    )

    csv_file.write_text("1,Clerk\n")
    with pytest.raises(TransferError, match="1 of 2 rows"):
        restore_tables(spark, output, str(export_dir), output)
    for locations in ((location, output), (output, location)):
        with pytest.raises(TransferError, match="id 2 in jobs"):
            compare_tables(spark, *locations)
