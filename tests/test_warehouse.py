"""Test commit atomicity, branch isolation and id uniqueness on insert."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, format_string, lit, raise_error

from hirelake import scratch
from hirelake.plans.ingest.rows import (
    IdConflictError,
    insert_new,
    insert_numbered,
    insert_strict,
)
from hirelake.plans.lookups.tables import get_by_id, table_scan
from hirelake.plans.quality.integrity import primary_key_check
from hirelake.session import settings
from hirelake.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import make_dataframe, many_partitions, collect_tuples, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, write_tables(tmp_path / "a [b] 100%", jobs=[(1, "Clerk")]))


def jobs(spark, *rows):
    return make_dataframe(spark, rows, "id long, job string")


def read_stored_jobs(warehouse):
    return sorted(
        collect_tuples(Warehouse(warehouse.spark, warehouse.location).read("jobs"))
    )


def test_missing_tables_read_as_empty(spark, tmp_path):
    assert collect_tuples(table_scan(spark, str(tmp_path / "nothing"))) == []


def test_every_commit_is_visible_to_new_readers(spark, warehouse):
    for id in range(2, 8):
        warehouse.commit(append={"jobs": jobs(spark, (id, "New"))})
        assert [row[0] for row in read_stored_jobs(warehouse)] == list(range(1, id + 1))


def test_largest_id_covers_all_commits(spark, warehouse):
    assert warehouse.largest_id("departments") is None
    for rows, expected_max_id in [
        ([(50, "Cook")], 50),
        ([(7, "Host")], 50),
        ([], 50),
        ([(51, "Chef")], 51),
    ]:
        warehouse.commit(append={"jobs": jobs(spark, *rows)})
        assert warehouse.largest_id("jobs") == expected_max_id


def test_primary_key_check_detects_violations_from_external_writers(spark, tmp_path):
    location = write_tables(
        tmp_path,
        jobs=[(1, "Clerk"), (1, "Cook"), (2, "Host"), (None, "Chef"), (None, "Guard")],
    )
    assert ("jobs", 5, 2, 1) in collect_tuples(primary_key_check(spark, location))


def test_failed_multi_table_commit_is_atomic(spark, warehouse):
    failing_df = spark.range(1).select(
        "id", raise_error("no luck").cast("string").alias("department")
    )
    with pytest.raises(Exception, match="no luck"):
        warehouse.commit(
            append={"jobs": jobs(spark, (2, "Cook")), "departments": failing_df}
        )
    assert read_stored_jobs(warehouse) == [(1, "Clerk")]


def test_commit_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="id:bigint"):
        warehouse.commit(
            append={
                "jobs": make_dataframe(spark, [("2", "Cook")], "id string, job string")
            }
        )


def test_second_concurrent_writer_fails(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.location)
    warehouse.commit(append={"jobs": jobs(spark, (2, "Cook"))})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(append={"jobs": jobs(spark, (2, "Chef"))})
    assert read_stored_jobs(warehouse) == [(1, "Clerk"), (2, "Cook")]


def test_reads_have_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.read("jobs")
    warehouse.commit(replace={"jobs": jobs(spark, (2, "Cook"))})
    assert (collect_tuples(snapshot_df), read_stored_jobs(warehouse)) == (
        [(1, "Clerk")],
        [(2, "Cook")],
    )


def test_branch_and_source_commits_are_isolated(spark, warehouse, output):
    warehouse.commit(append={"jobs": jobs(spark, (2, "Cook"))})
    branch = warehouse.branch(output)
    branch.commit(append={"jobs": jobs(spark, (3, "Chef"))})
    warehouse.commit(append={"jobs": jobs(spark, (4, "Host"))})
    assert [row[0] for row in read_stored_jobs(warehouse)] == [1, 2, 4]
    assert [row[0] for row in read_stored_jobs(warehouse.branch(output))] == [1, 2, 3]


def test_branch_rejects_location_of_another_warehouse(warehouse, output):
    with pytest.raises(FileExistsError):
        warehouse.branch(write_tables(output, jobs=[(9, "Other")]))


def get_active_data_files(warehouse):
    return {
        path
        for (path,) in collect_tuples(
            warehouse.read("jobs").select("_metadata.file_path").distinct()
        )
    }


def test_each_single_row_upsert_rewrites_one_file(spark, warehouse):
    warehouse.commit(
        append={
            "jobs": spark.range(100, 500, numPartitions=8).withColumn("job", lit("Old"))
        }
    )
    for id in (120, 480, 121, 1):
        files_before = get_active_data_files(warehouse)
        warehouse.upsert("jobs", jobs(spark, (id, "New")))
        files_after = get_active_data_files(warehouse)
        assert len(files_before - files_after) == len(files_after - files_before) == 1
    expected = [
        (id, "New" if id in (120, 480, 121, 1) else "Old")
        for id in (1, *range(100, 500))
    ]
    assert read_stored_jobs(warehouse) == expected
    assert len(warehouse.folders("jobs")) == 5


def test_upsert_above_retired_file_limit_rewrites_only_affected_folders(
    spark, warehouse, monkeypatch
):
    warehouse.commit(
        append={"jobs": jobs(spark, (2, "Cook"), (3, "Host")).repartition(2)}
    )
    warehouse.commit(append={"jobs": jobs(spark, (4, "Guard"))})
    first, second, third = warehouse.folders("jobs")
    monkeypatch.setattr("hirelake.sources.warehouse.MAX_RETIRED_FILES", 0)
    warehouse.upsert("jobs", jobs(spark, (2, "Chef"), (5, "Pilot")))
    assert read_stored_jobs(warehouse) == [
        (1, "Clerk"),
        (2, "Chef"),
        (3, "Host"),
        (4, "Guard"),
        (5, "Pilot"),
    ]
    assert {first, second, third} & set(warehouse.folders("jobs")) == {first, third}


def test_insert_strict_rows_are_readable_by_id(spark, warehouse):
    insert_strict(warehouse, "jobs", jobs(spark, (2, "Cook")))
    assert collect_tuples(get_by_id(spark, warehouse.location, "jobs", [2, 99])) == [
        (2, "Cook")
    ]


@pytest.mark.parametrize("ids", [(2, 1), (2, 2), (2, None)])
def test_insert_strict_rejects_all_rows_if_any_id_is_invalid(spark, warehouse, ids):
    with pytest.raises(IdConflictError):
        insert_strict(warehouse, "jobs", jobs(spark, *[(id, "Cook") for id in ids]))
    assert read_stored_jobs(warehouse) == [(1, "Clerk")]


def test_insert_new_is_idempotent(spark, warehouse):
    for _ in range(2):
        insert_new(
            warehouse,
            "jobs",
            jobs(spark, (1, "Other"), (2, "Cook"), (2, "Chef")),
            order=["job"],
        )
        assert read_stored_jobs(warehouse) == [(1, "Clerk"), (2, "Chef")]


def test_insert_numbered_assigns_consecutive_ids(spark, warehouse):
    df = spark.range(500, numPartitions=7).select(
        format_string("%03d", 499 - col("id")).alias("job")
    )
    with many_partitions(spark):
        insert_numbered(warehouse, "jobs", df, order=["job"])
    assert read_stored_jobs(warehouse)[1:] == [(i + 2, f"{i:03d}") for i in range(500)]


def test_short_lived_stages_remove_only_their_own_folders(spark):
    retained_df = scratch.staged(spark.range(1))
    with scratch.short_lived_stages():
        temp_file = Path(
            scratch.staged(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 1


def test_materialize_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        staged_df = scratch.staged(spark.range(3))
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in staged_df.inputFiles()
        )
        return staged_df.filter("id > 0")

    assert scratch.materialize_and_clean_up(build).count() == 2
    assert intermediate_files and not any(path.exists() for path in intermediate_files)


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
            assert all(
                str(tmp_path) in path
                for path in scratch.staged(spark.range(1)).inputFiles()
            )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
