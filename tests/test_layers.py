"""Incremental updates of the bronze, silver and gold layers match a full recompute."""

from pathlib import Path

import pytest

from hirelake.operators.missing import require_no_missing_values
from hirelake.plans.ingest.batches import (
    MixedLoadersError,
    bulk_insert_hires,
    hires_upsert,
)
from hirelake.plans.ingest.dimensions import dimension_upsert_latest
from hirelake.plans.layers import gold, silver
from hirelake.plans.layers.flow import bronze_silver_gold
from hirelake.plans.layers.maintenance import compact_tables
from hirelake.plans.lookups.tables import show_table, table_scan
from hirelake.plans.reports.quarterly import hires_by_quarter
from hirelake.schemas import HIRES
from hirelake.sources.warehouse import Warehouse, read_table
from hirelake.sql_specs import load_sql_spec
from tests.support import (
    assert_same_rows,
    make_dataframe,
    sql_rows,
    stopped_at_commit,
    collect_tuples,
    write_files,
    write_tables,
)

REPORT_TABLE = gold.GoldTables.of(2021).by_quarter


def test_pipeline_recovers_from_interruption_after_each_layer(
    spark, odd, odd_rows, tmp_path, output
):
    files = {
        f"{id}_{name}": text
        for id, _, name, text in odd_rows["uploads"]
        if name and "/" not in name
    }
    inbox = write_files(tmp_path / "inbox", files)
    for version in (2, 3, 4):
        with stopped_at_commit(version, published=True):
            bronze_silver_gold(spark, odd, output, inbox)
    reports_df = bronze_silver_gold(spark, odd, output, inbox)
    assert_same_rows(
        collect_tuples(reports_df), sql_rows(odd, load_sql_spec("bronze_silver_gold"))
    )
    assert (
        read_table(spark, output, silver.SILVER_HIRES).count()
        == read_table(spark, output, HIRES).count()
    )


def test_pipeline_ingests_new_uploads_on_rerun(spark, odd, odd_rows, tmp_path):
    uploads = sorted(odd_rows["uploads"])
    location = write_tables(tmp_path, **{**odd_rows, "uploads": uploads[:40]})
    bronze_silver_gold(spark, location, location)
    write_tables(location, uploads=uploads[40:])
    reports_df = bronze_silver_gold(spark, location, location)
    assert_same_rows(
        collect_tuples(reports_df), sql_rows(odd, load_sql_spec("bronze_silver_gold"))
    )


@pytest.mark.parametrize("version", [2, 3, 4, 5, 6])
def test_interrupted_refresh_counts_and_reports_each_batch_exactly_once(
    spark, odd, output, version
):
    with stopped_at_commit(version, published=True):
        gold.gold_incremental_refresh(spark, odd, output)
    changed_rows = collect_tuples(gold.gold_incremental_refresh(spark, odd, output))
    assert_same_rows(
        changed_rows, sql_rows(odd, load_sql_spec("gold_incremental_refresh"))
    )
    assert_same_rows(
        collect_tuples(read_table(spark, output, REPORT_TABLE)),
        collect_tuples(hires_by_quarter(spark, output)),
    )


def test_refresh_after_bulk_insert_reports_inserted_hires(spark, odd, output):
    gold.refresh_gold(Warehouse(spark, odd).branch(output), 2021)
    assert_same_rows(
        collect_tuples(bulk_insert_hires(spark, odd, output)),
        sql_rows(odd, load_sql_spec("bulk_insert_hires")),
    )
    hire_count = read_table(spark, output, HIRES).count()
    added = sum(
        row[-1]
        for row in collect_tuples(gold.gold_incremental_refresh(spark, odd, output))
    )
    before, after = (
        sum(sum(row[2:]) for row in collect_tuples(hires_by_quarter(spark, location)))
        for location in (odd, output)
    )
    assert (
        added == after - before > 0
        and read_table(spark, output, HIRES).count() == hire_count
    )


def test_bulk_insert_raises_after_refresh_loaded_batches(spark, odd, output):
    gold.gold_incremental_refresh(spark, odd, output)
    with pytest.raises(MixedLoadersError):
        bulk_insert_hires(spark, odd, output)


def test_changes_include_only_loads_since_last_refresh(spark, odd, output):
    warehouse = Warehouse(spark, odd).branch(output)
    counts_table = gold.refresh_gold(warehouse, 2021).counts
    assert warehouse.changes(HIRES, seen_by=counts_table) is None
    new_rows = [(9000, "Ana", "2021-01-01", 1, 1)]
    warehouse.commit(
        append={
            HIRES: make_dataframe(spark, new_rows, warehouse.read(HIRES).schema.toDDL())
        }
    )
    changes = warehouse.changes(HIRES, seen_by=counts_table)
    assert changes.only_added and collect_tuples(changes.rows) == new_rows


def test_refresh_detects_file_changes_in_plain_parquet_table(spark, tmp_path):
    location = write_tables(tmp_path, jobs=[(1, "Clerk")])
    for id in (1, 2):
        write_tables(location, hired_employees=[(id, "Ana", "2021-01-01", 1, 1)])
        changes = Warehouse(spark, location).changes(
            HIRES, seen_by=gold.GoldTables.of(2021).counts
        )
        assert (changes.only_added, collect_tuples(changes.rows.select("id"))) == (
            id > 1,
            [(id,)],
        )
        gold.refresh_gold(Warehouse(spark, location), 2021)
        assert collect_tuples(read_table(spark, location, REPORT_TABLE)) == [
            (None, "Clerk", id, 0, 0, 0)
        ]
    Path(location, "hired_employees.parquet", "part-0.parquet").unlink()
    gold.refresh_gold(Warehouse(spark, location), 2021)
    assert collect_tuples(read_table(spark, location, REPORT_TABLE)) == [
        (None, "Clerk", 1, 0, 0, 0)
    ]


@pytest.mark.parametrize("change", [hires_upsert, dimension_upsert_latest])
def test_refresh_reflects_hire_and_dimension_upserts(spark, odd, output, change):
    gold.refresh_gold(Warehouse(spark, odd).branch(output), 2021)
    change(spark, odd, output)
    gold.refresh_gold(Warehouse(spark, output), 2021)
    assert_same_rows(
        collect_tuples(read_table(spark, output, REPORT_TABLE)),
        collect_tuples(hires_by_quarter(spark, output)),
    )


@pytest.mark.parametrize(
    "job", [silver.silver_hires_by_year, gold.hires_by_quarter_all_years]
)
def test_partition_overwrite_leaves_other_years_unchanged(spark, tmp_path, job):
    hires = [
        (1, "Ana", "2020-05-05", 1, 1),
        (2, "Bo", "2021-05-05", 1, 1),
        (3, "Cy", "soon", 1, 1),
    ]
    location = write_tables(
        tmp_path, hired_employees=hires, jobs=[(1, "Clerk"), (2, "Cook")]
    )
    other_year_rows = collect_tuples(
        job(spark, location, location).filter("hire_year IS DISTINCT FROM 2021")
    )
    mtimes_2020 = {
        path: path.stat().st_mtime_ns
        for path in Path(location).rglob("hire_year=2020/*")
    }

    write_tables(
        location,
        hired_employees=[(4, "Di", "2020-06-06", 1, 2), (5, "Ed", "2021-06-06", 1, 2)],
    )
    result_df = job(spark, location, location, year=2021)
    assert result_df.filter("hire_year = 2021").count() == 2
    assert_same_rows(
        collect_tuples(result_df.filter("hire_year IS DISTINCT FROM 2021")),
        other_year_rows,
    )
    assert mtimes_2020 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_2020.items()
    )


@pytest.mark.parametrize("year", [None, 2201])
def test_overwrite_clears_partition_with_no_remaining_hires(spark, tmp_path, year):
    typo = (1, "Ana", "2201-05-05", 1, 1)
    corrected = (1, 1, 1, "Ana", "2021-05-05", 1, 1)
    location = write_tables(tmp_path, hired_employees=[typo], hire_batches=[corrected])
    silver.silver_hires_by_year(spark, location, location)
    hires_upsert(spark, location, location)
    assert (
        silver.silver_hires_by_year(spark, location, location, year)
        .filter("hire_year = 2201")
        .count()
        == 0
    )


def test_compaction_preserves_all_rows(spark, odd, output):
    compact_tables(spark, odd, output)
    assert_same_rows(
        collect_tuples(table_scan(spark, output)),
        collect_tuples(table_scan(spark, odd)),
    )


def test_compaction_merges_ledger_appends(spark, output):
    for start in (0, 2):
        Warehouse(spark, output).commit(
            append={"ledger": spark.range(start, start + 2)}
        )
    compact_tables(spark, output, output)
    assert len(Warehouse(spark, output).folders("ledger")) == 1
    assert sorted(collect_tuples(show_table(spark, output, "ledger"))) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_missing_value_check_reports_affected_columns(spark):
    with pytest.raises(ValueError, match="name, job_id"):
        require_no_missing_values(
            make_dataframe(spark, [(1, "", None)], "id long, name string, job_id long")
        )
