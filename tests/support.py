"""Helpers to build inputs and compare results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake import scratch
from hirelake.schemas import KEYED_TABLES, SCHEMAS
from hirelake.session import settings
from hirelake.sources.warehouse import Warehouse
from hirelake.sql_specs import expand_includes


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, rows, ddl):
    """Create a DataFrame from row tuples and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, StructType.fromDDL(ddl)))


def write_tables(location, **tables):
    """Append one Parquet file to each named table, simulating an upstream feed, and return the location."""
    for table, rows in tables.items():
        folder = Path(location, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]),
            folder / f"part-{len(list(folder.iterdir()))}.parquet",
        )
    return str(location)


def write_files(folder, files):
    """Write each file's content to its relative path without newline translation, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content.encode())
    return str(folder)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(value) if isinstance(value, list) else value


def collect_tuples(df):
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC and arrays as tuples."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def run_sql(location, statement):
    """Run a DuckDB statement over the plain Parquet tables at ``location`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(location, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        cursor = connection.execute(expand_includes(statement))
        return [column[0] for column in cursor.description], [
            tuple(map(_normalize_value, row)) for row in cursor.fetchall()
        ]


def sql_rows(location, statement):
    return run_sql(location, statement)[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = list(actual), list(expected)
    if not any(isinstance(value, float) for row in expected for value in row):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (
            not unexpected and not missing
        ), f"surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
        return

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_sort_key), sorted(expected, key=non_float_sort_key)
    ):
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"


def assert_tables_equal(spark, location, expected):
    """Assert that the keyed tables contain exactly the rows in ``expected``, a ``{table: {id: row}}`` mapping."""
    warehouse = Warehouse(spark, location)
    for table in KEYED_TABLES:
        assert_same_rows(
            collect_tuples(warehouse.read(table)), expected[table].values()
        )


def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions like large ones."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@contextmanager
def staged_sizes():
    """Record the row count of every intermediate table written inside the block."""
    row_counts = []
    original_write = scratch.write_parquet

    def write_and_count(df, path):
        original_write(df, path)
        row_counts.append(
            sum(
                pq.read_metadata(part).num_rows
                for part in Path(path.removeprefix("file:")).glob("part-*")
            )
        )

    with mock.patch.object(scratch, "write_parquet", write_and_count):
        yield row_counts


def get_rows_read_by_stage(spark):
    """Return the number of rows the session's tasks have read from files so far, keyed by stage id."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        spark_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .toVector()
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@contextmanager
def stopped_at_commit(version, published=False):
    """Inject and expect a failure just before the warehouse commits ``version``, or just after if ``published``."""
    original_publish = Warehouse._publish

    def publish_with_failure(warehouse, state):
        should_fail = warehouse.version + 1 == version
        if published or not should_fail:
            original_publish(warehouse, state)
        if should_fail:
            raise RuntimeError("simulated stop")

    with mock.patch.object(Warehouse, "_publish", publish_with_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
