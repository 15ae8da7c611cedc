"""Route files to target tables by exact file name. Fields map to columns by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, substring_index, when

from hirelake.schemas import KEYED_TABLES, SCHEMAS


def expected_file_names(tables: Sequence[str] = KEYED_TABLES) -> list[str]:
    """Return the expected CSV file name for each table."""
    return [f"{table}.csv" for table in tables]


def is_routed_to(*tables: str) -> Column:
    """Check whether ``file_name`` routes to one of ``tables``. The predicate is pushed down to the scan."""
    return col("file_name").isin(*expected_file_names(tables))


def resolve_target_table(file_name: Column) -> Column:
    """Return the target table for a file name, or null if the name is not recognized."""
    return when(
        file_name.isin(*expected_file_names()), substring_index(file_name, ".", 1)
    )


def expected_field_count(target: Column) -> Column:
    """Return the number of fields in the target table's schema, or null if there is no target table."""
    return coalesce(
        *[when(target == table, len(SCHEMAS[table])) for table in KEYED_TABLES]
    )


def field(position: int) -> Column:
    """Return the element of ``fields`` at the 1-based ``position``, or null if the row has too few fields."""
    return get("fields", position - 1)
