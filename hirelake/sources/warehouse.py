"""Parquet tables with atomic multi-table commits.

A warehouse is a folder that may initially contain plain ``<table>.parquet`` files or folders (the landing paths).
Every write adds new Parquet files under ``loads/<load id>/<table>`` and then publishes a small manifest,
``commits/<number>.json``, which lists the folders that make up each table at that version.

This gives loaders guarantees that plain ``append`` and ``overwrite`` cannot:

* A job that fails partway leaves only uncommitted folders, which are invisible to readers.
* Rows and their status report are committed atomically, so a restarted job can determine
  exactly what has been loaded.
* Files are immutable and never deleted, so a DataFrame stays valid across later commits.

Run only one writer per warehouse at a time. Any number of readers may run concurrently.
"""

from __future__ import annotations

import copy
import json
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_extract,
    substring_index,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from hirelake.operators.keys import semi_join, largest_id, union_all, filter_to_id_range
from hirelake.schemas import SCHEMAS, empty_dataframe
from hirelake.scratch import create_scratch_folder, short_lived_stages, staged
from hirelake.session import run_concurrently
from hirelake.sources.storage import Folder, escape_glob, read_parquet, write_parquet

# Maximum number of retired (tombstoned) files per table in a commit. Above this, an upsert rewrites entire loads.
MAX_RETIRED_FILES = 20_000

_LOAD_ID = r".*/loads/([0-9a-f]{32})/"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one read its snapshot. None of this writer's changes are visible."""


@dataclass(frozen=True)
class ChangeSet:
    """Source table changes that a derived table has not yet processed."""

    rows: DataFrame
    only_added: bool
    """True if ``rows`` holds only appended rows. Otherwise it holds the entire source, for a full refresh."""

    seen: Mapping[str, Any]
    """The checkpoint to commit as ``notes`` with the derived table, so these changes are not returned again."""


class Warehouse:
    """A snapshot of the tables at a location. It opens at the latest commit and advances with its own commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.path
        self.reopen()

    def reopen(self) -> None:
        """Refresh the snapshot to the latest commit, including commits from other writers."""
        self.version = self._latest_version()
        state_keys = ("folders", "retired", "schemas", "partitioned_by", "notes")
        self._state: dict[str, Any] = {"base": None, **{key: {} for key in state_keys}}
        if self.version:
            self._state |= json.loads(
                self._folder.read_text(_commit_file_path(self.version))
            )

    def landing_path(self, table: str) -> str:
        """Return the path of the table's plain Parquet data, which is also where new feed files arrive."""
        return f"{self._state['base'] or self.location}/{table}.parquet"

    def folders(self, table: str) -> list[str]:
        """Return the table's data paths, oldest first, or an empty list if the table does not exist."""
        committed_paths = self._state["folders"].get(table)
        if committed_paths is not None:
            return [
                self.location + path[1:] if path.startswith("./") else path
                for path in committed_paths
            ]
        return (
            [self.landing_path(table)]
            if Folder(self.spark, self.landing_path(table)).exists()
            else []
        )

    def appended_tables(self) -> list[str]:
        """Return the tables built from multiple loads, excluding those overwritten in full or by partition."""
        tables = self._state["folders"].items()
        return [
            table
            for table, loads in tables
            if len(loads) > 1 and table not in self._state["partitioned_by"]
        ]

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self._state["folders"] or bool(self.folders(table))

    def read(self, table: str) -> DataFrame:
        """Read a table. A table declared in ``hirelake.schemas`` that does not exist yet is read as empty."""
        return self._read(table, self.folders(table))

    def largest_id(self, table: str) -> int | None:
        """Return the table's maximum ``id``, or None if the table is empty.

        Ids usually increase across loads. Using the latest load's maximum id as a lower bound prunes nearly
        all row groups in earlier loads, so a small load does not have to scan every stored id.
        """
        folders = self.folders(table)
        lower_bound = largest_id(self._read(table, folders[-1:]))
        if len(folders) <= 1:
            return lower_bound
        return largest_id(
            self.read(table)
            if lower_bound is None
            else self.read(table).filter(col("id") >= lower_bound)
        )

    def note(self, name: str) -> Any:
        """Return the commit metadata stored under ``name``, or None if there is none."""
        return self._state["notes"].get(name)

    def changes(self, table: str, seen_by: str) -> ChangeSet | None:
        """Return the changes to ``table`` since the derived table ``seen_by`` was refreshed, or None if unchanged."""
        checkpoint = self.note(seen_by)
        folders = self.folders(table)
        # Loads are immutable, but new files can still arrive in the landing path.
        landing_paths = [folder for folder in folders if not _parse_load_id(folder)]
        landing_stats, landing_append_only = (
            self._landed(landing_paths[0], checkpoint and checkpoint["landed"])
            if landing_paths
            else (None, True)
        )
        new_checkpoint = {
            "loads": list(map(_parse_load_id, folders)),
            "retired": len(self._retired(table)),
            "landed": landing_stats,
        }
        if checkpoint == new_checkpoint:
            return None
        append_only = (
            bool(checkpoint)
            and landing_append_only
            and checkpoint["retired"] == new_checkpoint["retired"]
        )
        append_only = (
            append_only
            and new_checkpoint["loads"][: len(checkpoint["loads"])]
            == checkpoint["loads"]
        )
        rows = self._read(
            table, folders[len(checkpoint["loads"] if append_only else landing_paths) :]
        )
        if landing_paths and not (
            append_only and landing_stats == checkpoint["landed"]
        ):
            is_new = _source_file_mtime().between(
                checkpoint["landed"]["latest"] + 1 if append_only else 0,
                landing_stats["latest"],
            )
            rows = rows.unionByName(self._read(table, landing_paths).filter(is_new))
        return ChangeSet(rows, append_only, {seen_by: new_checkpoint})

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> dict[str, DataFrame]:
        """Append to and overwrite tables in a single atomic commit, creating any that do not exist.

        Returns the written data, read back from storage. Input for a declared table may have extra columns:
        they appear in the returned DataFrames, but are omitted when the table is read.
        """
        tables = {**(append or {}), **(replace or {})}
        paths = self._write(tables)
        state = self._draft()
        for table, rows in tables.items():
            retained_folders = (
                [] if replace and table in replace else self.folders(table)
            )
            self._list(
                state,
                table,
                rows,
                [*retained_folders, paths[table]],
                self._retired(table),
            )
        state["notes"].update(notes or {})
        self._publish(state)
        return {
            table: read_parquet(self.spark, rows.schema, paths[table])
            for table, rows in tables.items()
        }

    @short_lived_stages()
    def upsert(
        self, table: str, rows: DataFrame, key_columns: Sequence[str] = ("id",)
    ) -> None:
        """Replace stored rows with matching keys and insert the rest. ``rows`` must be unique on ``key_columns``.

        Uses copy-on-write: only files containing a matching key are rewritten, sorted by key. The commit marks the old
        files as retired so readers skip them. ``rows`` is evaluated several times, so pass a staged DataFrame.
        """
        folders, retired_files, merged_df = (
            self.folders(table),
            self._retired(table),
            rows,
        )
        if folders:
            stored_keys = filter_to_id_range(
                self.read(table), rows, key_columns[0]
            ).select(*key_columns, _source_file_name().alias("file"))
            matched_keys = staged(semi_join(stored_keys, rows, key_columns))
            matched_files = [
                file
                for (file,) in matched_keys.select("file")
                .distinct()
                .take(MAX_RETIRED_FILES + 1)
            ]
            if len(retired_files) + len(matched_files) <= MAX_RETIRED_FILES:
                rewrite_df = self.read(table).filter(
                    _source_file_name().isin(matched_files)
                )
                retired_files = [*retired_files, *matched_files]
                obsolete_folders = self._emptied(folders, retired_files, matched_files)
            else:
                load_ids = {
                    load_id
                    for (load_id,) in matched_keys.select(
                        substring_index("file", "/", 1)
                    )
                    .distinct()
                    .collect()
                }
                obsolete_folders = [
                    folder for folder in folders if _parse_load_id(folder) in load_ids
                ]
                rewrite_df = self._read(table, obsolete_folders)
            folders = [folder for folder in folders if folder not in obsolete_folders]
            merged_df = rows.unionByName(
                rewrite_df.join(matched_keys, list(key_columns), "left_anti")
            )
        state = self._draft()
        self._list(
            state,
            table,
            rows,
            [*folders, self._write({table: merged_df.orderBy(*key_columns)})[table]],
            retired_files,
        )
        self._publish(state)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_column: str,
        only: int | None = None,
    ) -> DataFrame:
        """Overwrite a table partitioned by ``partition_column`` and return it, read back from storage.

        If ``only`` is set, only that partition is overwritten and the others are preserved. Each task writes
        its own files for every partition, which avoids a shuffle, so the column should have low cardinality.
        """
        retained_folders = []
        if only is not None:
            rows = rows.filter(col(partition_column) == only)
            retained_folders = [
                folder
                for folder in self.folders(table)
                if not folder.endswith(f"/{partition_column}={only}")
            ]
        path = self._write({table: rows}, partition_by=[partition_column])[table]
        state = self._draft()
        self._list(
            state,
            table,
            rows,
            [
                *retained_folders,
                *Folder(self.spark, path).find(f"{partition_column}=*"),
            ],
        )
        state["partitioned_by"][table] = partition_column
        self._publish(state)
        return self.read(table)

    def branch(self, location: str) -> Warehouse:
        """Create a zero-copy branch of this warehouse at ``location``, leaving the source tables unchanged.

        An existing branch is reopened, so a restarted job resumes where it stopped. Raises
        ``FileExistsError`` if ``location`` contains unrelated tables.
        """
        target = Warehouse(self.spark, location)
        base = self._state["base"] or self.location
        if target.location == self.location or target._state["base"] == base:
            return target
        if target.version or target._folder.find("*.parquet"):
            raise FileExistsError(
                f"{location} holds tables that are no branch of {self.location}"
            )
        folders = {table: self.folders(table) for table in self._state["folders"]}
        target._publish({**self._draft(), "base": base, "folders": folders})
        return target

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search, which relies on commit versions being contiguous."""
        version, step = 0, 1
        while step:
            if self._folder.exists(_commit_file_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _schema(self, table: str) -> StructType:
        if table in SCHEMAS:
            return SCHEMAS[table]
        if table in self._state["schemas"]:
            return StructType.fromJson(self._state["schemas"][table])
        known_tables = ", ".join([*SCHEMAS, *self._state["schemas"]])
        raise LookupError(
            f"There is no table {table} at {self.location}; there are {known_tables}"
        )

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = self._schema(table)
        if not folders:
            return empty_dataframe(self.spark, schema)
        if table not in self._state["partitioned_by"]:
            rows = read_parquet(self.spark, schema, *folders)
            retired_files = self._retired(table)
            return (
                rows.filter(~_source_file_name().isin(retired_files))
                if retired_files
                else rows
            )
        loads = groupby(folders, key=posixpath.dirname)
        return union_all(
            read_parquet(self.spark, schema, *partitions, basePath=load_path)
            for load_path, partitions in loads
        ).to(schema)

    def _retired(self, table: str) -> list[str]:
        return self._state["retired"].get(table, [])

    def _emptied(
        self,
        folders: Sequence[str],
        retired_files: Sequence[str],
        newly_retired: Sequence[str],
    ) -> list[str]:
        """Return the load folders whose last active file was just retired."""
        retired_counts = Counter(map(posixpath.dirname, retired_files))
        affected_load_ids = set(map(posixpath.dirname, newly_retired))
        loads = [
            folder for folder in folders if _parse_load_id(folder) in affected_load_ids
        ]
        return [
            folder
            for folder in loads
            if Folder(self.spark, folder).count("*.parquet")
            == retired_counts[_parse_load_id(folder)]
        ]

    def _landed(
        self, path: str, previous_stats: dict[str, int] | None
    ) -> tuple[dict[str, int], bool]:
        """Return a landing path's size and modification time stats, and whether its changes were append-only."""
        size = Folder(self.spark, path).size()
        if previous_stats and previous_stats["bytes"] == size:
            return previous_stats, True
        files = self.spark.read.load(escape_glob(path), "binaryFile")
        is_processed = _source_file_mtime() <= (
            previous_stats["latest"] if previous_stats else -1
        )
        stats = files.agg(
            F.max(_source_file_mtime()),
            F.sum("length"),
            F.sum(when(is_processed, col("length"))),
        ).first()
        latest_mtime, data_bytes, processed_bytes = (value or 0 for value in stats)
        return {"bytes": size, "latest": latest_mtime, "data": data_bytes}, bool(
            previous_stats
        ) and processed_bytes == previous_stats["data"]

    def _write(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, str]:
        """Write the tables of a single load concurrently and return their paths."""
        for table in tables.keys() & SCHEMAS.keys():
            _require_columns(table, tables[table])
        load_path = f"{self.location}/loads/{uuid.uuid4().hex}"
        paths = {table: f"{load_path}/{table}" for table in tables}
        writes = [
            partial(write_parquet, rows, paths[table], partition_by)
            for table, rows in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        return paths

    def _draft(self) -> dict[str, Any]:
        return copy.deepcopy(self._state)

    def _list(
        self,
        state: dict[str, Any],
        table: str,
        rows: DataFrame,
        folders: Sequence[str],
        retired_files: Iterable[str] = (),
    ) -> None:
        """Register a table in a pending commit. Paths inside the warehouse are relative, to keep it relocatable."""
        state["folders"][table] = [
            re.sub(f"^{re.escape(self.location)}/", "./", folder) for folder in folders
        ]
        load_ids = set(map(_parse_load_id, folders))
        state["retired"][table] = [
            file for file in retired_files if file.partition("/")[0] in load_ids
        ]
        if table not in SCHEMAS:
            state["schemas"][table] = rows.schema.toNullable().jsonValue()

    def _publish(self, state: dict[str, Any]) -> None:
        try:
            self._folder.publish_text(
                _commit_file_path(self.version + 1), json.dumps(state)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.location} changed while this job ran; run it again"
            ) from exc
        self.version, self._state = self.version + 1, state


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_load_id(folder: str) -> str:
    match = re.match(_LOAD_ID, folder)
    return match.group(1) if match else ""


def _source_file_name() -> Column:
    """Return each row's source file as ``<load id>/<file name>``. Filters on it prune files before they are opened."""
    return concat_ws(
        "/", regexp_extract("_metadata.file_path", _LOAD_ID, 1), "_metadata.file_name"
    )


def _source_file_mtime() -> Column:
    return unix_millis("_metadata.file_modification_time")


def _require_columns(table: str, rows: DataFrame) -> None:
    actual_types = dict(rows.dtypes)
    for field in SCHEMAS[table]:
        if actual_types.get(field.name) != field.dataType.simpleString():
            raise ValueError(f"Rows for {table} need the column {field.simpleString()}")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table from the warehouse at ``location``."""
    return Warehouse(spark, location).read(table)


def read_tables(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    """Read several tables from the same snapshot of the warehouse at ``location``."""
    warehouse = Warehouse(spark, location)
    return [warehouse.read(table) for table in tables]


def open_for_writing(
    spark: SparkSession, location: str, output: str | None
) -> Warehouse:
    """Open the output warehouse for a job whose source tables are at ``location``.

    If ``output`` equals ``location``, the tables are updated in place. Any other path is opened as a branch.
    None starts a dry run in a temporary branch on shared scratch storage, which is deleted when Spark exits.
    """
    if output:
        return Warehouse(spark, location).branch(output)
    folder = create_scratch_folder(spark, "trial")
    temp_branch = Warehouse(spark, location).branch(folder.path)
    folder.remove_on_exit()
    return temp_branch
