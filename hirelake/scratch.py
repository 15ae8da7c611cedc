"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.schemas import empty_dataframe
from hirelake.session import settings
from hirelake.sources.storage import ScratchFolder, read_parquet, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or else the context's checkpoint folder.

    Only a local session may go without both, and it then gets a temporary folder that goes when Spark exits.
    """
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = ScratchFolder(spark, f"file:{tempfile.gettempdir()}", "hirelake")
    context.setCheckpointDir(temp_folder.path)
    temp_folder.remove_on_exit()
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a scratch folder with a unique path on shared storage."""
    return ScratchFolder(spark, get_scratch_root(spark), label)


def staged(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table on shared storage and read them back.

    Like ``checkpoint()``, this truncates the lineage. It also enables column pruning downstream and
    gives Spark accurate size statistics for choosing broadcast joins. The table is read back in
    ``spark``, which defaults to the DataFrame's own session, and is deleted when Spark exits.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    write_parquet(rows, folder.path)
    _register_cleanup(folder)
    return read_parquet(spark, rows.schema, folder.path)


def _register_cleanup(folder: ScratchFolder) -> None:
    if (folders_in_scope := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        folders_in_scope.append(folder)


def settled(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and delete the upstream shuffle files immediately instead of waiting for garbage collection."""
    with settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return staged(rows)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` with :func:`settled`, then delete the intermediate data it staged."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(settled, build())


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage and return its path. It is deleted when Spark exits."""
    folder = create_scratch_folder(spark, label)
    folder.create()
    folder.remove_on_exit()
    return folder.path


class PartitionedStage:
    """A staging table partitioned by the integer ``column``, so that each step reads only the partition it needs."""

    def __init__(self, spark: SparkSession, column: str):
        self._spark, self._column = spark, column
        self._folder = create_scratch_folder(spark, "shelves")
        self._folder.create()
        _register_cleanup(self._folder)
        self._schema: StructType | None = None

    def add(self, rows: DataFrame) -> None:
        """Append rows to their partitions."""
        rows.write.partitionBy(self._column).mode("append").parquet(self._folder.path)
        self._schema = rows.drop(self._column).schema

    def labels(self) -> list[int]:
        """Return the values of the non-empty partitions in ascending order."""
        return sorted(
            int(path.rpartition("=")[2])
            for path in self._folder.find(f"{self._column}=*")
        )

    def read(self, label: int) -> DataFrame:
        """Read the rows added so far to the partition with value ``label``."""
        if not self._folder.exists(partition_dir := f"{self._column}={label}"):
            return empty_dataframe(self._spark, self._schema)
        return read_parquet(
            self._spark, self._schema, f"{self._folder.path}/{partition_dir}"
        )


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged within a block or decorated function on exit. Needed in long-running sessions."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
