"""Small-file I/O through the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.load(
        [escape_glob(path) for path in paths], "parquet", schema, **options
    )


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder. The path is only published once complete, so no ``_SUCCESS`` marker is needed."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_by).parquet(path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List ``(path, length)`` of non-empty matching files without opening them. Files are assigned to tasks by size."""
    return spark.read.load(
        escape_glob(str(folder)), "binaryFile", pathGlobFilter=pattern
    ).select("path", "length")


class Folder:
    """A folder on any file system accessible to Spark. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}") if name else self._root

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the folder. If ``name`` is omitted, check the folder itself."""
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths in the folder that match a glob pattern."""
        matches = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [match.getPath().toString() for match in matches or ()]

    def count(self, pattern: str) -> int:
        """Count the entries in the folder that match a glob pattern."""
        return len(
            self._fs.globStatus(self._new_path(f"{escape_glob(self.path)}/{pattern}"))
            or ()
        )

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._root)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a task output folder and return its qualified path. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.count("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder.path


class ScratchFolder(Folder):
    """A temporary folder with a generated unique name. This is the only folder type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when Spark exits. The folder must already exist."""
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._root, True)
