"""Executor-side file I/O for operations that Spark's built-in readers and writers do not support.

Spark lists input files before any task runs, infers the compression codec from each file name, and generates its
own output file names. Tasks that need to list, open or name files use PyArrow instead, which supports shared mounts,
HDFS and the common object stores. Paths use Hadoop's string format: a URI without percent-encoding.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TaskFileSystems:
    """Per-task file system connections, cached by URI scheme and authority."""

    def __init__(self):
        self._stores: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
        ).groups("")
        if (scheme, authority) not in self._stores:
            self._stores[scheme, authority] = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority}/"
            )
        filesystem, root = self._stores[scheme, authority]
        return filesystem, root.rstrip("/") + uri_path

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List a folder's entries non-recursively."""
        filesystem, fs_path = self._locate(folder)
        return filesystem.get_file_info(fs.FileSelector(fs_path or "/"))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing folder."""
        filesystem, fs_path = self._locate(path)
        return filesystem.get_file_info(fs_path or "/").type == fs.FileType.Directory

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads. It is never decompressed, regardless of its extension."""
        filesystem, fs_path = self._locate(path)
        return filesystem.open_input_file(fs_path)

    @contextmanager
    def publish(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. A retried task overwrites the output of its previous attempt."""
        filesystem, fs_path = self._locate(path)
        filesystem.create_dir(folder := posixpath.dirname(fs_path))
        temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
