"""List folders on the executors, so that no single machine holds the full file listing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.scratch import staged
from hirelake.sources.storage import Folder
from hirelake.sources.task_files import TaskFileSystems

_FOLDER_SCHEMA = pa.schema(
    {"glob": pa.int64(), "depth": pa.int64(), "folder": pa.string()}
)
_FILE_SCHEMA = pa.schema(
    {
        "glob": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "changed": pa.int64(),
    }
)

_GLOB_TOKEN = re.compile(r"\\(.)|\[[!^]?[^]]+]|.", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": ".", "{": "(?:", "}": ")"}


class FileListing(NamedTuple):
    """A ``(folder, file_name, size, changed)`` listing with its file count, total bytes and largest file size."""

    files: DataFrame
    count: int
    total_bytes: int
    largest: int


def list_folders(spark: SparkSession, globs: Sequence[str]) -> FileListing:
    """List the distinct files directly inside the folders matching the given paths or globs.

    Raises ``FileNotFoundError`` if a glob matches no folder. ``changed`` is the modification time in nanoseconds.
    Files starting with ``_`` or ``.`` are treated as hidden, following Spark's convention.
    """
    globs = sorted({Folder(spark, glob).path for glob in globs})
    roots, paths = zip(
        *(
            re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", glob, re.DOTALL).groups()
            for glob in globs
        )
    )
    glob_segments = [
        [_compile_glob_segment(segment) for segment in path.split("/") if segment]
        for path in paths
    ]

    def expand_next_wildcard(
        fs: TaskFileSystems, glob: int, depth: int, folder: str
    ) -> Iterator[dict]:
        """Yield the folders a glob matches from ``folder``, up to and including its next wildcard segment."""
        for depth, segment in enumerate(glob_segments[glob][depth:], start=depth + 1):
            if isinstance(segment, re.Pattern):
                for entry in fs.entries(folder) if fs.is_folder(folder) else ():
                    if not entry.is_file and segment.fullmatch(entry.base_name):
                        yield {
                            "glob": glob,
                            "depth": depth,
                            "folder": f"{folder}/{entry.base_name}",
                        }
                return
            folder = f"{folder}/{segment}"
        yield {"glob": glob, "depth": depth, "folder": folder}

    def expand_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystems()
        for candidate in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                list(expand_next_wildcard(fs, **candidate)), _FOLDER_SCHEMA
            )

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per file, plus a marker row for each glob that matched a folder."""
        fs = TaskFileSystems()
        rows = []
        matched_globs = set()
        for candidate in (
            expanded
            for batch in batches
            for row in batch.to_pylist()
            for expanded in expand_next_wildcard(fs, **row)
        ):
            if fs.is_folder(folder := candidate["folder"]):
                matched_globs.add(candidate["glob"])
                rows += [
                    {
                        "folder": folder,
                        "file_name": entry.base_name,
                        "size": entry.size,
                        "changed": entry.mtime_ns,
                    }
                    for entry in fs.entries(folder)
                    if entry.is_file and not entry.base_name.startswith(("_", "."))
                ]
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(
            rows + [{"glob": glob} for glob in matched_globs], _FILE_SCHEMA
        )

    num_partitions = spark.sparkContext.defaultParallelism
    glob_ids = spark.range(len(globs), numPartitions=min(len(globs), num_partitions))
    folders = glob_ids.select(
        col("id").alias("glob"), lit(0).alias("depth"), lit(list(roots))[col("id")]
    )
    folders = folders.toDF(*_FOLDER_SCHEMA.names)
    for _ in range(
        max(
            sum(isinstance(segment, re.Pattern) for segment in segments)
            for segments in glob_segments
        )
    ):
        folders = folders.mapInArrow(
            expand_folders, from_arrow_schema(_FOLDER_SCHEMA)
        ).repartition(num_partitions, "folder")

    observation = Observation()
    metrics = {
        "matched": collect_set("glob"),
        "count": F.count("size"),
        "sum": F.sum("size"),
        "max": F.max("size"),
    }
    listing = folders.mapInArrow(list_files, from_arrow_schema(_FILE_SCHEMA))
    if len(globs) > 1:
        listing = listing.dropDuplicates(["glob", "folder", "file_name"])
    listing = listing.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    files = staged(listing.where(col("file_name").isNotNull()).drop("glob"))
    if unmatched_globs := set(range(len(globs))).difference(observation.get["matched"]):
        raise FileNotFoundError(f"No such folder: {globs[min(unmatched_globs)]}")
    return FileListing(
        files, *(observation.get[name] or 0 for name in ("count", "sum", "max"))
    )


def _compile_glob_segment(segment: str) -> str | re.Pattern:
    """Compile a glob path segment to a literal name, or to a regex if it uses ``*``, ``?``, ``[a-z]`` or ``{a,b}``."""
    literal, pattern, brace_depth = "", "", 0
    for token in _GLOB_TOKEN.finditer(segment):
        text = token[0]
        brace_depth += (text == "{") - (text == "}")
        if text in _WILDCARDS or text == "," and brace_depth:
            pattern += _WILDCARDS.get(text, "|")
        elif text.startswith("[") and len(text) > 1:
            pattern += re.sub(r"^\[!", "[^", text)
        else:
            literal = literal + text[-1]
            pattern = pattern + re.escape(text[-1])
    return literal if pattern == re.escape(literal) else re.compile(pattern, re.DOTALL)
