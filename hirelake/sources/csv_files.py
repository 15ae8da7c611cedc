"""Read UTF-8 text files into numbered lines or numbered CSV records.

Every file is read as raw bytes in line-aligned blocks, regardless of its name or size. Most files fit in a single
block and are numbered within one task. Files above ``whole_file_limit`` are split across tasks and numbered by
:mod:`hirelake.sources.large_files`. Invalid UTF-8 bytes become the replacement character.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from hirelake.functions import csv_text
from hirelake.functions.evaluation import evaluate_once
from hirelake.sources.large_files import FILE_KEY, lines_in_splits, records_in_splits
from hirelake.sources.listing import FileListing
from hirelake.sources.task_files import TaskFileSystems

WHOLE_FILE_LIMIT = 4 * 1024 * 1024

# Target bytes per task, and the estimated cost of opening a file in equivalent bytes read.
_TASK_BYTES, _OPENING_BYTES = 128 << 20, 64 << 10

_BATCH_BYTES = 8 << 20
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")


@dataclass(frozen=True)
class CsvFiles:
    """A reader over a file listing. Only files still in the listing at read time are opened.

    Both read methods return ``(folder, file_name, stamp, number, text, total)``. ``stamp`` changes whenever the file does,
    and ``total`` is its line or record count if a single task read it. Every file has at least one row: a row with a null
    ``number`` is a placeholder, so that empty and skipped files can be reported too.
    """

    listing: FileListing
    whole_file_limit: int = WHOLE_FILE_LIMIT

    def narrowed(self, file_filter: Callable[[DataFrame], DataFrame]) -> CsvFiles:
        """Return a copy restricted by ``file_filter``, which receives the listing with a ``stamp`` column added."""
        files = self.listing.files
        filtered_files = file_filter(
            files.withColumn("stamp", _file_fingerprint())
        ).select(*files.columns)
        return replace(self, listing=self.listing._replace(files=filtered_files))

    def lines(self, predicate: Column | None = None) -> DataFrame:
        """Read the lines, numbered from 1, of the files matching ``predicate``. Other files are not opened."""
        return self._numbered(predicate, csv_text.lines, lines_in_splits)

    def records(self, predicate: Column | None = None) -> DataFrame:
        """Like :meth:`lines`, but read quote-aware CSV records."""
        return self._numbered(predicate, csv_text.records, records_in_splits)

    def _numbered(
        self,
        predicate: Column | None,
        split_text: Callable[[Column], Column],
        number_splits: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        bytes_to_read = (
            col("size")
            if predicate is None
            else when(predicate, col("size")).otherwise(0)
        )
        files = self.listing.files.select(
            "folder",
            "file_name",
            _file_fingerprint().alias("stamp"),
            bytes_to_read.alias("size"),
        )
        is_large = col("size") > self.whole_file_limit

        small_splits = files.withColumns(
            {"size": when(is_large, 0).otherwise(col("size")), "split_start": lit(0)}
        )
        whole_files = self._blocks(small_splits).select(
            *FILE_KEY, evaluate_once(split_text(col("content"))).alias("texts")
        )
        with_totals = whole_files.withColumn("total", array_size("texts").cast("long"))
        exploded = with_totals.select(
            "*", posexplode_outer("texts").alias("index", "text")
        )
        numbered = exploded.select(
            *FILE_KEY, (col("index").cast("long") + 1).alias("number"), "text", "total"
        )
        if self.listing.largest <= self.whole_file_limit:
            return numbered
        split_offsets = explode(
            sequence(lit(0), col("size") - 1, lit(max(self.whole_file_limit, 1)))
        )
        large_splits = files.filter(is_large).withColumn("split_start", split_offsets)
        return numbered.unionByName(
            number_splits(self._blocks(large_splits)), allowMissingColumns=True
        )

    def _blocks(self, splits: DataFrame) -> DataFrame:
        """Read the lines that start in each split into ``content``, and set ``is_last`` if they end the file."""
        block_bytes = max(self.whole_file_limit, 1)

        def find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
            """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
            position, read_size = offset - 1, 256
            while 0 <= position < limit - 1:
                if match := _LINE_END.search(file.read_at(read_size + 1, position)):
                    return min(position + match.end(), limit)
                position = position + read_size
                read_size = min(2 * read_size, _BATCH_BYTES)
            return limit if offset else 0

        def read_block(fs: TaskFileSystems, split: dict) -> tuple[bytes, bool]:
            if not (size := split["size"]):
                return b"", True
            with fs.open(f"{split['folder']}/{split['file_name']}") as file:
                next_split = min(split["split_start"] + block_bytes, size)
                start = find_line_start(file, split["split_start"], next_split)
                end = (
                    start
                    if start == next_split
                    else find_line_start(file, next_split, size)
                )
                return file.read_at(end - start, start), end == size

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs = TaskFileSystems()
            for batch in batches:
                blocks, buffered_bytes = [], 0
                for splits_read, split in enumerate(batch.to_pylist(), start=1):
                    blocks.append(read_block(fs, split))
                    if (
                        buffered_bytes := buffered_bytes + len(blocks[-1][0])
                    ) >= _BATCH_BYTES or splits_read == len(batch):
                        contents, is_last_flags = map(pa.array, zip(*blocks))
                        rows = batch[splits_read - len(blocks) : splits_read]
                        yield rows.append_column("bytes", contents).append_column(
                            "is_last", is_last_flags
                        )
                        blocks, buffered_bytes = [], 0

        cost_bytes = self.listing.total_bytes + _OPENING_BYTES * self.listing.count
        parallelism = splits.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            cost_bytes // _TASK_BYTES, min(cost_bytes // _OPENING_BYTES, parallelism), 1
        )
        repartitioned = splits.repartition(
            num_partitions, "folder", "file_name", "split_start"
        )
        blocks = repartitioned.mapInArrow(
            read_partition,
            f"{splits.schema.toNullable().toDDL()}, bytes binary, is_last boolean",
        )
        return blocks.withColumn(
            "content", make_valid_utf8(col("bytes").cast("string"))
        )


def _file_fingerprint() -> Column:
    return xxhash64("size", "changed")
