"""Count tokens per document in flat, unindexed token files delimited by an end-of-document id.

Files are split into fixed-size blocks and scanned in parallel, so one huge file scales as well as many small ones.
A prefix scan over the blocks then gives each one its first document's start and the number of preceding documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
)

from hirelake.llm.arrays import to_list_array
from hirelake.operators.running import OrderedRows
from hirelake.scratch import settled
from hirelake.sources.storage import list_files
from hirelake.sources.task_files import TaskFileSystems

BLOCK_TOKENS = 4 << 20

_TASK_BYTES = 256 << 20


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_of_document: int,
    dtype: str | np.dtype = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(path, doc_no, start, n_tokens, terminated)`` for each document in a folder of ``dtype`` token files.

    ``doc_no`` and the token offset ``start`` are zero-based per file. ``n_tokens`` excludes the separator, so two
    consecutive separators produce an empty document. Data after a file's last separator is a document with
    ``terminated`` set to false; a truncated trailing id is not counted as a token. Empty files produce no rows.
    """
    dtype = np.dtype(dtype)
    block_bytes = block_tokens * dtype.itemsize
    files = list_files(spark, folder, pattern)
    num_partitions = (
        files.agg(F.sum("length")).first()[0] or 0
    ) // _TASK_BYTES + spark.sparkContext.defaultParallelism
    offsets = explode(sequence(lit(0), col("length") - 1, lit(block_bytes)))
    blocks = (
        files.filter("length > 0")
        .withColumn("offset", offsets)
        .repartition(num_partitions, "path", "offset")
    )

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            path, length, offset = (column[0].as_py() for column in block.columns)
            with TaskFileSystems().open(path) as file:
                data = file.read_at(min(block_bytes, length - offset), offset)
            ids = np.frombuffer(data, dtype, len(data) // dtype.itemsize)
            ends = offset // dtype.itemsize + np.flatnonzero(ids == end_of_document)
            # Treat EOF as the end of an unterminated final document.
            if offset + len(data) == length and (
                len(data) % dtype.itemsize or ids[-1] != end_of_document
            ):
                ends = np.append(ends, length // dtype.itemsize)
            yield block.append_column("ends", to_list_array([len(ends)], ends))

    ends_by_block = settled(
        blocks.mapInArrow(
            find_document_ends,
            "path string, length long, offset long, ends array<long>",
        )
    )
    scan = OrderedRows.of(ends_by_block, order=["offset"], group=["path"])
    scan = scan.sum_before("earlier_documents", size("ends")).max_before(
        "earlier_end", array_max("ends")
    )
    documents = scan.rows.select("*", posexplode("ends").alias("index", "end"))
    start = coalesce(get("ends", col("index") - 1), "earlier_end", lit(-1)) + 1
    return documents.select(
        "path",
        (col("earlier_documents") + col("index")).alias("doc_no"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        ((col("end") + 1) * dtype.itemsize <= col("length")).alias("terminated"),
    )
