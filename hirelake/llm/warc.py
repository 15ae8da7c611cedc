"""Read and write payload-deduplicated WARC archives, and resolve revisit records to their payloads.

Only headers are shuffled by digest. Each payload's original is selected by a grouped max with map-side partial
aggregation, so even a payload shared by a third of all pages causes no skew.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm import warc_format
from hirelake.operators.keys import join_aggregated
from hirelake.scratch import settled
from hirelake.sources.storage import create_empty_folder, list_files
from hirelake.sources.task_files import TaskFileSystems

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    date: str | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, payload)`` row to an empty folder and return ``(path, records)`` per file.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the page with the largest id becomes the response
    and the rest become revisits. All headers are regenerated, using ``date`` or the current time. A null payload
    is written as empty, a null URL as ``about:blank``, and a page with a null id is always a response. Duplicate
    rows produce identical records. Other columns are ignored, and empty input produces no files.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "content", _payload_fingerprint(col("payload"))
    )
    originals = settled(
        _find_revisit_originals(
            pages.select("page_id", "url", "content"), min_payload_bytes
        )
    )
    records = pages.join(originals, ["page_id", "content"], "left")
    records = records.withColumn(
        "payload", when(col("original").isNull(), col("payload"))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 64)
            for row in batch[start : start + 64].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with TaskFileSystems().publish(f"{folder}/{filename}") as archive:
            archive.write(_encode_warcinfo_record(filename, date))
            for count, page in enumerate(itertools.chain([first_row], rows), start=1):
                archive.write(_encode_page_record(page, content_type, date))
        yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [count]})

    return settled(records.mapInArrow(write_partition, "path string, records long"))


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records in a folder's ``*.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    Files are streamed one record at a time. A revisit's payload and size are null until it is resolved. If
    ``payloads`` is false, the ``payload`` column is omitted.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with TaskFileSystems().open(path) as archive:
                rows, buffered_bytes = [], 0
                for headers, block in warc_format.decode_records(archive):
                    if headers.get("warc-type") in ("response", "revisit"):
                        rows.append(_record_to_row(headers, block, payloads))
                        buffered_bytes += len(block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    records = list_files(spark, folder, "*.warc.gz").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its response's size, payload (if present) and page id (as ``refers_to``).

    Responses are matched on digest and referenced record id. A revisit with no reference matches the response
    with the same digest and the largest page id. Unmatched revisits keep their nulls. ``records`` is scanned
    several times, so pass a materialized DataFrame. The result can be passed directly to ``write_archives`` to
    merge several crawls into one.
    """
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").drop(
        "payload", "payload_bytes"
    )
    response_metadata = struct(
        col("page_id").alias("refers_to"),
        "payload_bytes",
        col("record_id").alias("source"),
    )
    keyed_responses = responses.withColumn(
        "named", explode(array("record_id", lit("")))
    )
    originals = keyed_responses.groupBy("payload_digest", "named").agg(
        F.max(response_metadata).alias("original")
    )
    keyed_revisits = revisits.withColumn("named", coalesce("refers_to_record", lit("")))
    resolved = join_aggregated(
        keyed_revisits, originals, ["payload_digest", "named"], "left"
    )
    resolved = resolved.select(*revisits.columns, "original.*")
    if "payload" in records.columns:
        payloads = responses.groupBy(col("record_id").alias("source")).agg(
            first("payload").alias("payload")
        )
        resolved = join_aggregated(resolved, payloads, ["source"], "left")
    return responses.unionByName(resolved.drop("source"), allowMissingColumns=True)


def _payload_fingerprint(payload: Column) -> Column:
    """Build a payload's deduplication key. A second hash guards against crafted SHA-1 collisions found in crawls."""
    size = octet_length(payload).alias("size")
    return struct(
        unhex(sha1(payload)).alias("sha1"), size, xxhash64(payload).alias("check")
    )


def _find_revisit_originals(headers: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return one ``(page_id, content, original)`` row for each page that becomes a revisit."""
    headers = settled(headers).where(
        col("page_id").isNotNull() & (col("content.size") >= min_payload_bytes)
    )
    is_shared = (F.min("page_id") < F.max("page_id")).alias("is_shared")
    groups = headers.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"), is_shared
    )
    duplicate_groups = groups.where("is_shared").select("content", "original")
    pages = join_aggregated(headers.drop("url"), duplicate_groups, ["content"])
    return pages.where(col("page_id") != col("original.page_id")).distinct()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.encode_record(
        headers, b"software: hirelake\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_page_record(page: dict, content_type: str, date: str) -> bytes:
    digest = warc_format.base32(page["content"]["sha1"])
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": warc_format.target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_header = warc_format.http_head(content_type, page["content"]["size"])
    return warc_format.encode_record(
        headers, http_header if original else http_header + page["payload"]
    )


def _record_to_row(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    page_id = headers.get("warc-page-id", "")
    digest = headers.get("warc-payload-digest")
    payload = (
        warc_format.http_payload(block) if headers["warc-type"] == "response" else None
    )
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "payload_digest": digest and digest.rpartition(":")[2],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload if with_payload else None,
    }
