"""WARC archives are well-formed, deduplicate payloads and round-trip every payload."""

import base64
import hashlib
import io
import zlib

import pytest

from hirelake.llm import warc_format
from hirelake.llm.warc import read_records, resolve_revisits, write_archives
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_dataframe, collect_tuples

PAGE_SCHEMA = "page_id long, url string, payload string"

# Synthetic injection cases: page 7's payload mimics a record boundary and page 8's URL mimics a header.
PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (9, "http://example.org/b", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (2, "http://example.org/c", None),
    (3, "http://example.org/d", ""),
    (-5, "http://example.org/é ü", "<p>漢字</p>" * 50_000),
    (7, "http://example.org/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.org/\r\nWARC-Type: revisit", "<p>other</p>"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, folder, pages, **options):
    pages_df = with_clashing_columns(
        make_dataframe(spark, pages, PAGE_SCHEMA), "content", "original"
    ).repartition(3)
    files_df = write_archives(pages_df, str(folder), **options)
    assert sum(count for _, count in collect_tuples(files_df)) == len(pages)
    return resolve_revisits(read_records(spark, str(folder)))


def test_payloads_round_trip_and_are_stored_under_highest_page_id(spark, tmp_path):
    records_df = round_trip(spark, tmp_path / "an [odd] 100% name", PAGES)
    original_ids = {1: 9, 4: 9, 2: 3}
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert_same_rows(
        collect_tuples(
            records_df.select(
                "page_id",
                "payload",
                "payload_bytes",
                "payload_digest",
                "record_type",
                "refers_to",
            )
        ),
        [
            (
                page_id,
                body,
                len(body),
                digest(body),
                "revisit" if page_id in original_ids else "response",
                original_ids.get(page_id),
            )
            for page_id, body in payloads.items()
        ],
    )


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    write_archives(
        make_dataframe(spark, PAGES, PAGE_SCHEMA),
        str(tmp_path),
        date="2024-05-01T00:00:00Z",
    )
    records = []
    for remaining in (file.read_bytes() for file in tmp_path.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
            remaining = decompressor.unused_data
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert (
        len(headers_by_id) == len(records)
        and sum(b"<p>same</p>" in block for _, block in records) == 1
    )
    for headers, block in records:
        assert (
            int(headers["Content-Length"]) == len(block)
            and headers["WARC-Date"] == "2024-05-01T00:00:00Z"
        )
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    pages = [
        (1, "u", "x"),
        (2, "u", "x"),
        *[(3, "u", "long")] * 2,
        *[(4, "u", "long")] * 2,
        (None, "u", "long"),
    ]
    records_df = round_trip(spark, tmp_path, pages, min_payload_bytes=2)
    expected = [
        (1, None),
        (2, None),
        (3, 4),
        (3, 4),
        (4, None),
        (4, None),
        (None, None),
    ]
    assert_same_rows(
        collect_tuples(records_df.select("page_id", "refers_to")), expected
    )


def test_revisit_falls_back_to_digest_or_stays_unresolved(spark, tmp_path):
    write_archives(make_dataframe(spark, PAGES, PAGE_SCHEMA), str(tmp_path))
    records_df = read_records(spark, str(tmp_path)).filter("page_id != 3")
    null_refs_df = records_df.withColumn(
        "refers_to_record", records_df.refers_to_record.try_cast("int").cast("string")
    )
    revisits_df = resolve_revisits(null_refs_df).filter("record_type = 'revisit'")
    assert_same_rows(
        collect_tuples(revisits_df.select("page_id", "refers_to")),
        [(1, 9), (4, 9), (2, None)],
    )


def test_merging_crawls_deduplicates_payloads_and_regenerates_headers(spark, tmp_path):
    crawls = [
        round_trip(spark, tmp_path / str(n), [(n, "u", "same"), (n + 1, "v", "same")])
        for n in (1, 5)
    ]
    write_archives(
        crawls[0].unionByName(crawls[1]),
        str(tmp_path / "merged"),
        date="2030-01-01T00:00:00Z",
    )
    merged_df = resolve_revisits(
        read_records(spark, str(tmp_path / "merged"), payloads=False)
    )
    expected = [
        (page_id, None if page_id == 6 else 6, 4, "2030-01-01T00:00:00Z")
        for page_id in (1, 2, 5, 6)
    ]
    assert_same_rows(
        collect_tuples(
            merged_df.select("page_id", "refers_to", "payload_bytes", "date")
        ),
        expected,
    )


def test_empty_input_writes_no_records_and_non_empty_folder_raises(spark, tmp_path):
    assert collect_tuples(round_trip(spark, tmp_path / "none", [])) == []
    with pytest.raises(FileExistsError):
        write_archives(make_dataframe(spark, PAGES, PAGE_SCHEMA), str(tmp_path))


def test_truncated_archive_raises():
    record = warc_format.encode_record({"WARC-Type": "response"}, bytes(range(256)) * 9)
    with pytest.raises((EOFError, ValueError)):
        list(warc_format.decode_records(io.BytesIO(record[:-40])))
