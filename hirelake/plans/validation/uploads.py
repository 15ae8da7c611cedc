"""Validate archived uploads and preview how they would be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, sha2, unhex

from hirelake.operators import upload_rules
from hirelake.operators.inserts import LINE_ORDER
from hirelake.operators.keys import join_aggregated
from hirelake.operators.running import OrderedRows
from hirelake.operators.upload_rules import MAX_LINES, parse_lines
from hirelake.schemas import HIRE_COLUMNS, HIRES, KEYED_TABLES, UPLOADS
from hirelake.scratch import staged
from hirelake.sources.routing import field, is_routed_to, expected_field_count
from hirelake.sources.uploads import parse_archived_lines, count_archived_lines
from hirelake.sources.warehouse import read_table


def _lines(spark: SparkSession, location: str) -> DataFrame:
    return parse_archived_lines(read_table(spark, location, UPLOADS))


def upload_violations(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """List every violation in every upload, not just the first, so a sender can fix a file in one pass."""
    return upload_rules.find_violations(_lines(spark, location), max_lines)


def uploads_with_headers(spark: SparkSession, location: str) -> DataFrame:
    """List uploads with a header row, detected by a non-integer first field, along with that field."""
    headers = parse_lines(_lines(spark, location)).filter(upload_rules.is_header())
    return headers.select("upload_id", "file_name", field(1).alias("first_field"))


def uploads_over_line_limit(
    spark: SparkSession, location: str, max_lines: int = MAX_LINES
) -> DataFrame:
    """List the uploads with more than ``max_lines`` lines, including blank lines."""
    return count_archived_lines(read_table(spark, location, UPLOADS)).filter(
        col("line_count") > max_lines
    )


def short_upload_lines(spark: SparkSession, location: str) -> DataFrame:
    """List the lines with too few fields for their target table, with the expected and actual field counts."""
    short_lines = parse_lines(_lines(spark, location)).filter(
        upload_rules.has_too_few_fields()
    )
    expected = expected_field_count(col("target"))
    return short_lines.select(
        *LINE_ORDER,
        "target",
        expected.alias("expected"),
        col("field_count").alias("actual"),
    )


def typed_upload_lines(spark: SparkSession, location: str) -> DataFrame:
    """Preview uploads as the loader parses them. ``keys_ok`` is false where a non-integer key became null.

    Lines with too few fields and files with no target table cannot be parsed and are excluded.
    """
    parsed_lines = parse_lines(
        _lines(spark, location).filter(is_routed_to(*KEYED_TABLES))
    ).filter(~upload_rules.has_too_few_fields())
    return parsed_lines.select(
        *LINE_ORDER,
        "target",
        *HIRE_COLUMNS,
        (~upload_rules.has_invalid_key()).alias("keys_ok"),
    )


def resent_uploads(
    spark: SparkSession, location: str, max_lines: int | None = MAX_LINES
) -> DataFrame:
    """Find uploads that are byte-identical to an earlier one, and count the hires that each duplicates.

    Only a SHA-256 digest of name and content is shuffled, and only the first upload in each duplicate group is parsed.
    """
    uploads = read_table(spark, location, UPLOADS)
    digest = unhex(sha2(concat_ws(":", sha2("content", 256), "file_name"), 256))
    digests = staged(uploads.select("upload_id", digest.alias("digest")))
    digest_groups = digests.groupBy("digest").agg(
        F.min("upload_id").alias("first_upload_id"), count("*").alias("copies")
    )
    copies = join_aggregated(
        digests, digest_groups.filter(col("copies") > 1), ["digest"]
    )
    ranked = staged(
        OrderedRows.of(copies, ["upload_id"], group=["first_upload_id"])
        .count_before("earlier")
        .rows
    )

    originals = uploads.filter(is_routed_to(HIRES)).join(
        ranked.filter(col("earlier") == 0), "upload_id", "left_semi"
    )
    loaded = upload_rules.validate_uploads(
        parse_lines(parse_archived_lines(originals)), max_lines
    ).filter(col("status") == "loaded")
    hire_counts = loaded.select(
        col("upload_id").alias("first_upload_id"),
        col("line_count").alias("doubled_hires"),
    )
    duplicates = (
        ranked.filter(col("earlier") > 0)
        .join(hire_counts, "first_upload_id", "left")
        .fillna({"doubled_hires": 0})
    )
    return duplicates.select(
        "upload_id",
        "first_upload_id",
        (col("earlier") + 1).alias("copy_no"),
        "doubled_hires",
    )
