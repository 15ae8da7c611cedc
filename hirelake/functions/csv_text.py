"""Column expressions that parse CSV text while preserving malformed input for validation.

Spark's CSV reader drops blank lines, converts empty fields to null and pads or truncates records to
fit the schema. The loaders must report exactly those errors, so they parse with these expressions.

Two dialects are supported. *Lines* end at LF, CRLF or CR and split on every comma. *Records* are
quote-aware: a field that starts with a quote extends to the next quote not escaped by doubling, or
to the end of the file, and any text after the closing quote is appended to the field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
_LINE_WITHOUT_QUOTES = r'[^"\n]++(?!")'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?=[^\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def _text_start(content: Column) -> Column:
    return when(content.startswith(_BYTE_ORDER_MARK), 2).otherwise(1)


def _normalize_line_endings(text: Column) -> Column:
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def lines(content: Column) -> Column:
    """Split file content into lines, keeping blank ones. A trailing line ending does not add an empty line."""
    start = _text_start(content)
    eol_len = (
        when(content.endswith("\r\n"), 2)
        .when(content.endswith("\n") | content.endswith("\r"), 1)
        .otherwise(0)
    )
    text = substr(content, start, length(content) + 1 - start - eol_len)
    return when(content.isin("", _BYTE_ORDER_MARK), array()).otherwise(
        split(_normalize_line_endings(text), "\n")
    )


def split_continuation_lines(block: Column) -> Column:
    """Split a mid-file block like :func:`lines`, but treat a leading byte order mark as data."""
    return lines(concat(lit(_BYTE_ORDER_MARK), block))


def split_plain_fields(line: Column) -> Column:
    """Split a line on every comma without trimming. A blank line yields one empty field."""
    return split(line, ",", -1)


def records(content: Column) -> Column:
    """Split file content into raw records, skipping empty lines. Line endings inside quotes are normalized to LF."""
    text = _normalize_line_endings(substr(content, _text_start(content)))
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def parse_quoted_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Records without quotes use a plain comma split."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split_plain_fields(record)
    )


def format_record(*fields: Column) -> Column:
    """Serialize values as a CSV record readable by :func:`parse_quoted_fields`. Nulls become empty fields."""

    def quote_if_needed(text: Column) -> Column:
        escaped = replace(text, lit('"'), lit('""'))
        return when(
            text.rlike(r'[",\r\n]'), concat(lit('"'), escaped, lit('"'))
        ).otherwise(text)

    return concat_ws(
        ",",
        *(quote_if_needed(coalesce(field.cast("string"), lit(""))) for field in fields),
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = ~text.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)
