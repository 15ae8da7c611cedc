"""Column expressions that parse and normalize string keys and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"
_LOOSE_INTEGER = r"\A\s*+[+-]?[0-9]++(?:\.0)?\s*+\z"


def is_missing(text: Column) -> Column:
    """Return whether the text is null or empty. Whitespace does not count as missing. Never null."""
    return text.isNull() | (text == "")


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, ignoring surrounding whitespace. Invalid input yields null.

    For example, `` 7 ``, ``+7`` and ``007`` parse as 7, while ``7.0``, ``1_000`` and values beyond 64 bits are null.
    """
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def loose_integer(text: Column) -> Column:
    """Parse like :func:`integer`, but also accept the ``7.0`` format found in spreadsheet exports."""
    return when(
        text.rlike(_LOOSE_INTEGER), substring_index(text, ".", 1).try_cast("long")
    )


def folded(name: Column) -> Column:
    """Lowercase and trim a name, collapsing each run of ASCII whitespace to a single space."""
    return lower(trim(regexp_replace(name, r"\s\s++|[\t-\r]", " ")))


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 9."""
    return translate(text, "012345678", "9" * 9)
