"""Column expressions that map 64-bit ids to positions in a bitmap of 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, sequence, shiftleft, shiftright

INDEX_BITS = 6
WORD_BITS = 2**INDEX_BITS


def word_index(number: Column) -> Column:
    """Return the index of the word containing the bit for ``number``. Each word covers 64 consecutive numbers."""
    return shiftright(number, INDEX_BITS)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``number`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(WORD_BITS - 1).cast("int")
    )


def numbers_in_word(index: Column) -> Column:
    """Return all numbers that map to the word at ``index``."""
    first = shiftleft(index, INDEX_BITS)
    return sequence(first, first + (WORD_BITS - 1))
