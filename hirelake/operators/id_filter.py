"""A compact membership filter for a set of ids, with no false negatives.

The filter is a table of 64-bit words, so it is built and probed with ordinary aggregations and joins, and
never has to fit on one machine. Each id maps to one word and to a bit mask within that word:

* Dense ids, such as generated ones, use an exact bitmap with one bit per id.
* Sparse ids use a blocked Bloom filter (Putze, Sanders and Singler, 2007), which takes 20 bits
  per id and has a false positive rate of about 0.2%.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from hirelake.functions.bitmaps import INDEX_BITS, WORD_BITS, bit_mask, word_index
from hirelake.operators.keys import semi_join

_BLOOM_BITS_PER_ID = 20
_BLOOM_PROBES = 7


@dataclass(frozen=True)
class IdFilter:
    """The filter layout: a Bloom filter of ``bloom_words`` words, or an exact bitmap if that is None."""

    bloom_words: int | None

    @classmethod
    def fitted_to(cls, ids: DataFrame) -> IdFilter:
        """Choose the smaller layout, bitmap or Bloom filter, for the given distinct ids."""
        id_count, bitmap_words = ids.agg(
            count("id"), approx_count_distinct(cls(None)._word())
        ).first()
        bloom_words = math.ceil(id_count * _BLOOM_BITS_PER_ID / WORD_BITS)
        return cls(bloom_words if bloom_words < bitmap_words else None)

    def _word(self) -> Column:
        if self.bloom_words is None:
            return word_index(col("id"))
        return pmod(xxhash64("id"), lit(self.bloom_words))

    def _mask(self) -> Column:
        if self.bloom_words is None:
            return bit_mask(col("id"))
        id_hash = xxhash64("id", lit("bits"))
        probe_masks = [
            bit_mask(shiftright(id_hash, probe * INDEX_BITS))
            for probe in range(_BLOOM_PROBES)
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), probe_masks)

    def summarise(self, ids: DataFrame) -> DataFrame:
        """Build the ``(word, bits)`` filter table for ``ids``."""
        return ids.groupBy(self._word().alias("word")).agg(
            bit_or(self._mask()).alias("bits")
        )

    def probe(
        self, df: DataFrame, filter_table: DataFrame, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: true if the row's ``id`` may be in the filter, false if it is definitely absent."""
        with_word = df.withColumn("word", self._word())
        joined = with_word.join(
            semi_join(filter_table, with_word, ["word"]), "word", "left"
        )
        might_contain = col("bits").bitwiseAND(self._mask()).eqNullSafe(self._mask())
        return joined.select(*df.columns, might_contain.alias(output_col))
