"""Find all pairs of texts at edit distance 1 without a cross join.

Two distinct texts are one edit apart if and only if they agree before and after one position. A text could
therefore be hashed once per position, with that position omitted, and self-joined on the hash. Apart from hash
collisions, which a final check removes, every match is a result, so the join is no larger than its output even
if a third of all texts share a group.

That would multiply the input by the text length, so the position is narrowed down in stages. A *segment* (the
``piece`` column) is a substring, and its *context* is the hash of everything around it. Texts are split into
halves, and only segments with a shared context are split further. An intermediate split at square-root width
keeps the cost low even for very long texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    when,
    xxhash64,
)

from hirelake.scratch import staged


def one_edit_pairs(
    texts: DataFrame, group: Sequence[str] = (), wanted: Column | None = None
) -> DataFrame:
    """Return id pairs ``(a, b)``, ``a < b``, whose texts differ by one inserted, deleted or substituted code point.

    ``texts`` has a unique ``id``, a ``text`` and the ``group`` columns, with no duplicate text within a group.
    Only texts in the same group are paired. If ``wanted`` is given, at least one of the two must satisfy it.
    ``texts`` is read several times, so pass a staged DataFrame.
    """
    # Each text is emitted twice: as the longer or equal-length side of a pair, and as the shorter side.
    # A segment's size always refers to the longer side.
    segments = texts.withColumn("is_longer", explode(lit([True, False])))
    size = length("text") + when(col("is_longer"), 0).otherwise(1)
    segments = segments.select(
        "id",
        "is_longer",
        (lit(True) if wanted is None else wanted).alias("wanted"),
        xxhash64(*group, size).alias("context"),
        size.alias("size"),
        col("text").alias("piece"),
    ).filter(col("size") > 0)
    for width in (col("size") / 2, sqrt("size")):
        segments = staged(
            _filter_shared_contexts(_split_segments(segments, ceil(width).cast("int")))
        )
    positions = _split_segments(segments, lit(1))

    longer = positions.filter("is_longer").select(
        "context", struct("id", "wanted").alias("other")
    )
    is_pair = (col("id") != col("other.id")) & (col("wanted") | col("other.wanted"))
    matches = positions.join(longer, "context").filter(is_pair)
    pairs = matches.select(
        least("id", "other.id").alias("a"), greatest("id", "other.id").alias("b")
    ).distinct()
    return _verify_candidate_pairs(staged(pairs), texts, group)


def swap_pairs(
    texts: DataFrame, group: Sequence[str] = (), wanted: Column | None = None
) -> DataFrame:
    """Like :func:`one_edit_pairs`, but for texts that differ by a transposition of two adjacent code points.

    A transposition produces an anagram, so variants are generated only for texts with an anagram in their group.
    """
    anagram_key = xxhash64(*group, sort_array(split("text", ""))).alias("letters")
    wanted = lit(True) if wanted is None else wanted
    texts = staged(
        texts.select("id", "text", *group, anagram_key, wanted.alias("wanted"))
    )
    anagram_groups = texts.groupBy("letters").agg(
        ((count("*") > 1) & bool_or("wanted")).alias("can_pair")
    )
    anagrams = texts.join(
        staged(anagram_groups.filter("can_pair")), "letters", "left_semi"
    )

    position = col("at")
    transposed = overlay("text", reverse(substr("text", position, lit(2))), position)
    variants = anagrams.filter("wanted").withColumn(
        "at", explode(sequence(lit(1), length("text") - 1))
    )
    variants = variants.select(
        col("id").alias("other"), transposed.alias("text"), *group
    )
    matches = anagrams.join(variants, ["text", *group]).filter(
        col("id") != col("other")
    )
    return matches.select(
        least("id", "other").alias("a"), greatest("id", "other").alias("b")
    ).distinct()


def _split_segments(segments: DataFrame, width: Column) -> DataFrame:
    """Split segments into subsegments of ``width``, hashing the text around each into its context."""
    size, start = col("size"), col("start")
    suffix_length = greatest(size - start - width, lit(0))
    return segments.withColumn(
        "start", explode(sequence(lit(0), size - 1, width))
    ).select(
        "id",
        "is_longer",
        "wanted",
        xxhash64(
            "context", start, left("piece", start), right("piece", suffix_length)
        ).alias("context"),
        (size - start - suffix_length).alias("size"),
        substr("piece", start + 1, length("piece") - start - suffix_length).alias(
            "piece"
        ),
    )


def _filter_shared_contexts(segments: DataFrame) -> DataFrame:
    can_pair = (count("*") > 1) & bool_or("is_longer") & bool_or("wanted")
    contexts = (
        segments.groupBy("context").agg(can_pair.alias("can_pair")).filter("can_pair")
    )
    return segments.join(staged(contexts.select("context")), "context", "left_semi")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, group: Sequence[str]
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select(
                col("id").alias(side), struct("text", *group).alias(f"{side}_row")
            ),
            side,
        )
    for column in group:
        pairs = pairs.filter(col("a_row")[column].eqNullSafe(col("b_row")[column]))
    return pairs.filter(levenshtein("a_row.text", "b_row.text", 1) == 1).select(
        "a", "b"
    )
