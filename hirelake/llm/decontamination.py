"""Detect and remove benchmark passages in training documents, using only built-in Spark functions.

A word is a run of digits, ASCII letters and non-ASCII characters; only A-Z are lowercased. A window is an n-gram of
``window`` consecutive words from a benchmark item, or the whole item if it is shorter but has words. Window hashes
are broadcast to avoid shuffling the corpus, and only the few candidate matches are built as strings and compared.
When window lengths vary, a prefix hash at each position determines which lengths to check there.

Null text has no words. Items with a null id still produce hits but are omitted from ``item_ids``. Document ids may
be null or duplicated, since each row is evaluated on its own text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hirelake.operators.keys import union_all
from hirelake.scratch import settled

WINDOW = 13
MIN_PERCENT = 5

# Maximum hashes per broadcast, about 150 MB as a hash table. Larger benchmarks require multiple corpus scans.
MAX_BROADCAST_HASHES = 2_000_000

# Non-alphanumeric ASCII characters, listed individually. Java's regex engine uses a lookup table for listed
# characters but tests ranges sequentially against every input character, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return one row per document with benchmark hits, for ``report``, ``remove_spans`` and ``remove_documents``.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``. A word is a hit if any
    matching window covers it. A document is contaminated if at least ``min_percent`` percent of its words are hits.
    """
    windows = settled(_benchmark_windows(benchmark, window))
    counts_by_length = dict(windows.groupBy("length").count().collect())
    n_scans = sum(counts_by_length.values()) // broadcast_hashes + 1
    min_length = min(counts_by_length, default=window)
    max_length = max(counts_by_length, default=window)

    shards = (
        windows.filter(pmod("hash", lit(n_scans)) == scan) for scan in range(n_scans)
    )
    candidate_dfs = (
        _windows_with_known_hashes(docs, shard, min_length, max_length)
        for shard in shards
    )
    match_range = struct("start", "length").alias("place")
    n_words = size("words").cast("long").alias("n_words")
    candidates = union_all(
        df.select("document", n_words, match_range, _phrase_join_key())
        for df in candidate_dfs
    )
    verified = candidates.join(windows.select("phrase", "item_id"), "phrase")

    hits = verified.groupBy("document", "n_words").agg(
        _covered_word_indices(collect_set("place")).alias("covered"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    n_hit = size("covered").cast("long")
    contaminated = (100 * n_hit >= min_percent * col("n_words")).alias("contaminated")
    spans = _indices_to_spans(col("covered")).alias("spans")
    return settled(
        hits.select("document", n_hit.alias("n_hit"), "item_ids", spans, contaminated)
    )


def report(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for every row of ``docs``.

    ``spans`` holds the maximal runs of matched words as zero-based, half-open ``[start, end)`` ranges.
    """
    n_words = coalesce(array_size(_split_words("text")), lit(0)).cast("long")
    word_counts = docs.select(
        "doc_id", n_words.alias("n_words"), _document_key(docs).alias("document")
    )
    defaults = {
        "n_hit": lit(0),
        "item_ids": array(),
        "spans": array(),
        "contaminated": lit(False),
    }
    hit_cols = [
        coalesce(name, default).alias(name) for name, default in defaults.items()
    ]
    return word_counts.join(hits, "document", "left").select(
        "doc_id", "n_words", *hit_cols
    )


def remove_documents(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Drop contaminated rows from ``docs``, preserving all columns."""
    contaminated = hits.filter("contaminated").select("document")
    return docs.join(
        contaminated, _document_key(docs) == contaminated["document"], "left_anti"
    )


def remove_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and columns."""
    spans, text = hits["spans"], docs["text"]

    def drop_matched_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    # Transform a single-element array so the text is split once rather than once per span.
    clean_words = transform(
        array(regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)),
        drop_matched_words,
    )[0]
    remaining_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(clean_words, "")
    )
    clean_text = when(spans.isNull(), text).otherwise(remaining_text).alias("text")
    joined = docs.join(hits, _document_key(docs) == hits["document"], "left")
    return joined.select(
        *(clean_text if name == "text" else docs[f"`{name}`"] for name in docs.columns)
    )


def _document_key(docs: DataFrame) -> Column:
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash"))


def _split_words(text: str) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _lowercase_words(text: str) -> Column:
    return transform(_split_words(text), _lower_ascii)


def _lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate`` but also changes non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Add ``word_hashes`` so that overlapping windows hash integers instead of rehashing each word."""
    return df.withColumn("word_hashes", transform("words", lambda word: xxhash64(word)))


def _window_hash(max_length: int) -> Column:
    """Hash ``length`` words from ``start``. Spark's hash skips nulls, so padding to ``max_length`` has no effect."""
    start, length = col("start"), col("length")
    return xxhash64(
        *(
            when(length > offset, get("word_hashes", start + offset))
            for offset in range(max_length)
        )
    )


def _phrase_join_key() -> Column:
    """Return the window's text as a non-nullable join key.

    Spark would null-check a nullable key before the hash lookup, which would build the string for every window.
    """
    return concat_ws(" ", F.slice("words", col("start") + 1, col("length"))).alias(
        "phrase"
    )


def _starts() -> Column:
    last_start = size("words") - col("length")
    return explode(
        when((last_start >= 0) & (col("length") > 0), sequence(lit(0), last_start))
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = _with_word_hashes(
        benchmark.select("item_id", _lowercase_words("text").alias("words"))
    )
    windows = items.withColumn("length", least(size("words"), lit(window))).withColumn(
        "start", _starts()
    )
    return windows.select(
        "item_id", "length", _window_hash(window).alias("hash"), _phrase_join_key()
    ).distinct()


def _windows_with_known_hashes(
    docs: DataFrame, known: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Return one row per window whose hash is in ``known``. Spark's generated code passes the arrays by reference."""
    df = _with_word_hashes(
        docs.select(
            _document_key(docs).alias("document"),
            _lowercase_words("text").alias("words"),
        )
    )
    windows = df.withColumn("length", lit(min_length)).withColumn("start", _starts())
    windows = windows.withColumn("hash", _window_hash(min_length))
    if min_length < max_length:
        windows = windows.drop("length").join(
            broadcast(_prefix_hashes(known, min_length)), "hash"
        )
        in_bounds = col("start") + col("length") <= size("words")
        windows = windows.filter(in_bounds).withColumn("hash", _window_hash(max_length))
    return windows.join(broadcast(known.select("hash").distinct()), "hash", "left_semi")


def _prefix_hashes(windows: DataFrame, words: int) -> DataFrame:
    """Return the ``hash`` of the first ``words`` words and the full ``length``, at most once per distinct window."""
    df = _with_word_hashes(
        windows.select(
            "length", lit(0).alias("start"), _lowercase_words("phrase").alias("words")
        )
    )
    return df.select(_window_hash(words).alias("hash"), "length").distinct()


def _covered_word_indices(matches: Column) -> Column:
    """Return the sorted, distinct indices of the words covered by any matching window."""
    ranges = transform(
        matches,
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    return sort_array(array_distinct(flatten(ranges)))


def _indices_to_spans(indices: Column) -> Column:
    run_starts = F.filter(
        indices, lambda word_idx, i: ~get(indices, i - 1).eqNullSafe(word_idx - 1)
    )
    run_ends = F.filter(
        indices, lambda word_idx, i: ~get(indices, i + 1).eqNullSafe(word_idx + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
