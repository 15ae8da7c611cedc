"""Exact Jaccard similarity join of documents on their word shingles, using parity sketches.

Text is split on ASCII whitespace, and A to Z are lowercased. Two documents match if their shingle sets have a
similarity of at least ``min_percent``. See ``parity_sketch`` for why such sets share a join key. There are no false
negatives, and every candidate pair is verified on the full sets of 64-bit shingle hashes.

To keep large groups cheap, identical sets are deduplicated before the join. A document joins on its rarest keys only,
so a common passage pairs just the documents that consist mostly of it. For near-duplicate clusters, ``components``
first compares each document with the most representative one for each key, then skips pairs already connected.

A text without words has an empty set and matches nothing. Rows with the same id are compared separately, but form one
graph node. Rows without an id are excluded. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from hirelake.llm import parity_sketch
from hirelake.llm.arrays import lengths_to_offsets, to_list_array
from hirelake.llm.blocks import (
    FrequencyLookup,
    partition_into_blocks,
    with_key_frequencies,
)
from hirelake.llm.parity_sketch import SCREEN_WORDS, Segments, HashSets
from hirelake.llm.texts import TextBuffer, text_chunk_slices
from hirelake.operators.components import connected_components
from hirelake.operators.keys import join_aggregated
from hirelake.scratch import settled

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_BYTES = 4 << 20

# Documents per salt bucket of a join key. Limits how many a task holds in memory while comparing others with them.
CELL_SIZE = 256

_BYTES_PER_BATCH = 1 << 19
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, oddness double, "
    "keys array<long>, screen array<long>, shingles array<long>"
)


@dataclass(frozen=True)
class SketchedCorpus:
    """Document sketches for the similarity join. Keys and shingles are stored only for documents that could match."""

    _rows: DataFrame
    _distinct: DataFrame
    _min_percent: int
    _cell_size: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
        block_bytes: int = BLOCK_BYTES,
        cell_size: int = CELL_SIZE,
    ) -> SketchedCorpus:
        """Sketch every ``(doc_id, text)`` row. ``block_bytes`` and ``cell_size`` affect performance only."""
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
        sketches = settled(
            _sketch_documents(docs, shingle_words, min_percent, block_bytes)
        )
        by_fingerprint = sketches.filter(col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        sketch_aggs = [
            first(name).alias(name)
            for name in ("n_shingles", "oddness", "keys", "screen")
        ]
        return cls(
            sketches,
            settled(by_fingerprint.agg(F.min("doc_id").alias("node"), *sketch_aggs)),
            min_percent,
            cell_size,
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, class_id)`` per row. ``class_id`` is the smallest id with the same set."""
        rows = self._rows.select("doc_id", "n_shingles", "fingerprint")
        singletons = rows.filter(col("fingerprint").isNull()).withColumn(
            "node", col("doc_id")
        )
        labelled = rows.join(
            self._distinct.select("fingerprint", "node"), "fingerprint"
        ).unionByName(singletons)
        return labelled.select("doc_id", "n_shingles", col("node").alias("class_id"))

    def links(self) -> DataFrame:
        """Return ``(a, b, similarity)`` for every matching pair of classes, with ``a < b``."""
        return self._verified(
            self._candidates(self._distinct.withColumn("component", col("node")))
        )

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` per row, using the smallest id in each connected component."""
        seed_edges = settled(
            self._verified(self._pairs_with_typical()).select("a", "b")
        )
        seed_components = self._distinct.join(
            connected_components(seed_edges), "node", "left"
        )
        remaining_edges = self._verified(
            self._candidates(
                seed_components.withColumn("component", coalesce("component", "node"))
            )
        )
        duplicate_edges = (
            self.classes()
            .select(col("class_id").alias("a"), col("doc_id").alias("b"))
            .filter("a != b")
        )
        labels = connected_components(
            settled(remaining_edges.select("a", "b"))
            .union(seed_edges)
            .union(duplicate_edges)
        )
        rows = self._rows.select("doc_id", "n_shingles").join(
            labels, col("doc_id") == col("node"), "left"
        )
        return rows.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )

    def _pairs_with_typical(self) -> DataFrame:
        """Pair each set with its keys' representatives (lowest ``oddness``), giving at most one pair per posting."""
        postings = self._distinct.select(
            "node", "oddness", explode("keys").alias("key")
        )
        representatives = postings.groupBy("key").agg(
            min_by("node", "oddness").alias("other"), count("*").alias("size")
        )
        return _distinct_pairs(
            join_aggregated(
                postings.drop("oddness"), representatives.filter("size > 1"), ["key"]
            )
        )

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return pairs from different components that share a key and pass the parity bitmap prefilter."""
        postings = settled(sets.select("fingerprint", "component", "oddness", "keys"))
        postings = postings.select(
            "fingerprint", "component", "oddness", explode("keys").alias("key")
        )
        key_stats = postings.groupBy("key").agg(
            (F.min("component") < F.max("component")).alias("is_mixed"),
            min_by("component", "oddness").alias("main"),
            ceil(count("*") / self._cell_size).alias("cells"),
        )
        mixed_postings = postings.join(settled(key_stats.filter("is_mixed")), "key")
        # Pairs within a key's main component need no comparison, so at least one side must come from outside it.
        key_info = struct(
            "key", "cells", (col("component") != col("main")).alias("is_outsider")
        )
        keys_per_set = mixed_postings.groupBy("fingerprint", "component").agg(
            collect_list(key_info).alias("roles")
        )
        members = settled(
            keys_per_set.join(self._distinct.drop("keys", "oddness"), "fingerprint")
        )
        # Bounds and null checks on every bitmap word make the generated join code too large for the JVM to compile.
        # One non-nullable column per word avoids both checks.
        bitmap_cols = {
            f"screen_{word}": coalesce(get("screen", word), lit(0))
            for word in range(SCREEN_WORDS)
        }
        compare_cols = ["node", "component", "n_shingles", *bitmap_cols]
        members = members.withColumns(bitmap_cols).select(
            *compare_cols, inline("roles")
        )

        salted = members.withColumn("cell", pmod(xxhash64("node"), col("cells")))
        all_salts = explode(sequence(lit(0), col("cells") - 1)).alias("cell")
        probe_cols = [col(name).alias(f"visitor_{name}") for name in compare_cols]
        pairs = (
            members.filter("is_outsider")
            .select("key", all_salts, *probe_cols)
            .join(salted, ["key", "cell"])
        )
        is_canonical = ~col("is_outsider") | (col("visitor_node") < col("node"))
        hamming_distance = sum(
            bit_count(col(word).bitwiseXOR(col(f"visitor_{word}")))
            for word in bitmap_cols
        )
        size = col("n_shingles")
        probe_size = col("visitor_n_shingles")
        passes_prefilter = self._allows(
            greatest(F.abs(size - probe_size), hamming_distance), size + probe_size
        )
        candidates = pairs.filter(
            is_canonical
            & (col("component") != col("visitor_component"))
            & passes_prefilter
        )
        return _distinct_pairs(candidates.withColumn("other", col("visitor_node")))

    def _allows(self, difference: Column, total_size: Column) -> Column:
        """Check whether two sets meet the similarity threshold, given the size of their symmetric difference."""
        return (100 + self._min_percent) * difference <= (
            100 - self._min_percent
        ) * total_size

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._rows.filter(col("fingerprint").isNotNull())
        sides = [
            sets.select(col("doc_id").alias(side), col("shingles").alias(f"{side}_set"))
            for side in "ab"
        ]
        joined = settled(pairs).join(sides[1], "b").join(sides[0], "a")
        total_size = F.size("a_set").cast("long") + F.size("b_set")
        pair_sizes = joined.select(
            "a",
            "b",
            total_size.alias("total"),
            F.size(array_intersect("a_set", "b_set")).alias("common"),
        )
        total_size = col("total")
        overlap = col("common").cast("long")
        matches = pair_sizes.filter(self._allows(total_size - 2 * overlap, total_size))
        return matches.select(
            "a", "b", (overlap / (total_size - overlap)).alias("similarity")
        )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Rows without an id are also kept.

    If several rows have that id, keep the one whose text sorts first.
    """
    id_stats = components.groupBy("doc_id").agg(
        count("*").alias("rows"), F.min("component_id").alias("first")
    )
    is_first = col("doc_id") == col("first")
    duplicate_ids = settled(
        id_stats.filter(~is_first | (col("rows") > 1)).select(
            "doc_id", is_first.alias("is_first")
        )
    )
    deduped = docs.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    if not (tied_ids := duplicate_ids.filter("is_first").select("doc_id")).isEmpty():
        by_id = docs.join(tied_ids, "doc_id", "left_semi").groupBy("doc_id")
        deduped = deduped.unionByName(
            by_id.agg(min_by(struct("*"), struct("text")).alias("row")).select("row.*")
        )
    return deduped.select(*(f"`{name}`" for name in docs.columns))


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other").alias("a"),
        greatest("node", "other").alias("b"),
    ]
    return pairs.filter(col("node") != col("other")).select(*endpoints).distinct()


def _sketch_documents(
    docs: DataFrame, shingle_words: int, min_percent: int, block_bytes: int
) -> DataFrame:
    def compute_sketches(block: pa.Table) -> list[tuple[slice, HashSets, Segments]]:
        slices = text_chunk_slices(block["text"], _BYTES_PER_BATCH)
        chunks = (
            (
                rows,
                parity_sketch.shingle_sets(
                    TextBuffer(block["text"][rows]), shingle_words
                ),
            )
            for rows in slices
        )
        return [
            (rows, sets, parity_sketch.segment_keys(sets, min_percent))
            for rows, sets in chunks
        ]

    def extract_keys(block: pa.Table) -> np.ndarray:
        return np.concatenate(
            [segments.keys for _, _, segments in compute_sketches(block)]
        )

    def build_block_table(
        block: pa.Table, lookup_frequency: FrequencyLookup
    ) -> pa.Table:
        chunks = compute_sketches(block)
        chunk_keys = [segments.keys for _, _, segments in chunks]
        counts = np.split(
            lookup_frequency(np.concatenate(chunk_keys)),
            np.cumsum(list(map(len, chunk_keys)))[:-1],
        )
        return pa.concat_tables(
            _build_sketch_table(
                block["doc_id"][rows], sets, segments, frequencies, min_percent
            )
            for (rows, sets, segments), frequencies in zip(chunks, counts)
        )

    return with_key_frequencies(
        partition_into_blocks(docs, block_bytes, xxhash64("doc_id", "text")),
        extract_keys,
        build_block_table,
        _SKETCH_SCHEMA,
    )


def _build_sketch_table(
    doc_ids: pa.ChunkedArray,
    sets: HashSets,
    segments: Segments,
    frequencies: np.ndarray,
    min_percent: int,
) -> pa.Table:
    """Build a ``_SKETCH_SCHEMA`` table. ``oddness`` approximates the fraction of a set's keys that are unique to it."""
    n_docs = len(sets.sizes)
    selected = parity_sketch.rarest_keys(
        segments, frequencies, parity_sketch.max_difference(sets.sizes, min_percent)
    )
    doc_idx = np.repeat(segments.owners, segments.counts)
    key_counts = np.bincount(doc_idx[selected], minlength=n_docs)
    has_keys = key_counts > 0
    candidate_sets = HashSets(
        sets.sizes[has_keys], sets.members[np.repeat(has_keys, sets.sizes)]
    )
    offsets = lengths_to_offsets(sets.sizes)
    fingerprints = [
        (
            hashlib.blake2b(sets.members[start:end], digest_size=16).digest()
            if is_candidate
            else None
        )
        for is_candidate, start, end in zip(
            has_keys.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()
        )
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sets.sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "oddness": np.bincount(doc_idx, 1 / frequencies, n_docs)
            / np.bincount(doc_idx, minlength=n_docs).clip(1),
            "keys": to_list_array(key_counts, segments.keys[selected].view(np.int64)),
            "screen": to_list_array(
                has_keys * SCREEN_WORDS,
                parity_sketch.parity_bitmaps(candidate_sets).view(np.int64),
            ),
            "shingles": to_list_array(
                has_keys * sets.sizes, candidate_sets.members.view(np.int64)
            ),
        }
    )
