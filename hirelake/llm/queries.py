"""Queries that run each operator with production settings on a full table at a given location.

The tables are ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``, each stored as ``<name>.parquet``. Queries that
write files take an empty folder as ``output``, defaulting to a temporary folder that is deleted when Spark exits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from hirelake.llm import decontamination, packing, toxicity, warc
from hirelake.llm.mixing import WILDCARD, Recipe, apply_mix, plan_mix
from hirelake.llm.near_duplicates import SketchedCorpus
from hirelake.llm.neighbours import GraphIndex
from hirelake.llm.pseudo_likelihood import fit_masked_model
from hirelake.llm.repeated_spans import remove_repeated_spans
from hirelake.llm.tokenizer import Tokenizer, token_count
from hirelake.scratch import settled, create_temp_folder
from hirelake.sources.storage import escape_glob

# Documents have no domain column, so the recipe derives it from the source.
RECIPE = Recipe(
    levels=(
        """CASE WHEN source IN ('src1', 'src2') THEN 'books'
                WHEN source IN ('src3', 'src4', 'src5', 'src6', 'src7') THEN 'news' ELSE 'web' END""",
        "lang",
        "source",
    ),
    weights={("web",): 0.6, ("news",): 0.25, ("books",): 0.15, (WILDCARD, "en"): 3},
    share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(escape_glob(f"{location}/{name}.parquet"))


def deduplicated_archives(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    folder = output or create_temp_folder(spark, "archives")
    pages = read_table(spark, location, "pages")
    warc.write_archives(
        pages.select("page_id", "url", col("html").alias("payload")), folder
    )
    records = warc.resolve_revisits(
        settled(warc.read_records(spark, folder, payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pseudo_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Train a masked language model on all documents and score each of them."""
    docs = read_table(spark, location, "documents")
    return fit_masked_model(docs).score(docs)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matched item ids."""
    docs = read_table(spark, location, "documents")
    report = decontamination.report(
        docs, decontamination.find_hits(docs, read_table(spark, location, "benchmark"))
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(item_ids, 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def repeated_span_removal(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and a digest of its remaining text."""
    return remove_repeated_spans(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return SketchedCorpus.of(read_table(spark, location, "documents")).components()


def mixed_documents(
    spark: SparkSession, location: str, recipe: Recipe = RECIPE
) -> DataFrame:
    """Sample documents according to the recipe, returning one row per document and epoch with its token count."""
    docs = read_table(spark, location, "documents")
    # Sampling only needs the text when the id is null.
    text = when(col("doc_id").isNull(), col("text")).alias("text")
    counts = settled(
        docs.select(
            "doc_id",
            "lang",
            "source",
            token_count("text", Tokenizer()).alias("n_tokens"),
            text,
        )
    )
    mixed = apply_mix(counts, plan_mix(counts, col("n_tokens"), recipe), recipe)
    return mixed.select(
        "doc_id",
        "epoch",
        recipe.path()[0].alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def nearest_neighbours(
    spark: SparkSession, location: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, location, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, location: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents whose labels are not held out."""
    docs = read_table(spark, location, "documents")
    labels = read_table(spark, location, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, location, "documents")
    score = toxicity_model(spark, location).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def pack_documents(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write documents as packed training sequences, then read the sequences back."""
    folder = output or create_temp_folder(docs.sparkSession, "packed")
    packing.write_packed(docs, folder, Tokenizer())
    return packing.read_packed(docs.sparkSession, folder)


def packed_sequences(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Pack the documents table into training sequences."""
    return pack_documents(read_table(spark, location, "documents"), output)
