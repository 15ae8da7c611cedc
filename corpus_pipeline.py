"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except packing preserve the input schema.
Missing text or a missing id does not mark a document as toxic or duplicate; it is processed like any other.
Mixing may sample a document more than once, in which case every copy is packed. Empty input produces no sequences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.decontamination import find_hits, remove_documents
from hirelake.llm.mixing import apply_mix, plan_mix
from hirelake.llm.near_duplicates import SketchedCorpus, drop_near_duplicates
from hirelake.llm.queries import RECIPE, pack_documents, read_table, toxicity_model
from hirelake.llm.tokenizer import Tokenizer, token_count
from hirelake.llm.toxicity import drop_toxic
from hirelake.scratch import materialize_and_clean_up


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SketchedCorpus.of(docs).components())


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words match passages in the ``benchmark`` table."""
    return remove_documents(
        docs, find_hits(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the recipe's weights, returning one row per sampled copy."""
    return apply_mix(
        docs,
        plan_mix(docs, token_count("text", Tokenizer()), RECIPE),
        RECIPE,
        epoch_column=None,
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_and_clean_up(partial(stage, spark, df, sf_dir))
    return df
