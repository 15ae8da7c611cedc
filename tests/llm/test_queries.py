"""Test that queries match their SQL specs and that each pipeline stage processes the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hirelake.llm import queries
from hirelake.scratch import staged
from hirelake.sql_specs import load_sql_spec
from tests.llm.corpus import (
    FULL_DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_archives,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_sql_spec(spark, sample, query):
    expected_columns, expected_rows = run_corpus_sql(
        sample, load_sql_spec(query.__name__)
    )
    result = query(spark, sample)
    assert result.columns == expected_columns
    assert_same_rows(collect_tuples(result), expected_rows)


def test_sample_mix_matches_recipe_weights(spark, data_dir):
    tokens_by_domain = dict(
        collect_tuples(
            queries.mixed_documents(spark, str(data_dir / "sf0.1"))
            .groupBy("domain")
            .sum("n_tokens")
        )
    )
    for domain, count in tokens_by_domain.items():
        assert count / sum(tokens_by_domain.values()) == pytest.approx(
            queries.RECIPE.weights[(domain,)], abs=0.01
        )


def write_corpus(spark, corpus_dir, **tables):
    schemas = {
        "documents": FULL_DOCUMENT_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = random_text(rng, 20)
    duplicate_text = random_text(rng, 200)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 60) for _ in range(150))])
    )
    # "glorp" is a synthetic toxic term. The first of the three near-duplicates is toxic, so the second must be kept.
    toxic_texts = {
        200 + n: f"{random_text(rng, 30)} glorp {random_text(rng, 30)}"
        for n in range(20)
    } | {300: f"{duplicate_text} you glorp"}
    texts |= toxic_texts | {
        301: duplicate_text,
        302: f"{duplicate_text} more",
        400: f"{random_text(rng, 50)} {benchmark_text}",
        None: random_text(rng, 9),
    }
    rows = [
        (*document, rng.choice(["en", None]), rng.choice(["src1", None]), None)
        for document in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in texts]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[20]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = with_clashing_columns(
        queries.read_table(spark, corpus_dir, "documents"),
        "score",
        "epoch",
        "block",
        "path",
    )
    input_columns, counts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, corpus_dir))
        assert docs.columns == input_columns
        counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs.select("doc_id")))
        )
    assert texts.keys() - counts_by_stage[0].keys() == toxic_texts.keys()
    assert counts_by_stage[0] - counts_by_stage[1] == {
        302: 1,
        20: 1,
    } and counts_by_stage[1] - counts_by_stage[2] == {400: 1}
    assert (
        counts_by_stage[3].keys() < counts_by_stage[2].keys()
        and max(counts_by_stage[3].values()) == 2
    )

    sequences = collect_tuples(
        corpus_pipeline.packed(spark, docs, corpus_dir).select("doc_ids", "doc_offsets")
    )
    packed_counts = Counter(
        doc_id for row in sequences for doc_id, offset in zip(*row) if offset == 0
    )
    assert packed_counts == {
        -1 if doc_id is None else doc_id: count
        for doc_id, count in counts_by_stage[3].items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
    )
