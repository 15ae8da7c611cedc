"""Helpers for building and querying small synthetic corpora."""

import random
from pathlib import Path

import duckdb

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
FULL_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "ÀÉÎ Straße İstanbul ΣΟΦΟΣ 漢字 🙂 a b   c\u0085 d",
    "nul\x00byte <|endoftext|> it's  two  spaces \n\n  end ",
    "x" * 30_000,
    "ab " * 9_000,
]

_SYLLABLES = "ba ke li mo nu pra sti tor ven zel é ñu".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(
        partitions
    )


def with_clashing_columns(docs, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def optimized_plan(df):
    """Return a DataFrame's optimized logical plan as a string, with one line per operator."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def run_corpus_sql(location, sql):
    """Run a DuckDB query against the corpus tables at ``location`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(location, table)}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()
