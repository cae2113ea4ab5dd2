"""Small synthetic corpora and edge-case rows that every operator must handle."""

import os
import random

import duckdb

from cohortcast.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
_SYLLABLES = "ba de ki lo mu na pe ri so tu ve wa é ñu".split()


def make_words(seed, count):
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(make_words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "a\0b \U0001f600 Ünï code İ́ ΣΑΣ\r\n\r\nend\n",
    "x" * 3_000,
    "la " * 1_500,
    make_text("long", 30_000),
]


def make_documents(spark, texts, source="host"):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        "row key host line lines page positions start stop length count n score label blob origin bytes tile piece "
        "ids shard part n_words hit_spans kept failed n_shingles component_id document"
    ).split()
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names), "map(1, 2) AS `odd.name`"
    )


def collect_by_id(df):
    """Collect ``df`` into a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def run_corpus_sql(folder, sql):
    """Run ``sql`` in DuckDB against the corpus tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(
                os.path.join(folder, f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def load_texts(folder):
    return dict(
        run_corpus_sql(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1]
    )
