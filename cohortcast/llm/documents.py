"""Shared helpers for normalizing, deduplicating and sampling document and label tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def host_key() -> Column:
    """Return a 64-bit hash of ``source``. Rows with a null source share one key."""
    return xxhash64("source", col("source").isNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest text for each id.

    Texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    return (
        valid_docs.groupBy("doc_id")
        .agg(max_by(struct("*"), text_or_empty()).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated with :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels that aren't 0 or 1, or have no matching document, are
    ignored. Conflicting labels for a document resolve to 1.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
