"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names. Empty
input produces empty output, and null text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from cohortcast.llm.decontamination import find_benchmark_overlap
from cohortcast.llm.jaccard_join import drop_near_duplicates
from cohortcast.llm.line_dedup import drop_boilerplate_lines
from cohortcast.llm.quality_classifier import QualityClassifier
from cohortcast.llm.queries import (
    MIN_QUALITY,
    packing_layout,
    read_documents,
    read_table,
    read_training_labels,
)
from cohortcast.llm.workspace import Workspace, stage_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop low-scoring ones. Without labels, keep all."""
    model = QualityClassifier.fit(docs, read_training_labels(spark, sf_dir, "quality"))
    return (
        model.score(_wrap_documents(docs))
        .filter(col("score") >= MIN_QUALITY)
        .select("document.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across a source's documents and recompute ``n_chars``. No documents are dropped."""
    cleaned = drop_boilerplate_lines(docs, count_column=None)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Null IDs are dropped and repeated IDs are deduplicated."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    overlap_df = find_benchmark_overlap(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter(size("hit_spans") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return packing_layout(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir), replacing=docs)
        return stage_result(final_stage(spark, docs, sf_dir), final_name)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct, so operators can't overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))
