"""Predefined jobs that run the corpus operators on a folder of ``documents``, ``labels`` and ``benchmark`` tables.

Each job processes every document and returns counts and digests that are small enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cohortcast.llm.decontamination import find_benchmark_overlap
from cohortcast.llm.jaccard_join import jaccard_components
from cohortcast.llm.line_dedup import drop_boilerplate_lines
from cohortcast.llm.packing import pack_chunks, tokenize_and_chunk
from cohortcast.llm.quality_classifier import QualityClassifier
from cohortcast.llm.quality_rules import apply_quality_rules
from cohortcast.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from cohortcast.llm.substring_dedup import remove_repeated_substrings
from cohortcast.llm.token_files import read_token_store, write_token_store
from cohortcast.llm.tokenization import get_tokenizer_path
from cohortcast.llm.toxicity import ToxicityModel
from cohortcast.sources import files
from cohortcast.sources.scratch import new_scratch_path

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has fewer partitions than cores."""
    docs = read_table(spark, folder, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding held-out documents."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_components(
        read_documents(spark, folder), shingle_words=3, threshold=0.9
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it reaches ``MIN_QUALITY``."""
    docs = read_documents(spark, folder)
    model = QualityClassifier.fit(docs, read_training_labels(spark, folder, "quality"))
    return _predictions(model.score(docs), MIN_QUALITY)


def secret_findings(
    spark: SparkSession, folder: str, ledger_folder: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a digest for the three base rules.

    Pass the ``ledger_folder`` of a previous run to scan incrementally.
    """
    ledger = BlobLedger(spark, ledger_folder or new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["stop"]),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, folder), ledger).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    overlaps = find_benchmark_overlap(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that recur across documents from the same source."""
    return drop_boilerplate_lines(
        read_documents(spark, folder).select("doc_id", "source", "text")
    )


def packing_layout(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each chunk's position, replacing its ids with a checksum."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_folder), end_id=1
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the ``documents`` table into 4,096-token sequences and return each chunk's position."""
    return packing_layout(read_documents(spark, folder), tokenizer_folder)


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    tokenizer_folder: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write all documents to a token ``store``, then read it back and return each document's offset and checksum."""
    store = store or new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_folder)
    write_token_store(
        read_table(spark, folder, "documents"), store, tokenizer_path, end_id=0
    )
    return read_token_store(spark, store).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it and its source pass the quality rules."""
    return apply_quality_rules(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_accepted",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it reaches ``MIN_TOXICITY``."""
    docs = read_documents(spark, folder)
    model = ToxicityModel.fit(docs, read_training_labels(spark, folder, "toxic"))
    return _predictions(model.score(docs), MIN_TOXICITY)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return removal counts and a digest of each remaining text."""
    return remove_repeated_substrings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
