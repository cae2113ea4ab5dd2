"""Toxicity scoring that is robust to obfuscated spelling: texts are deobfuscated before they are scored.

A few words can make a document of any length toxic. The model is therefore a logistic regression with non-negative
weights on *terms*, which are whole words and word prefixes. Only occurrences beyond those expected by chance in a
clean text of the same length count, so document length neither dilutes nor inflates the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, octet_length, struct, when

from cohortcast.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from cohortcast.llm.deobfuscation import Deobfuscator
from cohortcast.llm.documents import sample_labelled_docs, text_or_empty
from cohortcast.llm.network import sigmoid
from cohortcast.llm.shingles import ShingleSets
from cohortcast.llm.tasks import Columns, make_arrow_udf, map_batch_slices
from cohortcast.llm.words import NON_ALPHANUMERIC, split_words
from cohortcast.llm.workspace import Workspace

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2_000
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MIN_TOXIC_DOCUMENTS = 2
# A term must be about ten times as frequent per byte in toxic text, with a significant log-likelihood ratio.
_MIN_LOG_RATIO = 2.3
_MIN_SIGNIFICANCE = 10.0
# Cap a term's count per toxic document, so that one repetitive page can't make a word look toxic.
_MAX_TALLY = 10
_MAX_COUNT = 3
_CHANCE_MARGIN = 3.0
_DEDUP_SHINGLE_WORDS = 5
_FIT_STEPS = 400
_SHRINKAGE = 0.3


class TermCounts(NamedTuple):
    """A document-term matrix in COO format: text ``rows[i]`` contains term id ``terms[i]`` ``counts[i]`` times."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A character-level deobfuscator, plus the terms with their weights and ``rates`` per byte of clean text.

    The model takes about 4 MB, regardless of corpus size.
    """

    deobfuscator: Deobfuscator
    terms: pa.Array
    rates: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Fit the deobfuscator on all ``docs``, and the weights on at most ``max_training_rows`` of them.

        ``labels`` has ``doc_id`` and ``label``, which is 1 for a toxic document. Null labels and ids are ignored.
        Only the ``max_terms`` terms most associated with toxic documents can get a weight. If either class has no
        examples, every text is scored with the smoothed fraction of toxic examples, which is 0.5 with no examples.
        """
        deobfuscator = Deobfuscator.learn(docs)
        sample = deobfuscate_texts(
            sample_labelled_docs(docs, labels, max_training_rows), deobfuscator, "text"
        )
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            examples = workspace.stage(_deduplicate_examples(sample))
            metadata = (
                examples.select("doc_id", "label", octet_length("text"))
                .toArrow()
                .sort_by("doc_id")
            )
            doc_ids, targets, sizes = (column.to_numpy() for column in metadata.columns)
            toxic_bytes, clean_bytes = (
                int(sizes[targets == label].sum()) + 1 for label in (1, 0)
            )
            term_stats = _select_toxic_terms(
                examples, toxic_bytes / (toxic_bytes + clean_bytes), max_terms
            )
            terms = term_stats["term"].combine_chunks()
            rates = term_stats["clean"].to_numpy() / clean_bytes

            def extract_features(batch: pa.RecordBatch) -> Columns:
                excess = _compute_excess_counts(batch["text"], terms, rates)
                return batch["doc_id"].take(excess.rows), excess.terms, excess.counts

            features = map_batch_slices(
                examples, extract_features, "doc_id long, term long, count double"
            ).toArrow()
        features = features.sort_by([("doc_id", "ascending"), ("term", "ascending")])
        feature_doc_ids, term_ids, counts = (
            column.to_numpy() for column in features.columns
        )
        scales = np.log(term_stats["significance"].to_numpy())
        weights, bias = fit_weights(
            TermCounts(np.searchsorted(doc_ids, feature_doc_ids), term_ids, counts),
            targets,
            scales,
        )
        return cls(
            deobfuscator,
            terms.filter(weights > 0),
            rates[weights > 0],
            weights[weights > 0],
            bias,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        excess = _compute_excess_counts(
            _deobfuscate_batch(self.deobfuscator, texts), self.terms, self.rates
        )
        return sigmoid(
            self.bias
            + np.bincount(
                excess.rows, self.weights[excess.terms] * excess.counts, len(texts)
            )
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` to ``docs``: the probability that the document is toxic, based only on its full text.

        All rows and columns are preserved; an existing ``output_col`` is replaced. Null text is scored as empty.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: pa.array(model.value.probabilities(texts)),
            "double",
        )
        return docs.withColumn(output_col, score_udf(text_or_empty()))


def deobfuscate_texts(
    docs: DataFrame, deobfuscator: Deobfuscator, output_col: str = "restored"
) -> DataFrame:
    """Add ``output_col`` to ``docs``: the lowercased, deobfuscated text. Null text becomes an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    deobfuscate_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: _deobfuscate_batch(broadcast_model.value, texts),
        "string",
    )
    return docs.withColumn(output_col, deobfuscate_udf(text_or_empty()))


def fit_weights(
    features: TermCounts, labels: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a non-negative ridge logistic regression with projected Adam. Terms with larger scales are penalized less.

    Weights are shrunk towards their mean rather than zero. Otherwise a toxic term that only co-occurs with others
    in the training data would be redundant there, and would contribute nothing when it appears alone.
    """
    values = features.counts * scales[features.terms]
    parameters = np.append(
        np.zeros(len(scales)),
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)),
    )
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _FIT_STEPS + 1 if len(scales) else 0):
        errors = (
            sigmoid(
                parameters[-1]
                + np.bincount(
                    features.rows, weights[features.terms] * values, len(labels)
                )
            )
            - labels
        )
        deviations = weights - weights.sum() / (len(weights) + 1)
        weight_gradient = (
            np.bincount(features.terms, errors[features.rows] * values, len(scales))
            + _SHRINKAGE * deviations
        )
        gradient = np.append(weight_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            0.1
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights * scales, float(parameters[-1])


def _compute_excess_counts(
    texts: pa.Array, terms: pa.Array, rates: np.ndarray
) -> TermCounts:
    """Return the counts of ``terms`` in excess of what chance could explain, clipped to ``[0, _MAX_COUNT]``."""
    observed = _count_terms(texts, terms)[1]
    expected = rates[observed.terms] * pc.binary_length(texts).to_numpy()[observed.rows]
    excess = observed.counts - _CHANCE_MARGIN * (expected + np.sqrt(expected))
    return observed._replace(counts=np.clip(excess, 0, _MAX_COUNT))


def _deobfuscate_batch(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(
        deobfuscator.restore_all(
            [content.decode(errors="replace") for content in contents]
        ),
        pa.string(),
    )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, TermCounts]:
    """Count ``terms`` in each text, defaulting to all terms that occur. A trailing space marks a whole-word term."""
    words = split_words(texts, NON_ALPHANUMERIC, lower=False)
    word_terms = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    lengths = pc.utf8_length(word_terms).to_numpy()
    stem_word_ids = [np.flatnonzero(lengths > length) for length in _STEM_LENGTHS]
    stems = [
        pc.utf8_slice_codeunits(word_terms.take(ids), 0, length)
        for ids, length in zip(stem_word_ids, _STEM_LENGTHS)
    ]
    candidates = pa.concat_arrays([word_terms, *stems])
    word_ids = np.concatenate([np.arange(len(word_terms)), *stem_word_ids])
    terms = candidates.unique() if terms is None else terms
    term_ids = pc.index_in(candidates, terms).fill_null(-1).to_numpy()

    matches = np.flatnonzero(term_ids >= 0)
    matches = matches[np.argsort(word_ids[matches])]
    offsets = np.searchsorted(word_ids[matches], np.arange(len(word_terms) + 1))
    terms_per_word = np.diff(offsets)[words.ids]
    stride = len(terms) + 1
    flat_indices = (
        np.repeat(offsets_to_parent_indices(words.offsets) * stride, terms_per_word)
        + term_ids[matches][concat_ranges(offsets[words.ids], terms_per_word)]
    )
    flat_indices.sort()
    run_bounds = run_offsets(run_start_mask(flat_indices))
    return terms, TermCounts(
        *np.divmod(flat_indices[run_bounds[:-1]], stride), np.diff(run_bounds)
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash.

    Otherwise every word of a heavily duplicated toxic page would look toxic.
    """

    def add_fingerprints(batch: pa.RecordBatch) -> Columns:
        shingles = ShingleSets.of(batch["text"], _DEDUP_SHINGLE_WORDS)
        min_hashes = np.append(shingles.hashes.view(np.int64), 0)[
            shingles.offsets[:-1]
        ] * (shingles.sizes > 0)
        return batch["doc_id"], batch["label"], batch["text"], min_hashes

    fingerprinted = map_batch_slices(
        sample,
        add_fingerprints,
        "doc_id long, label int, text string, fingerprint long",
    )
    deduplicated = fingerprinted.groupBy("label", "fingerprint").agg(
        F.min(struct("doc_id", "text")).alias("first")
    )
    return deduplicated.select("first.*", "label")


def _select_toxic_terms(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> pa.Table:
    """Return ``term``, ``significance`` and the ``clean`` count of the terms most associated with toxic examples.

    ``toxic_fraction`` is the fraction of all bytes that are in toxic examples, and therefore the fraction of a
    neutral term's occurrences expected in them.
    """

    def compute_term_stats(batch: pa.RecordBatch) -> Columns:
        terms, observed = _count_terms(batch["text"])
        is_toxic = batch["label"].to_numpy()[observed.rows]
        metrics = (
            is_toxic,
            is_toxic * np.minimum(observed.counts, _MAX_TALLY),
            (1 - is_toxic) * observed.counts,
        )
        return terms, *(
            np.bincount(observed.terms, metric, len(terms)).astype(np.int64)
            for metric in metrics
        )

    count_cols = ("toxic_documents", "toxic", "clean")
    partial_stats = map_batch_slices(
        examples,
        compute_term_stats,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    toxic, clean = col("toxic"), col("clean")
    # Smooth with one pseudocount, split between toxic and clean in proportion to their bytes.
    log_ratio = log((toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1))
    significance = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0.0)
        for count, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    return (
        partial_stats.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("significance", significance)
        .filter(col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS)
        .filter(
            (log_ratio >= _MIN_LOG_RATIO) & (col("significance") >= _MIN_SIGNIFICANCE)
        )
        .orderBy(desc("significance"), "term")
        .limit(max_terms)
        .toArrow()
    )
