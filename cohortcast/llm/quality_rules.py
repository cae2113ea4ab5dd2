"""Rule-based quality filtering at both the document and the host level."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from cohortcast.llm.documents import host_key, text_or_empty
from cohortcast.llm.expressions import index_range, let
from cohortcast.llm.joins import BROADCAST_KEYS, skew_join
from cohortcast.llm.workspace import stage_result

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.6
    # Caps the prior strength, in documents, so that a large host's estimate is dominated by its own data.
    max_prior_documents: float = 200.0


class BetaPrior(NamedTuple):
    """Pseudo-counts of failing and passing documents added to every host."""

    failures: float
    passes: float


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(
        regexp_extract_all(text, lit(_WORD), 0),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``source``, the :func:`text_statistics` fields and the columns below for each input row.

    ``base_failed`` flags text that is too short or too repetitive, and ``failed`` flags text that violates any rule.
    ``host_failure_rate`` is the host's fraction of failed documents, shrunk towards the mean across hosts using
    :func:`fit_beta_prior`. ``host_accepted`` is true if that rate is within the threshold, and ``kept`` is true
    if the document passes and its host is accepted.

    Null text has no words and fails. Rows without a source are grouped as one host. Duplicate rows and rows with
    a null ``doc_id`` are all counted and returned. Other columns are ignored.
    """
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * col("n_dup_lines") > rules.max_duplicate_line_percent * col("n_lines"))
    )
    doc_stats = docs.select(
        "doc_id", "source", inline(array(text_statistics(text_or_empty())))
    )
    rule_results = stage_result(
        doc_stats.withColumns(
            {"base_failed": base_failed, "failed": failed, "host": host_key()}
        ),
        "rule-results",
    )
    hosts = rule_results.groupBy("host").agg(
        count("*").alias("n_docs"), count_if("failed").alias("n_failed")
    )
    hosts = stage_result(hosts, "host-failures")

    prior = fit_beta_prior(hosts, rules.max_prior_documents)
    rate = (col("n_failed") + prior.failures) / (
        col("n_docs") + prior.failures + prior.passes
    )
    host_results = hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_accepted": rate <= rules.max_host_failure_rate,
        }
    )
    return (
        skew_join(rule_results, host_results, ["host"], "n_docs", broadcast_keys)
        .withColumn("kept", ~col("failed") & col("host_accepted"))
        .drop("host", "n_docs", "n_failed")
    )


def fit_beta_prior(hosts: DataFrame, max_documents: float) -> BetaPrior:
    """Fit a beta prior to the failure rates of ``hosts`` (``n_docs``, ``n_failed``) by the method of moments.

    Hosts are weighted equally so that a very large one can't dominate the prior. Sampling variance is subtracted
    from the observed variance; a smaller excess gives a stronger prior, clamped to between 1 and ``max_documents``.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return BetaPrior(0.5, 0.5)
    excess_variance = variance - noise * mean * (1 - mean)
    strength = (
        mean * (1 - mean) * (1 - noise) / excess_variance - 1
        if excess_variance > 1e-12
        else max_documents
    )
    strength = min(max(strength, 1.0), max_documents)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integer hashes finds the few candidate duplicates, so only those need to be compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashed = transform(index_range(size(words) - _WINDOW + 1), pack_hash_and_start)
    candidates = _entries_with_duplicate_keys(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _entries_with_duplicate_keys(
        transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    covered = transform(
        repeated["start"],
        lambda start: array(*(start + offset for offset in range(_WINDOW))),
    )
    return size(array_distinct(flatten(covered)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. The key must be a prefix of the entry's sort order."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
