"""Incremental secret scanning across all file versions, deduplicated by content.

A text is identified by its SHA-256 (its *blob*), and a rule by a digest of its definition (its *version*). A ledger
records which rule versions have been applied to each blob, and their findings. A run scans only the pairs missing
from the ledger, so new file versions are scanned only if their content is new, and changing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cohortcast.functions.names import named
from cohortcast.llm.documents import text_or_empty
from cohortcast.llm.expressions import let
from cohortcast.llm.joins import shuffle_hash_join
from cohortcast.llm.workspace import Workspace, stage_result
from cohortcast.session import create_local_df
from cohortcast.sources import files


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must never produce an empty match. A match is reported only if its capture ``group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, stop: bigint>>"
_MATCHES_TYPE = "array<struct<rule: string, gap: int, length: int, counts: boolean>>"


class BlobLedger:
    """An append-only scan log of each ``blob``, the ``rules`` applied to it and their ``findings``.

    It stores offsets, never the secrets themselves. Each run writes a new folder and only committed folders are
    read, so the (blob, rule) pairs of a failed run are scanned again.
    """

    SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        """Return one row per blob and committed run that scanned it."""
        run_paths = [
            files.join(self._folder, name)
            for name in files.children(self._spark, self._folder)
        ]
        committed_paths = [
            path for path in run_paths if files.is_committed(self._spark, path)
        ]
        if not committed_paths:
            return create_local_df(self._spark, [], self.SCHEMA)
        return self._spark.read.schema(self.SCHEMA).parquet(*committed_paths)

    def by_blob(self) -> DataFrame:
        """Merge the rules and findings of all runs into one row per blob. Concurrent runs may leave duplicates."""
        merged = (
            flatten(collect_list(name)).alias(name) for name in ("rules", "findings")
        )
        return self.entries().groupBy("blob").agg(*merged)

    def append(self, entries: DataFrame) -> None:
        entries.write.parquet(files.join(self._folder, f"run-{uuid.uuid4().hex}"))


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan ``versions`` and return each row's ``path_cols``, hex-encoded ``blob`` and ``findings``.

    ``path_cols`` are the columns that identify a file version, such as repository, file and commit. A finding is
    ``(kind, start, stop)``, a zero-based, half-open range of code points. Findings are sorted by start, then by
    rule order. Findings of rules no longer in ``rules`` stay in the ledger but aren't reported.

    Null text is treated as the empty blob and has no findings. Every row is returned, including duplicates and
    rows with null paths. Other columns are ignored.
    """
    blob = unhex(sha2(text_or_empty(), 256)).alias("blob")
    path_struct = struct(*(named(name).alias(name) for name in path_cols))
    blob_index = stage_result(
        versions.select(path_struct.alias("path"), blob), "blob-index"
    )

    # Read each blob from only one of its paths, so a heavily duplicated file doesn't become a hot key.
    blobs = blob_index.groupBy("blob").agg(F.min(xxhash64("path")).alias("origin"))
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    pending_rules = coalesce(array_except(rule_versions, "rules"), rule_versions).alias(
        "rules"
    )
    pending = (
        blobs.join(ledger.by_blob(), "blob", "left")
        .select("blob", "origin", pending_rules)
        .filter("size(rules) > 0")
    )
    with Workspace(versions.sparkSession, "secrets") as workspace:
        pending = workspace.stage(pending)
        if not pending.isEmpty():
            texts = versions.select(
                blob,
                xxhash64(path_struct).alias("origin"),
                text_or_empty().alias("text"),
            )
            ledger.append(
                _scan(shuffle_hash_join(texts, pending, ["blob", "origin"]), rules)
            )

    blob_findings = ledger.by_blob().select(
        "blob", _format_findings(col("findings"), rules).alias("findings")
    )
    # With both join sides materialized, AQE can split skewed partitions when one blob has very many paths.
    blob_findings = stage_result(blob_findings.filter("size(findings) > 0"), "findings")
    findings = coalesce(
        "findings", array().cast(blob_findings.schema["findings"].dataType)
    )
    return blob_index.join(blob_findings, "blob", "left").select(
        "path.*", lower(F.hex("blob")).alias("blob"), findings.alias("findings")
    )


def _scan(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan rows of ``blob``, ``text`` and ``rules`` (the pending rule versions) and return ledger entries."""
    per_rule = [
        when(array_contains("rules", rule.version), _match_offsets(col("text"), rule))
        for rule in rules
    ]
    matches = flatten(array_compact(array(*per_rule))).cast(_MATCHES_TYPE)
    match_rows = pending.select(
        "blob", "rules", posexplode_outer(matches).alias("number", "match")
    )
    # Deduplicate matches, since input rows with the same path and text were each scanned.
    match_rows = match_rows.select("blob", "rules", "number", "match.*").distinct()

    stop = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    spans = match_rows.repartition("blob").withColumn("stop", stop)
    finding = struct("rule", (col("stop") - col("length")).alias("start"), "stop")
    return spans.groupBy("blob", "rules").agg(
        collect_list(when(col("counts"), finding)).alias("findings")
    )


def _match_offsets(text: Column, rule: Rule) -> Column:
    """Return each match's length and gap from the previous match, or null if there are no matches.

    A running sum of gaps and lengths gives the absolute offsets.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column) -> Column:
        has_min_length = length(part["value"]) >= rule.min_length
        return struct(
            lit(rule.version),
            length(part["gap"]),
            length(part["whole"]),
            has_min_length,
        )

    matched = F.filter(parts, lambda part: part["whole"].isNotNull())
    return when(text.rlike(rule.pattern), transform(matched, to_match_struct))


def _format_findings(findings: Column, rules: Sequence[Rule]) -> Column:
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def with_rule_rank(finding: Column) -> Column:
        rank = array_position(rule_versions, finding["rule"]).cast("int")
        return struct(
            finding["start"].alias("start"),
            rank.alias("rank"),
            finding["stop"].alias("stop"),
        )

    def with_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["stop"].alias("stop"),
        )

    def deduplicate(sorted_findings: Column) -> Column:
        return F.filter(
            sorted_findings,
            lambda finding, i: ~finding.eqNullSafe(get(sorted_findings, i - 1)),
        )

    active_findings = F.filter(
        transform(findings, with_rule_rank), lambda finding: finding["rank"] > 0
    )
    return transform(let(sort_array(active_findings), deduplicate), with_kind)
