"""Remove boilerplate: lines that appear on too large a fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortcast.functions.names import quoted
from cohortcast.llm.documents import host_key
from cohortcast.llm.expressions import index_range, let
from cohortcast.llm.joins import BROADCAST_KEYS, skew_join, shuffle_hash_join
from cohortcast.llm.workspace import Workspace, stage_result

MAX_RATIO = 0.02
MIN_PAGES = 5
_LINE_KEY = ["host", "line"]


def drop_boilerplate_lines(
    docs: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_column: str | None = "n_lines_dropped",
    broadcast_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Remove per-``source`` boilerplate lines from ``text`` and record the number removed in ``count_column``.

    A line is boilerplate for a host if it appears on more than ``max_ratio`` of the host's pages and on at least
    ``min_pages`` of them, which exempts hosts too small for a meaningful ratio. Every occurrence on that host is
    removed. Lines are split on line feeds and compared by 64-bit hash without normalization; blank lines are kept.

    Every row is treated as a page and returned, including duplicates and rows with a null ``doc_id``. Rows with a
    null source count as one host. Null text stays null, and a page containing only boilerplate becomes empty. Other
    columns pass through; an existing ``count_column`` is overwritten.
    """
    page_key = xxhash64("doc_id", host_key(), "text").alias("page")
    page_id = coalesce(col("doc_id").cast("long"), lit(0)).alias("page_id")
    with Workspace(docs.sparkSession, "lines") as workspace:
        boilerplate = workspace.stage(
            _find_boilerplate(docs, max_ratio, min_pages, broadcast_keys, workspace)
        )
        lines = docs.select(
            page_id, page_key, host_key().alias("host"), _line_hashes().alias("lines")
        ).select(
            "page_id",
            "page",
            "host",
            posexplode_outer("lines").alias("position", "line"),
        )
        lines_to_drop = (
            skew_join(
                lines.filter("line IS NOT NULL"),
                boilerplate,
                _LINE_KEY,
                "n_pages",
                broadcast_keys,
            )
            .groupBy("page_id", "page")
            .agg(collect_set("position").alias("positions"))
        )
        lines_to_drop = stage_result(lines_to_drop, "dropped-lines")

    keyed_docs = docs.select(page_id, page_key, struct("*").alias("row"))
    pages = shuffle_hash_join(keyed_docs, lines_to_drop, ["page_id", "page"], "left")
    text = col("row.text")
    positions = col("positions")
    cleaned_text = when(positions.isNull(), text).otherwise(
        _remove_lines(text, positions)
    )
    row = col("row").withField("text", cleaned_text)
    if count_column:
        row = row.withField(
            quoted(count_column), coalesce(array_size(positions), lit(0)).cast("long")
        )
    return pages.select(row.alias("row")).select("row.*")


def _find_boilerplate(
    docs: DataFrame,
    max_ratio: float,
    min_pages: int,
    broadcast_keys: int,
    workspace: Workspace,
) -> DataFrame:
    host_counts = workspace.stage(
        docs.groupBy(host_key().alias("host")).agg(count("*").alias("host_pages"))
    )
    frequent_lines = (
        docs.select(
            host_key().alias("host"),
            explode(array_distinct(_line_hashes())).alias("line"),
        )
        .filter("line IS NOT NULL")
        .groupBy(*_LINE_KEY)
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    with_totals = skew_join(
        frequent_lines, host_counts, ["host"], "host_pages", broadcast_keys
    )
    return with_totals.filter(col("n_pages") / col("host_pages") > max_ratio).drop(
        "host_pages"
    )


def _line_hashes() -> Column:
    """Return an array with the hash of each line in ``text``, using null for blank lines."""
    whitespace = lit(" \t\r")
    return transform(
        split("text", "\n"),
        lambda line: when(btrim(line, whitespace) != "", xxhash64(line)),
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), positions),
            lambda position: lines[position],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")
