import pytest

from cohortcast.llm.line_dedup import drop_boilerplate_lines
from cohortcast.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize("broadcast_keys", [1, 1_000])
def test_drops_line_only_for_hosts_where_it_exceeds_max_ratio(spark, broadcast_keys):
    pages = [
        (1, "menu\nfirst\n\nmenu", "shop", "first\n", 2),
        (2, "second\n\nmenu\nhalf", "shop", "second\n\nhalf", 1),
        (3, "menu", "shop", "", 1),
        (
            4,
            "Menu\n\nmenu \nhalf\nhalf\nhalf",
            "shop",
            "Menu\n\nmenu \nhalf\nhalf\nhalf",
            0,
        ),
        (5, "menu\nnews", "blog", "menu\nnews", 0),
        (6, "menu\nnews", "blog", "menu\nnews", 0),
        (7, None, "blog", None, 0),
        (8, "", "blog", "", 0),
        (9, "only page", "tiny", "only page", 0),
        (None, "legal\na", None, "a", 1),
        (10, "b\nlegal", None, "b", 1),
        (10, "legal\nc", None, "c", 1),
        (11, "twice", "", "", 1),
        (11, "twice", "", "", 1),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, [page[:3] for page in pages], DOCUMENT_SCHEMA)
    )
    cleaned = drop_boilerplate_lines(
        docs, max_ratio=0.5, min_pages=2, broadcast_keys=broadcast_keys
    )
    assert cleaned.columns == [*docs.columns, "n_lines_dropped"]
    expected = [
        (doc_id, text, n_dropped, "mine") for doc_id, _, _, text, n_dropped in pages
    ]
    assert_rows(
        cleaned.select("doc_id", "text", "n_lines_dropped", "positions"), expected
    )


def test_preserves_edge_case_texts_and_fully_cleans_long_pages(spark):
    long_pages = [
        "\n".join(f"shared {line}\nown {page} {line}" for line in range(20_000))
        for page in range(5)
    ]
    actual = collect_by_id(
        drop_boilerplate_lines(
            make_documents(spark, EDGE_CASE_TEXTS + long_pages)
        ).drop("source")
    )
    expected = [(text, 0) for text in EDGE_CASE_TEXTS]
    expected += [
        ("\n".join(f"own {page} {line}" for line in range(20_000)), 20_000)
        for page in range(5)
    ]
    assert actual == dict(enumerate(expected))


def test_empty_input_returns_no_rows(no_documents):
    assert drop_boilerplate_lines(no_documents).collect() == []
