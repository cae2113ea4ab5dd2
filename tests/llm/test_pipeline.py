import pytest

import corpus_pipeline
from cohortcast.llm.queries import read_documents
from cohortcast.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    load_texts,
    with_conflicting_columns,
)


def run_stages(spark, docs, folder, staging_dir):
    """Run each stage on the previous stage's Parquet output and return the collected rows per stage."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(staging_dir / name))
        staged = spark.read.parquet(str(staging_dir / name))
        assert staged.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
        results.append(staged.collect())
        docs = staged
    return results


def test_each_stage_processes_previous_stage_output(spark, medium_folder, tmp_path):
    source_df = read_documents(spark, medium_folder)
    edge_cases = [
        (5_000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    bad_id_rows = [
        (None, "no id", "en", "src1", 5),
        *source_df.filter("doc_id = 4").collect(),
    ]
    docs = with_conflicting_columns(
        source_df.union(
            create_local_df(spark, edge_cases + bad_id_rows, source_df.schema)
        )
    )
    filtered, stripped, deduped, clean, packed = run_stages(
        spark, docs, medium_folder, tmp_path
    )

    labels = dict(
        run_corpus_sql(medium_folder, "SELECT doc_id, quality FROM labels")[1]
    )
    accepted_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in accepted_ids) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)

    assert len(stripped) == len(filtered)
    assert sum(len(row.text or "") for row in stripped) < sum(
        len(row.text or "") for row in filtered
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in stripped
    )

    groups = brute_force.jaccard_groups(
        {row.doc_id: row.text for row in stripped if row.doc_id is not None}, 5, 0.8
    )
    assert (
        sorted(row.doc_id for row in deduped)
        == sorted({min_id for _, min_id in groups.values()})
        != sorted(groups)
    )

    items = run_corpus_sql(medium_folder, "SELECT item_id, text FROM benchmark")[1]
    expected_ids = {
        row.doc_id
        for row in deduped
        if not brute_force.benchmark_overlap(row.text, items, 10)[1]
    }
    assert {row.doc_id for row in clean} == {
        row.doc_id for row in packed
    } == expected_ids and len(clean) < len(deduped)
    assert {row.score for row in clean} == {row.hit_spans for row in clean} == {"mine"}


def test_all_stages_handle_empty_input(spark, small_folder, tmp_path):
    assert (
        run_stages(
            spark, read_documents(spark, small_folder).limit(0), small_folder, tmp_path
        )
        == [[]] * 5
    )


def test_end_to_end_run_packs_most_documents(spark, small_folder):
    packed = corpus_pipeline.run(spark, small_folder).collect()
    assert len({row.doc_id for row in packed}) / len(
        load_texts(small_folder)
    ) == pytest.approx(0.75, abs=0.15)
    assert max(row.offset + row.length for row in packed) <= 4_096
