from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    md5,
    substring,
    xxhash64,
)

from cohortcast.errors import DataCheckError
from cohortcast.operators import sampling
from cohortcast.operators.ranking import add_row_numbers
from cohortcast.queries import sampling as queries
from cohortcast.session import cached, default_settings
from tests.comparing import assert_rows, run_sql


def make_persons_df(spark, n):
    return spark.range(n).selectExpr("lpad(string(id), 8, '0') AS key", "id")


def sizes(df, column):
    return dict(df.groupBy(column).count().collect())


@pytest.mark.parametrize(
    ("n", "n_holdout"), [(0, 0), (1, 1), (5, 1), (11, 3), (15, 3), (50_046, 10_010)]
)
def test_holdout_size_is_one_fifth_rounded_up(spark, n, n_holdout):
    counts = sizes(sampling.holdout_split(make_persons_df(spark, n), "key"), "dataset")
    assert (counts.get("holdout", 0), counts.get("train", 0)) == (
        n_holdout,
        n - n_holdout,
    )


@pytest.mark.parametrize(
    ("n", "k", "expected"),
    [(11, 3, [4, 4, 3]), (2, 5, [1, 1]), (1_003, 5, [201, 201, 201, 200, 200])],
)
def test_remainder_rows_are_assigned_to_first_folds(spark, n, k, expected):
    assert sizes(
        sampling.assign_folds(make_persons_df(spark, n), "key", k), "fold"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize(("n", "size"), [(100, 0), (100, 7), (100, 100), (100, 5_000)])
def test_sample_exact_returns_requested_size_or_all_rows(spark, n, size):
    assert sampling.sample_exact(
        make_persons_df(spark, n), "key", size
    ).distinct().count() == min(n, size)


SAMPLERS = {
    "split": lambda df, seed: sampling.holdout_split(df, "key", seed=seed),
    "folds": lambda df, seed: sampling.assign_folds(df, "key", 5, seed),
    "sample": lambda df, seed: sampling.sample_exact(df, "key", 100, seed),
    "permutation": lambda df, seed: sampling.permute_column(df, "key", "id", seed),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, draw):
    df = make_persons_df(spark, 1_000)
    baseline = draw(df, 42).collect()
    assert_rows(draw(df.orderBy(desc("id")).repartition(3), 42), baseline)
    assert sorted(draw(df, 43).collect()) != sorted(baseline)


def test_multi_pass_fold_boundaries_match_single_pass(spark, monkeypatch):
    df = make_persons_df(spark, 20_000)
    single_pass_rows = sampling.assign_folds(df, "key", 5).collect()
    monkeypatch.setattr(sampling, "_MAX_FETCH", 1)
    assert_rows(sampling.assign_folds(df, "key", 5), single_pass_rows)


def test_hash_collisions_are_ordered_by_key(spark, monkeypatch):
    monkeypatch.setattr(
        sampling,
        "_draw_hash",
        lambda key, seed, purpose: xxhash64(substring(key, -1, 1)),
    )
    assert sizes(
        sampling.assign_folds(make_persons_df(spark, 100), "key", 3), "fold"
    ) == {0: 34, 1: 33, 2: 33}


def test_heavily_duplicated_key_raises_instead_of_collecting(spark):
    with pytest.raises(DataCheckError, match="unique key"):
        sampling.holdout_split(spark.range(10_000).selectExpr("'same' AS key"), "key")


def test_samples_are_uncorrelated_with_key_order_and_each_other(spark):
    df = sampling.assign_folds(
        sampling.holdout_split(make_persons_df(spark, 20_000), "key"), "key", 5
    )
    sampled = sampling.sample_exact(df, "key", 5_000).select(
        "key", lit(1).alias("sampled")
    )
    columns = [
        "id",
        "fold",
        (col("dataset") == "holdout").cast("int"),
        coalesce("sampled", lit(0)),
    ]
    correlations = np.corrcoef(
        np.array(df.join(sampled, "key", "left").select(columns).collect()).T
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_permutation_preserves_values_and_randomizes_sorted_input(spark):
    df = make_persons_df(spark, 20_000).withColumn(
        "age", expr("IF(id % 50 = 0, NULL, id DIV 200)")
    )
    rows = sampling.permute_column(df, "key", "age", out="shuffled").collect()
    assert Counter(row.shuffled for row in rows) == Counter(row.age for row in rows)
    assert sorted(row[:3] for row in rows) == sorted(map(tuple, df.collect()))
    pairs = np.array(
        [(row.id, row.shuffled) for row in rows if row.shuffled is not None]
    )
    assert abs(np.corrcoef(pairs.T)[0, 1]) < 0.03


@pytest.mark.parametrize(
    "donated", [["id"], ["key", "id", "text"]], ids=["donors narrower", "donors wider"]
)
def test_attach_permuted_columns_does_not_coalesce_small_input(spark, donated):
    with cached(make_persons_df(spark, 500).withColumn("text", md5("key"))) as df:
        assert (
            sampling.attach_permuted_columns(df, "key", donated).rdd.getNumPartitions()
            == 8
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = add_row_numbers(
            make_persons_df(spark, 5_000).repartition(4), ["key"], "place", start=14
        )
        assert numbered.count() == numbered.filter("place = id + 14").count() == 5_000


def test_sampling_queries_on_labeled_cohort(spark, folder):
    person_rows = run_sql(folder, "FROM learn_persons")[1]
    n = len(person_rows)
    assert sizes(queries.holdout_split(spark, folder), "dataset") == {
        "train": n * 4 // 5,
        "holdout": n - n * 4 // 5,
    }
    folds = queries.assign_folds(spark, folder)
    for k in (3, 5):
        assert sizes(folds, f"fold_of_{k}") == {
            fold: len(range(fold, n, k)) for fold in range(k)
        }
    sample = set(map(tuple, queries.sample_exact(spark, folder).collect()))
    assert len(sample) == min(n, 5_000) and sample <= set(person_rows)
    ages = queries.permute_column(spark, folder)
    assert sizes(ages, "age_permuted") == Counter(row[2] for row in person_rows)
