import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cohortcast.census.features import (
    PROBLEM,
    build_labeled_features,
    build_person_features,
)
from cohortcast.census.tables import KEY, TARGET, SourceTables
from cohortcast.learning import imputation
from cohortcast.learning.encoding import FeatureEncoder, fit_encoders
from cohortcast.learning.problem import Problem, project_features
from tests.comparing import assert_rows

SCHEMA = (
    "key int, y double, code int, x double, empty double, letter string, blank string"
)


@pytest.fixture
def train(spark):
    values = [
        (1.0, "b", 2),
        (2.0, "a", 10),
        (3.0, "b", 10),
        (4.0, "a", None),
        (math.nan, "c", 2),
        (None, None, 2),
    ]
    rows = [
        (key, float(key), code, x, None, letter, None)
        for key, (x, letter, code) in enumerate(values)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def problem(train):
    return Problem.from_types(
        train.dtypes, "key", "y", category_codes=["code", "letter", "absent"]
    )


@pytest.fixture
def new_rows(spark):
    rows = [
        (1, None, 10, 9.0, 1.0, "zz", "v"),
        (2, None, None, math.nan, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def vectors(df):
    return [row.features.toArray().tolist() for row in df.orderBy("key").collect()]


def test_numeric_codes_are_ordered_after_other_categorical_predictors(train, problem):
    assert (problem.numeric, problem.categorical) == (
        ("x", "empty"),
        ("letter", "blank", "code"),
    )
    projected = project_features(train.drop("y"), problem)
    assert projected.filter("key = 4").first() == (4, None, None, "c", None, "2")


def test_census_problem_matches_assembled_schema(spark, odd_folder):
    assembled = build_labeled_features(SourceTables(spark, odd_folder))
    assert Problem.from_types(assembled.dtypes, KEY, TARGET, ["city_type"]) == PROBLEM
    assert (
        len(PROBLEM.numeric),
        len(PROBLEM.categorical),
        PROBLEM.categorical[-1],
    ) == (14, 29, "city_type")


def test_imputation_uses_exact_median_and_smallest_mode(train, problem):
    assert imputation.fit_medians(train, problem.numeric) == {"x": 2.5, "empty": None}
    assert imputation.fit_modes(train, problem.categorical) == {
        "letter": "a",
        "blank": None,
        "code": "2",
    }


def test_encoder_zeros_unseen_categories_and_omits_all_null_predictors(
    train, problem, new_rows
):
    encoded = FeatureEncoder(problem).fit(train).transform(new_rows)
    assert vectors(encoded) == [[9.0, 0, 0, 0, 1, 0], [2.5, 1, 0, 0, 0, 1]]
    assert encoded.columns == [*new_rows.columns, "features"]


def test_index_encoding_uses_one_slot_per_predictor(train, problem, new_rows):
    encoder = FeatureEncoder(replace(problem, one_hot=False)).fit(train)
    assert vectors(encoder.transform(new_rows)) == [[9.0, -1, 0], [2.5, 0, 1]]


def test_excluded_predictors_are_not_read(train, problem, new_rows):
    encoder = FeatureEncoder(problem).fit(train)
    code_only = encoder.encode(new_rows.select("key", "code"), only=["code"])
    assert vectors(code_only) == [[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 0, 1]]
    assert vectors(encoder.encode(new_rows.select("key"), only=[])) == [[0] * 6] * 2


def test_fold_encoder_matches_encoder_fitted_without_that_fold(spark, odd_folder):
    df = build_labeled_features(SourceTables(spark, odd_folder)).withColumn(
        "fold", pmod(F.hash(KEY), lit(3))
    )
    encoders = fit_encoders(df, PROBLEM, "fold", {0: [1, 2], 1: [0, 2], 2: [0, 1]})
    for fold, encoder in encoders.items():
        assert (
            encoder.to_record()
            == FeatureEncoder(PROBLEM).fit(df.filter(col("fold") != fold)).to_record()
        )
    assert encoders[0].to_record() != encoders[1].to_record()


@pytest.mark.parametrize("one_hot", [True, False])
def test_lookup_table_and_inline_categories_produce_same_vectors(
    train, problem, new_rows, one_hot
):
    inline, lookup = (
        FeatureEncoder(replace(problem, one_hot=one_hot, listed_categories=n)).fit(
            train
        )
        for n in (9, 2)
    )
    assert lookup.to_record()["categories"] == {"letter": 3, "code": ["10", "2"]}
    for predictors in (None, ["code"]):
        assert vectors(lookup.encode(new_rows, predictors)) == vectors(
            inline.encode(new_rows, predictors)
        )


def test_encoder_works_in_saved_mllib_pipeline(tmp_path, train, problem, new_rows):
    fitted = Pipeline(
        stages=[FeatureEncoder(problem), LinearRegression(labelCol="y", regParam=0.1)]
    ).fit(train)
    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    expected, actual = (
        model.transform(new_rows).select("key", "prediction")
        for model in (fitted, loaded)
    )
    assert_rows(actual, expected.collect())
