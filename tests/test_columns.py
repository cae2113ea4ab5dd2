import math

from cohortcast.operators import columns
from tests.comparing import assert_rows


def test_count_by_key_counts_duplicates_and_keeps_keys_with_only_null_values(spark):
    rows = [("a", "chess"), ("a", "chess"), ("b", None), (None, "chess"), ("c", "")]
    counts_df = columns.count_by_key(
        spark.createDataFrame(rows, "key string, club string"), "key", "club", "n"
    )
    assert_rows(counts_df, [("a", 2), ("b", 0), ("c", 1)])


def test_presence_flags_record_missing_values_before_fill(spark):
    rows = [("a", 2, 1.0, "x"), ("b", 0, math.nan, ""), ("c", None, None, None)]
    df = spark.createDataFrame(rows, "key string, n long, pay double, sector string")
    flagged_df = columns.add_presence_flags(
        df, {"member": "n", "paid": "pay", "employed": "sector"}
    )
    result_df = columns.fill_counts(flagged_df, ["n"]).select(
        "key", "n", "member", "paid", "employed"
    )
    assert_rows(result_df, [("a", 2, 1, 1, 1), ("b", 0, 1, 0, 1), ("c", 0, 0, 0, 0)])


def test_nan_and_null_are_treated_as_missing(spark):
    df = spark.createDataFrame(
        [(1, 0.0, "NaN"), (2, math.nan, "x"), (3, None, None)],
        "id int, x double, s string",
    )
    assert_rows(
        columns.nan_to_null(df), [(1, 0.0, "NaN"), (2, None, "x"), (3, None, None)]
    )
    assert_rows(columns.drop_missing(df, "x").select("id"), [(1,)])
    assert_rows(columns.drop_missing(df, "s").select("id"), [(1,), (2,)])


def test_prefix_of_a_short_code_is_the_whole_code(spark):
    df = spark.createDataFrame([("01001",), ("2A004",), ("5",), (None,)], "code string")
    assert_rows(
        columns.add_prefix_key(df, "code", "parent").select("parent"),
        [("01",), ("2A",), ("5",), (None,)],
    )


def test_prune_columns_matches_prefixes_case_sensitively_and_ignores_missing_columns(
    spark,
):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], ["id", "N3_x", "n3_y", "code", "a.b"])
    pruned_df = columns.prune_columns(
        df, rename={"id": "key"}, drop=["code", "absent"], drop_prefixes=["N3"]
    )
    assert pruned_df.first().asDict() == {"key": 1, "n3_y": 3, "a.b": 5}
    assert columns.prune_columns(df, keep=["code", "id"]).columns == ["code", "id"]
