import pytest
from pyspark.sql.functions import spark_partition_id

from cohortcast.errors import DataCheckError
from cohortcast.operators import joins
from cohortcast.operators.assembly import assemble_features
from cohortcast.operators.checks import KeyedTable
from cohortcast.operators.columns import add_prefix_key
from cohortcast.session import default_settings
from tests.comparing import NO_COALESCE_CONF, assert_rows, executed_plan

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def table(spark):
    return lambda columns, *rows: spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in columns.split())
    )


@pytest.mark.parametrize("join", [joins.join_one_to_one, joins.join_many_to_one])
@pytest.mark.parametrize("repeated", ["unmatched", None])
def test_duplicate_right_key_raises_even_if_unmatched(table, join, repeated):
    with pytest.raises(DataCheckError, match="repeated k"):
        join(table("k", ("a",)), table("k v", (repeated, "1"), (repeated, "2")), "k")


def test_duplicate_left_key_is_allowed_only_in_many_to_one_join(table):
    left = table("k", ("a",), ("a",))
    right = table("k v", ("a", "1"))
    with pytest.raises(DataCheckError, match="left table"):
        joins.join_one_to_one(left, right, "k")
    assert_rows(joins.join_many_to_one(left, right, "k"), [("a", "1"), ("a", "1")])


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_lookup_join_matches_only_exact_non_null_keys(table, broadcast_bytes):
    left = table("code", ("01",), ("1",), ("01 ",), ("a",), (None,), ("",))
    lookup = table("known v", ("01", "x"), ("A", "y"), (None, "z"), ("", "blank"))
    joined = joins.join_many_to_one(
        left, lookup, "code", "known", broadcast_bytes=broadcast_bytes
    )
    assert_rows(
        joined,
        [
            ("01", "x"),
            ("1", None),
            ("01 ", None),
            ("a", None),
            (None, None),
            ("", "blank"),
        ],
    )


def test_suffix_applies_only_to_colliding_columns(table):
    left = table("k sector", ("a", "now"))
    right = table("k Sector last_dep", ("a", "then", "01"))
    assert joins.join_one_to_one(left, right, "k", "_retired").columns == [
        "k",
        "sector",
        "Sector_retired",
        "last_dep",
    ]
    with pytest.raises(ValueError, match="suffix"):
        joins.join_one_to_one(left, right, "k")


@pytest.mark.parametrize("hot", ["'7'", "'unknown'", "NULL"])
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, hot):
    left = spark.range(0, 30_000, 1, 16).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, string(id % 5000)) AS code"
    )
    lookup = spark.range(4_000).selectExpr("string(id) AS code", "id * 2 AS v")
    with default_settings(spark, NO_AUTO_BROADCAST_CONF):
        salted_df = joins.join_many_to_one(left, lookup, "code", broadcast_bytes=1_000)
        with_partition_id = salted_df.withColumn("task", spark_partition_id())
        assert "Broadcast" not in executed_plan(with_partition_id)
        assert (
            max(
                row["count"]
                for row in with_partition_id.groupBy("task").count().collect()
            )
            < 0.27 * 30_000
        )
        broadcast_df = joins.join_many_to_one(left, lookup, "code")
        assert "BroadcastHashJoin" in executed_plan(broadcast_df)
        assert_rows(salted_df, broadcast_df.collect())


def test_fits_broadcast_measures_small_lookup_derived_from_large_files(spark, tmp_path):
    path = str(tmp_path / "with blank")
    spark.range(20_000).selectExpr(
        "md5(string(id)) AS text", "id % 3 AS code"
    ).write.parquet(path)
    large_df = spark.read.parquet(path)
    assert not joins.fits_broadcast(large_df, max_bytes=10_000)
    assert joins.fits_broadcast(large_df.groupBy("code").count(), max_bytes=10_000)


def test_rollup_returns_null_for_unknown_codes(table):
    jobs = table("job", ("233d",), ("999z",), (None,))
    hierarchy = table("fine coarse top", ("233d", "group", "family"))
    rollup_df = joins.rollup_code(jobs, "job", hierarchy, "fine", "coarse", "job_group")
    assert_rows(rollup_df, [("233d", "group"), ("999z", None), (None, None)])


def test_flattens_snowflake_dimension_through_parent_chain(table):
    cities = KeyedTable(
        add_prefix_key(
            table("city", ("01001",), ("2A004",), ("97101",)), "city", "prefix"
        ),
        "city",
    )
    extensions = [
        table("city size", ("01001", "800"), ("99999", "1")),
        table("city lat", ("2A004", "41.9")),
    ]
    departments = KeyedTable(table("dep reg", ("01", "84"), ("2A", "94")), "dep")
    regions = KeyedTable(table("reg name", ("84", "East")), "reg")
    assert_rows(
        joins.flatten_dimension(
            cities, extensions, [("prefix", departments), ("reg", regions)]
        ),
        [
            ("01001", "01", "800", None, "84", "East"),
            ("2A004", "2A", None, "41.9", "94", None),
            ("97101", "97", None, None, None, None),
        ],
    )
    with pytest.raises(DataCheckError, match="parent behind prefix"):
        joins.flatten_dimension(
            cities,
            parents=[("prefix", KeyedTable(table("dep", ("55",), ("55",)), "dep"))],
        )


def test_assemble_features_is_schema_agnostic(spark, table):
    shops = table("shop town", ("a", "x"), ("b", "nowhere"))
    orders = spark.createDataFrame(
        [("a", 3), ("stranger", 1)], "shop string, n_orders long"
    )
    towns = {"town": table("town land", ("x", "North"))}
    wide_df = assemble_features(
        shops,
        "shop",
        {"orders": orders},
        towns,
        {"has_orders": "n_orders"},
        ["n_orders"],
    )
    assert_rows(wide_df, [("a", "x", 3, "North", 1), ("b", "nowhere", 0, None, 0)])
    with pytest.raises(DataCheckError, match="null shop"):
        assemble_features(table("shop", (None,)), "shop", {"orders": orders})


def test_update_matched_overwrites_with_null_and_does_not_insert(table):
    target_df = table(
        "v k other", ("old", "a", "x"), ("old", "b", "y"), ("old", "c", "z")
    )
    updated_df = joins.update_matched(
        target_df, table("k v", ("a", "new"), ("b", None), ("d", "new")), "k"
    )
    assert_rows(updated_df, [("new", "a", "x"), (None, "b", "y"), ("old", "c", "z")])


def test_streaming_join_distributes_skewed_key_across_partitions(spark, tmp_path):
    spark.range(400, numPartitions=8).selectExpr(
        "id", "'capital' AS code"
    ).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long, code string").parquet(
        str(tmp_path / "in")
    )
    lookup = spark.createDataFrame(
        [("capital", 1), ("village", 2)], "code string, size int"
    ).hint("merge")
    joined = joins.join_many_to_one(stream, lookup, "code", broadcast_bytes=0)
    joined = joined.withColumn("task", spark_partition_id())
    writer = joined.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    with default_settings(spark, NO_COALESCE_CONF):
        writer.start(str(tmp_path / "out")).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(row[:3] for row in rows) == [
        (row_id, "capital", 1) for row_id in range(400)
    ]
    assert len({row.task for row in rows}) > 1
