"""Check that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from shockframe.operators import ordered, skew
from shockframe.operators.ordered import Pieces
from tests.support import (
    assert_same_rows,
    force_large_scale_code_paths,
    get_physical_plan,
)

N_ROWS = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows, concentrated in a narrow range of positions."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 1000 + 1) AS key",
        "IF(key = 0, 1 + id / 1e12, id) AS position",
        "id % 7 AS n",
    )


@pytest.fixture(scope="module")
def few(spark):
    return spark.range(300).selectExpr(
        "nullif(least(id % 5, 2), 1) AS key", "double(id) AS position", "id % 7 AS n"
    )


def test_find_hot_keys_returns_only_skewed_key(skewed):
    assert list(skew.find_hot_keys(skewed, ["key"]).values()) == [
        skew.HotKey(rows=N_ROWS // 3, parts=4)
    ]
    assert skew.find_hot_keys(skewed.where("key > 0"), ["key"]) == {}


def test_hot_key_is_split_into_balanced_range_buckets(skewed):
    partitioner = Pieces.find(skewed, ["key"], col("position"))
    max_bucket_size = (
        partitioner.assign(skewed)
        .groupBy("key", ordered.RANGE_BUCKET)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < N_ROWS / 16


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed):
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = skew.join_salted(skewed, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    row_partitions = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        max(Counter(row_partitions.task[row_partitions.key == 0]).values()) < N_ROWS / 4
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, few):
    lookup_df = spark.range(3).selectExpr("id AS key", "'text' AS name")
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.join_lookup(few, lookup_df, ["key"])
    )
    assert not skew.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    )
    with force_large_scale_code_paths(spark):
        assert "Broadcast" not in get_physical_plan(
            skew.join_lookup(few, lookup_df, ["key"])
        )


def split_hot_keys_at(df, split_points):
    hot_keys_df = (
        df.where("key IS DISTINCT FROM 0").select(skew.key_hash(["key"])).distinct()
    )
    return Pieces(
        ["key"],
        col("position"),
        [row[0] for row in hot_keys_df.collect()],
        split_points,
    )


SPLIT_POINT_CASES = [
    [150.0],
    [1.0, 2.0, 3.0, 50.0, 52.0, 299.0],
    [float(n) for n in range(0, 300, 2)],
]


@pytest.mark.parametrize("cuts", SPLIT_POINT_CASES, ids=["halves", "uneven", "slivers"])
def test_running_totals_are_independent_of_split_points(few, cuts):
    expected_df = ordered.with_running_totals(
        few, Pieces(["key"], col("position")), ["n"]
    )
    assert_same_rows(
        ordered.with_running_totals(few, split_hot_keys_at(few, cuts), ["n"]),
        expected_df,
    )


@pytest.mark.parametrize("cuts", SPLIT_POINT_CASES, ids=["halves", "uneven", "slivers"])
def test_bounded_window_spans_bucket_boundaries(few, cuts):
    def with_rolling_sum(df, window):
        return df.withColumn(
            "around", F.sum("position").over(window.rowsBetween(-5, 3))
        )

    actual_df = ordered.with_bounded_window(
        few,
        split_hot_keys_at(few, cuts),
        col("position"),
        with_rolling_sum,
        behind=5,
        ahead=3,
    )
    assert_same_rows(
        actual_df, with_rolling_sum(few, Window.partitionBy("key").orderBy("position"))
    )


def test_global_row_numbers_are_consecutive_with_skewed_sort_key(skewed):
    numbered_df = ordered.with_global_row_number(skewed, [desc("key"), "id"]).orderBy(
        desc("key"), "id"
    )
    assert numbered_df.toArrow()["place"].to_pylist() == list(range(1, N_ROWS + 1))
