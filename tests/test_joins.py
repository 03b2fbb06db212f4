"""Tests that salted joins match unsalted joins and that every join strategy distributes hot keys across tasks."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from cupel.operators.checks import orphans
from cupel.operators.joins import Lookup, join, join_all
from cupel.operators.skew import detect_hot_keys
from cupel.session import create_local_dataframe
from cupel.storage.scratch import materialize
from tests.support import to_multiset, get_physical_plan, make_multi_file_df, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed join inputs: key 1 is hot on both sides, 2 and null only on the left, and 3 only on the right."""
    choice = Random(0).choice
    left_rows = [
        (choice([1] * 20 + [2] * 10 + [None] * 10 + [*range(30)]), choice(range(9)))
        for _ in range(800)
    ]
    right_rows = [
        (choice([1] * 9 + [3] * 9 + [None, *range(10, 40)]), choice(range(9)))
        for _ in range(600)
    ]
    return make_multi_file_df(spark, left_rows, "key int, own int"), make_multi_file_df(
        spark, right_rows, "key int, other int"
    )


def get_split_counts_by_key(df):
    split_counts = detect_hot_keys([df.select(xxhash64("key").alias("hashed"))])[
        "hashed"
    ]
    hot_keys_df = (
        df.select("key", xxhash64("key").alias("hashed"))
        .where(col("hashed").isin(*split_counts))
        .distinct()
    )
    return {key: split_counts[key_hash] for key, key_hash in hot_keys_df.collect()}


def test_detects_hot_keys_on_both_join_sides(sides):
    assert [set(get_split_counts_by_key(df)) for df in sides] == [{1, 2, None}, {1, 3}]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", [None, "own + 5 < other"])
def test_salted_join_matches_unsalted_join(sides, no_broadcasts, how, condition):
    left_df, right_df = sides
    salted_df = join_all(
        left_df, Lookup(right_df, ["key"], how, expr(condition) if condition else None)
    )
    unsalted_df = left_df.join(
        right_df.toDF("partner", "other"),
        expr(f"key = partner AND {condition or 'true'}"),
        how,
    )
    assert "_row_piece" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(unsalted_df.drop("partner"))


@pytest.mark.parametrize("hot_side", ["rows", "table"])
def test_hot_key_is_distributed_across_partitions(spark, no_broadcasts, hot_side):
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    unique_keys_df = spark.range(1000).toDF("key")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = join(
            *(
                (skewed_df, unique_keys_df)
                if hot_side == "rows"
                else (unique_keys_df, skewed_df)
            ),
            ["key"],
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_hot_key_count_stays_bounded_for_large_input(spark):
    keys_df = spark.range(200_000).selectExpr("IF(id % 2 = 0, NULL, id) AS key")
    assert get_split_counts_by_key(keys_df) == {None: 16}


def test_small_input_has_no_hot_keys(spark):
    assert get_split_counts_by_key(spark.range(10).selectExpr("id % 4 AS key")) == {}


@pytest.mark.parametrize(
    ("distinct_keys", "strategy"),
    [(20, "BroadcastHashJoin"), (20_000, "SortMergeJoin")],
)
def test_aggregated_lookup_is_broadcast_only_below_size_threshold(
    spark, distinct_keys, strategy
):
    df = materialize(
        spark.range(40_000).selectExpr("id", f"id % {distinct_keys} AS key")
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        plan = get_physical_plan(
            join(df, df.groupBy("key").count(), ["key"], reduced=True)
        )
    assert [
        name for name in ("BroadcastHashJoin", "SortMergeJoin") if name in plan
    ] == [strategy]


def test_salting_is_consistent_across_join_key_types(sides, no_broadcasts):
    left_df, right_df = sides
    assert to_multiset(
        join(left_df, right_df.withColumn("key", right_df.key.cast("long")), ["key"])
    ) == to_multiset(join(left_df, right_df, ["key"]))


def test_aqe_skew_join_applies_with_materialized_lookup(spark, no_broadcasts):
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id))"
    )
    aqe_conf = {
        "advisoryPartitionSizeInBytes": "1k",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    aqe_conf["skewJoin.skewedPartitionFactor"] = "2"
    with settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()}
    ):
        joined_df = join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], reduced=True
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_loose_key_matching_ignores_case_and_trailing_spaces(spark, threshold):
    left_df = create_local_dataframe(spark, [("k1 ",), (" K1",), (None,)], "key string")
    right_df = create_local_dataframe(
        spark, [("K1", 1), (None, 2)], "key string, other int"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert to_multiset(
            join_all(left_df, Lookup(right_df, ["key"], "inner", loose=True))
        ) == to_multiset([("k1 ", 1)])
        assert to_multiset(
            orphans(left_df, "key", right_df, "key", loose=True)
        ) == to_multiset([(" K1",), (None,)])


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    ("parents", "unmatched", "certainly_unmatched"),
    [
        ([1, 1], [2, 2, None], [2, 2]),
        ([1, None], [2, 2, None], []),
        ([], [1, 2, 2, None], [1, 2, 2, None]),
    ],
)
def test_orphans_with_and_without_null_aware_matching(
    spark, threshold, parents, unmatched, certainly_unmatched
):
    child_df, parent_df = (
        create_local_dataframe(spark, zip(keys), "key int")
        for keys in ([1, 2, 2, None], parents)
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert to_multiset(orphans(child_df, "key", parent_df, "key")) == to_multiset(
            list(zip(unmatched))
        )
        assert to_multiset(
            orphans(child_df, "key", parent_df, "key", null_aware=True)
        ) == to_multiset(list(zip(certainly_unmatched)))
