"""Test that salted joins match unsalted joins and split hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cupel.operators.frames import repeat_rows, create_small_dataframe
from cupel.operators.skew import (
    HotKeys,
    distinct_count,
    inherit_key_distribution,
    skew_aware_join,
    skew_aware_lookup,
)
from cupel.scratch import checkpoint_to_parquet

ROW_COUNT = 9000


@pytest.fixture
def facts(spark):
    """Return skewed rows: one third are duplicates with key 9 and one third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 9).when(bucket == 1, col("id"))
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), bucket.alias("value")
    )


@pytest.fixture
def side(spark):
    rows = [(9, "a"), (9, "b"), (None, "c"), *((key, "d") for key in range(10, 500))]
    return create_small_dataframe(spark, rows, "key bigint, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_unsalted_join(facts, side, as_if_large, how):
    salted_df = skew_aware_lookup(facts, "key", side, how=how)
    expected_df = facts.join(side, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("partitions", [16, 1], ids=["full slices", "empty slices"])
def test_join_handles_hot_key_on_both_sides(facts, side, as_if_large, how, partitions):
    left_df = side.union(side.select(lit(9), "label").limit(40))
    right_df = facts.coalesce(partitions)
    key_counts_df = left_df.groupBy("key").count()
    salted_df = skew_aware_join(left_df, "key", right_df, key_counts_df, how=how)
    expected_df = left_df.join(right_df, "key", how).join(key_counts_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert Counter(salted_df.collect()) == Counter(expected_df.collect())


def test_join_keeps_unmatched_rows_when_hot_key_is_filtered_from_right(
    facts, side, as_if_large
):
    right_df = inherit_key_distribution(facts, facts.filter("key != 9"))
    expected_df = side.join(right_df, "key", "left")
    assert Counter(skew_aware_join(side, "key", right_df).collect()) == Counter(
        expected_df.collect()
    )


def test_distinct_count_uses_collect_set_only_without_hot_keys(facts, as_if_large):
    for df, uses_collect_set in ((facts, False), (facts.filter("value = 1"), True)):
        count_expr = distinct_count(df, "key", "value")
        assert ("collect_set" in str(count_expr)) == uses_collect_set
        assert df.groupBy("key").agg(count_expr).drop("key").distinct().collect() == [
            (1,)
        ]


def test_only_hot_keys_are_salted(facts, as_if_large):
    assert {row[0] for row in HotKeys.find(facts, "key").slices.collect()} == {9, None}
    assert HotKeys.find(facts.filter("value = 1"), "key") is None


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("in_one_file", [False, True])
def test_hot_key_is_split_across_tasks(
    facts, as_if_large, setting, hot_side, in_one_file
):
    setting("spark.sql.adaptive.enabled", "false")
    if in_one_file:
        facts = checkpoint_to_parquet(facts.coalesce(1), "facts")
    key_counts_df = facts.groupBy("key").count()
    left_df, right_df = (
        (facts, key_counts_df) if hot_side == "left" else (key_counts_df, facts)
    )
    joined_rows = (
        skew_aware_join(left_df, "key", right_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    rows_per_task = Counter(row.task for row in joined_rows if row.key == 9)
    assert rows_per_task.total() == ROW_COUNT / 3
    assert max(rows_per_task.values()) <= rows_per_task.total() / 2


def test_repeat_rows_distributes_copies_across_tasks(spark):
    df = create_small_dataframe(
        spark, [("a", 1005), (None, 1), ("c", 0), ("d", -2)], "name string, n long"
    )
    copies = (
        repeat_rows(df, "n", per_task=50).select("name", spark_partition_id()).collect()
    )
    assert Counter(name for name, _ in copies) == {"a": 1005, None: 1}
    assert len({partition_id for _, partition_id in copies}) > 2
