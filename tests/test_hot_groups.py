"""Tests that window operations and joins stay exact and evenly partitioned under key skew."""

import bisect
import itertools
import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from modelmill.functions.arrays import constant_array
from modelmill.operators import skew
from modelmill.operators.ordering import (
    running_sums,
    with_searchsorted_index,
    with_preceding_max,
    with_row_index,
)
from modelmill.session import create_local_df, repartition_small_scan
from tests.support import index_by_key


@pytest.fixture(params=["one window", "slices"])
def groups(request, spark):
    """Return a DataFrame and its sorted rows grouped by key. Null is one of the two hot keys."""
    if request.param == "slices":
        request.getfixturevalue("every_group_is_hot")
    rng = random.Random(0)
    keys = ["hot"] * 4 + [None] * 3 + ["", "a", "z"]
    rows = [(rng.choice(keys), i / 7 - 9, rng.randint(-5, 50)) for i in range(400)] + [
        ("lone", 99.0, 1)
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, place double, amount bigint"
    )
    return df, [[row for row in rows if row[0] == key] for key in {*keys, "lone"}]


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE and automatic broadcast joins, which hide skew by coalescing or avoiding small shuffles."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def _max_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_sums_merge_ties_and_accumulate_in_descending_order(groups):
    df, grouped_rows = groups
    actual = index_by_key(
        running_sums(df.union(df), ["key"], "place", ["amount"]), "place"
    )
    for group in grouped_rows:
        expected_sums = list(
            itertools.accumulate(2 * amount for _, _, amount in reversed(group))
        )
        assert [
            actual[sort_key]["running_amount"] for _, sort_key, _ in reversed(group)
        ] == expected_sums
        assert {actual[sort_key]["total_amount"] for _, sort_key, _ in group} == {
            expected_sums[-1]
        }


def test_row_index_and_size_per_group(groups):
    df, grouped_rows = groups
    actual = index_by_key(
        with_row_index(df, ["key"], df.place, "position", size="size"), "place"
    )
    for group in grouped_rows:
        assert [actual[sort_key]["position"] for _, sort_key, _ in group] == list(
            range(len(group))
        )
        assert {actual[sort_key]["size"] for _, sort_key, _ in group} == {len(group)}


def test_preceding_max_excludes_current_row(groups):
    df, grouped_rows = groups
    actual = index_by_key(
        with_preceding_max(df, ["key"], df.place, col("amount"), "best"), "place"
    )
    for group in grouped_rows:
        running_max = list(
            itertools.accumulate((amount for _, _, amount in group), max)
        )
        assert [actual[sort_key]["best"] for _, sort_key, _ in group] == [
            None,
            *running_max[:-1],
        ]


@pytest.mark.parametrize("length", [0, 1, 7, 8, 50_000])
def test_searchsorted_index_matches_bisect_right(spark, length):
    sorted_values = [i // 2 * 3 for i in range(length)]
    values_df = create_local_df(
        spark, zip([*range(-1, 14), 40_000, 10**6]), "value int"
    )
    indexed_df = with_searchsorted_index(
        values_df, "reached", constant_array(sorted_values, "int"), col("value"), length
    )
    assert all(
        index == bisect.bisect_right(sorted_values, value)
        for value, index in indexed_df.collect()
    )


@pytest.mark.usefixtures("fixed_shuffles")
def test_row_index_distributes_large_group_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(400_000), [], -col("id"), "position"
    ).checkpoint()
    assert indexed_df.filter("id + position != 399999").isEmpty()
    assert _max_partition_fraction(indexed_df) < 0.35


@pytest.mark.usefixtures("every_group_is_hot", "fixed_shuffles")
@pytest.mark.parametrize("bulky", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(spark, bulky):
    skewed_df = spark.range(4000).withColumn(
        "key", expr("CASE WHEN id < 2400 THEN 0 WHEN id < 3000 THEN id END")
    )
    lookup_df = spark.range(2700).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", ["id"], bulky=bulky)
    assert index_by_key(joined_df, "id") == index_by_key(
        skewed_df.join(lookup_df, "key", "left"), "id"
    )
    assert _max_partition_fraction(joined_df) < 0.35


def test_prefilter_keeps_all_matching_keys_despite_bitmap_collisions(
    spark, monkeypatch
):
    df, keys_df = spark.range(5000), spark.range(100)
    assert skew.prefilter_by_keys(df, keys_df, "id").count() == 100
    monkeypatch.setattr(skew, "BITMAP_WORDS", 4)
    retained_ids = {
        row.id for row in skew.prefilter_by_keys(df, keys_df, "id").collect()
    }
    assert retained_ids > set(range(100)) and len(retained_ids) < 2500


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
