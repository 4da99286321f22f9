import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.operators.ordered import (
    SlicedOrdering,
    lag_before,
    last_before,
    look_back,
    max_before,
    add_row_numbers,
    sum_before,
    with_previous,
)
from meterflow.operators.ranges import explode_range, join_ranges
from tests.support import setting, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", None, "", f"key {rng.randrange(200)}"]),
            rng.choice(["a", "a", "a", "Z", "é", '"\\', "😀"]),
            seq,
            rng.randrange(-50, 50) if rng.random() < 0.02 else None,
        )
        for seq in rng.sample(range(10**6), 3000)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_look_back_matches_sequential_scan(spark, small_slices, rows, keys):
    df = spark.createDataFrame(rows, "key string, name string, seq long, value long")
    actual_df = look_back(
        df,
        keys,
        ["name", "seq"],
        last=last_before("value"),
        most=max_before("value"),
        total=sum_before("value"),
    )
    expected, values_by_key = [], {}
    for key, _, seq, value in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key.setdefault(key if keys else None, [])
        last = preceding[-1] if preceding else None
        expected.append((seq, last, max(preceding, default=None), sum(preceding)))
        if value is not None:
            preceding.append(value)
    assert collect_sorted_tuples(actual_df, "seq", "last", "most", "total") == sorted(
        expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_lag_matches_native_window_lag(spark, small_slices, rows, keys):
    df = spark.createDataFrame(rows, "key string, name string, seq long, value long")
    window = Window.partitionBy(*keys).orderBy("name", "seq")
    lags = {"a": F.lag("seq").over(window), "b": F.lag("value").over(window)}
    actual_df = with_previous(df, keys, ["name", "seq"], a="seq", b="value")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.withColumns(lags)
    )
    look_back_df = look_back(df, keys, ["name", "seq"], a=lag_before("seq"))
    assert collect_sorted_tuples(look_back_df) == collect_sorted_tuples(
        actual_df.drop("b")
    )


def test_look_back_pass_can_reference_previous_pass_columns(spark, small_slices):
    df = spark.range(1000)
    actual_df = SlicedOrdering(df, [], ["id"]).look_back(
        df, {"place": sum_before(F.lit(1))}, {"triangle": sum_before("place")}
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, n, n * (n - 1) // 2) for n in range(1000)
    ]


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark):
    df = spark.range(40_000).selectExpr("'stuck' as key", "0L as time", "id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = add_row_numbers(df, ["key"], ["time", "id"], "place")
        counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("place = id + 1"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 40_000 / 4


def test_range_join_matches_nested_loop_join(spark):
    rng = random.Random(5)
    times = [
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(200)
    ]
    bounds = [*times, None, None, -(2**63), 2**63 - 1]
    ranges = [
        (range_id, rng.choice(bounds), rng.choice(bounds)) for range_id in range(200)
    ]
    ranges.append((200, None, None))
    joined_df = join_ranges(
        spark.createDataFrame([(time,) for time in [*times, None]], "time long"),
        "time",
        spark.createDataFrame(ranges, "no long, from_ms long, to_ms long"),
    )
    assert collect_sorted_tuples(joined_df, "no", "time") == sorted(
        (range_id, time)
        for range_id, low, high in ranges
        for time in times
        if (low is None or low <= time) and (high is None or time <= high)
    )


def test_explode_range_handles_long_short_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(-3, 9000), (5, 5), (7, 6), (None, 1)], "first long, last long"
    )
    exploded_df = explode_range(ranges_df, "step", F.col("first"), F.col("last"))
    assert collect_sorted_tuples(exploded_df, "first", "step") == [
        (-3, n) for n in range(-3, 9001)
    ] + [(5, 5)]


def test_explode_range_spreads_large_range_across_partitions(spark):
    exploded_df = explode_range(
        spark.range(1, numPartitions=1), "minute", F.lit(0), F.lit(1_051_200)
    )
    partition_sizes = collect_sorted_tuples(
        exploded_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == 8
        and sum(size for (size,) in partition_sizes)
        == 1_051_201
        > 7 * max(partition_sizes)[0]
    )
