import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meterflow.operators import sketches
from meterflow.operators.archive import sample_trips
from meterflow.plans import archive
from meterflow.plans.shared_sql import GEO, TIMED_EVENTS, floor_to, geohash, on_globe
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)


def test_approx_distinct_trips_is_exact_at_low_cardinality(spark, rough_dir):
    exact_sql = f"""
        select width_ms, {floor_to("event_ms", "width_ms")} as bucket_ms, cell, count(*) as events,
            count(distinct trip_id) as trips
        from (
            select *, unnest([3600000, 86400000]) as width_ms
            from (
                select *, unnest([{geohash(*GEO, 6)}, 'all']) as cell
                from {TIMED_EVENTS} where {on_globe(*GEO)}))
        group by 1, 2, 3"""
    actual = collect_dicts(archive.approx_distinct_trips(spark, rough_dir))
    assert_same_rows(actual, run_duckdb_query(exact_sql, rough_dir))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(120_000).selectExpr(
        "if(id = 0, '', string(id)) as trip_id",
        "id % 2 * 3600000 as event_ms",
        "named_struct('lat', double(id % 3), 'lon', 0D) as geo",
    )

    def collect_estimates(df):
        return collect_sorted_tuples(
            sketches.estimate_distinct_trips(sketches.build_hourly_trip_sketches(df))
        )

    baseline = collect_estimates(events_df)
    assert all(
        estimate == pytest.approx(count, rel=0.04) for *_, count, estimate in baseline
    )
    with_duplicates = collect_estimates(events_df.union(events_df).repartition(5))
    assert [row[-1] for row in with_duplicates] == [row[-1] for row in baseline]


@pytest.mark.parametrize("folder", ["data_dir", "rough_dir"])
def test_lag_percentiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    lags_by_group = defaultdict(list)
    statement = (
        "select remote_addr, arrival_ms - event_ms as lag from trip_events order by lag"
    )
    for row in run_duckdb_query(f"from ({statement}) where lag is not null", folder):
        for group in ((False, row["remote_addr"]), (True, None)):
            lags_by_group[group].append(row["lag"])
    actual = collect_dicts(archive.approx_arrival_lag(spark, folder))
    assert len(actual) == len(lags_by_group)
    for row in actual:
        sorted_lags = lags_by_group[row["is_total"], row["remote_addr"]]
        assert row["events"] == len(sorted_lags)
        assert (row["min_lag_ms"], row["max_lag_ms"]) == (
            sorted_lags[0],
            sorted_lags[-1],
        )
        for percentile in sketches.LAG_PERCENTILES:
            lag = row[f"p{percentile}_lag_ms"]
            ranks = range(
                bisect_left(sorted_lags, lag) + 1, bisect_right(sorted_lags, lag) + 1
            )
            rank_error = min(
                abs(rank - percentile / 100 * len(sorted_lags)) for rank in ranks
            )
            assert rank_error <= 0.002 * len(sorted_lags) + 1


def test_sample_keeps_all_events_of_sampled_trips(spark, rough_dir):
    sample = collect_dicts(archive.sample_whole_trips(spark, rough_dir))
    sampled_ids = {row["trip_id"] for row in sample}
    all_events = run_duckdb_query(
        f"select {', '.join(sample[0])} from trip_events", rough_dir
    )
    assert None not in sampled_ids
    assert_same_rows(
        sample, [row for row in all_events if row["trip_id"] in sampled_ids]
    )


def test_sample_keeps_ten_percent_independently_of_other_rows(spark):
    ids_df = spark.range(50_000).select(
        "id", F.col("id").cast("string").alias("trip_id")
    )
    sample = collect_sorted_tuples(sample_trips(ids_df), "id")
    assert abs(len(sample) - 5000) <= math.sqrt(50_000)
    subset_sample_df = sample_trips(ids_df.filter("id < 999").repartition(3))
    assert collect_sorted_tuples(subset_sample_df, "id") == [
        row for row in sample if row[0] < 999
    ]
