"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from meterflow.plans import dashboards, statistics, tracks, traffic
from meterflow.sources import scratch
from tests.support import collect_sorted_tuples


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (statistics.tip_percent, 2),
        (statistics.trip_deltas, 1),
        (tracks.trip_summaries, 1),
        (tracks.trip_lifecycle_audit, 1),
        (tracks.trip_standstills, 1),
        (tracks.meter_faults, 1),
        (dashboards.geo_heatmap, 1),
        (dashboards.view_heatmaps, 1),
        (dashboards.recent_events, 0),
        (traffic.hourly_accrued_revenue, 4),
    ],
)
def test_queries_stay_in_jvm_with_expected_shuffle_count(
    spark, tiny_dir, plan_of, query, shuffles
):
    operators = extract_operators(plan_of(query(spark, tiny_dir)))
    assert operators.count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )


def test_tip_percent_prunes_columns_and_pushes_down_filters(spark, tiny_dir, plan_of):
    plan = plan_of(statistics.tip_percent(spark, tiny_dir))
    [schema] = re.findall("ReadSchema: (.*)", plan)
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["event_seq", "trip_id", "event_ms", "tip_amount", "total_amount"]
    assert "IsNotNull(trip_id), IsNotNull(event_ms)" in plan


def test_uses_sort_merge_join_above_broadcast_threshold(
    spark, tiny_dir, plan_of, monkeypatch
):
    broadcast_df = dashboards.view_event_counts(spark, tiny_dir)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    sort_merge_df = dashboards.view_event_counts(spark, tiny_dir)
    assert "BroadcastHashJoin" in extract_operators(plan_of(broadcast_df))
    assert "SortMergeJoin" in extract_operators(plan_of(sort_merge_df))
    assert collect_sorted_tuples(sort_merge_df) == collect_sorted_tuples(broadcast_df)


def test_tip_percent_series_sorts_only_events_in_time_range(spark, tiny_dir, plan_of):
    plan = plan_of(dashboards.tip_percent_series(spark, tiny_dir))
    start_ms = dashboards.FROM_MS - 15_000
    scans = re.findall("PushedFilters: .*", plan)
    history_scans = [
        scan for scan in scans if f"GreaterThanOrEqual(event_ms,{start_ms})" not in scan
    ]
    assert (
        len(history_scans) == 1 and f"LessThan(event_ms,{start_ms})" in history_scans[0]
    )
    assert "partial_max(struct(event_ms" in plan
