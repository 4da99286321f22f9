from meterflow.operators import dashboard, statistics
from meterflow.schemas import STATISTICS, to_ddl
from tests.support import T0, events, collect_sorted_tuples

HOUR = 3_600_000


def create_statistics_df(spark, window_sums):
    """Build a statistics DataFrame from {window end offset from T0 in ms: (tip, total)}."""
    rows = [
        (
            T0 + offset_ms,
            1,
            float(tip),
            float(total),
            100 * tip / (total - tip) if total != tip else None,
        )
        for offset_ms, (tip, total) in window_sums.items()
    ]
    return spark.createDataFrame(rows, to_ddl(STATISTICS))


def test_unweighted_mean_differs_from_weighted_percentage(spark):
    windows_df = create_statistics_df(
        spark, {15_000: (1, 3), 30_000: (0, 18), 45_000: (0, 0), 60_000: (1, 5)}
    )
    downsampled_df = statistics.downsample(windows_df, [60_000])
    columns = ("bucket_ms", "windows", "mean_percent", "weighted_percent")
    assert collect_sorted_tuples(downsampled_df, *columns) == [
        (T0, 3, 25, 5),
        (T0 + 60_000, 1, 25, 25),
    ]
    series_df = dashboard.tip_series_between(windows_df, T0, T0 + HOUR)
    assert collect_sorted_tuples(series_df) == [
        (T0, 60_000, 2, 25),
        (T0 + 60_000, 60_000, 1, 25),
    ]


def test_anomaly_baseline_lookback_is_exactly_one_hour(spark):
    baseline_sums = {15_000 * step: (1, 11) for step in range(1, 11)}
    for offset_ms, baseline_count, is_anomaly in (
        (HOUR + 15_000, 10, True),
        (HOUR + 30_000, 9, False),
    ):
        flagged = collect_sorted_tuples(
            statistics.flag_anomalies(
                create_statistics_df(spark, baseline_sums | {offset_ms: (5, 15)})
            )
        )
        assert flagged[-1] == (T0 + offset_ms, 50, baseline_count, 10, is_anomaly)


def test_event_counts_are_limited_by_type_name_not_frequency(spark):
    events_df = events(
        spark, [{"event_type": event_type} for event_type in [*"ffffedcbA", None]]
    )
    assert collect_sorted_tuples(dashboard.count_events_by_type(events_df)) == [
        (event_type, 1) for event_type in "Abcde"
    ]
