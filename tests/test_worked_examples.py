"""Query tests on small inputs with hand-computed results: ties, bounds, nulls and (0, 0)."""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from meterflow.plans import dashboards, ingest, live, statistics, tracks, traffic
from meterflow.schemas import CAPTURES
from tests.support import create_capture_df, ride, collect_sorted_tuples

MINUTE, HOUR = 60_000, 3_600_000
# Points with well-known geohashes: s000000, zzzzzzz, 0000000 and u4pruyd.
ZERO = (0.0, 0.0)
TOP = (90.0, 180.0)
BOTTOM = (-90.0, -180.0)
JUTLAND = (57.64911, 10.40744)
OUT_OF_RANGE_POINT = (90.5, 0.0)
# Distance spanned by 0.01 degrees of latitude.
STEP_METRES = 1111.949266


@pytest.fixture
def given(spark, tmp_path):
    """Return a capture writer. The schema's first column defaults to a 1-based row number."""

    def write_capture(name, columns, *rows, **defaults):
        id_col = next(iter(CAPTURES[name]))
        records = [
            {id_col: row_number, **defaults, **dict(zip(columns.split(), row))}
            for row_number, row in enumerate(rows, start=1)
        ]
        create_capture_df(spark, name, records).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    return write_capture


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, *columns: collect_sorted_tuples(
        query(spark, str(tmp_path)), *columns
    )


def make_local_time(minutes):
    """Return the local datetime `minutes` after midnight on Sunday, 1 March 2015."""
    return (
        None if minutes is None else datetime(2015, 3, 1) + timedelta(minutes=minutes)
    )


TIME_COLUMNS = "tpep_pickup_datetime tpep_dropoff_datetime"
LOCATION_COLUMNS = " ".join(ride(ZERO, ZERO))
READING_COLUMNS = "trip_id event_ms tip_amount total_amount"
CUTOFF_MINUTES = 2 * 24 * 60


def test_recent_events_break_ties_by_arrival_and_keep_nulls(given, result):
    rows = [
        (5, "a", OUT_OF_RANGE_POINT),
        (None, "b", ZERO),
        (5, None, None),
        (6, "d", (None, 1.0)),
    ]
    given("trip_events", "event_ms event_type geo", *rows, *[(0, "old", ZERO)] * 498)
    actual = result(
        dashboards.recent_events, "row_no", "event_seq", "event_type", "lat", "lon"
    )
    assert actual[:3] == [
        (1, 4, "d", None, 1),
        (2, 3, None, None, None),
        (3, 1, "a", 90.5, 0),
    ]
    assert actual[-1] == (500, 6, "old", 0, 0)


def test_heatmap_pyramid_keeps_zero_and_boundary_coordinates(given, result):
    rows = [
        ("a", ZERO),
        ("A", ZERO),
        ("a", (1.0, 1.0)),
        (None, TOP),
        ("a", OUT_OF_RANGE_POINT),
        ("a", None),
    ]
    given("trip_events", "trip_id geo", *rows)
    cells = {
        cell: tuple(metrics) for cell, *metrics in result(dashboards.heatmap_pyramid)
    }
    assert len(cells) == 7 + 4 + 7
    assert cells["s00"] == approx((3, 3, 2, 1 / 3, 1 / 3))
    assert (cells["s000000"], cells["zzzzzzz"]) == ((7, 2, 2, 0, 0), (7, 1, 0, 90, 180))


def test_view_counts_use_inclusive_bounds_and_first_five_types_by_name(given, result):
    rows = [(10, "b"), (20, "b"), (9, "b"), (21, "b"), (None, "b"), (15, None)]
    given(
        "trip_events",
        "event_ms event_type",
        *rows,
        *((15, event_type) for event_type in "Zacdé"),
    )
    views = [
        (10, 20, None),
        (None, None, "b"),
        (20, 10, None),
        (None, None, "B"),
        (21, None, None),
    ]
    given("dashboard_views", "from_ms to_ms event_type", *views)
    assert result(dashboards.view_event_counts) == [
        *(
            (1, event_type, rank, 1 + (event_type == "b"))
            for rank, event_type in enumerate("Zabcd", 1)
        ),
        (2, "b", 1, 4),
        (5, "b", 1, 1),
    ]


def test_view_heatmaps_use_inclusive_bounds_and_fall_back_to_precision_seven(
    given, result
):
    rows = [
        (1, ZERO),
        (2, ZERO),
        (1, TOP),
        (1, BOTTOM),
        (None, ZERO),
        (1, OUT_OF_RANGE_POINT),
    ]
    given("trip_events", "event_ms geo", *rows)
    views = [
        (15, (0.0, 0.0, 0.0, 0.0), None),
        (1, (0.0, None, None, None), 1),
        (None, None, 0),
    ]
    given("dashboard_views", "cell_length viewport to_ms", *views)
    expected = [(1, "s000000", 2, 0, 0), (2, "s", 1, 0, 0), (2, "z", 1, 90, 180)]
    assert result(dashboards.view_heatmaps) == expected


def test_view_series_average_windows_in_buckets_sized_by_time_range(given, result):
    rows = [("a", 0, 1.0, 11.0), ("b", 29_999, 30.0, 130.0), ("c", 30_000, 2.0, 2.0)]
    given("trip_events", READING_COLUMNS, *rows)
    given(
        "dashboard_views",
        "from_ms to_ms",
        (30_000, 1_530_000),
        (0, 1_500_001),
        (30_001, 99_000),
    )
    expected = [(1, 30_000, 15_000, 1, 30), (2, 0, MINUTE, 2, 20)]
    assert result(dashboards.view_tip_series) == expected


def test_overview_deltas_use_readings_before_time_range(given, result):
    start, end = dashboards.FROM_MS, dashboards.TO_MS
    rows = [
        ("a", 0, 0.0, 1.0),
        ("a", start - 15_001, 1.0, 10.0),
        ("a", start - 1, 2.0, 21.0),
    ]
    rows += [("a", start, 5.0, 34.0), ("a", end, 9.0, 99.0), ("a", end + 1, 9.0, 99.0)]
    given("trip_events", READING_COLUMNS, *rows, geo=ZERO, event_type="route")
    assert result(dashboards.overview_dashboard_job) == [
        ("counts", "route", 2, None, None),
        ("heatmap", "s000000", 2, 0, 0),
        ("tips", str(start), 20, None, None),
    ]


def test_retry_chain_ends_when_gap_exceeds_five_minutes(given, result):
    rows = [(ms, "a", "{") for ms in (300_000, 0, 300_000, 600_001, 600_002)]
    non_retries = [(1, "b", "{"), (1, "a", "{ "), (1, "a", None), (2, "a", None)]
    given("gateway_requests", "received_ms remote_addr body", *rows, *non_retries)
    expected = [(1, "a", 2, 2, 300_000), (3, "a", 2, 3, 300_000), (5, "a", 4, 2, 1)]
    assert result(ingest.request_retries) == expected


def test_rerun_overwrites_only_windows_after_boundary(given, result):
    boundary_ms = 1_704_866_400_000
    arrival_cutoff_ms = 1_704_909_600_000
    rows = [
        ("a", boundary_ms - 1, 1.0, 5.0, 0),
        ("b", boundary_ms, 1.0, 5.0, arrival_cutoff_ms - 1),
    ]
    rows += [
        ("c", boundary_ms + 15_000, 1.0, 1.0, 0),
        ("d", boundary_ms - 15_001, 1.0, 5.0, arrival_cutoff_ms),
    ]
    given("trip_events", f"{READING_COLUMNS} arrival_ms", *rows)
    expected = [
        (boundary_ms, 20, 1),
        (boundary_ms + 15_000, 25, 2),
        (boundary_ms + 30_000, None, 2),
    ]
    assert result(statistics.statistics_rerun_job) == expected


def test_breakdown_distinguishes_null_code_from_subtotal(given, result):
    rows = [
        ("a", 0, 1.0, 5.0, 1),
        ("a", HOUR - 1, 3.0, 7.0, None),
        (None, 0, 9.0, 9.0, 2),
    ]
    given("trip_events", f"{READING_COLUMNS} vendor_id", *rows, payment_type=2)
    assert result(statistics.tip_percent_breakdown) == [
        (0, "all", None, None, 1, 3, 7, 75),
        (0, "both", None, 2, 1, 2, 2, None),
        (0, "both", 1, 2, 1, 1, 5, 25),
        (0, "payment", None, 2, 1, 3, 7, 75),
        (0, "vendor", None, None, 1, 2, 2, None),
        (0, "vendor", 1, None, 1, 1, 5, 25),
    ]


def test_tip_heatmap_drops_deltas_with_invalid_coordinates(given, result):
    rows = [
        ("a", 1, None, 2.0, JUTLAND),
        ("a", 2, 5.0, 20.0, ZERO),
        ("a", 2, 6.0, 23.0, JUTLAND),
    ]
    given(
        "trip_events",
        f"{READING_COLUMNS} geo",
        *rows,
        ("b", 1, 1.0, 2.0, OUT_OF_RANGE_POINT),
    )
    assert result(statistics.tip_percent_heatmap) == [("u4pruy", 2, 1, 1, 5, 25)]


def test_reconciliation_reports_windows_with_events_at_least_one_second_late(
    given, result
):
    rows = [("a", 15_999, 0.0, 1.0), ("b", 0, 0.0, 2.0), ("c", 46_000, 0.0, 4.0)]
    given(
        "trip_events",
        READING_COLUMNS,
        *rows,
        ("d", 44_999, 1.0, 8.0),
        ("e", 15_000, 0.0, 16.0),
    )
    expected = [
        (30_000, "different", 0, 1, 0, 17),
        (45_000, "missing", None, None, 1, 8),
    ]
    assert result(statistics.live_backfill_reconciliation) == expected


def test_trip_summary_uses_last_non_null_values_and_skips_invalid_coordinates(
    given, result
):
    rows = [("a", 1, 9.0, (1.0, 5.0), "pickup"), ("a", 2, 7.0, ZERO, "dropoff")]
    rows += [("a", 2, None, (1.01, 5.0), None), ("b", 4, None, TOP, "Pickup")]
    rows += [("b", None, 1.0, BOTTOM, "pickup"), ("b", 3, None, None, "dropoff")]
    given("trip_events", "trip_id event_ms total_amount geo event_type", *rows)
    assert result(tracks.trip_summaries) == [
        ("a", 3, 1, 2, None, None, 7, approx(STEP_METRES), True),
        ("b", 2, 3, 4, None, None, None, 0, False),
    ]


def test_meter_faults_compare_against_previous_valid_reading(given, result):
    rows = [(0, 9.0, (1.0, 5.0)), (1000, None, ZERO), (20_000, 7.0, (1.01, 5.0))]
    given(
        "trip_events",
        "event_ms total_amount geo",
        *rows,
        (41_000, 7.0, (1.0, 5.0)),
        trip_id="a",
    )
    expected = [
        (3, "position_jumped", "a", 1, approx(STEP_METRES)),
        (3, "total_fell", "a", 1, 2),
    ]
    assert result(tracks.meter_faults) == expected


def test_average_speed_uses_inclusive_bounds_and_ratio_of_sums(given, result):
    rows = [(0, 0.0), (36_000, 1.0), (36_000, 1.0), (50_000, None), (336_000, 1.0)]
    rows += [(636_001, 2.0), (672_000, 3.0), (700_000, 2.5)]
    given("trip_events", "event_ms trip_distance", *rows, trip_id="a", geo=JUTLAND)
    assert result(tracks.average_speed_map) == [
        ("u4pruy", 19, 2, 1, approx(5.6), approx(60 / 5.6))
    ]


def test_hourly_revenue_accrual_treats_dropoff_as_exclusive(given, result):
    rows = [
        (30, 120, 3.0, 9.0),
        (60, 60, None, -4.0),
        (10, 5, 1.0, 1.0),
        (None, 5, 1.0, 1.0),
    ]
    given(
        "trips",
        f"{TIME_COLUMNS} tip_amount total_amount",
        *(
            (make_local_time(start), make_local_time(end), *amounts)
            for start, end, *amounts in rows
        ),
    )
    expected = [
        (make_local_time(0), 1, 30, 1, 3, 50),
        (make_local_time(60), 2, 60, 2, 2, None),
    ]
    assert result(traffic.hourly_accrued_revenue) == expected


def test_top_cells_break_ties_by_geohash_and_report_share_of_all_pickups(given, result):
    points = [TOP, TOP, ZERO, BOTTOM, *((float(lat), 1.0) for lat in range(1, 14))]
    given(
        "trips",
        "pickup_latitude pickup_longitude",
        *points,
        tpep_pickup_datetime=make_local_time(119),
    )
    actual = result(traffic.hourly_top_pickup_cells)
    assert actual[:2] == [
        (7, 1, 1, "zzzzzzz", 2, 2 / 16),
        (7, 1, 2, "0000000", 1, 1 / 16),
    ]
    assert [row[2] for row in actual] == list(range(1, 11))


def test_cumulative_net_flow_resets_at_midnight(given, result):
    rows = [
        (0, 60, TOP, TOP),
        (1439, 1440, TOP, TOP),
        (None, 61, TOP, TOP),
        (5, 6, ZERO, ZERO),
    ]
    given(
        "trips",
        f"{TIME_COLUMNS} {LOCATION_COLUMNS}",
        *(
            (make_local_time(start), make_local_time(end), *pickup, *dropoff)
            for start, end, pickup, dropoff in rows
        ),
    )
    hourly_flows = [
        (0, 1, 0, -1, -1),
        (60, 0, 2, 2, 1),
        (1380, 1, 0, -1, 0),
        (1440, 0, 1, 1, 1),
    ]
    assert result(traffic.cell_net_flow) == [
        ("zzzzzz", make_local_time(minutes), *metrics)
        for minutes, *metrics in hourly_flows
    ]


def test_flows_use_nearest_rank_duration_percentiles_and_count_reverse_trips(
    given, result
):
    rows = [(minutes, BOTTOM, TOP) for minutes in (4, 1, 3, 2, 0)] + [(9, TOP, BOTTOM)]
    rows += [(1, TOP, TOP), (1, ZERO, TOP)]
    rows = [
        (make_local_time(0), make_local_time(minutes), *pickup, *dropoff)
        for minutes, pickup, dropoff in rows
    ]
    given("trips", f"{TIME_COLUMNS} {LOCATION_COLUMNS}", *rows, total_amount=2.0)
    assert result(traffic.origin_destination_flows) == [
        ("000000", "zzzzzz", 4, 120, 240, 0, 8, 0, 1),
        ("zzzzzz", "000000", 1, 540, 540, 0, 2, 0, 4),
        ("zzzzzz", "zzzzzz", 1, 60, 60, 0, 2, 0, 1),
    ]


def test_back_to_back_trips_do_not_overlap(given, result):
    intervals = [(0, 0.5), (0.5, 5), (2, 2), (3.25, 3.5), (4, 1)]
    given(
        "trips",
        TIME_COLUMNS,
        *((make_local_time(start), make_local_time(end)) for start, end in intervals),
    )
    expected = [
        (make_local_time(0), 2, 1, 1, 1),
        (make_local_time(3), 1, 1, 2, 1),
        (make_local_time(5), 0, 1, 0, 0),
    ]
    assert result(traffic.active_trips_timeline) == expected


def test_completed_trip_pairs_first_pickup_and_dropoff_in_any_arrival_order(
    given, result
):
    rows = [("a", "dropoff", HOUR, 0), ("a", "pickup", HOUR, 1), ("a", "pickup", 5, 2)]
    rows += [("b", "pickup", 0, 3), ("c", "pickup", 0, 3), ("d", "pickup", 0, HOUR + 1)]
    rows += [
        (trip_id, "dropoff", 6 * HOUR + (trip_id == "c"), 6 * HOUR) for trip_id in "bcd"
    ]
    given("trip_events", "trip_id event_type event_ms arrival_ms", *rows, geo=ZERO)
    common_values = (0, 0, 0, 0, None, None)
    expected = [("a", HOUR, HOUR, *common_values), ("b", 0, 6 * HOUR, *common_values)]
    assert result(live.stream_completed_trips) == expected


def test_trip_state_upsert_keeps_latest_event_including_nulls(given, result):
    rows = [
        (9, "route", 5.0),
        (9, "route", None),
        (1, "dropoff", 7.0),
        (None, "route", 8.0),
    ]
    given(
        "trip_events",
        "event_ms event_type total_amount",
        *rows,
        trip_id="a",
        arrival_ms=0,
    )
    expected = [("a", 2, 9, "route", None, None, None, None, 3, True)]
    assert result(live.stream_trip_state_upsert) == expected


def test_live_heatmap_accepts_event_times_within_ten_minutes_of_arrival(given, result):
    rows = [
        (299_999, "pickup", ZERO),
        (300_000, "pickup", ZERO),
        (899_999, "Pickup", ZERO),
    ]
    rows += [
        (900_000, "dropoff", TOP),
        (900_000, "dropoff", OUT_OF_RANGE_POINT),
        (None, "pickup", ZERO),
    ]
    given("trip_events", "event_ms event_type geo", *rows, arrival_ms=900_000)
    expected = [
        (900_000, "s000000", 2, 1, 0, 0, 0),
        (1_800_000, "zzzzzzz", 1, 0, 1, 90, 180),
    ]
    assert result(live.stream_live_heatmap) == expected


def test_valid_event_falls_in_five_sliding_windows_and_dropped_event_in_none(
    given, result
):
    rows = [
        ("a", MINUTE - 1, 1.0, 5.0),
        ("a", 600_001, 50.0, 90.0),
        ("a", MINUTE, 3.0, 7.0),
    ]
    given("trip_events", READING_COLUMNS, *rows, arrival_ms=0)
    assert result(live.stream_sliding_tip_percent) == [
        (MINUTE, None, 1, 1, 5, 25),
        *((end * MINUTE, None, 2, 3, 7, 75) for end in range(2, 6)),
        (6 * MINUTE, None, 1, 2, 2, None),
    ]


def test_session_spans_gap_of_exactly_five_minutes(given, result):
    rows = [
        ("a", 0, 7, "dropoff"),
        ("a", 300_000, None, "route"),
        (None, 500_000, 0, "dropoff"),
    ]
    given(
        "trip_events",
        "remote_addr arrival_ms event_ms event_type",
        *rows,
        ("a", 600_001),
    )
    expected = [("a", 0, 300_000, 2, 1, -7), ("a", 600_001, 600_001, 1, 0, None)]
    assert result(live.stream_sender_sessions) == expected
