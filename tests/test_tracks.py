import math
import random
import time
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from meterflow.functions.geo import point
from meterflow.operators import tracks
from meterflow.operators.increments import compute_trip_steps
from meterflow.operators.simplify import simplify_tracks
from meterflow.plans.shared_sql import GEO, TIMED_EVENTS, usable
from meterflow.plans.tracks import route_simplification
from meterflow.sources.captures import read_capture
from tests.support import T0, events, setting, run_duckdb_query, collect_sorted_tuples

MINUTE_MS = 60_000


def simplify_interior_points(points):
    """Return the interior points retained by recursive Douglas-Peucker simplification."""
    first, *interior, last = (
        complex(84_200 * p["lon"], 111_200 * p["lat"]) for p in points
    )

    def compute_distance_mm(point):
        fraction = (
            min(1, max(0, ((point - first) / (last - first)).real))
            if last != first
            else 0
        )
        return math.floor(1000 * abs(point - first - fraction * (last - first)) + 0.5)

    distances_mm = [compute_distance_mm(point) for point in interior]
    if max(distances_mm, default=0) <= 25_000:
        return []
    pivot = distances_mm.index(max(distances_mm)) + 1
    return [
        *simplify_interior_points(points[: pivot + 1]),
        points[pivot],
        *simplify_interior_points(points[pivot:]),
    ]


def simplify_tracks_recursively(data_dir):
    query = f"""
        select event_seq, trip_id, geo.lat as lat, geo.lon as lon from {TIMED_EVENTS}
        where {usable(*GEO)} order by trip_id, event_ms, event_seq"""
    rows = []
    for trip_id, track in groupby(
        run_duckdb_query(query, data_dir), key=lambda point: point["trip_id"]
    ):
        track = list(track)
        simplified = (
            track
            if len(track) == 1
            else [track[0], *simplify_interior_points(track), track[-1]]
        )
        rows += [
            (p["event_seq"], trip_id, point_no, p["lat"], p["lon"])
            for point_no, p in enumerate(simplified, 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["data_dir", "rough_dir"])
def test_simplified_tracks_match_recursive_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert collect_sorted_tuples(
        route_simplification(spark, folder)
    ) == simplify_tracks_recursively(folder)


def test_chunking_long_tracks_does_not_change_result(spark, tmp_path, small_slices):
    rng = random.Random(8)
    paths = {
        "wander": [
            (40.7 + n * 1e-4, -74 + math.sin(n / 9) / 500 + rng.gauss(0, 1e-4))
            for n in range(400)
        ],
        "lattice": [
            (40.7 + rng.randrange(3) / 1000, -74 + n // 30 / 100) for n in range(150)
        ],
        "stuck": [(40.7, -74.0)] * 300,
        "": [(40.7, -74.0)],
    }
    rows = [
        {"trip_id": trip_id, "event_ms": T0, "geo": coords}
        for trip_id in paths
        for coords in paths[trip_id]
    ]
    events(spark, rows).write.parquet(f"{tmp_path}/trip_events.parquet")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        events_df = read_capture(spark, tmp_path, "trip_events")
        actual = collect_sorted_tuples(simplify_tracks(events_df, piece_points=100))
    assert actual == simplify_tracks_recursively(tmp_path)


SAMPLE_POINTS = [
    (40.7, -74.0),
    (40.71, -74.0),
    (40.7, -73.99),
    (40.72, -73.98),
    (40.7001, -74.0),
]


def test_tracks_with_repeated_points_match_recursive_reference(spark, tmp_path):
    rng = random.Random(3)
    paths = {
        "two": SAMPLE_POINTS[:2] * 200,
        "five": SAMPLE_POINTS * 120,
        "any": rng.choices(SAMPLE_POINTS, k=900),
    }
    rows = [
        {"trip_id": trip_id, "event_ms": T0, "geo": coords}
        for trip_id in paths
        for coords in paths[trip_id]
    ]
    events(spark, rows).write.parquet(f"{tmp_path}/trip_events.parquet")
    assert collect_sorted_tuples(
        route_simplification(spark, tmp_path)
    ) == simplify_tracks_recursively(tmp_path)


def test_long_cyclic_track_is_simplified_in_linear_time(spark):
    vertices = F.array(
        *(point(F.lit(lat), F.lit(lon)) for lat, lon in SAMPLE_POINTS[:3])
    )
    track_df = spark.range(200_000).selectExpr(
        "'a' trip_id", "id event_seq", "id event_ms"
    )
    track_df = track_df.withColumn(
        "geo", vertices[(F.col("event_seq") / 2 % 3).cast("int")]
    )
    start_time = time.monotonic()
    actual = collect_sorted_tuples(simplify_tracks(track_df), "event_seq")
    assert time.monotonic() - start_time < 120
    assert actual == [(seq,) for seq in [*range(0, 199_998, 2), 199_999]]


def test_deltas_follow_event_time_and_sum_to_last_reading(spark):
    readings = [(2, 7.0), (1, 5.0), (2, 7.0), (3, None), (4, 9.0), (None, 99.0)]
    rows = [
        {"trip_id": "", "event_ms": ms, "total_amount": total} for ms, total in readings
    ]
    actual = collect_sorted_tuples(
        compute_trip_steps(events(spark, rows)), "step_no", "event_seq", "total_delta"
    )
    assert actual == [(1, 2, 5), (2, 1, 2), (3, 3, 0), (4, 4, -7), (5, 5, 9)]


def test_lifecycle_audit_uses_inclusive_pickup_and_dropoff_bounds(spark):
    sequences = {
        "sound": [("route", 0), ("pickup", 0), ("dropoff", 2), ("route", 2)],
        "reversed": [("dropoff", 0), ("route", 1), ("pickup", 2)],
        "open": [("route", 0), ("pickup", 1), (None, 4)],
    }
    rows = [
        {
            "trip_id": trip_id,
            "event_type": event_type,
            "event_ms": T0 + minute * MINUTE_MS,
        }
        for trip_id, sequence in sequences.items()
        for event_type, minute in sequence
    ]
    assert collect_sorted_tuples(tracks.audit_lifecycles(events(spark, rows))) == [
        ("open", 1, 0, 1, 1, 1),
        ("reversed", 1, 1, 0, 3, 0),
    ]


def test_standstill_spans_slice_boundaries(spark, small_slices):
    stationary_event = {"trip_id": "stuck", "trip_distance": 0.4}
    minutes = [*range(500), 504, 510, 512]
    rows = [
        stationary_event | {"event_ms": T0 + n * MINUTE_MS, "total_amount": n / 2}
        for n in minutes
    ]
    standstills_df = tracks.find_standstills(events(spark, rows))
    assert collect_sorted_tuples(standstills_df, "start_ms", "events", "charged") == [
        (T0, 501, 252),
        (T0 + 510 * MINUTE_MS, 2, 1),
    ]


def test_event_appears_in_every_snapshot_until_stale(spark):
    rows = [
        {"trip_id": "a", "event_ms": T0 + 1},
        {"trip_id": "a", "event_ms": T0 + 3 * MINUTE_MS, "event_type": "dropoff"},
    ]
    snapshots_df = tracks.build_fleet_snapshots(events(spark, rows), every_ms=MINUTE_MS)
    assert collect_sorted_tuples(snapshots_df, "snapshot_ms", "event_seq") == [
        (T0 + MINUTE_MS, 1),
        (T0 + 2 * MINUTE_MS, 1),
    ]
