"""Simplify trip tracks with the Douglas-Peucker algorithm.

Between two retained points, the point farthest from the chord joining them is retained if it
exceeds the tolerance, and both sides are processed recursively. Typical tracks are simplified in
batches with NumPy. A track too large for one task is first split into segments by the same
algorithm using Spark aggregations; the segments are independent, so the result is the same.
"""

import math
import sys
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    is_valid_gps_fix,
)
from meterflow.operators.increments import EVENT_TIME_ORDER, filter_timed_trip_events
from meterflow.operators.ordered import add_row_numbers
from meterflow.session import shuffle_partitions
from meterflow.sources.scratch import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SEGMENT_POINTS = 1_000_000

_MIN_SPLIT_POINTS = 5000
_GROWTH_PER_PASS = 1.2
_STALL_RATIO = 0.99
_LEVELS_PER_ROUND = 24
_POINTS_PER_LOCATION = 8
_SEGMENT_KEYS = ("trip_id", "piece")
_POINT_COLUMNS = (*EVENT_TIME_ORDER, "lat", "lon")


def simplify_tracks(
    events: DataFrame,
    tolerance_metres: float = 25,
    piece_points: int = MAX_SEGMENT_POINTS,
) -> DataFrame:
    """Return the points of each trip's simplified track, numbered by ``point_no``.

    Distances use a planar projection and are compared in millimetres; ties go to the earliest point.
    """
    tolerance_mm = 1000 * tolerance_metres
    gps_events = filter_timed_trip_events(events, is_valid_gps_fix("geo"))
    points = gps_events.select("trip_id", *EVENT_TIME_ORDER, "geo.lat", "geo.lon")
    segments = _assign_segments(points, tolerance_mm, piece_points)
    simplified = (
        segments.repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, *EVENT_TIME_ORDER)
        .mapInArrow(
            partial(_simplify_batches, tolerance_mm=tolerance_mm), segments.schema
        )
    )
    # Deduplicate boundary points: a segment's ID is the event_seq it shares with the previous one.
    simplified = materialize(
        simplified.filter(~F.col("piece").eqNullSafe(F.col("event_seq"))), "kept-points"
    )
    numbered = add_row_numbers(simplified, ["trip_id"], EVENT_TIME_ORDER, "point_no")
    return numbered.select("event_seq", "trip_id", "point_no", "lat", "lon")


def _assign_segments(
    points: DataFrame, tolerance_mm: float, piece_points: int
) -> DataFrame:
    """Split tracks at retained points into segments of bounded size, identified by ``piece``.

    The target size is an even share of the points per task. Splits can be skewed, so each pass
    raises the target, up to the per-task limit of ``piece_points``. If a pass barely shrinks the
    largest segment, any size within that limit is accepted immediately.
    """
    target_size = max(
        points.count() / shuffle_partitions(points.sparkSession), _MIN_SPLIT_POINTS
    )
    points = points.withColumn("piece", F.lit(None).cast("bigint"))
    completed, previous_max_size = [], math.inf
    while True:
        sizes = (
            points.groupBy(*_SEGMENT_KEYS)
            .count()
            .filter(F.col("count") > min(target_size, piece_points))
        )
        oversized, metrics = IterationCheckpointer("long-pieces").save(
            sizes, size=F.count("*"), most=F.max("count")
        )
        if (
            not metrics["size"]
            or _STALL_RATIO * previous_max_size < metrics["most"] <= piece_points
        ):
            return reduce(DataFrame.unionByName, completed, points)
        completed.append(_join_on_segment(points, oversized, metrics["size"], "anti"))
        points = _join_on_segment(points, oversized, metrics["size"], "semi")
        points = materialize(
            _split_segments(points, metrics["size"], tolerance_mm), "pieces"
        )
        target_size = target_size * _GROWTH_PER_PASS
        previous_max_size = metrics["most"]


def _split_segments(
    points: DataFrame, num_segments: int, tolerance_mm: float
) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if within tolerance."""
    point = F.struct(*_POINT_COLUMNS)
    endpoints = points.groupBy(*_SEGMENT_KEYS).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    farthest = F.min(F.struct((-_offset_mm()).alias("minus_mm"), point.alias("point")))
    splits = (
        _join_on_segment(points, endpoints, num_segments)
        .groupBy(*endpoints.columns)
        .agg(farthest.alias("farthest"))
    )
    pivot = F.when(-F.col("farthest.minus_mm") > tolerance_mm, F.col("farthest.point"))
    is_endpoint = (point == F.col("first")) | (point == F.col("last"))
    is_second = F.col("is_second")
    in_segment = F.when(is_second, point >= pivot).otherwise(
        F.coalesce(point <= pivot, is_endpoint)
    )
    return (
        _join_on_segment(points, splits, num_segments)
        .withColumn("is_second", F.explode(F.lit([False, True])))
        .filter(in_segment)
        .withColumn(
            "piece", F.when(is_second, pivot["event_seq"]).otherwise(F.col("piece"))
        )
        .select(*points.columns)
    )


def _join_on_segment(
    points: DataFrame, segment_stats: DataFrame, num_segments: int, how: str = "inner"
) -> DataFrame:
    segment_stats = segment_stats.withColumnsRenamed(
        {"trip_id": "_trip", "piece": "_piece"}
    )
    join_condition = F.expr("trip_id = _trip and piece <=> _piece")
    return points.join(
        broadcast_if_small(segment_stats, num_segments), join_condition, how
    ).drop("_trip", "_piece")


def _offset_mm() -> Column:
    """Return a point's distance in millimetres from the chord between ``first`` and ``last``."""

    def relative_coordinate(prefix: str, axis: str, scale: float) -> Column:
        return F.col(prefix + axis) * scale - F.col(f"first.{axis}") * scale

    x, end_x = (
        relative_coordinate(prefix, "lon", METRES_PER_DEGREE_LON)
        for prefix in ("", "last.")
    )
    y, end_y = (
        relative_coordinate(prefix, "lat", METRES_PER_DEGREE_LAT)
        for prefix in ("", "last.")
    )
    projection = F.try_divide(x * end_x + y * end_y, end_x * end_x + end_y * end_y)
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.floor(1000 * F.hypot(x - projection * end_x, y - projection * end_y) + 0.5)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_mm: float
) -> Iterator[pa.RecordBatch]:
    """Simplify sorted points, buffering each batch's last segment as it may continue in the next."""
    buffered = []
    for batch in batches:
        last_start = _find_segment_starts(batch)[-1]
        if last_start:
            yield _simplify_segments(
                pa.concat_batches([*buffered, batch.slice(0, last_start)]), tolerance_mm
            )
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield _simplify_segments(pa.concat_batches(buffered), tolerance_mm)


def _find_segment_starts(points: pa.RecordBatch) -> np.ndarray:
    encoded_keys = [
        points[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for name in _SEGMENT_KEYS
    ]
    return np.flatnonzero(np.diff(encoded_keys, prepend=-1).any(axis=0))


def _simplify_segments(points: pa.RecordBatch, tolerance_mm: float) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker over all segments, one recursion level at a time.

    A track that cycles between a few locations resolves only one or two points per level, so
    ranges still unresolved after many levels are split by location instead.
    """
    x = points["lon"].to_numpy() * METRES_PER_DEGREE_LON
    y = points["lat"].to_numpy() * METRES_PER_DEGREE_LAT
    starts = _find_segment_starts(points)
    is_retained = np.zeros(len(x), bool)
    is_retained[starts] = is_retained[starts - 1] = True
    index = np.arange(len(x))
    while len(index := index[~is_retained[index]]):
        retained_indices = np.flatnonzero(is_retained)
        next_retained = retained_indices.searchsorted(index)
        first = retained_indices[next_retained - 1]
        last = retained_indices[next_retained]
        for _ in range(_LEVELS_PER_ROUND):
            pivot, max_offset_mm = _find_farthest_points(
                _offsets_mm(x, y, index, first, last), index, first
            )
            is_split = max_offset_mm > tolerance_mm
            is_retained[pivot[is_split]] = True
            is_after = index > pivot
            is_unresolved = is_split & (index != pivot)
            first = np.where(is_after, pivot, first)
            last = np.where(is_after, last, pivot)
            index = index[is_unresolved]
            first = first[is_unresolved]
            last = last[is_unresolved]
        for start, end in zip(np.unique(first), np.unique(last) + 1):
            is_retained[start:end][
                list(_find_splits_by_location(x[start:end], y[start:end], tolerance_mm))
            ] = True
    return points.filter(is_retained)


def _offsets_mm(
    x: np.ndarray, y: np.ndarray, index: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    dx, dy = x[index] - x[first], y[index] - y[first]
    end_x = x[last] - x[first]
    end_y = y[last] - y[first]
    length_squared = end_x * end_x + end_y * end_y
    projection = np.clip(
        (dx * end_x + dy * end_y) / np.where(length_squared > 0, length_squared, 1),
        0,
        1,
    )
    return np.floor(
        1000 * np.hypot(dx - projection * end_x, dy - projection * end_y) + 0.5
    )


def _find_farthest_points(
    offsets_mm: np.ndarray, index: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each point, return the index and offset of its range's farthest point (earliest on ties)."""
    range_starts = np.flatnonzero(np.diff(first, prepend=-1))
    sizes = np.diff(range_starts, append=len(index))
    max_offset_mm = np.maximum.reduceat(offsets_mm, range_starts).repeat(sizes)
    candidates = np.where(offsets_mm == max_offset_mm, index, sys.maxsize)
    return np.minimum.reduceat(candidates, range_starts).repeat(sizes), max_offset_mm


def _find_splits_by_location(
    x: np.ndarray, y: np.ndarray, tolerance_mm: float
) -> Iterator[int]:
    """Yield Douglas-Peucker split indices for ranges with far more points than distinct locations.

    The farthest point is the first occurrence of the farthest location in the range. The ranking
    of locations depends only on the locations of the range's endpoints, so it can be cached.
    """
    _, unique_indices, location_ids = np.unique(
        x + 1j * y, return_index=True, return_inverse=True
    )
    min_range_size = _POINTS_PER_LOCATION * len(unique_indices)
    if len(x) <= min_range_size:
        return
    indices_by_location = np.split(
        np.argsort(location_ids, kind="stable"), np.bincount(location_ids).cumsum()[:-1]
    )
    occurrences = [[*indices.tolist(), len(x)] for indices in indices_by_location]

    @lru_cache(MAX_SEGMENT_POINTS // len(unique_indices))
    def rank_locations(
        start_location: int, end_location: int
    ) -> list[tuple[float, int]]:
        offsets_mm = _offsets_mm(
            x,
            y,
            unique_indices,
            unique_indices[start_location],
            unique_indices[end_location],
        )
        candidates = np.flatnonzero(offsets_mm > tolerance_mm)
        return sorted(
            zip(offsets_mm[candidates].tolist(), candidates.tolist()), reverse=True
        )

    pending_ranges = [(0, len(x) - 1)]
    while pending_ranges:
        first, last = pending_ranges.pop()
        pivot, max_offset_mm = last, 0
        for offset_mm, location in rank_locations(
            location_ids[first], location_ids[last]
        ):
            if offset_mm < max_offset_mm:
                break
            if (
                next_index := occurrences[location][
                    bisect_right(occurrences[location], first)
                ]
            ) < pivot:
                pivot, max_offset_mm = next_index, offset_mm
        if pivot < last:
            yield pivot
            pending_ranges += [
                (a, b)
                for a, b in ((first, pivot), (pivot, last))
                if b - a >= min_range_size
            ]
