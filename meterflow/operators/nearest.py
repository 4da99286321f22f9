"""Nearest-neighbor join from each pickup to the closest recent dropoff.

Dropoffs are bucketed into space-time boxes, and each pickup probes the few boxes within its search
limits. Only sparse boxes are joined directly. Dense boxes, such as a station forecourt, are split
recursively, and child boxes that cannot beat a known candidate are pruned (branch and bound). The
result is exact and avoids a quadratic join between dense clusters of pickups and dropoffs.

Boxes use 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import evaluate_once
from meterflow.functions.geo import (
    EARTH_RADIUS_METRES,
    distance_metres,
    is_valid_gps_fix,
)
from meterflow.functions.time import SECOND_US, floor_div, to_micros
from meterflow.operators.trips import (
    DROPOFF_TIME,
    PICKUP_TIME,
    dropoff_point,
    pickup_point,
    deduplicate_trips,
)
from meterflow.sources.scratch import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize,
)

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_SPLITS_PER_LOCATION = 16
_ROUNDING_TOLERANCE_METRES = 1e-6


@dataclass(frozen=True)
class _SearchLimits:
    metres: float
    micros: int


def find_nearest_prior_dropoffs(
    trips: DataFrame,
    radius_metres: float = 250,
    max_idle_seconds: int = 300,
    max_box_rows: int = 32,
) -> DataFrame:
    """Match each valid pickup with the closest recent dropoff of another trip, if there is one.

    Distances are compared in millimetres; ties go to the later dropoff, then the smaller key.
    """
    limits = _SearchLimits(radius_metres, max_idle_seconds * SECOND_US)
    endpoints = deduplicate_trips(
        trips,
        _build_stop_struct(PICKUP_TIME, pickup_point()).alias("pickup"),
        _build_stop_struct(DROPOFF_TIME, dropoff_point()).alias("dropoff"),
    )
    endpoints = materialize(endpoints, "trip-ends")
    pickups, dropoffs = (
        endpoints.select(name).dropna() for name in ("pickup", "dropoff")
    )
    best_matches = (
        _find_candidate_pairs(pickups, dropoffs, limits, max_box_rows)
        .filter(_is_box_in_range(F.col("dropoff"), F.col("dropoff"), limits))
        .withColumn("metres", distance_metres("pickup", "dropoff"))
        .withColumn("rank", evaluate_once(_rank_candidate(limits)))
        .filter(F.col("rank").isNotNull())
        .groupBy(F.col("pickup.key").alias("trip_key"))
        .agg(F.min(F.struct("rank", "metres")).alias("best"))
    )
    return (
        pickups.select(F.col("pickup.key").alias("trip_key"))
        .join(best_matches, "trip_key", "left")
        .select(
            "trip_key",
            F.col("best.rank.key").alias("nearest_key"),
            "best.metres",
            floor_div("best.rank.idle", SECOND_US).alias("idle_seconds"),
        )
    )


def _find_candidate_pairs(
    pickups: DataFrame, dropoffs: DataFrame, limits: _SearchLimits, max_box_rows: int
) -> DataFrame:
    """Return candidate pickup-dropoff pairs, guaranteed to include each pickup's best match."""
    probes = _assign_nearby_boxes(pickups, "pickup", limits, limits)
    members = _assign_nearby_boxes(dropoffs, "dropoff", limits, _SearchLimits(0, 0))
    boxes = _summarize_boxes(members.withColumn("parent", F.lit(0)))
    pairs = []
    while True:
        dense_boxes = boxes.filter(F.col("size") > max_box_rows).select(
            "box", "low", "high"
        )
        dense_boxes, metrics = IterationCheckpointer("crowded").save(
            dense_boxes, size=F.count("*")
        )
        if not metrics["size"]:
            return reduce(DataFrame.unionByName, pairs, probes.join(members, "box"))
        dense_boxes = broadcast_if_small(dense_boxes, metrics["size"])
        sparse_members = members.join(dense_boxes, "box", "anti")
        pairs.append(
            probes.join(dense_boxes, "box", "anti").join(sparse_members, "box")
        )
        members = materialize(_split_boxes(members.join(dense_boxes, "box")), "members")
        boxes = materialize(_summarize_boxes(members), "boxes")
        members = members.drop("parent")
        probes = materialize(
            _descend_to_child_boxes(
                probes.join(dense_boxes, "box", "semi"), boxes, limits
            ),
            "visits",
        )


def _build_stop_struct(time_col: str, point: Column) -> Column:
    lat = F.radians(point["lat"])
    lon = F.radians(point["lon"])
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    stop = F.struct(
        to_micros(time_col).alias("time"),
        F.col("trip_key").alias("key"),
        point["lat"].alias("lat"),
        point["lon"].alias("lon"),
        *(
            (EARTH_RADIUS_METRES * coord).alias(axis)
            for axis, coord in zip(_AXES, unit_vector)
        ),
    )
    return F.when(F.isnotnull(time_col) & is_valid_gps_fix(point), stop)


def _assign_nearby_boxes(
    stops: DataFrame, stop_col: str, limits: _SearchLimits, margin: _SearchLimits
) -> DataFrame:
    """Assign each stop to the top-level boxes within ``margin``, looking only backward in time."""
    stop = F.col(stop_col)
    # A box spans at most the time limit, so if any of its dropoffs is recent, its first or last is.
    side = max(4 * limits.metres, 1)
    span = max(limits.micros, 1)
    buckets = {
        axis: F.sequence(
            *(F.floor((stop[axis] + sign * margin.metres) / side) for sign in (-1, 1))
        )
        for axis in _AXES
    }
    buckets["time"] = F.sequence(
        *(floor_div(stop["time"] - offset, span) for offset in (margin.micros, 0))
    )
    for axis, indices in buckets.items():
        stops = stops.withColumn(axis, F.explode(indices))
    return stops.select(stop_col, F.xxhash64(*buckets).alias("box"))


def _summarize_boxes(members: DataFrame) -> DataFrame:
    """Compute each box's row count and bounds, with its earliest and latest dropoffs as samples."""

    def aggregate_bound(agg_fn: Callable[[str], Column]) -> Column:
        return F.struct(
            *(agg_fn(f"dropoff.{n}").alias(n) for n in (*_AXES, "time", "key"))
        )

    return members.groupBy("parent", "box").agg(
        F.count("*").alias("size"),
        aggregate_bound(F.min).alias("low"),
        aggregate_bound(F.max).alias("high"),
        F.min("dropoff").alias("earliest"),
        F.max("dropoff").alias("latest"),
    )


def _is_single_location() -> Column:
    return F.expr(" and ".join(f"low.{axis} = high.{axis}" for axis in _AXES))


def _split_boxes(members: DataFrame) -> DataFrame:
    """Split each box by location, by time if all locations match, or by key if times match too."""

    def bucketize(field: str, num_buckets: int) -> Column:
        low = F.col(f"low.{field}")
        high = F.col(f"high.{field}")
        offset = F.coalesce(F.try_subtract(F.col(f"dropoff.{field}"), low), high)
        fraction = F.try_divide(offset, F.coalesce(F.try_subtract(high, low), high))
        return F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))

    bucket = (
        F.when(
            ~_is_single_location(),
            F.xxhash64(*(bucketize(axis, _SPLITS_PER_AXIS) for axis in _AXES)),
        )
        .when(
            F.col("low.time") < F.col("high.time"),
            bucketize("time", _SPLITS_PER_LOCATION),
        )
        .otherwise(bucketize("key", _SPLITS_PER_LOCATION))
    )
    child_box = F.xxhash64("box", bucket)
    return members.select(
        "dropoff", F.col("box").alias("parent"), child_box.alias("box")
    )


def _descend_to_child_boxes(
    probes: DataFrame, boxes: DataFrame, limits: _SearchLimits
) -> DataFrame:
    """Advance each probe to the child boxes that may contain the pickup's best match.

    A child box is pruned if its lower bound on rank is worse than the pickup's best sampled rank.
    """
    low, high = F.col("low"), F.col("high")
    min_idle = F.col("pickup.time") - high["time"]
    sample = F.when(min_idle >= 0, F.col("latest")).otherwise(F.col("earliest"))
    min_distance = F.when(_is_single_location(), F.col("metres")).otherwise(
        _metres_to_box(low, high)
    )
    lower_bound = _build_rank_key(
        min_distance, F.greatest(min_idle, F.lit(0)), low["key"]
    )
    return (
        probes.withColumnRenamed("box", "parent")
        .join(boxes, "parent")
        .filter(_is_box_in_range(low, high, limits))
        .withColumn("dropoff", sample)
        .withColumn("metres", distance_metres("pickup", "dropoff"))
        .select(
            "pickup",
            "box",
            lower_bound.alias("hope"),
            _rank_candidate(limits).alias("seen"),
        )
        .withColumn("seen", F.min("seen").over(Window.partitionBy("pickup.key")))
        .filter(F.col("seen").isNull() | (F.col("hope") <= F.col("seen")))
        .select("pickup", "box")
    )


def _is_box_in_range(low: Column, high: Column, limits: _SearchLimits) -> Column:
    """Check whether any part of the bounding box is within the pickup's search limits."""
    is_recent = F.col("pickup.time").between(low["time"], high["time"] + limits.micros)
    return is_recent & (_metres_to_box(low, high) <= limits.metres)


def _metres_to_box(low: Column, high: Column) -> Column:
    """Return the Euclidean pickup-to-box distance, a lower bound on the great-circle distance."""
    pickup = F.col("pickup")
    gaps = (
        F.greatest(low[a] - pickup[a], pickup[a] - high[a], F.lit(0.0)) for a in _AXES
    )
    return F.sqrt(sum(F.pow(gap, 2) for gap in gaps)) - _ROUNDING_TOLERANCE_METRES


def _rank_candidate(limits: _SearchLimits) -> Column:
    """Rank ``dropoff`` at distance ``metres`` (lower is better), or return null if ineligible."""
    metres = F.col("metres")
    key = F.col("dropoff.key")
    idle = F.col("pickup.time") - F.col("dropoff.time")
    is_in_range = idle.between(0, limits.micros) & (metres <= limits.metres)
    return F.when(
        is_in_range & (key != F.col("pickup.key")), _build_rank_key(metres, idle, key)
    )


def _build_rank_key(metres: Column, idle: Column, key: Column) -> Column:
    return F.struct(
        F.floor(metres * 1000 + 0.5).alias("mm"), idle.alias("idle"), key.alias("key")
    )
