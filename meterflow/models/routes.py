"""Detection of trips that deviate from the typical routes between two areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import is_true
from meterflow.functions.geo import cell_id, cell_to_geohash, distance_metres
from meterflow.operators.tracks import get_valid_legs
from meterflow.sources.scratch import prepare_lookup, materialize

_ROUTE_COLUMNS = ["origin", "destination"]

# Added to both the driven and direct distances, so circling the block is not flagged as a detour.
_SLACK_METRES = 500.0


def score_routes(
    events: DataFrame,
    area_length: int = 5,
    cell_length: int = 6,
    rarity_threshold: float = 0.1,
    min_peers: int = 5,
    score_threshold: float = 0.1,
) -> DataFrame:
    """Score each trip against its peers, the other trips between the same two areas.

    ``rare_cells`` counts the trip's cells visited by a fraction of peers below
    ``rarity_threshold``. ``stretch`` is the ratio of driven to direct distance, and
    ``usual_stretch`` is the route's median. A detour is both rare and long, so ``score`` is the
    fraction of rare cells times the excess stretch. Trips with too few peers get a null score.
    """
    legs = materialize(get_valid_legs(events), "legs")
    sort_key = F.struct("event_ms", "event_seq")
    direct_metres = distance_metres("start", "end")
    trips = materialize(
        legs.groupBy("trip_id")
        .agg(
            F.min_by("start", sort_key).alias("start"),
            F.max_by("end", sort_key).alias("end"),
            F.sum("metres").alias("metres"),
        )
        .select(
            "trip_id",
            cell_id("start", area_length).alias("origin"),
            cell_id("end", area_length).alias("destination"),
            ((F.col("metres") + _SLACK_METRES) / (direct_metres + _SLACK_METRES)).alias(
                "stretch"
            ),
        ),
        "trip-routes",
    )
    route_stats = trips.groupBy(*_ROUTE_COLUMNS).agg(
        (F.count("*") - 1).alias("peers"),
        F.percentile_approx("stretch", 0.5, 1000).alias("usual_stretch"),
    )
    visited_cell = F.explode(
        F.array(cell_id("start", cell_length), cell_id("end", cell_length))
    )
    visits = (
        legs.select("trip_id", visited_cell.alias("cell"))
        .distinct()
        .join(trips, "trip_id")
    )
    cell_stats = visits.groupBy(*_ROUTE_COLUMNS, "cell").agg(
        (F.count("*") - 1).alias("passing_peers")
    )
    excess_stretch = F.greatest(
        F.col("stretch") / F.col("usual_stretch") - 1, F.lit(0.0)
    )
    score = F.when(
        F.col("peers") >= min_peers,
        F.col("rare_cells") / F.col("cells") * excess_stretch,
    )
    return (
        visits.join(
            prepare_lookup(cell_stats.join(route_stats, _ROUTE_COLUMNS), "usual-cells"),
            [*_ROUTE_COLUMNS, "cell"],
        )
        .groupBy("trip_id", *_ROUTE_COLUMNS, "peers", "stretch", "usual_stretch")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(
                F.col("passing_peers") < rarity_threshold * F.col("peers")
            ).alias("rare_cells"),
        )
        .select(
            "trip_id",
            *(
                cell_to_geohash(name, area_length).alias(f"{name}_cell")
                for name in _ROUTE_COLUMNS
            ),
            "peers",
            "cells",
            "rare_cells",
            "stretch",
            "usual_stretch",
            score.alias("score"),
            is_true(score > score_threshold).alias("is_unusual"),
        )
    )
