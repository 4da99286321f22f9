"""Graph analytics over geohash cells: hotspots, flow ranking, travel times and districts."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    cell_id,
    cell_to_geohash,
    cell_position,
    is_valid_gps_fix,
)
from meterflow.operators.communities import detect_communities
from meterflow.operators.graph import connected_components, shortest_paths
from meterflow.operators.page_rank import page_rank
from meterflow.operators.traffic import rides_between_cells, travel_times
from meterflow.operators.trips import duration_seconds, pickup_point, deduplicate_trips
from meterflow.sources.scratch import IterationCheckpointer, materialize


def find_hotspot_regions(
    trips: DataFrame,
    cell_length: int = 7,
    min_pickups: int = 2,
    share_denominator: int = 5000,
) -> DataFrame:
    """Cluster dense pickup cells that share an edge or a corner into regions.

    A cell is dense if it has at least ``min_pickups`` and at least ``1 / share_denominator`` of all
    pickups, so there are at most ``share_denominator`` dense cells regardless of input size.
    """
    pickups = deduplicate_trips(
        trips.filter(is_valid_gps_fix(pickup_point())),
        cell_id(pickup_point(), cell_length).alias("id"),
    )
    counts, metrics = IterationCheckpointer("pickups").save(
        pickups.groupBy("id").agg(F.count("*").alias("pickups")), total=F.sum("pickups")
    )
    x, y = cell_position("id", cell_length)
    dense_cells = (
        counts.filter(F.col("pickups") >= min_pickups)
        .filter(F.col("pickups") * share_denominator >= F.lit(metrics["total"]))
        .select(
            cell_to_geohash("id", cell_length).alias("cell"),
            "pickups",
            x.alias("x"),
            y.alias("y"),
        )
    )
    neighbors = dense_cells.withColumnRenamed("cell", "source")
    for axis in ("x", "y"):
        neighbors = neighbors.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    edges = neighbors.join(dense_cells.withColumnRenamed("cell", "target"), ["x", "y"])
    regions = connected_components(
        materialize(edges.select("source", "target"), "touching")
    )
    region_window = Window.partitionBy("region_cell")
    return dense_cells.join(regions.toDF("cell", "region_cell"), "cell").select(
        "cell",
        "pickups",
        "region_cell",
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("pickups").over(region_window).alias("region_pickups"),
    )


def rank_cells_by_flow(
    trips: DataFrame, cell_length: int = 7, damping: float = 0.85
) -> DataFrame:
    """Score each cell by PageRank over the origin-destination graph, weighted by trip count."""
    edges = (
        rides_between_cells(trips, cell_length)
        .groupBy(F.col("origin").alias("source"), F.col("destination").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(materialize(edges, "flows"), damping).select(
        cell_to_geohash("node", cell_length).alias("cell"),
        F.col("weight_out").alias("trips_out"),
        F.col("weight_in").alias("trips_in"),
        "score",
    )


def compute_hub_travel_times(
    trips: DataFrame, cell_length: int = 6, min_trips: int = 2
) -> DataFrame:
    """Compute shortest paths from the busiest pickup cell, with median ride times as edge costs."""
    rides = rides_between_cells(
        trips.filter(duration_seconds() > 0),
        cell_length,
        duration_seconds().alias("seconds"),
    )
    routes = materialize(
        travel_times(rides, {"cost": Fraction(1, 2)}).select(
            cell_to_geohash("origin", cell_length).alias("source"),
            cell_to_geohash("destination", cell_length).alias("target"),
            "trips",
            "cost",
        ),
        "routes",
    )
    pickup_counts = routes.groupBy("source").agg(F.sum("trips").alias("starts"))
    hubs = [
        row["source"]
        for row in pickup_counts.orderBy(F.desc("starts"), "source").take(1)
    ]
    hub = F.explode(F.lit(hubs).cast("array<string>"))
    edges = routes.filter(F.col("trips") >= min_trips).drop("trips")
    return shortest_paths(
        edges, trips.sparkSession.range(1).select(hub.alias("node"))
    ).select(
        F.col("node").alias("cell"),
        hub.alias("hub_cell"),
        F.col("cost").alias("travel_seconds"),
        "hops",
    )


def build_dispatch_districts(trips: DataFrame, cell_length: int = 6) -> DataFrame:
    """Group cells into districts using community detection on the trip graph.

    Communities are initialized from the parent geohash cells, and the result is never worse than
    that grouping. Each district is named after its smallest geohash.
    """
    endpoints = F.array(
        cell_to_geohash("origin", cell_length),
        cell_to_geohash("destination", cell_length),
    )
    edges = materialize(
        rides_between_cells(trips, cell_length)
        .filter(F.col("origin") != F.col("destination"))
        .groupBy(
            F.least("origin", "destination").alias("origin"),
            F.greatest("origin", "destination").alias("destination"),
        )
        .agg(F.count("*").alias("weight"))
        .select(
            F.explode(F.array(endpoints, F.reverse(endpoints))).alias("ends"), "weight"
        )
        .selectExpr("ends[0] as source", "ends[1] as target", "weight"),
        "flows",
    )
    cells = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("trip_ends")
    )
    initial_communities = cells.select(
        "node", F.substring("node", 1, cell_length - 1).alias("group")
    )
    communities = detect_communities(edges, initial_communities)
    district_names = communities.groupBy("group").agg(F.min("node").alias("district"))
    return (
        cells.join(communities, "node")
        .join(district_names, "group")
        .select(F.col("node").alias("cell"), "trip_ends", "district")
    )
