"""Taxi stand placement using k-means clustering of pickups in the service area."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterflow.functions.geo import METRES_PER_DEGREE_LAT, METRES_PER_DEGREE_LON
from meterflow.operators.trips import deduplicate_trips
from meterflow.sources.scratch import IterationCheckpointer, materialize

SERVICE_LATITUDES = (40.5, 41.0)
SERVICE_LONGITUDES = (-74.3, -73.6)

_SKETCH_GRID_METRES = 100

Centre = tuple[float, float]


def propose_stands(
    trips: DataFrame, stands: int = 20, tolerance_metres: float = 20, seed: int = 0
) -> DataFrame:
    """Return each stand's position, pickup count and root mean square distance to its pickups.

    Centres are initialized from a coarse grid, whose size is bounded by the service area, then
    refined on all pickups until every stand is within ``tolerance_metres`` of its cluster centroid.
    """
    lat = F.col("pickup_latitude")
    lon = F.col("pickup_longitude")
    trips_in_area = trips.filter(
        lat.between(*SERVICE_LATITUDES) & lon.between(*SERVICE_LONGITUDES)
    )
    pickups = deduplicate_trips(trips_in_area, lat.alias("lat"), lon.alias("lon"))
    points = materialize(
        pickups.groupBy("lat", "lon").agg(F.count("*").alias("weight")), "spots"
    )
    centres = _first_centres(points, stands, seed)
    while True:
        clusters = _assign_clusters(points, sorted(centres))
        summary = clusters.orderBy(F.desc("rms_metres"), "stand_no").take(stands)
        # Reseed empty clusters with the farthest points of the highest-RMS clusters.
        new_centres = [tuple(c["farthest"]) for c in summary if c["spots"] > 1][
            : stands - len(summary)
        ]
        is_complete = not new_centres and len(summary) in (0, len(centres))
        if is_complete and all(
            _centroid_shift_metres(c) <= tolerance_metres for c in summary
        ):
            return clusters.select("stand_no", "lat", "lon", "pickups", "rms_metres")
        centres = [(c["mean_lat"], c["mean_lon"]) for c in summary] + new_centres


def _first_centres(points: DataFrame, stands: int, seed: int) -> list[Centre]:
    origin = (sum(SERVICE_LATITUDES) / 2, sum(SERVICE_LONGITUDES) / 2)
    northing = (F.col("lat") - origin[0]) * METRES_PER_DEGREE_LAT
    easting = (F.col("lon") - origin[1]) * METRES_PER_DEGREE_LON
    grid, metrics = IterationCheckpointer("grid").save(
        points.groupBy(
            *(F.floor(metres / _SKETCH_GRID_METRES) for metres in (northing, easting))
        )
        .agg(
            F.array(_weighted_mean(northing), _weighted_mean(easting)).alias("place"),
            F.sum("weight").alias("weight"),
        )
        .orderBy("place"),
        size=F.count("*"),
    )
    if min(stands, metrics["size"]) < 2:
        return [origin]
    k_means = KMeans(k=stands, seed=seed, weightCol="weight", tol=5.0, maxIter=30)
    model = k_means.fit(grid.withColumn("features", array_to_vector("place")))
    return [
        (
            origin[0] + float(y) / METRES_PER_DEGREE_LAT,
            origin[1] + float(x) / METRES_PER_DEGREE_LON,
        )
        for y, x in model.clusterCenters()
    ]


def _assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Assign each point to its nearest centre (the first on ties) and return cluster statistics."""
    squared_distances_sql = ", ".join(
        f"pow((lat - {lat!r}D) * {METRES_PER_DEGREE_LAT}D, 2)"
        f" + pow((lon - {lon!r}D) * {METRES_PER_DEGREE_LON}D, 2)"
        for lat, lon in centres
    )
    centre_lat, centre_lon = (
        F.element_at(F.lit(list(axis)), F.col("stand_no")) for axis in zip(*centres)
    )
    return (
        points.withColumn("squares", F.expr(f"array({squared_distances_sql})"))
        .withColumn("square", F.array_min("squares"))
        .groupBy(
            F.array_position("squares", F.col("square")).cast("int").alias("stand_no")
        )
        .agg(
            F.sum("weight").alias("pickups"),
            F.sqrt(_weighted_mean(F.col("square"))).alias("rms_metres"),
            _weighted_mean(F.col("lat")).alias("mean_lat"),
            _weighted_mean(F.col("lon")).alias("mean_lon"),
            F.count("*").alias("spots"),
            F.max_by(F.struct("lat", "lon"), "square").alias("farthest"),
        )
        .withColumns({"lat": centre_lat, "lon": centre_lon})
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _centroid_shift_metres(cluster: Row) -> float:
    return math.hypot(
        (cluster["mean_lat"] - cluster["lat"]) * METRES_PER_DEGREE_LAT,
        (cluster["mean_lon"] - cluster["lon"]) * METRES_PER_DEGREE_LON,
    )
