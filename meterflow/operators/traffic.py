"""Traffic aggregations by location and time, computed directly from trip records."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.geo import cell_id, cell_to_geohash, is_valid_gps_fix
from meterflow.functions.money import sum_tips, tip_metrics
from meterflow.functions.time import (
    HOUR_US,
    MINUTE_US,
    floor_div,
    floor_to,
    from_micros,
    hour_start,
    to_micros,
)
from meterflow.operators.ordered import look_back, sum_before
from meterflow.operators.ranges import explode_range
from meterflow.operators.trips import (
    DROPOFF_TIME,
    PICKUP_TIME,
    dropoff_point,
    duration_seconds,
    has_usable_points,
    pickup_point,
    deduplicate_trips,
)
from meterflow.sources.scratch import materialize

ROUTE_KEYS = ("origin", "destination")


def rides_between_cells(
    trips: DataFrame, cell_length: int, *columns: Column | str
) -> DataFrame:
    """Return ``origin`` and ``destination`` cell IDs for each distinct trip with valid endpoints."""
    return deduplicate_trips(
        trips.filter(has_usable_points()),
        cell_id(pickup_point(), cell_length).alias("origin"),
        cell_id(dropoff_point(), cell_length).alias("destination"),
        *columns,
    )


def travel_times(
    rides: DataFrame, quantiles: Mapping[str, Fraction], summed: Sequence[str] = ()
) -> DataFrame:
    """Compute ``trips``, exact nearest-rank quantiles of ``seconds`` and the given sums per route.

    Rides are pre-aggregated by duration, so even the busiest route sorts only distinct durations.
    """
    sums = [F.sum(name).alias(name) for name in summed]
    route_window = Window.partitionBy(*ROUTE_KEYS)

    def compute_quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            F.col("rank") * fraction.denominator >= F.col("trips") * fraction.numerator
        )
        return F.min(F.when(reaches_rank, F.col("seconds")))

    return (
        rides.groupBy(*ROUTE_KEYS, "seconds")
        .agg(F.count("*").alias("rides"), *sums)
        .withColumn("rank", F.sum("rides").over(route_window.orderBy("seconds")))
        .withColumn("trips", F.sum("rides").over(route_window))
        .groupBy(*ROUTE_KEYS, "trips")
        .agg(
            *(
                compute_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
            *sums,
        )
    )


def route_flows(trips: DataFrame, cell_length: int = 6) -> DataFrame:
    """Compute trip counts, travel times, revenue and reverse-direction trip counts per route."""
    rides = rides_between_cells(
        trips.filter(duration_seconds() > 0),
        cell_length,
        duration_seconds().alias("seconds"),
        F.zeroifnull("tip_amount").alias("tip"),
        F.zeroifnull("total_amount").alias("total"),
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    )
    outbound_trips = F.when(
        F.col("origin") != F.col("destination"), F.col("trips")
    ).otherwise(0)
    return travel_times(rides, quantiles, summed=["tip", "total"]).select(
        *(cell_to_geohash(key, cell_length).alias(f"{key}_cell") for key in ROUTE_KEYS),
        "trips",
        *quantiles,
        *tip_metrics(F.col("tip"), F.col("total")),
        (bidirectional_trips - outbound_trips).alias("return_trips"),
    )


def top_pickup_cells(
    trips: DataFrame, top_n: int = 10, cell_length: int = 7
) -> DataFrame:
    """Return the busiest pickup cells per hour of the week, with their share of its pickups."""
    hour_of_week = ["day_no", "hour_no"]
    pickups = deduplicate_trips(
        trips.filter(F.isnotnull(PICKUP_TIME) & is_valid_gps_fix(pickup_point())),
        (F.weekday(PICKUP_TIME) + 1).alias("day_no"),
        F.hour(PICKUP_TIME).alias("hour_no"),
        cell_id(pickup_point(), cell_length).alias("cell"),
    )
    counts = materialize(
        pickups.groupBy(*hour_of_week, "cell").agg(F.count("*").alias("pickups")),
        "pickups",
    )
    totals = counts.groupBy(*hour_of_week).agg(F.sum("pickups").alias("total"))
    rank_window = Window.partitionBy(*hour_of_week).orderBy(F.desc("pickups"), "cell")
    share = (F.col("pickups") / F.col("total")).alias("share")
    return (
        counts.withColumn("cell", cell_to_geohash("cell", cell_length))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        # Safe to broadcast: at most 168 rows, one per hour of the week.
        .join(F.broadcast(totals), hour_of_week)
        .select(*hour_of_week, "rank_no", "cell", "pickups", share)
    )


def net_flow(trips: DataFrame, cell_length: int = 6) -> DataFrame:
    """Compute dropoffs minus pickups per cell and hour, with a running total that resets daily."""

    def build_endpoint(time_column: str, location: Column, is_pickup: bool) -> Column:
        return F.struct(
            F.when(is_valid_gps_fix(location), cell_id(location, cell_length)).alias(
                "cell"
            ),
            hour_start(time_column).alias("hour_start"),
            F.lit(is_pickup).alias("is_pickup"),
        )

    endpoints = deduplicate_trips(
        trips,
        build_endpoint(PICKUP_TIME, pickup_point(), True).alias("pickup"),
        build_endpoint(DROPOFF_TIME, dropoff_point(), False).alias("dropoff"),
    )
    daily_window = Window.partitionBy("cell", F.col("hour_start").cast("date")).orderBy(
        "hour_start"
    )
    is_pickup = F.col("is_pickup")
    return (
        endpoints.select(F.inline(F.array("pickup", "dropoff")))
        .dropna()
        .groupBy("cell", "hour_start")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
        )
        .withColumn("net", F.col("dropoffs") - F.col("pickups"))
        .withColumn("day_balance", F.sum("net").over(daily_window))
        .withColumn("cell", cell_to_geohash("cell", cell_length))
    )


def accrued_revenue(trips: DataFrame) -> DataFrame:
    """Prorate each trip's revenue over its duration and sum it per clock hour.

    A zero-duration trip is allocated entirely to its pickup hour.
    """
    start, end = F.col("start"), F.col("end")
    intervals = _get_trip_intervals(trips, "tip_amount", "total_amount").filter(
        end >= start
    )
    last_hour = floor_div(F.greatest(end - 1, start), HOUR_US)
    hour_start_us = F.col("hour") * HOUR_US
    overlap = F.least(end, hour_start_us + HOUR_US) - F.greatest(start, hour_start_us)
    share = F.coalesce(F.try_divide(overlap, end - start), F.lit(1.0))
    return (
        explode_range(intervals, "hour", floor_div(start, HOUR_US), last_hour)
        .groupBy("hour")
        .agg(
            F.count("*").alias("trips"),
            F.sum(overlap / MINUTE_US).alias("occupied_minutes"),
            *sum_tips(
                F.zeroifnull("tip_amount") * share, F.zeroifnull("total_amount") * share
            ),
        )
        .withColumn("hour", from_micros(hour_start_us))
        .withColumnRenamed("hour", "hour_start")
    )


def count_active_trips(trips: DataFrame) -> DataFrame:
    """Count peak concurrent and carried-over trips for each minute in which a trip starts or ends.

    Deltas are summed per timestamp, then accumulated within each minute, so the global running
    sum only covers per-minute totals.
    """
    deltas = (
        _get_trip_intervals(trips)
        .filter(F.col("end") > F.col("start"))
        .select(F.posexplode(F.array("start", "end")).alias("is_end", "instant"))
        .groupBy("instant")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
        .withColumn("minute", floor_to("instant", MINUTE_US))
    )
    net_change = F.col("started") - F.col("ended")
    # The carried-over count is a candidate for the peak unless it changes exactly on the minute.
    initial_delta = F.when(F.min("instant") > F.col("minute"), 0)
    per_minute = (
        deltas.withColumn(
            "rise",
            F.sum(net_change).over(Window.partitionBy("minute").orderBy("instant")),
        )
        .groupBy("minute")
        .agg(
            F.sum("started").alias("started"),
            F.sum("ended").alias("ended"),
            F.greatest(F.max("rise"), initial_delta).alias("rise"),
        )
    )
    timeline = look_back(
        materialize(per_minute, "minutes"),
        [],
        ["minute"],
        inherited=sum_before(net_change),
    )
    return timeline.select(
        from_micros("minute").alias("minute_start"),
        "started",
        "ended",
        (F.col("inherited") + F.col("rise")).alias("peak_active"),
        (F.col("inherited") + net_change).alias("carried_over"),
    )


def _get_trip_intervals(trips: DataFrame, *columns: str) -> DataFrame:
    start = to_micros(PICKUP_TIME).alias("start")
    end = to_micros(DROPOFF_TIME).alias("end")
    return deduplicate_trips(trips, start, end, *columns)
