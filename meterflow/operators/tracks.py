"""Trip summaries, movement metrics and meter checks derived from events in event-time order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    cell_id,
    cell_to_geohash,
    distance_metres,
    is_valid_gps_fix,
)
from meterflow.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    UTC_OFFSET_MS,
    floor_div,
)
from meterflow.operators.increments import EVENT_TIME_ORDER, filter_timed_trip_events
from meterflow.operators.ordered import (
    PrecedingAggregate,
    SlicedOrdering,
    count_before,
    lag_before,
    last_before,
    look_back,
    with_previous,
)

EVENT_TYPES = ("pickup", "route", "dropoff")

# Movement beyond what these thresholds allow is treated as a GPS jump.
POSITION_TOLERANCE_METRES = 100
MAX_METRES_PER_SECOND = 50

# Maps each cumulative reading to the fault reported when it decreases.
DECREASING_READING_FAULTS = {
    "trip_distance": "distance_fell",
    "tip_amount": "tip_fell",
    "total_amount": "total_fell",
}


def is_event_type(event_type: str) -> Column:
    """Return whether the event has exactly this type, using null-safe equality."""
    return F.col("event_type").eqNullSafe(event_type)


def summarize_trips(events: DataFrame) -> DataFrame:
    """Return one row per trip with its time range, latest non-null readings and path length."""
    lagged_events = _look_back_by_trip(
        filter_timed_trip_events(events).withColumn("fix", _usable_position()),
        previous_fix=last_before("fix"),
        place=count_before(),
    )
    last_readings = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("place"))).alias(name)
        for name in DECREASING_READING_FAULTS
    )
    return lagged_events.groupBy("trip_id").agg(
        F.count("*").alias("events"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        *last_readings,
        F.zeroifnull(F.sum(distance_metres("previous_fix", "fix"))).alias(
            "path_metres"
        ),
        (
            F.bool_or(is_event_type("pickup")) & F.bool_or(is_event_type("dropoff"))
        ).alias("is_complete"),
    )


def audit_lifecycles(events: DataFrame, max_gap_ms: int = 2 * MINUTE_MS) -> DataFrame:
    """Return trips that violate the lifecycle of one pickup, regular route events and one dropoff.

    Within the same timestamp, pickups sort first and dropoffs last. An event is out of bounds if
    it sorts before the first pickup or after the last dropoff.
    """
    phase = (
        F.when(is_event_type("pickup"), 0)
        .when(is_event_type("dropoff"), 2)
        .otherwise(1)
    )
    lagged_events = look_back(
        filter_timed_trip_events(events).withColumn("phase", phase),
        ["trip_id"],
        ["event_ms", "phase", "event_seq"],
        previous_ms=lag_before("event_ms"),
        place=count_before(),
    )
    event_count = F.count("*")
    early_count = F.zeroifnull(F.min(F.when(is_event_type("pickup"), F.col("place"))))
    late_count = F.zeroifnull(
        event_count - 1 - F.max(F.when(is_event_type("dropoff"), F.col("place")))
    )
    return (
        lagged_events.groupBy("trip_id")
        .agg(
            F.count_if(is_event_type("pickup")).alias("pickups"),
            F.count_if(is_event_type("dropoff")).alias("dropoffs"),
            (event_count - F.count_if(F.col("event_type").isin(*EVENT_TYPES))).alias(
                "unknown_types"
            ),
            F.least(event_count, early_count + late_count).alias("out_of_bounds"),
            F.count_if(F.try_subtract("event_ms", "previous_ms") > max_gap_ms).alias(
                "long_gaps"
            ),
        )
        .filter(
            "pickups != 1 or dropoffs != 1 or unknown_types + out_of_bounds + long_gaps > 0"
        )
    )


def get_valid_legs(events: DataFrame) -> DataFrame:
    """Return the legs between each trip's consecutive valid GPS fixes, excluding GPS jumps."""
    gps_events = filter_timed_trip_events(
        events, is_valid_gps_fix("geo")
    ).withColumnRenamed("geo", "fix")
    metres = distance_metres("last_fix.value", "fix")
    return (
        with_previous(
            gps_events,
            ["trip_id"],
            EVENT_TIME_ORDER,
            last_fix=_build_reading_struct("fix"),
        )
        .filter(metres <= _max_plausible_metres())
        .select(
            "trip_id",
            *EVENT_TIME_ORDER,
            F.col("last_fix.value").alias("start"),
            F.col("fix").alias("end"),
            metres.alias("metres"),
        )
    )


def find_meter_faults(events: DataFrame) -> DataFrame:
    """Detect decreasing cumulative readings and implausible GPS jumps."""
    checked_columns = (*DECREASING_READING_FAULTS, "fix")
    lagged_events = _look_back_by_trip(
        filter_timed_trip_events(events).withColumn("fix", _usable_position()),
        **{
            f"last_{name}": last_before(_build_reading_struct(name))
            for name in checked_columns
        },
    )

    def build_finding(
        fault: str, name: str, magnitude: Column, threshold: Column | int
    ) -> Column:
        details = F.struct(
            F.lit(fault).alias("fault"),
            "trip_id",
            F.col(f"last_{name}.event_seq").alias("previous_seq"),
            magnitude.alias("magnitude"),
        )
        return F.when(magnitude > threshold, details)

    jump_metres = distance_metres("last_fix.value", "fix")
    findings = [
        build_finding(fault, name, F.col(f"last_{name}.value") - F.col(name), 0)
        for name, fault in DECREASING_READING_FAULTS.items()
    ]
    findings.append(
        build_finding("position_jumped", "fix", jump_metres, _max_plausible_metres())
    )
    return (
        lagged_events.select(
            "event_seq", F.explode(F.array(*findings)).alias("finding")
        )
        .filter(F.col("finding").isNotNull())
        .select("event_seq", "finding.*")
    )


def find_standstills(
    events: DataFrame,
    min_duration_ms: int = 2 * MINUTE_MS,
    max_gap_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Find runs of two or more events with unchanged distance, and the amount charged in each."""
    events = filter_timed_trip_events(events, F.isnotnull("trip_distance"))
    within_max_gap = F.try_subtract("event_ms", "previous_ms") <= max_gap_ms
    is_stationary = within_max_gap & (
        F.col("trip_distance") == F.col("previous_distance")
    )
    run_start = F.when(is_stationary, None).otherwise(
        F.struct(*EVENT_TIME_ORDER, "total_amount")
    )
    lagged_events = SlicedOrdering(events, ["trip_id"], EVENT_TIME_ORDER).look_back(
        events,
        {
            "previous_ms": lag_before("event_ms"),
            "previous_distance": lag_before("trip_distance"),
            "place": count_before(),
        },
        {"halt": last_before(run_start)},
    )
    return (
        lagged_events.filter(is_stationary)
        .groupBy("trip_id", "halt")
        .agg(
            F.col("halt.event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            (F.count("*") + 1).alias("events"),
            F.min("trip_distance").alias("trip_distance"),
            (F.max_by("total_amount", "place") - F.col("halt.total_amount")).alias(
                "charged"
            ),
        )
        .filter(F.col("end_ms") - F.col("start_ms") >= min_duration_ms)
        .drop("halt")
    )


def build_speed_map(
    events: DataFrame,
    cell_length: int = 6,
    max_leg_ms: int = 5 * MINUTE_MS,
    max_mph: float = 100,
) -> DataFrame:
    """Compute average speed per cell and local hour of day from plausible legs between readings."""
    distance_events = filter_timed_trip_events(events, F.isnotnull("trip_distance"))
    lagged_events = with_previous(
        distance_events.withColumn("cell", cell_id(_usable_position(), cell_length)),
        ["trip_id"],
        EVENT_TIME_ORDER,
        previous_ms="event_ms",
        previous_distance="trip_distance",
    )
    leg_ms = F.try_subtract("event_ms", "previous_ms")
    leg_miles = F.col("trip_distance") - F.col("previous_distance")
    mph = F.try_divide(leg_miles * HOUR_MS, leg_ms)
    hour_no = F.pmod(floor_div(F.col("event_ms") - UTC_OFFSET_MS, HOUR_MS), F.lit(24))
    return (
        lagged_events.filter(
            leg_ms.between(1, max_leg_ms)
            & mph.between(0, max_mph)
            & F.isnotnull("cell")
        )
        .groupBy("cell", hour_no.cast("int").alias("hour_no"))
        .agg(
            F.count("*").alias("legs"),
            F.sum(leg_miles).alias("miles"),
            (F.sum(leg_ms) / MINUTE_MS).alias("minutes"),
        )
        .withColumn("cell", cell_to_geohash("cell", cell_length))
        .withColumn("mph", 60 * F.col("miles") / F.col("minutes"))
    )


def build_fleet_snapshots(
    events: DataFrame, every_ms: int = 5 * MINUTE_MS, max_age_ms: int = 3 * MINUTE_MS
) -> DataFrame:
    """Return each trip's latest event at every snapshot time, excluding stale and ended trips."""
    events = filter_timed_trip_events(events)
    ms_to_snapshot = F.pmod(
        every_ms - F.pmod("event_ms", F.lit(every_ms)), F.lit(every_ms)
    )
    ages = F.when(
        ms_to_snapshot <= max_age_ms,
        F.sequence(ms_to_snapshot, F.lit(max_age_ms), F.lit(every_ms)),
    )
    output_columns = ("event_seq", "age_ms", "lat", "lon", "total_amount")
    latest_events = (
        events.select("*", "geo.*", F.explode(ages).alias("age_ms"))
        .groupBy(F.try_add("event_ms", "age_ms").alias("snapshot_ms"), "trip_id")
        .agg(F.max(F.struct("event_ms", *output_columns)).alias("latest"))
    )
    dropoffs = events.filter(is_event_type("dropoff"))
    end_times = dropoffs.groupBy("trip_id").agg(F.min("event_ms").alias("end_ms"))
    return (
        latest_events.join(end_times, "trip_id", "left")
        .filter(F.col("end_ms").isNull() | (F.col("end_ms") > F.col("snapshot_ms")))
        .select(
            "snapshot_ms", "trip_id", *(f"latest.{name}" for name in output_columns)
        )
    )


def _usable_position() -> Column:
    return F.when(is_valid_gps_fix("geo"), F.col("geo"))


def _max_plausible_metres() -> Column:
    seconds = F.try_subtract("event_ms", "last_fix.event_ms") / SECOND_MS
    return POSITION_TOLERANCE_METRES + MAX_METRES_PER_SECOND * seconds


def _look_back_by_trip(events: DataFrame, **columns: PrecedingAggregate) -> DataFrame:
    return look_back(events, ["trip_id"], EVENT_TIME_ORDER, **columns)


def _build_reading_struct(name: str) -> Column:
    """Return a struct of the column's value, ``event_seq`` and ``event_ms``; null for a null value."""
    return F.when(
        F.isnotnull(name), F.struct(F.col(name).alias("value"), "event_seq", "event_ms")
    )
