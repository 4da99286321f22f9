"""Queries on per-trip event sequences."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import tracks
from meterflow.operators.simplify import simplify_tracks
from meterflow.sources.captures import read_capture


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one summary row per trip.

    Reconstructs the trip table from telemetry alone and flags trips missing a pickup or dropoff.
    """
    return tracks.summarize_trips(_read_events(spark, data_dir))


def trip_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose events violate the expected sequence.

    A valid trip has one pickup, an event at least every two minutes, and one dropoff. Returns one
    row per invalid trip, with violation counts.
    """
    return tracks.audit_lifecycles(_read_events(spark, data_dir))


def meter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decreasing meter readings and implausible position jumps.

    Decreases produce negative increments, and jumps attribute increments to the wrong location.
    Returns one row per event and fault.
    """
    return tracks.find_meter_faults(_read_events(spark, data_dir))


def trip_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least two minutes in which an occupied cab was stationary.

    Helps identify congestion, stuck meters and waiting charges.
    """
    return tracks.find_standstills(_read_events(spark, data_dir))


def average_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed by geohash cell and hour of day.

    Speed is total metered distance divided by total duration, so short legs do not dominate.
    """
    return tracks.build_speed_map(_read_events(spark, data_dir))


def fleet_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the position of every active trip at five-minute intervals.

    Provides a point-in-time view of the fleet. Returns one row per snapshot and trip with a recent
    event and no dropoff yet.
    """
    return tracks.build_fleet_snapshots(_read_events(spark, data_dir))


def route_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a 25-metre tolerance.

    Maps load faster with fewer points and look the same. Returns one row per retained event.
    """
    return simplify_tracks(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "trip_events")
