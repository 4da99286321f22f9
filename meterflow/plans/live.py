"""Queries that run a streaming job over the decoded events and return its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.models.fares import save_tariff
from meterflow.sources.captures import read_capture, stream_capture
from meterflow.sources.scratch import scratch_folder
from meterflow.sources.tables import Table
from meterflow.streaming import fleet, sessions
from meterflow.streaming.clock import ARRIVAL_ORDER
from meterflow.streaming.increments import IDLE_MS, publish_increments
from meterflow.streaming.runner import CATCH_UP
from meterflow.streaming.statistics import slide_statistics


def stream_trip_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's deltas from the previous event of its trip, in arrival order.

    Lets downstream consumers sum amounts in real time without maintaining trip state. Returns one
    row per event with a trip ID.
    """
    job = partial(publish_increments, order=["event_seq"])
    return _run_stream_job(spark, data_dir, job, order=["event_seq"]).drop("from_zero")


def stream_deltas_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas with bounded state, evicting a trip after 30 minutes of inactivity.

    The trade-off is that an event arriving after eviction uses a zero baseline, as flagged by
    ``from_zero``.
    """
    return _run_stream_job(spark, data_dir, publish_increments, idle_ms=IDLE_MS).drop(
        "event_ms"
    )


def stream_sliding_tip_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's tip percentage over a five-minute window that slides every minute.

    Smoother than the 15-second metric. Returns one row per window and vendor.
    """
    return _run_stream_job(spark, data_dir, slide_statistics)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first arrival of each.

    Prevents resent events from inflating live counts and heatmaps.
    """
    return _run_stream_job(spark, data_dir, fleet.deduplicate_events)


def stream_completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pickup and dropoff events to produce completed trips.

    Emits a single billing record per trip as soon as both events have arrived, in either order.
    """
    return _run_stream_job(spark, data_dir, fleet.complete_trips)


def stream_trip_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest position and meter reading for each trip.

    Backs a live map. A late-arriving event never overwrites a newer one.
    """
    return _run_stream_job(spark, data_dir, fleet.track_trips, order=())


def stream_live_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into a heatmap per 15-minute window.

    Updated incrementally so that dashboards do not need to scan the archive. Returns one row per
    window and cell.
    """
    return _run_stream_job(spark, data_dir, fleet.update_heatmap)


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming dropoffs against a tariff fitted on historical trips.

    Flags overcharging in real time. Returns one row per metered dropoff.
    """
    tariff_dir = scratch_folder(spark, "tariff")
    save_tariff(read_capture(spark, data_dir, "trips"), tariff_dir)
    return _run_stream_job(
        spark, data_dir, fleet.score_fares, order=(), tariff=tariff_dir
    )


def stream_silent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for unfinished trips that send no events for over five minutes.

    Detects meter and connection failures while the trip is in progress. Returns one row per
    inactivity gap, with the last known position.
    """
    return _run_stream_job(spark, data_dir, sessions.alert_on_silence)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by sender.

    Outages appear as gaps between sessions. Returns one row per session, with its maximum lag.
    """
    return _run_stream_job(
        spark, data_dir, sessions.cut_sender_sessions, close_at_end=True
    )


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Table],
    order: Sequence[str] = ARRIVAL_ORDER,
    **settings,
) -> DataFrame:
    events = stream_capture(spark, data_dir, "trip_events", order)
    return job(
        events, scratch_folder(spark, "live"), options=CATCH_UP, **settings
    ).read()
