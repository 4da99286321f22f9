"""Compute per-event increments from cumulative meter amounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ordered import (
    SlicedOrdering,
    count_before,
    lag_before,
    look_back,
)

EVENT_TIME_ORDER = ("event_ms", "event_seq")

# Maps each increment column to its cumulative source column.
MONEY_INCREMENTS = {"tip_delta": "tip_amount", "total_delta": "total_amount"}


def filter_timed_trip_events(
    events: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return events with a trip ID and an event time, optionally filtered by ``condition``."""
    events = events.filter(F.col("trip_id").isNotNull() & F.col("event_ms").isNotNull())
    return events if condition is None else events.filter(condition)


def compute_trip_increments(
    events: DataFrame,
    condition: Column | None = None,
    keys: Sequence[str] = ("trip_id",),
) -> DataFrame:
    """Compute each trip's increments in event-time order, regardless of arrival order.

    ``condition`` is applied first, so a trip's first matching event carries its cumulative amount.
    """
    events = filter_timed_trip_events(events, condition)
    return with_increments(events, SlicedOrdering(events, keys, EVENT_TIME_ORDER))


def compute_trip_steps(events: DataFrame) -> DataFrame:
    """Like ``compute_trip_increments``, but also add ``step_no``, a 1-based index per trip."""
    previous = {
        name: lag_before(F.zeroifnull(source))
        for name, source in MONEY_INCREMENTS.items()
    }
    steps = look_back(
        filter_timed_trip_events(events),
        ["trip_id"],
        EVENT_TIME_ORDER,
        step_no=count_before(),
        **previous
    )
    return _subtract_previous(steps, MONEY_INCREMENTS).withColumn(
        "step_no", F.col("step_no") + 1
    )


def with_increments(
    events: DataFrame,
    ordering: SlicedOrdering,
    increments: Mapping[str, str] = MONEY_INCREMENTS,
) -> DataFrame:
    """Add increment columns: each reading minus the previous one, starting from 0.

    Null readings are treated as 0. Negative increments are kept, so a key's increments always sum
    to its last reading.
    """
    return _subtract_previous(ordering.with_previous(events, **increments), increments)


def _subtract_previous(events: DataFrame, increments: Mapping[str, str]) -> DataFrame:
    """Compute the deltas. On input, each increment column must hold the previous reading."""
    return events.withColumns(
        {
            name: F.zeroifnull(source) - F.zeroifnull(name)
            for name, source in increments.items()
        }
    )
