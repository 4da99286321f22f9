"""Streaming time semantics: arrival order, clock skew and watermarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import DAY_MS, MINUTE_MS

ARRIVAL_ORDER = ("arrival_ms", "event_seq")
MAX_SKEW_MS = 10 * MINUTE_MS

# Spark's initial watermark is the epoch, which would drop events from devices with unset clocks.
_CLOCK_OFFSET_MS = 1_000_000 * DAY_MS


def is_within_clock_skew(max_skew_ms: int) -> Column:
    """Check that the event time is non-null and within ``max_skew_ms`` of the arrival time."""
    return F.try_subtract("arrival_ms", "event_ms").between(-max_skew_ms, max_skew_ms)


def with_watermark_clock(
    events: DataFrame, time_ms: Column, max_lateness_ms: int
) -> DataFrame:
    """Add a watermarked ``clock`` column equal to ``time_ms`` plus a constant offset.

    Events up to and including ``max_lateness_ms`` behind the latest event are kept.
    """
    clock_df = events.withColumn(
        "clock", F.timestamp_millis(time_ms + _CLOCK_OFFSET_MS)
    )
    return clock_df.withWatermark("clock", f"{max_lateness_ms + 1} milliseconds")
