"""Integer-based time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.columns import ColumnOrName, to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

SECOND_US = 1000 * SECOND_MS
MINUTE_US = 1000 * MINUTE_MS
HOUR_US = 1000 * HOUR_MS

# Trip times are wall-clock times at UTC-5: adding this gives UTC.
UTC_OFFSET_MS = 5 * HOUR_MS


def floor_to(value: ColumnOrName, width: int | Column) -> Column:
    """Return the start of the epoch-aligned bucket containing the value."""
    return F.try_subtract(to_column(value), F.pmod(to_column(value), F.lit(width)))


def floor_div(value: ColumnOrName, width: int | Column) -> Column:
    """Return the index of the epoch-aligned bucket containing the value."""
    return F.call_function("div", floor_to(value, width), F.lit(width))


def window_end(value: ColumnOrName, width: int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing the value."""
    return F.try_add(floor_to(value, width), F.lit(width))


def in_range(value: ColumnOrName, low: int | None, high: int | None) -> Column:
    """Check whether the value is non-null and within inclusive bounds. ``None`` is unbounded."""
    condition = to_column(value).isNotNull()
    if low is not None:
        condition &= to_column(value) >= low
    if high is not None:
        condition &= to_column(value) <= high
    return condition


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, or null on overflow."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def local_time_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2015-03-03 00:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock microseconds between two local timestamps."""
    return F.call_function(
        "div", to_column(end) - to_column(start), F.expr("interval 1 microsecond")
    )


def to_micros(local_time: ColumnOrName) -> Column:
    """Convert a local timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(local_time_literal("1970-01-01"), local_time)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds to a local timestamp. Inverse of ``to_micros``."""
    return F.timestamp_add(
        "MICROSECOND", to_column(micros), local_time_literal("1970-01-01")
    )


def hour_start(local_time: ColumnOrName) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this preserves hours in a DST gap."""
    midnight = to_column(local_time).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(local_time), midnight)


def local_to_epoch_ms(local_time: ColumnOrName, zone: str) -> Column:
    """Convert a local timestamp to epoch milliseconds, truncated to whole seconds.

    ``zone`` is a time zone name or offset. Times in a DST gap shift forward, and ambiguous times
    resolve to the earlier instant.
    """
    wall_clock_as_utc = F.timestamp_micros(floor_to(to_micros(local_time), SECOND_US))
    return F.unix_millis(F.to_utc_timestamp(wall_clock_as_utc, zone))


def format_utc(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return from_micros(floor_div(epoch_ms, SECOND_MS) * SECOND_US).cast("string")
