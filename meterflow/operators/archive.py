"""Time-range filtering, deduplication and trip sampling for the event archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import point
from meterflow.functions.time import in_range, utc_date

_DELIVERY_COLUMNS = ("event_seq", "arrival_ms", "remote_addr")
_COMPACTION_COLUMNS = ("event_date", "copies", "last_arrival_ms")


def read_archived_events(archive: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Read a time range of archived events in the dashboard schema, pruning date partitions."""
    return (
        archive.filter(
            F.col("event_date").between(
                utc_date(F.lit(from_ms)), utc_date(F.lit(to_ms))
            )
        )
        .filter(in_range("event_ms", from_ms, to_ms))
        .withColumns({"event_seq": F.col("log_offset"), "geo": point("lat", "lon")})
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each event's first arrival, with ``copies`` and ``last_arrival_ms`` across duplicates.

    Rows are duplicates if they differ only in delivery metadata. The input may include previously
    deduplicated rows, whose counts carry over.
    """
    if "copies" not in events.columns:
        events = events.withColumns(
            {"copies": F.lit(1), "last_arrival_ms": F.col("arrival_ms")}
        )
    payload_columns = [
        c for c in events.columns if c not in _DELIVERY_COLUMNS + _COMPACTION_COLUMNS
    ]
    return (
        # Group by event time first so the aggregation's sort rarely has to compare whole rows.
        events.groupBy(
            "event_ms", *(name for name in payload_columns if name != "event_ms")
        )
        .agg(
            F.min(F.struct(*_DELIVERY_COLUMNS)).alias("first"),
            F.sum("copies").alias("copies"),
            F.max("last_arrival_ms").alias("last_arrival_ms"),
        )
        .withColumn("event_date", utc_date("event_ms"))
        .select("first.*", *payload_columns, *_COMPACTION_COLUMNS)
    )


def sample_trips(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a sample of trips, hashing ``trip_id`` to avoid a shuffle."""
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "trip_id"), 11
    ) / float(2**53)
    return events.filter(F.col("trip_id").isNotNull() & (normalized_hash < fraction))
