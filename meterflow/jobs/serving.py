"""Batch jobs for the serving tables: backfills, compaction, searches and dashboard refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.archive import read_archived_events, deduplicate_events
from meterflow.operators.dashboard import (
    RECENT_EVENTS_LIMIT,
    count_events_by_type,
    top_n_rows,
    heatmap,
    filter_events,
    tip_series_between,
)
from meterflow.operators.decode import meter_readings
from meterflow.operators.statistics import tip_statistics_between
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import Table, replace_table, serving_table


def backfill_statistics(
    events: DataFrame,
    target: str,
    from_ms: int | None = None,
    to_ms: int | None = None,
    event_filter: Column | None = None,
) -> Table:
    """Recompute the windows that end in an inclusive range and upsert them by window end.

    Events are processed in event-time order and late events are included. Events before the range
    are still read as the baseline for deltas; events after it are not.
    """
    table = serving_table(events.sparkSession, target, "statistics").setup()
    table.deliver(tip_statistics_between(events, from_ms, to_ms, event_filter))
    return table


def backfill_from_log(
    log: DataFrame,
    target: str,
    from_ms: int | None = None,
    to_ms: int | None = None,
    strict: bool = False,
) -> Table:
    """Run ``backfill_statistics`` on log records, with the same validation as the streaming job.

    Rejected records overwrite the companion table ``backfill-quarantine``. With ``strict``, any
    rejected record raises an error before a window is updated.
    """
    readings = materialize(meter_readings(log), "readings")
    table = serving_table(log.sparkSession, target, "statistics").setup()
    rejected_df = readings.dropna(subset="refusal").select("refusal.*")
    rejected_df = replace_table(rejected_df, table.companion("backfill-quarantine"))
    if strict and (first_rejected := rejected_df.select("reason").first()):
        raise ValueError(f"input was refused: {first_rejected['reason']}")
    events = readings.withColumnRenamed("log_offset", "event_seq")
    return backfill_statistics(events, target, from_ms, to_ms)


def compact_archive(events: DataFrame, target: str) -> DataFrame:
    """Deduplicate resent events and overwrite the table at ``target`` with the result."""
    deduplicated_df = deduplicate_events(events).hint("rebalance", "event_date")
    return replace_table(deduplicated_df, target, partition_by="event_date")


def get_latest_events(
    archive: Table,
    limit: int = RECENT_EVENTS_LIMIT,
    from_ms: int | None = None,
    to_ms: int | None = None,
) -> DataFrame:
    """Return the latest archived events and their documents in an inclusive range, newest first.

    Ties are broken by highest log offset. Daily partitions are scanned newest first until
    ``limit`` is reached; older partitions are not read.
    """
    selected_days, event_count = [], 0
    for day in reversed(archive.days(from_ms, to_ms)):
        if event_count >= limit:
            break
        selected_days.append(day)
        event_count += filter_events(archive.read([day]), from_ms, to_ms).count()
    events = filter_events(archive.read(selected_days), from_ms, to_ms).select(
        "log_offset", "event_ms", "event_type", "trip_id", "lat", "lon", "document"
    )
    return top_n_rows(events, [F.desc("event_ms"), F.desc("log_offset")], limit)


def refresh_dashboards(
    archive: Table, statistics: Table, target: str, from_ms: int, to_ms: int
) -> dict[str, DataFrame]:
    """Rebuild all five panel tables from the serving tables, reading only partitions in range."""
    time_range = (from_ms, to_ms)
    events = read_archived_events(archive.read(archive.days(*time_range)), *time_range)
    overview = refresh_overview(
        events, statistics.read(statistics.days(*time_range)), target, *time_range
    )
    return overview | refresh_pickups_and_dropoffs(events, target, *time_range)


def refresh_overview(
    events: DataFrame, statistics: DataFrame, target: str, from_ms: int, to_ms: int
) -> dict[str, DataFrame]:
    """Replace the tables ``heatmap``, ``counts`` and ``tips`` for an inclusive time range."""
    events_in_range = filter_events(events, from_ms, to_ms)
    panels = {
        "heatmap": heatmap(events_in_range),
        "counts": count_events_by_type(events_in_range),
        "tips": tip_series_between(statistics, from_ms, to_ms),
    }
    return _write_panels(panels, target)


def refresh_pickups_and_dropoffs(
    events: DataFrame, target: str, from_ms: int, to_ms: int
) -> dict[str, DataFrame]:
    """Replace the heatmap tables ``pickup`` and ``dropoff`` for an inclusive time range."""
    event_types = ("pickup", "dropoff")
    panels = {
        event_type: heatmap(filter_events(events, from_ms, to_ms, event_type))
        for event_type in event_types
    }
    return _write_panels(panels, target)


def _write_panels(panels: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    return {name: replace_table(df, f"{target}/{name}") for name, df in panels.items()}
