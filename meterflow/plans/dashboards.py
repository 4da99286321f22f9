"""Queries for dashboards and saved views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import DAY_MS
from meterflow.jobs.live_system import fill_serving_tables
from meterflow.jobs.serving import (
    backfill_statistics,
    refresh_dashboards,
    refresh_overview,
    refresh_pickups_and_dropoffs,
    get_latest_events,
)
from meterflow.operators import dashboard, views
from meterflow.operators.statistics import tip_statistics, tip_statistics_between
from meterflow.sources.captures import read_capture, stream_capture
from meterflow.sources.scratch import scratch_folder
from meterflow.sources.tables import replace_table
from meterflow.streaming.log_jobs import archive_log
from meterflow.streaming.runner import CATCH_UP

# The dashboards show the UTC day 2024-01-10.
FROM_MS = 1_704_844_800_000
TO_MS = FROM_MS + DAY_MS - 1

# The (bucket, metric) columns for each non-heatmap panel.
_PANEL_COLUMNS = {
    "counts": ("event_type", "events"),
    "tips": ("bucket_ms", "mean_percent"),
}


def overview_dashboard_job(
    spark: SparkSession, data_dir: str, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Refresh the heatmap, event count and tip series panels, and return their union.

    Clients can then read three small tables instead of the archive. Returns one row per panel and
    bucket.
    """
    events = _read_events(spark, data_dir)
    work_dir = scratch_folder(spark, "overview")
    statistics = backfill_statistics(
        events, f"{work_dir}/statistics", from_ms, to_ms
    ).read()
    return _union_panels(
        refresh_overview(events, statistics, f"{work_dir}/panels", from_ms, to_ms)
    )


def archive_dashboard_job(
    spark: SparkSession, data_dir: str, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Stream the log into the serving tables, and refresh all five panels from them.

    This is the production data flow, where refresh cost must depend only on the days displayed.
    Returns one row per panel and bucket.
    """
    log = stream_capture(spark, data_dir, "event_log", ["log_offset"])
    work_dir = scratch_folder(spark, "dashboards")
    archive, statistics = fill_serving_tables(log, work_dir)
    return _union_panels(
        refresh_dashboards(archive, statistics, f"{work_dir}/panels", from_ms, to_ms)
    )


def archive_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the archive, and return the 500 latest events.

    Includes each event's raw document. Only the most recent date partitions are scanned.
    """
    log = stream_capture(spark, data_dir, "event_log")
    return get_latest_events(
        archive_log(log, scratch_folder(spark, "archive"), CATCH_UP)
    )


def pickup_dropoff_dashboard_job(
    spark: SparkSession, data_dir: str, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Refresh the pickup and dropoff heatmaps, and return their union.

    Together they show where rides begin and end. Returns one row per event type and cell.
    """
    output_dir = scratch_folder(spark, "heatmaps")
    panels = refresh_pickups_and_dropoffs(
        _read_events(spark, data_dir), output_dir, from_ms, to_ms
    )
    heatmaps = (
        df.select(F.lit(name).alias("event_type"), "*") for name, df in panels.items()
    )
    return reduce(DataFrame.union, heatmaps)


def geo_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time heatmap of all events.

    Shows where occupied cabs drive. Returns one row per cell, with the centroid of its points.
    """
    return dashboard.heatmap(_read_events(spark, data_dir))


def pickup_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time pickup heatmap.

    Shows where rides begin. Returns one row per cell, with the centroid of its points.
    """
    pickups = dashboard.filter_events(
        _read_events(spark, data_dir), event_type="pickup"
    )
    return dashboard.heatmap(pickups)


def dropoff_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time dropoff heatmap.

    Shows where rides end. Returns one row per cell, with the centroid of its points.
    """
    dropoffs = dashboard.filter_events(
        _read_events(spark, data_dir), event_type="dropoff"
    )
    return dashboard.heatmap(dropoffs)


def tip_percent_series(
    spark: SparkSession, data_dir: str, from_ms: int = FROM_MS, to_ms: int = TO_MS
) -> DataFrame:
    """Compute the mean tip percentage per time bucket over a time range.

    The bucket width scales with the range to limit a chart to about 100 points. Returns one row
    per bucket.
    """
    statistics = tip_statistics_between(_read_events(spark, data_dir), from_ms, to_ms)
    return dashboard.tip_series_between(statistics, from_ms, to_ms)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type over all time.

    Useful for checking that every event type is arriving. Returns the first five types by name.
    """
    return dashboard.count_events_by_type(_read_events(spark, data_dir))


def heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the heatmap at every zoom level.

    A map can then zoom without rescanning the events. Returns one row per cell for each geohash
    length from 1 to 7.
    """
    levels = dashboard.build_heatmap_pyramid(_read_events(spark, data_dir))
    return replace_table(
        levels, scratch_folder(spark, "pyramid"), partition_by="cell_length"
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 latest events.

    Useful for checking data freshness and inspecting incoming records.
    """
    return dashboard.get_recent_events(_read_events(spark, data_dir))


def view_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type for every saved view.

    All views are computed in a single pass, each with its own time range and type filter.
    """
    return views.event_counts_by_view(
        _read_events(spark, data_dir), _read_views(spark, data_dir)
    )


def view_heatmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap for every saved view.

    All views are computed in a single pass, each with its own time range, type filter, viewport
    and cell size.
    """
    return views.heatmaps_by_view(
        _read_events(spark, data_dir), _read_views(spark, data_dir)
    )


def view_tip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tip series for every saved view.

    Window statistics are computed once, then bucketed at a width based on each view's time range.
    """
    statistics = tip_statistics(_read_events(spark, data_dir))
    return views.tip_series_by_view(statistics, _read_views(spark, data_dir))


def _union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    def normalize_panel(panel: str) -> DataFrame:
        bucket_col, metric_col, *geo_cols = _PANEL_COLUMNS.get(
            panel, ("cell", "events", "lat", "lon")
        )
        return panels[panel].select(
            F.lit(panel).alias("panel"),
            F.col(bucket_col).cast("string").alias("bucket_key"),
            F.col(metric_col).cast("double").alias("metric"),
            *geo_cols,
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(normalize_panel, panels),
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "trip_events")


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "dashboard_views")
