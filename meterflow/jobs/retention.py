"""Archive retention: bound the archive's size by rolling up old partitions into daily heatmaps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    cell_id,
    cell_to_geohash,
    has_valid_coordinates,
    point,
)
from meterflow.operators.dashboard import HEATMAP_CELL_LENGTH, count_and_centroid
from meterflow.sources.tables import Table

DAILY_CELLS_SCHEMA = {
    "event_date": "date",
    "event_type": "string",
    "cell": "string",
    "events": "bigint",
    "lat": "double",
    "lon": "double",
}

_KEY_COLUMNS = ("event_date", "event_type", "cell")


def expire_archive(archive: Table, summary_path: str, cutoff_date: date) -> Table:
    """Expire partitions before ``cutoff_date``, roll them up, and return the summary table.

    Late events for an expired date are merged into the summary on the next run. Events without a
    timestamp never expire. Retained partitions are neither read nor rewritten, and an interrupted
    run is completed by the next one.
    """
    summary = Table(
        archive.spark, summary_path, DAILY_CELLS_SCHEMA, _KEY_COLUMNS, "event_date"
    ).setup()

    def merge_into_summary(expired_df: DataFrame, days: list[int], token: str) -> None:
        event_count = F.sum("events")
        weighted_means = (
            (F.sum(F.col(c) * F.col("events")) / event_count).alias(c)
            for c in ("lat", "lon")
        )
        combined_df = summary.read(days).unionByName(aggregate_daily_cells(expired_df))
        summary.deliver(
            combined_df.groupBy(*_KEY_COLUMNS).agg(
                event_count.alias("events"), *weighted_means
            ),
            token,
        )

    archive.expire((cutoff_date - date(1970, 1, 1)).days, merge_into_summary)
    return summary


def aggregate_daily_cells(events: DataFrame) -> DataFrame:
    """Compute count and centroid per day, event type and cell. Invalid points get a null cell."""
    if "geo" not in events.columns:
        events = events.withColumn("geo", point("lat", "lon"))
    cell = F.when(has_valid_coordinates("geo"), cell_id("geo", HEATMAP_CELL_LENGTH))
    geohash = F.when(
        F.col("cell").isNotNull(), cell_to_geohash("cell", HEATMAP_CELL_LENGTH)
    )
    return (
        events.withColumns(
            {"cell": cell, "geo": F.when(has_valid_coordinates("geo"), F.col("geo"))}
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(*count_and_centroid())
        .withColumn("cell", geohash)
    )
