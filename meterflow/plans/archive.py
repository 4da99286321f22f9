"""Queries that maintain, sample or summarise the archive of decoded events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.time import utc_date
from meterflow.jobs.retention import aggregate_daily_cells, expire_archive
from meterflow.jobs.serving import compact_archive
from meterflow.operators import sketches
from meterflow.operators.archive import sample_trips
from meterflow.operators.decode import archive_rows_of_events
from meterflow.plans.recordings import TIMELINE
from meterflow.sources.captures import read_capture
from meterflow.sources.scratch import scratch_folder
from meterflow.sources.tables import Table, replace_table, serving_table

# Retention runs at midnight UTC on the first retained day.
FIRST_KEPT_DAY = date(2024, 1, 10)
RETENTION_RUN_MS = 1_704_844_800_000


def serving_table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive after two loads, with and without a reset between them.

    Table setup is idempotent, so it can run on every startup; only a reset deletes rows. Returns
    one row per table and event type.
    """
    events = read_capture(spark, data_dir, "trip_events")
    is_before_cutoff = F.col("arrival_ms") < TIMELINE.start_ms
    first_batch = archive_rows_of_events(events.filter(is_before_cutoff))
    second_batch = archive_rows_of_events(events.filter(~is_before_cutoff))

    def load_batches(reset: bool) -> DataFrame:
        table = serving_table(spark, scratch_folder(spark, "archive"), "archive")
        table.setup().deliver(first_batch)
        table.setup(reset).deliver(second_batch)
        return table.read().withColumn("was_reset", F.lit(reset))

    return (
        load_batches(reset=False)
        .unionByName(load_batches(reset=True))
        .groupBy("was_reset", "event_type")
        .agg(
            F.count("*").alias("events"),
            F.count("passenger_count").alias("with_passengers"),
            F.min("log_offset").alias("first_seq"),
            F.max("log_offset").alias("last_seq"),
        )
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the first arrival of each event.

    Duplicates would inflate counts and heatmaps. Returns one row per event, with its copy count.
    """
    events = read_capture(spark, data_dir, "trip_events")
    return compact_archive(events, scratch_folder(spark, "compacted")).select(
        "event_seq",
        "arrival_ms",
        "trip_id",
        "event_type",
        "event_ms",
        "total_amount",
        "event_date",
        "copies",
        "last_arrival_ms",
    )


def archive_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired archive partitions into daily heatmaps, before and after a second load.

    This bounds the archive size while keeping every event in a heatmap, including late arrivals
    for expired days. Returns one row per day, event type and cell, from the summary or the archive.
    """
    events = read_capture(spark, data_dir, "trip_events")
    work_dir = scratch_folder(spark, "retention")
    events = events.withColumn("event_date", utc_date("event_ms"))
    table = Table(
        spark, f"{work_dir}/archive", dict(events.dtypes), partition_by="event_date"
    )
    is_before_cutoff = F.col("arrival_ms") < RETENTION_RUN_MS
    for batch in (events.filter(is_before_cutoff), events.filter(~is_before_cutoff)):
        table.deliver(batch)
        summary = expire_archive(table, f"{work_dir}/summary", FIRST_KEPT_DAY)
    expired = summary.read().withColumn("expired", F.lit(True))
    combined = expired.unionByName(
        aggregate_daily_cells(table.read()).withColumn("expired", F.lit(False))
    )
    return combined.select(
        "event_date", "event_type", "cell", "expired", "events", "lat", "lon"
    )


def sample_whole_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of trips.

    Sampling by trip keeps the deltas correct, whereas sampling individual events would break them.
    """
    return sample_trips(read_capture(spark, data_dir, "trip_events")).select(
        "event_seq", "trip_id", "event_type", "event_ms", "tip_amount", "total_amount"
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per cell, hour and day from stored hourly sketches.

    Distinct counts are not additive, but sketches can be merged, so rollups need no further scan.
    The cell ``all`` represents the whole map.
    """
    hourly = sketches.build_hourly_trip_sketches(
        read_capture(spark, data_dir, "trip_events")
    )
    return sketches.estimate_distinct_trips(
        replace_table(hourly, scratch_folder(spark, "sketches"))
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival lag, per sender and overall.

    A long tail indicates a slow connection; a negative lag means the sender's clock is ahead.
    """
    return sketches.estimate_arrival_lag(read_capture(spark, data_dir, "trip_events"))
