"""Queries on increments and tip statistics, computed from the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.jobs.serving import backfill_statistics
from meterflow.operators import lateness, statistics
from meterflow.operators.increments import compute_trip_increments, compute_trip_steps
from meterflow.plans.recordings import TIMELINE
from meterflow.sources.captures import read_capture
from meterflow.sources.scratch import materialize, scratch_folder
from meterflow.sources.tables import Table

_RUN_RESULTS = {"window_end_ms": "bigint", "tip_percent": "double", "run_no": "int"}


def tip_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tips as a percentage of the pre-tip total per 15-second window.

    Sums increments, because summing running totals would count earlier amounts repeatedly. Returns
    one row per non-empty window, keyed by window end time.
    """
    return statistics.tip_statistics(_read_events(spark, data_dir))


def trip_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's increments to its trip's tip and total amounts.

    Unlike running totals, increments are additive across time and location. Returns one row per
    event with a non-null trip ID and event time.
    """
    return compute_trip_steps(_read_events(spark, data_dir)).select(
        "event_seq", "trip_id", "event_ms", "step_no", "tip_delta", "total_delta"
    )


def tip_percent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a statistics table by recomputing every window.

    Unlike the live job, this processes all events in event-time order and drops none as late.
    """
    return backfill_statistics(
        _read_events(spark, data_dir), scratch_folder(spark, "statistics")
    ).read()


def statistics_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections for recent windows after a first run divided by the tip-inclusive total.

    The corrections are written twice to simulate a retry after a failure. ``run_no`` identifies the
    run that produced each row.
    """
    events = _read_events(spark, data_dir)
    table_path = scratch_folder(spark, "statistics")
    table = Table(spark, table_path, _RUN_RESULTS, key=["window_end_ms"]).setup()

    def build_run(run_no: int, input_events: DataFrame, percent: Column) -> DataFrame:
        return statistics.tip_statistics(input_events).select(
            "window_end_ms", percent.alias("tip_percent"), F.lit(run_no).alias("run_no")
        )

    percent_of_total = F.try_divide(100 * F.col("tip_sum"), F.col("total_sum"))
    table.deliver(
        build_run(
            1, events.filter(F.col("arrival_ms") < TIMELINE.now_ms), percent_of_total
        )
    )
    corrections = build_run(2, events, F.col("tip_percent")).filter(
        F.col("window_end_ms") > TIMELINE.start_ms
    )
    corrections = materialize(corrections, "repair")
    table.deliver(corrections)
    table.deliver(corrections)
    return table.read()


def tip_percent_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip statistics for events over ten minutes into a trip and for tipped dropoffs.

    Filters apply before differencing, so a trip's first matching event contributes its full running
    total. Returns one row per variant and window.
    """
    filters = {
        "over_ten_minutes": F.col("trip_duration_minutes") > 10,
        "tipped_dropoffs": (F.col("event_type") == "dropoff")
        & (F.col("tip_amount") > 0),
    }
    return statistics.tip_statistics_by_filter(_read_events(spark, data_dir), filters)


def tip_percent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly tips by vendor and payment type, with subtotals.

    Tips are only recorded for card payments, so the payment mix affects the overall percentage.
    ``breakdown`` distinguishes subtotals from groups with a null key.
    """
    return statistics.hourly_breakdown(
        compute_trip_increments(_read_events(spark, data_dir))
    )


def tip_percent_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and tip percentage by location.

    Each increment is attributed to its event's position. Returns one row per geohash cell.
    """
    return statistics.tips_by_cell(
        compute_trip_increments(_read_events(spark, data_dir))
    )


def tip_percent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tip statistics by minute, hour and day.

    Dashboards show the unweighted mean across windows, which overweights low-volume ones, so the
    revenue-weighted percentage is also included.
    """
    return statistics.downsample(tip_percent(spark, data_dir))


def tip_percent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows whose tip percentage is anomalous relative to the preceding hour.

    A large deviation usually indicates a very large tip or a faulty meter. Returns one row per
    window with a positive pre-tip total.
    """
    return statistics.flag_anomalies(tip_percent(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the live statistics job drops as late.

    Explains discrepancies between live and backfilled results. Returns one row per late event, with
    its dropped increments.
    """
    return lateness.late_events(_read_events(spark, data_dir))


def lateness_tolerance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data the live statistics job would drop at each lateness tolerance.

    A higher tolerance drops fewer events but adds latency to every result. Returns one row per
    tolerance.
    """
    return lateness.tolerance_curve(_read_events(spark, data_dir))


def live_backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live statistics against backfilled results.

    Helps decide whether to run a backfill. Returns one row per window that is missing from the live
    results or whose sums differ.
    """
    return lateness.windows_to_correct(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "trip_events")
