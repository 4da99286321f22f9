"""Queries on demand and traffic, computed from the trip records."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import regions, traffic
from meterflow.operators.nearest import find_nearest_prior_dropoffs
from meterflow.sources.captures import read_capture


def hourly_accrued_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue and tips, prorating each trip's amounts over its duration.

    Produces the same hourly totals as a replay without generating events.
    """
    return traffic.accrued_revenue(_read_trips(spark, data_dir))


def hourly_top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by pickup count for each hour of the week.

    Indicates where vacant cabs should wait. Returns one row per day of week, hour and rank.
    """
    return traffic.top_pickup_cells(_read_trips(spark, data_dir))


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of cabs (dropoffs minus pickups) for each cell.

    Identifies surplus cabs for rebalancing. Returns one row per cell and hour, with the running
    total for the day.
    """
    return traffic.net_flow(_read_trips(spark, data_dir))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, travel times and revenue by origin and destination cell.

    Returns one row per directed pair, with median and p90 durations and the return trip count.
    """
    return traffic.route_flows(_read_trips(spark, data_dir))


def active_trips_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per minute.

    Trip concurrency drives the event rate and streaming state size. Returns one row per minute in
    which a trip starts or ends.
    """
    return traffic.count_active_trips(_read_trips(spark, data_dir))


def nearest_prior_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pickup to the nearest dropoff within 250 metres in the preceding five minutes.

    Measures how often a newly vacant cab was available near a pickup. Unmatched pickups get nulls.
    """
    return find_nearest_prior_dropoffs(_read_trips(spark, data_dir))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dense pickup cells into regions using connected components.

    A station or district spans many cells but should count as one hotspot. Returns one row per
    dense cell, with its region's totals.
    """
    return regions.find_hotspot_regions(_read_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run distribution of cabs across cells with a PageRank-style score.

    A cell scores high if it receives trips from other high-scoring cells. Returns one row per cell;
    the scores sum to 1.
    """
    return regions.rank_cells_by_flow(_read_trips(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pickup cell.

    Multi-hop paths over observed trips also cover cells with no direct trip. Returns one row per
    reachable cell.
    """
    return regions.compute_hub_travel_times(_read_trips(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into dispatch districts with a high share of intra-district trips.

    A cab assigned to such a district rarely has to leave it. Returns one row per cell.
    """
    return regions.build_dispatch_districts(_read_trips(spark, data_dir))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "trips")
