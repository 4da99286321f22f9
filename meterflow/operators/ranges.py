"""Point-in-interval joins, range expansion and range partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.time import floor_to
from meterflow.session import shuffle_partitions
from meterflow.sources.scratch import broadcast_if_small, prepare_lookup

# Buckets of 2**bits ms: about 17 minutes, about 12 days, and all time before or after the epoch.
_BUCKET_BITS = (20, 30, 63)
_BUCKETS_PER_RANGE = 1024
_EARLIEST, _LATEST = -(2**63), 2**63 - 1

_STEPS_PER_ARRAY = 4096


def join_ranges(df: DataFrame, time_col: str, ranges: DataFrame) -> DataFrame:
    """Join each row to every range from ``from_ms`` to ``to_ms`` that contains its timestamp.

    Bounds are inclusive, and null means unbounded. This is a binned equi-join: each range is
    exploded into the buckets it overlaps, at the finest level that keeps the bucket count small,
    and each row probes one bucket per level. This avoids comparing every row with every range.
    """
    low = F.coalesce("from_ms", F.lit(_EARLIEST))
    high = F.coalesce("to_ms", F.lit(_LATEST))
    buckets_by_level = []
    for level, bits in enumerate(_BUCKET_BITS):
        fits_level = (
            F.shiftright(high, bits) - F.shiftright(low, bits) < _BUCKETS_PER_RANGE
        )
        buckets = F.sequence(
            _bucket(low, level), _bucket(high, level), F.lit(len(_BUCKET_BITS))
        )
        buckets_by_level.append(F.when(fits_level, buckets))
    bucketed_ranges = ranges.filter(low <= high).withColumn(
        "_bucket", F.explode(F.coalesce(*buckets_by_level))
    )
    row_buckets = F.array(
        *(_bucket(F.col(time_col), level) for level in range(len(_BUCKET_BITS)))
    )
    return (
        df.withColumn("_bucket", F.explode(row_buckets))
        .join(broadcast_if_small(bucketed_ranges, bucketed_ranges.count()), "_bucket")
        .filter(F.col(time_col).between(low, high))
        .drop("_bucket")
    )


def coarsen_times(
    df: DataFrame, time_col: str, ranges: DataFrame, step_ms: int
) -> DataFrame:
    """Floor timestamps to ``step_ms``, except in steps that contain a range boundary.

    This allows rows to be pre-aggregated before ``join_ranges`` without changing the result.
    """
    steps = F.explode(F.array(floor_to("from_ms", step_ms), floor_to("to_ms", step_ms)))
    boundary_steps = prepare_lookup(
        ranges.select(steps.alias("_divided")).distinct(), "divided-steps"
    )
    step_start = floor_to(time_col, step_ms)
    return (
        df.join(boundary_steps, step_start == F.col("_divided"), "left")
        .withColumn(
            time_col,
            F.coalesce(F.when(F.col("_divided").isNull(), step_start), time_col),
        )
        .drop("_divided")
    )


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last``, inclusive.

    Short ranges are exploded without a shuffle. Long ranges are split into chunks and repartitioned
    across all tasks. This reads the input twice.
    """
    first = first.cast("bigint")
    last = last.cast("bigint")
    is_short = last - first < _STEPS_PER_ARRAY
    chunk_starts = F.explode(
        F.when(~is_short, F.sequence(first, last, F.lit(_STEPS_PER_ARRAY)))
    )
    chunks = df.filter(~is_short).withColumn("_start", chunk_starts)
    start = F.col("_start")
    steps = F.sequence(start, F.least(start + _STEPS_PER_ARRAY - 1, last))
    return (
        df.filter(is_short & (first <= last))
        .withColumn("_start", first)
        .union(chunks.repartition(shuffle_partitions(df.sparkSession)))
        .withColumn(output_col, F.explode(steps))
        .drop("_start")
    )


def partition_at(
    df: DataFrame, partition_col: str, boundaries: Sequence[int]
) -> DataFrame:
    """Range-partition by an integer column at ascending ``boundaries``, with partitions in order.

    Unlike ``repartitionByRange``, this does not evaluate the input a second time to sample it.
    """
    boundary_array = F.from_json(F.lit(str(list(boundaries))), "array<bigint>")
    partition_id = F.col("_range")
    df = df.withColumn("_range", F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        is_past_boundary = F.col(partition_col) > F.get(
            boundary_array, partition_id + (2**power - 1)
        )
        df = df.withColumn(
            "_range", partition_id + F.when(is_past_boundary, 2**power).otherwise(0)
        )
    return df.repartitionById(len(boundaries) + 1, "_range").drop("_range")


def _bucket(time_ms: Column, level: int) -> Column:
    """Encode the bucket index and its level as a single join key."""
    return F.shiftright(time_ms, _BUCKET_BITS[level]) * len(_BUCKET_BITS) + level
