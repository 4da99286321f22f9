"""SparkSession setup and helpers."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import Schema

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("meterflow").config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: float, rows_per_task: int) -> int:
    """Return the smallest multiple of ``shuffle_partitions`` that meets the per-task row limit."""
    base_partitions = shuffle_partitions(spark)
    return base_partitions * max(
        1, math.ceil(row_count / (base_partitions * rows_per_task))
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Applies to writes executed and DataFrames created inside the ``with`` block.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to the shuffle partition count to limit fan-in to a single-task merge."""
    return df.coalesce(shuffle_partitions(df.sparkSession))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"cast(null as {dtype}) as `{name}`" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
