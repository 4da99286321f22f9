"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.corpus import uniform
from meterflow.operators.ordered import count_before, look_back


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard for a key. Each shard receives keys in proportion to its weight.

    Each shard is scored by hashing it with the key, and the highest score wins. Scores are
    independent of the other shards, so adding a shard only moves keys to it, and setting a shard's
    weight to 0 only moves that shard's keys. Ties go to the higher shard index.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = F.try_divide(F.log(uniform(key, shard)), weight)
        return F.struct(score.alias("height"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    ``key`` is an integer or string column. Slots are ordered by its hash, so each shard is in
    pseudorandom order and rows keep their relative order when others are added or removed. Each
    shard is numbered in slices, never in a single task. Rows with equal keys, including null keys,
    share a shard and get adjacent slots. All other columns pass through unchanged, and empty input
    returns no rows.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(key).alias("draw"),
        rendezvous_shard(key, weights).alias("shard"),
    )
    sharded_df = look_back(keyed_df, ["shard"], ["draw", "key"], slot=count_before())
    passthrough_columns = (
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return sharded_df.select(*passthrough_columns, "shard", "slot")


def write_shards(
    df: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write Parquet to the new directory ``path``, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(df, weights, key).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
