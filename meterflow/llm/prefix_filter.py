"""Exact prefix filtering to find edges between components in dense regions.

Shingles are ordered globally, rarest first. Two sets can be similar only if both have enough
shingles remaining from their first shared one onward (Xiao, Wang, Lin and Yu, 2008). A near
duplicate's prefix starts with the shingles from its own edits, so one with too many edits is pruned
without generating any pairs.

Shingles are heavily skewed: one may occur in a third of all sets. Per-shingle aggregates are
therefore materialized before being joined back, because adaptive query execution can split a skewed
join, but not one that reuses an aggregation's shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.sources.scratch import prepare_lookup


def build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set by every ``shingle`` that could be the first it shares with a similar set.

    ``size`` is the size of the set, and ``reach`` is the maximum size of a set that could still
    meet the threshold if that shingle is their first match.
    """
    shingles = shingle_sets.select(
        "doc_id",
        "digest",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        F.desc("count"), "shingle"
    )
    return (
        shingles.join(prepare_lookup(shared_shingles, "shared-shingles"), "shingle")
        .withColumn("remaining", F.dense_rank().over(frequency_window).cast("bigint"))
        .filter(f"100 * remaining >= {threshold_pct}L * size")
        .withColumn(
            "reach",
            F.expr(f"remaining * {100 + threshold_pct} div {threshold_pct} - size"),
        )
        .select("shingle", "doc_id", "size", "reach")
    )


def find_hub_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with one hub, ``other``: the least edited set sharing its prefix shingles.

    Near duplicates are more similar to their original than to each other, so these pairs connect
    most of a large group.
    """
    centrality = F.struct(F.col("reach") - F.col("size"), F.bitwise_not("doc_id"))
    hubs = prefix_index.groupBy("shingle").agg(
        F.max_by("doc_id", centrality).alias("other")
    )
    return (
        prefix_index.join(prepare_lookup(hubs, "hubs"), "shingle")
        .filter("doc_id != other")
        .groupBy("doc_id")
        .agg(F.mode("other", deterministic=True).alias("other"))
    )


def find_cross_component_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return all (``doc_id``, ``other``) pairs that differ in ``component`` and pass the prefix filter.

    Index entries with the same shingle, size and component are tested as a group. Entries in a
    shingle's largest component are excluded from the probe side, so an already connected group
    produces no pairs.
    """
    entry_groups = prefix_index.groupBy("shingle", "size", "component").agg(
        F.max("reach").alias("reach"), F.count("*").alias("members")
    )
    cross_component_shingles = (
        entry_groups.groupBy("shingle")
        .agg(
            F.max_by("component", F.struct("members", "component")).alias("largest"),
            F.min("size").alias("smallest"),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    probe_entries = (
        prefix_index.join(
            prepare_lookup(cross_component_shingles, "mixed-shingles"), "shingle"
        )
        .filter("component != largest and reach >= smallest")
        .hint("rebalance")
    )
    other_columns = ("shingle", "size as other_size", "component as other_component")
    return (
        probe_entries.join(
            entry_groups.selectExpr(*other_columns, "reach as class_reach"), "shingle"
        )
        .filter("other_component = largest or other_component < component")
        .filter("other_size <= reach and size <= class_reach")
        .join(
            prefix_index.selectExpr(
                *other_columns, "reach as other_reach", "doc_id as other"
            ),
            ["shingle", "other_size", "other_component"],
        )
        .filter("size <= other_reach")
        .select("doc_id", "other")
    )
