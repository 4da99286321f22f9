"""LSH forest (Bawa, Condie and Ganesan, 2005): each tree is a sort order over the signatures."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.minhash import PATH_DIGITS, REGION_DEPTH
from meterflow.operators.ordered import SlicedOrdering

LEAF_SIZE = 8


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the number of trees needed to meet ``miss_rate`` for pairs of this similarity.

    The miss rate is the probability that a pair does not share a region in any tree.
    """
    collision_prob = similarity**REGION_DEPTH
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Return candidate (``doc_id``, ``other``) pairs with their sizes and common prefix length.

    ``share`` holds that length in path digits. A document's leaf is its shortest prefix shared by
    at most ``LEAF_SIZE`` documents. In a sparse region (LSH bucket), the leaf is the whole region.
    In a region flagged ``is_crowded``, leaf depth grows with local density. A document's candidates
    are the preceding documents in its leaf, and always include its immediate predecessor in the
    region. ``other`` is null for the first document of a crowded region.
    """
    entries = sketches.select(
        "doc_id", "size", F.inline(F.arrays_zip("region", "path"))
    )
    entries = SlicedOrdering(entries, ["region"], ["path", "doc_id"]).with_slice(
        entries, "slice"
    )
    ordered_window = Window.partitionBy("region", "slice").orderBy("path", "doc_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def common_prefix_length(offset: int) -> Column:
        path_xor = F.col("path").bitwiseXOR(F.lag("path", offset).over(ordered_window))
        return PATH_DIGITS - F.when(path_xor == 0, 0).otherwise(
            F.length(F.hex(path_xor))
        )

    def lag_entry(offset: int) -> Column:
        other, size = (
            F.lag(name, offset).over(ordered_window) for name in ("doc_id", "size")
        )
        prefix_length = common_prefix_length(offset).alias("share")
        return F.struct(other.alias("other"), size.alias("other_size"), prefix_length)

    def is_candidate(row: Column, index: Column) -> Column:
        return row["other"].isNotNull() & (
            (index == 0) | (row["share"] >= F.col("depth"))
        )

    # A prefix exceeds the leaf capacity if two documents LEAF_SIZE rows apart share it.
    max_overfull_depth = F.max("overfull").over(
        ordered_window.rowsBetween(0, LEAF_SIZE)
    )
    return (
        entries.withColumn("members", F.count("*").over(unbounded_window))
        .withColumn(
            "is_crowded", F.col("slice").isNotNull() | (F.col("members") > LEAF_SIZE)
        )
        .filter("is_crowded or members > 1")
        .withColumn("overfull", common_prefix_length(LEAF_SIZE))
        .withColumn("earlier", F.array(*map(lag_entry, range(1, LEAF_SIZE))))
        .withColumn("depth", F.zeroifnull(max_overfull_depth + 1))
        .withColumn("candidate", F.explode_outer(F.filter("earlier", is_candidate)))
        .filter("is_crowded or candidate is not null")
        .select("doc_id", "size", "candidate.*", "is_crowded")
    )
