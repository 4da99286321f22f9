"""Near-duplicate document detection using a MinHash LSH forest.

Identical shingle sets are deduplicated first. The forest generates a bounded number of candidates
for each distinct set, and every edge is verified against the full sets. Each document's closest
candidates are verified first, and the rest only if they would still merge two components. In dense
regions the forest searches only its deep levels, so an exact prefix filter finds the remaining
edges there.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import ConnectedComponents
from meterflow.llm.corpus import join_by_id
from meterflow.llm.lsh_forest import find_candidate_pairs, required_tree_count
from meterflow.llm.minhash import build_shingle_sets, sketches
from meterflow.llm.prefix_filter import (
    find_hub_pairs,
    find_cross_component_pairs,
    build_prefix_index,
)
from meterflow.sources.scratch import IterationCheckpointer, materialize

_PAIR_COLUMNS = ("doc_id", "other")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Shingles are word n-grams, split on ASCII whitespace with A to Z lowercased; a text shorter than
    ``shingle_words`` is a single shingle. Documents are connected by an edge if their Jaccard
    similarity is at least ``threshold_pct`` percent. Each component is identified by its minimum
    id, and that document is kept. There are no false positives, and an edge exactly at the
    threshold is missed with probability at most ``miss_rate``.

    Null and blank texts never match. Neither do rows with a null id, which are kept with a null
    component. Rows that share an id are treated as one document that can match on any of their
    texts. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    checkpointer = IterationCheckpointer("near-duplicates")
    signatures, _ = checkpointer.save(
        sketches(
            docs, shingle_words, required_tree_count(threshold_pct / 100, miss_rate)
        )
    )
    valid_signatures = signatures.filter("size > 0 and doc_id is not null")
    signature_aggs = (F.first(name).alias(name) for name in ("size", "region", "path"))
    distinct_signatures, _ = checkpointer.save(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *signature_aggs
        )
    )
    exact_matches = valid_signatures.join(
        distinct_signatures.selectExpr("digest", "doc_id as other"), "digest"
    )
    edges = _find_near_duplicate_edges(
        docs, distinct_signatures, shingle_words, threshold_pct, checkpointer
    )
    edges = edges.union(exact_matches.select(*_PAIR_COLUMNS).filter("doc_id != other"))
    groups = materialize(
        ConnectedComponents(*checkpointer.save_counted(edges))
        .label(
            signatures.selectExpr("doc_id", "size as n_shingles"),
            "doc_id",
            "component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id")),
        "groups",
    )
    checkpointer.discard()
    return groups


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep one document per group. If rows share its id, keep the one whose text sorts last."""
    groups = group_near_duplicates(docs, shingle_words, threshold_pct).dropna(
        subset="doc_id"
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    id_counts = materialize(id_counts.filter("not kept or count > 1"), "copies")
    unique_docs = join_by_id(docs, id_counts.select("doc_id"), "anti")
    duplicate_ids = id_counts.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    deduplicated_docs = (
        join_by_id(docs, duplicate_ids, "semi").groupBy("doc_id").agg(max_text_row)
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def _find_near_duplicate_edges(
    docs: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Return enough verified edges between distinct sets to determine their connected components."""
    length_filter = (
        f"100 * least(size, other_size) >= {threshold_pct} * greatest(size, other_size)"
    )
    candidates, _ = checkpointer.save(
        find_candidate_pairs(signatures)
        .withColumn("other", F.when(F.expr(length_filter), F.col("other")))
        .filter("is_crowded or other is not null")
        .groupBy(*_PAIR_COLUMNS, "is_crowded")
        .agg(F.sum(F.col("share") + 1).alias("closeness"))
    )
    candidate_ids = (
        candidates.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("doc_id"))
        .dropna()
        .distinct()
    )
    texts = join_by_id(docs.select("doc_id", "text"), candidate_ids, "semi")
    shingle_sets, _ = checkpointer.save(build_shingle_sets(texts, shingle_words))
    dense_sets = join_by_id(
        shingle_sets,
        candidates.filter("is_crowded").select("doc_id").distinct(),
        "semi",
    )
    prefix_index, _ = checkpointer.save(build_prefix_index(dense_sets, threshold_pct))

    closest = F.max_by("other", F.struct("closeness", "other")).alias("other")
    likely_pairs = (
        candidates.dropna()
        .groupBy("doc_id")
        .agg(closest)
        .union(find_hub_pairs(prefix_index))
    )
    edges, edge_count = checkpointer.save_counted(
        _verify_pairs(likely_pairs, shingle_sets, threshold_pct)
    )

    components = ConnectedComponents(edges, edge_count)
    sparse_pairs = components.label(
        candidates.filter("not is_crowded"), "doc_id", "component"
    )
    sparse_pairs = components.label(sparse_pairs, "other", "other_component").filter(
        "component != other_component"
    )
    remaining_pairs = sparse_pairs.select(*_PAIR_COLUMNS).union(
        find_cross_component_pairs(
            components.label(prefix_index, "doc_id", "component")
        )
    )
    return edges.union(_verify_pairs(remaining_pairs, shingle_sets, threshold_pct))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    ``other`` may be the hub of a very large group, making it a skewed join key. It is joined last,
    once the rows carry their shingles and reflect their real size, so that adaptive query execution
    splits its partition finely enough.
    """
    total_size = F.size("shingles").cast("bigint") + F.size("theirs")
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
    return (
        pairs.groupBy(F.least(*_PAIR_COLUMNS), F.greatest(*_PAIR_COLUMNS))
        .agg(F.max(F.struct(*_PAIR_COLUMNS)).alias("pair"))
        .select("pair.*")
        .join(shingle_sets.select("doc_id", "shingles").hint("merge"), "doc_id")
        .join(
            shingle_sets.selectExpr("doc_id as other", "shingles as theirs").hint(
                "merge"
            ),
            "other",
        )
        .filter((100 + threshold_pct) * intersection_size >= threshold_pct * total_size)
        .select(*_PAIR_COLUMNS)
    )
