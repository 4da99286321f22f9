from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.llm import components, queries
from meterflow.llm.lsh_forest import (
    LEAF_SIZE,
    find_candidate_pairs,
    required_tree_count,
)
from meterflow.llm.minhash import REGION_DEPTH, build_shingle_sets, sketches
from meterflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from meterflow.llm.prefix_filter import find_cross_component_pairs, build_prefix_index
from meterflow.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.brute_force import near_duplicate_groups, get_shingles
from tests.llm.builders import TextGenerator, documents, make_edge_case_texts, make_df
from tests.support import collect_sorted_tuples


def assert_groups_match_brute_force(spark, texts, shingle_size):
    groups = near_duplicate_groups(enumerate(texts), shingle_size)
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, texts), shingle_size)
    ) == [
        (
            doc_id,
            len(get_shingles(text, shingle_size)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    return groups


def test_handles_edge_case_texts_threshold_boundary_and_transitive_chain(spark):
    def make_numbered_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    boundary_cases = [
        make_numbered_text("a", 0, 14),
        make_numbered_text("a", 0, 12),
        make_numbered_text("b", 0, 1004),
    ]
    boundary_cases += [make_numbered_text("b", 0, 803), "É a", "é a"]
    chain = [make_numbered_text("c", start, start + 100) for start in range(400, 0, -8)]
    groups = assert_groups_match_brute_force(
        spark, boundary_cases + chain + make_edge_case_texts(), 5
    )
    assert [groups[doc_id] for doc_id in range(56)] == [0, 0, 2, 3, 4, 5] + [6] * 50


def test_finds_all_near_duplicates_in_dense_regions(spark, small_slices):
    gen = TextGenerator(1)
    original = gen.text(150)
    omitted_original = gen.text(150)
    passage = gen.text(80)
    texts = [gen.edited(original, gen.dice.randint(0, 7)) for _ in range(400)] + [
        original
    ]
    texts += [
        gen.edited(omitted_original, gen.dice.choice([2, 3, 3, 4])) for _ in range(150)
    ]
    prefixed_texts = [f"{passage} {gen.text(30)}" for _ in range(150)]
    texts += prefixed_texts + [
        gen.edited(text, 2) for text in prefixed_texts[:20] + texts[:40]
    ]
    group_sizes = Counter(assert_groups_match_brute_force(spark, texts, 4).values())
    assert max(group_sizes.values()) > 200 and len(group_sizes) > 200


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    gen = TextGenerator(2)
    first, second = gen.text(200), gen.text(200)
    texts = [first, first, gen.edited(first, 1), first, second, None, ""]
    docs = documents(spark, texts, [1, 1, 2, None, 3, 4, 5])
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("not doc_id <=> 2").distinct()
    )


def test_region_collision_rate_matches_theoretical_probability(spark):
    texts = [
        " ".join(f"{n}-{k}" for k in range(size))
        for n in range(300)
        for size in (80, 100)
    ]
    n_trees = required_tree_count(0.8, 1e-6)
    _, regions = zip(
        *collect_sorted_tuples(
            sketches(documents(spark, texts), 1, n_trees), "doc_id", "region"
        )
    )
    collisions = [len(set(a) & set(b)) for a, b in zip(regions[::2], regions[1::2])]
    assert sum(collisions) / (300 * n_trees) == pytest.approx(
        0.8**REGION_DEPTH, abs=0.02
    )
    assert min(collisions) > 0


def test_lsh_forest_splits_deeper_in_dense_regions(spark):
    digit = 16**14
    paths = {
        1: [0, digit, 2 * digit],
        2: [*range(0, 16 * 20, 16), digit, digit + 1, digit + 2],
    }
    entries = [
        (region, path)
        for region, region_paths in paths.items()
        for path in region_paths
    ]
    rows = [(i, 1, [region], [path]) for i, (region, path) in enumerate(entries)]
    list_type = pa.list_(pa.int64())
    schema = {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "region": list_type,
        "path": list_type,
    }
    actual = collect_sorted_tuples(
        find_candidate_pairs(make_df(spark, schema, rows)),
        "is_crowded",
        "doc_id",
        "other",
    )
    assert actual[:4] == [(False, 1, 0), (False, 2, 0), (False, 2, 1), (True, 3, None)]
    pair_counts = Counter(doc_id for _, doc_id, _ in actual[4:])
    assert [pair_counts[i] for i in range(4, 26)] == [1] * 15 + [1, 1, 2, 3] + [1, 1, 2]
    assert max(pair_counts.values()) < LEAF_SIZE


def test_prefix_filter_keeps_all_similar_cross_component_pairs(spark):
    rng = TextGenerator(3).dice
    sets = [set(rng.sample("abcdefghijklmn", rng.randint(1, 12))) for _ in range(150)]
    index_df = build_prefix_index(
        build_shingle_sets(documents(spark, [" ".join(s) for s in sets]), 1), 80
    )
    labelled_df = index_df.withColumn("component", F.col("doc_id") % 7)
    candidates = {
        frozenset(pair)
        for pair in collect_sorted_tuples(find_cross_component_pairs(labelled_df))
    }
    cross_pairs = {
        frozenset(pair)
        for pair in combinations(range(150), 2)
        if (pair[0] - pair[1]) % 7
    }
    similar = [
        (a, b)
        for a, b in cross_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    edges = set(map(frozenset, similar))
    assert (
        edges
        and edges <= candidates <= cross_pairs
        and len(candidates) < len(cross_pairs) / 3
    )


@pytest.mark.parametrize("links_per_task", [1, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = TextGenerator(4).dice.sample(range(12), 12)
    pairs = [*zip(path, path[1:]), (13, 15), (14, 15)]
    edges_df = make_df(spark, {"doc_id": pa.int64(), "other": pa.int64()}, pairs)
    labelled_df = components.ConnectedComponents(edges_df, len(pairs)).label(
        spark.range(16), "id", "component"
    )
    assert [label for _, label in collect_sorted_tuples(labelled_df)] == [0] * 12 + [
        12,
        13,
        13,
        13,
    ]


def test_small_edge_list_is_not_coalesced_into_one_task(spark, monkeypatch):
    def checked_union_find(edges, original_union_find=components._union_find):
        if len(edges) > 50:
            raise ValueError("a task got the links of several partitions")
        return original_union_find(edges)

    monkeypatch.setattr(components, "_union_find", checked_union_find)
    vertices_df = spark.range(0, 200, 1, 4).selectExpr("id * 7 % 200 as doc_id")
    edges_df = vertices_df.withColumn("other", F.col("doc_id") + 2)
    labelled_df = components.ConnectedComponents(edges_df, 200).label(
        spark.range(203), "id", "component"
    )
    assert [label for _, label in collect_sorted_tuples(labelled_df)] == [
        0,
        1,
    ] * 101 + [202]


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.execute(NEAR_DUPLICATE_GROUPS).fetchall())
    assert collect_sorted_tuples(queries.near_dedup(spark, data_dir)) == expected
