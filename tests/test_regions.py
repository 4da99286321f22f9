import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from meterflow.operators import graph, page_rank
from meterflow.operators.communities import detect_communities
from meterflow.plans import traffic
from meterflow.plans.shared_sql import (
    DROPOFF,
    DURATION_US,
    PICKUP,
    UNIQUE_TRIPS,
    geohash,
    usable,
)
from tests.support import collect_dicts, run_duckdb_query, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "rough_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def rides(data_dir, precision):
    query = f"""
        select {geohash(*PICKUP, precision)} as origin, {geohash(*DROPOFF, precision)} as destination,
            {DURATION_US} // 1000000 as duration
        from {UNIQUE_TRIPS} where {usable(*PICKUP)} and {usable(*DROPOFF)}"""
    return [tuple(row.values()) for row in run_duckdb_query(query, data_dir)]


def compute_exact_pagerank(weights):
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(np.eye(len(node_index)) - 0.85 * transitions.T, teleport),
        )
    )


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(4).sample(range(10, 1010), 1000)
    edges = [*pairwise(chain), *pairwise(reversed(chain))]
    edges += [(node, node) for node in [*chain, 5000]]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert collect_sorted_tuples(components_df) == [
        *((node, 10) for node in range(10, 1010)),
        (5000, 5000),
    ]


def test_pagerank_handles_rank_sinks_dangling_nodes_and_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(page_rank, "_LINKS_PER_SALT", 3)
    weights = {(0, spoke): spoke for spoke in range(1, 12)}
    weights |= {(1, 1): 2, (2, 3): 1, (3, 2): 1, (4, 0): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "source long, target long, weight long")
    ranks_df = page_rank.page_rank(edges_df)
    assert dict(collect_sorted_tuples(ranks_df, "node", "score")) == pytest.approx(
        compute_exact_pagerank(weights), rel=1e-7
    )


def test_flow_rank_matches_exact_pagerank(spark, any_dir):
    edges = [trip[:2] for trip in rides(any_dir, 7)]
    actual = collect_dicts(traffic.cell_flow_rank(spark, any_dir))
    scores = {row["cell"]: row["score"] for row in actual}
    assert scores == pytest.approx(compute_exact_pagerank(Counter(edges)), rel=1e-7)
    for endpoint, count_col in enumerate(("trips_out", "trips_in")):
        assert Counter({row["cell"]: row[count_col] for row in actual}) == Counter(
            edge[endpoint] for edge in edges
        )


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark):
    edges = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1)]
    edges += [("a", "c", 2), ("a", "d", 9), ("e", "a", 1)]
    paths_df = graph.shortest_paths(
        spark.createDataFrame(edges, "source string, target string, cost long"),
        spark.createDataFrame([("a",)], "node string"),
    )
    assert collect_sorted_tuples(paths_df) == [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 3, 2),
    ]


def test_hub_travel_times_match_dijkstra(spark, any_dir):
    valid_trips = [trip for trip in rides(any_dir, 6) if (trip[2] or 0) > 0]
    durations = defaultdict(lambda: defaultdict(list))
    for origin, destination, seconds in sorted(valid_trips):
        durations[origin][destination].append(seconds)
    pickup_counts = Counter(origin for origin, _, _ in valid_trips)
    hub = min(pickup_counts, key=lambda cell: (-pickup_counts[cell], cell))
    visited, frontier = {}, [(0, 0, hub)]
    while frontier:
        cost, hops, cell = heapq.heappop(frontier)
        if cell in visited:
            continue
        visited[cell] = (cell, hub, cost, hops)
        for target, times in durations[cell].items():
            if len(times) >= 2:
                heapq.heappush(
                    frontier, (cost + times[(len(times) - 1) // 2], hops + 1, target)
                )
    assert collect_sorted_tuples(traffic.hub_travel_times(spark, any_dir)) == sorted(
        visited.values()
    )


def test_community_detection_finds_cliques_joined_by_single_edges(spark):
    cliques = [range(start, start + 6) for start in (0, 6, 12)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 6),
        (7, 12),
    ]
    rows = [(*edge, 1) for pair in pairs for edge in (pair, pair[::-1])]
    edges_df = spark.createDataFrame(rows, "source long, target long, weight long")
    assignments = collect_sorted_tuples(
        detect_communities(
            edges_df, spark.range(18).selectExpr("id as node", "id as group")
        )
    )
    communities = {
        tuple(node for node, label in assignments if label == community)
        for _, community in assignments
    }
    assert communities == set(map(tuple, cliques))


def test_district_modularity_is_locally_optimal(spark, any_dir):
    cells, degrees, districts = zip(
        *collect_sorted_tuples(traffic.flow_districts(spark, any_dir))
    )
    adjacency = np.zeros((len(cells), len(cells)))
    for origin, destination, _ in rides(any_dir, 6):
        if origin != destination:
            adjacency[cells.index(origin), cells.index(destination)] += 1
    adjacency += adjacency.T
    assert list(degrees) == list(adjacency.sum(axis=0))
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / adjacency.sum()
    ) / adjacency.sum()

    def compute_modularity(labels):
        codes = np.unique(labels, return_inverse=True)[1]
        return modularity_matrix[codes[:, None] == codes].sum()

    labels = np.array(districts)
    actual_modularity = compute_modularity(labels)
    assert all(district == cells[districts.index(district)] for district in districts)
    assert actual_modularity >= compute_modularity([cell[:5] for cell in cells])
    for first, second in combinations(set(districts), 2):
        assert (
            compute_modularity(np.where(labels == first, second, labels))
            <= actual_modularity + 0.002
        )
    for cell in cells:
        for district in {*districts, "alone"}:
            reassigned = np.where(np.array(cells) == cell, district, labels)
            assert compute_modularity(reassigned) <= actual_modularity + 0.002
