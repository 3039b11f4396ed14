"""Test graph algorithms against reference implementations on the test datasets and edge-case graphs."""

import heapq
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from roadflow.operators import graphs
from roadflow.operators.common import salted_join
from roadflow.plans import network
from tests.support import assert_same_rows, run_sql_definition, run_sql

pytestmark = pytest.mark.overlap


def load_road_network(data_dir):
    roads = {
        road["road_id"]: road for road in run_sql("FROM roads", data_dir).to_pylist()
    }
    return roads, [
        tuple(link.values()) for link in run_sql_definition("links", data_dir)
    ]


def road_means(data_dir, metric, hours=range(24), above=0):
    values_by_road = defaultdict(list)
    for row in run_sql_definition("dedup_readings", data_dir):
        if (
            row["hour_of_day"] in hours
            and row[metric] is not None
            and row[metric] > above
        ):
            values_by_road[row["road_id"]].append(row[metric])
    return {road_id: fmean(values) for road_id, values in values_by_road.items()}


def adjacency_matrix(road_ids, links):
    matrix = np.zeros((len(road_ids), len(road_ids)))
    for source, target in links:
        if source in road_ids and target in road_ids:
            matrix[road_ids.index(source), road_ids.index(target)] = 1
    return matrix


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_travel_times_match_dijkstra(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    roads, links = load_road_network(data_dir)
    speeds = {road_id: road["speed_limit"] or 0 for road_id, road in roads.items()}
    speeds |= road_means(data_dir, "average_speed", range(7, 10))
    travel_seconds = {
        road_id: 3.6 * road["length_m"] / speeds[road_id]
        for road_id, road in roads.items()
        if (road["length_m"] or 0) > 0 and speeds[road_id] > 0
    }
    min_costs, queue = {}, [(0.0, "ROCADE-1")]
    while queue:
        cost, road_id = heapq.heappop(queue)
        if road_id not in min_costs:
            min_costs[road_id] = cost
            for target in (
                dst for src, dst in links if src == road_id and dst in travel_seconds
            ):
                heapq.heappush(queue, (cost + travel_seconds[target], target))

    result = network.peak_travel_times(spark, data_dir).collect()
    assert len(result) > 1 and {
        road_id: cost for road_id, cost, _ in result
    } == pytest.approx(min_costs)
    for road_id, cost, previous in result:
        if road_id == "ROCADE-1":
            assert previous is None
        else:
            assert (previous, road_id) in links and cost == pytest.approx(
                min_costs[previous] + travel_seconds[road_id]
            )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_importance_matches_power_iteration(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    roads, links = load_road_network(data_dir)
    road_ids = list(roads)
    volumes = road_means(data_dir, "vehicle_count")
    weights = np.array([volumes.get(road_id, 0) for road_id in road_ids])
    scores = weights = weights / weights.sum()
    matrix = adjacency_matrix(road_ids, links)
    for _ in range(20):
        contributions = 0.85 * (scores / matrix.sum(1).clip(1)) @ matrix
        scores = contributions + (1 - contributions.sum()) * weights
    expected = [
        {"road_id": road_id, "is_measured": road_id in volumes, "importance": score}
        for road_id, score in zip(road_ids, scores.tolist())
    ]
    assert_same_rows(network.road_importance(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_occupancy_estimates_match_laplacian_solution(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    roads, links = load_road_network(data_dir)
    road_ids = list(roads)
    means = road_means(data_dir, "occupancy_rate", range(7, 10), above=-1)
    matrix = np.maximum(
        adjacency_matrix(road_ids, links), adjacency_matrix(road_ids, links).T
    )
    reachable = measured = np.array([road_id in means for road_id in road_ids])
    for _ in road_ids:
        reachable = reachable | (matrix @ reachable > 0)
    estimated = reachable & ~measured
    values = np.array([means.get(road_id, 0) for road_id in road_ids])
    laplacian = (np.diag(matrix.sum(1)) - matrix)[estimated][:, estimated]
    values[estimated] = np.linalg.solve(laplacian, matrix[estimated] @ values)

    result = {
        row.road_id: row
        for row in network.unmeasured_road_occupancy(spark, data_dir).collect()
    }
    assert estimated.any() and result.keys() == roads.keys()
    for i, road_id in enumerate(road_ids):
        basis = (
            "measured" if measured[i] else "estimated" if estimated[i] else "unknown"
        )
        assert result[road_id].basis == basis
        assert result[road_id].occupancy == (
            pytest.approx(values[i], rel=1e-4) if reachable[i] else None
        )


def test_salted_join_matches_unsalted_join(spark):
    links_df = spark.range(3000).selectExpr(
        "id % 1500 AS link", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS road"
    )
    jams_df = spark.range(120).selectExpr("id AS jam", "nullif(id % 40, 9) AS road")
    assert_same_rows(
        salted_join(links_df, jams_df, "road", rows_per_salt=45),
        links_df.join(jams_df, "road"),
    )


def test_connected_components_of_long_paths_and_star_graph(spark):
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    paths_by_root = {0: list(range(300)), 1000: shuffled}
    edges = [pair for path in paths_by_root.values() for pair in zip(path, path[1:])]
    edges += [(2500, leaf) for leaf in range(2000, 2500)] + [(2000, 2500)]
    roots_df = graphs.component_roots(
        spark.createDataFrame(edges, "source int, target int")
    )
    non_root_nodes = {node for edge in edges for node in edge if node % 1000}
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        (node, node // 1000 * 1000) for node in non_root_nodes
    )


def test_zero_weight_cycles_terminate_with_correct_predecessors(spark):
    edges = [
        ("a", "b", 0),
        ("b", "a", 0),
        ("b", "c", 9),
        ("a", "d", 1),
        ("d", "c", 1),
        ("c", "e", 4),
    ]
    paths_df = graphs.shortest_paths(
        spark.createDataFrame(
            [(0, "b", 0, None)], "origin int, node string, cost int, previous string"
        ),
        spark.createDataFrame(edges, "source string, target string, weight int"),
        limit=5,
    )
    actual = {row.node: (row.cost, row.previous) for row in paths_df.collect()}
    assert actual == {"b": (0, None), "a": (0, "b"), "d": (1, "a"), "c": (2, "d")}


@pytest.mark.parametrize("two_way", [False, True])
def test_shortest_paths_on_large_ring_avoids_one_iteration_per_node(spark, two_way):
    size = 3000
    weights = np.random.default_rng(1).uniform(1, 9, size).tolist()
    edges = [(node, (node + 1) % size, weight) for node, weight in enumerate(weights)]
    edges += [(dst, src, weight) for src, dst, weight in edges if two_way]
    paths_df = graphs.shortest_paths(
        spark.createDataFrame(
            [(0, 0, 0.0, None)], "origin int, node int, cost double, previous int"
        ),
        spark.createDataFrame(edges, "source int, target int, weight double"),
        patience=2,
    )
    expected = []
    for node, distance in enumerate(np.cumsum([0, *weights[:-1]]).tolist()):
        forward = (distance, node - 1 if node else None)
        backward = (sum(weights) - distance, (node + 1) % size)
        cost, previous = min(forward, backward) if two_way else forward
        expected.append({"origin": 0, "node": node, "cost": cost, "previous": previous})
    assert_same_rows(paths_df, expected)


def test_page_rank_with_zero_weights_starts_from_uniform_distribution(spark):
    nodes_df = spark.createDataFrame(
        [("a", 0.0), ("b", 0.0)], "node string, weight double"
    )
    edges_df = spark.createDataFrame([("a", "b")], "source string, target string")
    scores = dict(graphs.page_rank(nodes_df, edges_df, damping=0.5, passes=1).collect())
    assert scores == pytest.approx({"a": 0.375, "b": 0.625})


@pytest.mark.parametrize("ends", [(10.0, 90.0), (0.0, 0.0)])
def test_harmonic_fill_interpolates_unmeasured_path_linearly(spark, ends):
    length = 12
    pairs = [(n, n + 1) for n in range(length)] + [(50, 51)]
    edges_df = spark.createDataFrame(
        pairs + [(dst, src) for src, dst in pairs], "source int, target int"
    )
    known_df = spark.createDataFrame(zip((0, length), ends), "node int, value double")
    expected = {n: ends[0] + (ends[1] - ends[0]) * n / length for n in range(1, length)}
    assert dict(graphs.harmonic_fill(known_df, edges_df).collect()) == pytest.approx(
        expected, rel=1e-4
    )
