"""Compare spatial operators with all-pairs brute force on both the default and hot-key paths."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df
from tests.support import assert_rows_equal, run_reference_sql, to_sorted_tuples
from yardlake.analytics.coverage import rank_cornerbacks_by_distance
from yardlake.operators import joins
from yardlake.operators.boxes import BoxTree
from yardlake.operators.components import connected_components, cluster_by_distance
from yardlake.operators.nearest import nearest_opponents
from yardlake.operators.neighbours import nearest_neighbours
from yardlake.queries.inputs import QueryInputs

POINT_SCHEMA = "frame string, id string, side string, x double, y double, tag int"

# Each frame layout generates the (x, y) coordinates of a point on the given side.
LAYOUTS = {
    "scattered": lambda rng, side: (rng.uniform(0, 25), rng.uniform(-5, 20)),
    "on a grid": lambda rng, side: (rng.randrange(22) * 1.5, rng.randrange(22) * 1.5),
    "on one spot": lambda rng, side: (1.0, -0.0),
    "on one line": lambda rng, side: (7.0, rng.randrange(1500) / 10),
    "in camps": lambda rng, side: (rng.random() + 100 * (side == "a"), rng.random()),
    "with strays": lambda rng, side: (
        rng.random() * rng.choice([1e-7, 9, 9, 1e9]),
        0.0,
    ),
}


def generate_points(size: int = 300) -> list[tuple]:
    rng = random.Random(4)
    points = [("alone", "p", "a", 0.0, 0.0, 0)]
    points += [("one side", f"p{n}", "a", float(n), 0.0, n) for n in range(40)]
    for name, generate_coords in LAYOUTS.items():
        for count in (5, size):
            for i in range(count):
                side = rng.choice("aaaabbbbc")
                points.append(
                    (f"{count} {name}", f"p{i}", side, *generate_coords(rng, side), i)
                )
    return points


def distance(a: tuple, b: tuple) -> float:
    return math.sqrt((a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2)


@pytest.mark.parametrize(
    ("max_packed", "broadcast_bytes"),
    [(1000, 1 << 20), (6, 1 << 20), (30, -1)],
    ids=["in arrays", "in boxes", "in boxes too large to broadcast"],
)
def test_nearest_opponents_match_brute_force(
    spark, monkeypatch, max_packed, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    points, expected = generate_points(), []
    for point in points:
        opponents = [
            other
            for other in points
            if other[0] == point[0] and other[2] != point[2] and other[5] % 7
        ]
        if opponents and point[5] % 5:
            nearest = min(
                opponents,
                key=lambda other: (round(distance(point, other), 6), other[1]),
            )
            expected.append(
                (*point[:2], point[5], nearest[1], nearest[5], distance(point, nearest))
            )
    role_filters = F.expr("tag % 5 > 0"), F.expr("tag % 7 > 0")
    actual_df = nearest_opponents(
        make_df(spark, points, POINT_SCHEMA),
        ["frame"],
        *role_filters,
        max_packed=max_packed,
    )
    assert_rows_equal(to_sorted_tuples(actual_df), expected)


@pytest.mark.parametrize("size", [63, 300], ids=["in bit sets", "on a grid"])
def test_distance_clusters_match_flood_fill(spark, size):
    points, expected = generate_points(size), []
    unvisited = set(points)
    while unvisited:
        cluster = [unvisited.pop()]
        for point in cluster:
            neighbours = {
                p
                for p in unvisited
                if p[0] == point[0] and round(distance(point, p), 6) <= 1.5
            }
            unvisited -= neighbours
            cluster.extend(neighbours)
        if len(cluster) > 1:
            expected += [(point[0], min(cluster)[1], point[1]) for point in cluster]
    actual_df = cluster_by_distance(
        make_df(spark, points, POINT_SCHEMA), ["frame"], 1.5
    )
    assert_rows_equal(to_sorted_tuples(actual_df, "frame", "cluster", "id"), expected)


def test_connected_components_resolve_long_chains_within_each_group(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("pairs", 1, 2), ("pairs", 2, 1), ("pairs", 4, 3), ("pairs", 9, 9)]
    roots_df = connected_components(
        make_df(spark, edges, "g string, a int, b int"), ["g"]
    )
    expected = [("chain", node, 0) for node in range(1, 200)] + [
        ("pairs", 2, 1),
        ("pairs", 4, 3),
    ]
    assert to_sorted_tuples(roots_df) == expected


@pytest.mark.parametrize("size", [1, 3, 600])
def test_nearest_neighbours_match_brute_force(spark, size):
    rng = random.Random(size)
    points = [
        (
            (rng.gauss(0, 1), float(rng.randrange(3)), rng.random())
            if i % 3
            else (0.0, 1.0, 0.5)
        )
        for i in range(size)
    ]
    expected = []
    for point_id, point in enumerate(points):
        neighbours = sorted(
            (math.dist(point, other), i)
            for i, other in enumerate(points)
            if i != point_id
        )
        expected += [
            (point_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:4], 1)
        ]
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = make_df(spark, rows, "id int, a double, b double, c double")
    assert_rows_equal(
        to_sorted_tuples(nearest_neighbours(df, ["a", "b", "c"], 4, cell_size=15)),
        expected,
    )


def test_box_tree_returns_few_candidates_per_query_point_on_large_input(spark):
    points_df = spark.range(20_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y")
    query_points_df = spark.range(1000).selectExpr(
        "struct(rand(3) * 3 AS x, rand(4) AS y) AS seeker"
    )
    pairs_df = BoxTree(points_df, [], ["x", "y"]).candidates(query_points_df)
    assert 1000 <= pairs_df.count() < 30_000


def test_cornerback_ranking_matches_reference_sql_for_oversized_ticks(spark, archives):
    samples_df = QueryInputs(spark, archives["awkward"]).samples()
    expected = run_reference_sql(archives["awkward"], "receiver_corner_pairs")
    assert_rows_equal(rank_cornerbacks_by_distance(samples_df, max_packed=3), expected)
