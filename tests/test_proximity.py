"""Tests for grid-based neighbour search and connected components against brute-force results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratiform.functions.geo import EARTH_RADIUS_KM, site
from stratiform.operators.components import connected_components
from stratiform.operators.proximity import NeighbourGrid, nearest_neighbours
from stratiform.session import overriding
from tests.builders import row_counts, frame


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def generate_random_points(centre, spread_degrees, count):
    rng = random.Random(count)
    return [
        tuple(coord + rng.uniform(-spread_degrees, spread_degrees) for coord in centre)
        for _ in range(count)
    ]


def make_points_df(spark, points):
    df = frame(
        spark,
        [(point_id, *point) for point_id, point in enumerate(points)],
        "name int, north double, east double",
    )
    return df.select("name", site(F.col("north"), F.col("east")).alias("site"))


@pytest.fixture(scope="module")
def places():
    """Points covering a wide cluster, a dense one at its edge, duplicates, the antimeridian, a pole and an outlier."""
    return [
        *generate_random_points((48, 11), 0.4, 250),
        *generate_random_points((48.45, 11), 0.002, 60),
        *[(48.1, 11.1)] * 6,
        *[
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in generate_random_points((-16, 180), 0.5, 20)
        ],
        *[(89.8 + lon / 4000, lon) for lon in (-170.0, -65.0, 3.0, 111.0)],
        (-40.0, -100.0),
    ]


def test_nearest_neighbours_match_brute_force(spark, places):
    expected = Counter()
    for point_id, point in enumerate(places):
        candidates = sorted(
            (haversine_km(point, other), other_id)
            for other_id, other in enumerate(places)
            if other_id != point_id
        )
        expected.update(
            (point_id, rank, other_id)
            for rank, (distance, other_id) in enumerate(candidates[:3], start=1)
            if distance <= 50
        )
    assert (
        row_counts(
            nearest_neighbours(make_points_df(spark, places), "name", 3, 50),
            "name",
            "place",
            "neighbour",
        )
        == expected
    )


def test_neighbourhoods_cover_each_pair_once_with_far_fewer_rows(spark, places):
    grid = NeighbourGrid(50)
    points_df = make_points_df(spark, places)
    neighbourhoods = grid.neighbourhoods(points_df, grid.cells_in_reach(points_df))
    members_df = neighbourhoods.members.withColumnRenamed("site", "other")
    pairs_df = neighbourhoods.sites.join(neighbourhoods.blocks, "neighbourhood").join(
        members_df, "block"
    )
    expected = Counter(
        (a, b) for a in set(places) for b in set(places) if haversine_km(a, b) <= 50
    )
    assert row_counts(pairs_df, "site", "other") == expected
    assert neighbourhoods.blocks.count() < len(expected) / 2


def test_clusters_are_adjacent_only_if_a_site_pair_is_within_radius(spark):
    grid = NeighbourGrid(50)
    clusters = [
        generate_random_points((48 + lat_offset, 11), 0.004, 150 + i)
        for i, lat_offset in enumerate([0, 0.4572, 0.4585, 0.6])
    ]
    points = [point for cluster in clusters for point in cluster]
    cluster_id_col = F.lit(
        [cluster_id for cluster_id, cluster in enumerate(clusters) for _ in cluster]
    )[F.col("name")]
    members_df = make_points_df(spark, points).select(
        (grid.cell(F.col("site")) * 4 + cluster_id_col).alias("group"), "site"
    )
    rows = members_df.collect()
    row_pairs = [(a, b) for a in rows for b in rows if a.group < b.group]
    group_pairs = {(a.group, b.group) for a, b in row_pairs}
    expected = {
        (a.group, b.group) for a, b in row_pairs if haversine_km(a.site, b.site) <= 50
    }
    adjacent_clusters = [{source % 4, target % 4} for source, target in expected]
    assert {0, 1} in adjacent_clusters and {0, 2} not in adjacent_clusters
    result_df = grid.touching(
        members_df,
        frame(
            spark, [*group_pairs, (rows[0].group, -1)], "source bigint, target bigint"
        ),
    )
    assert row_counts(result_df) == Counter(expected)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    nodes = random.Random(3).sample(range(10**6), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    paired_nodes = nodes[600:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
    ]
    expected = Counter(
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
    )
    # Disable AQE partition coalescing, which would send a graph this small to a single task.
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            row_counts(
                connected_components(
                    frame(spark, edges, "source bigint, target bigint")
                )
            )
            == expected
        )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        frame(spark, [], "source string, target string")
    ).isEmpty()
