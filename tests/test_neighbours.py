"""Tests comparing spatial search and connected components to brute force on dense synthetic data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.analytics import spatial
from hourlake.operators import components, neighbours
from hourlake.operators.neighbours import Neighbourhoods, nearest
from tests.comparison import assert_same_rows
from tests.rows import NOW, make_df, make_raw_row

SCHEMA = "location_id bigint, lat double, lon double"


def generate_coordinates(
    rng: random.Random, count: int, lat: float, lon: float, spread: float
) -> list:
    def add_jitter(centre: float) -> float:
        return centre + rng.uniform(-spread, spread)

    return [
        (add_jitter(lat), (add_jitter(lon) + 180) % 360 - 180) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    rng = random.Random(2)
    points = [(10.0, 10.0)] * 60 + generate_coordinates(rng, 150, 10, 10, 0.0002)
    points += generate_coordinates(rng, 150, 10, 10.3, 0.5) + generate_coordinates(
        rng, 80, -20, 180, 1.0
    )
    polar_lats = [90 - rng.choice([0, rng.random()]) for _ in range(60)]
    points += [(lat, rng.uniform(-180, 180)) for lat in polar_lats]
    rng.shuffle(points)
    return [
        (location_id, *point)
        for location_id, point in enumerate([*points, (0.0, 0.0), (-0.0, 0.0)])
    ]


@pytest.fixture(scope="module")
def km(places) -> np.ndarray:
    _, lat, lon = np.radians(np.array(places)).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def reference_component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def test_neighbourhoods_include_each_location_within_radius_exactly_once(
    spark, places, km, monkeypatch
):
    monkeypatch.setattr(neighbours, "CROWD", 8)
    locations_df = make_df(spark, places, SCHEMA)
    neighbourhoods = Neighbourhoods.of(locations_df, 25)
    aggregated_df = neighbourhoods.gather(
        locations_df, [], F.count("*").alias("n"), F.sum("location_id").alias("ids")
    )
    result_df = (
        neighbourhoods.around(locations_df, aggregated_df, [])
        .groupBy("location_id")
        .agg(F.sum("n"), F.sum("ids"))
    )
    ids_within_radius = [np.flatnonzero(distances <= 25) for distances in km]
    assert_same_rows(
        result_df,
        [(n, len(ids), int(ids.sum())) for n, ids in enumerate(ids_within_radius)],
    )


def test_neighbourhoods_scale_linearly_for_dense_cluster(spark):
    cluster = generate_coordinates(random.Random(3), 5000, 40, -3, 0.02)
    neighbourhoods = Neighbourhoods.of(
        make_df(spark, cluster, "lat double, lon double"), 25
    )
    assert neighbourhoods.reach.count() <= 8 * len(cluster)


def test_edge_count_scales_linearly_for_large_dense_area(spark):
    for count in (1000, 4000):
        locations = [
            (n, *point)
            for n, point in enumerate(
                generate_coordinates(random.Random(5), count, 0, 0, 0.5)
            )
        ]
        edges_df = neighbours.links(
            make_df(spark, locations, SCHEMA), "location_id", 25
        )
        assert edges_df.count() < count + 700


def test_nearest_neighbours_match_brute_force(spark, places, km):
    expected = []
    for location_id, distances in enumerate(km):
        candidates = [
            (int(d * 1000 + 0.5), n)
            for n, d in enumerate(distances)
            if d <= 50 and n != location_id
        ]
        expected += [
            (location_id, rank, n, metres)
            for rank, (metres, n) in enumerate(sorted(candidates)[:3], 1)
        ]
    assert_same_rows(
        nearest(make_df(spark, places, SCHEMA), "location_id", 3, 50), expected
    )


@pytest.mark.parametrize(("crowd", "hop_km"), [(neighbours.CROWD, 25), (1, 25), (1, 9)])
def test_region_clustering_matches_brute_force(
    spark, places, km, monkeypatch, crowd, hop_km
):
    monkeypatch.setattr(neighbours, "CROWD", crowd)
    labels = reference_component_labels(km <= hop_km)
    expected = [(n, label, labels.count(label)) for n, label in enumerate(labels)]
    assert_same_rows(
        spatial.cluster_regions(make_df(spark, places, SCHEMA), hop_km), expected
    )


def test_neighbour_fill_propagates_from_both_ends_of_long_chain(spark, monkeypatch):
    monkeypatch.setattr(spatial, "PASSES_PER_MERGE", 8)
    chain_df = make_df(
        spark, [(n, f"Town {n}", n * 0.15, 5.0) for n in range(61)], schemas.LOCATIONS
    )
    endpoints_df = make_df(
        spark,
        [
            make_raw_row("Town 0", temperature=2.0),
            make_raw_row("Town 60", temperature=8.0),
        ],
    )
    filled_df = spatial.fill_from_neighbours(chain_df, endpoints_df, NOW.date())
    assert filled_df.count() == 61 * 24
    expected = [(n, 2.0, n) for n in range(30)] + [(60 - n, 8.0, n) for n in range(30)]
    assert_same_rows(
        filled_df.dropna().drop("timestamp_hora"), [*expected, (30, 5.0, 30)]
    )


def test_connected_components_of_graph_exceeding_in_memory_edge_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 60)
    rng = random.Random(4)
    ids = rng.sample(range(600), 600)
    chain = list(zip(ids[:299], ids[1:300]))
    star = [(ids[300], leaf) for leaf in ids[300:450]]
    edges = (
        chain
        + star
        + [tuple(rng.choices(ids[450:], k=2)) for _ in range(70)]
        + chain[:5]
    )
    rng.shuffle(edges)
    adjacency = np.eye(600, dtype=bool)
    adjacency[tuple(zip(*edges))] = True
    expected = reference_component_labels(adjacency | adjacency.T)

    edges_df = make_df(spark, edges, "a bigint, b bigint")
    component_by_node = dict(
        components.with_components(spark.range(600), "id", edges_df).collect()
    )
    assert [expected[component_by_node[node]] for node in range(600)] == expected
    assert len(set(component_by_node.values())) == len(set(expected))
