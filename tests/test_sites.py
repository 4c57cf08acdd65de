import numpy as np
import pyarrow.parquet as pq
import pytest

from fluebook.functions.kernels import find_component_roots
from fluebook.operators.proximity import EARTH_RADIUS_METRES, group_nearby
from fluebook.queries import analysis
from tests.helpers import create_df, collect_sorted_rows

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


def cluster_brute_force(points, radius=200.0):
    """Return connected components as sets of point indices, using pairwise haversine distances."""
    latitude, longitude = np.radians(np.array(points, dtype=float).reshape(-1, 2)).T
    cos_product = np.outer(np.cos(latitude), np.cos(latitude))
    haversine = (
        np.sin(np.subtract.outer(latitude, latitude) / 2) ** 2
        + cos_product * np.sin(np.subtract.outer(longitude, longitude) / 2) ** 2
    )
    adjacency = haversine <= np.sin(radius / (2 * EARTH_RADIUS_METRES)) ** 2
    clusters = set()
    unvisited = set(range(len(points)))
    while unvisited:
        cluster = frontier = {unvisited.pop()}
        while (
            frontier := set(np.flatnonzero(adjacency[list(frontier)].any(axis=0)))
            - cluster
        ):
            cluster |= frontier
        unvisited -= cluster
        clusters.add(frozenset(cluster))
    return clusters


def assert_clusters_match_brute_force(spark, points, radius=200.0):
    rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    points_df = create_df(spark, "n int, latitude double, longitude double", rows)
    clusters = {}
    for index, label in collect_sorted_rows(
        group_nearby(points_df, "n", radius), "n", "group"
    ):
        clusters.setdefault(label, set()).add(index)
    assert set(map(frozenset, clusters.values())) == cluster_brute_force(points, radius)
    return len(clusters)


def test_clusters_sparse_dense_polar_and_antimeridian_points(spark):
    rng = np.random.default_rng(5)
    sparse_points = rng.random((900, 2)) * 6000 * DEGREES_PER_METRE + (10, 20)
    dense_clusters = [
        rng.normal(size=(60, 2)) * 25 * DEGREES_PER_METRE
        + (n * 320 * DEGREES_PER_METRE, 40)
        for n in range(12)
    ]
    polar_points = np.column_stack(
        [90 - rng.random(80) * 0.01, rng.uniform(-180, 180, 80)]
    )
    edge_cases = [(5, 180), (5, -180), (5, -179.999), (5, 179.997), *[(7, 7)] * 50]
    points = np.concatenate([sparse_points, *dense_clusters, polar_points, edge_cases])
    assert 50 < assert_clusters_match_brute_force(spark, points) < 900


def test_dense_parallel_lines_merge_only_within_radius(spark):
    def make_parallel_lines(gap_metres, start_longitude):
        lons = start_longitude + np.arange(300) * DEGREES_PER_METRE
        return [
            (side * gap_metres * DEGREES_PER_METRE, lon)
            for side in (-0.5, 0.5)
            for lon in lons
        ]

    points = make_parallel_lines(200.01, 30) + make_parallel_lines(199.99, 31)
    assert assert_clusters_match_brute_force(spark, points) == 3


def test_clusters_stay_connected_across_tiles_of_every_size(spark):
    equator_points = [(0.0, longitude) for longitude in np.arange(-180, 180, 0.3)]
    tile_corner_points = [
        (n * 19 * DEGREES_PER_METRE, 90.0) for n in range(-600, 600) if n != 400
    ]
    assert assert_clusters_match_brute_force(spark, equator_points, radius=34_000) == 1
    assert assert_clusters_match_brute_force(spark, tile_corner_points, radius=20) == 2


def test_shuffled_path_graph_has_single_root():
    path = np.random.default_rng(2).permutation(10_000) + 5
    nodes, roots = find_component_roots(path[:-1], path[1:])
    assert len(nodes) == 10_000 and set(roots) == {5}


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
def test_sites_report_min_id_installation_count_and_total_tonnes(
    spark, folders, data_root, tables
):
    folder = folders.get(tables, str(data_root / "sf0.01"))
    installations = pq.read_table(f"{folder}/installations.parquet").to_pandas()
    emissions = pq.read_table(f"{folder}/emissions.parquet").to_pandas()
    tonnes_by_id = emissions.groupby("installation_id").verified_tonnes.sum()
    points = installations[["latitude", "longitude"]].to_numpy(copy=True)
    points[(points == 0).all(axis=1)] = np.nan
    expected = []
    for cluster in cluster_brute_force(points):
        ids = list(installations.installation_id[list(cluster)])
        total = pytest.approx(
            sum(tonnes_by_id.get(installation_id, 0) for installation_id in ids)
        )
        expected += [
            (installation_id, min(ids), len(ids), total) for installation_id in ids
        ]
    assert collect_sorted_rows(analysis.industrial_sites(spark, folder)) == sorted(
        expected
    )
