from itertools import combinations
from random import Random

import pytest

from isotick.functions.sphere import to_cartesian
from isotick.operators.spatial import nearest_neighbours, cluster_by_proximity
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Scattered, clustered and duplicate points, plus points around a pole and the antimeridian."""
    uniform = Random(1).uniform
    scattered = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(60)]
    clustered = [(uniform(48, 48.09), uniform(11, 11.13)) for _ in range(120)]
    duplicates = [(-33.5, 151.25)] * 100
    at_pole = [(90.0, 0.0), (90.0, 77.0)]
    near_pole = [(uniform(89.97, 90), uniform(-180, 180)) for _ in range(20)]
    antimeridian = [
        (uniform(5, 5.02), sign * uniform(179.98, 180)) for sign in [1, -1] * 8
    ]
    points = scattered + clustered + duplicates + at_pole + near_pole + antimeridian
    return {f"point {index}": coords for index, coords in enumerate(points)}


def make_points_df(spark, places):
    rows = [(name, *coords) for name, coords in places.items()]
    df = make_df(spark, rows, "name string, latitude double, longitude double")
    position = to_cartesian(df.latitude, df.longitude)
    return df.select("name", position.alias("position"))


def reference_nearest_neighbours(places, k: int) -> list[tuple]:
    rows = []
    for name, coords in places.items():
        distances = [
            (brute_force.haversine_metres(coords, other_coords), other_name)
            for other_name, other_coords in places.items()
            if other_name != name
        ]
        nearest = enumerate(sorted(distances)[:k], 1)
        rows += [
            (name, rank, other_name, metres) for rank, (metres, other_name) in nearest
        ]
    return rows


def test_nearest_neighbours_match_brute_force(spark, places):
    assert_same_rows(
        nearest_neighbours(make_points_df(spark, places), 3),
        reference_nearest_neighbours(places, 3),
    )


def test_finds_nearly_antipodal_neighbour(spark):
    places = {"here": (10.0, 20.0), "far away": (-10.0, -159.0)}
    assert_same_rows(
        nearest_neighbours(make_points_df(spark, places), 3),
        reference_nearest_neighbours(places, 3),
    )


def test_proximity_clusters_match_brute_force(spark, places):
    edges = [
        (left, right)
        for left, right in combinations(places, 2)
        if brute_force.haversine_metres(places[left], places[right]) <= 1000
    ]
    actual = cluster_by_proximity(make_points_df(spark, places), 1000)
    assert_same_rows(actual, brute_force.groups(places, edges))


def test_dense_clusters_merge_only_when_a_pair_is_within_radius(spark):
    """Use diagonal lines just over the radius apart, so bounding boxes cannot separate them."""
    places = {}
    for site, longitude in enumerate((30.0, 31.0)):
        for step in range(100):
            for line, offset in enumerate((0.0, 0.00638)):
                places[f"{site}-{line}-{step}"] = (
                    step * 3e-5 + offset,
                    longitude + step * 3e-5 - offset,
                )
    places["bridge"] = (50 * 3e-5 + 3e-5, 30.0 + 50 * 3e-5 - 3e-5)
    sizes = (
        cluster_by_proximity(make_points_df(spark, places), 1000)
        .select("group", "size")
        .distinct()
    )
    assert_same_rows(sizes.select("size"), [(201,), (100,), (100,)])


def test_rejects_radius_below_finest_grid_resolution(spark, places):
    with pytest.raises(ValueError, match="at least 16 metres"):
        cluster_by_proximity(make_points_df(spark, places), 5)
