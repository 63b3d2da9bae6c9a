"""Test each nearest-neighbour search strategy against a brute-force reference."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import nothing_is_small, to_rows, run_sql
from waypost.operators.nearest import Search, index_sites
from waypost.operators.nearest.kdtree import KdTree
from waypost.plans.catalog import approx_nearest_catalog_poi
from waypost.plans.inputs_sql import valid_positions_sql, build_location_ctes


def distance(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


def brute_force(point, sites, search):
    """Return the nearest sites to a point as (distance, site index). Each site is (y, x, valid_from, valid_to)."""
    if None in point[: len(search.point_columns)]:
        return []
    valid_indices = (
        i
        for i, site in enumerate(sites)
        if not search.moment or site[2] <= point[2] < site[3]
    )
    candidates = sorted((distance(point, sites[i]), i) for i in valid_indices)
    return [
        match
        for match in candidates
        if match[0] <= candidates[: search.count][-1][0] + search.slack
    ]


coordinates = st.one_of(st.integers(-3, 3).map(float), st.floats(-999, 999))
times = st.integers(0, 20)


@settings(deadline=None, max_examples=150, database=None)
@given(
    sites=st.lists(
        st.tuples(coordinates, coordinates, times, times), min_size=1, max_size=60
    ),
    points=st.lists(
        st.tuples(coordinates, coordinates, times), min_size=1, max_size=10
    ),
    search=st.builds(
        Search,
        count=st.integers(1, 4),
        slack=st.sampled_from([0.0, 0.5]),
        moment=st.sampled_from([None, "ts"]),
    ),
)
def test_kdtree_matches_brute_force(sites, points, search):
    search = replace(search, axes=("y", "x"), stretch=1.0)
    tree = KdTree(
        [np.array(column) for column in zip(*sites)][: len(search.site_columns)],
        search,
        leaf_size=2,
    )
    actual = tree.nearest(
        [np.array(column) for column in zip(*points)][: len(search.point_columns)]
    )
    expected = {
        (i, site, dist)
        for i, point in enumerate(points)
        for dist, site in brute_force(point, sites, search)
    }
    assert sorted(zip(*actual)) == sorted(expected)


def scatter(rng, n):
    """Generate clustered, dispersed and outlying coordinates, plus grid points that produce distance ties."""
    stddevs = [rng.choice([1e-5, 0.01, 1, 30]) for _ in range(n)]
    grid_points = [(rng.randrange(8) / 2, rng.randrange(8) / 2) for _ in range(n // 4)]
    return (
        [(rng.gauss(5, stddev), rng.gauss(5, stddev)) for stddev in stddevs]
        + grid_points
        + [(-999.0, 999.0)]
    )


def assert_strategy_is_exact(spark, search):
    rng = random.Random(1)
    sites = [
        (*coords, start := rng.randrange(50), start + rng.choice([1, 5, 100]))
        for coords in scatter(rng, 300)
    ]
    points = [(*coords, rng.randrange(-1, 60)) for coords in scatter(rng, 400)]
    points += [points[0]] * 200 + [(None, 1.0, 1), (1.0, None, 1), (999.0, -999.0, 3)]
    sites_df = spark.createDataFrame(
        [(f"{i:03d}", *site) for i, site in enumerate(sites)],
        "poi_id STRING, latitude DOUBLE, longitude DOUBLE, valid_from BIGINT, valid_to BIGINT",
    )
    points_df = spark.createDataFrame(
        points, "latitude DOUBLE, longitude DOUBLE, ts BIGINT"
    )

    result = index_sites(sites_df, search)(points_df).collect()

    assert len(result) == len(points)
    for row in result:
        matches = [(match.distance, int(match.poi_id)) for match in row.nearest or []]
        assert matches == brute_force(
            (row.latitude, row.longitude, row.ts), sites, search
        )


def test_short_list_strategy_matches_brute_force(spark):
    assert_strategy_is_exact(spark, Search())


SEARCHES = [Search(), Search(count=3, slack=0.001), Search(moment="ts")]


@pytest.mark.parametrize("search", SEARCHES)
def test_broadcast_kdtree_strategy_matches_brute_force(spark, monkeypatch, search):
    monkeypatch.setattr("waypost.operators.nearest.index.SHORT_LIST_SITES", 0)
    assert_strategy_is_exact(spark, search)


@pytest.mark.parametrize("search", SEARCHES)
def test_tiled_strategy_matches_brute_force(spark, search):
    with nothing_is_small(spark):
        assert_strategy_is_exact(spark, search)


def test_approx_nearest_returns_true_distance_within_tolerance_of_minimum(
    spark, sample_dir
):
    sql = (
        build_location_ctes(pois="poi_catalog")
        + "SELECT DISTINCT request_id, latitude, longitude, distance FROM labelled"
    )
    requests = {row[0]: row[1:] for row in to_rows(run_sql(sample_dir, sql))}
    sites = {
        row[0]: row[1:]
        for row in to_rows(
            run_sql(sample_dir, f"FROM {valid_positions_sql('poi_catalog')}")
        )
    }

    labels = to_rows(approx_nearest_catalog_poi(spark, sample_dir))

    assert sorted(label[0] for label in labels) == sorted(requests)
    for request_id, poi_id, actual_distance in labels:
        *position, min_distance = requests[request_id]
        if min_distance is None:
            assert poi_id is None and actual_distance is None
        else:
            assert (
                actual_distance
                == distance(position, sites[poi_id])
                <= 1.1 * min_distance
            )
