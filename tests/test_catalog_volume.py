"""Test how much intermediate data jobs materialize on a large catalog."""

from functools import partial

import pytest

from tests.support import (
    assert_same_rows,
    make_table,
    capture_materializations,
    capture_materializations_by_task,
)
from waypost.functions.geo import POSITION_COLUMNS
from waypost.jobs import merges
from waypost.operators.catalog import label_by_catalog
from waypost.operators.proximity import find_overlapping_circles
from waypost.plans import inputs
from waypost.plans.listing import discover_queries
from waypost.sources.store import TableStore

REQUIRED_COLUMNS = {
    "poi_shared_audience": ["device_id"],
    "poi_circle_overlaps": [],
    "label_as_of_request_time": ["request_id", "ts"],
    "three_nearest_pois": ["request_id"],
    "top_pois_per_city": ["country", "city"],
    "poi_closure_impact": [],
    "cluster_pois_by_rhythm": ["ts"],
    "approx_nearest_catalog_poi": ["request_id"],
}


@pytest.fixture(scope="module")
def tiled():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("waypost.operators.nearest.index.BROADCAST_SITES", 10)
        yield


@pytest.fixture(scope="module")
def pins_by_query(spark, sample_dir, tiled):
    return capture_materializations_by_task(
        {
            name: partial(discover_queries()[name], spark, sample_dir)
            for name in REQUIRED_COLUMNS
        }
    )


def get_materialized_points(materializations):
    return [
        materialized.table.select("_point.*")
        for materialized in materializations
        if "_point" in materialized.table.columns
    ]


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_requests_are_materialized_once_with_only_required_columns(
    spark, sample_dir, pins_by_query, name
):
    columns_and_counts = [
        (points_df.columns, points_df.count())
        for points_df in get_materialized_points(pins_by_query[name][1])
    ]
    assert columns_and_counts == [
        (
            [*REQUIRED_COLUMNS[name], *POSITION_COLUMNS],
            inputs.load_points(spark, sample_dir).count(),
        )
    ]


def test_relabelling_searches_full_catalog_only_for_points_whose_poi_closed_or_moved(
    spark, tmp_path, tiled
):
    points_df = spark.range(200).selectExpr(
        "id AS request_id", "id / 4 AS latitude", "0D AS longitude"
    )
    old_catalog = [(f"P{i:02d}", str(i), "0") for i in range(50)]
    # One POI closes and one moves. Three are added: one at an existing POI's position, and two that tie on
    # distance with existing POIs (one with a smaller id, one with a larger id).
    new_catalog = [
        *old_catalog[2:],
        ("P01", "1.25", "0"),
        ("A", "7", "0"),
        ("B", "20.5", "0"),
        ("Z", "30.5", "0"),
    ]
    old_catalog, new_catalog, empty_catalog = (
        make_table(spark, "poi_catalog", rows)
        for rows in (old_catalog, new_catalog, [])
    )
    store = TableStore(spark, str(tmp_path))
    merges.store_labels(store, points_df, empty_catalog)
    assert merges.refresh_labels(store, old_catalog).count() == 200

    _, materializations = capture_materializations(
        lambda: merges.refresh_labels(store, new_catalog)
    )

    assert [
        searched_df.count() for searched_df in get_materialized_points(materializations)
    ] == [11]
    assert_same_rows(store.read("labels"), label_by_catalog(points_df, new_catalog))


def test_circles_are_replicated_to_few_grid_cells(spark):
    circles_df = spark.range(40).selectExpr(
        "string(id) poi_id", "id * 1.5D latitude", "0.1D longitude", "0.99D radius"
    )
    overlaps_df, materializations = capture_materializations(
        lambda: find_overlapping_circles(circles_df)
    )
    assert overlaps_df.count() == 39
    assert (
        max(materialized.table.count() for materialized in materializations) <= 9 * 40
    )
