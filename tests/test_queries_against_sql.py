"""Test that every query with reference SQL returns the same rows as DuckDB."""

from functools import partial

import pytest

from tests.awkward import POIS, generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    nothing_is_small,
    discover_sql_queries,
    run_concurrently,
)

QUERIES = discover_sql_queries()


def compare(spark, data_dir, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def compare_selected(request, spark, data_dir):
    """Run the comparisons concurrently for all selected tests that use the calling fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_concurrently(
        {name: partial(compare, spark, data_dir, name) for name in names}
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return compare_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return compare_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def by_large_routes(request, spark, awkward_dir):
    with nothing_is_small(spark):
        return compare_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def without_pois_or_edges(request, spark, tmp_path_factory):
    tables = {
        **generate_edge_case_tables(),
        "pois": POIS[-2:],
        "poi_catalog": POIS[-3:],
    }
    del tables["relation_lines"], tables["request_lines"]
    return compare_selected(
        request, spark, write_tables(tmp_path_factory.mktemp("bare"), **tables)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "dependency_step_sequences",
        "all_task_paths",
        "critical_tasks",
        "redundant_relations",
        "poi_shared_audience",
        "trim_until_stable",
        "independent_task_groups",
        "poi_robust_density",
        "label_as_of_request_time",
        "label_great_circle",
        "near_duplicate_pois",
        "poi_circle_overlaps",
        "requests_within_radius",
        "three_nearest_pois",
        "audit_request_files",
        "validate_relation_lines",
    ],
)
def test_matches_sql_with_large_table_strategies(by_large_routes, name):
    by_large_routes[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "analyze_poi_density",
        "score_poi_popularity",
        "label_great_circle",
        "choose_new_poi_sites",
        "region_distance_rollup",
        "request_density_grid",
        "poi_closure_impact",
        "popularity_from_files",
        "stream_poi_popularity",
        "graph_task_levels",
        "dependency_step_sequences",
    ],
)
def test_matches_sql_without_valid_pois_or_edges(without_pois_or_edges, name):
    without_pois_or_edges[name].result()
