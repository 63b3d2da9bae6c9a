"""Test the popularity pipeline, from deduplication to scoring, on small hand-computed cases."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_table, to_rows
from waypost.operators.clipping import clip_until_stable
from waypost.operators.dedup import deduplicate_requests, prepare_request_points
from waypost.operators.labelling import label_requests, label_request_points
from waypost.operators.outliers import trimmed_stats
from waypost.operators.scoring import (
    with_density_rank,
    with_scaled_popularity,
    with_signed_popularity,
)
from waypost.operators.stats import compute_distance_stats
from waypost.plans.popularity import score_poi_popularity
from waypost.sources.tables import read_table


@pytest.fixture(scope="module")
def requests_and_pois(spark):
    rows = [
        (1, 1, "3", "4"),
        (2, 1, "3", "4"),
        (3, 2, "3", "4"),
        (4, 3, "5", "0"),
        (5, 4, "10", "1"),
    ]
    rows += [(6, 5, "0", "2"), (7, 6, "0", "20"), (8, 7, None, "1")]
    requests = [
        (i, datetime(2025, 3, day), None, None, None, None, lat, lon, None)
        for i, day, lat, lon in rows
    ]
    pois = [("A", "0", "0"), ("A2", "0", "0"), ("B", " 10", "0"), ("C", "0", "20")]
    return make_table(spark, "requests", requests), make_table(spark, "pois", pois)


def labelled(spark, **distances_by_poi):
    rows = [
        (poi_id, float(distance))
        for poi_id, distances in distances_by_poi.items()
        for distance in distances
    ]
    return spark.createDataFrame(rows, "poi_id STRING, distance DOUBLE")


def make_density_df(spark, *densities):
    return spark.createDataFrame(
        list(enumerate(densities)), "poi_id INT, density DOUBLE"
    )


def test_labelling_keeps_ties_and_requests_without_coordinates(requests_and_pois):
    assert_same_rows(
        label_requests(*requests_and_pois).select("request_id", "poi_id", "distance"),
        [
            (1, "A", 5.0),
            (3, "A", 5.0),
            (4, "A", 5.0),
            (4, "B", 5.0),
            (5, "B", 1.0),
            (6, "A", 2.0),
            (7, "C", 0.0),
        ]
        + [(8, None, None)],
    )


def test_distance_stats_for_groups_with_many_one_or_no_distances(requests_and_pois):
    assert_same_rows(
        compute_distance_stats(label_request_points(*requests_and_pois)),
        [
            ("A", 4, 5.0, 4.25, 1.5, 4 / (25 * math.pi)),
            ("B", 2, 5.0, 3.0, math.sqrt(8), 2 / (25 * math.pi)),
            ("C", 1, 0.0, 0.0, None, None),
            (None, 0, None, None, None, None),
        ],
    )


def test_signed_and_scaled_popularity_scores(requests_and_pois):
    stats_df = trimmed_stats(label_request_points(*requests_and_pois))
    for scorer, expected in [
        (with_signed_popularity, (2.6, -2.4, None)),
        (with_scaled_popularity, (5.2, -5.2, None)),
    ]:
        assert_same_rows(
            scorer(stats_df).select("poi_id", "popularity"), zip("ABC", expected)
        )


@pytest.mark.parametrize("values", [(0.1,), (0.1, 0.1, 0.1), (None, 0.1)])
def test_popularity_is_null_without_two_distinct_densities(spark, values):
    assert {
        row.popularity
        for row in with_scaled_popularity(make_density_df(spark, *values)).collect()
    } == {None}


def test_equal_densities_share_a_rank(spark):
    ranked_df = with_density_rank(
        make_density_df(spark, 5.0, 1e9, 5.0, None, 5.0000001, 1e-9)
    ).orderBy("poi_id")
    assert [row.density_rank for row in ranked_df.collect()] == [3, 1, 3, None, 2, 5]


def test_trimming_requires_eleven_rows_and_keeps_equal_distances(spark):
    labelled_df = labelled(
        spark,
        eleven=[1] * 10 + [100],
        ten=[1] * 9 + [100],
        equal=[0.1] * 1000,
        lone=[7],
    )
    assert_same_rows(
        trimmed_stats(labelled_df).select("poi_id", "n_removed", "radius"),
        [("eleven", 1, 1.0), ("ten", 0, 100.0), ("equal", 0, 0.1), ("lone", 0, 7.0)],
    )


def test_iterative_clipping_removes_masked_outliers(spark):
    clipped_df = clip_until_stable(
        labelled(spark, nested=[0.1] * 50 + [1, 30, 900], calm=[1, 2, 3])
    )
    assert_same_rows(
        clipped_df.select("poi_id", "n_rounds", "n_removed", "radius"),
        [("nested", 3, 3, 0.1), ("calm", 0, 0, 3.0)],
    )


def test_rounding_error_in_mean_does_not_trim_entire_poi(spark):
    labelled_df = labelled(
        spark, almost_equal=[0.1] * 1000 + [math.nextafter(0.1, 1)]
    ).coalesce(1)
    for trim in (trimmed_stats, clip_until_stable):
        assert trim(labelled_df).first().n_requests >= 1000


def test_deduplication_is_idempotent_and_order_independent(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "requests")
    deduped_df = deduplicate_requests(requests_df)
    assert_same_rows(deduplicate_requests(deduped_df), deduped_df)
    assert_same_rows(
        deduplicate_requests(requests_df.orderBy(F.rand(1)).repartition(7)), deduped_df
    )
    assert_same_rows(
        prepare_request_points(requests_df).select("request_id"),
        deduped_df.select("request_id"),
    )


def test_scores_are_sorted_lexicographically_by_poi_id(spark, awkward_dir):
    poi_ids = [
        poi_id for poi_id, _ in to_rows(score_poi_popularity(spark, awkward_dir))
    ]
    assert poi_ids == sorted(poi_ids) and poi_ids[:3] == ["P10", "P11", "P2"]
