"""Test audience similarity against a brute-force comparison of all POI pairs."""

import random
from collections import defaultdict

from tests.support import assert_same_rows, capture_materializations
from waypost.operators.audience import find_similar_audiences


def visits(n_pois, pois_per_device):
    """Generate ``(poi_id, device_id)`` rows: one device per entry in ``pois_per_device``, visiting that many POIs."""
    rng = random.Random(3)
    return [
        (f"P{poi}", device)
        for device, n in enumerate(pois_per_device)
        for poi in rng.sample(range(n_pois), n)
    ]


def brute_force(rows, k):
    audiences = defaultdict(set)
    for poi, device in rows:
        audiences[poi].add(device)
    for poi, devices in audiences.items():
        candidates = (
            (other_poi, other_devices)
            for other_poi, other_devices in audiences.items()
            if other_poi != poi and devices & other_devices
        )
        ranked = sorted(
            (
                -len(devices & other_devices) / len(devices | other_devices),
                -len(devices & other_devices),
                other_poi,
            )
            for other_poi, other_devices in candidates
        )
        yield from (
            (poi, rank, other_poi, -neg_overlap, -neg_jaccard)
            for rank, (neg_jaccard, neg_overlap, other_poi) in enumerate(ranked[:k], 1)
        )


def test_poi_pairs_are_not_materialized_with_many_high_degree_devices(spark):
    rows = visits(600, [70] * 60 + [30] * 40 + [300])
    labelled_df = spark.createDataFrame(rows, "poi_id STRING, device_id BIGINT")
    result_df, materializations = capture_materializations(
        lambda: find_similar_audiences(labelled_df, 5)
    )
    assert_same_rows(result_df, brute_force(rows, 5))
    assert max(materialized.table.count() for materialized in materializations) <= len(
        rows
    )


def test_ranking_is_exact_with_ties_gateway_devices_and_skewed_poi(spark, monkeypatch):
    monkeypatch.setattr("waypost.operators.audience._DEVICES_PER_LANE", 20)
    monkeypatch.setattr("waypost.runtime.skew.BROADCAST_BYTES", -1)
    rows = visits(500, [2, 3, 9, 20] * 25 + [100, 150, 300]) + [
        ("crowded", device) for device in range(0, 103, 2)
    ]
    labelled_df = spark.createDataFrame(rows, "poi_id STRING, device_id BIGINT")
    assert_same_rows(find_similar_audiences(labelled_df, 5), brute_force(rows, 5))
