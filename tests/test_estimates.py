"""Test sketch-based estimates and sampling against exact results."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_rows, run_sql
from waypost.operators.estimates import estimate_reach_between, sample_per_poi
from waypost.plans import inputs
from waypost.plans.inputs_sql import LOCATION_CTES
from waypost.plans.reports import (
    approx_distance_quantiles,
    approx_poi_reach,
    sample_requests_per_poi,
)
from waypost.sources.store import TableStore


@pytest.fixture(scope="module")
def labels(data_dir):
    return run_sql(data_dir, f"{LOCATION_CTES} FROM labels").to_pandas()


def test_reach_is_within_tolerance_for_every_period_and_custom_date_range(
    spark, data_dir, labels, tmp_path
):
    valid_pdf = labels.dropna(subset=["ts", "device_id"])
    day = valid_pdf.ts.dt.date
    starts_by_granularity = {
        "day": day,
        "week": (valid_pdf.ts - pd.to_timedelta(valid_pdf.ts.dt.weekday, "D")).dt.date,
        "all": date.min,
    }
    exact_counts = {
        (poi_id, granularity, start): (len(group), group.device_id.nunique())
        for granularity, period_starts in starts_by_granularity.items()
        for (poi_id, start), group in valid_pdf.assign(start=period_starts).groupby(
            ["poi_id", "start"]
        )
    }

    estimates = to_rows(approx_poi_reach(spark, data_dir, str(tmp_path)))

    assert len(estimates) == len(exact_counts)
    for poi_id, granularity, start, n_requests, n_devices in estimates:
        expected_requests, expected_devices = exact_counts[
            poi_id, granularity, start or date.min
        ]
        assert n_requests == expected_requests
        assert n_devices == pytest.approx(expected_devices, rel=0.05, abs=2)

    date_range = date(2025, 3, 6), date(2025, 3, 17)
    estimated_reach_df = estimate_reach_between(
        TableStore(spark, str(tmp_path)).read("daily_summaries"), *date_range
    ).drop("n_requests")
    expected_reach = (
        valid_pdf[day.between(*date_range)]
        .groupby("poi_id")
        .device_id.nunique()
        .to_dict()
    )
    assert dict(to_rows(estimated_reach_df)) == pytest.approx(
        expected_reach, rel=0.05, abs=2
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir, labels):
    distances = labels.groupby("poi_id").distance.apply(sorted)
    estimates = to_rows(approx_distance_quantiles(spark, data_dir))
    assert len(estimates) == len(distances)
    for poi_id, n, *radii in estimates:
        sorted_distances = distances[poi_id]
        assert n == len(sorted_distances) and radii == sorted(radii)
        for quantile, radius in zip((0.5, 0.9, 0.99), radii):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n), n)
            assert (
                sorted_distances[min_rank - 1]
                <= radius
                <= sorted_distances[max_rank - 1]
            )


def test_sample_is_complete_unbiased_and_deterministic(spark, data_dir, labels):
    sample_df = sample_requests_per_poi(spark, data_dir)
    by_poi = labels.groupby("poi_id")
    percentiles = {
        f"{column}_percentile": (by_poi[column].rank() - 0.5)
        / by_poi[column].transform("size")
        for column in ("distance", "request_id")
    }
    sample_pdf = (
        sample_df.toArrow()
        .to_pandas()
        .merge(labels.assign(**percentiles), validate="one_to_one")
    )

    expected_sample_numbers = {
        poi_id: list(range(1, min(size, 100) + 1))
        for poi_id, size in by_poi.size().items()
    }
    assert (
        sample_pdf.groupby("poi_id").sample_no.apply(sorted).to_dict()
        == expected_sample_numbers
    )
    assert (sample_pdf[list(percentiles)].mean() - 0.5).abs().max() <= 1.5 / math.sqrt(
        len(sample_pdf)
    )
    shuffled_df = inputs.labelled(spark, data_dir).repartition(5, F.rand(3))
    assert_same_rows(sample_per_poi(shuffled_df).select(*sample_df.columns), sample_df)
