"""Test models against brute-force references, held-out data and synthetic data with known structure."""

import random
import zlib
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_table, to_rows, run_sql
from waypost.models.device_reviews import get_latest_verdicts, train_device_classifier
from waypost.models.devices import score_devices, drop_suspicious_requests
from waypost.models.forecast import forecast_week
from waypost.models.median_centres import median_centres
from waypost.models.mixture import describe_catchments, fit_mixture, predict_memberships
from waypost.models.provinces import predict_province, train_and_evaluate_province_model
from waypost.operators.labelling import index_pois
from waypost.plans import inputs, models
from waypost.plans.inputs_sql import IS_ON_GLOBE, LOCATION_CTES, build_location_ctes
from waypost.runtime.skew import Lookup
from waypost.sources.store import TableStore

POSITION_COLUMNS = ["latitude", "longitude"]


def query_to_pandas(data_dir, sql, ctes=LOCATION_CTES):
    return run_sql(data_dir, f"{ctes} {sql}").to_pandas()


def mean_distance(points, centre):
    return np.hypot(*(points - centre).T).mean()


def min_mean_distance(points):
    """Return the mean distance to the geometric median, approximated with Weiszfeld's algorithm."""
    centre = points.mean(axis=0)
    for _ in range(400):
        weights = 1 / np.maximum(np.hypot(*(points - centre).T), 1e-13)
        centre = weights @ points / weights.sum()
    return mean_distance(points, centre)


def assert_geometric_medians(centres, labels):
    groups = dict(list(labels.groupby("poi_id")))
    assert sorted(row[0] for row in centres) == sorted(groups)
    for poi_id, n_requests, avg_distance, *centre, best_avg_distance in centres:
        points = groups[poi_id][POSITION_COLUMNS].to_numpy()
        assert (n_requests, avg_distance) == pytest.approx(
            (len(points), groups[poi_id].distance.mean())
        )
        assert best_avg_distance == pytest.approx(mean_distance(points, centre))
        assert best_avg_distance <= 1.001 * min_mean_distance(points) + 1e-6


def test_median_centres_are_within_tolerance_of_optimum(spark, data_dir):
    labels = query_to_pandas(data_dir, f"FROM labels WHERE {IS_ON_GLOBE}")
    assert_geometric_medians(
        to_rows(models.poi_median_centres(spark, data_dir)), labels
    )


def test_median_centres_handle_degenerate_shapes(spark):
    rng = random.Random(0)
    shapes = {
        "one": [(1, 2)],
        "two": [(0, 0), (3, 4)],
        "line": [(i * i / 100, i * i / 50) for i in range(60)],
        "heavy point": [(5, 5)] * 51
        + [(rng.random(), rng.random()) for _ in range(50)],
        "tight and far from the first guess": [(0, 0)]
        + [(rng.gauss(9, 0.02), rng.gauss(9, 0.1)) for _ in range(900)],
    }
    rows = [
        (name, float(y), float(x), float(np.hypot(y, x)))
        for name, shape in shapes.items()
        for y, x in shape
    ]
    columns = ["poi_id", *POSITION_COLUMNS, "distance"]
    assert_geometric_medians(
        to_rows(median_centres(spark.createDataFrame(rows, columns))),
        pd.DataFrame(rows, None, columns),
    )


def test_recentring_matches_ten_kmeans_iterations(spark, data_dir):
    points = query_to_pandas(data_dir, f"FROM points WHERE {IS_ON_GLOBE}")[
        POSITION_COLUMNS
    ].to_numpy()
    sites = query_to_pandas(
        data_dir,
        "SELECT min(poi_id) AS poi_id, latitude, longitude FROM sites GROUP BY ALL ORDER BY 1",
    )
    centres = sites[POSITION_COLUMNS].to_numpy().copy()
    for _ in range(10):
        nearest = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2)).argmin(axis=1)
        for cluster in set(nearest):
            centres[cluster] = points[nearest == cluster].mean(axis=0)
    expected = zip(
        sites.poi_id,
        *centres.T.tolist(),
        np.bincount(nearest, minlength=len(sites)).tolist(),
    )
    assert_same_rows(models.recentre_pois(spark, data_dir), expected)


def test_hourly_profile_clusters_converge_and_beat_peak_period_baseline(
    spark, data_dir, tmp_path
):
    labels = query_to_pandas(
        data_dir,
        "FROM labels WHERE ts IS NOT NULL",
        build_location_ctes(pois="poi_catalog"),
    )
    counts = pd.crosstab(labels.poi_id, labels.ts.dt.hour).reindex(
        columns=range(24), fill_value=0
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def squared_distances(clusters):
        return ((profiles - profiles.groupby(clusters).transform("mean")) ** 2).sum(
            axis=1
        )

    result = (
        models.cluster_pois_by_rhythm(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("poi_id").sort_index()

    centres = profiles.groupby(result.cluster_no).mean()
    assert list(centres.index) == list(range(1, len(centres) + 1)) and len(centres) <= 6
    assert result.n_requests.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.squared_distance) == pytest.approx(
        list(squared_distances(result.cluster_no))
    )
    assert result.cluster_no.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    inertia = result.squared_distance.sum()
    assert (
        inertia
        <= 1.01
        * ((profiles.to_numpy()[:, None] - centres.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
        .sum()
    )
    assert (
        inertia
        <= squared_distances(
            counts.to_numpy().reshape(-1, 6, 4).sum(axis=2).argmax(axis=1)
        ).sum()
    )
    saved_centres = (
        TableStore(spark, str(tmp_path)).read("centres").orderBy("cluster_no").collect()
    )
    assert np.array([centre.profile for centre in saved_centres]) == pytest.approx(
        centres.to_numpy()
    )


def test_province_model_is_at_least_as_accurate_as_one_degree_grid_baseline(
    spark, sample_dir, tmp_path
):
    points = query_to_pandas(sample_dir, f"FROM points WHERE {IS_ON_GLOBE}").set_index(
        "request_id"
    )
    points["cell"] = np.floor(points.latitude) * 1000 + np.floor(points.longitude)
    with_province = points.dropna(subset=["province"])
    training = with_province[with_province.index % 5 != 0]
    held_out = with_province[with_province.index % 5 == 0]
    mode_by_cell = training.groupby("cell").province.agg(
        lambda provinces: provinces.mode().min()
    )
    baseline = (
        held_out.cell.map(mode_by_cell).fillna(training.province.mode().min())
        == held_out.province
    ).mean()

    result = (
        models.predict_request_province(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("request_id", verify_integrity=True)

    assert result.held_out.to_dict() == {
        i: i in held_out.index for i in points.index.difference(training.index)
    }
    accuracy = (result.predicted_province[held_out.index] == held_out.province).mean()
    assert accuracy >= baseline
    store = TableStore(spark, str(tmp_path))
    assert_same_rows(
        store.read("accuracy"), [(len(held_out), float(accuracy), float(baseline))]
    )
    new_points = spark.createDataFrame(
        [held_out[POSITION_COLUMNS].iloc[0].tolist(), (-90.0, 180.0)], POSITION_COLUMNS
    )
    predictions = (
        predict_province(new_points, Lookup(store.read("model")))
        .orderBy(F.desc("latitude"))
        .collect()
    )
    assert (
        predictions[0].predicted_province
        == result.predicted_province[held_out.index[0]]
    )
    assert predictions[1].predicted_province == training.province.mode().min()


def test_held_out_provinces_do_not_leak_into_predictions(spark, awkward_dir):
    points = inputs.load_points(spark, awkward_dir, "province")
    perturbed = F.when(
        F.col("request_id") % 5 == 0, F.concat("province", F.lit("!"))
    ).otherwise(F.col("province"))
    assert_same_rows(
        *(
            train_and_evaluate_province_model(df).predictions
            for df in (points, points.withColumn("province", perturbed))
        )
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    hourly = query_to_pandas(
        sample_dir, "SELECT poi_id, date_trunc('hour', ts) AS hour FROM labels"
    ).value_counts()
    start = models.FORECAST_START
    expected = [
        (
            poi_id,
            hour,
            int(hourly.get((poi_id, hour), 0)),
            int(hourly.get((poi_id, hour - timedelta(7)), 0)),
        )
        for poi_id in {poi_id for poi_id, hour in hourly.index if hour < start}
        for hour in (start + timedelta(hours=i) for i in range(168))
    ]

    forecast = to_rows(models.forecast_poi_traffic(spark, sample_dir, str(tmp_path)))

    assert_same_rows([row[:4] for row in forecast], expected)
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    error, baseline_error = (
        float(((estimate - actual) ** 2).sum()) for estimate in (predicted, baseline)
    )
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(baseline.sum())
    assert error <= 0.6 * baseline_error
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("error"),
        [(error, baseline_error, error / baseline_error)],
    )


def test_target_week_does_not_leak_into_forecast(spark, awkward_dir):
    labelled = inputs.labelled(spark, awkward_dir)
    start = models.FORECAST_START
    with_week, without_week = (
        forecast_week(df, start) for df in (labelled, labelled.where("day(ts) < 24"))
    )
    assert_same_rows(
        with_week.drop("actual_requests"), without_week.drop("actual_requests")
    )


def test_mixture_recovers_known_gaussians_despite_outliers(spark):
    rng = np.random.default_rng(0)
    slanted = rng.multivariate_normal([50, 10], [[0.52, 0.48], [0.48, 0.52]], 6000)
    circular = rng.normal([50, 11.5], 0.4, (2000, 2))
    points = spark.createDataFrame(
        np.r_[slanted, circular, rng.uniform(-80, 80, (40, 2))].tolist(),
        POSITION_COLUMNS,
    )
    sites = spark.createDataFrame(
        [("slanted", 50.3, 9.8), ("circular", 49.9, 11.7)],
        ["poi_id", *POSITION_COLUMNS],
    )

    model = fit_mixture(points, sites, iterations=30, tolerance=0.0005)

    fitted = {
        poi_id: params for poi_id, *params in to_rows(describe_catchments(spark, model))
    }
    assert fitted["slanted"][:5] == pytest.approx([0.75, 50, 10, 1.0, 0.2], abs=0.04)
    assert fitted["slanted"][5] == pytest.approx(45, abs=2)
    assert fitted["circular"][:5] == pytest.approx([0.25, 50, 11.5, 0.4, 0.4], abs=0.04)
    # The first point is closer to the circular catchment, but lies on the major axis of the slanted one.
    memberships = predict_memberships(
        spark.createDataFrame([(51.5, 11.5), (-40.0, -40.0)], POSITION_COLUMNS), model
    )
    assert_same_rows(
        memberships.where("membership > 0.9").select("latitude", "poi_id"),
        [(51.5, "slanted"), (-40.0, None)],
    )
    expected_parts = [
        (51.5, "poi"),
        (51.5, "other_pois"),
        (51.5, "background"),
        (-40.0, "background"),
    ]
    assert_same_rows(memberships.select("latitude", "part"), expected_parts)
    assert model.has_converged and list(model.history) == sorted(model.history)
    assert not fit_mixture(points, sites, iterations=2, tolerance=0.0005).has_converged


def test_pruned_mixture_density_matches_brute_force_for_thousands_of_pois(spark):
    rng = np.random.default_rng(1)
    centres = np.mgrid[-25:25, -30:30].reshape(2, -1).T.astype(float)
    positions = centres.repeat(4, axis=0) + rng.normal(0, 0.15, (12_000, 2))
    sites = spark.createDataFrame(
        [(f"P{i}", *centre) for i, centre in enumerate(centres.tolist())],
        ["poi_id", *POSITION_COLUMNS],
    )

    model = fit_mixture(
        spark.createDataFrame(positions.tolist(), POSITION_COLUMNS), sites, iterations=2
    )

    assert len(model.poi_ids) == 3000
    for row_indices, components, _, log_density in model.posterior(*positions.T):
        offsets = positions[row_indices[0]] - model.mean
        exponents = (
            np.einsum("ki,kij,kj->k", offsets, np.linalg.inv(model.covariance), offsets)
            / -2
        )
        densities = (
            model.weight
            * np.exp(exponents)
            / (2 * np.pi * np.sqrt(np.linalg.det(model.covariance)))
        )
        assert log_density[0] == pytest.approx(
            np.log(densities.sum() + (1 - model.weight.sum()) / (180 * 360))
        )
        assert len(components) < 500


def test_memberships_sum_to_one_for_requests_with_valid_coordinates(spark, awkward_dir):
    totals = (
        models.fit_demand_mixture(spark, awkward_dir)
        .groupBy("request_id")
        .sum("membership")
    )
    valid_ids = query_to_pandas(
        awkward_dir, f"FROM points WHERE {IS_ON_GLOBE}"
    ).request_id
    assert_same_rows(totals, [(request_id, 1.0) for request_id in valid_ids])


def test_flags_anomalous_devices_but_not_normal_high_volume_device(spark):
    rng, rows = random.Random(0), []

    def add_requests(device_id, n_requests, copies=1, position=None):
        for i in range(n_requests):
            default_position = (
                (50.0, 8.0)
                if rng.random() < 0.1
                else (rng.gauss(48, 0.01), rng.gauss(11, 0.01))
            )
            y, x = position(i) if position else default_position
            request = (
                datetime(2025, 3, 3) + timedelta(minutes=20 * i),
                device_id,
                "XA",
                "",
                "",
                str(y),
                str(x),
                "",
            )
            rows.extend([request] * (copies + (rng.random() < 0.05)))

    # The devices and their anomalies are synthetic test data.
    for device_id in [None, *range(100, 300)]:
        add_requests(device_id, rng.randrange(1, 40))
    add_requests(99, 2000)
    add_requests(1, 30, copies=8)
    add_requests(2, 30, position=lambda i: (50.0, 8.0))
    add_requests(3, 30, position=lambda i: (999, i))
    add_requests(4, 30, position=lambda i: (40 + 15 * (i % 2), rng.gauss(11, 0.01)))
    requests = make_table(
        spark, "requests", [(request_id, *row) for request_id, row in enumerate(rows)]
    )

    scores = score_devices(
        requests, index_pois(make_table(spark, "pois", [("A", "48", "11")]))
    )

    assert_same_rows(
        scores.where("is_suspicious").select("device_id", "main_signal"),
        [
            (1, "duplicates"),
            (2, "fallback_position"),
            (3, "implausible_position"),
            (4, "impossible_jumps"),
        ],
    )
    assert_same_rows(
        drop_suspicious_requests(requests, scores),
        requests.where("device_id IS NULL OR device_id > 4"),
    )


def test_every_device_is_scored(spark, awkward_dir):
    scores = (
        models.score_suspicious_devices(spark, awkward_dir)
        .where("suspicion >= 0")
        .select("device_id", "n_rows")
    )
    expected = run_sql(
        awkward_dir,
        "SELECT device_id, count(*) FROM requests WHERE device_id IS NOT NULL GROUP BY ALL",
    )
    assert_same_rows(scores, to_rows(expected))


def test_keeps_latest_valid_verdict_per_device(spark):
    verdicts = [
        (1, "faulty"),
        (1, "genuine"),
        (2, "faulty"),
        (2, "unsure"),
        (2, None),
        (3, "Faulty"),
        (None, "faulty"),
    ]
    reviews = make_table(
        spark,
        "device_reviews",
        [(review_id, *row) for review_id, row in enumerate(verdicts)][::-1],
    )
    assert_same_rows(get_latest_verdicts(reviews), [(1, "genuine"), (2, "faulty")])


def test_held_out_verdicts_do_not_leak_into_device_classifier(spark):
    count_columns = (
        "n_rows",
        "n_requests",
        "n_duplicates",
        "n_at_fallback",
        "n_implausible",
        "n_moves",
        "n_jumps",
    )
    scores = spark.range(40).selectExpr(
        "id AS device_id",
        "0D AS suspicion",
        "false AS is_suspicious",
        *(f"1 AS {name}" for name in count_columns),
    )
    held_out = [
        device_id for device_id in range(40) if zlib.crc32(b"%d" % device_id) % 5 == 0
    ]
    result = train_device_classifier(
        scores,
        make_table(spark, "device_reviews", [(i, i, "faulty") for i in held_out]),
    )
    assert_same_rows(
        result.predictions.select("fault_probability", "is_faulty"), [(0.5, False)] * 40
    )
    assert_same_rows(
        result.accuracy.select("n_devices", "precision", "recall"),
        [(len(held_out), None, 0.0)],
    )


def test_device_classifier_beats_anomaly_score_baseline(spark, sample_dir, tmp_path):
    predictions = models.classify_partner_devices(spark, sample_dir, str(tmp_path))
    expected = run_sql(
        sample_dir,
        "SELECT DISTINCT device_id FROM partner_requests WHERE device_id IS NOT NULL",
    )
    assert_same_rows(
        predictions.where("fault_probability BETWEEN 0 AND 1").select("device_id"),
        to_rows(expected),
    )
    metrics = TableStore(spark, str(tmp_path)).read("accuracy").first()
    assert metrics.accuracy > max(
        metrics.accuracy_without_reviews, metrics.accuracy_flagging_none
    )
