"""Queries that fit a model to the request log."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from waypost.models.device_reviews import train_device_classifier
from waypost.models.devices import score_devices
from waypost.models.forecast import evaluate_forecast, forecast_week
from waypost.models.median_centres import median_centres
from waypost.models.mixture import (
    describe_catchments,
    fit_mixture,
    build_fit_report,
    predict_memberships,
)
from waypost.models.provinces import train_and_evaluate_province_model
from waypost.models.recentring import recentre_sites
from waypost.models.rhythms import cluster_hourly_profiles
from waypost.operators.labelling import (
    deduplicate_by_position,
    filter_valid_coordinates,
)
from waypost.plans import inputs
from waypost.sources.tables import read_table

logger = logging.getLogger(__name__)

FORECAST_START = datetime.datetime(2025, 3, 24)


def _load_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_position(
        filter_valid_coordinates(read_table(spark, data_dir, "pois"))
    )


def poi_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each POI's requests: the position that minimizes mean distance to them."""
    return median_centres(inputs.labelled(spark, data_dir))


def recentre_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POI positions after ten k-means iterations over the requests."""
    return recentre_sites(
        inputs.load_points(spark, data_dir), _load_distinct_sites(spark, data_dir)
    )


def predict_request_province(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the province for requests missing one and for a 20% holdout. Also writes ``model`` and ``accuracy``."""
    result = train_and_evaluate_province_model(
        inputs.load_points(spark, data_dir, "province")
    )
    store = inputs.write_outputs(
        spark, output_dir, model=result.model, accuracy=result.accuracy
    )
    logger.info("province model: %s", store.read("accuracy").first().asDict())
    return result.predictions


def forecast_poi_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime.datetime = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual hourly requests per POI for the week from ``start``. Also writes ``error``."""
    forecast = forecast_week(inputs.labelled(spark, data_dir), start)
    store = inputs.write_outputs(spark, output_dir, error=evaluate_forecast(forecast))
    logger.info("traffic forecast: %s", store.read("error").first().asDict())
    return forecast


def cluster_pois_by_rhythm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group catalog POIs into up to six clusters by hourly request profile. Also writes ``centres``."""
    clusters = cluster_hourly_profiles(
        inputs.load_catalog_labels(spark, data_dir, "ts")
    )
    inputs.write_outputs(spark, output_dir, centres=clusters.centres)
    return clusters.members


def fit_demand_mixture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a mixture model with elliptical catchments and return each request's soft POI memberships.

    Also writes ``catchments`` and ``fit``.
    """
    points = inputs.load_points(spark, data_dir)
    model = fit_mixture(points, _load_distinct_sites(spark, data_dir))
    inputs.write_outputs(
        spark,
        output_dir,
        catchments=describe_catchments(spark, model),
        fit=build_fit_report(spark, model),
    )
    if not model.has_converged:
        logger.warning(
            "the demand mixture was still improving after %d iterations",
            len(model.history),
        )
    return predict_memberships(points, model).select(
        "request_id", "part", "poi_id", "membership", "log_density"
    )


def score_suspicious_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device for anomalous duplicates, positions and location jumps, and flag devices to exclude."""
    return score_devices(
        read_table(spark, data_dir, "requests"), inputs.load_poi_index(spark, data_dir)
    )


def classify_partner_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each partner device is faulty, using a classifier trained on device reviews.

    Also writes ``model`` and ``accuracy``.
    """
    scores = score_devices(
        read_table(spark, data_dir, "partner_requests"),
        inputs.load_poi_index(spark, data_dir),
    )
    result = train_device_classifier(
        scores, read_table(spark, data_dir, "device_reviews")
    )
    store = inputs.write_outputs(
        spark, output_dir, model=result.model, accuracy=result.accuracy
    )
    logger.info("device model: %s", store.read("accuracy").first().asDict())
    return result.predictions
