"""Queries for the POI popularity pipeline: cleanup, labelling, analysis, scoring and intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.geo import parse_position
from waypost.operators import dedup, labelling, outliers, scoring, stats
from waypost.operators.clipping import clip_until_stable
from waypost.plans import inputs
from waypost.sources.tables import read_table

_LABEL = ("request_id", "poi_id", "distance")


def cleanup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests on all columns except the id, keeping the smallest id."""
    return dedup.deduplicate_requests(read_table(spark, data_dir, "requests"))


def dedup_geo_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests on timestamp and parsed coordinates only, adding each group's row count."""
    requests = read_table(spark, data_dir, "requests")
    return dedup.deduplicate_by_key(
        requests, "request_id", [requests.ts, *parse_position().values()]
    )


def dedup_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate POIs on their raw coordinate strings, adding each group's row count."""
    return dedup.deduplicate_by_content(
        read_table(spark, data_dir, "pois"), "poi_id", count_as="n_copies"
    )


def label_nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated request with its nearest POI and planar distance, with one row per POI on ties."""
    return labelling.label_requests(
        read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "pois")
    )


def min_distance_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request position with its distance to the nearest POI."""
    return labelling.nearest_by_location(
        inputs.load_points(spark, data_dir), inputs.load_poi_index(spark, data_dir)
    )


def label_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each deduplicated request's nearest POI by great-circle distance, flagging mismatches with planar labels."""
    labels = labelling.compare_with_planar(
        inputs.load_points(spark, data_dir), inputs.load_sites(spark, data_dir)
    )
    return labels.select("request_id", "poi_id", "distance_km", "differs_from_planar")


def analyze_poi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's request count, radius, distance mean and standard deviation, and density."""
    return stats.compute_distance_stats(inputs.labelled(spark, data_dir))


def outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's outlier threshold: mean distance plus three sample standard deviations."""
    return outliers.compute_outlier_thresholds(analyze_poi_density(spark, data_dir))


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled requests that remain after outlier removal, each with its POI's threshold."""
    return outliers.drop_outliers(inputs.labelled(spark, data_dir).select(*_LABEL))


def outlier_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled requests dropped as outliers, each with the threshold it exceeded."""
    return outliers.find_outliers(inputs.labelled(spark, data_dir).select(*_LABEL))


def analyze_poi_density_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's statistics after a single pass of outlier removal."""
    return outliers.trimmed_stats(inputs.labelled(spark, data_dir))


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each POI's statistics after outliers have been removed again and again until none is left."""
    clipped = clip_until_stable(inputs.labelled(spark, data_dir))
    return clipped.select(
        "poi_id",
        "n_rounds",
        "n_removed",
        "n_requests",
        "radius",
        "avg_distance",
        "density",
    )


def poi_robust_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's exact distance quartiles and its density within the upper Tukey fence."""
    iqr_stats = outliers.compute_iqr_trimmed_stats(inputs.labelled(spark, data_dir))
    return iqr_stats.select(
        "poi_id", *outliers.QUARTILES, "n_requests", "n_removed", "radius", "density"
    )


def density_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean and sample standard deviation of the trimmed POI densities."""
    return scoring.compute_density_moments(analyze_poi_density_trimmed(spark, data_dir))


def density_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POI's intermediate scoring values: trimmed density, density moments, z-score and normal CDF."""
    scored = scoring.with_z_scores(analyze_poi_density_trimmed(spark, data_dir))
    return scored.select(
        "poi_id", "density", "mean_density", "stddev_density", "z_score", "probability"
    )


def score_poi_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's signed popularity score from its trimmed density, ordered by POI id."""
    scored = scoring.with_signed_popularity(
        analyze_poi_density_trimmed(spark, data_dir)
    )
    return scored.select("poi_id", "popularity").orderBy("poi_id")


def poi_popularity_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's popularity on a monotonic scale from -10 to 10, along with its density rank."""
    scored = scoring.with_scaled_popularity(
        analyze_poi_density_trimmed(spark, data_dir)
    )
    return scoring.with_density_rank(
        scored.select("poi_id", "density", "z_score", "popularity")
    )
