"""Time-series and geospatial reports on the request log."""

from pyspark.sql import DataFrame, SparkSession

from waypost.operators import audience, coverage, demand, estimates, quality, traffic
from waypost.operators.labelling import label_nearest, filter_valid_coordinates
from waypost.plans import inputs
from waypost.sources.tables import read_table


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered rows, duplicates with different ids, and clean requests with invalid coordinates per day."""
    return quality.compute_daily_quality(read_table(spark, data_dir, "requests"))


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact positions that account for at least 0.1% of the raw log rows with valid coordinates."""
    return quality.find_frequent_positions(
        filter_valid_coordinates(read_table(spark, data_dir, "requests")), share=0.001
    )


def poi_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's scaled daily popularity, along with the previous day's value."""
    return traffic.compute_daily_popularity(inputs.labelled(spark, data_dir))


def poi_rolling_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's statistics over a trailing seven-day window, for each day on which it has requests."""
    return traffic.compute_rolling_stats(inputs.labelled(spark, data_dir))


def poi_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a POI's request count is more than three standard deviations above its hourly mean."""
    return traffic.detect_traffic_spikes(inputs.labelled(spark, data_dir))


def poi_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device trip counts and durations between POIs, using a 0.05-degree radius and a 24-hour trip limit."""
    labelled_df = label_nearest(
        inputs.load_points(spark, data_dir), inputs.load_poi_index(spark, data_dir)
    )
    return audience.compute_trip_flows(labelled_df, max_distance=0.05, max_hours=24)


def poi_distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request density around each POI in concentric rings 1/16 of a degree wide."""
    return coverage.compute_distance_rings(inputs.labelled(spark, data_dir))


def request_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of request density and mean POI distance at 1, 8 and 64 cells per degree."""
    return coverage.build_density_grid(
        inputs.load_points(spark, data_dir), inputs.load_poi_index(spark, data_dir)
    )


def region_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up POI coverage and distance metrics by city, province and country, with a grand total."""
    return coverage.rollup_by_region(
        inputs.load_points(spark, data_dir, *coverage.REGION_COLUMNS),
        inputs.load_poi_index(spark, data_dir),
    )


def request_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high request density, independent of POI locations."""
    return demand.find_hotspots(inputs.load_points(spark, data_dir))


def choose_new_poi_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten grid cells for new POIs to cover the most requests that are far from any existing POI."""
    return demand.choose_sites(
        inputs.load_points(spark, data_dir), inputs.load_poi_index(spark, data_dir)
    )


def approx_poi_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct devices per POI by day, by week and overall, from the stored ``daily_summaries``."""
    sketches_df = estimates.build_daily_device_sketches(
        inputs.labelled(spark, data_dir)
    )
    store = inputs.write_outputs(spark, output_dir, daily_summaries=sketches_df)
    return estimates.estimate_reach_by_period(store.read("daily_summaries"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of request distance for each POI."""
    return estimates.approx_distance_percentiles(inputs.labelled(spark, data_dir))


def sample_requests_per_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of up to 100 requests per POI."""
    sample_df = estimates.sample_per_poi(inputs.labelled(spark, data_dir))
    return sample_df.select("poi_id", "sample_no", "request_id", "distance")
