"""Queries over the POI catalog, which is large, grows with the log and changes over time."""

from pyspark.sql import DataFrame, SparkSession

from waypost.jobs import merges
from waypost.operators import audience, catalog, coverage, labelling, proximity
from waypost.operators.dedup import deduplicate_by_content
from waypost.operators.nearest import Search, index_sites
from waypost.operators.outliers import trimmed_stats
from waypost.operators.scoring import with_scaled_popularity
from waypost.plans import inputs
from waypost.sources.replay import split_into_batches
from waypost.sources.tables import read_table

CATALOG = "poi_catalog"
_LABEL = ("request_id", "poi_id", "distance")


def dedup_catalog_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate catalog POIs with identical position values, counting the copies in ``n_copies``."""
    return deduplicate_by_content(
        read_table(spark, data_dir, CATALOG), "poi_id", count_as="n_copies"
    )


def near_duplicate_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog POIs that are within 0.0001 degrees of each other and are probably the same place."""
    return proximity.cluster_nearby(
        read_table(spark, data_dir, CATALOG), max_gap=0.0001
    )


def label_nearest_catalog_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean request with its exact nearest catalog POI, returning one row per tied POI."""
    return inputs.labelled(spark, data_dir, CATALOG).select(*_LABEL)


def approx_nearest_catalog_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean request with a catalog POI that is less than 10% farther away than the nearest."""
    sites = labelling.deduplicate_by_position(
        labelling.filter_valid_coordinates(read_table(spark, data_dir, CATALOG))
    )
    index = index_sites(sites, Search(stretch=1.09))
    return labelling.label_nearest(
        inputs.load_positions(spark, data_dir, "request_id"), index
    ).select(*_LABEL)


def three_nearest_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each located request's three nearest catalog POIs, ranked by distance."""
    points = inputs.load_positions(spark, data_dir, "request_id")
    ranked = labelling.rank_nearest(
        points, inputs.load_sites(spark, data_dir, CATALOG), 3
    )
    return ranked.select("request_id", "poi_rank", "poi_id", "distance")


def catalog_poi_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier-trimmed density and scaled popularity of every catalog POI with requests."""
    scored = with_scaled_popularity(
        trimmed_stats(inputs.labelled(spark, data_dir, CATALOG))
    )
    return scored.select(
        "poi_id", "n_requests", "radius", "density", "z_score", "popularity"
    )


def requests_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and devices within 0.002 degrees of each catalog POI, whether or not it is their nearest."""
    return proximity.count_within_radius(
        inputs.load_points(spark, data_dir),
        inputs.load_sites(spark, data_dir, CATALOG),
        0.002,
    )


def poi_circle_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of catalog POIs whose outlier-trimmed circles overlap, meaning they compete for requests."""
    radii = trimmed_stats(inputs.load_catalog_labels(spark, data_dir)).select(
        "poi_id", "radius"
    )
    return proximity.find_overlapping_circles(
        labelling.filter_valid_coordinates(read_table(spark, data_dir, CATALOG)).join(
            radii, "poi_id"
        )
    )


def poi_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute where each catalog POI's requests would be reassigned, and the extra distance, if only it closed."""
    return coverage.compute_closure_impact(
        inputs.load_positions(spark, data_dir),
        inputs.load_sites(spark, data_dir, CATALOG),
    )


def top_pois_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three catalog POIs with the most requests from each city, after normalizing city names."""
    points = inputs.load_points(spark, data_dir, "country", "city").drop(
        "request_id", "ts", "device_id"
    )
    return coverage.top_pois_by_city(
        labelling.label_with_ties(
            points, inputs.load_poi_index(spark, data_dir, CATALOG)
        )
    )


def poi_shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog POI, return the five other POIs with the most similar device audience."""
    return audience.find_similar_audiences(
        inputs.load_catalog_labels(spark, data_dir, "device_id"), 5
    )


def merge_poi_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored catalog in several batches and return the result."""
    store = inputs.open_store(spark, output_dir)
    merges.initialize_catalog(store, read_table(spark, data_dir, CATALOG))
    for changes in split_into_batches(
        read_table(spark, data_dir, "poi_changes"), "change_id"
    ):
        merges.merge_changes(store, changes)
    return merges.read_stored_catalog(store)


def relabel_after_poi_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store labels for the original catalog, refresh them against the updated one, and return the affected labels."""
    store = inputs.open_store(spark, output_dir)
    original_catalog = read_table(spark, data_dir, CATALOG)
    merges.store_labels(store, inputs.load_points(spark, data_dir), original_catalog)
    return merges.refresh_labels(
        store,
        catalog.apply_changes(
            original_catalog, read_table(spark, data_dir, "poi_changes")
        ),
    )


def label_as_of_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean request with its nearest POI in the catalog as of the request time (point-in-time join)."""
    versions = catalog.build_poi_history(
        read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, "poi_changes")
    )
    return catalog.label_as_of(
        inputs.load_positions(spark, data_dir, "request_id", "ts"), versions
    ).select(*_LABEL)
