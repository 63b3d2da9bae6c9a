"""Label each request with its nearest POI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    chord_to_km,
    has_coordinates,
    has_valid_coordinates,
    parse_position,
    unit_vector,
)
from waypost.operators.dedup import (
    deduplicate_requests,
    deduplicate_by_content,
    prepare_request_points,
)
from waypost.operators.nearest import Search, SiteIndex, index_sites
from waypost.operators.reshape import with_columns_no_pushdown
from waypost.operators.windows import top_n_per_group

GREAT_CIRCLE_TIE_KM = 1e-6


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Parse the two position columns as numbers and keep the rows where both parse as coordinates."""
    return with_columns_no_pushdown(df, parse_position()).filter(has_coordinates())


def clean_pois(pois: DataFrame) -> DataFrame:
    """Deduplicate POIs on their raw values, keeping the smallest id, and drop those without coordinates."""
    return filter_valid_coordinates(deduplicate_by_content(pois, "poi_id"))


def index_pois(pois: DataFrame) -> SiteIndex:
    """Clean raw POIs and index them for nearest-POI lookups."""
    return index_sites(clean_pois(pois))


def deduplicate_by_position(sites: DataFrame) -> DataFrame:
    """Keep the smallest POI id at each position, since only that POI can win a tie-break."""
    return sites.groupBy(*POSITION_COLUMNS).agg(F.min("poi_id").alias("poi_id"))


def label_with_ties(points: DataFrame, index: SiteIndex) -> DataFrame:
    """Add ``poi_id`` and ``distance``, with one row per tied POI, or a single row with nulls if none matches."""
    return _explode_matches(index(points))


def label_nearest(points: DataFrame, index: SiteIndex) -> DataFrame:
    """Add ``poi_id`` and ``distance`` to each point, breaking ties by smallest id."""
    return _explode_matches(
        index(points).withColumn("nearest", F.slice("nearest", 1, 1))
    )


def _explode_matches(matched: DataFrame) -> DataFrame:
    exploded = matched.withColumn("nearest", F.explode_outer("nearest"))
    return exploded.select("*", "nearest.poi_id", "nearest.distance").drop("nearest")


def label_requests(requests: DataFrame, pois: DataFrame) -> DataFrame:
    """Clean raw requests and POIs, and label the requests, keeping all their columns."""
    return label_with_ties(
        deduplicate_requests(requests).withColumns(parse_position()), index_pois(pois)
    )


def label_request_points(
    requests: DataFrame, pois: DataFrame, *text_columns: str
) -> DataFrame:
    """Return the same rows as ``label_requests``, using the narrow schema of ``prepare_request_points``."""
    return label_with_ties(
        prepare_request_points(requests, *text_columns), index_pois(pois)
    )


def filter_matched(labelled: DataFrame) -> DataFrame:
    """Keep the labelled rows that matched a POI."""
    return labelled.filter(F.col("poi_id").isNotNull())


def nearest_by_location(points: DataFrame, index: SiteIndex) -> DataFrame:
    """Return the point count, nearest-POI distance and number of tied POIs for each distinct position."""
    locations = (
        points.filter(has_coordinates())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("n_requests"))
    )
    return index(locations).select(
        *locations.columns,
        F.get("nearest", 0)["distance"].alias("distance"),
        F.coalesce(F.array_size("nearest"), F.lit(0)).alias("n_nearest"),
    )


def with_k_nearest(points: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Add ``nearest``, an array of each point's ``k`` nearest sites ordered by distance and then by id."""
    candidates = top_n_per_group(sites, POSITION_COLUMNS, ["poi_id"], k, "_place")
    return index_sites(candidates, Search(count=k))(points).withColumn(
        "nearest", F.slice("nearest", 1, k)
    )


def rank_nearest(points: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """For each point with coordinates, return its ``k`` nearest sites as rows with a 1-based ``poi_rank``."""
    ranked = with_k_nearest(points, sites, k).select(
        *points.columns, F.posexplode_outer("nearest").alias("at", "poi")
    )
    return filter_matched(
        ranked.select(
            *points.columns,
            (F.col("at") + 1).alias("poi_rank"),
            "poi.poi_id",
            "poi.distance",
        )
    )


def label_by_great_circle(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``poi_id`` and ``distance_km`` by great-circle distance; both are null for invalid coordinates.

    Chord distance ranks sites in the same order as great-circle distance, so the search runs on
    unit vectors. Sites within a millimetre of the minimum distance are tied, and the smallest id wins.
    """
    vector = {
        axis: F.when(has_valid_coordinates(), value)
        for axis, value in unit_vector().items()
    }
    search = Search(axes=tuple(vector), slack=2 * GREAT_CIRCLE_TIE_KM / EARTH_RADIUS_KM)
    index = index_sites(
        deduplicate_by_position(sites.filter(has_valid_coordinates())).withColumns(
            vector
        ),
        search,
    )
    matches_km = F.transform(
        "nearest",
        lambda poi: F.struct(
            poi["poi_id"].alias("poi_id"), chord_to_km(poi["distance"]).alias("km")
        ),
    )
    best_match = F.array_min(
        F.filter(
            "nearest",
            lambda poi: poi["km"] <= F.get("nearest", 0)["km"] + GREAT_CIRCLE_TIE_KM,
        )
    )
    matched = (
        index(points.withColumns(vector))
        .withColumn("nearest", matches_km)
        .withColumn("nearest", best_match)
    )
    return matched.select(
        *points.columns, "nearest.poi_id", F.col("nearest.km").alias("distance_km")
    )


def compare_with_planar(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Apply ``label_by_great_circle`` and set ``differs_from_planar`` where its POI is not a nearest planar match."""
    planar = index_sites(sites)(points).withColumnRenamed("nearest", "_planar")
    matches_planar = F.array_contains(F.col("_planar.poi_id"), F.col("poi_id"))
    return (
        label_by_great_circle(planar, sites)
        .withColumn("differs_from_planar", ~matches_planar)
        .drop("_planar")
    )
