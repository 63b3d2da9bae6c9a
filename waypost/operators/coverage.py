"""Request distribution and POI coverage by distance ring, grid cell, city and region."""

import math
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.geo import grid_cell, has_valid_coordinates
from waypost.functions.text import is_blank, trim_padding
from waypost.operators.labelling import label_nearest, with_k_nearest, filter_matched
from waypost.operators.nearest import SiteIndex
from waypost.operators.windows import top_n_per_group
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

REGION_COLUMNS = ("country", "province", "city")
REGION_LEVELS = ("city", "province", "country", "all")


def compute_distance_rings(
    labelled: DataFrame, rings_per_degree: int = 16
) -> DataFrame:
    """Compute request count, density and cumulative share in equal-width rings around each POI."""
    ring_no = F.floor(F.col("distance") * rings_per_degree).cast("int").alias("ring_no")
    rings = (
        filter_matched(labelled)
        .groupBy("poi_id", ring_no)
        .agg(F.count("*").alias("n_requests"))
    )
    # Coordinates are bounded, so the number of rings per window partition is too.
    poi_window = Window.partitionBy("poi_id")
    total, running_total = (
        F.sum("n_requests").over(window)
        for window in (poi_window, poi_window.orderBy("ring_no"))
    )
    area = math.pi * (2 * F.col("ring_no") + 1) / rings_per_degree**2
    return rings.withColumns(
        {
            "ring_density": F.col("n_requests") / area,
            "cumulative_share": running_total / total,
        }
    )


def build_density_grid(
    points: DataFrame, index: SiteIndex, zooms: tuple[int, ...] = (0, 3, 6)
) -> DataFrame:
    """Build a heat-map grid with 2^zoom cells per degree. Coarser levels are aggregated from the finest."""
    max_zoom = max(zooms)
    cells = (
        label_nearest(points.filter(has_valid_coordinates()), index)
        .withColumns(grid_cell(1 << max_zoom))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("n_requests"), F.sum("distance").alias("total_distance")
        )
    )
    levels = (
        F.struct(
            F.lit(1 << zoom).alias("cells_per_degree"),
            *(
                F.shiftright(axis, max_zoom - zoom).cast("int").alias(axis)
                for axis in ("cell_y", "cell_x")
            ),
        )
        for zoom in zooms
    )
    n_requests = F.sum("n_requests")
    cells_per_degree = F.col("cells_per_degree").cast("double")
    return (
        cells.select(F.inline(F.array(*levels)), "n_requests", "total_distance")
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            n_requests.alias("n_requests"),
            (n_requests * cells_per_degree * cells_per_degree).alias("density"),
            (F.sum("total_distance") / n_requests).alias("avg_distance"),
        )
    )


def rollup_by_region(points: DataFrame, index: SiteIndex) -> DataFrame:
    """Roll up requests, POIs and distances by city, province and country, with a grand total.

    A request with tied nearest POIs is counted once, but all of those POIs count towards ``n_pois``.
    """
    is_first = F.coalesce(F.col("tie") == 0, F.lit(True))
    distance = F.when(is_first, F.col("poi.distance"))
    per_poi = (
        index(points)
        .select(*REGION_COLUMNS, F.posexplode_outer("nearest").alias("tie", "poi"))
        .groupBy(*REGION_COLUMNS, "poi.poi_id")
        .agg(
            F.count_if(is_first).alias("n_requests"),
            F.count(distance).alias("n_labelled"),
            F.sum(distance).alias("total_distance"),
            F.max(distance).alias("max_distance"),
        )
    )
    regions = per_poi.rollup(*REGION_COLUMNS).agg(
        F.get(F.lit(list(REGION_LEVELS)), F.bit_count(F.grouping_id())).alias(
            "region_level"
        ),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_labelled").alias("n_labelled"),
        F.count_distinct("poi_id").alias("n_pois"),
        F.try_divide(F.sum("total_distance"), F.sum("n_labelled")).alias(
            "avg_distance"
        ),
        F.max("max_distance").alias("max_distance"),
    )
    return regions.select("region_level", *regions.drop("region_level").columns)


def city_key(city: str) -> Column:
    """Trim, lowercase and NFC-normalize a city name. Uses a UDF because Spark has no built-in for NFC."""

    @F.arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", name.lower())
            for name in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return normalize_names(trim_padding(city))


def top_pois_by_city(labelled: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` POIs by request count for each city, with their share of the city's requests."""
    city_columns = ["country", "city_key"]
    # Pre-aggregate so that the Python UDF processes only one row per spelling and POI.
    raw_counts = (
        filter_matched(labelled)
        .filter(~is_blank("city"))
        .groupBy("country", "city", "poi_id")
        .count()
    )
    counts = checkpoint(
        raw_counts.withColumn("city_key", city_key("city"))
        .groupBy(F.struct(*city_columns).alias("place"), "poi_id")
        .agg(F.sum("count").alias("n_requests"))
    )
    top_pois = top_n_per_group(
        counts, ["place"], [F.desc("n_requests"), "poi_id"], n, "poi_rank"
    )
    totals = counts.groupBy("place").agg(F.sum("n_requests").alias("total"))
    share = (F.col("n_requests") / F.col("total")).alias("request_share")
    return top_pois.join(totals, "place").select(
        "place.*", "poi_rank", "poi_id", "n_requests", share
    )


def compute_closure_impact(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the fallback POIs and average extra distance for each POI's requests if only that POI closed."""
    nearest = F.col("first")
    fallback = F.get("nearest", 1)
    reassignments = checkpoint(
        with_k_nearest(points, sites, 2)
        .withColumn("first", F.explode(F.slice("nearest", 1, 1)))
        .groupBy(
            nearest["poi_id"].alias("poi_id"),
            fallback["poi_id"].alias("fallback_poi_id"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(fallback["distance"] - nearest["distance"]).alias("extra"),
        )
    )
    totals = reassignments.groupBy("poi_id").agg(F.sum("n_requests").alias("total"))
    return lookup_join(reassignments, totals, ["poi_id"]).select(
        "poi_id",
        "fallback_poi_id",
        "n_requests",
        (F.col("n_requests") / F.col("total")).alias("request_share"),
        F.col("extra").alias("avg_extra_distance"),
    )
