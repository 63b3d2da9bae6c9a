"""Shuffle-free nearest-site join for up to several hundred thousand sites. Only coordinates are sent to Python."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.nearest.kdtree import (
    KdTree,
    Search,
    to_numpy_arrays,
    group_values_by_point,
)

MATCHES_TYPE = "array<struct<distance: double, poi_id: string>>"


def build_broadcast_tree_index(
    sites: pa.Table, search: Search
) -> Callable[[DataFrame], DataFrame]:
    """Build the k-d tree once on the driver. Spark broadcasts it as part of the search UDF's closure."""
    tree = KdTree(to_numpy_arrays(sites.select(search.site_columns).columns), search)
    poi_ids = sites["poi_id"].combine_chunks()

    @F.arrow_udf(MATCHES_TYPE)
    def nearest_sites(*columns: pa.Array) -> pa.Array:
        point_idx, site_idx, distances = tree.nearest(to_numpy_arrays(columns))
        matches = pa.StructArray.from_arrays(
            [distances, poi_ids.take(site_idx)], ["distance", "poi_id"]
        )
        return group_values_by_point(point_idx, matches, len(columns[0]))

    return lambda points: points.withColumn(
        "nearest", F.sort_array(nearest_sites(*search.point_columns))
    )
