"""Select the nearest-site join strategy based on the measured size of the site table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.nearest.broadcast_tree import (
    MATCHES_TYPE,
    build_broadcast_tree_index,
)
from waypost.operators.nearest.kdtree import Search
from waypost.operators.nearest.short_list import build_short_list_index
from waypost.operators.nearest.tiled import build_tiled_index
from waypost.runtime.skew import BROADCAST_BYTES, Lookup

SHORT_LIST_SITES = 500
BROADCAST_SITES = 500_000

SiteIndex = Callable[[DataFrame], DataFrame]


def index_sites(sites: DataFrame, search: Search = Search()) -> SiteIndex:
    """Build a reusable index over ``sites``, which must have non-null ``poi_id`` and search columns.

    The result is a transformation that adds the column ``nearest`` to a DataFrame of points: an
    array of ``(distance, poi_id)`` in ascending order, which is null or empty if nothing matches.
    Latitudes and longitudes must be below 1000 in magnitude, as ``parse_coordinate`` ensures.
    """
    sites = sites.select("poi_id", *search.site_columns)
    short_list_limit = min(SHORT_LIST_SITES, BROADCAST_SITES)
    local_sites = sites.limit(short_list_limit + 1).toArrow()
    if local_sites.num_rows == 0:
        return lambda points: points.withColumn(
            "nearest", F.lit(None).cast(MATCHES_TYPE)
        )
    if local_sites.num_rows > short_list_limit or local_sites.nbytes > BROADCAST_BYTES:
        site_lookup = Lookup(sites)
        if site_lookup.n_rows > BROADCAST_SITES or not site_lookup.is_small:
            return build_tiled_index(site_lookup, search)
        local_sites = site_lookup.table.toArrow()
    local_sites = local_sites.sort_by(
        [(name, "ascending") for name in local_sites.column_names]
    )
    if local_sites.num_rows <= short_list_limit and search == Search():
        return build_short_list_index(sites.sparkSession, local_sites)
    return build_broadcast_tree_index(local_sites, search)
