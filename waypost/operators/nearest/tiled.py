"""Nearest-neighbour join for any number of sites, with both sides spatially partitioned.

A k-d tree over a bounded sample of the sites partitions space into tiles with equal site counts. A second sample, the
landmarks, gives an upper bound on each point's match distance. Nearly all points have no other tile within that bound
and need only one shuffle. The rest are searched in every tile within it, so the result is exact for any sample.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.nearest.broadcast_tree import MATCHES_TYPE
from waypost.operators.nearest.kdtree import (
    KdTree,
    Search,
    to_numpy_arrays,
    group_values_by_point,
)
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import Lookup, lookup_join

SITES_PER_TILE = 100_000
POSITIONS_PER_GROUP = 500_000
_SAMPLED_PER_TILE = 64
_SITES_PER_LANDMARK = 32
_MAX_SAMPLE_SIZE = 1 << 20
_GROUP_KEY = ("_tile", "_group")


def build_tiled_index(
    site_lookup: Lookup, search: Search
) -> Callable[[DataFrame], DataFrame]:
    """Assign the sites to tiles and return a function that joins points to their nearest sites."""
    n_tiles = math.ceil(site_lookup.n_rows / SITES_PER_TILE)
    n_sampled = n_tiles * _SAMPLED_PER_TILE
    sample = _sample_sites(site_lookup, n_sampled, search)
    tile_tree = KdTree(sample, search, leaf_size=math.ceil(len(sample[0]) / n_tiles))
    landmark_tree = KdTree(
        _sample_sites(
            site_lookup,
            max(n_sampled, site_lookup.n_rows // _SITES_PER_LANDMARK),
            search,
        ),
        search,
    )
    sites = checkpoint(
        site_lookup.table.withColumn(
            "_tile", _home_tile(tile_tree, search.site_columns)
        )
    )
    _expand_tile_bounds(tile_tree, sites, search)
    keys = search.point_columns

    def with_nearest(points: DataFrame) -> DataFrame:
        tiled_points = points.select(
            F.struct("*").alias("_point"),
            _candidate_tiles(tile_tree, landmark_tree).alias("_reach"),
        )
        is_at_border = F.size("_tiles") > 0
        tiled_points, metrics = checkpoint_and_aggregate(
            tiled_points.select("_point", "_reach.*"),
            n_at_border=F.count_if(is_at_border),
        )
        interior_matches = _search_tiles(
            tiled_points.filter(~is_at_border), sites, search
        )
        if not metrics["n_at_border"]:
            return interior_matches
        border_points = tiled_points.filter(is_at_border).withColumns(
            {key: F.col("_point")[key] for key in keys}
        )
        probes = border_points.select(
            F.struct(*keys), F.explode(F.array_append("_tiles", F.col("_tile")))
        )
        tile_matches = _search_tiles(
            checkpoint(probes.toDF("_point", "_tile").distinct()), sites, search
        )
        border_matches = lookup_join(
            border_points.select(*keys, "_point"),
            _merge_tile_results(tile_matches, search),
            keys,
        )
        return interior_matches.union(border_matches.select("_point.*", "nearest"))

    return with_nearest


def _sample_sites(sites: Lookup, sample_size: int, search: Search) -> list[np.ndarray]:
    sample_size = min(sample_size, _MAX_SAMPLE_SIZE)
    sample = sites.table.select(*search.site_columns).sample(
        min(1.0, sample_size / sites.n_rows), seed=0
    )
    return to_numpy_arrays(sample.limit(2 * sample_size).toArrow().columns)


def _candidate_tiles(tile_tree: KdTree, landmark_tree: KdTree) -> Column:
    """Return a point's own ``_tile`` and the other ``_tiles`` that are no farther away than its nearest landmarks."""

    @F.arrow_udf("struct<_tile: bigint, _tiles: array<bigint>>")
    def find_candidate_tiles(*columns: pa.Array) -> pa.Array:
        points = to_numpy_arrays(columns)
        home_tiles = tile_tree.leaf_of(points)
        # Prefilter with a loose radius so that most points skip the nearest-landmark search.
        rows, tiles = tile_tree.leaves_within(points, landmark_tree.home_radius(points))
        candidate_rows = np.unique(rows[tiles != home_tiles[rows]])
        points = [column[candidate_rows] for column in points]
        rows, _, distances = landmark_tree.nearest(points)
        rows, tiles = tile_tree.leaves_within(
            points, landmark_tree.radius_of(rows, distances, len(candidate_rows))
        )
        is_other_tile = tiles != home_tiles[candidate_rows[rows]]
        other_tiles = group_values_by_point(
            candidate_rows[rows[is_other_tile]],
            pa.array(tiles[is_other_tile]),
            len(home_tiles),
        )
        return pa.StructArray.from_arrays(
            [pa.array(home_tiles), other_tiles], ["_tile", "_tiles"]
        )

    return find_candidate_tiles(*tile_tree.search.point_columns)


def _home_tile(tile_tree: KdTree, column_names: list[str]) -> Column:
    @F.arrow_udf("bigint")
    def home_tile(*columns: pa.Array) -> pa.Array:
        return pa.array(tile_tree.leaf_of(to_numpy_arrays(columns)))

    return home_tile(*column_names)


def _expand_tile_bounds(tile_tree: KdTree, sites: DataFrame, search: Search) -> None:
    """Expand each tile's bounding box to cover all its sites, not just the sample. Collects one row per tile."""
    columns = search.site_columns
    boxes = (
        sites.groupBy("_tile").agg(*map(F.min, columns), *map(F.max, columns)).toArrow()
    )
    tile_ids, *actual_bounds = to_numpy_arrays(boxes.columns)
    bounds = [
        heap[tile_tree.n_leaves :].copy()
        for heap in (*tile_tree.lows, *tile_tree.highs)
    ]
    for bound, values in zip(bounds, actual_bounds):
        bound[tile_ids] = values
    tile_tree.fit_boxes(bounds[: len(columns)], bounds[len(columns) :])


def _search_tiles(probes: DataFrame, sites: DataFrame, search: Search) -> DataFrame:
    """Return the fields of each probe's ``_point`` with the ``nearest`` sites in its ``_tile``.

    Hot tiles are salted: their sites are replicated so that the probes can be split, even if they all share one
    position. The salt is derived from the row id, so ``probes`` must come from a checkpointed DataFrame to keep
    it deterministic across task retries.
    """
    schema = (
        f"{probes.select('_point').schema.toNullable().toDDL()}, nearest {MATCHES_TYPE}"
    )
    salt_counts = Lookup(
        probes.groupBy("_tile").agg(
            F.ceil(F.count("*") / POSITIONS_PER_GROUP).alias("_n_groups")
        )
    )
    probes = probes.withColumn("_lot", F.xxhash64(F.monotonically_increasing_id()))
    probes = salt_counts.join_to(probes, ["_tile"]).withColumn(
        "_group", F.pmod("_lot", "_n_groups")
    )
    sites = salt_counts.join_to(sites, ["_tile"]).withColumn(
        "_group", F.explode(F.sequence(F.lit(0), F.col("_n_groups") - 1))
    )

    def search_tile(tile_probes: pa.Table, tile_sites: pa.Table) -> pa.Table:
        fields = tile_probes.flatten()
        points = to_numpy_arrays(
            fields[f"_point.{name}"] for name in search.point_columns
        )
        n_points = len(tile_probes)
        rows = np.empty(0, int)
        site_indices = np.empty(0, int)
        distances = np.empty(0)
        if n_points and tile_sites.num_rows:
            tree = KdTree(
                to_numpy_arrays(tile_sites.select(search.site_columns).columns), search
            )
            rows, site_indices, distances = tree.nearest(points)
        matches = pa.record_batch(
            {
                "distance": distances,
                "poi_id": tile_sites["poi_id"].combine_chunks().take(site_indices),
            }
        )
        nearest = group_values_by_point(rows, matches.to_struct_array(), n_points)
        return tile_probes.select(["_point"]).append_column("nearest", nearest)

    grouped_probes = probes.select(*_GROUP_KEY, "_point").groupBy(*_GROUP_KEY)
    grouped_sites = sites.select(*_GROUP_KEY, "poi_id", *search.site_columns).groupBy(
        *_GROUP_KEY
    )
    matched = grouped_probes.cogroup(grouped_sites).applyInArrow(search_tile, schema)
    return matched.select("_point.*", F.sort_array("nearest").alias("nearest"))


def _merge_tile_results(tile_matches: DataFrame, search: Search) -> DataFrame:
    """Return one row per position with the nearest matches across its few candidate tiles."""
    sorted_matches = F.sort_array(F.flatten(F.collect_list("nearest")))
    tile_matches = tile_matches.groupBy(*search.point_columns).agg(
        sorted_matches.alias("nearest")
    )
    radius = (
        F.coalesce(F.get("nearest", search.count - 1)["distance"], F.lit(math.inf))
        + search.slack
    )
    return tile_matches.withColumn(
        "nearest", F.filter("nearest", lambda match: match["distance"] <= radius)
    )
