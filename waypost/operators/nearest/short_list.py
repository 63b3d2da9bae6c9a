"""Shuffle-free nearest-site join for up to a few hundred sites. Points are processed entirely in the JVM."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.geo import COORDINATE_LIMIT, POSITION_COLUMNS, planar_distance
from waypost.operators.nearest.kdtree import to_numpy_arrays, group_values_by_point

# Grid strips per axis, split at quantiles so that site counts are equal. This gives about four candidates per cell.
_STRIPS_PER_AXIS = 32
# Number of candidates per cell whose distance expressions are unrolled for code generation.
_UNROLLED_CANDIDATES = 6


def build_short_list_index(
    spark: SparkSession, sites: pa.Table
) -> Callable[[DataFrame], DataFrame]:
    """Partition the valid coordinate range into a fixed grid and precompute each cell's candidate nearest sites.

    ``sites`` must be sorted by ``poi_id``, which determines the order of tied matches.
    """
    site_coords = to_numpy_arrays(sites.select(POSITION_COLUMNS).columns)
    boundaries = [
        np.r_[
            -COORDINATE_LIMIT,
            np.unique(np.quantile(axis, np.linspace(0, 1, _STRIPS_PER_AXIS - 1))),
            COORDINATE_LIMIT,
        ]
        for axis in site_coords
    ]
    strip_idx = np.indices([len(axis) - 1 for axis in boundaries], np.int32).reshape(
        2, -1
    )
    cell_idx, site_idx = np.nonzero(_candidate_mask(site_coords, boundaries, strip_idx))
    candidates = group_values_by_point(
        cell_idx,
        sites.take(site_idx).to_struct_array().combine_chunks(),
        strip_idx.shape[1],
    )
    cells = spark.createDataFrame(
        pa.table(
            {"_row": strip_idx[0], "_column": strip_idx[1], "_candidates": candidates}
        )
    )
    cell_keys = {
        name: F.expr(_strip_index_sql(axis, splits[1:-1].tolist()))
        for name, axis, splits in zip(("_row", "_column"), POSITION_COLUMNS, boundaries)
    }
    distances, nearest = _get_distance_expressions(spark)

    def with_nearest(points: DataFrame) -> DataFrame:
        return (
            points.withColumns(cell_keys)
            .join(F.broadcast(cells), list(cell_keys), "left")
            .withColumn("_distances", distances)
            .withColumn("nearest", nearest)
            .drop("_distances", *cells.columns)
        )

    return with_nearest


@lru_cache(maxsize=1)
def _get_distance_expressions(session: SparkSession) -> tuple[Column, Column]:
    """Return the ``_distances`` and ``nearest`` expressions.

    They are slow to build and independent of the sites, so they are cached per session.
    """
    return (
        F.array(
            *(
                planar_distance(F.get("_candidates", i))
                for i in range(_UNROLLED_CANDIDATES)
            )
        ),
        _nearest_candidates(),
    )


def _nearest_candidates() -> Column:
    """Select the nearest of ``_candidates``, given the precomputed ``_distances`` to the first few.

    Spark interprets higher-order array functions, so they are used only for ties and cells with many candidates.
    The common case, a single nearest site among few candidates, uses code generation.
    """

    def to_match(site: Column) -> Column:
        return F.struct(
            planar_distance(site).alias("distance"), site["poi_id"].alias("poi_id")
        )

    min_distance = F.array_min("_distances")
    nearest_site = F.element_at(
        "_candidates", F.array_position("_distances", min_distance).cast("int")
    )
    use_fast_path = (F.size("_candidates") <= _UNROLLED_CANDIDATES) & (
        F.size(F.array_remove("_distances", min_distance)) == _UNROLLED_CANDIDATES - 1
    )
    all_nearest = F.aggregate(
        "_candidates",
        min_distance,
        lambda acc, site: F.least(acc, planar_distance(site)),
        lambda acc: F.transform(
            F.filter("_candidates", lambda site: planar_distance(site) == acc), to_match
        ),
    )
    return F.when(use_fast_path, F.array(to_match(nearest_site))).when(
        min_distance.isNotNull(), all_nearest
    )


def _candidate_mask(
    site_coords: list[np.ndarray], boundaries: list[np.ndarray], strip_idx: np.ndarray
) -> np.ndarray:
    """Return a (cell, site) mask, False where a reference site is closer at all four corners and thus cell-wide."""
    corner_sq_distances = np.array(
        [
            (boundaries[0][strip_idx[0] + row_offset, None] - site_coords[0]) ** 2
            + (boundaries[1][strip_idx[1] + col_offset, None] - site_coords[1]) ** 2
            for row_offset in (0, 1)
            for col_offset in (0, 1)
        ]
    )
    # The tolerance keeps every site whose computed distance could tie in floating point.
    tolerance = corner_sq_distances.max(axis=0) * 1e-12 + np.finfo(float).tiny
    cell_idx = np.arange(strip_idx.shape[1])
    dominated = np.zeros(tolerance.shape, bool)
    for reference_site in (
        *corner_sq_distances.argmin(axis=2),
        corner_sq_distances.sum(axis=0).argmin(axis=1),
    ):
        dominated |= (
            corner_sq_distances - corner_sq_distances[:, cell_idx, reference_site, None]
        ).min(axis=0) > tolerance
    return ~dominated


def _strip_index_sql(axis: str, splits: list[float], offset: int = 0) -> str:
    """Build a binary search SQL expression that counts the ascending ``splits`` at or below ``axis``."""
    if not splits:
        return str(offset)
    middle = len(splits) // 2
    below = _strip_index_sql(axis, splits[:middle], offset)
    above = _strip_index_sql(axis, splits[middle + 1 :], offset + middle + 1)
    return f"IF({axis} < {splits[middle]!r}D, {below}, {above})"
