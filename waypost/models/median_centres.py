"""Geometric median of each POI's requests, with a guaranteed error bound.

Iterating over the requests would take dozens of passes. Instead they are aggregated into a polar
grid, whose cell count is independent of the request count, and the weighted median of the cell
centroids is solved in one task per POI. Distance is convex, so that optimum is a lower bound on the
true one. A second pass computes the true mean distance; any POI whose optimality gap exceeds the
tolerance is solved again on a finer grid centred on the current estimate.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import (
    POSITION_COLUMNS,
    has_valid_coordinates,
    planar_distance,
)
from waypost.operators.labelling import filter_matched
from waypost.operators.reshape import union_all
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.shipping import register_pickle_by_value
from waypost.runtime.skew import lookup_join

register_pickle_by_value(__name__)

RELATIVE_ERROR = 0.0009
ABSOLUTE_ERROR = 5e-7
_SOLUTION_SCHEMA = "poi_id STRING, centre STRUCT<latitude: DOUBLE, longitude: DOUBLE>, lower_bound DOUBLE"


def median_centres(labelled: DataFrame) -> DataFrame:
    """Return each POI's geometric median, with the mean request distance to the POI and to the median.

    Requests with invalid coordinates are ignored.
    """
    points = checkpoint(
        filter_matched(labelled)
        .filter(has_valid_coordinates())
        .select("poi_id", *POSITION_COLUMNS, "distance")
    )
    closest_position = F.struct(
        *(F.min_by(axis, "distance").alias(axis) for axis in POSITION_COLUMNS)
    )
    centres = points.groupBy("poi_id").agg(closest_position.alias("centre"))
    converged_dfs = []
    has_converged = (
        F.col("best_avg_distance")
        <= F.col("lower_bound") * (1 + RELATIVE_ERROR) + ABSOLUTE_ERROR
    )
    for attempt in count(1):
        cells = _aggregate_polar_cells(
            lookup_join(points, centres, ["poi_id"]), cells_per_radian=24 * attempt
        )
        solutions, metrics = checkpoint_and_aggregate(
            lookup_join(
                points,
                cells.groupBy("poi_id").applyInArrow(
                    _solve_geometric_median, _SOLUTION_SCHEMA
                ),
                ["poi_id"],
            )
            .groupBy("poi_id", "centre", "lower_bound")
            .agg(
                F.count("*").alias("n_requests"),
                F.avg("distance").alias("avg_distance"),
                F.avg(planar_distance(F.col("centre"))).alias("best_avg_distance"),
            ),
            n_unproven=F.count_if(~has_converged),
        )
        converged_dfs.append(solutions.filter(has_converged))
        if not metrics["n_unproven"]:
            break
        centres = solutions.filter(~has_converged).select("poi_id", "centre")
    return union_all(converged_dfs).select(
        "poi_id", "n_requests", "avg_distance", "centre.*", "best_avg_distance"
    )


def _aggregate_polar_cells(points: DataFrame, cells_per_radian: int) -> DataFrame:
    """Return the weight and centroid of each log-polar cell. Cells are nearly square and grow with the radius."""
    radius = F.greatest(planar_distance(F.col("centre")), F.lit(ABSOLUTE_ERROR / 4))
    angle = F.atan2(*(F.col(axis) - F.col("centre")[axis] for axis in POSITION_COLUMNS))
    by_cell = points.groupBy(
        "poi_id",
        F.floor(F.log(radius) * cells_per_radian),
        F.floor(angle * cells_per_radian),
    )
    centroids = by_cell.agg(
        F.count("*").alias("weight"),
        *(F.avg(axis).alias(axis) for axis in POSITION_COLUMNS)
    )
    return centroids.select("poi_id", "weight", *POSITION_COLUMNS)


def _solve_geometric_median(cells: pa.Table) -> pa.Table:
    """Find the weighted geometric median by the ellipsoid method, which also handles an optimum at a data point."""
    points = np.column_stack([cells[axis] for axis in POSITION_COLUMNS])
    weights = np.asarray(cells["weight"]) / np.sum(cells["weight"])
    centre = weights @ points
    axes = np.eye(2) * np.hypot(*(points - centre).T).max()
    best_centre = centre
    upper_bound = math.inf
    lower_bound = 0.0
    while (
        upper_bound - lower_bound
        > lower_bound * RELATIVE_ERROR / 100 + ABSOLUTE_ERROR / 100
    ):
        distances = np.hypot(*(centre - points).T)
        gradient = axes.T @ (
            (weights / np.where(distances > 0, distances, np.inf)) @ (centre - points)
        )
        mean_distance = weights @ distances
        gradient_norm = np.hypot(*gradient)
        best_centre, upper_bound = (
            (centre, mean_distance)
            if mean_distance < upper_bound
            else (best_centre, upper_bound)
        )
        lower_bound = max(lower_bound, mean_distance - gradient_norm)
        if gradient_norm:
            step = axes @ gradient / gradient_norm
            centre = centre - step / 3
            axes = (
                2
                / math.sqrt(3)
                * (
                    axes
                    + (1 / math.sqrt(3) - 1) * np.outer(step, gradient / gradient_norm)
                )
            )
    return pa.table(
        {
            "poi_id": cells["poi_id"][:1],
            "centre": [dict(zip(POSITION_COLUMNS, best_centre))],
            "lower_bound": [lower_bound],
        }
    )
