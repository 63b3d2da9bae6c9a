"""Jointly optimise POI positions with k-means over the requests, initialised from the current POIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from waypost.operators.labelling import label_nearest
from waypost.operators.nearest import index_sites
from waypost.runtime.checkpoints import checkpoint, release_checkpoints


def aggregate_weighted_positions(points: DataFrame) -> DataFrame:
    """Return the distinct valid positions with their point count as ``weight``, checkpointed for reuse across passes."""
    return checkpoint(
        points.filter(has_valid_coordinates())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )


def recentre_sites(
    points: DataFrame, sites: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each site after ``iterations`` of Lloyd's algorithm, with the ``n_requests`` assigned in the last one.

    Ties are broken by smallest id. A site with no requests keeps its position and remains a candidate.
    """
    positions = aggregate_weighted_positions(points)
    weighted_means = {
        axis: F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
        for axis in POSITION_COLUMNS
    }
    centres = sites.select(
        "poi_id", *POSITION_COLUMNS, F.lit(0).cast("bigint").alias("n_requests")
    )
    for _ in range(iterations):
        clusters = label_nearest(positions, index_sites(centres)).groupBy("poi_id")
        new_centres = clusters.agg(
            F.sum("weight").alias("size"),
            *(mean.alias(f"new_{axis}") for axis, mean in weighted_means.items()),
        )
        previous_centres = centres
        centres = checkpoint(
            centres.join(new_centres, "poi_id", "left").select(
                "poi_id",
                *(
                    F.coalesce(f"new_{axis}", axis).alias(axis)
                    for axis in POSITION_COLUMNS
                ),
                F.coalesce("size", F.lit(0)).alias("n_requests"),
            )
        )
        release_checkpoints(previous_centres)
    release_checkpoints(positions)
    return centres
