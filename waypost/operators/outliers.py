"""Detection and removal of distance outliers, which would otherwise inflate a POI's radius."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.labelling import filter_matched
from waypost.operators.quantiles import compute_order_statistics
from waypost.operators.stats import (
    POI_KEY,
    STATISTIC_COLUMNS,
    compute_distance_stats,
    moment_aggregates,
    with_statistics,
)
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

DEFAULT_SIGMAS = 3.0
QUARTILES = {"q1_distance": 0.25, "median_distance": 0.5, "q3_distance": 0.75}


def compute_outlier_thresholds(
    stats: DataFrame, sigmas: float = DEFAULT_SIGMAS, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Compute each POI's ``threshold``: its mean distance plus ``sigmas`` standard deviations.

    A POI's only request is never an outlier.
    """
    threshold = F.col("avg_distance") + sigmas * F.coalesce(
        "stddev_distance", F.lit(0.0)
    )
    return filter_matched(stats).select(
        *by, "avg_distance", "stddev_distance", threshold.alias("threshold")
    )


def attach_thresholds(
    labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Join the rows that have a POI to that POI's columns from ``compute_outlier_thresholds``.

    The rows are read twice and are therefore checkpointed, so pass only the columns that you need.
    """
    matched = checkpoint(filter_matched(labelled))
    return lookup_join(
        matched,
        compute_outlier_thresholds(compute_distance_stats(matched, by), sigmas, by),
        by,
    )


def drop_outliers(labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Return the rows at or below their POI's threshold, with a ``threshold`` column added."""
    inliers = attach_thresholds(labelled, sigmas).filter(
        F.col("distance") <= F.col("threshold")
    )
    return inliers.select(*labelled.columns, "threshold")


def find_outliers(labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Return the rows above their POI's threshold, with that ``threshold`` and their z-score as ``sigmas``."""
    outliers = attach_thresholds(labelled, sigmas).filter(
        F.col("distance") > F.col("threshold")
    )
    z_score = F.try_divide(F.col("distance") - F.col("avg_distance"), "stddev_distance")
    return outliers.select(*labelled.columns, "threshold", z_score.alias("sigmas"))


def stats_within_threshold(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows above each group's ``threshold`` as ``n_removed``, and compute statistics over the rest."""
    is_inlier = F.col("distance") <= F.col("threshold")
    inlier_aggregates = moment_aggregates(F.when(is_inlier, F.col("distance")))
    moments = df.groupBy(*by, "threshold").agg(
        F.count_if(~is_inlier).alias("n_removed"), *inlier_aggregates
    )
    return with_statistics(moments).select(
        *by, "threshold", "n_removed", *STATISTIC_COLUMNS
    )


def trimmed_stats(
    labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Compute statistics per POI after a single pass of outlier removal."""
    return stats_within_threshold(
        attach_thresholds(labelled.select(*by, "distance"), sigmas, by), by
    )


def compute_iqr_trimmed_stats(
    labelled: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles per POI, and statistics over distances up to ``Q3 + iqr_multiplier * IQR``.

    Unlike a threshold based on mean and standard deviation, this fence is robust to extreme outliers.
    """
    distances = checkpoint(filter_matched(labelled).select("poi_id", "distance"))
    quartiles = compute_order_statistics(
        distances, {name: lambda n, q=q: F.ceil(n * q) for name, q in QUARTILES.items()}
    )
    upper_fence = F.col("q3_distance") + iqr_multiplier * (
        F.col("q3_distance") - F.col("q1_distance")
    )
    with_thresholds = lookup_join(
        distances, quartiles.withColumn("threshold", upper_fence), POI_KEY
    )
    return stats_within_threshold(with_thresholds, [*POI_KEY, *QUARTILES])
