"""Popularity scores that compare a POI's request density with that of all POIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.normal import normal_cdf
from waypost.operators.windows import with_rank
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import lookup_join


def _density_moment_aggregates() -> dict[str, Column]:
    has_variance = F.min("density") < F.max("density")
    return {
        "mean_density": F.avg("density"),
        "stddev_density": F.when(has_variance, F.stddev_samp("density")),
    }


def compute_density_moments(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean and sample standard deviation of the densities.

    The standard deviation is null unless at least two densities differ.
    """
    return stats.groupBy(*by).agg(
        *(value.alias(name) for name, value in _density_moment_aggregates().items())
    )


def attach_density_moments(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of ``compute_density_moments`` to each POI, computed globally or per ``by`` group."""
    if by:
        stats = checkpoint(stats)
        return lookup_join(stats, compute_density_moments(stats, by), by, "left")
    stats, moments = checkpoint_and_aggregate(stats, **_density_moment_aggregates())
    return stats.withColumns(
        {name: F.lit(value).cast("double") for name, value in moments.items()}
    )


def with_z_scores(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each density's ``z_score``, and its standard normal CDF value as ``probability``."""
    z_score = F.try_divide(F.col("density") - F.col("mean_density"), "stddev_density")
    scored = attach_density_moments(stats, by).withColumn("z_score", z_score)
    return scored.withColumn("probability", normal_cdf(F.col("z_score")))


def with_signed_popularity(stats: DataFrame) -> DataFrame:
    """Add ``popularity`` from -5 to 5, whose sign indicates whether the density is below or above the mean.

    The score is not monotonic: it approaches -5 just below the mean and 0 far below it. To
    rank POIs, use ``with_scaled_popularity``.
    """
    probability = F.col("probability")
    score = F.when(F.col("z_score") < 0, -10 * probability).otherwise(
        10 * (probability - 0.5)
    )
    return with_z_scores(stats).withColumn("popularity", F.round(score, 2))


def with_scaled_popularity(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``popularity`` that increases with density from -10 to 10, and is 0 at the mean."""
    return with_z_scores(stats, by).withColumn(
        "popularity", F.round(20 * (F.col("probability") - 0.5), 2)
    )


def with_density_rank(stats: DataFrame) -> DataFrame:
    """Add ``density_rank``: 1 plus the number of denser POIs, or null if the density is null."""
    ranked = with_rank(stats, [], [F.desc("density")], "density_rank")
    return ranked.withColumn(
        "density_rank", F.when(F.col("density").isNotNull(), F.col("density_rank"))
    )
