"""Distance statistics and request density per POI.

Statistics are stored as *moments* (count, min, max, mean and sum of squared deviations), which can be
merged across days or micro-batches without rescanning the requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import circle_density

POI_KEY = ("poi_id",)
MOMENT_COLUMNS = ("n_requests", "least_distance", "radius", "avg_distance", "scatter")
STATISTIC_COLUMNS = (
    "n_requests",
    "radius",
    "avg_distance",
    "stddev_distance",
    "density",
)


def moment_aggregates(distance: Column) -> list[Column]:
    """Return the aggregate expressions for ``MOMENT_COLUMNS`` over the non-null values of ``distance``."""
    count = F.count(distance)
    values = (
        count,
        F.min(distance),
        F.max(distance),
        F.avg(distance),
        F.var_pop(distance) * count,
    )
    return [value.alias(name) for name, value in zip(MOMENT_COLUMNS, values)]


def compute_distance_moments(
    labelled: DataFrame, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Compute the ``MOMENT_COLUMNS`` of each group's distances."""
    return labelled.groupBy(*by).agg(*moment_aggregates(F.col("distance")))


def merge_moment_array(partials: Column) -> list[Column]:
    """Merge a small array of partial moments into one set of ``MOMENT_COLUMNS``."""
    count = F.aggregate(
        partials, F.lit(0).cast("bigint"), lambda acc, x: acc + x["n_requests"]
    )
    mean = (
        F.aggregate(
            partials,
            F.lit(0.0),
            lambda acc, x: acc + x["n_requests"] * x["avg_distance"],
        )
        / count
    )
    sum_squared_deviations = F.aggregate(
        partials,
        F.lit(0.0),
        lambda acc, x: acc
        + x["scatter"]
        + x["n_requests"] * (x["avg_distance"] - mean) ** 2,
    )
    values = (
        count,
        F.array_min(partials["least_distance"]),
        F.array_max(partials["radius"]),
        mean,
        sum_squared_deviations,
    )
    return [value.alias(name) for name, value in zip(MOMENT_COLUMNS, values)]


def merge_moment_tables(
    left: DataFrame, right: DataFrame, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Merge two tables that each have at most one row of moments per group."""
    partials = (
        left.unionByName(right)
        .groupBy(*by)
        .agg(F.collect_list(F.struct(*MOMENT_COLUMNS)).alias("parts"))
    )
    return partials.select(*by, *merge_moment_array(F.col("parts")))


def with_statistics(moments: DataFrame) -> DataFrame:
    """Derive the remaining ``STATISTIC_COLUMNS`` from the moments: sample standard deviation and density.

    The mean is clamped to the range of the distances to guard against floating-point error. Equal
    distances give exactly that value as the mean, and a standard deviation of exactly 0. The standard
    deviation is null for a single request, and the density is null for a zero-area circle.
    """
    count = F.col("n_requests")
    radius = F.col("radius")
    all_equal = F.col("least_distance") == radius
    stddev = F.when(all_equal, 0.0).otherwise(
        F.sqrt(F.try_divide("scatter", count - 1))
    )
    return moments.withColumns(
        {
            "avg_distance": F.least(
                F.greatest("avg_distance", "least_distance"), radius
            ),
            "stddev_distance": F.when(count > 1, stddev),
            "density": circle_density(count, radius),
        }
    )


def compute_distance_stats(
    labelled: DataFrame, by: Sequence[str] = POI_KEY
) -> DataFrame:
    """Compute distance statistics per POI. Requests without a POI form one group with a count of 0."""
    return with_statistics(compute_distance_moments(labelled, by)).select(
        *by, *STATISTIC_COLUMNS
    )
