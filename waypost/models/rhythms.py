"""Cluster POIs by the hour-of-day distribution of their requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.operators.traffic import with_date_and_hour
from waypost.runtime.checkpoints import checkpoint

HOURS = range(24)


@dataclass(frozen=True)
class HourlyProfileClusters:
    """``members`` has one row per POI; ``centres`` has each cluster's size and mean ``profile``."""

    members: DataFrame
    centres: DataFrame


@dataclass(frozen=True)
class _KMeansState:
    """Profiles with their assigned ``cluster``, and each cluster's mean profile.

    ``spread`` is the within-cluster sum of squared distances to those means. ``cost`` is the sum of
    squared distances to the centres used for the assignment.
    """

    assigned: DataFrame
    centres: dict[int, list[float]]
    spread: float
    cost: float


def compute_hourly_profiles(labelled: DataFrame) -> DataFrame:
    """Return each POI's ``n_requests`` and ``profile``, its share of requests in each hour of the day."""
    shares = F.array(
        *(F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS)
    )
    by_poi = (
        with_date_and_hour(labelled).withColumn("hour", F.hour("ts")).groupBy("poi_id")
    )
    return by_poi.agg(F.count("*").alias("n_requests"), shares.alias("profile"))


def _squared_distance(centre: Column) -> Column:
    diffs = F.zip_with("profile", centre, lambda share, mean: share - mean)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _peak_hour_block(block_hours: int) -> Column:
    """Return the 1-based index of the block of hours with the most requests, taking the earliest on ties."""
    shares = (
        sum(F.col("profile")[hour] for hour in HOURS[start:][:block_hours])
        for start in HOURS[::block_hours]
    )
    counts = F.array(*(F.rint(share * F.col("n_requests")) for share in shares))
    return F.array_position(counts, F.array_max(counts)).cast("int")


def cluster_hourly_profiles(
    labelled: DataFrame, block_hours: int = 4, tolerance: float = 0.005
) -> HourlyProfileClusters:
    """Run k-means on hourly profiles, initialised by grouping POIs by their peak block of hours.

    Every iteration improves on that grouping. Stops once reassigning all POIs to their nearest centres
    would reduce the total squared distance by less than the relative ``tolerance``.
    """
    profiles = checkpoint(compute_hourly_profiles(labelled))
    state = _summarise_clusters(
        profiles.withColumns(
            {"cluster": _peak_hour_block(block_hours), "cost": F.lit(0.0)}
        )
    )
    while state.centres:
        next_state = _summarise_clusters(
            _assign_clusters(profiles, list(state.centres.values()))
        )
        if (
            state.spread <= next_state.cost * (1 + tolerance)
            or next_state.spread >= state.spread
        ):
            break
        state = next_state

    # Some clusters may have become empty, so renumber the remaining ones.
    cluster_no = F.array_position(
        F.lit(list(state.centres)).cast("array<int>"), F.col("cluster")
    ).cast("int")
    centre = F.element_at(
        _centres_literal(list(state.centres.values())), F.col("cluster_no")
    )
    renumbered = state.assigned.withColumn("cluster_no", cluster_no).withColumn(
        "centre", centre
    )
    squared_distance = _squared_distance(F.col("centre")).alias("squared_distance")
    return HourlyProfileClusters(
        members=renumbered.select(
            "poi_id", "n_requests", "cluster_no", squared_distance
        ),
        centres=renumbered.groupBy("cluster_no", F.col("centre").alias("profile")).agg(
            F.count("*").alias("n_pois")
        ),
    )


def _centres_literal(centres: list[list[float]]) -> Column:
    """Encode the centres as a single JSON literal, which is much faster to build than an array of many literals."""
    return F.from_json(F.lit(str(centres)), "array<array<double>>")


def _assign_clusters(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the 1-based index of the nearest centre as ``cluster``, and the squared distance to it as ``cost``."""
    with_distances = profiles.withColumn(
        "distances", F.transform(_centres_literal(centres), _squared_distance)
    )
    cost = F.array_min("distances")
    return with_distances.withColumns(
        {"cluster": F.array_position("distances", cost).cast("int"), "cost": cost}
    )


def _summarise_clusters(assigned: DataFrame) -> _KMeansState:
    """Compute the cluster statistics in one pass, collecting only one row per cluster and hour to the driver."""
    shares = assigned.select(
        "cluster", "cost", F.posexplode("profile").alias("hour", "share")
    )
    summary = shares.groupBy("cluster", "hour").agg(
        F.avg("share").alias("mean"),
        (F.var_pop("share") * F.count("*")).alias("spread"),
        F.sum("cost").alias("cost"),
    )
    rows = sorted(summary.collect())
    centres: dict[int, list[float]] = {}
    for row in rows:
        centres.setdefault(row.cluster, []).append(row.mean)
    cost = sum(row.cost for row in rows if row.hour == 0)
    return _KMeansState(assigned, centres, sum(row.spread for row in rows), cost)
