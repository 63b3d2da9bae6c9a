"""Iterative outlier removal until convergence (sigma clipping).

Only distant rows are dropped, so the state per POI is a single cutoff. Convergence can take dozens of
rounds, but the later ones drop few rows each. One pass over the data therefore simulates many rounds: it
sorts only the POI's *tail*, a bounded number of its farthest rows, and aggregates the rest into moments.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.operators.labelling import filter_matched
from waypost.operators.outliers import (
    DEFAULT_SIGMAS,
    compute_outlier_thresholds,
    stats_within_threshold,
)
from waypost.operators.quantiles import compute_order_statistics
from waypost.operators.stats import (
    MOMENT_COLUMNS,
    POI_KEY,
    compute_distance_moments,
    with_statistics,
)
from waypost.runtime.checkpoints import (
    checkpoint,
    checkpoint_and_aggregate,
    release_checkpoints,
)
from waypost.runtime.skew import Lookup, lookup_join

TAIL_ROWS = 500_000


def clip_until_stable(labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Compute per-POI statistics once no outliers remain. ``n_rounds`` counts the rounds that dropped a row."""
    distances = checkpoint(filter_matched(labelled).select("poi_id", "distance"))
    state = distances.groupBy("poi_id").agg(F.count("*").alias("n_rows"))
    state = state.withColumns(
        {"threshold": F.lit(math.inf), "n_rounds": F.lit(0), "is_stable": F.lit(False)}
    )
    state_updates = {
        "threshold": F.col("cut"),
        "n_rounds": F.expr("n_rounds + n_played"),
        "is_stable": F.col("done"),
    }
    stale_checkpoints = []
    while True:
        state, metrics = checkpoint_and_aggregate(
            state, most_rows=F.max(F.when(~F.col("is_stable"), F.col("n_rows")))
        )
        release_checkpoints(*stale_checkpoints)
        if metrics["most_rows"] is None:
            return stats_within_threshold(
                lookup_join(distances, state, POI_KEY), ["poi_id", "n_rounds"]
            )
        active = Lookup(state.filter(~F.col("is_stable")))
        stale_checkpoints = [state, active.table]
        remaining = (
            active.join_to(distances, POI_KEY)
            .filter(F.col("distance") <= F.col("threshold"))
            .select(*distances.columns)
        )
        tail_moments = _aggregate_tail_moments(
            remaining, split=metrics["most_rows"] > TAIL_ROWS
        )
        updated = (
            _simulate_clipping(_compute_cumulative_thresholds(tail_moments, sigmas))
            .join(active.table, "poi_id")
            .withColumns(state_updates)
        )
        state = state.filter("is_stable").unionByName(updated.select(*state.columns))


def _aggregate_tail_moments(distances: DataFrame, split: bool) -> DataFrame:
    """Compute moments per distinct distance in the tail, collapsing all nearer rows into a single bucket."""
    bucket = F.col("distance")
    if split:
        tail_starts = compute_order_statistics(
            distances, {"tail_start": lambda n: F.greatest(n - TAIL_ROWS, F.lit(1))}
        )
        distances = lookup_join(distances, tail_starts, POI_KEY)
        bucket = F.greatest("distance", "tail_start")
    return compute_distance_moments(
        distances.withColumn("step", bucket), ["poi_id", "step"]
    )


def _compute_cumulative_thresholds(tail_moments: DataFrame, sigmas: float) -> DataFrame:
    """For each bucket, compute the threshold that applies when its ``radius`` is the largest remaining distance."""
    running_window = (
        Window.partitionBy("poi_id")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Centre the sums on the nearest bucket's mean to avoid catastrophic cancellation.
    origin = F.first("avg_distance").over(running_window)
    tail_moments = tail_moments.withColumns(
        {"origin": origin, "offset": F.col("avg_distance") - origin}
    )
    weighted_offset = F.col("n_requests") * F.col("offset")
    count = F.sum("n_requests").over(running_window)
    total = F.sum(weighted_offset).over(running_window)
    sum_of_squares = F.sum(F.col("scatter") + weighted_offset * F.col("offset")).over(
        running_window
    )
    running_moments = (
        count,
        F.first("least_distance").over(running_window),
        F.col("radius"),
        F.col("origin") + total / count,
        F.greatest(sum_of_squares - total * total / count, F.lit(0.0)),
    )
    moments = tail_moments.select(
        "poi_id",
        *(value.alias(name) for name, value in zip(MOMENT_COLUMNS, running_moments)),
    )
    return compute_outlier_thresholds(
        with_statistics(moments), sigmas, by=["poi_id", "radius"]
    )


def _simulate_clipping(thresholds: DataFrame) -> DataFrame:
    """Scan each POI's tail inwards, lowering the cutoff while the farthest remaining bucket exceeds its threshold."""

    def make_state(cutoff: Column, n_rounds: Column, done: bool) -> Column:
        return F.struct(
            cutoff.alias("cut"), n_rounds.alias("n_played"), F.lit(done).alias("done")
        )

    def update_state(state: Column, bucket: Column) -> Column:
        return (
            F.when(state["done"] | (bucket["radius"] > state["cut"]), state)
            .when(
                bucket["radius"] > bucket["threshold"],
                make_state(bucket["threshold"], state["n_played"] + 1, False),
            )
            .otherwise(make_state(bucket["radius"], state["n_played"], True))
        )

    tail = F.sort_array(F.collect_list(F.struct("radius", "threshold")), asc=False)
    result = F.aggregate(
        tail, make_state(F.lit(math.inf), F.lit(0), False), update_state
    )
    return (
        thresholds.groupBy("poi_id")
        .agg(result.alias("result"))
        .select("poi_id", "result.*")
    )
