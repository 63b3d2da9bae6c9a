"""A streaming POI popularity leaderboard.

Outlier thresholds change with every batch, so earlier requests can become or stop being outliers. To
avoid a full rescan, each POI's distances are aggregated into narrow histogram buckets (``band``). Buckets
below the threshold count in full; individual distances are read only for the bucket that straddles it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import POSITION_COLUMNS, circle_density
from waypost.operators.labelling import filter_matched
from waypost.operators.outliers import compute_outlier_thresholds
from waypost.operators.scoring import with_scaled_popularity
from waypost.operators.stats import (
    POI_KEY,
    merge_moment_tables,
    compute_distance_moments,
    with_statistics,
)
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate
from waypost.runtime.skew import lookup_join
from waypost.sources.store import Append, Change, Replace, TableStore
from waypost.streaming.dedup import deduplicate_requests
from waypost.streaming.requests import make_labeller
from waypost.streaming.runner import StreamJob

_BUCKET_KEYS = ["poi_id", "band"]
_BUCKETS_PER_DOUBLING = 16


def popularity_board(requests: DataFrame, pois: DataFrame) -> StreamJob:
    """After each batch, overwrite ``board`` with the trimmed density and scaled popularity of all requests so far."""
    label_requests = make_labeller(pois)
    bucket = F.floor(
        F.log2(F.greatest("distance", F.lit(1e-9))) * _BUCKETS_PER_DOUBLING
    ).alias("band")

    def process_batch(batch: DataFrame, store: TableStore) -> dict[str, Change]:
        new_rows = checkpoint(
            filter_matched(label_requests(batch)).select("poi_id", bucket, "distance"),
            store.spark,
        )
        moments = compute_distance_moments(new_rows)
        moments = checkpoint(
            merge_moment_tables(store.read("moments", like=moments), moments)
        )
        buckets = new_rows.select(
            *_BUCKET_KEYS,
            F.lit(1).alias("n_requests"),
            *(new_rows.distance.alias(bound) for bound in ("low", "high"))
        )
        buckets = checkpoint(
            _aggregate_buckets(
                buckets.unionByName(store.read("bands", like=buckets)), _BUCKET_KEYS
            )
        )
        distances = store.read("distances", like=new_rows).unionByName(new_rows)
        return {
            "board": Replace(_compute_popularity(moments, buckets, distances)),
            "moments": Replace(moments),
            "bands": Replace(buckets),
            "distances": Append(new_rows.sortWithinPartitions("band")),
        }

    return StreamJob(deduplicate_requests(requests, *POSITION_COLUMNS), process_batch)


def _aggregate_buckets(buckets: DataFrame, group_keys: list[str]) -> DataFrame:
    return buckets.groupBy(*group_keys).agg(
        F.sum("n_requests").alias("n_requests"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _compute_popularity(
    moments: DataFrame, buckets: DataFrame, distances: DataFrame
) -> DataFrame:
    threshold = F.col("threshold")
    distance = F.col("distance")
    candidates = buckets.join(
        compute_outlier_thresholds(with_statistics(moments)), "poi_id"
    ).filter(F.col("low") <= threshold)
    is_boundary = F.col("high") > threshold
    # There are under 700 bucket ids. Filtering on the boundary buckets lets Parquet skip the pages of all others.
    candidates, boundary = checkpoint_and_aggregate(
        candidates, bands=F.collect_set(F.when(is_boundary, F.col("band")))
    )
    boundary_rows = distances.filter(F.col("band").isin(boundary["bands"]))
    boundary_rows = lookup_join(
        boundary_rows,
        candidates.filter(is_boundary).select(*_BUCKET_KEYS, "threshold"),
        _BUCKET_KEYS,
    ).filter(distance <= threshold)
    boundary_rows = boundary_rows.select(
        *_BUCKET_KEYS,
        F.lit(1).alias("n_requests"),
        distance.alias("low"),
        distance.alias("high")
    )
    inlier_totals = _aggregate_buckets(
        candidates.filter(~is_boundary)
        .select(*boundary_rows.columns)
        .union(boundary_rows),
        [*POI_KEY],
    )
    stats = inlier_totals.select(
        "poi_id",
        "n_requests",
        circle_density(F.col("n_requests"), F.col("high")).alias("density"),
    )
    return with_scaled_popularity(stats).select(*stats.columns, "popularity")
