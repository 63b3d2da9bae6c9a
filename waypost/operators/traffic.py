"""POI traffic over time.

Requests are pre-aggregated per POI and day or hour, so every window partition holds at most one row
per day or hour of the log, regardless of the POI's request volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.clock import calendar_date, epoch_hour, hour_start
from waypost.operators.labelling import filter_matched
from waypost.operators.outliers import DEFAULT_SIGMAS, trimmed_stats
from waypost.operators.scoring import with_scaled_popularity
from waypost.operators.stats import (
    MOMENT_COLUMNS,
    STATISTIC_COLUMNS,
    compute_distance_moments,
    merge_moment_array,
    with_statistics,
)
from waypost.runtime.checkpoints import checkpoint_and_aggregate

POI_DAY_KEY = ("poi_id", "request_date")


def with_date_and_hour(labelled: DataFrame) -> DataFrame:
    """Keep the rows that have a POI and a timestamp, and add ``request_date`` and ``hour_no``."""
    matched = filter_matched(labelled).filter(F.col("ts").isNotNull())
    return matched.withColumns(
        {"request_date": calendar_date("ts"), "hour_no": epoch_hour("ts")}
    )


def count_hourly_requests(labelled: DataFrame) -> DataFrame:
    """Count ``n_requests`` per POI and ``hour_no``. Hours without requests are omitted."""
    return (
        with_date_and_hour(labelled)
        .groupBy("poi_id", "hour_no")
        .agg(F.count("*").alias("n_requests"))
    )


def compute_daily_popularity(labelled: DataFrame) -> DataFrame:
    """Remove outliers and score popularity separately for each day, and add the previous calendar day's score."""
    scores = with_scaled_popularity(
        trimmed_stats(with_date_and_hour(labelled), by=POI_DAY_KEY), by=["request_date"]
    )
    previous_day_window = (
        Window.partitionBy("poi_id")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(-1, -1)
    )
    previous_popularity = (
        F.max("popularity").over(previous_day_window).alias("previous_popularity")
    )
    return scores.select(
        *POI_DAY_KEY, "n_requests", "density", "popularity", previous_popularity
    )


def compute_rolling_stats(labelled: DataFrame, days: int = 7) -> DataFrame:
    """Compute statistics over a trailing window of ``days`` days, for each day on which a POI has requests."""
    rolling_window = (
        Window.partitionBy("poi_id")
        .orderBy(F.unix_date("request_date"))
        .rangeBetween(1 - days, 0)
    )
    daily_moments = compute_distance_moments(with_date_and_hour(labelled), POI_DAY_KEY)
    windowed = daily_moments.withColumn(
        "days", F.collect_list(F.struct(*MOMENT_COLUMNS)).over(rolling_window)
    )
    moments = windowed.select(*POI_DAY_KEY, *merge_moment_array(F.col("days")))
    return with_statistics(moments).select(*POI_DAY_KEY, *STATISTIC_COLUMNS)


def detect_traffic_spikes(
    labelled: DataFrame, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Return the hours in which a POI's count is more than ``sigmas`` standard deviations above its hourly mean.

    Hours without requests count as 0 but are not materialized, since they add nothing to the sums. The comparison
    is rearranged to use whole numbers, so floating-point error cannot flag a count exactly at the threshold.
    """
    hourly, metrics = checkpoint_and_aggregate(
        count_hourly_requests(labelled), n_hours=F.max("hour_no") - F.min("hour_no") + 1
    )
    n_hours = F.lit(metrics["n_hours"]).cast("double")
    count = F.col("n_requests").cast("double")
    poi_window = Window.partitionBy("poi_id")
    sums = hourly.withColumns(
        {
            "total": F.sum(count).over(poi_window),
            "squares": F.sum(count * count).over(poi_window),
        }
    )
    total = F.col("total")
    scaled_deviation = n_hours * count - total
    scaled_variance = n_hours * F.col("squares") - total * total
    return sums.filter(
        (scaled_deviation > 0)
        & (
            scaled_deviation * scaled_deviation * (n_hours - 1)
            > sigmas**2 * n_hours * scaled_variance
        )
    ).select(
        "poi_id",
        hour_start(F.col("hour_no")).alias("hour_start"),
        "n_requests",
        (total / n_hours).alias("mean_requests"),
        F.sqrt(F.try_divide(scaled_variance, n_hours * (n_hours - 1))).alias(
            "stddev_requests"
        ),
    )
