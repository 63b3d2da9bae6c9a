"""Exact order statistics per POI, without sorting a POI's distances in one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.runtime.skew import Lookup

BINS = 4096
_BANDS_PER_DOUBLING = 64


def compute_order_statistics(
    distances: DataFrame, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return one column per entry of ``ranks``, holding each POI's distance at that rank in ascending order.

    Each entry maps the POI's row count to a rank from 1 to that count. A log-scale histogram finds the
    distance range that contains the rank, and further histograms of that range narrow it until one value
    is left. ``distances`` is scanned once per histogram, so checkpoint it first.
    """
    distance = F.col("distance")
    low = F.col("low")
    high = F.col("high")
    histogram = _build_histogram(
        distances, ["poi_id"], F.floor(F.log2(distance) * _BANDS_PER_DOUBLING)
    )
    histogram = histogram.withColumn(
        "total", F.sum("n_rows").over(Window.partitionBy("poi_id"))
    )
    target_ranks = F.create_map(
        *(
            item
            for name, rank_fn in ranks.items()
            for item in (F.lit(name), rank_fn(F.col("total")))
        )
    )
    target_bins = _find_target_bins(
        histogram.select("*", F.explode(target_ranks).alias("name", "position"))
    )

    refined_bin = F.when(
        F.col("n_rows") > BINS, F.floor(F.try_divide(distance - low, high - low) * BINS)
    )
    while not target_bins.table.filter(low < high).isEmpty():
        candidates = target_bins.join_to(distances, ["poi_id"]).filter(
            distance.between(low, high)
        )
        target_bins = _find_target_bins(
            _build_histogram(
                candidates,
                ["poi_id", "name", "position"],
                refined_bin.otherwise(distance),
            )
        )
    result_columns = (
        F.max(F.when(F.col("name") == name, low)).alias(name) for name in ranks
    )
    return target_bins.table.groupBy("poi_id").agg(*result_columns)


def _build_histogram(df: DataFrame, by: list[str], bin_expr: Column) -> DataFrame:
    aggregates = (
        F.count("*").alias("n_rows"),
        F.min("distance").alias("low"),
        F.max("distance").alias("high"),
    )
    n_preceding = F.sum("n_rows").over(Window.partitionBy(*by).orderBy("low")) - F.col(
        "n_rows"
    )
    return (
        df.groupBy(*by, bin_expr.alias("bin"))
        .agg(*aggregates)
        .withColumn("before", n_preceding)
    )


def _find_target_bins(histogram: DataFrame) -> Lookup:
    """Select the bin that contains each target rank, and make ``position`` relative to the start of that bin."""
    rank_in_bin = (F.col("position") - F.col("before")).alias("position")
    bins = histogram.select("poi_id", "name", rank_in_bin, "n_rows", "low", "high")
    return Lookup(bins.filter(F.col("position").between(1, F.col("n_rows"))))
