"""Per-POI sketches and samples whose size is bounded regardless of request volume."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.labelling import filter_matched
from waypost.operators.traffic import POI_DAY_KEY, with_date_and_hour
from waypost.operators.windows import top_n_per_group

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def build_daily_device_sketches(labelled: DataFrame) -> DataFrame:
    """Compute the request count and a mergeable HyperLogLog sketch of device ids per POI and day."""
    requests = with_date_and_hour(labelled).filter(F.col("device_id").isNotNull())
    device_sketch = F.hll_sketch_agg("device_id", _HLL_PRECISION).alias("devices")
    return requests.groupBy(*POI_DAY_KEY).agg(
        F.count("*").alias("n_requests"), device_sketch
    )


def _reach(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    n_devices = F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("n_devices")
    return sketches.groupBy(*by).agg(F.sum("n_requests").alias("n_requests"), n_devices)


def estimate_reach_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return each POI's request count and estimated distinct devices over an inclusive date range."""
    return _reach(
        sketches.filter(F.col("request_date").between(start_date, end_date)), ["poi_id"]
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Return each POI's request count and estimated distinct devices per day, per week (from Monday) and overall."""
    day = F.col("request_date")
    period_starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": F.lit(None).cast("date"),
    }
    periods = F.create_map(
        *(
            part
            for kind, start in period_starts.items()
            for part in (F.lit(kind), start)
        )
    )
    period_sketches = sketches.select(
        "*", F.explode(periods).alias("period_kind", "period_start")
    )
    return _reach(period_sketches, ["poi_id", "period_kind", "period_start"])


def approx_distance_percentiles(
    labelled: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate request distance percentiles per POI, accurate to within ``rank_error``."""
    radii = F.percentile_approx(
        "distance",
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    per_poi = (
        filter_matched(labelled)
        .groupBy("poi_id")
        .agg(F.count("*").alias("n_requests"), radii.alias("radii"))
    )
    percentile_columns = (
        F.get("radii", i).alias(f"p{percentile}_distance")
        for i, percentile in enumerate(percentiles)
    )
    return per_poi.select("poi_id", "n_requests", *percentile_columns)


def sample_per_poi(labelled: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows per POI by hashing their ids, so the sample is uniform and independent of row order."""
    sample_hash = F.xxhash64(F.lit(seed), "poi_id", "request_id")
    hashed = filter_matched(labelled).withColumn("_lot", sample_hash)
    return top_n_per_group(
        hashed, ["poi_id"], ["_lot", "request_id"], size, "sample_no"
    ).drop("_lot")
