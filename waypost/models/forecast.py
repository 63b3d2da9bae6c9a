"""One-week forecast of hourly request counts per POI.

Hourly counts are too noisy to simply repeat the previous week. The forecast is instead a product of
smooth factors: last week's total, the POI's share of recent requests, and its day-of-week and
hour-of-day seasonality. For low-traffic POIs, the seasonality shrinks towards the global profile.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.clock import hour_start
from waypost.operators.traffic import count_hourly_requests
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_aggregate

HOURS_PER_WEEK = 168
_HALF_LIFE_HOURS = 4 * HOURS_PER_WEEK
# Prior strength: at this many requests, a POI's own seasonality and the global one have equal weight.
_PRIOR_REQUESTS = 1000.0


def forecast_week(labelled: DataFrame, start: datetime.datetime) -> DataFrame:
    """Forecast the 168 hours from ``start`` for each POI with earlier requests.

    The output also includes ``actual_requests`` and ``baseline_requests`` (the count a week earlier).
    Only data from before ``start`` influences the forecast.
    """
    first_hour = (start - datetime.datetime(1970, 1, 1)) // datetime.timedelta(hours=1)
    offset = F.col("offset")
    count = F.col("n_requests")
    hourly = checkpoint(
        count_hourly_requests(labelled).withColumn(
            "offset", F.col("hour_no") - first_hour
        )
    )

    factors = {
        "by_day": (F.floor(F.pmod(offset, HOURS_PER_WEEK) / 24), 7),
        "by_hour": (F.pmod(offset, 24), 24),
    }
    history = hourly.filter(offset < 0).withColumn(
        "weight", count * F.pow(2.0, offset / _HALF_LIFE_HOURS)
    )
    poi_stats, global_stats = checkpoint_and_aggregate(
        history.groupBy("poi_id").agg(
            F.sum("weight").alias("weight"),
            F.sum(F.when(offset >= -HOURS_PER_WEEK, count).otherwise(0)).alias(
                "last_week"
            ),
            *(
                _weight_per_slot(*slot_spec).alias(name)
                for name, slot_spec in factors.items()
            ),
        ),
        scale=F.try_divide(F.sum("last_week"), F.sum("weight")),
        **{
            name: F.array(
                *(
                    F.try_divide(F.sum(F.col(name)[i]), F.sum("weight"))
                    for i in range(n_slots)
                )
            )
            for name, (_, n_slots) in factors.items()
        },
    )

    predicted = F.col("weight") * F.lit(global_stats["scale"])
    for name, (slot, _) in factors.items():
        slot_weight = F.col(name)[slot.cast("int")]
        global_share = F.lit(global_stats[name]).cast("array<double>")[slot.cast("int")]
        predicted *= (slot_weight + _PRIOR_REQUESTS * global_share) / (
            F.col("weight") + _PRIOR_REQUESTS
        )

    observed = hourly.filter(
        offset.between(-HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
    ).groupBy("poi_id", F.pmod(offset, HOURS_PER_WEEK).alias("offset"))
    observed = observed.agg(
        F.sum(F.when(offset >= 0, count)).alias("actual_requests"),
        F.sum(F.when(offset < 0, count)).alias("baseline_requests"),
    )
    forecast = poi_stats.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    forecast = forecast.select(
        "poi_id", "offset", predicted.alias("predicted_requests")
    )
    return (
        forecast.join(observed, ["poi_id", "offset"], "left")
        .withColumn("hour_start", hour_start(offset + first_hour))
        .select(
            "poi_id",
            "hour_start",
            "actual_requests",
            "baseline_requests",
            "predicted_requests",
        )
        .fillna(0)
    )


def _weight_per_slot(slot: Column, n_slots: int) -> Column:
    return F.array(
        *(
            F.sum(F.when(slot == i, F.col("weight")).otherwise(0.0))
            for i in range(n_slots)
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and the seasonal naive baseline, and their ratio."""
    model_sse, baseline_sse = (
        F.sum((F.col(prediction_col) - F.col("actual_requests")) ** 2)
        for prediction_col in ("predicted_requests", "baseline_requests")
    )
    return forecast.agg(
        model_sse.alias("squared_error"),
        baseline_sse.alias("baseline_squared_error"),
        F.try_divide(model_sse, baseline_sse).alias("error_ratio"),
    )
