"""Unsupervised anomaly detection for devices that send fake or faulty traffic.

Each *signal* counts suspicious events among a device's trials. Its baseline is modelled as a
beta-binomial distribution: a mean rate, plus the overdispersion among legitimate devices. A device's
score approximates the negative log probability of a rate at least as high as its own, so neither a
single outlier nor high volume alone flags it as suspicious.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.clock import seconds_between
from waypost.functions.geo import (
    POSITION_COLUMNS,
    chord_to_km,
    has_valid_coordinates,
    unit_vector,
)
from waypost.operators.dedup import prepare_request_points
from waypost.operators.labelling import label_nearest
from waypost.operators.nearest import SiteIndex
from waypost.operators.quality import find_frequent_positions
from waypost.operators.windows import with_next_value
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import lookup_join

# Maps each signal to its (event count, trial count) columns.
SIGNALS = {
    "duplicates": ("n_duplicates", "n_rows"),
    "fallback_position": ("n_at_fallback", "n_requests"),
    "implausible_position": ("n_implausible", "n_requests"),
    "impossible_jumps": ("n_jumps", "n_moves"),
}
FALLBACK_SHARE = 0.02
MAX_POI_DISTANCE = 20.0
MAX_SPEED_KMH = 1000.0
POSITION_NOISE_KM = 5.0
# A legitimate device reaches this score with a probability of about 1 in 100,000.
SUSPICION_THRESHOLD = math.log(100_000)


def count_device_signals(requests: DataFrame, index: SiteIndex) -> DataFrame:
    """Count the events and trials of every signal in ``SIGNALS`` per device."""
    points = checkpoint(
        prepare_request_points(requests, count_as="n_rows").drop("request_id")
    )
    fallbacks = find_frequent_positions(points, FALLBACK_SHARE).select(
        *POSITION_COLUMNS, F.lit(True).alias("at_fallback")
    )
    device_points = lookup_join(
        points.filter(F.col("device_id").isNotNull()),
        fallbacks,
        POSITION_COLUMNS,
        "left",
    )
    is_plausible = has_valid_coordinates() & F.coalesce(
        F.col("distance") <= MAX_POI_DISTANCE, F.lit(True)
    )
    device_points = checkpoint(
        label_nearest(device_points, index)
        .withColumn("is_plausible", is_plausible)
        .drop("poi_id", "distance")
    )
    counts = device_points.groupBy("device_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_requests"),
        (F.sum("n_rows") - F.count("*")).alias("n_duplicates"),
        F.count("at_fallback").alias("n_at_fallback"),
        F.count_if(~F.col("is_plausible")).alias("n_implausible"),
    )
    valid_points = device_points.filter(
        F.col("is_plausible") & F.col("at_fallback").isNull() & F.col("ts").isNotNull()
    )
    return counts.join(_count_jumps(valid_points), "device_id", "left").fillna(0)


def _count_jumps(points: DataFrame) -> DataFrame:
    """Count each device's moves between consecutive requests, and those that exceed ``MAX_SPEED_KMH``."""
    vector = unit_vector()
    track = points.withColumns(vector).select(
        "device_id", F.struct("ts", *vector).alias("here")
    )
    moves = with_next_value(track, ["device_id"], "here", "there")
    origin = F.col("here")
    destination = F.col("there")
    distance_km = chord_to_km(
        F.sqrt(sum((origin[axis] - destination[axis]) ** 2 for axis in vector))
    )
    max_distance_km = (
        POSITION_NOISE_KM
        + MAX_SPEED_KMH * seconds_between(origin["ts"], destination["ts"]) / 3600
    )
    return moves.groupBy("device_id").agg(
        F.count(distance_km).alias("n_moves"),
        F.count_if(distance_km > max_distance_km).alias("n_jumps"),
    )


def _divergence_score(
    events_col: str, trials_col: str, baseline_rate: float, correlation: float
) -> Column:
    """Return the effective sample size times the KL divergence from ``baseline_rate``, or 0 unless the rate exceeds it."""
    rate = F.try_divide(events_col, trials_col)
    divergence = rate * F.log(rate / baseline_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - baseline_rate)), F.lit(0.0)
    )
    return F.when(
        rate > baseline_rate,
        F.col(trials_col) / (1 + (F.col(trials_col) - 1) * correlation) * divergence,
    ).otherwise(0.0)


def _estimate_baselines(devices: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate each signal's mean rate and within-device correlation by the method of moments."""
    moments = []
    for signal, (events_col, trials_col) in SIGNALS.items():
        rate = F.try_divide(events_col, trials_col)
        mean_inverse_trials = F.avg(F.try_divide(F.lit(1), trials_col))
        baseline_rate = (F.coalesce(F.sum(rate), F.lit(0.0)) + 0.5) / (
            F.count(rate) + 1
        )
        correlation = F.try_divide(
            F.var_pop(rate) / (baseline_rate * (1 - baseline_rate))
            - mean_inverse_trials,
            1 - mean_inverse_trials,
        )
        moments.append(
            F.array(
                baseline_rate, F.least(F.greatest(correlation, F.lit(0.01)), F.lit(1.0))
            ).alias(signal)
        )
    return devices.agg(*moments).first().asDict()


def score_devices(requests: DataFrame, index: SiteIndex) -> DataFrame:
    """Return each device's signal counts, total score (``suspicion``), ``main_signal`` and ``is_suspicious`` flag."""
    devices = checkpoint(count_device_signals(requests, index))
    # Extreme outliers would inflate the baselines, so re-estimate without them.
    initial_score = sum(
        _divergence_score(*SIGNALS[signal], rate, 0.0)
        for signal, (rate, _) in _estimate_baselines(devices).items()
    )
    baselines = _estimate_baselines(devices.filter(initial_score < SUSPICION_THRESHOLD))
    scores = {
        signal: _divergence_score(*SIGNALS[signal], *baselines[signal])
        for signal in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(score.alias("of"), F.lit(name).alias("signal"))
            for name, score in scores.items()
        )
    )
    return devices.withColumn("suspicion", sum(scores.values())).withColumns(
        {
            "main_signal": F.when(F.col("suspicion") > 0, top_signal["signal"]),
            "is_suspicious": F.col("suspicion") >= SUSPICION_THRESHOLD,
        }
    )


def drop_suspicious_requests(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out requests from devices that ``score_devices`` flagged as suspicious."""
    suspicious_devices = scores.filter("is_suspicious").select("device_id")
    return lookup_join(requests, suspicious_devices, ["device_id"], "anti").select(
        *requests.columns
    )
