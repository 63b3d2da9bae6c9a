"""Train a faulty-device classifier on manually reviewed devices and apply it to all devices.

The output of ``score_devices`` measures how anomalous a device is, but provides neither signal weights nor a
decision threshold. A logistic regression learns both from the review verdicts. Reviewers favour high-volume
and anomalous devices; volume and anomaly score are both features, so this selection bias does not carry over
into the predictions.
"""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.models.devices import SIGNALS
from waypost.runtime.checkpoints import checkpoint_and_aggregate

FAULTY, GENUINE = "faulty", "genuine"
N_FOLDS = 5
# Pseudo-count added to each rate's denominator, so that a single request is only weak evidence about a device.
_PRIOR_TRIALS = 4
_REGULARIZATION = 0.003
_MAX_ITERATIONS = 40


class DeviceClassifierResult(NamedTuple):
    """Per-device ``predictions``, the ``model`` weights, and ``accuracy`` metrics on the held-out set."""

    predictions: DataFrame
    model: DataFrame
    accuracy: DataFrame


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``device_id, verdict`` from each device's latest review whose verdict is exactly faulty or genuine."""
    valid_reviews = reviews.filter(
        F.col("device_id").isNotNull() & F.col("verdict").isin(FAULTY, GENUINE)
    )
    return valid_reviews.groupBy("device_id").agg(
        F.max_by("verdict", "review_id").alias("verdict")
    )


def _build_features() -> dict[str, Column]:
    rates = {
        signal: F.col(events) / (F.col(trials) + _PRIOR_TRIALS)
        for signal, (events, trials) in SIGNALS.items()
    }
    return {**rates, "suspicion": F.log1p("suspicion"), "volume": F.log1p("n_requests")}


def _fit_classifier(
    examples: DataFrame, n_faulty: int, n_genuine: int
) -> dict[str, float]:
    """Fit a logistic regression and return its intercept and feature weights.

    If either class is missing, fall back to an intercept-only model using the smoothed log-odds.
    """
    features = _build_features()
    if not (n_faulty and n_genuine):
        return {
            "intercept": math.log((n_faulty + 1) / (n_genuine + 1)),
            **dict.fromkeys(features, 0.0),
        }
    training_data = examples.select(
        array_to_vector(F.array(*features.values())).alias("features"),
        (F.col("verdict") == FAULTY).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS).fit(
        training_data
    )
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def _evaluate_accuracy(held_out: DataFrame) -> DataFrame:
    """Compute accuracy, precision and recall, along with the accuracy of two baselines.

    The baselines are ``is_suspicious``, which needs no reviews, and predicting that no device is faulty.
    """
    label = F.col("verdict") == FAULTY
    prediction = F.col("is_faulty")
    metrics = {
        "accuracy": prediction == label,
        "precision": F.when(prediction, label),
        "recall": F.when(label, prediction),
        "accuracy_without_reviews": F.col("is_suspicious") == label,
        "accuracy_flagging_none": ~label,
    }
    return held_out.agg(
        F.count("*").alias("n_devices"),
        *(F.avg(expr.cast("int")).alias(name) for name, expr in metrics.items()),
    )


def train_device_classifier(
    scores: DataFrame, reviews: DataFrame
) -> DeviceClassifierResult:
    """Train the classifier and predict ``fault_probability`` and ``is_faulty`` for each row of ``score_devices``.

    Predictions include the device's ``verdict``, if any. A fifth of the devices, selected by a hash of their
    id, are marked ``held_out`` and their verdicts are used only for evaluation. Reviews of devices with no
    requests are ignored. If there are no verdicts, no device is classified as faulty.
    """
    is_reviewed = F.col("verdict").isNotNull()
    is_held_out = F.col("held_out")
    devices = scores.join(get_latest_verdicts(reviews), "device_id", "left")
    devices, class_counts = checkpoint_and_aggregate(
        devices.withColumn(
            "held_out", F.crc32(F.col("device_id").cast("string")) % N_FOLDS == 0
        ),
        **{
            verdict: F.count_if(~is_held_out & (F.col("verdict") == verdict))
            for verdict in (FAULTY, GENUINE)
        },
    )
    weights = _fit_classifier(
        devices.filter(is_reviewed & ~is_held_out),
        class_counts[FAULTY],
        class_counts[GENUINE],
    )
    log_odds = weights["intercept"] + sum(
        weights[name] * value for name, value in _build_features().items()
    )
    predictions = devices.withColumns(
        {"fault_probability": 1 / (1 + F.exp(-log_odds)), "is_faulty": log_odds > 0}
    )
    return DeviceClassifierResult(
        predictions.select(
            "device_id",
            "n_requests",
            "verdict",
            "held_out",
            "fault_probability",
            "is_faulty",
        ),
        scores.sparkSession.createDataFrame(
            list(weights.items()), "feature STRING, weight DOUBLE"
        ),
        _evaluate_accuracy(predictions.filter(is_reviewed & is_held_out)),
    )
