"""Data quality checks on the raw request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.clock import calendar_date
from waypost.functions.geo import (
    POSITION_COLUMNS,
    has_coordinates,
    has_valid_coordinates,
    parse_position,
)
from waypost.operators.dedup import fingerprint
from waypost.runtime.checkpoints import checkpoint_and_count
from waypost.runtime.skew import lookup_join

_EXPECTED_SAMPLE_HITS = 400


def compute_daily_quality(requests: DataFrame) -> DataFrame:
    """Count redeliveries (same id), duplicates (same content, different id) and invalid positions per day."""
    fingerprint_columns = fingerprint(requests, "request_id")
    quality_flags = {
        "n_unlocated": ~has_coordinates(),
        "n_off_globe": has_coordinates() & ~has_valid_coordinates(),
        "n_at_zero": has_coordinates()
        & (F.col("latitude") == 0)
        & (F.col("longitude") == 0),
    }
    n_rows = F.sum("n_rows")
    n_ids = F.sum("n_ids")
    n_clean = F.count("*")
    return (
        requests.withColumns(
            {
                **fingerprint_columns,
                **parse_position(),
                "request_date": calendar_date("ts"),
            }
        )
        .withColumns(quality_flags)
        .groupBy("request_date", *fingerprint_columns, *quality_flags)
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("request_id").alias("n_ids")
        )
        .groupBy("request_date")
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - n_ids).alias("n_redelivered"),
            (n_ids - n_clean).alias("n_duplicates"),
            n_clean.alias("n_clean"),
            *(F.count_if(flag).alias(flag) for flag in quality_flags),
        )
    )


def find_frequent_positions(points: DataFrame, share: float) -> DataFrame:
    """Return the exact positions that account for at least ``share`` of the located points, with their ``n_rows``.

    Candidates are selected from a sample and then counted exactly, so the full data for the long tail of
    rare positions is never shuffled. A position at the threshold is expected 400 times in the sample
    and needs 200 hits to qualify, so the probability of missing it is below 10^-21.
    """
    positions, n_rows = checkpoint_and_count(
        points.filter(has_coordinates()).select(*POSITION_COLUMNS)
    )
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / max(share * n_rows, 1))
    sample_counts = (
        positions.sample(fraction, seed=0).groupBy(*POSITION_COLUMNS).count()
    )
    candidates = sample_counts.filter(F.col("count") >= fraction * share * n_rows / 2)
    counts = (
        lookup_join(positions, candidates, POSITION_COLUMNS, "semi")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") / n_rows >= share)
