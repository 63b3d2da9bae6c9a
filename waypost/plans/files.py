"""Queries that ingest request files or write request tables, and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from waypost.jobs.ingest import ingest_lines, label_lines
from waypost.jobs.merges import merge_requests, read_stored_requests
from waypost.jobs.publish import summarize_by_day, publish_days
from waypost.jobs.staged import score_files
from waypost.plans import inputs
from waypost.plans.popularity import label_nearest_poi
from waypost.runtime.checkpoints import new_scratch_path, checkpoint
from waypost.sources.replay import split_into_batches
from waypost.sources.request_files import (
    LINE_KEY,
    accepted_requests,
    audit_files,
    validate_lines,
)
from waypost.sources.tables import read_table


def ingest_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the accepted lines of all request files into a common schema. Rejected lines go to ``quarantine``."""
    store = inputs.open_store(spark, output_dir)
    ingest_lines(store, read_table(spark, data_dir, "request_lines"))
    return store.read("requests")


def audit_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, skipped and rejected lines in each request file, broken down by reason."""
    return audit_files(validate_lines(read_table(spark, data_dir, "request_lines")))


def label_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the distinct requests in the files with their nearest POIs.

    Request ids are kept as strings. Rejected lines go to ``quarantine``.
    """
    lines, pois = (
        read_table(spark, data_dir, name) for name in ("request_lines", "pois")
    )
    return label_lines(inputs.open_store(spark, output_dir), lines, pois)


def popularity_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute popularity scores from the request files, persisting each stage for reuse on restart."""
    lines, pois = (
        read_table(spark, data_dir, name) for name in ("request_lines", "pois")
    )
    return score_files(inputs.open_store(spark, output_dir), lambda: lines, pois)


def merge_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the request files into the deduplicated request store in batches and return the stored requests."""
    store = inputs.open_store(spark, output_dir)
    merge_requests(store, read_table(spark, data_dir, "requests"), source="log")
    validated_lines = checkpoint(
        validate_lines(read_table(spark, data_dir, "request_lines")).drop("raw_line")
    )
    for batch in split_into_batches(accepted_requests(validated_lines), "file_id"):
        merge_requests(store, batch.drop(*LINE_KEY), source="files")
    return read_stored_requests(store)


def publish_labelled_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled requests partitioned by day and return daily counts of the written data."""
    path = output_dir or new_scratch_path(spark, "labelled")
    return summarize_by_day(publish_days(label_nearest_poi(spark, data_dir), path))
