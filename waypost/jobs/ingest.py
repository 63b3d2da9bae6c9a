"""Ingest request files into a store: accepted rows go to ``requests``, rejected lines to ``quarantine``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import parse_position
from waypost.operators.dedup import content_columns
from waypost.operators.labelling import index_pois, label_with_ties
from waypost.runtime.checkpoints import checkpoint, checkpoint_and_count
from waypost.runtime.skew import lookup_join
from waypost.sources.request_files import (
    LINE_KEY,
    accepted_requests,
    validate_lines,
    rejected_lines,
)
from waypost.sources.store import Append, Replace, TableStore
from waypost.sources.text_files import read_lines


def _filter_new_files(store: TableStore, lines_df: DataFrame) -> DataFrame:
    return (
        lookup_join(lines_df, store.read("files"), ["file_id"], "anti")
        if store.has_table("files")
        else lines_df
    )


def ingest_lines(store: TableStore, lines_df: DataFrame) -> None:
    """Ingest ``lines_df``, skipping files already recorded in the store's ``files`` table."""
    validated_df, n_lines = checkpoint_and_count(
        validate_lines(_filter_new_files(store, lines_df))
    )
    if n_lines or not store.has_table("files"):
        store.commit(
            "ingest",
            requests=Append(accepted_requests(validated_df)),
            quarantine=Append(rejected_lines(validated_df)),
            files=Append(validated_df.select("file_id").distinct()),
        )


def ingest_folder(store: TableStore, input_dir: str) -> None:
    """Ingest the new CSV files in ``input_dir``. Files are identified by path."""
    ingest_lines(
        store,
        read_lines(
            store.spark,
            input_dir,
            skip=store.read("files") if store.has_table("files") else None,
        ),
    )


def label_lines(
    store: TableStore, lines_df: DataFrame, pois_df: DataFrame
) -> DataFrame:
    """Write and return the ``labels`` table for the requests in ``lines_df``. Ids may be any string or null.

    Deduplication keeps the row with the smallest id (nulls last), breaking ties by file and line number.
    ``n_lines`` is each request's row count before deduplication.
    """
    validated_df = checkpoint(validate_lines(lines_df, text_ids=True))
    accepted_df = accepted_requests(validated_df)
    first_record = F.min(
        F.struct(
            F.col("request_id").isNull().alias("lacks_id"), "request_id", *LINE_KEY
        )
    ).alias("first")
    dedup_cols = content_columns(accepted_df.drop(*LINE_KEY), "request_id")
    deduplicated_df = accepted_df.groupBy(*dedup_cols).agg(
        first_record, F.count("*").alias("n_lines")
    )
    labelled_df = label_with_ties(
        deduplicated_df.select("*", "first.*").withColumns(parse_position()),
        index_pois(pois_df),
    )
    labels_df = labelled_df.select(
        *LINE_KEY, "request_id", "n_lines", "poi_id", "distance"
    )
    store.commit(
        "labels",
        labels=Replace(labels_df),
        quarantine=Replace(rejected_lines(validated_df)),
    )
    return store.read("labels")
