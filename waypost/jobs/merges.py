"""Upsert incoming batches into stored tables.

Every merge is idempotent, produces the same table regardless of input order or batching, and writes
only the rows that change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import POSITION_COLUMNS, has_coordinates
from waypost.operators import catalog
from waypost.operators.dedup import (
    FINGERPRINT_COLUMN,
    deduplicate_requests,
    fingerprint,
)
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.sieve import BloomFilter
from waypost.sources.store import Replace, TableStore, Upsert


def merge_requests(store: TableStore, requests_df: DataFrame, source: str) -> None:
    """Deduplicate raw requests and upsert them into the store's ``requests`` table.

    Each request keeps the smallest id among its duplicates. ``found_in`` is their ``source``, or
    "both" once the request has been seen in different sources. The table is keyed by fingerprint, so
    matching a batch reads only three narrow columns and skips the request content.
    """
    fingerprint_cols = fingerprint(requests_df, "request_id")
    incoming_df = deduplicate_requests(requests_df, sift=True).withColumns(
        {"found_in": F.lit(source), **fingerprint_cols}
    )
    if store.has_table("requests"):
        incoming_df = _select_upserts(checkpoint(incoming_df), store.read("requests"))
    store.commit(source, requests=Upsert(incoming_df, [FINGERPRINT_COLUMN]))


def read_stored_requests(store: TableStore) -> DataFrame:
    """Read the deduplicated requests merged so far."""
    return store.read("requests").drop(FINGERPRINT_COLUMN)


def _select_upserts(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming requests that are new, have a smaller id than the stored row, or add a source."""
    old_id = F.col("old_id")
    old_source = F.col("old_source")
    existing_df = stored_df.select(
        FINGERPRINT_COLUMN,
        F.col("request_id").alias("old_id"),
        F.col("found_in").alias("old_source"),
    )
    merged_df = incoming_df.join(
        BloomFilter(incoming_df, [FINGERPRINT_COLUMN]).possible(existing_df),
        FINGERPRINT_COLUMN,
        "left",
    ).withColumns(
        {
            "request_id": F.least("request_id", old_id),
            "found_in": F.when(old_source != F.col("found_in"), "both").otherwise(
                F.col("found_in")
            ),
        }
    )
    is_unchanged = old_id.eqNullSafe(F.col("request_id")) & old_source.eqNullSafe(
        F.col("found_in")
    )
    return merged_df.filter(~is_unchanged).select(*incoming_df.columns)


def initialize_catalog(store: TableStore, pois_df: DataFrame) -> None:
    """Create the store's ``catalog`` table from ``pois_df`` if it does not exist."""
    if not store.has_table("catalog"):
        store.commit("catalog", catalog=Replace(catalog.catalog_to_entries(pois_df)))


def merge_changes(store: TableStore, changes_df: DataFrame) -> None:
    """Upsert valid changes into the store's ``catalog`` table and invalid ones into ``quarantine``."""
    store.commit(
        "changes",
        catalog=Upsert(
            catalog.get_entries_to_upsert(store.read("catalog"), changes_df), ["poi_id"]
        ),
        quarantine=Upsert(catalog.find_invalid_changes(changes_df), ["change_id"]),
    )


def read_stored_catalog(store: TableStore) -> DataFrame:
    """Read the POIs that are active after the changes merged so far."""
    return catalog.get_active_pois(store.read("catalog"))


def store_labels(store: TableStore, points_df: DataFrame, pois_df: DataFrame) -> None:
    """Write points that have coordinates to ``labels``, each with one nearest POI, and the POIs to ``labelled_by``."""
    positions_df = points_df.filter(has_coordinates()).select(
        "request_id", *POSITION_COLUMNS
    )
    pois_df = checkpoint(pois_df.select("poi_id", *POSITION_COLUMNS))
    store.commit(
        "labels",
        labels=Replace(catalog.label_by_catalog(positions_df, pois_df)),
        labelled_by=Replace(pois_df),
    )


def refresh_labels(store: TableStore, pois_df: DataFrame) -> DataFrame:
    """Update the stored ``labels`` to match ``pois_df``. Return the changed rows with their old and new values."""
    labels_df = store.read("labels")
    pois_df = checkpoint(pois_df.select("poi_id", *POSITION_COLUMNS))
    previous_pois_df = (
        store.read("labelled_by") if store.has_table("labelled_by") else None
    )
    changed_df = checkpoint(
        catalog.find_changed_labels(labels_df, pois_df, previous_pois_df)
    )
    store.commit(
        "relabel",
        labels=Upsert(changed_df.select(*labels_df.columns), ["request_id"]),
        labelled_by=Replace(pois_df),
    )
    new_value_cols = [
        F.col(name).alias(f"new_{name}") for name in ("poi_id", "distance")
    ]
    return changed_df.select(
        "request_id", "old_poi_id", "old_distance", *new_value_cols
    )
