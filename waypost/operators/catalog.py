"""Maintain the POI catalog from a change feed of upserts and deletes that may be late, duplicated or out of order.

An *entry* is the latest state of a POI. A deleted POI keeps a tombstone entry with ``is_open`` false,
so that an older, late-arriving upsert cannot restore it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.clock import epoch_hour
from waypost.functions.geo import POSITION_COLUMNS
from waypost.operators.labelling import (
    deduplicate_by_position,
    label_nearest,
    filter_valid_coordinates,
)
from waypost.operators.nearest import Search, index_sites
from waypost.operators.windows import with_next_value
from waypost.runtime.checkpoints import checkpoint
from waypost.runtime.skew import Lookup, lookup_join

_MIN_TIMESTAMP = "TIMESTAMP_NTZ '-200000-01-01'"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '+200000-01-01'"


def _rejection_reason() -> Column:
    return (
        F.when(F.col("poi_id").isNull(), "no_poi_id")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(F.col("change_type").isin("upsert", "delete"), None)
        .otherwise("unknown_change_type")
    )


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that cannot be applied, with their rejection ``reason``."""
    return (
        changes.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def catalog_to_entries(catalog: DataFrame) -> DataFrame:
    """Convert a catalog to its initial entries, before any change is applied."""
    return catalog.select(
        "poi_id",
        F.expr(_MIN_TIMESTAMP).alias("changed_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(True).alias("is_open"),
        *POSITION_COLUMNS,
    )


def changes_to_entries(changes: DataFrame) -> DataFrame:
    """Convert each valid change to an entry."""
    is_open = (F.col("change_type") == "upsert").alias("is_open")
    valid_changes = changes.filter(_rejection_reason().isNull())
    return valid_changes.select(
        "poi_id",
        "changed_at",
        F.col("change_id").alias("last_change_id"),
        is_open,
        *POSITION_COLUMNS,
    )


def get_latest_entries(
    entries: DataFrame, by: Sequence[str] = ("poi_id",)
) -> DataFrame:
    """Return the latest entry per ``by`` key (by default per POI), breaking ties by the largest change id."""
    latest_entry = F.max_by(F.struct("*"), F.struct("changed_at", "last_change_id"))
    return entries.groupBy(*by).agg(latest_entry.alias("entry")).select("entry.*")


def get_entries_to_upsert(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the entries that a batch of ``changes`` inserts into or updates in the current ``entries``."""
    current = entries.select(
        "poi_id", F.struct("changed_at", "last_change_id").alias("current")
    )
    incoming = get_latest_entries(changes_to_entries(changes)).join(
        current, "poi_id", "left"
    )
    is_newer = F.col("current").isNull() | (
        F.struct("changed_at", "last_change_id") > F.col("current")
    )
    return incoming.filter(is_newer).drop("current")


def get_active_pois(entries: DataFrame) -> DataFrame:
    """Return the catalog of open POIs. Expects one entry per POI."""
    return entries.filter("is_open").select(
        "poi_id", *POSITION_COLUMNS, "last_change_id"
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the catalog with all ``changes`` applied."""
    return get_active_pois(
        get_latest_entries(
            catalog_to_entries(catalog).unionByName(changes_to_entries(changes))
        )
    )


def build_poi_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of POI positions, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    change_entries = get_latest_entries(
        changes_to_entries(changes), by=["poi_id", "changed_at"]
    )
    history = (
        catalog_to_entries(catalog)
        .unionByName(change_entries)
        .withColumnRenamed("changed_at", "valid_from")
    )
    intervals = with_next_value(history, ["poi_id"], "valid_from", "valid_to")
    valid_to = F.coalesce("valid_to", F.expr(_MAX_TIMESTAMP)).alias("valid_to")
    return filter_valid_coordinates(intervals.filter("is_open")).select(
        "poi_id", *POSITION_COLUMNS, "valid_from", valid_to
    )


def _drop_dominated_versions(versions: DataFrame) -> DataFrame:
    """Drop versions that always lose the tie-break to an earlier, open-ended version with a smaller id.

    Without this, a position shared by many POIs would return all of them as ties for every nearby request.
    """
    position_hour_key = [*POSITION_COLUMNS, "hour_no"]
    versions = checkpoint(versions.withColumn("hour_no", epoch_hour("valid_from")))
    is_open_ended = F.col("valid_to") == F.expr(_MAX_TIMESTAMP)
    hourly_min_ids = versions.groupBy(*position_hour_key).agg(
        F.min(F.when(is_open_ended, F.col("poi_id"))).alias("settled"),
        F.min(
            F.when(
                is_open_ended & (F.col("valid_from") == F.expr(_MIN_TIMESTAMP)),
                F.col("poi_id"),
            )
        ).alias("eternal"),
    )
    earlier_hours = (
        Window.partitionBy(*POSITION_COLUMNS)
        .orderBy("hour_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dominant_ids = hourly_min_ids.select(
        *position_hour_key,
        F.least("eternal", F.min("settled").over(earlier_hours)).alias("rival"),
    )
    candidates = lookup_join(versions, dominant_ids, position_hour_key)
    return candidates.filter(
        F.col("rival").isNull() | (F.col("poi_id") <= F.col("rival"))
    )


def label_as_of(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Label each point with the nearest POI version that was valid at the point's ``ts``."""
    return label_nearest(
        points, index_sites(_drop_dominated_versions(versions), Search(moment="ts"))
    )


def _distinct_sites(catalog: DataFrame) -> DataFrame:
    return deduplicate_by_position(filter_valid_coordinates(catalog))


def label_by_catalog(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each point with the nearest POI in a raw catalog, breaking ties by the smallest id."""
    return label_nearest(points, index_sites(_distinct_sites(catalog)))


def find_changed_labels(
    labels: DataFrame, catalog: DataFrame, previous_catalog: DataFrame | None = None
) -> DataFrame:
    """Return the ``labels`` that change under ``catalog``, with prior values in ``old_poi_id`` and ``old_distance``.

    Given the ``previous_catalog`` that produced the labels, most are compared only against the catalog diff.
    """
    old_labels = labels.withColumnsRenamed(
        {"poi_id": "old_poi_id", "distance": "old_distance"}
    )
    relabelled = (
        label_by_catalog(old_labels, catalog)
        if previous_catalog is None
        else _relabel_incrementally(old_labels, catalog, previous_catalog)
    )
    is_unchanged = F.col("poi_id").eqNullSafe(F.col("old_poi_id")) & F.col(
        "distance"
    ).eqNullSafe(F.col("old_distance"))
    return relabelled.filter(~is_unchanged).select(
        *old_labels.columns, "poi_id", "distance"
    )


def _relabel_incrementally(
    old_labels: DataFrame, catalog: DataFrame, previous_catalog: DataFrame
) -> DataFrame:
    """Relabel points whose POI was removed or moved. All others need only be compared with the added sites."""
    sites = checkpoint(_distinct_sites(catalog))
    old_sites = checkpoint(_distinct_sites(previous_catalog))
    removed_ids = Lookup(
        old_sites.join(sites, sites.columns, "anti").select(
            F.col("poi_id").alias("old_poi_id")
        )
    )
    added_index = index_sites(checkpoint(sites.join(old_sites, sites.columns, "anti")))
    candidates = label_nearest(
        removed_ids.join_to(old_labels, ["old_poi_id"], "anti"), added_index
    )
    wins_tie = (F.col("distance") == F.col("old_distance")) & (
        F.col("poi_id") < F.col("old_poi_id")
    )
    reassigned = candidates.filter(
        F.col("old_distance").isNull()
        | (F.col("distance") < F.col("old_distance"))
        | wins_tie
    )
    return reassigned.unionByName(
        label_nearest(
            removed_ids.join_to(old_labels, ["old_poi_id"], "semi"), index_sites(sites)
        )
    )
