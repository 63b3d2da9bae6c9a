"""Streaming jobs over raw requests.

None of them uses a watermark, so duplicates are detected and late requests are counted no matter how
late they arrive. The trade-off is state that grows by one 32-byte key per distinct request.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.clock import hour_start
from waypost.functions.geo import POSITION_COLUMNS, parse_position
from waypost.operators.labelling import index_pois, label_with_ties, filter_matched
from waypost.operators.reshape import filter_by_keys
from waypost.operators.stats import (
    POI_KEY,
    merge_moment_tables,
    compute_distance_moments,
    with_statistics,
)
from waypost.operators.traffic import with_date_and_hour
from waypost.operators.visits import VISITOR_KEY, merge_visits, preaggregate_visits
from waypost.runtime.checkpoints import checkpoint
from waypost.sources.store import Append, TableStore, Upsert
from waypost.streaming.dedup import deduplicate_by_key, deduplicate_requests
from waypost.streaming.runner import StreamJob


def make_labeller(pois: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that labels batches of raw requests. The POI index is built once for all batches."""
    poi_index = index_pois(pois)
    return lambda batch: label_with_ties(batch.withColumns(parse_position()), poi_index)


def merge_batch_statistics(
    store: TableStore, table: str, labelled: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge a batch's moments with those stored in ``table`` and return statistics for the affected groups."""
    new_moments = checkpoint(
        compute_distance_moments(labelled, group_keys), store.spark
    )
    stored_moments = filter_by_keys(
        store.read(table, like=new_moments), new_moments, group_keys
    ).select(*new_moments.columns)
    return with_statistics(merge_moment_tables(stored_moments, new_moments, group_keys))


def cleanup(requests: DataFrame) -> StreamJob:
    """Append deduplicated requests to the ``requests`` table."""
    return StreamJob(
        deduplicate_requests(requests, *requests.columns),
        lambda batch, _: {"requests": Append(batch)},
    )


def labels(requests: DataFrame, pois: DataFrame) -> StreamJob:
    """Append the nearest POIs for each request id to ``labels``."""
    label_requests = make_labeller(pois)
    return StreamJob(
        deduplicate_by_key(
            requests.select("request_id", "ts", *POSITION_COLUMNS), "request_id"
        ),
        lambda batch, _: {
            "labels": Append(label_requests(batch).drop(*POSITION_COLUMNS))
        },
    )


def density(requests: DataFrame, pois: DataFrame) -> StreamJob:
    """Upsert each POI's distance statistics into ``statistics``."""
    label_requests = make_labeller(pois)

    def process_batch(batch: DataFrame, store: TableStore) -> dict[str, Upsert]:
        updated_stats = merge_batch_statistics(
            store, "statistics", filter_matched(label_requests(batch)), POI_KEY
        )
        return {"statistics": Upsert(updated_stats, POI_KEY)}

    return StreamJob(deduplicate_requests(requests, *POSITION_COLUMNS), process_batch)


def hourly_traffic(requests: DataFrame, pois: DataFrame) -> StreamJob:
    """Upsert statistics per POI and hour into ``hours``. Late requests update their event-time hour."""
    label_requests = make_labeller(pois)
    group_keys = ["poi_id", "hour_start"]

    def process_batch(batch: DataFrame, store: TableStore) -> dict[str, Upsert]:
        labelled = with_date_and_hour(label_requests(batch)).withColumn(
            "hour_start", hour_start(F.col("hour_no"))
        )
        return {
            "hours": Upsert(
                merge_batch_statistics(store, "hours", labelled, group_keys), group_keys
            )
        }

    return StreamJob(
        deduplicate_requests(requests, "ts", *POSITION_COLUMNS), process_batch
    )


def visits(
    requests: DataFrame,
    pois: DataFrame,
    max_distance: float = 0.05,
    gap_minutes: int = 30,
) -> StreamJob:
    """Sessionise requests and upsert into ``visits``. A late request may extend a stored visit or merge two."""
    label_requests = make_labeller(pois)
    visit_key = [*VISITOR_KEY, "first_ts"]

    def process_batch(batch: DataFrame, store: TableStore) -> dict[str, Upsert]:
        new_visits = checkpoint(
            preaggregate_visits(label_requests(batch), max_distance, gap_minutes),
            store.spark,
        )
        stored_visits = checkpoint(
            filter_by_keys(
                store.read("visits", like=new_visits), new_visits, VISITOR_KEY
            )
        )
        merged = checkpoint(
            merge_visits(stored_visits.unionByName(new_visits), gap_minutes)
        )
        changed = filter_by_keys(merged, stored_visits, merged.columns, "anti")
        superseded = filter_by_keys(stored_visits, merged, visit_key, "anti")
        return {"visits": Upsert(changed, visit_key, deleted=superseded)}

    return StreamJob(
        deduplicate_requests(requests, "device_id", "ts", *POSITION_COLUMNS),
        process_batch,
    )
