"""Resumable pipeline from request files to popularity scores. Each stage is persisted for reuse after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from waypost.functions.geo import parse_position
from waypost.jobs.ingest import ingest_lines
from waypost.operators.dedup import deduplicate_requests
from waypost.operators.labelling import index_pois, label_with_ties
from waypost.operators.outliers import trimmed_stats
from waypost.operators.scoring import with_signed_popularity
from waypost.sources.request_files import LINE_KEY
from waypost.sources.store import Replace, TableStore

SCORE_COLUMNS = ("poi_id", "n_requests", "radius", "density", "popularity")


def score_files(
    store: TableStore, read_lines: Callable[[], DataFrame], pois_df: DataFrame
) -> DataFrame:
    """Write ``requests``, ``quarantine``, ``cleaned``, ``labels``, ``statistics`` and ``scores``; return ``scores``.

    Stages whose output table already exists are skipped, and ``read_lines`` is not called once ``requests``
    exists. Use a new store for new input.
    """
    stages: dict[str, Callable[[DataFrame], DataFrame]] = {
        "cleaned": lambda requests_df: deduplicate_requests(
            requests_df.drop(*LINE_KEY)
        ),
        "labels": lambda cleaned_df: label_with_ties(
            cleaned_df.withColumns(parse_position()), index_pois(pois_df)
        ),
        "statistics": trimmed_stats,
        "scores": lambda stats_df: with_signed_popularity(stats_df).select(
            *SCORE_COLUMNS
        ),
    }
    if not store.has_table("requests"):
        ingest_lines(store, read_lines())
    result_df = store.read("requests")
    for table, transform in stages.items():
        if not store.has_table(table):
            store.commit(table, **{table: Replace(transform(result_df))})
        result_df = store.read(table)
    return result_df
