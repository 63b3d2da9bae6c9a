"""Shared helpers for loading query inputs and writing side outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.geo import POSITION_COLUMNS
from waypost.operators.dedup import prepare_request_points
from waypost.operators.graph.loading import TaskGraph
from waypost.operators.labelling import index_pois, label_with_ties, clean_pois
from waypost.operators.nearest import SiteIndex
from waypost.runtime.checkpoints import new_scratch_path
from waypost.sources.store import Replace, TableStore
from waypost.sources.tables import read_table

logger = logging.getLogger(__name__)


def load_points(spark: SparkSession, data_dir: str, *text_columns: str) -> DataFrame:
    """Load the deduplicated requests with parsed coordinates."""
    return prepare_request_points(
        read_table(spark, data_dir, "requests"), *text_columns
    )


def load_positions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the deduplicated requests, selecting only ``columns`` and the coordinates.

    Columns are pruned early because a join to a large catalog materializes and shuffles all of them.
    """
    return load_points(spark, data_dir).select(*columns, *POSITION_COLUMNS)


def load_sites(spark: SparkSession, data_dir: str, table: str = "pois") -> DataFrame:
    """Load the deduplicated POIs with valid coordinates from the small POI list or the catalog."""
    return clean_pois(read_table(spark, data_dir, table))


def load_poi_index(
    spark: SparkSession, data_dir: str, table: str = "pois"
) -> SiteIndex:
    """Load the cleaned POIs and index them for nearest-neighbour lookups."""
    return index_pois(read_table(spark, data_dir, table))


def labelled(spark: SparkSession, data_dir: str, table: str = "pois") -> DataFrame:
    """Label each deduplicated request with its nearest POI, returning one row per POI on ties."""
    return label_with_ties(
        load_points(spark, data_dir), load_poi_index(spark, data_dir, table)
    )


def load_catalog_labels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load request coordinates and ``columns``, with one row per request and nearest catalog POI."""
    return label_with_ties(
        load_positions(spark, data_dir, *columns),
        load_poi_index(spark, data_dir, "poi_catalog"),
    )


def load_graph(spark: SparkSession, data_dir: str) -> TaskGraph:
    """Load the graph of listed tasks and their dependency edges."""
    return TaskGraph.load(
        read_table(spark, data_dir, "task_lists"),
        read_table(spark, data_dir, "relation_lines"),
    )


def load_graph_and_questions(
    spark: SparkSession, data_dir: str
) -> tuple[TaskGraph, DataFrame]:
    """Load the task graph and the ``questions`` table, the two inputs to every start-to-goal operator."""
    return load_graph(spark, data_dir), read_table(spark, data_dir, "questions")


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the store at ``output_dir``, defaulting to a new temporary store scoped to the Spark application."""
    return TableStore(spark, output_dir or new_scratch_path(spark, "store"))


def write_outputs(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> TableStore:
    """Write a query's models and reports."""
    store = open_store(spark, output_dir)
    store.commit("reports", **{name: Replace(table) for name, table in tables.items()})
    logger.info("wrote %s to %s", ", ".join(tables), store.path)
    return store
