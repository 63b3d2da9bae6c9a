"""Backfills of the streaming jobs: each replays a stored table as a stream and returns the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from waypost.operators.graph.loading import TaskIndex
from waypost.operators.stats import STATISTIC_COLUMNS
from waypost.plans import inputs
from waypost.sources.replay import stream_table
from waypost.sources.tables import read_table
from waypost.streaming import requests, tasks
from waypost.streaming.popularity import popularity_board
from waypost.streaming.runner import StreamJob


def _run_and_read_table(job: StreamJob, table: str) -> DataFrame:
    return job.catch_up(inputs.open_store(job.source.sparkSession, None)).read(table)


def _load_requests_and_pois(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "requests"), read_table(
        spark, data_dir, "pois"
    )


def stream_cleanup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream and return the cleaned table."""
    return _run_and_read_table(
        requests.cleanup(stream_table(spark, data_dir, "requests")), "requests"
    )


def stream_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request id with its nearest POIs as it arrives."""
    return _run_and_read_table(
        requests.labels(*_load_requests_and_pois(spark, data_dir)), "labels"
    )


def stream_poi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POI's distance statistics and density, updated incrementally per micro-batch."""
    stats_df = _run_and_read_table(
        requests.density(*_load_requests_and_pois(spark, data_dir)), "statistics"
    )
    return stats_df.select("poi_id", *STATISTIC_COLUMNS)


def stream_poi_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each POI's requests by clock hour, updating the results when late data arrives."""
    hourly_df = _run_and_read_table(
        requests.hourly_traffic(*_load_requests_and_pois(spark, data_dir)), "hours"
    )
    return hourly_df.select(
        "poi_id", "hour_start", "n_requests", "avg_distance", "radius"
    )


def stream_poi_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of the streaming popularity leaderboard."""
    return _run_and_read_table(
        popularity_board(*_load_requests_and_pois(spark, data_dir)), "board"
    )


def stream_poi_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's requests within 0.05 degrees of a POI into visits, using a 30-minute inactivity gap."""
    return _run_and_read_table(
        requests.visits(*_load_requests_and_pois(spark, data_dir)), "visits"
    )


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, one shortest path and the required task count for each incoming question."""
    graph = inputs.load_graph(spark, data_dir)
    return _run_and_read_table(
        tasks.answers(stream_table(spark, data_dir, "questions"), graph), "answers"
    )


def stream_task_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's ancestor and descendant counts, updated as relations arrive."""
    task_index = TaskIndex(read_table(spark, data_dir, "task_lists"))
    return _run_and_read_table(
        tasks.task_impact(stream_table(spark, data_dir, "relation_lines"), task_index),
        "impact",
    )
