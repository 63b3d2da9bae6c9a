"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from waypost.jobs import merges
from waypost.jobs.ingest import ingest_folder, ingest_lines, label_lines
from waypost.jobs.publish import summarize_by_day, publish_days
from waypost.jobs.staged import score_files
from waypost.models.devices import drop_suspicious_requests
from waypost.operators.dedup import deduplicate_requests
from waypost.operators.graph.loading import (
    TaskGraph,
    TaskIndex,
    get_distinct_task_ids,
    find_rejected_relations,
)
from waypost.operators.graph.sequences import list_sequences, sequence_table
from waypost.operators.labelling import label_requests, label_request_points
from waypost.operators.outliers import compute_outlier_thresholds, trimmed_stats
from waypost.operators.scoring import with_scaled_popularity, with_signed_popularity
from waypost.operators.stats import compute_distance_stats
from waypost.plans.listing import discover_queries
from waypost.sources.csv_files import CsvOptions
from waypost.sources.readers import is_parquet_path, read_input
from waypost.sources.request_files import (
    LINE_KEY,
    accepted_requests,
    validate_lines,
    with_typed_cells,
)
from waypost.sources.store import TableStore
from waypost.sources.tables import SCHEMAS
from waypost.sources.text_files import read_relation_lines, scan_lines
from waypost.streaming import requests, tasks
from waypost.streaming.alerts import outlier_alerts
from waypost.streaming.popularity import popularity_board
from waypost.streaming.runner import StreamJob

# Streaming jobs over labelled requests, keyed by output table.
POI_STREAMS = {
    "labels": requests.labels,
    "statistics": requests.density,
    "hours": requests.hourly_traffic,
    "visits": requests.visits,
    "board": popularity_board,
}


def _read_inputs(spark: SparkSession, args: Namespace, *tables: str) -> list[DataFrame]:
    options = CsvOptions(
        **{field.name: getattr(args, field.name, False) for field in fields(CsvOptions)}
    )
    return [read_input(spark, getattr(args, table), table, options) for table in tables]


def cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the request log."""
    (requests_df,) = _read_inputs(spark, args, "requests")
    if args.device_scores:
        requests_df = drop_suspicious_requests(
            requests_df, spark.read.parquet(args.device_scores)
        )
    return deduplicate_requests(requests_df)


def label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label each deduplicated request with its nearest POI."""
    return label_requests(*_read_inputs(spark, args, "requests", "pois"))


def analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute each POI's radius, distance statistics and density."""
    labelled_df = label_request_points(*_read_inputs(spark, args, "requests", "pois"))
    return (
        trimmed_stats(labelled_df, args.sigmas)
        if args.trim
        else compute_distance_stats(labelled_df)
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each POI's popularity by its density after outlier removal."""
    stats_df = trimmed_stats(
        label_request_points(*_read_inputs(spark, args, "requests", "pois")),
        args.sigmas,
    )
    scored_df = (
        with_scaled_popularity(stats_df)
        if args.monotonic
        else with_signed_popularity(stats_df)
    )
    return scored_df.select("poi_id", "popularity").orderBy("poi_id")


def dependencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every ordering of the prerequisites along each shortest path from start to goal."""
    graph = TaskGraph.load(
        *_read_inputs(spark, args, "task_lists", "relation_lines"), args.on_malformed
    )
    if args.ask:
        questions_df = spark.createDataFrame(
            [(i, *pair) for i, pair in enumerate(args.ask, 1)], SCHEMAS["questions"]
        )
    else:
        (questions_df,) = _read_inputs(spark, args, "questions")
    return (sequence_table if args.wide else list_sequences)(
        graph, questions_df, args.max_rows
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the relation lines that add no edge to the task graph, with their rejection reasons."""
    task_lists_df, lines_df = _read_inputs(spark, args, "task_lists", "relation_lines")
    if not is_parquet_path(args.relation_lines):
        lines_df = read_relation_lines(spark, args.relation_lines, numbered=True)
    rejected_df = find_rejected_relations(
        get_distinct_task_ids(task_lists_df), lines_df, args.on_malformed
    )
    return (
        rejected_df
        if is_parquet_path(args.relation_lines)
        else rejected_df.select("line_id.*", "raw_line", "reason")
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new request files into a store, quarantining invalid lines."""
    store = TableStore(spark, args.store)
    if is_parquet_path(args.request_lines):
        ingest_lines(store, *_read_inputs(spark, args, "request_lines"))
    else:
        ingest_folder(store, args.request_lines)
    return store.read("requests")


def label_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate and label requests from files with string ids, quarantining invalid lines."""
    return label_lines(
        TableStore(spark, args.store),
        *_read_inputs(spark, args, "request_lines", "pois"),
    )


def score_from_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute scores from request files, persisting each stage so an interrupted run can resume."""
    store = TableStore(spark, args.store)
    return score_files(
        store,
        lambda: _read_inputs(spark, args, "request_lines")[0],
        *_read_inputs(spark, args, "pois"),
    )


def merge_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert request files into a store of deduplicated requests, initialized from the request log."""
    store = TableStore(spark, args.store)
    if not store.has_batch("log"):
        merges.merge_requests(
            store,
            with_typed_cells(*_read_inputs(spark, args, "requests"), args.text_ids),
            source="log",
        )
    incoming_df = accepted_requests(
        validate_lines(*_read_inputs(spark, args, "request_lines"), args.text_ids)
    )
    merges.merge_requests(store, incoming_df.drop(*LINE_KEY), source="files")
    return merges.read_stored_requests(store)


def merge_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply POI changes to a stored catalog, initialized from the given POIs."""
    store = TableStore(spark, args.store)
    merges.initialize_catalog(store, *_read_inputs(spark, args, "pois"))
    merges.merge_changes(store, *_read_inputs(spark, args, "poi_changes"))
    return merges.read_stored_catalog(store)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write labelled requests partitioned by day, overwriting only the affected partitions."""
    return summarize_by_day(
        publish_days(
            with_typed_cells(label(spark, args), args.text_ids), args.table, args.day
        )
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored table, or export it as plain files."""
    return TableStore(spark, args.store).read(args.table)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    query_fn = discover_queries()[args.name]
    options = {
        name: value
        for name in ("output_dir", "max_rows")
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query_fn).parameters.keys()
    ):
        raise ValueError(f"{args.name} does not take {' or '.join(unsupported)}")
    return query_fn(spark, args.data_dir, **options)


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", args.files_per_batch)
    if table == "request_lines":
        return scan_lines(reader, args.inbox)
    return reader.schema(SCHEMAS[table]).parquet(args.inbox)


def _run_stream(
    spark: SparkSession, args: Namespace, job: StreamJob, table: str
) -> DataFrame:
    store = TableStore(spark, args.store)
    job.start(store, args.interval).awaitTermination()
    return store.read(table)


def stream_cleanup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate incoming requests and append them to the store's requests table."""
    return _run_stream(
        spark,
        args,
        requests.cleanup(_read_input_stream(spark, args, "requests")),
        "requests",
    )


def stream_pois(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label incoming requests and keep the selected output table up to date."""
    job = POI_STREAMS[args.table](
        _read_input_stream(spark, args, "requests"), *_read_inputs(spark, args, "pois")
    )
    return _run_stream(spark, args, job, args.table)


def stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit alerts for outliers in incoming CSV files, using the given request log as the baseline."""
    baseline_df, pois_df = _read_inputs(spark, args, "requests", "pois")
    thresholds_df = compute_outlier_thresholds(
        compute_distance_stats(label_request_points(baseline_df, pois_df))
    )
    return _run_stream(
        spark,
        args,
        outlier_alerts(
            _read_input_stream(spark, args, "request_lines"), pois_df, thresholds_df
        ),
        "alerts",
    )


def stream_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer incoming questions against a static task graph."""
    graph = TaskGraph.load(*_read_inputs(spark, args, "task_lists", "relation_lines"))
    return _run_stream(
        spark,
        args,
        tasks.answers(_read_input_stream(spark, args, "questions"), graph),
        "answers",
    )


def stream_impact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each task's ancestor and descendant counts as relation lines arrive."""
    job = tasks.task_impact(
        _read_input_stream(spark, args, "relation_lines"),
        TaskIndex(*_read_inputs(spark, args, "task_lists")),
    )
    return _run_stream(spark, args, job, "impact")
