"""The options of each job of the command line."""

import datetime
from argparse import ArgumentParser
from collections.abc import Callable

from waypost.cli import commands
from waypost.operators.outliers import DEFAULT_SIGMAS
from waypost.plans.listing import discover_queries

# The help text of each option that names a path.
_PATH_OPTIONS = {
    "requests": "headered CSV files of requests, or *.parquet",
    "request-lines": "request CSV files that may hold broken lines, or *.parquet",
    "pois": "headered CSV files of POIs, or *.parquet",
    "poi-changes": "headered CSV files of POI changes, or *.parquet",
    "task-lists": "text files of comma-separated task ids, or *.parquet",
    "relation-lines": "text files of src->dst lines, or *.parquet",
    "store": "folder of the job's stored tables",
    "inbox": "folder in which files arrive: CSV for alerts, otherwise Parquet",
}
# The help text of each switch for reading the CSV files of --requests.
_CSV_FLAGS = {
    "text-ids": "keep request ids as written, so that they need not be whole numbers",
    "as-written": "keep times and devices as written, and compare them so",
    "multi-line": "let quoted cells hold line breaks; a file is then read by one task",
}
_MAX_ROWS_OPTION = {"type": int, "help": "fail rather than list more rows than this"}

AddJob = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """A parser whose result holds the chosen function of ``commands`` as ``job``."""
    parser = ArgumentParser(
        prog="waypost",
        description="Run one job. Each runs the steps before it by itself.",
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(job: Callable, *paths: str) -> ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_OPTIONS[path]
            )
        for switch in _CSV_FLAGS if "requests" in paths else ():
            command.add_argument(
                f"--{switch}", action="store_true", help=_CSV_FLAGS[switch]
            )
        command.add_argument(
            "--output",
            metavar="PATH",
            help="new folder for the result; default: show its start",
        )
        command.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format of --output",
        )
        return command

    _add_batch_jobs(add)
    _add_store_jobs(add)
    _add_streaming_jobs(add)
    return parser


def _add_batch_jobs(add: AddJob) -> None:
    cleanup = add(commands.cleanup, "requests")
    cleanup.add_argument(
        "--device-scores",
        metavar="PATH",
        help="output of score_suspicious_devices; drops suspects",
    )
    add(commands.label, "requests", "pois")
    analyze = add(commands.analyze, "requests", "pois")
    score = add(commands.score, "requests", "pois")
    analyze.add_argument("--trim", action="store_true", help="remove outliers first")
    score.add_argument(
        "--monotonic", action="store_true", help="use the scale from -10 to 10"
    )
    for command in (analyze, score):
        command.add_argument(
            "--sigmas",
            type=float,
            default=DEFAULT_SIGMAS,
            help="deviations beyond which outliers lie",
        )

    dependencies = add(commands.dependencies, "task-lists", "relation-lines")
    asked = dependencies.add_mutually_exclusive_group(required=True)
    asked.add_argument(
        "--ask",
        nargs=2,
        action="append",
        metavar=("START", "GOAL"),
        help="may be repeated",
    )
    asked.add_argument(
        "--questions",
        metavar="PATH",
        help="CSV or *.parquet with question_id, start_id, goal_id",
    )
    dependencies.add_argument("--wide", action="store_true", help="one column per step")
    dependencies.add_argument("--max-rows", **_MAX_ROWS_OPTION)
    for command in (
        dependencies,
        add(commands.validate, "task-lists", "relation-lines"),
    ):
        command.add_argument(
            "--on-malformed",
            choices=("drop", "fail"),
            default="drop",
            help="for relation lines",
        )

    query = add(commands.query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="folder that holds <table>.parquet",
    )
    query.add_argument(
        "--output-dir",
        metavar="PATH",
        help="where the query keeps its tables, models and reports",
    )
    query.add_argument("--max-rows", **_MAX_ROWS_OPTION)


def _add_store_jobs(add: AddJob) -> None:
    add(commands.ingest, "request-lines", "store")
    add(commands.label_files, "request-lines", "pois", "store")
    add(commands.score_from_files, "request-lines", "pois", "store")
    add(commands.merge_files, "requests", "request-lines", "store")
    add(commands.merge_changes, "pois", "poi-changes", "store")
    add(commands.export, "store").add_argument(
        "table", help="name of the table, such as quarantine"
    )
    publish = add(commands.publish, "requests", "pois")
    publish.add_argument(
        "--table", required=True, metavar="PATH", help="folder of the published table"
    )
    publish.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        action="append",
        help="publish only this day",
    )


def _add_streaming_jobs(add: AddJob) -> None:
    def add_stream(job: Callable, *paths: str) -> ArgumentParser:
        command = add(job, "inbox", "store", *paths)
        command.add_argument(
            "--interval",
            help='keep running, such as every "1 minute"; default: catch up and stop',
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=1000,
            help="most files in one micro-batch",
        )
        return command

    add_stream(commands.stream_cleanup)
    add_stream(commands.stream_pois, "pois").add_argument(
        "table", choices=commands.POI_STREAMS
    )
    add_stream(commands.stream_alerts, "requests", "pois")
    add_stream(commands.stream_answers, "task-lists", "relation-lines")
    add_stream(commands.stream_impact, "task-lists")
