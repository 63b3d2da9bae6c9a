"""Shared test helpers."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from typing import TypeVar

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from waypost.plans.listing import discover_queries
from waypost.runtime import checkpoints
from waypost.runtime.folders import HadoopPath
from waypost.sources.tables import SCHEMAS

T = TypeVar("T")


def make_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(sql))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        _sort_rows(to_rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, column types and rows as running ``sql`` in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(to_rows(actual), to_rows(expected))


def discover_sql_queries() -> (
    dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]]
):
    """Return every built-in query that has a matching SQL constant in its sibling ``_sql`` module, with that SQL."""
    return {
        name: (query, sql)
        for name, query in discover_queries().items()
        if find_spec(f"{query.__module__}_sql")
        and (
            sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        )
    }


def run_concurrently(tasks: Mapping[str, Callable[[], T]]) -> dict[str, Future[T]]:
    """Run independent Spark workloads in parallel, since query planning dominates their runtime on small data."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


@dataclass(frozen=True)
class MaterializedResult:
    """A checkpointed intermediate result: the source DataFrame (``frame``) and its materialized copy (``table``)."""

    frame: DataFrame
    table: DataFrame


def capture_materializations_by_task(
    tasks: Mapping[str, Callable[[], T]],
) -> dict[str, tuple[T, list[MaterializedResult]]]:
    """Run the tasks concurrently and return each task's result with the DataFrames it materialized."""
    original_checkpoint = checkpoints._pin_in
    thread_state = threading.local()

    def checkpoint_and_record(
        scratch_dir: str, df: DataFrame, session: SparkSession
    ) -> DataFrame:
        thread_state.pins.append(
            MaterializedResult(df, original_checkpoint(scratch_dir, df, session))
        )
        return thread_state.pins[-1].table

    def run_and_capture(task: Callable[[], T]) -> tuple[T, list[MaterializedResult]]:
        thread_state.pins = []
        return task(), thread_state.pins

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(checkpoints, "_pin_in", checkpoint_and_record)
        futures = run_concurrently(
            {name: partial(run_and_capture, task) for name, task in tasks.items()}
        )
    return {name: future.result() for name, future in futures.items()}


def capture_materializations(
    task: Callable[[], T],
) -> tuple[T, list[MaterializedResult]]:
    return capture_materializations_by_task({"only": task})["only"]


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Lower every size threshold so that small inputs exercise the code paths for very large tables."""
    thresholds = {
        "runtime.skew.BROADCAST_BYTES": -1,
        "runtime.skew.ROWS_PER_TASK": 40,
        "operators.nearest.index.BROADCAST_SITES": 0,
        "operators.nearest.tiled.SITES_PER_TILE": 80,
        "operators.nearest.tiled.POSITIONS_PER_GROUP": 100,
        "operators.proximity.CROWD_SIZE": 2,
        "operators.audience.GATEWAY_POIS": 5,
        "operators.quantiles.BINS": 2,
        "operators.clipping.TAIL_ROWS": 60,
        "operators.graph.cycles.EDGES_PER_SEARCH": 6,
        "operators.graph.traversal._JOBS_PER_MERGE": 2,
        "operators.graph.paths._BRANCHES_PER_JOB": 4,
        "operators.graph.paths._STEPS_PER_WALK": 6,
        "operators.graph.sequences.SEQUENCES_PER_BLOCK": 4,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, threshold in thresholds.items():
            patch.setattr(f"waypost.{name}", threshold)
        with (
            spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            spark_setting(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k"
            ),
        ):
            yield


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before store commit ``number`` becomes visible, or just after it if ``after`` is set."""
    original_publish = HadoopPath.publish_text

    def publish_or_crash(directory: HadoopPath, name: str, text: str) -> None:
        is_target_commit = int(name.removesuffix(".json")) == number
        if after or not is_target_commit:
            original_publish(directory, name, text)
        if is_target_commit:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "publish_text", publish_or_crash)
        yield
