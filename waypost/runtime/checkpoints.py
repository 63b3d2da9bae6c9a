"""Checkpoint intermediate results to shared storage so that they survive executor loss.

Checkpoints are Parquet tables rather than RDD checkpoints: downstream steps benefit from column pruning, and
the optimizer sees actual sizes instead of estimates that compound with every iteration of a loop.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waypost.runtime.folders import ScratchFolder

_application_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_scratch", default=None
)
_checkpoint_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_scratch_dirs:
        _application_scratch_dirs[cache_key] = (
            ScratchFolder(spark, checkpoint_dir).discard_at_exit().path
        )
    return _scoped_scratch_dir.get() or _application_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch directory, under the checkpoint directory."""
    return f"{_get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints this thread created in the block, so long-running jobs do not accumulate them."""
    scratch = ScratchFolder(spark, get_checkpoint_dir(spark)).discard_at_exit()
    token = _scoped_scratch_dir.set(scratch.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scratch.discard()


def _pin_in(scratch: str, frame: DataFrame, session: SparkSession) -> DataFrame:
    folder = ScratchFolder(session, scratch, "pinned")
    frame.write.parquet(folder.path)
    checkpointed_df = session.read.schema(frame.schema).parquet(folder.path)
    _checkpoint_folders[checkpointed_df] = folder
    return checkpointed_df


def checkpoint(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize ``frame`` and read it back with its lineage truncated, optionally in a different ``session``."""
    session = session or frame.sparkSession
    return _pin_in(_get_scratch_dir(session), frame, session)


def checkpoint_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``job`` and delete its intermediate checkpoints."""
    scratch = _get_scratch_dir(spark)
    with short_lived_pins(spark):
        return _pin_in(scratch, job(), spark)


def release_checkpoints(*frames: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``checkpoint``, which must not be read again. Ignores all others."""
    for frame in frames:
        if folder := _checkpoint_folders.pop(frame, None):
            folder.discard()


def checkpoint_and_aggregate(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute global ``aggregates`` over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_and_aggregate(frame, n_rows=F.count("*"))
    return checkpointed_df, metrics["n_rows"]
