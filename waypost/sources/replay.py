"""Replay a stored table as a sequence of batches, to backfill an incremental job from history.

Every row is emitted exactly once and unchanged.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.runtime.checkpoints import new_scratch_path
from waypost.runtime.folders import HadoopPath
from waypost.sources.tables import read_table

DEFAULT_N_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000


def split_into_batches(
    df: DataFrame, order_column: str, n_batches: int = DEFAULT_N_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into up to ``n_batches`` similarly sized ranges of the non-null, numeric ``order_column``."""
    quantiles = df.approxQuantile(
        order_column, [i / n_batches for i in range(1, n_batches)], 0.01
    )
    bound_checks = [
        F.lit(True),
        *(F.col(order_column) >= bound for bound in sorted(set(quantiles))),
        F.lit(False),
    ]
    return [
        df.filter(reaches_lower & ~reaches_upper)
        for reaches_lower, reaches_upper in pairwise(bound_checks)
    ]


def _count_files(spark: SparkSession, path: str) -> int:
    return sum(
        not name.startswith(("_", ".")) for name in HadoopPath(spark, path).names()
    )


def _read_parquet_stream(df: DataFrame, path: str, n_batches: int) -> DataFrame:
    files_per_batch = min(
        math.ceil(_count_files(df.sparkSession, path) / n_batches), _MAX_FILES_PER_BATCH
    )
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def as_stream(df: DataFrame, n_batches: int = DEFAULT_N_BATCHES) -> DataFrame:
    """Write ``df`` to a landing directory and read it back as a stream of about ``n_batches`` micro-batches."""
    landing_path = new_scratch_path(df.sparkSession, "landing")
    df.write.option("maxRecordsPerFile", df.count() // (4 * n_batches) + 1).parquet(
        landing_path
    )
    return _read_parquet_stream(df, landing_path, n_batches)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = DEFAULT_N_BATCHES
) -> DataFrame:
    """Stream an input table, in place if it has more files than batches and otherwise from a copy."""
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    return (
        _read_parquet_stream(df, path, n_batches)
        if _count_files(spark, path) > n_batches
        else as_stream(df, n_batches)
    )
